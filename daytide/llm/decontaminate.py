"""Training documents that contain test items of a benchmark.

The test items form a BM25 inverted index that every task holds; each training
passage is a query.  An item's impacts are divided by the score it must reach,
so "above threshold" is a sum of 1 or more for every item.  Postings are grouped
in blocks of items with their largest impact.  A passage is dropped when the
largest impacts of its words can't reach 1, a block likewise; only the rest is
scored.  Of an item longer than a passage, the score to reach is that of its own passages.
What is retrieved is then verified on the whole document: enough of the
question's word runs must occur in it, and of the answer's where there is one.
A question or answer shorter than a run is looked for whole, whatever punctuation surrounds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.llm.text import PUNCTUATION, Words, distinct, shingles, words

K1, B = 1.2, 0.75
BLOCK = 32
#: Items in one index; a larger benchmark is searched in several scans.
SHARD = 20_000


@dataclass
class Index:
    terms: np.ndarray  # sorted word keys
    peak: np.ndarray  # largest impact of each term
    block_bounds: np.ndarray  # per term, its entries in the next two
    blocks: np.ndarray
    block_peak: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    impact: np.ndarray
    ids: list[int]
    parts: list[list[tuple[int, np.ndarray]]]  # per item, the word runs of its question and answer; short ones with their size, others with 0


def _bounds(groups: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(groups, np.arange(n + 1))


def _passage_scores(own: np.ndarray, item: np.ndarray, term: np.ndarray, weight: np.ndarray, row: np.ndarray, sequence: np.ndarray, passage: int) -> np.ndarray:
    """What a passage can hold of each item: its own score, or the median of its passages' if it is longer."""
    held, bounds, entries = own.copy(), _bounds(row, len(own)), np.argsort(item, kind="stable")
    places = _bounds(item[entries], len(own))
    for i in np.flatnonzero(np.diff(bounds) > passage):
        entry = entries[places[i] : places[i + 1]]  # ascends by term
        at = np.searchsorted(term[entry], sequence[bounds[i] : bounds[i + 1]])
        starts = range(0, len(at) - passage + 1, max(passage // 4, 1))
        held[i] = np.median([weight[entry[np.unique(at[a : a + passage])]].sum() for a in starts])
    return held


def _runs(column: list[str | None], size: int) -> list[tuple[int, np.ndarray] | None]:
    """The distinct word runs to look for of each text; None for texts without words."""
    found: list[tuple[int, np.ndarray] | None] = [None] * len(column)
    for chunk in words(pa.array(column, pa.string())):
        runs, bounds = distinct(*shingles(chunk, size))
        for i in np.flatnonzero(np.diff(bounds)):
            found[chunk.first_row + i] = (0, runs[bounds[i] : bounds[i + 1]])
            if chunk.bounds[i + 1] - chunk.bounds[i] < size:
                short = next(words(pa.array([column[chunk.first_row + i]]), PUNCTUATION))
                if len(short.keys):
                    found[chunk.first_row + i] = (len(short.keys), shingles(short, len(short.keys))[0])
    return found


def build_index(ids: list[int], questions: list[str | None], answers: list[str | None], share: float, size: int, passage: int) -> Index:
    """The index of items that have words; ``share`` is the part of an item's own score that a passage must reach."""
    texts = [f"{q or ''} {a or ''}" for q, a in zip(questions, answers, strict=True)]
    rows, keys = [], []
    for chunk in words(pa.array(texts)):
        rows.append(chunk.rows() + chunk.first_row)
        keys.append(chunk.keys)
    row, key = np.concatenate([*rows, np.zeros(0, np.int64)]), np.concatenate([*keys, np.zeros(0, np.uint64)])
    terms, term = np.unique(key, return_inverse=True)
    sequence = term
    pair, times = np.unique(term * max(len(ids), 1) + row, return_counts=True)
    term, item = pair // max(len(ids), 1), pair % max(len(ids), 1)
    lengths = np.bincount(row, minlength=len(ids))
    having = np.bincount(term, minlength=len(terms))
    idf = np.log1p((len(ids) - having + 0.5) / (having + 0.5))
    weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / max(lengths.mean(), 1) if len(ids) else 1))
    own = np.bincount(item, weights=weight, minlength=len(ids))
    impact = weight / (share * _passage_scores(own, item, term, weight, row, sequence, passage)[item])
    entry, place = np.unique(term * (len(ids) // BLOCK + 1) + item // BLOCK, return_inverse=True)
    block_peak = np.zeros(len(entry))
    np.maximum.at(block_peak, place, impact)
    peak = np.zeros(len(terms))
    np.maximum.at(peak, term, impact)
    per = len(ids) // BLOCK + 1
    parts = [[p for p in both if p] for both in zip(_runs(questions, size), _runs(answers, size), strict=True)]
    return Index(terms, peak, _bounds(entry // per, len(terms)), entry % per, block_peak, _bounds(term, len(terms)), item, impact, ids, parts)


def _entries(bounds: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Positions of all entries of ``terms``."""
    size = bounds[terms + 1] - bounds[terms]
    return np.repeat(bounds[terms] - np.cumsum(size) + size, size) + np.arange(size.sum())


def retrieve(index: Index, chunk: Words, passage: int) -> list[tuple[int, int, float]]:
    """(row, item, score) of each item that some passage of a row reaches, with its best score.

    Passages have ``passage`` words and begin every half of that, so a passage
    on a border lies whole in the next one.
    """
    if not len(chunk.keys) or not len(index.terms):
        return []
    term = np.minimum(np.searchsorted(index.terms, chunk.keys), len(index.terms) - 1)
    known = index.terms[term] == chunk.keys
    sums = np.concatenate([[0], np.cumsum(np.where(known, index.peak[term], 0))])
    size = np.diff(chunk.bounds)
    half = passage // 2
    count = np.where(size > 0, np.maximum(1, -(-(size - half) // half)), 0)
    row = np.repeat(np.arange(chunk.n_rows), count)
    start = chunk.bounds[row] + half * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    stop = np.minimum(start + passage, chunk.bounds[row + 1])
    best: dict[tuple[int, int], float] = {}
    for k in np.flatnonzero(sums[stop] - sums[start] >= 1 - 1e-9):
        own = np.unique(term[start[k] : stop[k]][known[start[k] : stop[k]]])
        if index.peak[own].sum() < 1 - 1e-9:
            continue
        at = _entries(index.block_bounds, own)
        bound = np.bincount(index.blocks[at], weights=index.block_peak[at])
        if bound.max() < 1 - 1e-9:
            continue
        at = _entries(index.item_bounds, own)
        at = at[bound[index.items[at] // BLOCK] >= 1 - 1e-9]
        score = np.bincount(index.items[at], weights=index.impact[at])
        for item in np.flatnonzero(score >= 1 - 1e-9).tolist():
            pair = (int(row[k]), item)
            best[pair] = max(best.get(pair, 0.0), float(score[item]))
    return [(r, i, s) for (r, i), s in best.items()]


def _search(index: Index, passage: int, size: int, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words(batch.column("text")):
                hits = retrieve(index, chunk, passage)
                if not hits:
                    continue
                runs, bounds = shingles(chunk, size)
                out, bare = [], {}
                for row, item, score in hits:
                    own = {0: runs[bounds[row] : bounds[row + 1]]}
                    for short in {n for n, _ in index.parts[item]} - {0}:
                        if row not in bare:
                            bare[row] = next(words(batch.column("text").slice(chunk.first_row + row, 1), PUNCTUATION))
                        own[short] = shingles(bare[row], short)[0]
                    shares = [float(np.isin(part, own[n]).mean()) for n, part in index.parts[item]]
                    if min(shares) >= overlap:
                        out.append((batch.column("doc_id")[chunk.first_row + row].as_py(), index.ids[item], score, min(shares)))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)],
                        ["doc_id", "item_id", "score", "overlap"],
                    )

    return run


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.4, overlap: float = 0.5, passage: int = 64, size: int = 5) -> DataFrame:
    """(doc_id, item_id, score, overlap) for each test item that a document of ``docs`` (doc_id, text) contains.

    ``items`` has item_id and text, or item_id, question and answer.  A
    document contains an item if a passage reaches ``share`` of the item's own
    BM25 score and the document has at least ``overlap`` of the distinct runs of
    ``size`` words of the question, and of the answer; shorter ones must occur whole.  Null and empty texts
    contain nothing and are contained nowhere.  Rows that repeat a doc_id or
    item_id are looked at each; a null id is returned as such.
    """
    question = F.col("question") if "question" in items.columns else F.col("text")
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    known = items.select(F.col("item_id").cast("long"), question.cast("string").alias("question"), answer.cast("string").alias("answer"))
    known = known.filter(r"concat_ws(' ', question, answer) rlike '[^\\x20\\x09-\\x0D]'")
    shards = -(-known.count() // SHARD)
    found = None
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for shard in range(max(shards, 1)):
        part = known.filter(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(max(shards, 1))) == shard).toPandas()
        columns = [[None if x != x else x for x in part[c].tolist()] for c in ("item_id", "question", "answer")]
        index = docs.sparkSession.sparkContext.broadcast(build_index(*columns, share, size, passage))
        hits = texts.mapInArrow(_lazily(index, passage, size, overlap), "doc_id long, item_id long, score double, overlap double")
        found = hits if found is None else found.union(hits)
    return found


def _lazily(index, passage: int, size: int, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(index.value, passage, size, overlap)(batches)

    return run
