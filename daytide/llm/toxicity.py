"""Toxicity of texts by their nearest labelled examples.

Examples are TF-IDF vectors over the words and word beginnings that tell the two
labels apart.  An
inverted index keeps them in blocks with each word's largest weight.  For a text,
blocks are scored in the order of what their largest weights allow, until no
block can hold a nearer example than those found: the neighbours are those of an
exact cosine search.  They vote by similarity; a vote of few or distant
neighbours stays near the share of toxic examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.llm.text import PUNCTUATION, Words, mix, seeds, words

#: The most clean and the most toxic examples that are indexed.
EXAMPLES = (4000, 2000)
BLOCK, NEIGHBOURS = 64, 15
#: Bytes of the word beginnings that are terms of their own.
STEMS = (4, 6)
#: A word tells the labels apart if Pearson's statistic is at least this (one in a million by chance),
#: its share among the examples of one label is at least so many times that among the other's,
#: and it occurs in so many examples.
TELLING, LIFT, USED = 24, 6, 5


@dataclass
class Postings:
    """Weights of words in examples, by word and then example; blocks of examples lie together."""

    starts: np.ndarray  # words by blocks and an end: where their entries begin
    examples: np.ndarray
    values: np.ndarray
    size: int  # number of examples

    def __getitem__(self, terms: np.ndarray) -> np.ndarray:
        """The weights of some words in all examples."""
        rows = np.zeros((len(terms), self.size), np.float32)
        for row, term in zip(rows, terms, strict=True):
            own = slice(self.starts[term, 0], self.starts[term, -1])
            row[self.examples[own]] = self.values[own]
        return rows

    def scores(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The products of a text's weights with those of each example of some blocks."""
        first = self.starts[terms[:, None], blocks].ravel()
        size = self.starts[terms[:, None], blocks + 1].ravel() - first
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        place = np.repeat(np.tile(np.arange(len(blocks)), len(terms)), size) * BLOCK + self.examples[at] % BLOCK
        return np.bincount(place, weights=self.values[at] * np.repeat(np.repeat(weights, len(blocks)), size), minlength=len(blocks) * BLOCK)


@dataclass
class Index:
    terms: np.ndarray
    idf: np.ndarray
    weights: Postings
    peaks: np.ndarray  # words by blocks
    toxic: np.ndarray
    ids: np.ndarray
    stands_for: np.ndarray  # how many labelled texts each example stands for
    prior: float  # share of toxic ones among the labelled texts
    bare: float  # the same among those without any of the words


def _terms(chunk: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of each word and of the beginnings of longer ones, which word forms share."""
    rows, keys = [chunk.rows()], [chunk.keys]
    size = chunk.stops - chunk.starts
    for length, salt in zip(STEMS, seeds(len(STEMS), 37), strict=True):
        long = np.flatnonzero(size > length)
        letters = chunk.data[chunk.starts[long][:, None] + np.arange(length)]
        letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint64)
        rows.append(rows[0][long])
        keys.append(mix((letters << (np.arange(length, dtype=np.uint64) * np.uint64(8))).sum(axis=1, dtype=np.uint64) ^ salt))
    return np.concatenate(rows), np.concatenate(keys)


def _counts(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, times) of the distinct keys of each row."""
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(row), 1), bool), (row[1:] != row[:-1]) | (key[1:] != key[:-1])]))
    return row[new], key[new], np.diff(np.append(new, len(row)))


def build_index(ids: list[int], texts: list[str | None], toxic: list[int], labelled: tuple[int, int] | None = None) -> Index:
    """The index of the examples, which were drawn from so many ``labelled`` clean and toxic texts."""
    found = []
    for chunk in words(pa.array(texts, pa.string()), PUNCTUATION):
        row, key, times = _counts(*_terms(chunk))
        found.append((row + chunk.first_row, key, times))
    row, key, times = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3))
    label, n = np.array(toxic, bool), max(len(ids), 1)
    keys, term = np.unique(key.astype(np.uint64), return_inverse=True)
    having = np.bincount(term, minlength=len(keys))
    bad = np.bincount(term, weights=label[row.astype(int)], minlength=len(keys))
    drawn = np.maximum(np.bincount(label, minlength=2), 1)
    share = drawn[1] / n
    stands_for = (np.array(labelled) / drawn if labelled else np.ones(2))[label.astype(int)]
    expected = having * share
    spread = np.maximum(expected * (1 - having / n) * (1 - share), 1e-9)
    in_toxic, in_clean = bad / drawn[1], (having - bad) / drawn[0]
    lifted = (in_toxic >= LIFT * in_clean) | (in_clean >= LIFT * in_toxic)
    chosen = np.flatnonzero((having >= USED) & lifted & ((bad - expected) ** 2 / spread > TELLING))
    place = np.full(len(keys), -1)
    place[chosen] = np.arange(len(chosen))
    known = place[term] >= 0
    term, row, times = place[term][known], row[known].astype(int), times[known]
    idf = np.log1p(n / having[chosen])
    weights = (1 + np.log(times)) * idf[term]
    length = np.sqrt(np.bincount(row, weights=weights**2, minlength=len(ids)))
    # Examples of the same leading word lie in one block, which keeps the largest weights of the others low.
    leading = np.full(len(ids), -1)
    order = np.argsort(weights, kind="stable")
    leading[row[order]] = term[order]
    used = np.flatnonzero(length)
    used = used[np.argsort(leading[used], kind="stable")]
    example = np.zeros(len(ids), np.int64)
    example[used] = np.arange(len(used))
    order = np.lexsort((example[row], term))
    values, term, example = (weights / length[row])[order].astype(np.float32), term[order], example[row][order]
    blocks = -(-len(used) // BLOCK)
    peaks = np.zeros((len(chosen), blocks), np.float32)
    np.maximum.at(peaks, (term, example // BLOCK), values)
    starts = np.searchsorted(term * (blocks + 1) + example // BLOCK, np.arange(len(chosen) * (blocks + 1))).reshape(len(chosen), blocks + 1)

    def toxic_share(some: np.ndarray) -> float:
        return float(np.average(label[some], weights=stands_for[some]))

    prior = toxic_share(np.arange(len(ids))) if len(ids) else 0.0
    bare = np.flatnonzero(length == 0)
    return Index(
        keys[chosen], idf, Postings(starts, example, values, len(used)), peaks, label[used], np.array(ids, np.int64)[used],
        stands_for[used], prior, toxic_share(bare) if len(bare) else prior,
    )


def neighbours(index: Index, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """(places, cosines) of the ``k`` nearest examples, nearest first."""
    bounds = weights @ index.peaks[terms]
    order = np.argsort(-bounds, kind="stable")
    places, scores, step = np.zeros(0, np.int64), np.zeros(0), 4
    for first in range(0, len(order), step):
        blocks = order[first : first + step]
        if len(scores) >= k and bounds[blocks[0]] <= scores[k - 1]:
            break
        places = np.concatenate([places, (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()])
        scores = np.concatenate([scores, index.weights.scores(terms, weights, blocks)])
        best = np.lexsort((places, -scores))[:k]
        places, scores = places[best], scores[best]
    near = scores > 0
    return places[near], scores[near]


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Index = shared.value
        for batch in batches:
            for chunk in words(batch.column("text"), PUNCTUATION):
                first, n = chunk.first_row, chunk.n_rows
                score, evidence = np.full(n, index.bare), [[] for _ in range(n)]
                if len(index.terms):
                    row, key = _terms(chunk)
                    term = np.minimum(np.searchsorted(index.terms, key), len(index.terms) - 1)
                    known = index.terms[term] == key
                    row, term, times = _counts(row[known], term[known])
                    weight = (1 + np.log(times)) * index.idf[term]
                    bounds = np.searchsorted(row, np.arange(n + 1))
                    for i in np.flatnonzero(np.diff(bounds)):
                        own = slice(bounds[i], bounds[i + 1])
                        places, near = neighbours(index, term[own], weight[own] / np.sqrt((weight[own] ** 2).sum()))
                        votes = near * index.stands_for[places]
                        share = votes @ index.toxic[places] / votes.sum() if len(near) else 0
                        score[i] = (near.sum() * share + index.prior) / (near.sum() + 1)
                        evidence[i] = index.ids[places[:3]].tolist()
                ids = batch.column("doc_id").slice(first, n)
                yield pa.RecordBatch.from_arrays([ids, pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, evidence) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic 0/1) names examples among ``docs``; at most
    `EXAMPLES` different texts of each label, by hash, are learned from.  ``score`` lies between 0 and
    1; ``evidence`` holds the nearest examples' doc_ids.  Texts without a telling
    word, null and empty ones too, get the share of toxic ones among such
    examples.  An example with two labels counts as toxic.
    """
    known = (
        labels.filter("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    )
    labelled = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean, toxic = (known.filter(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES[x]) for x in (0, 1))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.join(F.broadcast(clean.union(toxic)), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    # Copies count once, or all words of a text that is often copied would tell.
    examples = rows.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id")).orderBy("doc_id").toArrow()
    index = build_index(*(examples[c].to_pylist() for c in ("doc_id", "text", "toxic")), (labelled.get(0, 0), labelled.get(1, 0)))
    return texts.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(index)), "doc_id long, score double, evidence array<long>")
