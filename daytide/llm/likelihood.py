"""Log-likelihood of texts under a hashed maximum-entropy language model.

Every counted word has a place in a tree of classes: digits of its key choose the
class, the class within that, and so on, until a class holds about one word.  The
chance of a word is the product of the choices on its way; in a last class that
holds several, their counts decide.  Each choice is a softmax over the classes' counts and
weights of hashed features: the last word, and the latest two common ones before.

Counts and weights cover all training texts.  Each task follows the gradient on its
texts, in a number of tasks that grows with the texts, and the tasks' weights are
averaged in a tree.

Frequent words' counts, a bounded number, travel to every task.  Only the rest is
joined with its counts, and no word of that is frequent enough to burden one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytide.llm.text import Words, mix, seeds, words
from daytide.session import cut_lineage

END = int(seeds(1, 31)[0])
#: Words with at least this part of all tokens are known to every task.
FREQUENT = 200_000
#: So many of them are common: features reach over other words to these.
COMMON = 1024
#: Bits of a digit, and the most digits; the classes' counts travel to every task.
DIGIT, DEPTH = 4, 5
#: Rows of weights; 16 bits are sorted fastest.
TABLE = 1 << 16
#: Tokens that a task learns from at least, where there are many, and models averaged by one task.
TOKENS, FAN = 1_000_000, 16
BATCH, RATE = 8192, 0.1
#: Bytes of text whose words are counted together, and then learned from or scored in batches.
TEXT_BYTES = 2 << 20
_NODE, _ROW = seeds(2, 41)


@dataclass
class Model:
    keys: np.ndarray  # sorted keys of the frequent words
    counts: np.ndarray
    common: np.ndarray  # whether they are common
    classes: list[np.ndarray]  # per digit, the log count of each class by its parent
    weights: np.ndarray  # hashed features by digits

    def leaf(self, keys: np.ndarray) -> np.ndarray:
        """The last class of each word; its digits are the way there."""
        return keys >> np.uint64(64 - DIGIT * len(self.classes))


def tokens(chunk: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word keys with one end after each row, and the row bounds."""
    bounds = chunk.bounds + np.arange(len(chunk.bounds))
    keys = np.full(bounds[-1], END, np.uint64)
    keys[np.arange(len(chunk.keys)) + chunk.rows()] = chunk.keys
    return keys, bounds


def _histories(keys: np.ndarray, common: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each token, the last word and the latest two common ones, each hashed."""
    place, start = np.arange(len(keys)), np.repeat(bounds[:-1], np.diff(bounds))
    known = np.concatenate([[-1], np.maximum.accumulate(np.where(common, place, -1))])
    recent = known[:-1]
    earlier = np.where(recent >= 0, known[np.maximum(recent, 0)], -1)
    # Places before the text are all alike.
    return [mix(np.where(at >= start, keys[np.maximum(at, 0)], np.uint64(0)) + salt) for at, salt in zip((place - 1, recent, earlier), seeds(3, 43), strict=True)]


def _choices(model: Model, leaf: np.ndarray, histories: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """(digit, chances, rows of weights) of each choice on the way to the words' last classes."""
    for level, classes in enumerate(model.classes):
        rest = DIGIT * (len(model.classes) - level)
        node = leaf >> np.uint64(rest)
        digit = (leaf >> np.uint64(rest - DIGIT)) & np.uint64((1 << DIGIT) - 1)
        salt = (node + np.uint64(1 << (DIGIT * level))) * _NODE
        rows = [(((h + salt) * _ROW) >> np.uint64(48)).astype(np.uint16) for h in histories]
        scores = classes.take(node.astype(np.int64), axis=0)
        for r in rows:
            scores += model.weights.take(r, axis=0)
        # Exponentials of these, and sums of 16, are finite and not zero.
        np.clip(scores, -80, 80, out=scores)
        np.exp(scores, out=scores)
        scores /= scores @ np.ones((1 << DIGIT, 1), np.float32)
        yield digit.astype(np.int64), scores, rows


def _lookup(model: Model, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places among the frequent words, and whether each token is one."""
    at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
    return at, model.keys[at] == keys


def _learn(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = replace(shared.value, weights=shared.value.weights.copy())
        total, seen = np.ones_like(model.weights), 0
        for batch in batches:
            for chunk in words(batch.column("text"), size=TEXT_BYTES):
                keys, bounds = tokens(chunk)
                at, known = _lookup(model, keys)
                histories, leaf = _histories(keys, known & model.common[at], bounds), model.leaf(keys)
                for a in range(0, len(keys), BATCH):
                    part = slice(a, a + BATCH)
                    for digit, slope, features in _choices(model, leaf[part], [h[part] for h in histories]):
                        slope[np.arange(len(digit)), digit] -= 1
                        for f in features:
                            order = np.argsort(f, kind="stable")
                            rows = f[order]
                            first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
                            step, rows = np.add.reduceat(slope.take(order, axis=0), first, axis=0), rows[first]
                            squares = total.take(rows, axis=0)
                            squares += step * step
                            total[rows] = squares
                            step *= RATE
                            step /= np.sqrt(squares, out=squares)
                            model.weights[rows] = model.weights.take(rows, axis=0) - step
                seen += len(keys)
        if seen:
            yield _learned(seen, model.weights)

    return run


def _learned(seen: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["seen", "weights"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model from several, each counting by the tokens it has seen."""
    total, seen = 0.0, 0
    for batch in batches:
        for n, weights in zip(batch.column("seen").to_pylist(), batch.column("weights"), strict=True):
            total, seen = total + np.frombuffer(weights.as_buffer(), np.float32) * float(n), seen + n
    if seen:
        yield _learned(seen, total / seen)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        part, row = TaskContext.get().partitionId() << 40, 0
        counted = np.log10(model.counts + 0.1)
        for batch in batches:
            for chunk in words(batch.column("text"), size=TEXT_BYTES):
                keys, bounds = tokens(chunk)
                at, known = _lookup(model, keys)
                histories, leaf = _histories(keys, known & model.common[at], bounds), model.leaf(keys)
                # A word's chance in its last class is its count's share; the counts of rare words are added later.
                log = -model.classes[-1].ravel()[leaf.astype(np.int64)].astype(np.float64)
                for a in range(0, len(keys), BATCH):
                    own = slice(a, a + BATCH)
                    for digit, chances, _ in _choices(model, leaf[own], [h[own] for h in histories]):
                        log[own] += np.log(np.maximum(chances[np.arange(len(digit)), digit], 1e-30))
                base = np.where(known, counted[at], 0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (log / np.log(10), base, known.astype(np.int64))]
                rare = np.flatnonzero(~known)
                cuts = np.searchsorted(rare, bounds).astype(np.int32)
                lists = pa.ListArray.from_arrays(cuts, pa.array(keys[rare].view(np.int64)))
                rows = batch.slice(chunk.first_row, chunk.n_rows)
                numbers = part + row + np.arange(chunk.n_rows)
                row += chunk.n_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), rows.column("doc_id"), pa.array(np.diff(bounds)), *map(pa.array, sums), lists],
                    ["row", "doc_id", "n_tokens", "log", "base", "n_frequent", "rare"],
                )

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in words(batch.column("text"), size=TEXT_BYTES):
            keys, times = np.unique(tokens(chunk)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["word", "times"])


def _classes(counts: DataFrame, distinct: int) -> list[np.ndarray]:
    """The tree of classes for so many words: the log count of each class, with 0.1 for each word and for an unknown one."""
    depth = min(max((distinct.bit_length() - 1) // DIGIT, 1), DEPTH)
    leaf = F.shiftrightunsigned("word", 64 - DIGIT * depth).alias("leaf")
    found = counts.groupBy(leaf).agg((F.sum("times") + 0.1 * F.count("*")).cast("double").alias("mass")).toArrow()
    mass = np.full(1 << (DIGIT * depth), 0.1)
    mass[found["leaf"].to_numpy()] += found["mass"].to_numpy()
    return [np.log(mass.reshape(1 << (DIGIT * (level + 1)), -1).sum(axis=1)).astype(np.float32).reshape(-1, 1 << DIGIT) for level in range(depth)]


def _fit(texts: DataFrame, counts: DataFrame, total: int, distinct: int) -> Model:
    frequent = counts.filter(F.col("times") * FREQUENT >= total).toArrow()
    keys, times = frequent["word"].to_numpy().view(np.uint64), frequent["times"].to_numpy()
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    common = np.zeros(len(keys), bool)
    common[np.lexsort((keys, -times))[:COMMON]] = True
    model = Model(keys, times, common, _classes(counts, distinct), np.zeros((TABLE, 1 << DIGIT), np.float32))
    tasks, schema = max(total // TOKENS, 8), "seen long, weights binary"
    learned = texts.coalesce(tasks).mapInArrow(_learn(texts.sparkSession.sparkContext.broadcast(model)), schema)
    while tasks > FAN:
        tasks = -(-tasks // FAN)
        learned = learned.repartition(tasks).mapInArrow(_average, schema)
    mean, seen = 0.0, 0
    for row in learned.toLocalIterator():
        mean, seen = mean + np.frombuffer(row.weights, np.float32) * float(row.seen), seen + row.seen
    return replace(model, weights=(mean / seen).astype(np.float32).reshape(model.weights.shape)) if seen else model


def score_likelihood(docs: DataFrame, trains: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those that ``trains`` selects.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words and one end of text; ``n_known`` of them occur in training
    texts, which hold ``train_tokens``.  ``base_score`` is the log10 chance under
    word counts alone, each raised by 0.1, ``score`` that under the model.  A null
    text is empty: its end is its one token.  Rows that repeat a doc_id are scored each.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    texts = rows.filter("trains").select("text")
    counts = cut_lineage(texts.mapInArrow(_count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")))
    facts = counts.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    total, distinct = facts.total, facts.distinct
    if not total:  # nothing to learn from: every token is unknown
        counts = docs.sparkSession.createDataFrame([(int(np.uint64(END).view(np.int64)), 0)], "word long, times long")
    model = _fit(texts, counts, total, distinct)
    scored = cut_lineage(
        rows.select("doc_id", "text").mapInArrow(
            _score(docs.sparkSession.sparkContext.broadcast(model)),
            "row long, doc_id long, n_tokens long, log double, base double, n_frequent long, rare array<long>",
        )
    )
    seldom = counts.filter(F.col("times") * FREQUENT < total)
    rare = scored.select("row", F.explode("rare").alias("word")).join(seldom, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.1)).alias("rare_base"), F.count("times").alias("rare_known"))
    everything = total + 0.1 * (distinct + 1)
    added = F.coalesce("rare_base", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") * int(total > 0) + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + added - F.col("n_tokens") * float(np.log10(everything))).alias("base_score"),
        (F.col("log") + F.col("base") + added).alias("score"),
    )
