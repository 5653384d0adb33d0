"""Near-duplicate documents by fast similarity sketches.

A sketch has a fixed number of bins.  In each round every shingle is hashed to
one bin and to a value; a bin keeps the smallest value, and values of earlier
rounds are always smaller.  A document stops after the round that fills its
last bin.  The second half of the rounds names its bin directly, so every
bin fills.  Bins of two sketches agree with the probability of the sets'
similarity, as with classic MinHash, at the cost of a few hashes per shingle.

Bins are banded; documents that agree in a whole band are candidates, and each
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytide.llm.text import distinct, mix, seeds, shingles, words
from daytide.session import cut_lineage

BINS, BAND = 240, 6
BLOCK = 256
#: Links in one part of the components' state.
PART_ROWS = 200_000
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(keys: np.ndarray, bounds: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values for each set of keys; empty sets keep the largest value."""
    n = len(bounds) - 1
    out = np.full(n * bins, _EMPTY, np.uint64)
    base = np.repeat(np.arange(n) * bins, np.diff(bounds))
    for turn, seed in enumerate(seeds(2 * bins, 11)):
        if not len(keys):
            break
        value = mix(keys ^ seed)
        chosen = (value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(out, base + chosen, (np.uint64(turn) << np.uint64(54)) | (value >> np.uint64(10)))
        open_rows = (out.reshape(n, bins) == _EMPTY).any(axis=1)
        going = open_rows[base // bins]
        if not going.all():
            keys, base = keys[going], base[going]
    return out.reshape(n, bins)


def band_keys(sketches: np.ndarray, band: int = BAND) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    n, bins = sketches.shape
    parts = mix(sketches).reshape(n, bins // band, band)
    return mix((parts * seeds(band, 13)).sum(axis=2, dtype=np.uint64) + seeds(bins // band, 17)).view(np.int64)


def _set_keys(keys: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """A 16-byte key of each set, the same for equal sets; None for the empty set."""
    halves = []
    for seed in seeds(2, 19):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys ^ seed), dtype=np.uint64)])
        halves.append(mix(sums[bounds[1:]] - sums[bounds[:-1]]))
    packed = np.stack(halves, axis=1).tobytes()
    return [packed[16 * i : 16 * i + 16] if b > a else None for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]


def _sketch_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words(batch.column("text")):
                keys, bounds = distinct(*shingles(chunk, size))
                bands = band_keys(sketch(keys, bounds))
                ids = batch.column("doc_id").slice(chunk.first_row, chunk.n_rows)
                sets = pa.array(_set_keys(keys, bounds), pa.binary())
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.ravel())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(bounds)), sets, lists], ["doc_id", "n_shingles", "set_key", "bands"]
                )

    return run


def _set_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words(batch.column("text")):
                keys, bounds = distinct(*shingles(chunk, size))
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), keys.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(_set_keys(keys, bounds), pa.binary()), lists], ["node", "shingles"])

    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                a, b = (batch.column(c)[i].values.to_numpy() for c in ("left_set", "right_set"))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right_set"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "left_set", "right_set")
    return joined.mapInArrow(_similar(percent), "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each turn takes the smallest component among the neighbours and then that
    component's own one, so long chains close in few turns.  The state lies in as
    few parts as its size allows, as each turn writes all of them anew.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    parts = 1 + both.count() // PART_ROWS
    both = both.coalesce(parts)
    state = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    state = cut_lineage(state.select("node", F.least("node", "low").alias("component")).coalesce(parts))
    while True:
        near = both.join(state, both.b == state.node).groupBy("a").agg(F.min("component").alias("low"))
        hooked = state.join(near, state.node == near.a, "left").select(
            "node", F.col("component").alias("before"), F.least("component", "low").alias("component")
        )
        up = state.select(F.col("node").alias("component"), F.col("component").alias("above"))
        moved = cut_lineage(
            hooked.join(up, "component").select("node", "before", F.least("component", "above").alias("component")).coalesce(parts)
        )
        state = moved.select("node", "component")
        if moved.filter("component <> before").isEmpty():
            return state


def _length_fits(percent: int) -> Column:
    """Sets of such different sizes that they can't be similar are no candidates."""
    return F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent


def _links_between(shared: DataFrame, state: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one bucket that are in different components."""
    placed = shared.join(state, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    marks = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"mark{k}") for k in (2, 3)]
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("members"), *marks)
    still_open = (
        parts.groupBy("bucket").agg(
            F.sum("members").alias("members"), F.bit_xor("mark2").alias("mark2"), F.bit_xor("mark3").alias("mark3"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
        # Bands often repeat the same bucket; one of each is enough.
        .groupBy("members", "mark2", "mark3").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    members = placed.join(still_open, "bucket").withColumn("block", block)
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component"
    )
    keys = ["bucket", "low", "high"]
    dealt = dealt.join(sets, "node").repartition(*keys).sortWithinPartitions(*keys)
    return dealt.select(*keys, "block", "node", "component", "shingles").mapInArrow(_compare(percent), "a binary, b binary").distinct()


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in sorted batches."""
    held, last = [], None
    for batch in batches:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(max(batch.num_rows - 1, 0), bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["bucket", "low", "high"]):
            group = group.combine_chunks()
            low, high = group["low"][0].as_py(), group["high"][0].as_py()
            block = group["block"].to_numpy()
            component = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
            lists = group["shingles"].combine_chunks()
            size = lists.value_lengths().to_numpy()
            found, numbers = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(size)])
            left, right = [], []
            for i in np.flatnonzero(block == low):
                open_to = component != component[i]
                open_to &= (block == high) if low != high else (np.arange(len(size)) > i)
                open_to &= 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
                if open_to.any():
                    own = np.zeros(len(found), np.int64)
                    own[numbers[starts[i] : starts[i + 1]]] = 1
                    common = np.add.reduceat(own[numbers], starts[:-1])
                    linked = np.flatnonzero(open_to & (100 * common >= percent * (size + size[i] - common)))
                    left += [i] * len(linked)
                    right += linked.tolist()
            if left:
                nodes = group["node"].combine_chunks()
                yield pa.RecordBatch.from_arrays([nodes.take(pa.array(left)), nodes.take(pa.array(right))], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The class of near duplicates of each row of ``docs`` (doc_id, text).

    Returns ``doc_id, n_shingles, component_id, kept``.  Documents are linked
    when their distinct shingles of ``size`` words overlap by ``percent`` of the
    union; ``component_id`` is the smallest doc_id that links reach.  Rows
    without words are linked with nothing.  A null doc_id never names a class
    that has another one.  Rows that repeat a doc_id each get a result, and all
    of them are kept where that doc_id is its class's.

    Equal sets are joined first, so copies cost one comparison in all.  In each
    bucket every set is then compared with one pivot, which settles most groups
    at one comparison a member.  Buckets that still hold several components are
    compared in full between those, in blocks of bounded size spread over the
    tasks.  No link is lost, and only links leave the tasks.
    """
    rows = cut_lineage(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _sketch_batches(size), "doc_id long, n_shingles long, set_key binary, bands array<long>"
        )
    )
    nodes = rows.filter("set_key is not null").groupBy(F.col("set_key").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    buckets = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    pivots = buckets.groupBy("bucket").agg(
        F.min(F.struct("node", "n")).alias("pivot"), F.count("*").alias("members")
    ).filter("members > 1")
    shared = cut_lineage(buckets.join(pivots, "bucket").select("bucket", "node", "n", "pivot"))
    first = (
        shared.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("pivot.node").alias("b"), F.col("pivot.n").alias("n_b"))
        .filter("a <> b").filter(_length_fits(percent)).select("a", "b").distinct()
    )
    wanted = nodes.join(shared.select("node").distinct(), "node").select("doc_id").distinct()
    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = known.join(wanted, known.doc_id.eqNullSafe(wanted.doc_id), "left_semi")
    sets = cut_lineage(
        texts.select("text").mapInArrow(_set_batches(size), "node binary, shingles array<long>")
        .filter("node is not null").dropDuplicates(["node"])
    )
    links = cut_lineage(_confirm(first, sets, percent))
    state = components(links)

    more = cut_lineage(_links_between(shared, state, sets, percent))
    if not more.isEmpty():
        state = components(more.union(state.filter("node <> component")))

    labels = nodes.select("node", "doc_id").join(state, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = labels.join(lowest, "component").select(F.col("node").alias("set_key"), "component_id")
    return rows.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
