"""A Merkle tree over the rows of a dataset, to prove and check each of them.

Documents are the leaves.  Within a language they ascend by doc_id; each run of two
nodes is hashed into one until a single node is left, and the languages' nodes
are reduced in the same way to the root.

Leaves find their places without being sorted.  The ids of a language form a
bitmap of which only the 64-bit words with documents are stored; directories of
counts over ever wider ranges of words tell how many documents lie before a word,
and the word's own bits the rest.  Nodes then meet in arrays of `SLOTS` places,
each reduced by one task at once, and the results fill arrays again.  Languages are
few: their nodes meet on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytide.session import cut_lineage

#: Nodes reduced at once, as a power of two.
LEVELS = 10
SLOTS = 1 << LEVELS
#: Each directory counts documents in ranges 2**STEP times as wide as those of the one below.
WORD, STEP = 6, 12
#: What a leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest() -> Column:
    """The hash of a document: each field as its length in bytes, a colon and its value; null as ``-``."""
    texts = [F.col(name).cast("string") for name in FIELDS]
    written = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _leaves(docs: DataFrame, name: str) -> DataFrame:
    """One hash for each language and doc_id.  ``branch`` sorts languages, null first."""
    branch = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    rows = docs.select(branch.alias("branch"), F.col("doc_id").cast("long"), leaf_digest().alias(name)).filter("doc_id IS NOT NULL")
    return rows.groupBy("branch", "doc_id").agg(F.min(name).alias(name), F.count("*").alias("copies"))


def ranks(rows: DataFrame) -> DataFrame:
    """``rows`` (branch, doc_id) with ``place``, the smaller ids in the branch, and ``total``, all of them."""
    bit = F.col("doc_id").bitwiseAND(F.lit(63)).cast("int")
    keyed = rows.withColumn("word", F.shiftright("doc_id", WORD))
    words = keyed.groupBy("branch", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    words = cut_lineage(words)
    ends = words.agg(F.min("word").alias("first"), F.max("word").alias("last")).first()
    first, widest = ends.first or 0, (ends.last or 0) - (ends.first or 0)
    # Count upwards, until one range holds all: each has at most 2**STEP ranges of the directory below.
    counted = words.select("branch", (F.col("word") - first).alias("range0"), F.bit_count("bits").cast("long").alias("count0"))
    directories, level = [], 0
    while widest or not directories:
        wide = counted.withColumn(f"range{level + 1}", F.shiftright(f"range{level}", STEP))
        inside = Window.partitionBy("branch", f"range{level + 1}").orderBy(f"range{level}")
        directories.append(wide.withColumn(f"before{level}", F.sum(f"count{level}").over(inside) - F.col(f"count{level}")))
        counted = wide.groupBy("branch", f"range{level + 1}").agg(F.sum(f"count{level}").alias(f"count{level + 1}"))
        widest, level = widest >> STEP, level + 1
    # Then add up what lies before, from the widest ranges down to the words.
    found = counted.select("branch", f"range{level}", F.col(f"count{level}").alias("total"), F.lit(0).cast("long").alias("before"))
    while directories:
        level -= 1
        entries = directories.pop().join(found, ["branch", f"range{level + 1}"])
        found = entries.select("branch", f"range{level}", "total", (F.col("before") + F.col(f"before{level}")).alias("before"))
    places = words.join(found.withColumn("word", F.col("range0") + first).drop("range0"), ["branch", "word"])
    smaller = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    place = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(smaller))
    return keyed.join(places, ["branch", "word"]).withColumn("place", place).drop("word", "bits", "before")


def reduce_slots(nodes: list[str], whole: bool) -> tuple[str, list[list[str]]]:
    """The node above ``nodes`` and all levels below it.

    A ``whole`` tree ends with its only node; part of a larger one always rises `LEVELS` levels.
    """
    levels = [nodes]
    while len(nodes) > 1 if whole else len(levels) <= LEVELS:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels.pop()[0], levels


def siblings(levels: list[list[str]], slot: int) -> tuple[list[str], list[str]]:
    """What stands before and after the node of ``slot`` in its run, level by level."""
    before, after = [], []
    for nodes in levels:
        odd = slot % 2
        before.append(nodes[slot - 1] if odd else "")
        after.append(nodes[slot + 1] if not odd and slot + 1 < len(nodes) else "")
        slot //= 2
    return before, after


def fold(node: str, before: list[str], after: list[str]) -> str:
    """The root that ``node`` leads to with its siblings."""
    for left, right in zip(before, after, strict=True):
        node = digest(left, node, right)
    return node


def _arrays(nodes: DataFrame, tasks: int, *own: str) -> DataFrame:
    """Nodes (branch, total, place, node) gathered in arrays of `SLOTS` places; ``total`` counts this height's nodes."""
    slots = F.array_sort(F.collect_list(F.struct("place", "node", *own)))
    dealt = nodes.withColumn("above", F.shiftright("place", LEVELS)).repartition(tasks, "branch", "above")
    return dealt.groupBy("branch", "above").agg(F.max("total").alias("total"), slots.alias("slots"))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node above each array."""
    for batch in batches:
        slots, total = batch.column("slots"), batch.column("total").to_pylist()
        tops = [reduce_slots(slots[i].values.field("node").to_pylist(), total[i] <= SLOTS)[0] for i in range(len(total))]
        above = pa.array([-(-n // SLOTS) for n in total], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("branch"), above, batch.column("above"), pa.array(tops, pa.string())], ["branch", "total", "place", "node"])


def _path_array(before: list[list[str]], after: list[list[str]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, before)]).astype(np.int32)
    flat = [pa.array([x for row in rows for x in row], pa.string()) for rows in (before, after)]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(flat, ["before", "after"]))


def _paths(own: tuple[str, ...]):
    """Every node of each array with its siblings up to the root and its ``own`` fields."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                slots, upper = batch.column("slots")[i].values, batch.column("path")[i].as_py()
                nodes = slots.field("node").to_pylist()
                _, levels = reduce_slots(nodes, batch.column("total")[i].as_py() <= SLOTS)
                up = [step["before"] for step in upper], [step["after"] for step in upper]
                beside = [siblings(levels, slot) for slot in range(len(nodes))]
                path = _path_array([b + up[0] for b, _ in beside], [a + up[1] for _, a in beside])
                branch, subroot = (pa.repeat(batch.column(name)[i], len(nodes)) for name in ("branch", "subroot"))
                yield pa.RecordBatch.from_arrays(
                    [branch, slots.field("place"), slots.field("node"), path, subroot, *map(slots.field, own)],
                    ["branch", "place", "node", "path", "subroot", *own],
                )

    return run


def _with_paths(arrays: DataFrame, above: DataFrame, tasks: int, own: tuple[str, ...] = ()) -> DataFrame:
    """Nodes of ``arrays`` with their paths, given those of the nodes above them (branch, above, path, subroot)."""
    joined = arrays.join(above, ["branch", "above"]).repartition(tasks, "branch", "above")
    types = "".join(f", {name} {'string' if name == 'found' else 'long'}" for name in own)
    return joined.mapInArrow(_paths(own), f"branch string, place long, node string, path {_PATH}, subroot string{types}")


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The root that each leaf leads to as it was found."""
    for batch in batches:
        steps = batch.column("path")
        before, after = (steps.flatten().field(name).to_pylist() for name in ("before", "after"))
        ends = np.cumsum([0, *pc.list_value_length(steps).to_pylist()]).tolist()
        leaves = batch.column("found").to_pylist()
        roots = [None if leaf is None else fold(leaf, before[a:b], after[a:b]) for leaf, a, b in zip(leaves, ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.string())], [*batch.schema.names, "folded_root"])


def manifest(docs: DataFrame, copy: DataFrame | None = None) -> DataFrame:
    """A leaf for each document of ``docs`` (doc_id, source, lang, n_chars, text), with its proof.

    Returns ``doc_id, lang, copies, leaf, subroot, root, path, folded_root, verified``.
    ``path`` lists the siblings ``(before, after)`` of the leaf, then of the node above
    it, up to the root.  ``folded_root`` is the root to which the path leads from the
    document as ``copy``, a later copy of the table, has it (by default ``docs``
    itself); ``verified`` tells whether that is the manifest's root.  A document that
    ``copy`` lacks in its language has no folded root and is not verified.

    Rows that repeat both lang and doc_id share a leaf, the smallest of their hashes,
    and one row of the result; ``copies`` counts them.  Rows without a doc_id have no
    place in the tree and are left out.  Other columns don't matter.
    """
    leaves = _leaves(docs, "node")
    if copy is None:
        leaves = leaves.withColumn("found", F.col("node"))
    else:
        leaves = leaves.join(_leaves(copy, "found").drop("copies"), ["branch", "doc_id"], "left")
    placed = cut_lineage(ranks(cut_lineage(leaves)))
    size = placed.agg(F.count("*").alias("n"), F.max("total").alias("largest")).first()
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, size.n >> 16)
    nodes, largest, heights, own = placed, size.largest or 0, [], ("doc_id", "copies", "found")
    while True:
        heights.append(cut_lineage(_arrays(nodes, tasks, *(own if not heights else ()))))
        nodes = heights[-1].select("branch", "total", "above", "slots").mapInArrow(_tops, "branch string, total long, place long, node string")
        if largest <= SLOTS:
            break
        largest = -(-largest // SLOTS)
    tops = sorted((row.branch.encode(), row.branch, row.node) for row in nodes.collect())
    root, levels = reduce_slots([node for *_, node in tops], True) if tops else (None, [])
    paths = [list(zip(*siblings(levels, i), strict=True)) for i in range(len(tops))]
    above = docs.sparkSession.createDataFrame(
        [(branch, 0, path, node) for (_, branch, node), path in zip(tops, paths, strict=True)], f"branch string, above long, path {_PATH}, subroot string"
    )
    for arrays in reversed(heights[1:]):
        above = _with_paths(arrays, above, tasks).select("branch", F.col("place").alias("above"), "path", "subroot")
    proofs = _with_paths(heights[0], above, tasks, own).select("doc_id", "branch", "copies", "node", "found", "subroot", "path")
    folded = proofs.mapInArrow(
        _folded, f"doc_id long, branch string, copies long, node string, found string, subroot string, path {_PATH}, folded_root string"
    )
    whole = F.lit(root).cast("string")
    return folded.select(
        "doc_id", F.expr("CASE WHEN branch <> '' THEN substring(branch, 2) END").alias("lang"), "copies", F.col("node").alias("leaf"),
        "subroot", whole.alias("root"), "path", "folded_root", F.coalesce(F.col("folded_root") == whole, F.lit(False)).alias("verified"),
    )


def proof_digest(path: Column) -> Column:
    """One hash over all siblings of a ``path``, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
