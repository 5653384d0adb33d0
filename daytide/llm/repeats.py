"""Removal of long passages that occur more than once, byte by byte.

Equal strings of ``length`` bytes select the same anchor: the smallest hash
among their runs of `ANCHOR` bytes.  Only strings around a repeated anchor can
be repeated, and only with each other and at the same distance from it.  So
texts are cut into the fragments around repeated anchors, and each anchor's
fragments form a collection of short strings that is aligned at the anchor.

Each collection's order is built column by column from the right.  A round
inserts one symbol of every fragment: the suffixes are re-sorted stably by that
symbol, and the common prefix of new neighbours is one more than the least
between their old places.  A neighbour with ``length`` symbols in common proves
a repeat.  With the fragments aligned, a round needs the last column only, so
collections are read once, in sequence, from Spark's sorted shuffle files.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytide.llm.text import Words, _power_tables, chunks, mix, seeds, words
from daytide.session import cut_lineage

ANCHOR = 64
#: Fragments of an anchor that are ordered in one task; more are compared by the hash of each string.
GROUP = 20_000
BATCH = 20_000
_SYMBOL = seeds(256, 23)
_FAR = np.uint64(0xFFFFFFFFFFFFFFFF)


def _run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` bytes."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOL[data] * power[: len(data)], out=sums[1:])
    n = len(data) - size + 1
    return mix((sums[size:] - sums[:n]) * inverse[:n])


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, _FAR, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, key, place, first, last): strings that start at ``first`` to ``last`` select the anchor at ``place``."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    hashes = _run_hashes(data, ANCHOR)
    low = np.uint64(0xFFFFFFFF)
    chosen = _window_min((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - ANCHOR + 1) & low
    row = np.searchsorted(offsets, np.arange(len(chosen)), "right") - 1
    starts = np.flatnonzero(np.arange(len(chosen)) + length <= offsets[row + 1])
    place, row = chosen[starts].astype(np.int64), row[starts]
    change = np.flatnonzero(np.diff(place, prepend=-1))
    ends = np.append(change[1:], len(starts)) - 1
    own, begin = row[change], offsets[row[change]]
    return own, hashes[place[change]].view(np.int64), place[change] - begin, starts[change] - begin, starts[ends[: len(change)]] - begin


_ANCHORS = "array<struct<anchor: bigint, place: bigint, first: bigint, last: bigint>>"


def _anchor_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column("text"), 1 << 18):
                row, *fields = find_anchors(data, offsets, length)
                structs = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["anchor", "place", "first", "last"])
                lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(offsets))).astype(np.int32), structs)
                rows = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([rows.column("text_key"), rows.column("row_key"), lists], ["text_key", "row_key", "anchors"])

    return run


_ADDED = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]
)
_FRAGMENTS = "text_key binary, anchor long, place long, first long, last long, fragment binary"


def _fragments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column("text")[i].as_buffer()
                anchors = batch.column("anchors")[i].values
                first, last = anchors.field("first").to_numpy(), anchors.field("last").to_numpy()
                cut = [text[a : b + length].to_pybytes() for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                keys = pa.array([batch.column("text_key")[i].as_py()] * len(cut), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [keys, *(anchors.field(k) for k in ("anchor", "place", "first", "last")), pa.array(cut, pa.binary())],
                    ["text_key", "anchor", "place", "first", "last", "fragment"],
                )

    return run


def repeated_starts(group: np.ndarray, lead: np.ndarray, fragments: list[bytes], length: int) -> np.ndarray:
    """For each fragment (row) and distance before its anchor (column): does the string that starts there occur again?

    ``group`` ascends; fragments are compared within a group only.
    """
    m, reach = len(group), length - ANCHOR + 1
    width = reach - 1 + length
    columns = np.full((width, m), 256, np.uint16)
    for i, fragment in enumerate(fragments):
        at = reach - 1 - lead[i]
        columns[at : at + len(fragment), i] = np.frombuffer(fragment, np.uint8)
    order, common = np.arange(m), np.zeros(m + 1, np.int32)
    group = np.unique(group, return_inverse=True)[1].astype(np.int64) * 257
    found = np.zeros((m, reach), bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column, order]
        key = group[order] + symbols
        to = np.argsort(key, kind="stable")
        key = key[to]
        same = np.flatnonzero((key[1:] == key[:-1]) & (symbols[to][1:] != 256)) + 1
        fresh = np.zeros(m + 1, np.int32)
        if len(same):
            between = np.stack([to[same - 1] + 1, to[same] + 1], axis=1).ravel()
            fresh[same] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[to], fresh
        if column < reach:
            long = common >= length
            found[order[long[:-1] | long[1:]], reach - 1 - column] = True
    return found


def _order_groups(length: int):
    def spans(rows: pa.Table) -> pa.RecordBatch:
        place, first = rows["place"].to_numpy(), rows["first"].to_numpy()
        found = repeated_starts(rows["anchor"].to_numpy(), place - first, rows["fragment"].to_pylist(), length)
        # Reversed, columns ascend with the start; a run of starts is one span.
        starts = np.pad(found[:, ::-1], ((0, 0), (1, 1))).astype(np.int8)
        change = np.diff(starts, axis=1)
        row, low = np.nonzero(change == 1)
        high = np.nonzero(change == -1)[1]
        begin = place[row] - (length - ANCHOR)
        keys = rows["text_key"].combine_chunks().take(pa.array(row))
        return pa.RecordBatch.from_arrays([keys, pa.array(begin + low), pa.array(begin + high - 1 + length)], ["text_key", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BATCH:
                continue
            rows = pa.Table.from_batches(held)
            anchors = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
            if cut:
                yield spans(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if held:
            yield spans(pa.Table.from_batches(held))

    return run


def _hash_starts(length: int):
    """One row for each string of a fragment: its hash in two halves and where it starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                hashes = _run_hashes(np.frombuffer(batch.column("fragment")[i].as_py(), np.uint8), length).view(np.int64)
                start = batch.column("first")[i].as_py() + np.arange(len(hashes))
                keys = pa.array([batch.column("text_key")[i].as_py()] * len(hashes), pa.binary())
                anchor = pa.array(np.full(len(hashes), batch.column("anchor")[i].as_py()))
                yield pa.RecordBatch.from_arrays([keys, anchor, pa.array(hashes), pa.array(start)], ["text_key", "anchor", "string", "low"])

    return run


def _cut_out(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed, and what is kept of ``text``."""
    kept, end, removed, count = [], 0, 0, 0
    for low, high in sorted(spans):
        if low > end or not count:
            kept.append(text[end:low])
            removed, count = removed + high - low, count + 1
        elif high > end:
            removed += high - end
        end = max(end, high)
    kept.append(text[end:])
    return removed, count, b"".join(kept)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            rows = batch.slice(first, 500)
            texts = [x or b"" for x in pc.struct_field(rows.column("row"), "text").cast(pa.binary()).to_pylist()]
            out = []
            for text, copied, spans in zip(texts, rows.column("copied").to_pylist(), rows.column("spans").to_pylist(), strict=True):
                found = [(0, len(text))] if copied else [(s["low"], s["high"]) for s in spans or ()]
                out.append((len(text), *(_cut_out(text, found) if found else (0, 0, text))))
            size, removed, count, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(size), pa.array(removed), pa.array(count), pa.array(kept, pa.binary())],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.unhex(F.md5(text)).alias("text_key"), F.xxhash64(F.col("doc_id").cast("long")).alias("row_key"), text.alias("text"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(text_key, row_key, spans): for each distinct text with repeats, the byte spans that repeated strings cover."""
    keyed = _keyed(docs).filter(F.length("text") >= length)
    marked = keyed.mapInArrow(_anchor_batches(length), f"text_key binary, row_key long, anchors {_ANCHORS}")
    # Copies of a text need one look; that they are copies is known from their number.
    texts = cut_lineage(
        marked.groupBy("text_key").agg(F.min("row_key").alias("row_key"), F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
    )
    anchors = texts.select("text_key", "row_key", F.inline("anchors"))
    counts = anchors.groupBy("anchor").agg(F.count("*").alias("fragments")).filter("fragments > 1")
    large = F.col("fragments") > GROUP

    def fragments(some: DataFrame) -> DataFrame:
        wanted = (
            anchors.join(some, "anchor").groupBy("text_key", "row_key")
            .agg(F.collect_list(F.struct("anchor", "place", "first", "last")).alias("anchors"))
        )
        texts = keyed.join(wanted, ["text_key", "row_key"]).select("text_key", "text", "anchors")
        return texts.mapInArrow(_fragments(length), _FRAGMENTS)

    found = (
        fragments(counts.filter(~large)).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_order_groups(length), "text_key binary, low long, high long")
    )
    if not counts.filter(large).isEmpty():
        strings = fragments(counts.filter(large)).mapInArrow(_hash_starts(length), "text_key binary, anchor long, string long, low long")
        again = strings.groupBy("anchor", "string").agg(F.count("*").alias("places")).filter("places > 1").select("anchor", "string")
        found = found.union(strings.join(again, ["anchor", "string"]).select("text_key", "low", (F.col("low") + length).alias("high")))
    spans = found.groupBy("text_key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    return texts.select("text_key", "row_key", "copies").join(spans, "text_key", "left").filter("copies > 1 or spans is not null").select(
        "text_key", "row_key", F.when(F.col("copies") == 1, F.col("spans")).alias("spans")
    )


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` (doc_id, text and any more) without the bytes that repeated strings cover.

    Adds ``n_bytes, n_removed, n_spans`` and ``kept``, the remaining UTF-8 bytes
    joined; these take the place of columns with such names.  A byte goes if some string of ``length`` bytes that covers it also
    starts elsewhere, in the same text or another; all places of a passage go, so
    texts that exist twice and have ``length`` bytes are emptied.  Null is an
    empty text.  Rows that repeat a doc_id are documents of their own.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    spans = cut_lineage(repeated_spans(docs, length)).select("text_key", "spans", F.isnull("spans").alias("copied"))
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    cut = rows.join(spans, "text_key", "left").select("row", "copied", "spans").mapInArrow(_cut_batches, T.StructType([T.StructField("row", docs.schema), *_ADDED]))
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in _ADDED.names]
    return cut.select(*kept, *_ADDED.names)


#: Bytes that stand for a word when runs of words are compared.
CODE = 4


def _codes(chunk: Words) -> list[bytes]:
    """Each row's words, by `CODE` bytes each."""
    data = (chunk.keys >> np.uint64(32)).astype("<u4").tobytes()
    ends = (CODE * chunk.bounds).tolist()
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _code_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in words(batch.column("text")):
            ids = batch.column("doc_id").slice(chunk.first_row, chunk.n_rows)
            yield pa.RecordBatch.from_arrays([ids, pa.array(_codes(chunk), pa.binary())], ["doc_id", "text"])


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the key under which `repeated_spans` knows their words."""
    for batch in batches:
        for chunk in words(pc.struct_field(batch.column("row"), "text")):
            rows = batch.column("row").slice(chunk.first_row, chunk.n_rows)
            yield pa.RecordBatch.from_arrays([rows, pa.array([md5(code).digest() for code in _codes(chunk)], pa.binary())], ["row", "text_key"])


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in words(pc.struct_field(batch.column("row"), "text")):
            rows = batch.slice(chunk.first_row, chunk.n_rows)
            texts, counts = [], []
            for i, (copied, spans) in enumerate(zip(rows.column("copied").to_pylist(), rows.column("spans").to_pylist(), strict=True)):
                low, high = chunk.bounds[i : i + 2].tolist()
                found = [(0, high - low)] if copied else [(-(-s["low"] // CODE), s["high"] // CODE) for s in spans or ()]
                begin, end = chunk.offsets[i : i + 2].tolist()
                places = [(int(chunk.starts[low + a]) - begin, int(chunk.stops[low + b - 1]) - begin) for a, b in found if b > a]
                texts.append(_cut_out(chunk.data[begin:end].tobytes(), places)[2] if places else None)
                counts.append(len(set().union(*(range(a, b) for a, b in found))))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["row", "cut", "n_cut_words"]
            )


def remove_repeated_words(docs: DataFrame, length: int = 51) -> DataFrame:
    """``docs`` (doc_id, text and any more) without passages of ``length`` words or more that occur more than once.

    Case and the white space between words don't matter.  Each word is written as a
    few bytes of its hash, and the strings of ``length`` such words are searched as
    :func:`remove_repeats` does, so neighbouring repeats of fewer words stay.  All
    places of a passage go.  Adds ``n_cut_words``, in place of a column with that name.
    Null texts stay null, and rows that repeat a doc_id are documents of their own.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    coded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_code_batches, "doc_id long, text binary")
    spans = cut_lineage(repeated_spans(coded, CODE * length)).select("text_key", "spans", F.isnull("spans").alias("copied"))
    row = T.StructField("row", docs.schema)
    keyed = docs.select(F.struct("*").alias("row")).mapInArrow(_key_batches, T.StructType([row, T.StructField("text_key", T.BinaryType())]))
    cut = keyed.join(spans, "text_key", "left").select("row", "copied", "spans").mapInArrow(
        _cut_words, T.StructType([row, T.StructField("cut", T.StringType()), T.StructField("n_cut_words", T.LongType())])
    )
    kept = [F.coalesce("cut", "row.text").alias("text") if n == "text" else F.col("row")[n].alias(n) for n in docs.columns if n != "n_cut_words"]
    return cut.select(*kept, "n_cut_words")
