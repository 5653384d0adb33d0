"""Packing documents into fixed-length token sequences: concatenate and cut.

All documents form one stream of tokens.  Each partition counts its own tokens;
prefix sums over the partitions' totals then place every document in the
stream, and windows of fixed length cut it.  A document that crosses a window
gives one piece on each side.  No row moves between tasks.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.session import cut_lineage

END_OF_TEXT = 1
#: Strings that stand for one token; rank files don't list them.
SPECIAL = {"<|endoftext|>": 50256}
#: Bytes of text that are encoded together, in which each part is encoded once.
CHUNK_BYTES = 2_000_000
#: Contractions, words, numbers and other signs with one space before, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts in which no white space follows another but a carriage return; it needs no look ahead.
SIMPLE_PATTERN = PATTERN.replace(r"\s+(?!\S)", r"\r")
#: White space, and some control characters that others count as such.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
#: A space inside longer white space, or a special string: such texts are not taken apart.
_WHOLE = rf"{_SPACE} (?:{_SPACE}|\z)|" + "|".join(map(re.escape, SPECIAL))
#: Parts that can't stand between carriage returns without changing their tokens.
_ALONE = rf"\A\z|\r|\A{_SPACE}|{_SPACE}\z|{_SPACE}{_SPACE}"

_SPECIAL = re.compile("(" + "|".join(map(re.escape, SPECIAL)) + ")")


class Encoder:
    """Byte-pair ids of whole texts, as unsigned 32-bit little-endian bytes.

    A space always begins a new part of a text unless it stands inside longer
    white space.  So texts without such spots are taken apart at their spaces, and
    each different part of many texts is encoded once; the others are encoded in one go.
    """

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._simple = tiktoken.Encoding("simple", pat_str=SIMPLE_PATTERN, mergeable_ranks=table, special_tokens={})
        self._return = self._encoding.encode_ordinary("\r")[0]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), "<u4")

    def _whole(self, text: str) -> bytes:
        parts = _SPECIAL.split(text)
        return b"".join([(np.array([SPECIAL[part]], "<u4") if i % 2 else self._ids(part)).tobytes() for i, part in enumerate(parts)])

    def _each(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a space and each part, one after the other, and how many each has."""
        alone = pc.match_substring_regex(parts, _ALONE)
        others = parts.filter(pc.invert(alone))
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(others)], pa.int32()), others), "\r ")[0].as_py()
        joined = np.array(self._simple.encode_ordinary(f" {text}\r"), "<u4")
        ends = np.flatnonzero(joined == self._return)
        singles = [self._ids(" " + part) for part in parts.filter(alone).to_pylist()]
        alone = alone.to_numpy(zero_copy_only=False)
        starts, counts = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        if len(others):
            starts[~alone] = np.r_[0, ends[:-1] + 1]
            counts[~alone] = ends - starts[~alone]
        counts[alone] = [len(ids) for ids in singles]
        starts[alone] = len(joined) + np.cumsum(counts[alone]) - counts[alone]
        return _spans(np.concatenate([joined, *singles]), starts, counts), counts

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, a null one being empty; special strings in them become their tokens."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _WHOLE)
        split = pc.split_pattern(texts.filter(pc.invert(whole)), " ")
        taken = iter(self._taken_apart(split) if len(split) else [])
        return [self._whole(text.as_py()) if one else next(taken) for text, one in zip(texts, whole.to_pylist(), strict=True)]

    def _taken_apart(self, texts: pa.ListArray) -> list[bytes]:
        """The ids of texts given as their parts."""
        bounds = texts.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        parts = texts.flatten()
        firsts = [self._ids(part) for part in parts.take(pa.array(bounds[:-1])).to_pylist()]
        coded = parts.dictionary_encode()
        ids, counts = self._each(coded.dictionary)
        # No space stands before a text's first part, so it has ids of its own.
        number = coded.indices.to_numpy().astype(np.int64)
        number[bounds[:-1]] = len(counts) + np.arange(len(firsts))
        ids, counts = np.concatenate([ids, *firsts]), np.concatenate([counts, [len(first) for first in firsts]])
        starts = np.cumsum(counts) - counts
        data = _spans(ids, starts[number], counts[number]).tobytes()
        ends = 4 * np.r_[0, np.cumsum(counts[number])][bounds]
        return [data[a:b] for a, b in itertools.pairwise(ends.tolist())]

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return self.encode_all(pa.array([text], pa.string()))[0]


def _spans(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The spans of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(counts)
    places = np.repeat(starts - ends + counts, counts)
    places += np.arange(len(places))
    return values[places]


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``CHUNK_BYTES`` of text each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(size // CHUNK_BYTES)) + 1
    for first, last in itertools.pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield batch.slice(first, last - first)


def read_ranks(path: str | None = None) -> bytes:
    """The byte-pair rank file at ``path``, by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _encode(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = Encoder(ranks), TaskContext.get().partitionId(), 0
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for rows in _chunks(batch):
                ids = [x + end for x in encoder.encode_all(rows.column("text"))]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                starts = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(counts),
                     pa.array([_narrow(x) for x in ids], pa.binary())],
                    ["doc_id", "part", "start", "tokens", "ids"],
                )

    return run


def _narrow(ids: bytes) -> bytes:
    """Two bytes an id where all fit; a leading byte tells the width."""
    wide = np.frombuffer(ids, "<u4")
    return b"\2" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\4" + ids


def _widen(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, f"<u{ids[0]}", offset=1).astype("<u4")


def _cut(before: dict[int, int], length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                part, start, tokens = (rows.column(c).to_numpy() for c in ("part", "start", "tokens"))
                begin = start + np.array([before[p] for p in part.tolist()], np.int64)
                windows = (begin + tokens - 1) // length - begin // length + 1
                row = np.repeat(np.arange(len(part)), windows)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                window = begin[row] // length + nth
                low = np.maximum(window * length, begin[row])
                high = np.minimum((window + 1) * length, begin[row] + tokens[row])
                ids = [_widen(x) for x in rows.column("ids").to_pylist()]
                own = low - begin[row]
                pieces = [ids[r][a : a + n].tobytes() for r, a, n in zip(row, own, high - low, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), pa.array(own), pa.array(high - low), pa.array(tokens[row]),
                     pa.array(window), pa.array(low - window * length), pa.array(pieces, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return run


def pack(docs: DataFrame, ranks: bytes, length: int = 2048) -> DataFrame:
    """Pieces of documents (doc_id, text) in sequences of ``length`` tokens.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``:
    ``ids`` (unsigned 32-bit, little-endian) are the document's tokens from
    ``start`` on and lie at ``offset`` of their sequence.  Each document ends
    with token 1; a null or empty text is that token alone.  Only the last
    sequence may be short.  Rows that repeat a doc_id are packed each.
    """
    encoded = cut_lineage(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _encode(ranks), "doc_id long, part int, start long, tokens long, ids binary"
        )
    )
    # One total a partition: a list as long as the job has tasks.
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    before, total = {}, 0
    for row in totals:
        before[row.part] = total
        total += row.tokens
    return encoded.mapInArrow(
        _cut(before, length),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def sequences(pieces: DataFrame, length: int = 2048, pad: int = 0) -> DataFrame:
    """(sequence_id, ids array, tokens) with pieces joined in order; short sequences are padded to ``length``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(ordered, F.lit(b""), lambda left, piece: F.concat(left, piece["ids"]))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x, "<u4").astype(np.int64) for x in batch.column("ids").to_pylist()]
            full = [np.pad(x, (0, length - len(x)), constant_values=pad) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequence_id"), pa.array(full, pa.list_(pa.int64())), pa.array([len(x) for x in ids], pa.int64())],
                ["sequence_id", "ids", "tokens"],
            )

    joined = pieces.groupBy("sequence_id").agg(whole.alias("ids"))
    return joined.mapInArrow(unpack, "sequence_id long, ids array<long>, tokens long")
