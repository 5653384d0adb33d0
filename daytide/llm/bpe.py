"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

The bytes of many words lie in one flat array of symbols.  Each round looks up
all neighbouring symbols among the sorted keys of the mergeable pairs and merges
the pairs of lowest rank, in every word at once.

A long word is cut into blocks of as many symbols as the longest token has bytes.
A merge can't reach beyond the next block, so a block merges as soon as no
neighbour holds a lower rank; a word of any length thus takes few rounds.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, words, numbers and other signs with one space before, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words kept with their ids, and words looked up at a time.
CACHED_WORDS, BATCH_WORDS = 700_000, 400_000
#: Characters split, and rows encoded, at a time.
WINDOW, ROWS = 1 << 18, 1024
NONE = np.iinfo(np.int32).max


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_signs() -> dict[str, int]:
    """The character by which token strings write each byte: itself if it prints, else the next one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Ids of texts and texts of ids, for byte-level tokenizer files without a normalizer."""

    def __init__(self, file: str) -> None:
        content = json.loads(file)
        model, signs = content["model"], _byte_signs()
        ids = model["vocab"]
        self.tokens = {i: bytes(signs[c] for c in token) for token, i in ids.items()}
        self.special = {added["content"]: added["id"] for added in content["added_tokens"]}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self._bytes = np.zeros(256, np.int64)
        for sign, byte in signs.items():
            self._bytes[byte] = ids[sign]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(made.get(part, -1) >= rank for rank, pair in enumerate(merges) for part in pair):
            raise ValueError("a merge comes before the one that makes its part")
        keys = np.array([ids[left] << 32 | ids[right] for left, right in merges], np.int64)
        order = np.argsort(keys)
        # A last key above all others, so that every search ends on a key.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NONE).astype(np.int32)
        self._merged = np.array([ids[left + right] for left, right in merges], np.int64)
        self._longest = max(map(len, self.tokens.values()))
        self._split = regex.compile(PATTERN)
        self._marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._cache = {text: np.int32(i).tobytes() for text, i in self.special.items()}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._ranks[at], NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit integers."""
        symbols = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(symbols), NONE, np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            going = np.repeat(np.minimum.reduceat(rank, first) < NONE, size)
            if not going.all():
                done.append((word[~going], symbols[~going]))
                symbols, word, rank = symbols[going], word[going], rank[going]
                continue
            place = np.arange(len(symbols))
            blocks = np.flatnonzero((place - np.repeat(first, size)) % self._longest == 0)
            block = np.repeat(np.arange(len(blocks)), np.diff(np.r_[blocks, len(symbols)]))
            low = np.minimum.reduceat(rank, blocks)
            same = word[blocks][1:] == word[blocks][:-1]
            ready = low < NONE
            ready[1:] &= ~same | (low[1:] <= low[:-1])
            ready[:-1] &= ~same | (low[:-1] <= low[1:])
            # Equal pairs that overlap, as in "aaaa", merge from the left: every second one.
            run = np.maximum.accumulate(np.where(np.r_[True, rank[1:] != rank[:-1]], place, 0))
            at = np.flatnonzero((rank == low[block]) & ready[block] & ready[block[run]] & ((place - run) % 2 == 0))
            symbols[at] = self._merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.searchsorted(at, at)
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            for changed in (at, at[at > 0] - 1):
                inner = changed[changed + 1 < len(word)]
                inner = inner[word[inner] == word[inner + 1]]
                rank[changed] = NONE
                rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        if not done:
            return [b""] * len(words)
        word, symbols = (np.concatenate(parts) for parts in zip(*done, strict=True))
        symbols = symbols[np.argsort(word, kind="stable")].astype("<i4")
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        data = symbols.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, split a window at a time."""
        start, window = 0, WINDOW
        while start < len(text):
            found = self._split.findall(text, start, start + window)
            if start + window < len(text):
                # The window's end may change the last two words: they begin the next window.
                found = found[:-2]
                if not found:
                    window *= 2
                    continue
            yield found
            start, window = start + sum(map(len, found)), WINDOW

    def pieces(self, texts: list[str]) -> Iterator[tuple[int, list[str]]]:
        """(text number, words) in order; the string of a special token is a piece of its own."""
        for number, text in enumerate(texts):
            for i, part in enumerate(self._marks.split(text) if self._marks else [text]):
                if i % 2:
                    yield number, [part]
                else:
                    for words in self.words(part):
                        yield number, words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers; the strings of special tokens become those tokens."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for number, words in self.pieces(texts):
            waiting.append((number, words))
            size += len(words)
            if size > BATCH_WORDS:
                self._look_up(waiting, out)
                waiting, size = [], 0
        self._look_up(waiting, out)
        return [b"".join(ids) for ids in out]

    def _look_up(self, pieces: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        """Add the ids of ``pieces`` to their texts; all words not met before are merged at once."""
        new = set().union(*(words for _, words in pieces)).difference(self._cache)
        if len(self._cache) + len(new) > CACHED_WORDS:
            self._cache = {text: np.int32(i).tobytes() for text, i in self.special.items()}
            new = set().union(*(words for _, words in pieces)).difference(self._cache)
        words = list(new)
        self._cache.update(zip(words, self.merge([w.encode() for w in words]), strict=True))
        for number, found in pieces:
            out[number].append(b"".join([self._cache[w] for w in found]))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; unknown ids give nothing, and bytes that are not UTF-8 the replacement character."""
        return b"".join([self.tokens.get(i, b"") for i in ids]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _tokenizer(file: str) -> Tokenizer:
    """Kept by each Python process, so that its tasks share the words met before."""
    return Tokenizer(file)


def encode_texts(docs: DataFrame, file: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each row's whole text (doc_id, text), a null one being empty.

    Every row gives one row, repeated ones too; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(file)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                ids = tokenizer.encode([text or "" for text in rows.column("text").to_pylist()])
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(offsets, values)], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, read back from the ids; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(file)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                texts = [None if ids is None else tokenizer.decode(ids) for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    rows = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, text string")
