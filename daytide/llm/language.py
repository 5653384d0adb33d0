"""Language of each word and text by a linear-chain conditional random field.

A word's features are its affixes, inner n-grams and the word itself, hashed to one
table of weights; learned transitions join neighbouring words.  The
forward-backward pass gives each word's chances in the light of its whole text, so
texts that switch languages are labelled word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytide.llm.text import PUNCTUATION, Words, mix, seeds, words

#: The most texts of each language that the model is trained on; it reads them whole.
EXAMPLES = 400
TABLE, EPOCHS, RATE = 1 << 16, 4, 0.5
#: Words in a training sequence; longer texts give several.
SEQUENCE = 64
#: Words between the places of a text from which messages set out at once.
STRIDE = 64
#: Bytes of text behind each step of the training.
STEP_BYTES = 2 << 20
_GRAM = seeds(4, 29)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # features by languages
    moves: np.ndarray  # languages by languages


def word_features(chunk: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bounds, word): the hashed features of each distinct word, and each word's number among those."""
    _, first, word = np.unique(chunk.keys, return_index=True, return_inverse=True)
    size = chunk.stops[first] - chunk.starts[first]
    # Each distinct word between two blanks; runs that touch a blank are affixes.
    bounds = np.concatenate([[0], np.cumsum(size + 2)])
    owner = np.repeat(np.arange(len(first)), size + 2)
    inner = np.arange(bounds[-1]) - bounds[owner] - 1
    real = (inner >= 0) & (inner < size[owner])
    letters = np.full(bounds[-1], 32, np.uint64)
    low = chunk.data[(chunk.starts[first][owner] + inner)[real]]
    letters[real] = np.where((low >= 65) & (low <= 90), low + 32, low)
    padded = np.concatenate([letters, np.zeros(4, np.uint64)])
    parts, owners = [chunk.keys[first]], [np.arange(len(first))]
    for n in (2, 3, 4):
        value = sum(padded[k : k + len(letters)] * _GRAM[k] for k in range(n)) + np.uint64(n)
        whole = np.arange(len(letters)) + n <= bounds[owner + 1]
        parts.append(value[whole])
        owners.append(owner[whole])
    owned = np.concatenate(owners)
    order = np.argsort(owned, kind="stable")
    features = (mix(np.concatenate(parts)) % np.uint64(TABLE)).astype(np.int64)[order]
    return features, np.searchsorted(owned[order], np.arange(len(first) + 1)), word


def _incoming(local: np.ndarray, bounds: np.ndarray, step: np.ndarray) -> np.ndarray:
    """What the words before each word of a sequence say about its language.

    Handing this on word by word takes as many steps as the longest sequence has words.
    So it sets out from every `STRIDE`-th word at once, as if nothing came before, and each
    run goes on over the words of the next until it changes nothing there.
    """
    size = np.diff(bounds)
    last = np.zeros(len(local), bool)
    last[bounds[1:][size > 0] - 1] = True
    at = np.flatnonzero((np.arange(len(local)) - np.repeat(bounds[:-1], size)) % STRIDE == 0)
    told = np.full_like(local, -1)
    told[at] = 1 / len(step)
    while len(at := at[~last[at]]):
        now = (told[at] * local[at]) @ step
        now /= now.sum(axis=1, keepdims=True)
        at = at + 1
        changed = (np.abs(now - told[at]) > 1e-12 * now).any(axis=1)
        told[at] = now
        at = at[changed]
    return told


def word_chances(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's chance of each language, by forward-backward over every sequence at once."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    step = np.exp(moves)
    back = _incoming(local[::-1], len(local) - bounds[::-1], step.T)[::-1]
    both = _incoming(local, bounds, step) * local * back
    return both / both.sum(axis=1, keepdims=True)


def _scores(model: Model, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean weight of each distinct word's features, times their number's root."""
    total = np.add.reduceat(model.weights[features], bounds[:-1], axis=0)
    return total / np.sqrt(np.diff(bounds))[:, None]


def train(texts: list[str | None], languages: list[str]) -> Model:
    """Follow the likelihood's gradient: what is labelled less what the model expects."""
    names = sorted(set(languages))
    model = Model(names, np.zeros((TABLE, len(names)), np.float64), np.zeros((len(names), len(names))))
    label = np.array([names.index(x) for x in languages], np.int64)
    squares = np.full_like(model.weights, 1e-6)
    for _ in range(EPOCHS if len(names) > 1 else 0):
        for chunk in words(pa.array(texts, pa.string()), PUNCTUATION, STEP_BYTES):
            if not len(chunk.keys):
                continue
            features, bounds, word = word_features(chunk)
            cuts = np.unique(np.concatenate([chunk.bounds, np.arange(0, len(word), SEQUENCE)]))
            chances = word_chances(_scores(model, features, bounds)[word], cuts, model.moves)
            truth = label[chunk.rows() + chunk.first_row]
            miss = -chances
            miss[np.arange(len(word)), truth] += 1
            by_word = np.stack([np.bincount(word, weights=m, minlength=len(bounds) - 1) for m in miss.T], axis=1)
            by_word /= np.sqrt(np.diff(bounds))[:, None]
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            slope = np.stack([np.bincount(features, weights=m[owner], minlength=TABLE) for m in by_word.T], axis=1)
            squares += slope**2
            model.weights += RATE * slope / np.sqrt(squares)
            inside = np.setdiff1d(np.arange(1, len(word)), cuts)
            expected = chances[inside - 1].T @ chances[inside] / max(len(inside), 1)
            seen = np.zeros_like(expected)
            np.add.at(seen, (truth[inside - 1], truth[inside]), 1 / max(len(inside), 1))
            model.moves += seen - expected
    return model


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        for batch in batches:
            for chunk in words(batch.column("text"), PUNCTUATION):
                shares = np.zeros((chunk.n_rows, len(model.languages)))
                if len(chunk.keys):
                    features, bounds, word = word_features(chunk)
                    chances = word_chances(_scores(model, features, bounds)[word], chunk.bounds, model.moves)
                    size = chunk.stops - chunk.starts
                    for i, chance in enumerate(chances.T):
                        shares[:, i] = np.bincount(chunk.rows(), weights=chance * size, minlength=chunk.n_rows)
                shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-12)
                rows = batch.slice(chunk.first_row, chunk.n_rows)
                lists = pa.array(shares.tolist(), pa.list_(pa.float64()))
                best = pa.array([model.languages[i] for i in shares.argmax(axis=1)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("lettered"), best, pa.array(np.minimum(shares.max(axis=1), 1)), lists],
                    ["doc_id", "lettered", "lang_pred", "score", "shares"],
                )

    return run


def identify_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score, shares) for every row of ``docs`` (doc_id, text).

    ``examples`` (text, lang) teaches the model; at most `EXAMPLES` different
    texts of each language, by hash, are used.  ``shares`` is the part of the text in each
    language in alphabetical order, ``score`` the largest of them.  Null texts and
    texts without a letter are ``und`` with score 0, and so are all if there is no example.
    """
    known = examples.filter("lang is not null and text is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    known = known.withColumn("key", F.xxhash64("text"))
    keys = known.select("lang", "key").distinct()
    # Keys are evenly spread, so the first ones of a language lie below a limit that its number of texts gives.
    sizes = F.broadcast(keys.groupBy("lang").agg(F.count("*").alias("texts")))
    low = keys.join(sizes, "lang").filter((F.col("key") / 2.0**64 + 0.5) * F.col("texts") <= 2 * EXAMPLES)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    keys = low.withColumn("place", place).filter(F.col("place") <= EXAMPLES).select("lang", "key")
    chosen = known.join(F.broadcast(keys), ["lang", "key"]).distinct().orderBy("key", "lang").toArrow()
    model = train(chosen["text"].to_pylist(), chosen["lang"].to_pylist())
    lettered = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lettered.alias("lettered"))
    if not model.languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast("array<double>").alias("shares"))
    found = rows.mapInArrow(
        _predict(docs.sparkSession.sparkContext.broadcast(model)),
        "doc_id long, lettered boolean, lang_pred string, score double, shares array<double>",
    )
    return found.select(
        "doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"), "shares",
    )
