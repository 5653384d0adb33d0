"""Models are tested on held-out texts that the tests make up."""

import collections
import math
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytide.llm import language, likelihood, pages, toxicity

SOUNDS = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ein", "ung", "ter"], "cc": ["tion", "oux", "eau", "elle"]}


def _text(lang, n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SOUNDS[lang], rng.integers(1, 4))) for _ in range(n))


def test_languages_of_texts_and_of_switched_words(spark, odd_docs):
    examples = spark.createDataFrame([(_text(x, 40, i), x) for i in range(60) for x in SOUNDS], "text string, lang string")
    docs = [(100 + i, _text(x, 3 + i, 500 + i)) for i in range(30) for x in SOUNDS]
    table = spark.createDataFrame(docs, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    rows = language.identify_languages(table, examples.union(odd_docs.select("text", F.lit(None)))).collect()
    assert len(rows) == table.count()
    truth = [x for _ in range(30) for x in SOUNDS]
    found = [r.lang_pred for r in rows if (r.doc_id or 0) >= 100]
    assert np.mean([a == b for a, b in zip(found, truth, strict=True)]) > 0.95
    assert {r.lang_pred for r in rows if r.doc_id in (1, 2)} == {"und"}
    mixed = spark.createDataFrame([(1, _text("aa", 50, 1) + " " + _text("bb", 50, 2))], "doc_id long, text string")
    shares = language.identify_languages(mixed, examples).first().shares
    assert min(shares[:2]) > 0.25 and shares[2] < 0.1
    assert {r.lang_pred for r in language.identify_languages(mixed, examples.limit(0)).collect()} == {"und"}


def test_rare_languages_are_learned_beside_many_copies(spark, monkeypatch):
    monkeypatch.setattr(language, "EXAMPLES", 20)
    rows = [(_text("aa", 40, i % 300), "aa") for i in range(3000)] + [(_text("bb", 40, 1), "bb")] * 3000 + [(_text(x, 40, 50 + i), x) for i in range(20) for x in ("bb", "cc")]
    docs = spark.createDataFrame([(i, _text(x, 30, 900 + i)) for i, x in enumerate(list(SOUNDS) * 10)], "doc_id long, text string")
    found = language.identify_languages(docs, spark.createDataFrame(rows, "text string, lang string")).collect()
    assert np.mean([r.lang_pred == list(SOUNDS)[r.doc_id % 3] for r in found]) > 0.95


def test_copied_pages_are_learned_from_once(spark, monkeypatch):
    monkeypatch.setattr(pages, "EXAMPLES", 5)
    learned = []
    train = pages.train
    monkeypatch.setattr(pages, "train", lambda sample: learned.extend(sample) or train(sample))
    rows = [(i, "u", f"<article><p>{max(i - 40, 0)}</article>") for i in range(50)]
    pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert len(learned) == len(set(learned)) == 5


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    total, expected = 0.0, np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = math.exp(sum(scores[i, s] for i, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
        total += weight
        expected[np.arange(4), path] += weight
    assert np.allclose(language.word_chances(scores, np.array([0, 4]), moves), expected / total)


@pytest.mark.parametrize("stay", [0.5, 6.0])
def test_messages_reach_across_long_texts(stay):
    rng = np.random.default_rng(5)
    scores, moves = rng.normal(size=(1500, 3)), stay * np.eye(3)
    scores[100:900] = 0  # words that tell nothing
    bounds = np.array([0, 1000, 1000, 1001, 1500])
    expected = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        local, step = np.exp(scores[a:b]), np.exp(moves)
        ahead, back = [np.ones(3)], [np.ones(3)]
        for i in range(b - a - 1):
            ahead.append((ahead[-1] * local[i]) @ step)
            back.append(step @ (back[-1] * local[-1 - i]))
            ahead[-1], back[-1] = ahead[-1] / ahead[-1].sum(), back[-1] / back[-1].sum()
        if b > a:
            both = np.array(ahead) * local * np.array(back[::-1])
            expected.append(both / both.sum(axis=1, keepdims=True))
    assert np.allclose(language.word_chances(scores, bounds, moves), np.concatenate(expected), rtol=1e-8, atol=0)


def test_a_long_text_takes_no_step_for_each_word():
    scores = 3 * np.random.default_rng(6).normal(size=(40_000, 3))

    def seconds(bounds):
        times = []
        for _ in range(3):
            start = time.process_time()
            language.word_chances(scores, bounds, np.eye(3))
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(np.array([0, 40_000])) < 10 * seconds(np.arange(0, 40_001, 50))


def test_toxic_texts_are_found(spark, prose, odd_docs):
    insults = ["blorfed", "blorfing", "blorfs"]  # made up for the test
    rows = []
    for i in range(400):
        words = prose(60, i).split()
        if i % 8 == 0:
            words[10:10] = [insults[i % 3], insults[(i + 1) % 3]]
        rows.append((1000 + i, " ".join(words), int(i % 8 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    table = docs.select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    scores = {r.doc_id: r for r in toxicity.score_toxicity(table, docs.filter("doc_id < 1300")).collect()}
    assert all((scores[i].score >= 0.5) == bool(t) for i, _, t in rows)
    assert scores[1392].evidence and all(0 <= r.score <= 1 for r in scores.values())
    assert toxicity.score_toxicity(table, docs.limit(0)).count() == table.count()


def test_rare_toxic_words_are_found(spark, prose):
    # Made-up insults in 0.3 % of the texts.
    rows = [(i, prose(20, i) + (" blorfed" if i % 300 == 0 else ""), int(i % 300 == 0)) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id >= 900")).filter("doc_id < 900").collect()
    assert {r.doc_id for r in found if r.score >= 0.3} == {0, 300, 600}


def test_block_search_of_telling_words_is_exact():
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{'bad' if i % 2 else 'good'}{k}" for k in rng.integers(0, 30, 6)) for i in range(900)]
    index = toxicity.build_index(list(range(900)), texts, [i % 2 for i in range(900)])
    assert len(index.terms) > 50
    for _ in range(50):
        terms = np.sort(rng.choice(len(index.terms), 5, replace=False))
        weights = rng.uniform(size=5)
        scores = toxicity.neighbours(index, terms, weights)[1]
        assert len(scores) == toxicity.NEIGHBOURS and np.allclose(scores, np.sort(weights @ index.weights[terms])[::-1][: len(scores)])


def test_block_search_is_exact():
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["bad", "sad", "mad", "good", "nice", "fine"], 6, p=[0.3, 0.15, 0.05, 0.2, 0.2, 0.1][:: 1 if i % 2 else -1])) for i in range(900)]
    index = toxicity.build_index(list(range(900)), texts, [i % 2 for i in range(900)])
    for i in range(50):
        terms = np.sort(rng.choice(len(index.terms), min(3, len(index.terms)), replace=False))
        weights = rng.uniform(size=len(terms))
        places, scores = toxicity.neighbours(index, terms, weights)
        every = weights @ index.weights[terms]
        assert np.allclose(scores, np.sort(every)[::-1][: len(scores)])


def test_likelihoods(spark, odd_docs):
    docs = spark.createDataFrame([(i + 1, _text(list(SOUNDS)[i % 3], 50, i)) for i in range(300)], "doc_id long, text string")
    table = docs.union(odd_docs.select(-F.col("doc_id"), "text"))
    rows = likelihood.score_likelihood(table, F.col("doc_id") % 10 != 0).collect()
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None] for r in docs.collect()}
    counts = collections.Counter()
    for r in table.collect():
        if r.doc_id is not None and math.fmod(r.doc_id, 10) != 0:
            counts.update(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None])
    total = sum(counts.values())
    assert len(rows) == table.count()
    held = [r for r in rows if r.doc_id and r.doc_id > 0]
    for r in held:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in texts[r.doc_id])
        assert abs(base - r.base_score) < 1e-6 and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (51, sum(w in counts for w in texts[r.doc_id]))
    assert sum(r.score for r in held if r.doc_id % 10 == 0) > sum(r.base_score for r in held if r.doc_id % 10 == 0)
    assert likelihood.score_likelihood(table, F.lit(False)).count() == table.count()


def test_likelihood_learns_the_contexts_of_all_words_from_all_texts(spark):
    # 4,000 equally frequent words in fixed pairs: the first of a pair tells the second.
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"first{k} second{k}" for k in rng.integers(0, 2000, 60))) for i in range(6000)]
    swapped = [(-1 - i, " ".join(f"first{k} second{(k + 7) % 2000}" for k in rng.integers(0, 2000, 60))) for i in range(50)]
    docs = spark.createDataFrame(rows + swapped, "doc_id long, text string")
    found = likelihood.score_likelihood(docs, F.col("doc_id") >= 50).filter("doc_id < 50").collect()
    gain = {side: np.mean([r.score - r.base_score for r in found if (r.doc_id < 0) == side]) for side in (False, True)}
    assert gain[False] > gain[True] + 5


def test_main_texts(spark):
    article = "<article><h1>Head &amp; line</h1><p>One  <b>two</b><br>three<p>Four<div class=ad>Buy</div></article>"
    rows = [(i, "u", f"<nav><a href=/>Home</a></nav><script>'<p>no</p>'</script>{article}<footer>(c)</footer>") for i in range(20)]
    odd = [(90, None, None), (91, "u", ""), (None, "u", "<"), (92, "u", "<p" * 50)]
    table = spark.createDataFrame(rows + odd, "page_id long, url string, html string")
    found = {r.page_id: r for r in pages.extract_main_text(table).collect()}
    assert {found[i].text for i in range(20)} == {"Head & line\n\nOne two three\n\nFour"}
    assert found[3].n_chars == len(found[3].text) and found[90].text == found[91].text == "" and len(found) == 24
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_messages_sum_over_all_states():
    rng = np.random.default_rng(2)
    parent = np.array([-1, 0, 0, 1, 1])
    forest = pages.Forest(parent, np.array([0, 1, 1, 2, 2]), np.arange(5), np.arange(5))
    weights, edges = rng.normal(size=5), rng.normal(size=(2, 2))
    total, expected = 0.0, np.zeros(5)
    for states in np.ndindex(2, 2, 2, 2, 2):
        weight = math.exp(sum(w * s for w, s in zip(weights, states, strict=True)) + sum(edges[states[p], s] for p, s in zip(parent[1:], states[1:], strict=True)))
        total += weight
        expected += weight * np.array(states)
    assert np.allclose(pages.content_chances(forest, weights, edges)[0], expected / total)
