import hashlib

import pytest

import corpus_pipeline
from daytide.llm import queries, repeats


def _expected(texts, length):
    places = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            places[text[i : i + length]] = places.get(text[i : i + length], 0) + 1
    out = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if places[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out.append((len(text), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("group", [20_000, 3])
def test_removed_bytes_match_a_search_of_all_strings(spark, prose, odd_docs, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    shared = [prose(60, s) for s in range(3)]
    texts = []
    for i in range(24):
        at = 3 * i
        texts.append(prose(20 + i, 50 + i) + " " + shared[i % 3][at : at + 90 + 12 * i] + (" " + prose(30, 80 + i) if i % 4 else ""))
    texts += [texts[3], "ab" * 300, "é" * 130, shared[0] + shared[0], texts[5][:150]]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = repeats.remove_repeats(docs, 100).collect()
    assert len(rows) == docs.count()
    expected = _expected([(r.text or "").encode() for r in rows], 100)
    assert [(r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows] == expected


def test_no_rows(spark, odd_docs):
    assert repeats.remove_repeats(odd_docs.limit(0)).count() == 0


def test_the_query_returns_the_text_that_stays(spark, prose, tmp_path):
    passage = prose(90, 1)[:400]
    # The last two texts share all but the first byte.
    texts = [f"Début {passage} end", f"<{passage}>", prose(70, 2), None, "é" + "ab" * 200, "ĩ" + "ab" * 200]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert [found[i].text for i in range(6)] == ["Début  end", "<>", texts[2], "", "\ufffd", "\ufffd"]
    kept = [*(found[i].text.encode() for i in range(4)), b"\xc3", b"\xc4"]
    assert [found[i].kept_sha256 for i in range(6)] == [hashlib.sha256(k).hexdigest() for k in kept]


@pytest.mark.parametrize("word", ["{}", "w{}"])
def test_the_pipeline_cuts_shared_passages_of_over_50_words(spark, prose, word):
    signs = [chr(c) for c in range(33, 127) if not chr(c).isupper()]
    passage, fifty = " ".join(word.format(c) for c in signs[:51]), " ".join(f"v{c}" for c in signs[:50])
    texts = [f"{prose(80, i)} {shared} {prose(80, 10 + i)}" for i, shared in enumerate([passage, passage, fifty, fifty])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert passage not in kept[0] and passage not in kept[1] and kept[0].startswith(prose(80, 0))
    assert all(kept[i] == texts[i] for i in (2, 3))


def test_neighbouring_short_repeats_stay(spark, prose):
    first, second, long = (" ".join(f"{sign}{i}" for i in range(n)) for sign, n in (("a", 30), ("b", 30), ("c", 51)))
    texts = [f"{prose(60, 1)} {first} {second} {prose(60, 2)}", f"{prose(50, 3)} {first} x", f"y {second} {prose(50, 4)}",
             f"{prose(9, 5)} {long} é", f"{long.upper()}\n\n{prose(9, 6)}", None, "", long.replace(" ", "  ") + " " + long]
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_cut_words string")
    rows = repeats.remove_repeated_words(docs).collect()
    found = sorted((r.n_cut_words, r.text or "") for r in rows)
    assert found == sorted([*((0, t or "") for t in (*texts[:3], None, "")), (51, f"{prose(9, 5)}  é"), (51, f"\n\n{prose(9, 6)}"), (102, " ")])
    assert repeats.remove_repeated_words(docs.limit(0)).count() == 0
