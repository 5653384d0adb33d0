import os
import random

import pytest
import tokenizers
from pyspark.sql import functions as F

from daytide.llm import bpe
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def own():
    return bpe.Tokenizer(bpe.read_tokenizer())


def _agree(own, library, texts):
    for text, ids in zip(texts, own.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        found = memoryview(ids).cast("i").tolist()
        assert found == expected, repr(text)[:60]
        assert own.decode(found) == library.decode(expected, skip_special_tokens=False) == text


def test_ids_and_texts_equal_the_library(own, library, prose):
    odd = ["a <|endoftext|>b<|endoftext|>", "aaaa" * 999, " " * 3000, "it's 's 'll'", "日本語 é", "\n\n a  b \t c", "\x1c  x", "\0a b \0<|endoftext|>\0", " ", " a", "a ", "a\n b \n\n c"]
    _agree(own, library, [*(t or "" for t in ODD_TEXTS), *odd, prose(800, 1)])


def test_words_of_any_length(own, library):
    rng = random.Random(3)
    alphabets = ["ab", "etaoinshrdlu", "ÃÂé", "- =*_#", "th e", "0123456789", "'ltrvs ", "  \n a"]
    _agree(own, library, ["".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in (7, 60, 700, 9000)])


def test_windows_don_t_change_words(own, library, monkeypatch, prose):
    monkeypatch.setattr(bpe, "WINDOW", 7)
    monkeypatch.setattr(bpe, "CACHED_WORDS", 5)
    _agree(own, library, ["it's  we'll \n 're 'x   y", "a" * 50 + " b", prose(60, 2)])


def test_a_text_of_megabytes(own, library, prose):
    _agree(own, library, [prose(2000, 4) * 150])


def test_rows(spark, odd_docs, library):
    file = bpe.read_tokenizer()
    docs = odd_docs.withColumn("ids", F.lit(1))
    rows = bpe.decode_texts(bpe.encode_texts(docs, file), file).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
    assert all(r.ids == library.encode(r.text, add_special_tokens=False).ids for r in rows)
    assert bpe.encode_texts(docs.limit(0), file).count() == 0
    loose = spark.createDataFrame([(1, None), (2, []), (3, [999_999, 50256]), (4, [188])], "doc_id long, ids array<int>")
    assert [r.text for r in bpe.decode_texts(loose, file).orderBy("doc_id").collect()] == [None, "", "<|endoftext|>", library.decode([188])]
