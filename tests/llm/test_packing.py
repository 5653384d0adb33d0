import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from daytide.llm.packing import Encoder, pack, read_ranks, sequences
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizer_library(reference, prose):
    encoder = Encoder(read_ranks())
    odd = ["a   b", "a \n b", "a\n  b", " lead", "trail ", "trail  ", "it's 's", "a   b", "<|endoftext|> x", "a <|endoftext|><|endoftext|>  b c", "\n\n a", "日本 語", "\x1c  x"]
    for text in [*ODD_TEXTS, *odd, prose(500, 3)]:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == reference(text), repr(text)[:50]


def test_each_different_part_is_encoded_once(reference, prose):
    encoder, sent = Encoder(read_ranks()), []
    simple = encoder._simple

    class Counted:
        def encode_ordinary(self, text):
            sent.append(len(text))
            return simple.encode_ordinary(text)

    encoder._simple = Counted()
    texts = [prose(60, 1), None, "a  b\n\nc d\n e", "", "x \t y", "one\rtwo three\r four"] * 50
    ids = encoder.encode_all(pa.array(texts, pa.string()))
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [reference(text) for text in texts]
    assert sum(sent) < 2 * sum(len(text or "") for text in texts[:6])


def test_sequences_hold_every_document_in_order(spark, reference, odd_docs, prose):
    more = spark.createDataFrame([(100 + i, prose(40 * i, i), "x") for i in range(12)], odd_docs.schema)
    docs = odd_docs.union(more).repartition(5)
    pieces = pack(docs, read_ranks(), length=64).collect()
    filled = {}
    for p in pieces:
        assert 0 < p.length == len(p.ids) // 4
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(filled) == list(range(len(filled)))
    for sequence, spans in filled.items():
        spans.sort()
        assert [a for a, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]]
        assert sum(n for _, n in spans) == 64 or sequence == max(filled)
    whole = spark.createDataFrame(pieces)
    stream = [i for r in sequences(whole, 64).orderBy("sequence_id").collect() for i in r.ids[: r.tokens]]
    texts = {r.doc_id: r.text for r in docs.collect()}
    starts = sorted((p for p in pieces if p.start == 0), key=lambda p: (p.sequence_id, p.offset))
    assert stream == [i for p in starts for i in [*reference(texts[p.doc_id]), 1]]
    assert pack(odd_docs.limit(0), read_ranks()).count() == 0
