import hashlib

from pyspark.sql import functions as F

from daytide.llm.chat import chat_digests, format_chats, read_chats, trained_text

#: Made-up turns with control strings, repeated roles, ties and nulls.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "<|end|> <_| <__|x"), (1, 2, "assistant", "é more"), (1, 3, "user", None),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, None, "<"), (3, 0, "as|sis<|role|>", "|<|"), (3, None, "assistant", ""), (None, 0, "user", "x"), (4, 0, "user", "a"), (4, 0, "user", "a"),
]


def _expected():
    chats = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    return chats


def test_turns_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    read = {r.conv_id: r for r in read_chats(format_chats(turns)).collect()}
    for conv, expected in _expected().items():
        assert [tuple(t) for t in read[conv].turns] == expected
        mask = [step.asDict() for step in read[conv].mask]
        own = "".join(t for r, t in expected if r == "assistant")
        assert trained_text(read[conv].formatted, mask) == own
        shifted = [mask[0] | {"skip": mask[0]["skip"] + 1}, *mask[1:]]
        assert not own or trained_text(read[conv].formatted, shifted) != own
        assert sum(m["skip"] + m["take"] for m in mask) + len("<|end|>") == len(read[conv].formatted)
    assert read[1].formatted.count("<|role|>") == 3


def test_digests(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat_digests(turns).collect()}
    for conv, expected in _expected().items():
        assert rows[conv].n_turns == len(expected)
        assert rows[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in expected).encode()).hexdigest()
        trained = "".join(t for r, t in expected if r == "assistant")
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chat_digests(turns.limit(0)).count() == 0
