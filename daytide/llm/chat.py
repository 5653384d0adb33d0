"""Chat formatting: conversations as one training text each, formatted in Spark expressions only.

Turns are collected as structs, sorted, and concatenated; adjacent turns of the
same role share one block.  The template:

    <|role|>user<|text|>first turn<|also|>second turn of the same role<|end|>

Control strings begin with ``<|``.  Inside roles and texts ``<|`` is written
``<_|`` (and ``<_|`` as ``<__|``, and so on), so a text can hold anything,
other templates' marks included, and is read back exactly.  A model is trained
on assistants' texts only: the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ESCAPED = re.compile(r"<_(_*)\|")
ROLE, TEXT, ALSO, END = "<|role|>", "<|text|>", "<|also|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(_*)\|", "<_$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<_(_*)\|", "<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id, formatted, mask``; ``mask`` lists pairs ``(skip, take)``:
    go on by ``skip`` characters, then train on the next ``take``.  Turns are
    sorted by turn, then role and text; null sorts first.  A null role or text is
    empty; a null conv_id is a conversation of its own; repeated rows are
    repeated turns.
    """
    rows = turns.select(
        "conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # The turns beside each one, so that every step below is linear in the conversation.
    shifted = sorted_turns.select(
        "conv_id",
        F.arrays_zip(
            F.col("turns"),
            F.concat(F.array(F.lit(None).cast("string")), F.slice("turns.role", 1, F.size("turns") - 1)).alias("before"),
        ).alias("turns"),
    )

    def opening(x: Column) -> Column:
        """What stands between the last turn's text and this one's."""
        start = F.concat(F.lit(ROLE), x["turns"]["role"], F.lit(TEXT))
        return F.when(x["before"].isNull(), start).when(x["before"] == x["turns"]["role"], F.lit(ALSO)).otherwise(F.concat(F.lit(END), start))

    pieces = F.transform("turns", lambda x: F.struct(opening(x).alias("opening"), x["turns"]["text"].alias("text"), (x["turns"]["role"] == "assistant").alias("loss")))
    cut = shifted.select("conv_id", pieces.alias("pieces"))
    formatted = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"])), ""), F.lit(END))
    mask = F.transform(
        "pieces",
        lambda p: F.struct(
            (F.length(p["opening"]) + F.when(p["loss"], 0).otherwise(F.length(p["text"]))).alias("skip"),
            F.when(p["loss"], F.length(p["text"])).otherwise(0).alias("take"),
        ),
    )
    return cut.select("conv_id", formatted.alias("formatted"), mask.alias("mask"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, an array of (role, text) read back from the formatted text alone."""
    blocks = F.filter(F.split("formatted", r"<\|role\|>"), lambda b: b != "")

    def of_block(block: Column) -> Column:
        halves = F.split(F.regexp_replace(block, r"<\|end\|>$", ""), r"<\|text\|>")
        return F.transform(
            F.split(halves[1], r"<\|also\|>"), lambda t: F.struct(unescape(halves[0]).alias("role"), unescape(t).alias("text"))
        )

    return formatted.withColumn("turns", F.flatten(F.transform(blocks, of_block)))


def trained_text(formatted: str, mask: list[dict]) -> str:
    """What a model is trained on: the characters under ``mask``, with texts as they were before formatting."""
    place, parts = 0, []
    for step in mask:
        place += step["skip"]
        parts.append(_ESCAPED.sub(r"<\1|", formatted[place : place + step["take"]]))
        place += step["take"]
    return "".join(parts)


def _trained_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            text = trained_text(batch.column("formatted")[i].as_py(), batch.column("mask")[i].as_py())
            facts = [pa.array([len(text)], pa.int64()), pa.array([sha256(text.encode()).hexdigest()])]
            own = batch.slice(i, 1).drop_columns(["formatted", "mask"])
            yield pa.RecordBatch.from_arrays([*own.columns, *facts], [*own.schema.names, "loss_chars", "loss_sha256"])


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and report on each conversation what its formatted text holds when read back.

    ``turns_sha256`` covers role and text of each turn, a newline after each;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask.
    """
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted", "mask",
    )
    added = [T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType())]
    found = read.mapInArrow(_trained_digests, T.StructType([*read.schema.fields[:4], *added]))
    return found.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
