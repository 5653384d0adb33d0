"""Prepare documents for training: filter, remove copies and repeats, keep tests out, pack.

Each stage takes (spark, docs, folder) and works on all rows that the stage
before it kept; between stages the documents are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.llm.decontaminate import find_leaks
from daytide.llm.minhash import near_duplicates
from daytide.llm.packing import pack, read_ranks
from daytide.llm.repeats import remove_repeated_words
from daytide.llm.toxicity import score_toxicity
from daytide.session import new_run_dir, read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but those with one of ``ids``; rows without a doc_id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble toxic examples more than clean ones go."""
    return _without(docs, score_toxicity(docs, read_table(spark, folder, "labels")).filter("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies stays, the one with the smallest doc_id."""
    return _without(docs, near_duplicates(docs).filter("not kept")).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of over 50 words that occur more than once go from the texts; texts that this empties go whole."""
    cut = remove_repeated_words(docs, length=51)
    stays = cut.filter((F.col("n_cut_words") == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.when(F.col("n_cut_words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return stays.withColumn("n_chars", n_chars).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain benchmark items go."""
    return _without(docs, find_leaks(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens."""
    return pack(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{new_run_dir(spark, 'corpus')}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
