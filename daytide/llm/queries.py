"""The text operators with production settings over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.llm.bpe import decode_texts, encode_texts, read_tokenizer
from daytide.llm.centroids import cluster
from daytide.llm.decontaminate import find_leaks
from daytide.llm.language import identify_languages
from daytide.llm.likelihood import score_likelihood
from daytide.llm.merkle import manifest, proof_digest
from daytide.llm.minhash import near_duplicates
from daytide.llm.neighbours import nearest
from daytide.llm.packing import pack, read_ranks
from daytide.llm.pages import extract_main_text
from daytide.llm.repeats import remove_repeats
from daytide.llm.toxicity import score_toxicity
from daytide.session import read_table


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of each document among near copies of 85 % similarity, to keep one of each."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = pack(read_table(spark, folder, "documents"), read_ranks(), length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 400 bytes that occur more than once."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=400)
    # A cut may fall inside a character; what is left of it reads as U+FFFD in the text, but not in the digest.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark, to keep them out of training."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document's hash puts it in the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from three quarters of the labelled ones."""
    labels = read_table(spark, folder, "labels").filter(~_held_out(4, 2))
    scores = score_toxicity(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, docs.filter(~_held_out(4, 2)))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of them, to find odd and dull ones."""
    scores = score_likelihood(read_table(spark, folder, "documents"), ~_held_out(10, 0))
    return scores.select("doc_id", _held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page without what surrounds it."""
    return extract_main_text(read_table(spark, folder, "pages"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to, to compare tokenizers by."""
    file = read_tokenizer()
    read = decode_texts(encode_texts(read_table(spark, folder, "documents"), file), file)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return read.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def manifest_digests(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Each document's place in a Merkle tree over ``docs``, and whether ``copy`` still holds it unchanged."""
    proofs = manifest(docs, copy).withColumn("proof_sha256", proof_digest(F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector among 40, to balance or thin out a corpus by topic."""
    found = cluster(read_table(spark, folder, "embeddings"), size=64, k=40, rounds=5)
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))
