"""Structured Streaming ingestion of landed files into the day store.

Sources are folders that upstream systems drop files into.  Each stream
reads with a fixed schema (no inference), keeps its progress in a checkpoint
folder under the shared work root, and runs as ``availableNow``: it processes
what has landed, then stops.  Run it again (after a stop, a crash or a lost
executor) and it resumes from the checkpoint without reprocessing a file.
A run takes all files that have landed as one batch, so its time grows with their
rows; ``max_files_per_batch`` makes a batch of every so many files instead.

* :func:`ingest_files` appends rows unchanged into a ``tbl_dt``-partitioned
  Parquet folder through the file sink, whose commit log makes each batch
  visible exactly once.
* :func:`ingest_dedup` keeps each record identity once.  The store itself is
  the dedup state: each batch is collapsed, then anti-joined with the stored
  identities of the days it touches, and appended.  A replayed batch finds
  its rows already stored and adds nothing, so it is idempotent, and the
  state scales with the store instead of living in executor memory.  Every
  batch reads those identities again, so a few large batches cost less than
  many small ones.
* :func:`running_day_service_counts` keeps a streaming aggregate per day
  and service type in the checkpointed state store; each batch publishes the
  small result anew.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytide.sources.folders import CSV_DEFAULTS
from daytide.store.daystore import quote
from daytide.store.views import publish_view

#: A batch adds one file to each day it touches, or one more for every so many rows of its largest day.
ROWS_PER_FILE = 250_000
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextlib.contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Look up many landed files in a few tasks a core, not in one task each."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def _run(stream: DataFrame, writer, checkpoint: str) -> None:
    with _few_listing_tasks(stream.sparkSession):
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _append_by_day(stream: DataFrame, target: str, checkpoint: str, key: str) -> None:
    """Append through the file sink.  A batch's rows are gathered by day first, or every task would
    write a file for every day; large days are spread over several tasks."""
    rows = stream.hint("rebalance", key)
    _run(rows, rows.writeStream.format("parquet").partitionBy(key).option("path", target), checkpoint)


def read_landed_parquet(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_batch: int | None = None
) -> DataFrame:
    r = spark.readStream.schema(schema).format("parquet")
    if max_files_per_batch:
        r = r.option("maxFilesPerTrigger", max_files_per_batch)
    return r.load(folder)


def ingest_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    key: str = "tbl_dt",
    max_files_per_batch: int | None = None,
) -> None:
    """Append every landed row, unchanged, into ``target`` partitioned by ``key``."""
    _append_by_day(read_landed_parquet(spark, folder, schema, max_files_per_batch), target, checkpoint, key)


def ingest_dedup(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    table: str,
    checkpoint: str,
    record_key: list[str],
    key: str = "tbl_dt",
    max_files_per_batch: int | None = None,
) -> None:
    """Append each record identity once into the day-partitioned ``table``.

    Copies of a record are exact copies, so they share the day key; the
    anti-join only reads the stored identities of the days a batch touches.
    """
    stream = read_landed_parquet(spark, folder, schema, max_files_per_batch)
    cols = [f.name for f in schema.fields]

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        s = batch.sparkSession
        # The batch is read twice (rows per day, then the rows); keep it so the
        # landed files are scanned once.  A lost block is recomputed from them.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fresh = batch.dropDuplicates(record_key)
            days = {r[0]: r[1] for r in batch.groupBy(key).count().collect()}
            if not days:
                return
            part = F.pmod(F.xxhash64(*record_key), F.lit(1 + max(days.values()) // ROWS_PER_FILE))
            db, name = table.replace("`", "").split(".")
            if s.catalog.tableExists(f"`{db}`.`{name}`"):
                stored = s.table(table).where(F.col(key).isin(list(days))).select(key, *record_key)
                fresh = fresh.join(stored, [key, *record_key], "left_anti")
                fresh.select(*cols).repartition(key, part).write.mode("append").insertInto(table)
            else:
                fresh.select(*cols).repartition(key, part).write.format("parquet").partitionBy(key).saveAsTable(table)
        finally:
            batch.unpersist()

    _run(stream, stream.writeStream.foreachBatch(write_batch), checkpoint)


def running_day_service_counts(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    table: str,
    checkpoint: str,
    key: str = "tbl_dt",
    max_files_per_batch: int | None = None,
) -> None:
    """Maintain rows and exact charge totals per (day, service type).

    Late rows for any earlier day update that day's group.  The state lives
    in the checkpoint, so a restart continues the totals.  Every batch writes
    the result (one row per group, a few per day) as a new table and then
    points view ``table`` to it, so readers always find a whole result.
    """
    versions: list[str] = []
    stream = read_landed_parquet(spark, folder, schema, max_files_per_batch)
    agg = stream.groupBy(key, "servicetypeenrich").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("totalcharge_money").cast("decimal(28,4)").alias("total_charge"),
    )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        version = f"{table.replace('`', '')}_{uuid.uuid4().hex[:12]}"
        batch.write.format("parquet").saveAsTable(version)
        publish_view(batch.sparkSession, table, f"SELECT * FROM {quote(version)}")
        versions.append(version)
        # The version before stays for readers that have just begun.
        if len(versions) > 2:
            batch.sparkSession.sql(f"DROP TABLE IF EXISTS {quote(versions.pop(0))}")

    _run(stream, agg.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def csv_header_schema(spark: SparkSession, folder: str, sep: str) -> T.StructType:
    """String schema named by the trimmed header of the landed files."""
    with _few_listing_tasks(spark):
        probe = spark.read.options(**CSV_DEFAULTS).option("sep", sep).option("header", "true").csv(folder)
    return T.StructType([T.StructField(c.strip(), T.StringType()) for c in probe.columns])


def ingest_csv(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    sep: str = ";",
    key: str = "tbl_dt",
    max_files_per_batch: int | None = None,
) -> None:
    """Stream delimited files with headers into ``target`` partitioned by ``key``.

    The schema is fixed (the header names); the header line of every file
    and ``#`` comment lines are skipped.
    """
    r = spark.readStream.schema(schema).options(**CSV_DEFAULTS).option("sep", sep).option("header", "true")
    if max_files_per_batch:
        r = r.option("maxFilesPerTrigger", max_files_per_batch)
    _append_by_day(r.csv(folder), target, checkpoint, key)


def read_ingested(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """Read what a file-sink stream committed (its commit log is honoured)."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(target)
