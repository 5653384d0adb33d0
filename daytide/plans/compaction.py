"""Merge the many small files of stored days into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.plans.lifecycle import REPLACED_SECONDS
from daytide.store.daystore import SNAPSHOT, DayStore

FILE_BYTES = 128 << 20
#: Days rewritten by one job; a run that stops loses no more than one such job.
DAYS_PER_JOB = 31


def day_files(store: DayStore, dataset: str, tier: str = SNAPSHOT) -> DataFrame:
    """``tbl_dt, n_files, n_bytes, n_rows`` of each day with rows, read from the files' own metadata."""
    place = F.struct("_metadata.file_path", "_metadata.file_size")
    files = store.read(dataset, tier).select(store.key, place.alias("file")).groupBy(store.key, "file").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(store.key).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("file.file_size").alias("n_bytes"), F.sum("n").alias("n_rows")
    )


def compact_days(
    store: DayStore, dataset: str, tier: str = SNAPSHOT, file_bytes: int = FILE_BYTES, keep_seconds: float = REPLACED_SECONDS
) -> dict[int, int]:
    """Rewrite the days with more files than they need at ``file_bytes`` each; returns their former number of files.

    A day changes over in one step, once its rows have been counted in the new files.
    The old files go ``keep_seconds`` later, when no reader is left that began with
    them: at the end of this or of a later run.  Days with few enough files are not
    rewritten, so a stopped run can be repeated.
    """
    found = {r[store.key]: r for r in day_files(store, dataset, tier).collect()}
    needed = {d: max(1, -(-r["n_bytes"] // file_bytes)) for d, r in found.items()}
    todo = sorted(d for d, r in found.items() if r["n_files"] > needed[d])
    for first in range(0, len(todo), DAYS_PER_JOB):
        days = todo[first : first + DAYS_PER_JOB]
        parts = store.spark.createDataFrame([(d, needed[d]) for d in days], f"{store.key} int, _parts int")
        stored = store.read(dataset, tier)
        # Where a row stands in its file decides its new file, so a repeated task writes the same rows.
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        dealt = stored.select("*", place.alias("_place")).where(F.col(store.key).isin(days)).join(F.broadcast(parts), store.key)
        rows = dealt.withColumn("_part", F.pmod("_place", "_parts")).repartition(store.key, "_part").select(*stored.columns)
        store.rewrite_days(dataset, rows, {d: found[d]["n_rows"] for d in days}, tier)
    store.drop_replaced(dataset, tier, keep_seconds)
    return {d: found[d]["n_files"] for d in todo}
