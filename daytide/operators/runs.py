"""Job history and materialization states.

These read the logs a serving layer keeps: which job last built a dataset,
and whether each materialization is usable.  Newest-per-group is computed
with ``max_by`` over a struct, an aggregate that combines map-side, so a
dataset touched by a third of all jobs still sends one partial row per task
through the shuffle instead of all its jobs to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytide.functions.dates import business_day_column, date_to_key

# Query type of a job that builds a materialization.
MATERIALIZE_JOB_TYPE = "ACCELERATOR_CREATE"

# Status values, upper-cased, that mark a materialization usable or broken.
READY_STATUSES = ("ACTIVE", "CAN_ACCELERATE", "OK")
FAILED_STATUSES = ("FAILED", "INVALID", "DEPRECATED")


def dataset_paths(col: Column) -> Column:
    """Trimmed, non-empty, distinct entries of a comma-separated list."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda s: F.trim(s))
    return F.array_distinct(F.filter(parts, lambda s: s != F.lit("")))


def materialize_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.where(F.col("query_type") == MATERIALIZE_JOB_TYPE)


def latest_run(jobs: DataFrame, dataset_path: str, substring: bool = False) -> DataFrame:
    """Newest materialization job that touched ``dataset_path``.

    Paths match exactly; ``substring=True`` instead matches any listed path
    containing it.  Ties on time go to the larger job id.  No job, no row.
    """
    cand = materialize_jobs(jobs)
    paths = dataset_paths(F.col("queried_datasets"))
    if substring:
        cand = cand.where(F.exists(paths, lambda p: p.contains(dataset_path)))
    else:
        cand = cand.where(F.array_contains(paths, dataset_path))
    return (
        cand.orderBy(F.col("submitted_ts").desc(), F.col("job_id").desc())
        .limit(1)
        .select("job_id", "submitted_ts", "job_state")
    )


def latest_run_per_dataset(jobs: DataFrame) -> DataFrame:
    """For every dataset path in materialization jobs, the newest such job."""
    exploded = materialize_jobs(jobs).select(
        F.explode(dataset_paths(F.col("queried_datasets"))).alias("dataset_path"),
        F.struct("submitted_ts", "job_id", "job_state").alias("job"),
    )
    newest = exploded.groupBy("dataset_path").agg(F.max("job").alias("job"))
    return newest.select("dataset_path", "job.job_id", "job.submitted_ts", "job.job_state")


def status_class(status: Column) -> Column:
    """``ready``, ``failed`` or ``pending`` from a raw status (upper-cased,
    not trimmed; null and anything else is pending)."""
    up = F.upper(status)
    return (
        F.when(up.isin(*READY_STATUSES), F.lit("ready"))
        .when(up.isin(*FAILED_STATUSES), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )


def materialization_status(states: DataFrame, key: str = "reflection_id") -> DataFrame:
    """Class each materialization by its latest observations.

    When several observations share the latest time, the most cautious class
    wins: failed, then pending, then ready.  Computed as one aggregate per id:
    the max of ``(observed_ts, severity)``.
    """
    severity = (
        F.when(F.col("_cls") == "failed", 3).when(F.col("_cls") == "pending", 2).otherwise(1)
    )
    return (
        states.withColumn("_cls", status_class(F.col("status")))
        .groupBy(key)
        .agg(F.max(F.struct(F.col("observed_ts"), severity.alias("sev"))).alias("m"))
        .select(
            key,
            F.col("m.observed_ts").alias("last_observed"),
            F.when(F.col("m.sev") == 3, "failed")
            .when(F.col("m.sev") == 2, "pending")
            .otherwise("ready")
            .alias("status_class"),
        )
    )


def status_of(states: DataFrame, name: str) -> str:
    """Class of the named materialization (case-insensitive); none is pending."""
    rows = (
        materialization_status(
            states.where(F.lower("reflection_name") == name.lower()).withColumn("_name", F.lower("reflection_name")),
            key="_name",
        )
        .select("status_class")
        .collect()
    )
    return rows[0]["status_class"] if rows else "pending"


def business_dates(df: DataFrame, ts: str, id_col: str) -> DataFrame:
    """Business date and key for each row's instant."""
    d = business_day_column(F.col(ts))
    return df.select(id_col, d.alias("business_day"), date_to_key(d).alias("business_key"))
