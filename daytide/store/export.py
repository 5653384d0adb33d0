"""Daily export: split a timestamp range into one Parquet output per day.

One scan of the source feeds one partitioned write: every day is a
directory ``export_day=<yyyyMMdd>`` whose files start with the day bucket
column.  Rows are rebalanced by day before the write: adaptive execution
splits a day larger than the advisory partition size over several tasks and
packs small days together, so a hot day is never written by one task and a
month over thousands of input splits does not leave one small file per
split and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.functions.dates import date_to_key, day_key, midnight
from daytide.operators.slicing import slice_time_window
from daytide.sources.files import path_exists

EXPORT_PARTITION = "export_day"


def export_by_day(
    df: DataFrame,
    ts: str,
    first_day: dt.date,
    last_day: dt.date,
    out_path: str,
    bucket: str = "pickup_day",
    overwrite: bool = False,
) -> DataFrame:
    """Export rows with ``first_day 00:00 <= ts < last_day+1 00:00`` by day.

    Fails before writing when a requested day already has an output, unless
    ``overwrite`` is set (then only the requested days are replaced).
    Returns one row per calendar day of the range with its row count,
    zero-row days included.
    """
    spark = df.sparkSession
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    if not overwrite:
        clash = [d for d in days if path_exists(spark, f"{out_path}/{EXPORT_PARTITION}={day_key(d)}")]
        if clash:
            raise FileExistsError(f"export days already exist: {[day_key(d) for d in clash]}")
    window = slice_time_window(
        df, ts, dt.datetime.combine(first_day, dt.time()), dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    )
    out = (
        window.select(midnight(F.col(ts)).alias(bucket), "*")
        .withColumn(EXPORT_PARTITION, date_to_key(F.to_date(F.col(ts))))
        .hint("rebalance", EXPORT_PARTITION)
    )
    (
        out.write.format("parquet")
        .mode("overwrite" if overwrite else "append")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EXPORT_PARTITION)
        .save(out_path)
    )
    # Counted in the source, reading its time only: a replaced day without new rows still has its old files here.
    counts = {r[0]: r[1] for r in window.groupBy(date_to_key(F.to_date(F.col(ts)))).count().collect()}
    nothing = spark.createDataFrame([], out.drop(EXPORT_PARTITION).schema)
    for d in days:
        if not counts.get(day_key(d)):
            # A day without rows is exported too, as a file without rows.
            nothing.write.mode("overwrite").parquet(f"{out_path}/{EXPORT_PARTITION}={day_key(d)}")
    return _summary(spark, days, counts, bucket)


def _summary(spark: SparkSession, days: list[dt.date], counts: dict, bucket: str) -> DataFrame:
    rows = [(dt.datetime.combine(d, dt.time()), counts.get(day_key(d), 0)) for d in days]
    return spark.createDataFrame(rows, f"{bucket} timestamp_ntz, n_rows bigint")


def export_leftovers(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Account for every row against an export window: exported, or left out
    and why (null time, before the range, after it)."""
    c = F.col(ts)
    typ = "timestamp_ntz" if df.schema[ts].dataType.typeName() == "timestamp_ntz" else "timestamp"
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast(typ)
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast(typ)
    reason = (
        F.when(c.isNull(), "null_pickup")
        .when(c < lo, "before_range")
        .when(c >= hi, "after_range")
        .otherwise("exported")
    )
    return df.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))
