"""Usage summaries analysts read from the published call records.

Exact sums of money stay decimal.  Distinct counts over a day are exact
where the contract is exact and use HyperLogLog++ (``approx_count_distinct``)
where a bounded relative error is enough, which keeps per-day state at a few
kilobytes however many subscribers a day has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytide.functions.dates import date_to_key, key_to_date
from daytide.spec import DEFAULT_DAY_KEY

# Units of ``serviceduration``: seconds of voice and bytes of data.
VOICE_UNIT = "s"
DATA_UNIT = "bytes"


# What :func:`daily_service_usage` reads of a record.
USAGE_COLUMNS = [
    "tbl_dt", "servicetypeenrich", "msisdn_key", "totalcharge_money", "serviceduration", "serviceduration_unit"
]


def distinct_records(df: DataFrame, record_key: list[str], columns: list[str]) -> DataFrame:
    """``columns`` of each record once.  Redelivered copies are exact copies,
    so equal rows are one record; they are hashed, never sorted."""
    return df.select(*record_key, *columns).distinct()


def daily_service_usage(records: DataFrame, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """Per day and service type: records, subscribers, charge, voice, data."""
    dur = F.col("serviceduration")
    unit = F.col("serviceduration_unit")
    return records.groupBy(key, "servicetypeenrich").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("msisdn_key").alias("n_subscribers"),
        F.sum(F.col("totalcharge_money").cast("decimal(28,4)")).cast("decimal(28,4)").alias("total_charge"),
        F.coalesce(F.sum(F.when(unit == VOICE_UNIT, dur)), F.lit(0)).cast("bigint").alias("voice_seconds"),
        F.coalesce(F.sum(F.when(unit == DATA_UNIT, dur)), F.lit(0)).cast("bigint").alias("data_bytes"),
    )


def approx_daily_subscribers(df: DataFrame, rsd: float = 0.01, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """Estimated distinct non-null subscribers per day (HyperLogLog++)."""
    return df.groupBy(key).agg(
        F.approx_count_distinct("msisdn_key", rsd).cast("bigint").alias("est_subscribers")
    )


def approx_duration_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of duration per service type.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error
    is at most ``1/accuracy`` of the group size.
    """
    d = df.where(F.col("serviceduration").isNotNull())
    return d.groupBy("servicetypeenrich").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("serviceduration", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("serviceduration", 0.95, accuracy).cast("bigint").alias("p95"),
    )


def top_subscribers_per_day(df: DataFrame, k: int = 3, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """The ``k`` busiest subscribers of each day, ties to the smaller key.

    Counts are aggregated first (one row per day and subscriber), and the
    rank filter is planned as a group limit, so each task keeps only its top
    ``k`` per day before the final shuffle.
    """
    counts = (
        df.where(F.col("msisdn_key").isNotNull())
        .groupBy(key, "msisdn_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy(key).orderBy(F.col("n_rows").desc(), F.col("msisdn_key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(key, F.col("rank").cast("int"), "msisdn_key", "n_rows")
    )


def active_base_movement(tables: list[DataFrame], n_days: int = 30, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """Per calendar day: subscribers seen in the last ``n_days`` days (that day
    included), and how many of them joined and left since the day before.

    Tables shrink to distinct (subscriber, day) pairs first.  A subscriber joins
    on a day more than ``n_days`` after the one before it, and leaves ``n_days``
    after a day that no other follows in time; days in between need no rows.
    """
    seen = reduce(
        DataFrame.unionByName, [t.select("msisdn_key", key_to_date(F.col(key)).alias("day")) for t in tables]
    ).distinct()
    w = Window.partitionBy("msisdn_key").orderBy("day")
    visits = seen.where("msisdn_key IS NOT NULL AND day IS NOT NULL").select(
        "day", F.lag("day").over(w).alias("before"), F.lead("day").over(w).alias("after")
    )
    gone = F.date_add("day", n_days)
    joins = F.col("before").isNull() | (F.col("day") > F.date_add("before", n_days))
    leaves = F.col("after").isNull() | (F.col("after") > gone)
    moves = (
        visits.where(joins)
        .select("day", F.lit(1).alias("joined"), F.lit(0).alias("left"))
        .unionByName(visits.where(leaves).select(gone.alias("day"), F.lit(0).alias("joined"), F.lit(1).alias("left")))
        .groupBy("day")
        .agg(F.sum("joined").alias("joined"), F.sum("left").alias("left"))
    )
    bounds = seen.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo IS NOT NULL")
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    joined, left = F.coalesce("joined", F.lit(0)), F.coalesce("left", F.lit(0))
    # The running total has one row per calendar day to go over.
    return calendar.join(moves, "day", "left").select(
        date_to_key(F.col("day")).alias(key),
        F.sum(joined - left).over(Window.orderBy("day")).alias("n_active"),
        joined.alias("n_joined"),
        left.alias("n_left"),
    )


def call_charge_reconciliation(switch: DataFrame, charging: DataFrame) -> DataFrame:
    """Per day of the call and subscriber: calls and seconds that the switch
    recorded, those charged, and the seconds between them.

    A call counts on the day it was made, whatever day its record was loaded.
    Unknown days and subscribers form groups of their own, so no call is lost.
    """
    made = switch.where("record_type = 'MOC' AND duration > 0").select(
        "record_id", F.to_date("event_timestamp_enrich").alias("call_day"), "msisdn_key", F.col("duration").alias("seconds")
    ).dropDuplicates(["record_id"])
    charged = charging.where(
        F.col("servicetypeenrich").isin("VOICE", "VoLTE")
        & (F.col("serviceduration_unit") == VOICE_UNIT)
        & (F.col("serviceduration") > 0)
    ).select(
        "file_name", "file_offset", F.to_date("original_timestamp_enrich").alias("call_day"), "msisdn_key",
        F.col("serviceduration").alias("seconds"),
    ).dropDuplicates(["file_name", "file_offset"])

    def side(calls: DataFrame, by_switch: bool) -> DataFrame:
        return calls.select("call_day", "msisdn_key", "seconds", F.lit(by_switch).alias("by_switch"))

    of_switch = F.col("by_switch")
    seconds = F.col("seconds").cast("bigint")
    return (
        side(made, True)
        .unionByName(side(charged, False))
        .groupBy("call_day", "msisdn_key")
        .agg(
            F.count_if(of_switch).alias("switch_calls"),
            F.sum(F.when(of_switch, seconds).otherwise(0)).alias("switch_seconds"),
            F.count_if(~of_switch).alias("charged_calls"),
            F.sum(F.when(~of_switch, seconds).otherwise(0)).alias("charged_seconds"),
        )
        .withColumn("gap_seconds", F.col("switch_seconds") - F.col("charged_seconds"))
    )
