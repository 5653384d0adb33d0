"""Data-quality profiles of landed call records.

Redeliveries, late arrivals, request retries and source drift are all
answered with grouped aggregates keyed by the day or the record identity.
Counts per identity are pre-aggregated map-side before any shuffle, so a
hot subscriber or a heavily redelivered file adds no skew beyond one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.functions.dates import key_to_date
from daytide.spec import DEFAULT_DAY_KEY


def duplicate_delivery_report(
    df: DataFrame, record_key: list[str], key: str = DEFAULT_DAY_KEY
) -> DataFrame:
    """Per day: rows, distinct records, extra copies and records seen twice+.

    Two aggregation levels: copies per record (map-side combined), then per
    day.  Records are keyed within their day.
    """
    per_record = df.groupBy(key, *record_key).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy(key).agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_extra"),
        F.count_if(F.col("copies") > 1).alias("n_repeated"),
    )


def late_arrival_profile(df: DataFrame, event_ts: str, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """Per load day: rows by days between event date and load day."""
    lag = F.datediff(key_to_date(F.col(key)), F.to_date(F.col(event_ts)))
    return (
        df.select(key, lag.alias("lag"))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("lag") == 0).alias("n_lag0"),
            F.count_if(F.col("lag") == 1).alias("n_lag1"),
            F.count_if(F.col("lag") >= 2).alias("n_lag2plus"),
            F.count_if(F.col("lag") < 0).alias("n_future"),
            F.count_if(F.col("lag").isNull()).alias("n_no_event"),
        )
    )


# Layouts of a provisioning transaction time: a space or a 'T' between date
# and time, the latter with milliseconds.
TRANSACTION_TIME_PATTERNS = (
    r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$",
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}\.\d{3})$",
)


def parse_transaction_time(col: str) -> F.Column:
    """Zone-less time from either accepted layout; any other text, or a
    time not on the calendar, is null.  Built from its parts, so no session
    time zone is ever applied."""
    c = F.col(col)

    def part(pattern: str, i: int, typ: str = "int") -> F.Column:
        return F.regexp_extract(c, pattern, i).cast(typ)

    return F.coalesce(
        *[
            F.when(
                c.rlike(p),
                F.try_make_timestamp_ntz(
                    part(p, 1), part(p, 2), part(p, 3), part(p, 4), part(p, 5), part(p, 6, "decimal(8,6)")
                ),
            )
            for p in TRANSACTION_TIME_PATTERNS
        ]
    )


def latest_request_state(df: DataFrame) -> DataFrame:
    """Latest state of each provisioning request across its retries.

    Order: latest time (nulls last), then larger day, then status ascending
    (nulls last).  Computed as one ``min_by`` aggregate per request over a
    sortable struct; it combines map-side, so a request retried many times
    sends one partial row per task instead of all its retries to one task.
    """
    parsed = df.select(
        "request_id", "msisdn", "status", "tbl_dt", parse_transaction_time("transaction_date_time").alias("txn_time")
    )
    t = F.col("txn_time")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, t)
    order = F.struct(
        t.isNull().alias("no_time"),
        (-micros).alias("neg_time"),
        (-F.col("tbl_dt")).alias("neg_day"),
        F.col("status").isNull().alias("no_status"),
        F.col("status").alias("status"),
        F.col("msisdn").alias("msisdn"),
    )
    value = F.struct("msisdn", "status", "txn_time", "tbl_dt")
    return (
        parsed.groupBy("request_id")
        .agg(F.min_by(value, order).alias("w"))
        .select("request_id", "w.msisdn", "w.status", "w.txn_time", "w.tbl_dt")
    )


def stale_days(stored_counts: DataFrame, source: DataFrame, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """Stored days whose row count differs from the source's for that day.

    ``stored_counts`` has one row per stored day (``key, stored_rows``),
    empty stored days included; the source is reduced to one row per day
    before the join, so the join is tiny whatever the table size.  Only the
    stored days of the source are read.
    """
    days = [r[0] for r in stored_counts.select(key).distinct().collect()]
    src = source.where(F.col(key).isin(days)).groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    return (
        stored_counts.join(src, key, "left")
        .select(key, "stored_rows", F.coalesce("source_rows", F.lit(0)).alias("source_rows"))
        .where(F.col("stored_rows") != F.col("source_rows"))
    )


def key_skew_report(tables: dict[str, DataFrame], key: str = "msisdn_key") -> DataFrame:
    """Per table: rows, distinct non-null keys, and the busiest key's share.

    A planning aid for joins and aggregations on ``key``: a share near one
    third means one task would receive a third of the rows without salting
    or adaptive skew handling.  Counts per key are pre-aggregated map-side
    and the busiest key is picked with ``max_by``, so the hot key itself
    never lands whole in one task.
    """
    from functools import reduce

    parts = []
    for name, df in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        known = F.col(key).isNotNull()
        summary = per_key.agg(
            F.sum("c").alias("n_rows"),
            F.count_if(known).alias("n_keys"),
            F.max(F.when(known, F.struct(F.col("c"), (-F.col(key)).alias("neg")))).alias("t"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("dataset"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col("n_keys").cast("bigint").alias("n_keys"),
                (-F.col("t.neg")).alias("top_key"),
                F.col("t.c").alias("top_rows"),
                (F.col("t.c") / F.col("n_rows")).alias("top_share"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def service_type_variants(df: DataFrame) -> DataFrame:
    """Each raw service-type spelling (null included) with its normalized
    (trimmed, upper-cased) value, the enriched type it maps to, and its rows."""
    norm = F.upper(F.trim(F.col("servicetype")))
    return df.groupBy(norm.alias("service_norm"), "servicetype", "servicetypeenrich").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


# Layouts of a counterpart number, tested in this order: a full number in
# plain digits (seven or more), a number with a leading '+', a short code of
# one to six digits, and either number form with blanks around it.
PARTY_NUMBER_CLASSES = (
    ("plain", r"^[0-9]{7,}$"),
    ("plus", r"^\+[0-9]+$"),
    ("short_code", r"^[0-9]{1,6}$"),
)


def party_number_formats(df: DataFrame, col: str, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """Per day: how the counterpart numbers in ``col`` are written.

    Every row lands in exactly one class (``n_plain``, ``n_plus``,
    ``n_short_code``, ``n_padded``, ``n_null``, ``n_other``), which sizes the
    normalization a presentation view has to do.  One grouped aggregate of
    conditional counts: partial counts per task, one row per day after the
    shuffle, whatever the day's size.
    """
    c = F.col(col)
    label = F.when(c.isNull(), F.lit("null"))
    for name, pattern in PARTY_NUMBER_CLASSES:
        label = label.when(c.rlike(pattern), F.lit(name))
    label = label.when(
        (F.trim(c) != c) & F.trim(c).rlike(r"^\+?[0-9]+$"), F.lit("padded")
    ).otherwise(F.lit("other"))
    classes = [name for name, _ in PARTY_NUMBER_CLASSES] + ["padded", "null", "other"]
    labelled = df.select(key, label.alias("fmt"))
    return labelled.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col("fmt") == name).alias(f"n_{name}") for name in classes],
    )
