"""Attribute usage to what its subscriber had bought last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytide.spec import DEFAULT_DAY_KEY


def latest_product(usage: DataFrame, purchases: DataFrame) -> DataFrame:
    """``usage`` with the ``product_id`` of the latest purchase at or before each record's time.

    Both have ``msisdn_key`` and ``at``.  Of purchases at the same time the greater
    product wins.  Records without an earlier purchase, a subscriber or a time get null.

    A subscriber's records are compared hour by hour, so a very busy one is spread over
    many tasks.  What was bought before an hour is found first, from one row for each
    hour in which the subscriber bought or used something.
    """
    hour = F.date_trunc("hour", "at")
    known = F.col("msisdn_key").isNotNull() & F.col("at").isNotNull()
    bought = purchases.where(known).groupBy("msisdn_key", hour.alias("hour"), "at").agg(F.struct(F.max("product_id").alias("product_id")).alias("bought"))
    used = usage.where(known).withColumn("hour", hour)

    hours = bought.groupBy("msisdn_key", "hour").agg(F.max_by("bought", "at").alias("last")).unionByName(
        used.select("msisdn_key", "hour").distinct(), allowMissingColumns=True
    )
    hours = hours.groupBy("msisdn_key", "hour").agg(F.first("last", ignorenulls=True).alias("last"))
    past = Window.partitionBy("msisdn_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("msisdn_key", "hour", F.last("last", ignorenulls=True).over(past).alias("bought")).where("bought IS NOT NULL")

    # At equal times a purchase comes before the usage; what was carried over comes first of all.
    events = (
        used.withColumn("turn", F.lit(2))
        .unionByName(bought.withColumn("turn", F.lit(1)), allowMissingColumns=True)
        .unionByName(carried.withColumn("turn", F.lit(0)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("msisdn_key", "hour").orderBy(F.col("at").asc_nulls_first(), "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("bought", F.last("bought", ignorenulls=True).over(so_far)).where("turn = 2")
    product = F.col("bought.product_id").alias("product_id")
    return found.select(*usage.columns, product).unionByName(usage.where(~known), allowMissingColumns=True)


def product_usage(charging: DataFrame, requests: DataFrame, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """What each product carried and earned per day: mobile data records by the product bought last.

    ``requests`` are product requests with ``at``, when they were made.  Successful ones
    for data or bundles count as purchases.  A redelivered record counts once.
    """
    purchases = requests.where(
        (F.lower(F.trim("status")) == "success") & ~F.col("action").eqNullSafe("UNSUBSCRIBE") & F.col("product_type").isin("DATA", "BUNDLE")
    ).select("msisdn_key", "at", "product_id")
    used = charging.where("servicetypeenrich = 'GPRS'").select(
        "file_name", "file_offset", key, "msisdn_key", F.col("original_timestamp_enrich").alias("at"), "serviceduration", "totalcharge_money"
    ).dropDuplicates(["file_name", "file_offset"]).drop("file_name", "file_offset")
    return latest_product(used, purchases).groupBy(key, "product_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("msisdn_key").alias("n_subscribers"),
        F.sum(F.col("serviceduration").cast("bigint")).alias("data_bytes"),
        F.sum(F.col("totalcharge_money").cast("decimal(28,4)")).cast("decimal(28,4)").alias("total_charge"),
    )
