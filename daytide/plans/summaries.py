"""Daily summaries that outlive the records they were taken from.

A summary is a small table beside a dataset's stored days.  Every load or rebuild of a
day replaces that day's part of it, before the day's records can expire; an expiry
leaves it alone.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.functions.dates import key_to_date
from daytide.store.daystore import DayStore

#: Sketches of 2**SKETCH_SIZE registers: estimates are off by 0.8 % typically, and by 2.5 % hardly ever.
SKETCH_SIZE = 14


@dataclasses.dataclass(frozen=True)
class Summary:
    """``of`` turns a day's stored rows into its summary rows, which keep the day key."""

    name: str
    of: Callable[[DataFrame], DataFrame]

    def tier(self) -> str:
        return f"summary_{self.name}"


def update(store: DayStore, dataset: str, days: list[int], summaries: tuple[Summary, ...]) -> None:
    """Take the summaries of stored ``days`` anew; those of other days stay."""
    for summary in summaries:
        rows = store.read(dataset).where(F.col(store.key).isin(days))
        store.write_days(dataset, summary.of(rows), days, summary.tier(), "rebuild")


def usage_totals(records: DataFrame) -> DataFrame:
    """Records and charges per day and service; a redelivered record counts once."""
    once = records.dropDuplicates(["tbl_dt", "file_name", "file_offset"])
    return once.groupBy("tbl_dt", "servicetypeenrich").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("totalcharge_money").cast("decimal(28,4)").alias("total_charge")
    )


def subscriber_sketches(records: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct subscribers per day and service."""
    return records.groupBy("tbl_dt", "servicetypeenrich").agg(F.hll_sketch_agg("msisdn_key", SKETCH_SIZE).alias("subscribers"))


USAGE = Summary("usage", usage_totals)
REACH = Summary("reach", subscriber_sketches)


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct subscribers per week, month and overall, for each service and for all together.

    Daily sketches are merged, so no record is read.  ``period_start`` is the first
    calendar day of the week (Monday) or month, and the earliest day for ``all``.
    """
    day = key_to_date(F.col("tbl_dt"))
    starts = {"week": F.date_trunc("week", day), "month": F.date_trunc("month", day)}
    periods = [F.struct(F.lit(name).alias("type"), F.date_format(start, "yyyyMMdd").cast("int").alias("start")) for name, start in starts.items()]
    whole = F.struct(F.lit("all").alias("type"), F.lit(None).cast("int").alias("start"))
    # Each sketch counts for its service and for all services (null).
    both = F.array(F.col("servicetypeenrich"), F.lit(None).cast("string"))
    dealt = sketches.withColumn("period", F.explode(F.array(*periods, whole))).withColumn("service", F.explode(both))
    merged = dealt.groupBy("period", "service").agg(F.hll_union_agg("subscribers").alias("subscribers"), F.min("tbl_dt").alias("first"))
    return merged.select(
        F.col("period.type").alias("period_type"), F.coalesce("period.start", "first").alias("period_start"),
        F.col("service").alias("servicetypeenrich"), F.hll_sketch_estimate("subscribers").alias("est_subscribers"),
    )
