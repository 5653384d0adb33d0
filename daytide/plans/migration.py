"""Move one-day tables of an older layout into the day-partitioned store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytide.store.daystore import DayStore, quote
from daytide.store.views import semantic_view, union_all


def _conform(shard: DataFrame, schema: T.StructType) -> DataFrame:
    """``shard`` in the columns and types of ``schema``; what it lacks is null."""
    return shard.select(
        *[(F.col(f"`{f.name}`") if f.name in shard.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    )


def migrate_shards(store: DayStore, dataset: str, shards: dict[int, str], schema: T.StructType) -> None:
    """Store the days of ``shards`` (day to table name), then retire those tables.

    Days already stored are not written again, so a run that was stopped can be
    repeated with the tables that are left.  Every day is compared with its table
    before the dataset's view is published, and only then are the tables dropped;
    a difference stops the migration and leaves them all.
    """
    if not shards:
        return
    spark = store.spark
    pending = sorted(set(shards) - store.stored_day_keys(dataset))
    if pending:
        store.write_days(dataset, union_all([_conform(spark.table(shards[d]), schema) for d in pending]), pending)
    counted = union_all(
        [spark.table(t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(d).alias("day"), "n") for d, t in shards.items()]
    )
    held = {r["tbl_dt"]: r["n_rows"] for r in store.partition_counts(dataset).collect()}
    wrong = sorted(r["day"] for r in counted.collect() if held.get(r["day"]) != r["n"])
    if wrong:
        raise ValueError(f"{dataset}: stored days {wrong} differ from their tables")
    semantic_view(store, dataset)
    for table in shards.values():
        spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
