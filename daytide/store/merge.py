"""Merge a delivery of records into stored days by record identity.

Only the day partitions the delivery touches are read and rewritten: the
stored rows of those days minus the delivered identities, plus the delivered
records (each identity once).  Stored records that were not delivered stay.
A record's day is part of its identity's delivery, so a delivered record
replaces the stored one of the same day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.store.daystore import SNAPSHOT, DayStore


def merge_records(
    store: DayStore, dataset: str, delivery: DataFrame, record_key: list[str], tier: str = SNAPSHOT
) -> dict[int, int]:
    """Upsert ``delivery`` into the dataset's stored days; returns rows per
    rewritten day.  Applying the same delivery twice changes nothing."""
    key = store.key
    fresh = delivery.dropDuplicates(record_key)
    days = sorted(r[0] for r in delivery.select(key).distinct().collect())
    if not days:
        return {}
    if store.has_table(dataset, tier):
        current = store.read(dataset, tier).where(F.col(key).isin(days))
        kept = current.join(fresh.select(*record_key, key), [*record_key, key], "left_anti")
        merged = kept.unionByName(fresh.select(*current.columns))
    else:
        merged = fresh
    return store.write_days(dataset, merged, days, tier, action="merge")
