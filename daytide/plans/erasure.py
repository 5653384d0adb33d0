"""Erase the stored records of people who must be forgotten.

Only days that hold such records are rewritten.  Requests and records meet in a
join of both sides' numbers, so neither has to fit one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.store.daystore import APPEND_KEY, CUMULATIVE, MATERIALIZED, SNAPSHOT, DayStore


def _marked(rows: DataFrame, numbers: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``_erase``: whether one of ``columns`` holds a requested number."""
    hits = []
    for i, column in enumerate(columns):
        requested = numbers.select(F.col("number").alias(f"_number{i}"))
        rows = rows.join(requested, F.col(column).cast("string") == F.col(f"_number{i}"), "left")
        hits.append(F.col(f"_number{i}").isNotNull())
    return rows.withColumn("_erase", reduce(or_, hits))


def erase_records(store: DayStore, dataset: str, numbers: DataFrame, columns: list[str]) -> dict[int, int]:
    """Erase the rows of ``dataset`` that hold one of ``numbers`` in one of ``columns``.

    ``numbers`` has a text column ``number``; repeats and nulls in it are
    ignored.  Returns the rows erased per stored day.  Days without such rows are not
    rewritten, and a day that loses all its rows still counts as stored.

    The rows go from everything the store holds of the dataset: materialized copies of
    a rewritten day are dropped, to be built anew from what is left; cumulative tables
    and copies of views and months are rewritten where they hold such rows; and the
    files of all replaced days are removed at once.  A copy that keeps none of
    ``columns`` names nobody and stays.  The run log names days and counts, never a number.
    """
    numbers = numbers.select("number").where("number IS NOT NULL").distinct()
    erase_from_copies(store, dataset, numbers, columns)
    key, erased = store.key, {}
    if store.has_table(dataset):
        stored = store.read(dataset)
        found = _marked(stored.select(key, *columns), numbers, columns).where("_erase").groupBy(key).count().collect()
        erased = {r[key]: r["count"] for r in found}
    if erased:
        days = sorted(erased)
        kept = _marked(stored.where(F.col(key).isin(days)), numbers, columns).where("NOT _erase").select(*stored.columns)
        # Copies go first: a failure later leaves days to erase, so the next run goes on.
        store.drop_days(dataset, sorted(set(days) & store.stored_day_keys(dataset, MATERIALIZED)), MATERIALIZED)
        store.write_days(dataset, kept, days, SNAPSHOT, "erase")
        store.log({"dataset": dataset, "tier": "erased", "tbl_dt": d, "action": "erase", "n_rows": erased[d]} for d in days)
    for tier in (SNAPSHOT, MATERIALIZED, CUMULATIVE):
        store.drop_replaced(dataset, tier)
    return erased


def erase_from_copies(store: DayStore, dataset: str, numbers: DataFrame, columns: list[str]) -> None:
    """Erase rows from the dataset's cumulative table and from the copies that the run log names."""
    if store.has_table(dataset, CUMULATIVE):
        keys = [store.key, APPEND_KEY]
        table = store.read(dataset, CUMULATIVE)
        held = [c for c in columns if c in table.columns]
        if held:
            hit = _marked(table.select(*keys, *held), numbers, held).where("_erase").select(*keys).distinct()
            parts = [tuple(r) for r in hit.collect()]
            if parts:
                touched = table.join(F.broadcast(store.spark.createDataFrame(parts, hit.schema)), keys, "left_semi")
                store.replace_parts(dataset, _marked(touched, numbers, held).where("NOT _erase").select(*table.columns), keys, parts, CUMULATIVE)
    logged = store.run_log().where((F.col("dataset") == dataset) & (F.col("tier") == MATERIALIZED) & F.col("detail").isNotNull())
    for name in sorted(r[0] for r in logged.select("detail").distinct().collect()):
        if not store.exists(name):
            continue
        copy = store.spark.table(store.name(name))
        held = [c for c in columns if c in copy.columns]
        if held and not _marked(copy.select(*held), numbers, held).where("_erase").isEmpty():
            store.replace_copy(name, _marked(copy, numbers, held).where("NOT _erase").select(*copy.columns))
