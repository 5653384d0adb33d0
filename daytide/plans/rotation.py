"""Monthly rotation: a whole-month materialization, versioned by business date.

Each run stores a new version ``rfl_<dataset>_<yyyyMMdd>`` of the business
date's month, repoints the monthly view ``<dataset>_<yyyyMM>`` to it, and
only then drops the versions named for the previous days.  The newest version
of an earlier month is kept, so last month's final state survives the turn of
the month.  A rerun finds its version stored and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.functions.dates import business_day, day_key
from daytide.functions.names import materialization_name
from daytide.operators.slicing import project, slice_day_range
from daytide.spec import Layout
from daytide.store.daystore import EXPIRE_ACTION, MATERIALIZED, DayStore
from daytide.store.materialize import materialize
from daytide.store.views import publish_view

# Versions named for this many days before the business date are dropped.
DEFAULT_DROP_DAYS = 4


def month_bounds(d: dt.date) -> tuple[dt.date, dt.date]:
    first = d.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def versions(store: DayStore, dataset: str) -> list[str]:
    prefix = materialization_name(dataset, 0)[:-1]
    return sorted(
        t.name
        for t in store.spark.catalog.listTables(store.database)
        if t.name.startswith(prefix) and t.name[len(prefix):].isdigit() and len(t.name) - len(prefix) == 8
    )


def rotate_monthly(
    store: DayStore,
    dataset: str,
    source_table: str,
    columns: list[str] | None,
    now: dt.datetime,
    drop_days: int = DEFAULT_DROP_DAYS,
    layout: Layout = Layout(),
) -> dict:
    """One monthly rotation at ``now``.  Returns what it did."""
    spark = store.spark
    bday = business_day(now)
    version = materialization_name(dataset, day_key(bday))
    first, last = month_bounds(bday)
    created = False
    if not store.exists(version):
        src = spark.table(source_table)
        rows = slice_day_range(src, first, last, store.key)
        kept = project(rows, columns).columns
        materialize(store, version, rows, layout, dataset=dataset, period_key=day_key(bday), columns=kept)
        created = True
    month_view = store.name(f"{dataset}_{first.year * 100 + first.month}")
    publish_view(spark, month_view, f"SELECT * FROM {store.name(version)}")
    # Drop versions of the previous days, keeping each earlier month's newest.
    existing = versions(store, dataset)
    newest_of_month: dict[int, str] = {}
    for v in existing:
        newest_of_month[int(v[-8:-2])] = max(v, newest_of_month.get(int(v[-8:-2]), v))
    dropped, errors = [], []
    for i in range(1, drop_days + 1):
        old = materialization_name(dataset, day_key(bday - dt.timedelta(days=i)))
        if old not in existing:
            continue
        month = int(old[-8:-2])
        if month != first.year * 100 + first.month and newest_of_month.get(month) == old:
            continue
        try:
            spark.sql(f"DROP TABLE IF EXISTS {store.name(old)}")
            dropped.append(old)
            store.log([{"dataset": dataset, "tier": MATERIALIZED, "tbl_dt": int(old[-8:]), "action": EXPIRE_ACTION, "detail": old}])
        except Exception as exc:  # a failed drop of an old version is ignored
            errors.append((old, str(exc)))
    return {"version": version, "created": created, "dropped": dropped, "errors": errors}


def version_report(store: DayStore, dataset: str) -> DataFrame:
    """``version_name, month_key, n_rows`` of every stored version."""
    spark = store.spark
    vs = versions(store, dataset)
    if not vs:
        return spark.createDataFrame([], "version_name string, month_key int, n_rows bigint")
    parts = [
        spark.table(store.name(v)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(v).alias("version_name"), F.lit(int(v[-8:-2])).alias("month_key"), "n_rows"
        )
        for v in vs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
