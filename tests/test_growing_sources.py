"""Loads of sources that go on growing, and outputs for days without rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from daytide.operators.slicing import limit_per_day
from daytide.plans.lifecycle import Dataset, force_rebuild, load_days, publish
from daytide.plans.statements import run_statements
from daytide.spec import DatasetSpec, Layout
from daytide.store.daystore import DayStore
from daytide.store.export import export_by_day
from daytide.store.materialize import materialize

DAYS = [20251201, 20251202]


@pytest.fixture
def landed(spark):
    """A folder partitioned by day, and a function that lands rows in it."""
    path = f"{tempfile.mkdtemp(prefix='daytide-landed-')}/calls"

    def land(day, ids):
        rows = spark.createDataFrame([(i, f"n{i}", day) for i in ids], "id long, note string, tbl_dt int")
        rows.write.mode("append").partitionBy("tbl_dt").parquet(path)

    return path, land


def test_later_days_late_files_and_new_columns_are_stored(spark, landed):
    path, land = landed
    land(DAYS[0], [1, 2])
    store = DayStore.create(spark, "growing")
    source = store.register_source("calls", path)
    assert spark.table(source).count() == 2
    data = Dataset(DatasetSpec("calls"), source, ["id", "tbl_dt"], ["id", "tbl_dt"])
    assert load_days(store, data, [DAYS[0]]) == {DAYS[0]: 2}
    land(DAYS[1], [3])
    assert load_days(store, data, DAYS[1:]) == {DAYS[1]: 1}
    land(DAYS[0], [4])
    assert force_rebuild(store, data, [DAYS[0]]) == {DAYS[0]: 3}
    wider = Dataset(DatasetSpec("calls"), source, ["id", "note", "tbl_dt"], ["id", "note", "tbl_dt"])
    force_rebuild(store, wider, DAYS[1:])
    publish(store, wider)
    assert {(r.id, r.note) for r in store.read("calls").collect()} == {(1, None), (2, None), (4, None), (3, "n3")}


def test_days_without_rows_are_exported(spark):
    out = f"{tempfile.mkdtemp(prefix='daytide-export-')}/days"
    day = dt.date(2026, 1, 5)
    trips = spark.createDataFrame([(1, dt.datetime(2026, 1, 5, 8))], "id long, at timestamp_ntz")
    assert [r.n_rows for r in export_by_day(trips.limit(0), "at", day, day, out).collect()] == [0]
    with pytest.raises(FileExistsError):
        export_by_day(trips, "at", day, day, out)
    assert [r.n_rows for r in export_by_day(trips, "at", day, day, out, overwrite=True).collect()] == [1]
    assert spark.read.parquet(out).count() == 1
    assert [r.n_rows for r in export_by_day(trips.limit(0), "at", day, day, out, overwrite=True).collect()] == [0]
    assert spark.read.parquet(out).count() == 0


def test_a_failing_column_fails_its_statement(spark):
    found = run_statements(spark, ["SELECT CAST(concat('x', id) AS INT) AS n FROM range(5)", "SELECT id, id FROM range(5)"], "continue")
    assert [(o["outcome"], o["n_result_rows"]) for o in found] == [("failed", None), ("ok", 5)]


def test_a_layout_may_name_columns_that_are_not_kept(spark):
    store = DayStore.create(spark, "hidden")
    rows = spark.range(20).select("id", (F.col("id") % 3).alias("line"))
    assert materialize(store, "copy", rows, Layout(distribute_by=["line"], local_sort=["line"]), columns=["id"]) == 20
    assert spark.table(store.name("copy")).columns == ["id"]


def test_large_caps_cut_before_the_shuffle(spark):
    plan = limit_per_day(spark.range(100_000).withColumn("tbl_dt", F.col("id") % 3), 5000)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
