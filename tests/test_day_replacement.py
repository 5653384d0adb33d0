"""Days change over whole, overlapping runs share the work, and stopped runs can be repeated.

All rows, subscriber numbers included, are made up for the tests.
"""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from daytide.plans import backfill, lifecycle
from daytide.plans.compaction import compact_days, day_files
from daytide.plans.corrections import changed_days, rebuild_changed
from daytide.plans.erasure import erase_records
from daytide.spec import DatasetSpec, Layout
from daytide.store.daystore import CUMULATIVE, MATERIALIZED, DayStore
from daytide.store.materialize import materialize

DAYS = [20251201, 20251202, 20251203]
SCHEMA = "line long, account string, tags array<string>, tbl_dt int"


def _rows(spark, extra=()):
    return spark.createDataFrame([(i, f"a{i % 4}", ["x", None], d) for d in DAYS for i in range(20)] + list(extra), SCHEMA)


def _dataset(store, name, rows):
    return lifecycle.Dataset(DatasetSpec("calls"), store.register_frame(name, rows), None)


class Stopped(BaseException):
    """The end of a process."""


def test_a_stopped_write_leaves_whole_days(spark, monkeypatch):
    store = DayStore.create(spark, "whole")
    store.write_days("calls", _rows(spark), DAYS)
    point = DayStore._point

    def stop_after_one(self, table, folder, keys, parts, held):
        point(self, table, folder, keys, parts[:1], held)
        raise Stopped

    monkeypatch.setattr(DayStore, "_point", stop_after_one)
    with pytest.raises(Stopped):
        store.write_days("calls", _rows(spark).where("line < 5"), DAYS, action="rebuild")
    monkeypatch.undo()
    assert {r.tbl_dt: r["count"] for r in store.read("calls").groupBy("tbl_dt").count().collect()} == dict(zip(DAYS, (5, 20, 20), strict=True))
    store.write_days("calls", _rows(spark).where("line < 3 AND tbl_dt <> 20251203"), DAYS, action="rebuild")
    assert {r.tbl_dt: r.n_rows for r in store.partition_counts("calls").collect()} == dict(zip(DAYS, (3, 3, 0), strict=True))
    assert store.drop_replaced("calls", older_than=3600) == 0
    assert store.drop_replaced("calls") == 4
    assert store.read("calls").count() == 6


def test_changed_values_are_found_without_counting(spark):
    store = DayStore.create(spark, "corrections")
    rows = _rows(spark, [(None, "n", None, 20251201)])
    ds = _dataset(store, "v1", rows)
    lifecycle.load_days(store, ds, DAYS[:2], fingerprints=True)
    lifecycle.load_days(store, ds, DAYS[2:])
    assert not any(changed_days(store, ds).values())
    assert not any(changed_days(store, _dataset(store, "v2", rows.orderBy(F.desc("line")).withColumn("new", F.lit(None).cast("int")))).values())
    swapped = rows.withColumn("account", F.when(F.col("tbl_dt") == 20251202, F.concat("account", F.lit("!"))).otherwise(F.col("account")))
    ds = _dataset(store, "v3", swapped.withColumn("tags", F.when(F.col("tbl_dt") == 20251203, F.array(F.lit(None).cast("string"), F.lit("x"))).otherwise(F.col("tags"))))
    assert changed_days(store, ds) == dict(zip(DAYS, (False, True, True), strict=True))
    assert rebuild_changed(store, ds) == {20251202: 20, 20251203: 20}
    assert rebuild_changed(store, ds) == {}
    repeated = _dataset(store, "v4", rows.where("tbl_dt <> 20251201").union(rows.where("tbl_dt = 20251201 AND line <> 3")).union(rows.where("tbl_dt = 20251201 AND line = 4")))
    assert changed_days(store, repeated)[20251201]


def test_claims_have_one_winner_and_lapse(spark):
    store = DayStore.create(spark, "claims")
    first, second = store.claims(), DayStore.open(spark, store.database).claims()
    assert first.take(["a", "b"]) == {"a", "b"}
    assert second.take(["a", "b", "c"]) == {"c"}
    first.give_back(["a"])
    assert second.take(["a", "b"]) == {"a"}
    dead = store.claims(lease=0.05)
    assert dead.take(["d"]) == {"d"}
    time.sleep(0.1)
    assert second.take(["d"]) == {"d"}


def test_a_day_claimed_by_another_run_is_left_to_it(spark):
    store = DayStore.create(spark, "shared")
    ds = _dataset(store, "calls", _rows(spark))
    other = store.claims()
    other.take(["calls_20251202"])
    now = dt.datetime(2025, 12, 4, 9)
    report = {r.tbl_dt: r.action for r in lifecycle.daily_load(store, [ds], now).collect() if r.action != "expired"}
    assert report == {20251201: "loaded", 20251202: "claimed", 20251203: "loaded"}
    other.give_back()
    second = DayStore.open(spark, store.database)
    report = {r.tbl_dt: r.action for r in lifecycle.daily_load(second, [ds], now).collect()}
    assert report == {20251201: "skipped", 20251202: "loaded", 20251203: "skipped"}
    assert store.stored_day_keys("calls") == set(DAYS)


def test_a_stopped_backfill_goes_on(spark, monkeypatch):
    store = DayStore.create(spark, "resumed")
    sources = {"calls": store.register_frame("calls", _rows(spark))}
    blocks = [backfill.Block("20251201", None, ("calls", "lost")), backfill.Block("20251202", "20251203", ("calls",)), backfill.Block(None, None, ("calls",))]
    stage = DayStore._stage

    def stop_in_the_second(self, table, rows, keys):
        stage(self, table, rows.limit(7), keys)
        if rows.where("tbl_dt = 20251202").isEmpty():
            return stage(self, table, rows, keys)
        raise Stopped

    monkeypatch.setattr(DayStore, "_stage", stop_in_the_second)
    with pytest.raises(Stopped):
        backfill.resumable_backfill(store, "one", sources, blocks)
    monkeypatch.undo()
    assert store.read("calls", CUMULATIVE).count() == 20
    for run, total in (("one", 60), ("one", 60), ("two", 120)):
        outcomes = {(r.block_no, r.dataset): r.outcome for r in backfill.resumable_backfill(store, run, sources, blocks).collect()}
        assert outcomes == {(1, "calls"): "appended", (1, "lost"): "failed", (2, "calls"): "appended", (3, None): "skipped"}
        assert store.read("calls", CUMULATIVE).count() == total
    causes = {r.detail for r in store.run_log().where("action = 'failed'").collect()}
    assert causes == {"one-1: lost has no source", "two-1: lost has no source"}


def test_small_files_are_merged_once(spark):
    store = DayStore.create(spark, "compact")
    rows = _rows(spark)
    store.write_days("calls", rows.where("tbl_dt < 20251203").repartition(5), DAYS[:2])
    store.write_days("calls", rows.where("tbl_dt = 20251203").coalesce(1), DAYS[2:])
    assert set(compact_days(store, "calls", keep_seconds=0)) == set(DAYS[:2])
    assert {r.tbl_dt: (r.n_files, r.n_rows) for r in day_files(store, "calls").collect()} == dict.fromkeys(DAYS, (1, 20))
    assert sorted(map(str, store.read("calls").collect())) == sorted(map(str, rows.collect()))
    assert compact_days(store, "calls") == {}
    with pytest.raises(RuntimeError):
        store.rewrite_days("calls", rows.where("tbl_dt = 20251201 AND line > 3"), {20251201: 20})
    assert store.read("calls").count() == 60


def test_erasure_reaches_every_stored_copy(spark):
    store = DayStore.create(spark, "erase_all")
    rows = _rows(spark)
    ds = _dataset(store, "calls", rows)
    lifecycle.load_days(store, ds, DAYS)
    lifecycle.materialize_days(store, ds, DAYS[:1])
    store.append("calls", rows)
    store.append("calls", rows.where("account = 'a1' AND tbl_dt = 20251201"))
    materialize(store, "rfl_calls_202512", rows, Layout(("tbl_dt",)), dataset="calls", period_key=202512)
    materialize(store, "rfl_calls_tags", rows.select("tags"), dataset="calls")
    lifecycle.force_rebuild(store, ds, DAYS[:1])
    asked = spark.createDataFrame([("a1",)], "number string")
    assert erase_records(store, "calls", asked, ["account"]) == dict.fromkeys(DAYS, 5)
    for table in (store.read("calls"), store.read("calls", CUMULATIVE), spark.table(store.name("rfl_calls_202512")), store.read("calls", MATERIALIZED)):
        assert table.where("account = 'a1'").isEmpty()
    assert store.read("calls", CUMULATIVE).count() == spark.table(store.name("rfl_calls_202512")).count() == 45
    assert spark.table(store.name("rfl_calls_tags")).count() == 60
    left = spark.read.option("recursiveFileLookup", "true").parquet(store.location + "/calls_snapshot_*")
    assert left.where("account = 'a1'").isEmpty()
    assert erase_records(store, "calls", asked, ["account"]) == {}
