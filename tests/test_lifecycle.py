"""Lifecycle invariants on small tables built here."""

import datetime as dt
import decimal
import os
import tempfile

import pytest

from daytide.jobs import reports
from daytide.plans import lifecycle
from daytide.plans.statements import run_statements
from daytide.sources import folders
from daytide.spec import DatasetSpec, display_columns
from daytide.store.daystore import DayStore
from daytide.store.export import export_by_day
from daytide.store.merge import merge_records
from daytide.store.views import shard_union_view

SCHEMA = "id bigint, kind string, amount decimal(18,4), tbl_dt int"


def _rows():
    # two rows on each of three days, one exact repeat, one null kind
    return [
        (1, "a", 1, 20251201),
        (2, "b", 2, 20251201),
        (3, None, 3, 20251202),
        (3, None, 3, 20251202),
        (4, "a", 4, 20251203),
        (5, "b", 5, 20251203),
    ]


def _dataset(store, spark, rows, name="src", spec=None):
    df = spark.createDataFrame([(r[0], r[1], decimal.Decimal(r[2]), r[3]) for r in rows], SCHEMA)
    table = store.register_frame(name, df)
    return lifecycle.Dataset(spec or DatasetSpec("events", s3_keep_days=10, days_back_lookup=17), table, None)


def _counts(store, name="events"):
    return {r.tbl_dt: r.n_rows for r in store.partition_counts(name).collect()}


def test_rerun_changes_nothing_and_late_rows_wait_for_force(spark):
    store = DayStore.create(spark, "t_rerun")
    ds = _dataset(store, spark, _rows())
    now = dt.datetime(2025, 12, 4, 9)  # business day 20251203: loads 01..03
    lifecycle.daily_load(store, [ds], now)
    first = _counts(store)
    assert first == {20251201: 2, 20251202: 2, 20251203: 2}
    decisions = lifecycle.daily_load(store, [ds], now).collect()
    assert {d.action for d in decisions} == {"skipped"}
    assert _counts(store) == first
    late = _dataset(store, spark, _rows() + [(6, "c", 6, 20251202)], name="src_late")
    lifecycle.daily_load(store, [late], now)
    assert _counts(store) == first
    lifecycle.force_rebuild(store, late, [20251202])
    assert _counts(store) == {20251201: 2, 20251202: 3, 20251203: 2}


def test_empty_day_is_stored_and_skipped(spark):
    store = DayStore.create(spark, "t_empty")
    ds = _dataset(store, spark, _rows())
    lifecycle.daily_load(store, [ds], dt.datetime(2025, 12, 6, 9), days=[20251205])
    assert _counts(store) == {20251205: 0}
    again = lifecycle.daily_load(store, [ds], dt.datetime(2025, 12, 6, 9), days=[20251205]).collect()
    assert [a.action for a in again] == ["skipped"]


def test_forced_day_that_comes_back_empty_loses_old_rows(spark):
    store = DayStore.create(spark, "t_force_empty")
    ds = _dataset(store, spark, _rows())
    lifecycle.load_days(store, ds, [20251201, 20251202])
    gone = _dataset(store, spark, [r for r in _rows() if r[3] != 20251202], name="src_gone")
    lifecycle.force_rebuild(store, gone, [20251202])
    assert _counts(store) == {20251201: 2, 20251202: 0}
    assert store.read("events").where("tbl_dt = 20251202").count() == 0


def test_expired_day_counts_as_missing_again(spark):
    store = DayStore.create(spark, "t_expire")
    ds = _dataset(store, spark, _rows(), spec=DatasetSpec("events", s3_keep_days=2, days_back_lookup=5))
    lifecycle.load_days(store, ds, [20251201, 20251202, 20251203])
    dropped = lifecycle.expire(store, ds, 20251204)  # ages 3, 2, 1 with keep 2, look-back 5
    assert dropped["snapshot"] == [20251201, 20251202]
    assert _counts(store) == {20251203: 2}
    assert store.read("events").select("tbl_dt").distinct().collect() == [(20251203,)]
    log = {(r.tbl_dt, r.action) for r in store.run_log().collect()}
    assert (20251201, "expire") in log and (20251202, "expire") in log
    pending = lifecycle.daily_load(store, [ds], dt.datetime(2025, 12, 3, 9), days=[20251202]).collect()
    assert [p.action for p in pending if p.tbl_dt == 20251202][0] == "loaded"


def test_failed_load_leaves_published_view_readable(spark):
    store = DayStore.create(spark, "t_fail")
    ds = _dataset(store, spark, _rows())
    lifecycle.daily_load(store, [ds], dt.datetime(2025, 12, 2, 9))
    view = store.name("events")
    before = spark.table(view).count()
    broken = lifecycle.Dataset(ds.spec, ds.source_table, ["id", "no_such_column", "tbl_dt"])
    with pytest.raises(Exception):
        lifecycle.daily_load(store, [broken], dt.datetime(2025, 12, 4, 9))
    assert spark.table(view).count() == before


def test_merge_replaces_inserts_and_is_idempotent(spark):
    store = DayStore.create(spark, "t_merge")
    ds = _dataset(store, spark, _rows())
    lifecycle.load_days(store, ds, [20251201, 20251202])
    delivery = spark.createDataFrame(
        [(i, k, decimal.Decimal(a), d) for i, k, a, d in [(2, "B", 20, 20251201), (7, "n", 7, 20251201), (7, "n", 7, 20251201)]],
        SCHEMA,
    )
    merge_records(store, "events", delivery, ["id"])
    merge_records(store, "events", delivery, ["id"])
    got = sorted((r.id, r.kind, r.tbl_dt) for r in store.read("events").collect())
    assert got == [(1, "a", 20251201), (2, "B", 20251201), (3, None, 20251202), (3, None, 20251202), (7, "n", 20251201)]


def test_export_refuses_existing_days_unless_overwrite(spark):
    rows = [(dt.datetime(2026, 1, 1, 0, 0),), (dt.datetime(2026, 1, 1, 23, 59),), (dt.datetime(2026, 1, 2, 0, 0),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    summary = {r.pickup_day.day: r.n_rows for r in export_by_day(df, "ts", dt.date(2026, 1, 1), dt.date(2026, 1, 3), out).collect()}
    assert summary == {1: 2, 2: 1, 3: 0}
    with pytest.raises(FileExistsError):
        export_by_day(df, "ts", dt.date(2026, 1, 1), dt.date(2026, 1, 1), out)
    again = export_by_day(df, "ts", dt.date(2026, 1, 1), dt.date(2026, 1, 1), out, overwrite=True).collect()
    assert again[0].n_rows == 2
    assert spark.read.parquet(out).count() == 3


def test_register_errors(spark):
    with pytest.raises(FileNotFoundError):
        folders.register_parquet_folder(spark, "default.nowhere", "/nonexistent/folder")
    with pytest.raises(ValueError):
        folders.register_parquet_folder(spark, "default.nowhere", tempfile.mkdtemp(), fmt="orc")
    with pytest.raises(FileNotFoundError):
        folders.onboard_folder(spark, "/nonexistent/landing/x", "default.x", "default")
    assert not spark.catalog.tableExists("default.vw_x")


def test_union_view_needs_shards(spark):
    with pytest.raises(ValueError):
        shard_union_view(spark, "default.none_view", [])


def test_statements_continue_and_stop(spark):
    stmts = ["SELECT 1 AS x", "SELECT * FROM default.surely_missing_table", "SELECT 2 AS x UNION ALL SELECT 3"]
    cont = run_statements(spark, stmts, "continue")
    stop = run_statements(spark, stmts, "stop")
    assert [o["outcome"] for o in cont] == ["ok", "failed", "ok"]
    assert [o["n_result_rows"] for o in cont] == [1, None, 2]
    assert cont[1]["error"]
    assert [o["outcome"] for o in stop] == ["ok", "failed", "not_run"]


def test_empty_manifest_selection_is_an_error(spark):
    manifest = spark.createDataFrame(
        [("t", "columns", 1, "a", "no"), ("t", "columns", 2, "b", None)],
        "table_name string, section string, ordinal int, column_name string, display string",
    )
    with pytest.raises(ValueError):
        display_columns(manifest, "t")


def test_strict_day_parsing_fails(spark, sf):
    with pytest.raises(Exception):
        reports.day_key_normalization(spark, sf, strict=True).collect()


def test_scheduled_run_rotates_monthly_and_loads_daily(spark):
    store = DayStore.create(spark, "t_sched")
    daily = _dataset(store, spark, _rows(), spec=DatasetSpec("events", ref_keep_days=1, s3_keep_days=10, days_back_lookup=17))
    daily.materialized_columns = ["id", "tbl_dt"]
    monthly = _dataset(
        store, spark, _rows(), name="src_m",
        spec=DatasetSpec("monthly_events", elt_type="reflection", ref_period_type="monthly"),
    )
    out = lifecycle.run_daily(store, [daily, monthly], dt.datetime(2025, 12, 4, 9))
    actions = {(r.dataset, r.action) for r in out.collect()}
    assert ("monthly_events", "rotated") in actions and ("events", "loaded") in actions
    assert spark.table(store.name("rfl_monthly_events_20251203")).count() == 6
    # materialized copies keep the manifest columns; ages >= 1 expire at once
    assert store.stored_day_keys("events", "materialized") == {20251203}
    assert store.read("events", "materialized").columns == ["id", "tbl_dt"]


def test_many_legacy_shards_all_visible(spark):
    from daytide.session import new_database
    from daytide.store.views import discover_shards

    db, location = new_database(spark, "t_shards")
    days = [int((dt.date(2025, 1, 1) + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range(120)]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, tbl_dt int")
    path = f"{location}/_data"
    rows.withColumn("_day", rows.tbl_dt).write.partitionBy("_day").parquet(path)
    for d in days:
        spark.catalog.createTable(f"{db}.events_{d}", path=f"{path}/_day={d}", source="parquet", schema=rows.schema)
    # names that must not be taken for shards
    spark.catalog.createTable(f"{db}.events_backup", path=f"{path}/_day={days[0]}", source="parquet", schema=rows.schema)
    spark.catalog.createTable(f"{db}.events_20250230", path=f"{path}/_day={days[0]}", source="parquet", schema=rows.schema)
    shards = discover_shards(spark, db, "events")
    assert sorted(shards) == days
    view = shard_union_view(spark, f"{db}.events_all", list(shards.values()))
    assert spark.table(view).count() == 120


def test_daily_load_accepts_dashed_days(spark):
    store = DayStore.create(spark, "t_dashed")
    ds = _dataset(store, spark, _rows())
    out = lifecycle.daily_load(store, [ds], dt.datetime(2025, 12, 6, 9), days=["2025-12-01", "20251202"]).collect()
    assert sorted((r.tbl_dt, r.action) for r in out) == [(20251201, "loaded"), (20251202, "loaded")]


def test_plan_matches_what_the_load_then_does(spark):
    store = DayStore.create(spark, "t_plan")
    ds = _dataset(store, spark, _rows(), spec=DatasetSpec("events", s3_keep_days=2, days_back_lookup=5))
    lifecycle.load_days(store, ds, [20251201, 20251202])
    plan = {(r.tbl_dt, r.action) for r in lifecycle.daily_plan(store, [ds], dt.datetime(2025, 12, 4, 9)).collect()}
    assert plan == {(20251203, "load"), (20251202, "skip"), (20251201, "skip"), (20251201, "expire")}
    done = lifecycle.daily_load(store, [ds], dt.datetime(2025, 12, 4, 9), with_views=False).collect()
    assert {(r.tbl_dt, r.action) for r in done} == {(20251203, "loaded"), (20251202, "skipped"), (20251201, "skipped"), (20251201, "expired")}


def test_reopened_store_sees_stored_days_and_compacts_log(spark):
    store = DayStore.create(spark, "t_reopen")
    ds = _dataset(store, spark, _rows())
    lifecycle.load_days(store, ds, [20251201])
    lifecycle.load_days(store, ds, [20251202])
    again = DayStore.open(spark, store.database)
    assert again.stored_day_keys("events") == {20251201, 20251202}
    before = again.run_log().count()
    again.compact_run_log()
    assert again.run_log().count() == before
    assert len(again.run_log().inputFiles()) == 1


def test_materialized_layout_on_columns_the_snapshot_drops(spark):
    from daytide.spec import Layout

    store = DayStore.create(spark, "t_layout")
    ds = _dataset(store, spark, _rows())
    ds.columns = ["id", "tbl_dt"]
    ds.materialized_columns = ["id", "tbl_dt"]
    ds.layout = Layout(("tbl_dt",), ("amount",), ("kind",))
    lifecycle.load_days(store, ds, [20251201, 20251202, 20251203])
    got = lifecycle.materialize_days(store, ds, [20251201, 20251202, 20251203])
    assert got == {20251201: 2, 20251202: 2, 20251203: 2}
    assert store.read("events", "materialized").columns == ["id", "tbl_dt"]

    capped = _dataset(
        store, spark, _rows(), name="src_c",
        spec=DatasetSpec("capped", s3_keep_days=10, days_back_lookup=17, row_limit=1),
    )
    capped.columns = capped.materialized_columns = ["id", "tbl_dt"]
    capped.layout = ds.layout
    lifecycle.load_days(store, capped, [20251201, 20251203])
    with pytest.warns(UserWarning, match="not stored"):
        got = lifecycle.materialize_days(store, capped, [20251201, 20251203])
    assert got == {20251201: 1, 20251203: 1}


def test_forced_day_replaces_its_view_and_materialized_copy(spark):
    store = DayStore.create(spark, "t_force_tiers")
    spec = DatasetSpec("events", ref_keep_days=5, s3_keep_days=10, days_back_lookup=17)
    ds = _dataset(store, spark, _rows(), spec=spec)
    ds.materialized_columns = ["id", "tbl_dt"]
    lifecycle.daily_load(store, [ds], dt.datetime(2025, 12, 4, 9), with_materializations=True)
    late = _dataset(store, spark, _rows() + [(6, "c", 6, 20251202), (7, "c", 7, 20251203)], name="src_late", spec=spec)
    late.materialized_columns = ["id", "tbl_dt"]
    lifecycle.force_rebuild(store, late, [20251202])

    def mat_counts():
        rows = store.read("events", "materialized").groupBy("tbl_dt").count().collect()
        return {r["tbl_dt"]: r["count"] for r in rows}

    # only the forced day changes, in every tier
    assert _counts(store) == {20251201: 2, 20251202: 3, 20251203: 2}
    assert mat_counts() == {20251201: 2, 20251202: 3, 20251203: 2}
    assert spark.table(store.name("events_20251202")).count() == 3
    assert spark.table(store.name("events_20251203")).count() == 2


def test_backfill_blocks_name_views_and_copies_once(spark):
    from daytide.plans.backfill import Block, backfill_append

    store = DayStore.create(spark, "t_backfill_views")
    ds = _dataset(store, spark, _rows())
    blocks = [
        Block("2025-12-02", None, ("EVENTS",)),
        Block("20251201", "2025-12-03", ("events",)),
        Block(None, None, ("events",)),
    ]
    first = backfill_append(store, {"events": ds.source_table}, blocks, with_views=True).collect()
    viewed = sorted((r.block_no, r.detail) for r in first if r.outcome == "viewed")
    assert viewed == [
        (1, "events_20251202 (created), rfl_events_20251202 (2 rows)"),
        (2, "events_20251201_20251203 (created), rfl_events_20251201_20251203 (6 rows)"),
    ]
    assert ("skipped" in {r.outcome for r in first})
    assert spark.table(store.name("events_20251201_20251203")).count() == 6
    assert spark.table(store.name("rfl_events_20251202")).count() == 2
    again = backfill_append(store, {"events": ds.source_table}, blocks, with_views=True).collect()
    assert all("(kept)" in r.detail for r in again if r.outcome == "viewed")
    # the cumulative table got day 2 twice per run
    counts = {r.tbl_dt: r["count"] for r in store.read("events", "cumulative").groupBy("tbl_dt").count().collect()}
    assert counts == {20251201: 4, 20251202: 8, 20251203: 4}
