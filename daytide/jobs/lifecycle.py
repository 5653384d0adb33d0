"""Lifecycle jobs over the landed tables of one folder.

Each job takes ``(spark, folder)``, registers the tables it reads as sources
of a fresh store (under the shared work root), runs its part of the
lifecycle, and returns what the store then holds.  SQL constants beside the
jobs state the expected result over the landed tables themselves.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.functions.dates import day_range
from daytide.functions.names import materialization_name
from daytide.operators.runs import status_of
from daytide.operators.slicing import project, slice_day_range
from daytide.plans import backfill, lifecycle, rotation, summaries
from daytide.plans.access import Subject, access_records, written_time
from daytide.plans.erasure import erase_records
from daytide.plans.scripts import run_load_script
from daytide.plans.statements import CONTINUE, STOP, outcomes_frame, run_statements
from daytide.session import new_run_dir, read_table
from daytide.spec import DatasetSpec, Layout, all_specs, display_columns, load_active_specs, manifest_layout
from daytide.store.daystore import MATERIALIZED, VIEW, DayStore, quote
from daytide.store.export import export_by_day
from daytide.store.materialize import materialize, read_accelerated
from daytide.store.views import hot_cold_view, presentation_view, range_view, semantic_view, slice_view, union_all

CDR_TABLES = ("charging_cdr", "switch_cdr", "provisioning_cdr", "account_adjustments")


def _store(spark: SparkSession, folder: str, label: str, tables) -> tuple[DayStore, dict[str, str]]:
    store = DayStore.create(spark, label)
    sources = {t: store.register_source(t, f"{folder.rstrip('/')}/{t}.parquet") for t in tables}
    return store, sources


def _datasets(spark: SparkSession, folder: str, store: DayStore, sources: dict[str, str], names=None):
    specs = load_active_specs(read_table(spark, folder, "dataset_specs"), names)
    manifest = read_table(spark, folder, "manifest_columns")
    return lifecycle.resolve(spark, specs, manifest, sources)


def _counts(df: DataFrame, dataset: str | None = None, key: str = "tbl_dt") -> DataFrame:
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return out.select(F.lit(dataset).alias("dataset"), key, "n_rows") if dataset else out


# ------------------------------------------------------------ daily loads


def daily_cdr_load(
    spark: SparkSession,
    folder: str,
    runs: tuple[dt.datetime, ...] = (dt.datetime(2025, 12, 12, 9), dt.datetime(2025, 12, 16, 9)),
) -> DataFrame:
    """Run the daily load of the active call-record datasets at each time,
    then report the stored days with their row counts."""
    store, sources = _store(spark, folder, "daily_load", CDR_TABLES)
    datasets = _datasets(spark, folder, store, sources)
    for now in runs:
        lifecycle.daily_load(store, datasets, now)
    return lifecycle.stored_report(store, datasets).select("dataset", "tbl_dt", "n_rows")


def _day_counts_sql(table: str, days: list[int]) -> str:
    vals = ", ".join(f"({d})" for d in days)
    return (
        f"SELECT '{table}' AS dataset, d.tbl_dt, COUNT(s.tbl_dt) AS n_rows "
        f"FROM (VALUES {vals}) d(tbl_dt) LEFT JOIN {table} s ON s.tbl_dt = d.tbl_dt GROUP BY d.tbl_dt"
    )


# Stored after the two runs: charging keeps 10 days of snapshots, so all six
# requested days stay; switch keeps 4 within a 5-day look-back, so the 11th
# (age 4 at the second run's anchor) expires while the 9th and 10th (ages 6
# and 5, outside the look-back) are never examined.
DAILY_CDR_LOAD_SQL = (
    "SELECT dataset, CAST(tbl_dt AS INTEGER) AS tbl_dt, n_rows FROM ("
    + _day_counts_sql("charging_cdr", [20251209, 20251210, 20251211, 20251213, 20251214, 20251215])
    + " UNION ALL "
    + _day_counts_sql("switch_cdr", [20251209, 20251210, 20251213, 20251214, 20251215])
    + ")"
)


def catch_up_replay(
    spark: SparkSession,
    folder: str,
    first_run: dt.date = dt.date(2025, 11, 20),
    last_run: dt.date = dt.date(2025, 12, 16),
) -> DataFrame:
    """Replay the daily load once per day over a period; report what stays
    stored, with the business date of the run that stored each day."""
    store, sources = _store(spark, folder, "replay", ("charging_cdr", "switch_cdr"))
    datasets = _datasets(spark, folder, store, sources, ["charging_cdr", "switch_cdr"])
    lifecycle.replay(store, datasets, first_run, last_run)
    return lifecycle.stored_report(store, datasets)


CATCH_UP_REPLAY_SQL = """
SELECT 'charging_cdr' AS dataset, tbl_dt, COUNT(*) AS n_rows, tbl_dt AS loaded_on FROM charging_cdr
WHERE tbl_dt BETWEEN 20251206 AND 20251215 GROUP BY tbl_dt
UNION ALL
SELECT 'switch_cdr' AS dataset, tbl_dt, COUNT(*) AS n_rows, tbl_dt AS loaded_on FROM switch_cdr
WHERE tbl_dt BETWEEN 20251212 AND 20251215 GROUP BY tbl_dt
"""


def wide_snapshot_roundtrip(
    spark: SparkSession, folder: str, start: str = "20251201", end: str = "20251203"
) -> DataFrame:
    """Snapshot days of the wide adjustments table with every column (its spec
    sets ``all_columns``) and read them back.

    The round trip stores whole days: the spec's per-day row cap is not
    applied, because the point is that every row and column comes back.
    """
    store, sources = _store(spark, folder, "wide", ("account_adjustments",))
    specs = {s.dataset: s for s in all_specs(read_table(spark, folder, "dataset_specs"))}
    spec = dataclasses.replace(
        specs.get("account_adjustments", DatasetSpec("account_adjustments", all_columns=True)), row_limit=0
    )
    cols = None if spec.all_columns else display_columns(read_table(spark, folder, "manifest_columns"), spec.dataset)
    ds = lifecycle.Dataset(spec, sources["account_adjustments"], cols)
    lifecycle.load_days(store, ds, day_range(start, end))
    src_cols = spark.table(sources["account_adjustments"]).columns if cols is None else cols
    return store.read("account_adjustments").select(*src_cols)


WIDE_SNAPSHOT_ROUNDTRIP_SQL = "SELECT * FROM account_adjustments WHERE tbl_dt BETWEEN 20251201 AND 20251203"


def append_slice_twice(spark: SparkSession, folder: str, day: int = 20251210) -> DataFrame:
    """Append one day's provisioning slice twice into a table that does not
    exist at first; a rerun appends again."""
    store, sources = _store(spark, folder, "append", ("provisioning_cdr",))
    src = spark.table(sources["provisioning_cdr"]).where(F.col("tbl_dt") == day)
    store.append("provisioning_cdr", src)
    store.append("provisioning_cdr", src)
    return _counts(store.read("provisioning_cdr", "cumulative"))


APPEND_SLICE_TWICE_SQL = """
SELECT tbl_dt, 2 * COUNT(*) AS n_rows FROM provisioning_cdr WHERE tbl_dt = 20251210 GROUP BY tbl_dt
"""


# ------------------------------------------------------------ views


SWITCH_DISPLAY = "record_id, record_type, call_status, time_field, duration, call_type, file_name, line_number, tbl_dt"


def switch_presentation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish switch records' display columns over their semantic view (all
    days stored), and read the whole view."""
    store, sources = _store(spark, folder, "presentation", ("switch_cdr",))
    cols = display_columns(read_table(spark, folder, "manifest_columns"), "switch_cdr")
    ds = lifecycle.Dataset(DatasetSpec("switch_cdr"), sources["switch_cdr"], None)
    days = [r[0] for r in spark.table(sources["switch_cdr"]).select("tbl_dt").distinct().collect()]
    lifecycle.load_days(store, ds, days)
    semantic_view(store, "switch_cdr")
    view = presentation_view(store, "switch_cdr", "switch_cdr_presentation", cols)
    return spark.table(view)


SWITCH_PRESENTATION_SQL = f"SELECT {SWITCH_DISPLAY} FROM switch_cdr"


def switch_presentation_day(spark: SparkSession, folder: str, day: int = 20251212) -> DataFrame:
    """Read one day through the published presentation view; the day filter
    prunes the stored table to that day's partition."""
    view = switch_presentation(spark, folder)
    return view.where(F.col("tbl_dt") == day)


SWITCH_PRESENTATION_DAY_SQL = f"SELECT {SWITCH_DISPLAY} FROM switch_cdr WHERE tbl_dt = 20251212"


def switch_hot_cold(spark: SparkSession, folder: str, start: str = "20251201", end: str = "20251215") -> DataFrame:
    """Store recent days, publish stored days plus older source rows, and
    count the view per day and tier."""
    store, sources = _store(spark, folder, "hot_cold", ("switch_cdr",))
    ds = lifecycle.Dataset(DatasetSpec("switch_cdr"), sources["switch_cdr"], None)
    lifecycle.load_days(store, ds, day_range(start, end))
    view = hot_cold_view(store, "switch_cdr", sources["switch_cdr"])
    return spark.table(view).groupBy("tbl_dt", "tier").agg(F.count(F.lit(1)).alias("n_rows"))


SWITCH_HOT_COLD_SQL = """
SELECT tbl_dt, CASE WHEN tbl_dt >= (SELECT MIN(tbl_dt) FROM switch_cdr WHERE tbl_dt BETWEEN 20251201 AND 20251215)
                    THEN 'hot' ELSE 'cold' END AS tier, COUNT(*) AS n_rows
FROM switch_cdr WHERE tbl_dt <= 20251215 GROUP BY ALL
"""


def switch_slice_view(spark: SparkSession, folder: str, first: int = 20251210, second: int = 20251211) -> DataFrame:
    """Name a one-day slice view, then ask for it again with another day: it
    exists, so it stays as first defined."""
    store, sources = _store(spark, folder, "slice_view", ("switch_cdr",))
    cols = display_columns(read_table(spark, folder, "manifest_columns"), "switch_cdr")
    view = store.name("sw_slice")
    slice_view(spark, view, sources["switch_cdr"], cols, first, limit=0)
    slice_view(spark, view, sources["switch_cdr"], cols, second, limit=0)
    return _counts(spark.table(view))


SWITCH_SLICE_VIEW_SQL = "SELECT tbl_dt, COUNT(*) AS n_rows FROM switch_cdr WHERE tbl_dt = 20251210 GROUP BY tbl_dt"


# ------------------------------------------------------------ materializations


CHARGING_DISPLAY = (
    "file_name, msisdn_key, otherpartymsisdn, serviceidentifier, serviceclassid, serviceduration_unit, "
    "ma_balanceaftertheevent_enrich, apn, locationmccmnc, vas_productname, processed_timestamp, extra3, tbl_dt"
)


def charging_materialized_with_layout(
    spark: SparkSession, folder: str, start: str = "20251201", end: str = "20251207"
) -> DataFrame:
    """Materialize a week of charging records in display columns with the
    manifest's layout, and read the copy back."""
    store, sources = _store(spark, folder, "materialize", ("charging_cdr",))
    manifest = read_table(spark, folder, "manifest_columns")
    cols = display_columns(manifest, "charging_cdr")
    layout = manifest_layout(manifest, "charging_cdr")
    rows = project(slice_day_range(spark.table(sources["charging_cdr"]), start, end), cols)
    name = materialization_name("charging_cdr", int(str(start).replace("-", "")))
    materialize(store, name, rows, layout, dataset="charging_cdr")
    return spark.table(store.name(name)).select(*cols)


CHARGING_MATERIALIZED_WITH_LAYOUT_SQL = (
    f"SELECT {CHARGING_DISPLAY} FROM charging_cdr WHERE tbl_dt BETWEEN 20251201 AND 20251207"
)


def switch_accelerated_read(spark: SparkSession, folder: str, day: int = 20251210) -> DataFrame:
    """Read a day's display columns from its materialization when the polled
    status says ready, otherwise from the source."""
    store, sources = _store(spark, folder, "accelerated", ("switch_cdr",))
    manifest = read_table(spark, folder, "manifest_columns")
    cols = display_columns(manifest, "switch_cdr")
    name = materialization_name("switch_cdr", day)
    status = status_of(read_table(spark, folder, "reflection_states"), name)
    src = spark.table(sources["switch_cdr"])
    if status == "ready":
        layout = manifest_layout(manifest, "switch_cdr")
        materialize(store, name, src.where(F.col("tbl_dt") == day), layout, columns=cols)
    rows, _served = read_accelerated(store, name, status, src, cols, day)
    return rows


SWITCH_ACCELERATED_READ_SQL = f"SELECT {SWITCH_DISPLAY} FROM switch_cdr WHERE tbl_dt = 20251210"


def provisioning_monthly_rotation(
    spark: SparkSession,
    folder: str,
    runs: tuple[dt.datetime, ...] = (dt.datetime(2025, 12, 1, 9), dt.datetime(2025, 12, 3, 9)),
) -> DataFrame:
    """Rotate the monthly provisioning materialization at each run time and
    report the versions that remain."""
    store, sources = _store(spark, folder, "rotation", ("provisioning_cdr",))
    cols = display_columns(read_table(spark, folder, "manifest_columns"), "provisioning_cdr")
    for now in runs:
        rotation.rotate_monthly(store, "provisioning_cdr", sources["provisioning_cdr"], cols, now)
    return rotation.version_report(store, "provisioning_cdr")


PROVISIONING_MONTHLY_ROTATION_SQL = """
SELECT 'rfl_provisioning_cdr_20251130' AS version_name, 202511 AS month_key, COUNT(*) AS n_rows
FROM provisioning_cdr WHERE tbl_dt BETWEEN 20251101 AND 20251130
UNION ALL
SELECT 'rfl_provisioning_cdr_20251202' AS version_name, 202512 AS month_key, COUNT(*) AS n_rows
FROM provisioning_cdr WHERE tbl_dt BETWEEN 20251201 AND 20251231
"""


# ------------------------------------------------------------ backfills

DEFAULT_BLOCKS = (
    backfill.Block("2025-11-13", None, ("switch_cdr", "provisioning_cdr")),
    backfill.Block("20251112", "20251114", ("switch_cdr",)),
    backfill.Block(None, None, ("switch_cdr",)),
    backfill.Block("2025-11-20", None, ()),
)


def cumulative_backfill(spark: SparkSession, folder: str, blocks=DEFAULT_BLOCKS) -> DataFrame:
    """Append the blocks' days to cumulative tables (one write per dataset),
    then count the cumulative tables per dataset and day."""
    store, sources = _store(spark, folder, "backfill", ("switch_cdr", "provisioning_cdr"))
    backfill.backfill_append(store, sources, list(blocks))
    parts = [
        _counts(store.read(d, "cumulative"), d) for d in sorted(sources) if store.has_table(d, "cumulative")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CUMULATIVE_BACKFILL_SQL = """
SELECT 'provisioning_cdr' AS dataset, tbl_dt, COUNT(*) AS n_rows FROM provisioning_cdr
WHERE tbl_dt = 20251113 GROUP BY tbl_dt
UNION ALL
SELECT 'switch_cdr' AS dataset, tbl_dt, COUNT(*) * (CASE WHEN tbl_dt = 20251113 THEN 2 ELSE 1 END) AS n_rows
FROM switch_cdr WHERE tbl_dt BETWEEN 20251112 AND 20251114 GROUP BY tbl_dt
"""

MATERIALIZE_ONLY_DATASETS = ("charging_cdr", "switch_cdr", "provisioning_cdr", "account_adjustments", "unknown_cdr")


def materialize_only_backfill(
    spark: SparkSession,
    folder: str,
    datasets: tuple[str, ...] = MATERIALIZE_ONLY_DATASETS,
    start: str = "20251208",
    end: str = "20251215",
) -> DataFrame:
    """For each (dataset, day): skip without a slice view, skip without
    display columns, skip when a copy exists, else materialize it."""
    known = [d for d in datasets if d in CDR_TABLES]
    store, sources = _store(spark, folder, "mat_only", known)
    listing = read_table(spark, folder, "catalog_listing")
    views = listing.where((F.col("table_type") == "VIEW") & (F.col("table_schema") == "refs.cdr")).select(
        F.lower("table_name").alias("name")
    )
    existing = read_table(spark, folder, "reflection_states").select(F.lower("reflection_name").alias("name"))
    manifest = read_table(spark, folder, "manifest_columns")
    columns = {}
    for d in datasets:
        try:
            columns[d] = display_columns(manifest, d)
        except ValueError:
            pass
    decisions = backfill.materialize_decisions(spark, list(datasets), day_range(start, end), views, existing, list(columns))
    return backfill.materialize_missing(store, decisions, sources, columns)


MATERIALIZE_ONLY_BACKFILL_SQL = """
WITH p AS (
  SELECT ds AS dataset, CAST(strftime(x, '%Y%m%d') AS INTEGER) AS tbl_dt
  FROM (VALUES ('charging_cdr'), ('switch_cdr'), ('provisioning_cdr'), ('account_adjustments'), ('unknown_cdr')) v(ds),
       (SELECT unnest(generate_series(TIMESTAMP '2025-12-08', TIMESTAMP '2025-12-15', INTERVAL 1 DAY)) AS x))
SELECT dataset, tbl_dt,
  CASE WHEN NOT EXISTS (SELECT 1 FROM catalog_listing c WHERE c.table_type = 'VIEW' AND c.table_schema = 'refs.cdr'
                        AND lower(c.table_name) = p.dataset || '_' || CAST(p.tbl_dt AS VARCHAR)) THEN 'no_view'
       WHEN NOT EXISTS (SELECT 1 FROM manifest_columns m WHERE lower(m.table_name) = p.dataset AND m.section = 'columns'
                        AND lower(trim(m.display)) IN ('true', '1', 'yes', 'y')) THEN 'no_columns'
       WHEN EXISTS (SELECT 1 FROM reflection_states r
                    WHERE lower(r.reflection_name) = 'rfl_' || p.dataset || '_' || CAST(p.tbl_dt AS VARCHAR)) THEN 'exists'
       ELSE 'created' END AS outcome
FROM p
"""


# ------------------------------------------------------------ exports and scripts


def trips_daily_export(
    spark: SparkSession,
    folder: str,
    first_day: dt.date = dt.date(2026, 1, 1),
    last_day: dt.date = dt.date(2026, 1, 31),
) -> DataFrame:
    """Export a month of trips as one Parquet output per pickup day (day
    bucket first) and report rows per day, zero-row days included."""
    out = new_run_dir(spark, "trips_export")
    return export_by_day(read_table(spark, folder, "taxi_trips"), "tpep_pickup_datetime", first_day, last_day, out)


TRIPS_DAILY_EXPORT_SQL = """
WITH d AS (SELECT unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-31', INTERVAL 1 DAY)) AS pickup_day)
SELECT d.pickup_day, COUNT(t.tpep_pickup_datetime) AS n_rows
FROM d LEFT JOIN taxi_trips t
  ON t.tpep_pickup_datetime >= d.pickup_day AND t.tpep_pickup_datetime < d.pickup_day + INTERVAL 1 DAY
GROUP BY d.pickup_day
"""


def switch_statement_batch(spark: SparkSession, folder: str, day: int = 20251113) -> DataFrame:
    """Run a three-statement script (define a day view, count a missing
    table, read the view) in both failure modes, each in a fresh session."""
    store, sources = _store(spark, folder, "statements", ("switch_cdr",))
    view = store.name(f"v_sw_{day}")
    statements = [
        f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {sources['switch_cdr']} WHERE tbl_dt = {day}",
        f"SELECT COUNT(*) FROM {quote(store.database + '.missing_table')}",
        f"SELECT * FROM {view}",
    ]
    frames = []
    for mode in (CONTINUE, STOP):
        session = spark.newSession()
        frames.append(outcomes_frame(spark, mode, run_statements(session, statements, mode)))
    out = frames[0].unionByName(frames[1])
    return out.select("mode", "statement_no", "outcome", "n_result_rows")


SWITCH_STATEMENT_BATCH_SQL = """
SELECT mode, CAST(statement_no AS INTEGER) AS statement_no, outcome, CAST(n_result_rows AS BIGINT) AS n_result_rows
FROM (VALUES ('continue', 1, 'ok', 0), ('continue', 2, 'failed', NULL),
             ('continue', 3, 'ok', (SELECT COUNT(*) FROM switch_cdr WHERE tbl_dt = 20251113)),
             ('stop', 1, 'ok', 0), ('stop', 2, 'failed', NULL), ('stop', 3, 'not_run', NULL))
     v(mode, statement_no, outcome, n_result_rows)
"""


def stored_day_audit(
    spark: SparkSession,
    folder: str,
    runs: tuple[dt.datetime, ...] = (dt.datetime(2025, 12, 12, 9), dt.datetime(2025, 12, 16, 9)),
) -> DataFrame:
    """After the daily loads, check every stored day three ways: the row
    count logged when it was written, the rows its partition holds now, and
    the rows its source holds now.  ``ok`` when all agree, ``store_changed``
    when the partition no longer matches its log entry, ``source_changed``
    when the source has moved on (a candidate for a forced rebuild)."""
    store, sources = _store(spark, folder, "audit", CDR_TABLES)
    datasets = _datasets(spark, folder, store, sources)
    for now in runs:
        lifecycle.daily_load(store, datasets, now)
    parts = []
    for ds in datasets:
        logged = store.stored_days(ds.name).select("dataset", "tbl_dt", F.col("n_rows").alias("logged_rows"))
        held = store.partition_counts(ds.name).withColumnRenamed("n_rows", "stored_rows")
        src = (
            spark.table(ds.source_table)
            .where(F.col("tbl_dt").isin(sorted(store.stored_day_keys(ds.name))))
            .groupBy("tbl_dt")
            .agg(F.count(F.lit(1)).alias("source_rows"))
        )
        joined = logged.join(held, ["dataset", "tbl_dt"]).join(src, "tbl_dt", "left")
        parts.append(
            joined.select(
                "dataset",
                "tbl_dt",
                "logged_rows",
                "stored_rows",
                F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (
        F.when(F.col("logged_rows") != F.col("stored_rows"), "store_changed")
        .when(F.col("stored_rows") != F.col("source_rows"), "source_changed")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


STORED_DAY_AUDIT_SQL = (
    "SELECT dataset, CAST(tbl_dt AS INTEGER) AS tbl_dt, n_rows AS logged_rows, n_rows AS stored_rows, "
    "n_rows AS source_rows, 'ok' AS status FROM ("
    + _day_counts_sql("charging_cdr", [20251209, 20251210, 20251211, 20251213, 20251214, 20251215])
    + " UNION ALL "
    + _day_counts_sql("switch_cdr", [20251209, 20251210, 20251213, 20251214, 20251215])
    + ")"
)


def next_load_plan(
    spark: SparkSession,
    folder: str,
    first_run: dt.datetime = dt.datetime(2025, 12, 12, 9),
    planned_run: dt.datetime = dt.datetime(2025, 12, 16, 9),
) -> DataFrame:
    """Run the daily load once, then show what the next run would load, skip
    and expire, without running it (a dry run for operators)."""
    store, sources = _store(spark, folder, "plan", CDR_TABLES)
    datasets = _datasets(spark, folder, store, sources)
    lifecycle.daily_load(store, datasets, first_run)
    return lifecycle.daily_plan(store, datasets, planned_run)


# After a first run at 2025-12-12 09:00 both active datasets hold snapshots
# of the 9th to 11th; that run already expired the older slice views
# (charging keeps 2 days of views, switch 1), leaving charging views of the
# 10th and 11th and the switch view of the 11th.  A run at 2025-12-16 09:00
# requests the 13th to 15th; anchored on the 15th, those views expire, the new
# views of the 13th (both) and 14th (switch) with them, and of the switch
# snapshots (keep 4, look-back 5) only the 11th (age 4).
NEXT_LOAD_PLAN_SQL = """
SELECT dataset, tier, CAST(tbl_dt AS INTEGER) AS tbl_dt, action, CAST(age AS INTEGER) AS age FROM (VALUES
  ('charging_cdr', 'snapshot', 20251213, 'load', NULL), ('charging_cdr', 'snapshot', 20251214, 'load', NULL),
  ('charging_cdr', 'snapshot', 20251215, 'load', NULL), ('switch_cdr', 'snapshot', 20251213, 'load', NULL),
  ('switch_cdr', 'snapshot', 20251214, 'load', NULL), ('switch_cdr', 'snapshot', 20251215, 'load', NULL),
  ('charging_cdr', 'view', 20251210, 'expire', 5),
  ('charging_cdr', 'view', 20251211, 'expire', 4), ('switch_cdr', 'view', 20251211, 'expire', 4),
  ('charging_cdr', 'view', 20251213, 'expire', 2), ('switch_cdr', 'view', 20251213, 'expire', 2),
  ('switch_cdr', 'view', 20251214, 'expire', 1), ('switch_cdr', 'snapshot', 20251211, 'expire', 4)
) v(dataset, tier, tbl_dt, action, age)
"""


def view_tier_sweep(
    spark: SparkSession,
    folder: str,
    runs: tuple[dt.datetime, ...] = (dt.datetime(2025, 12, 12, 9), dt.datetime(2025, 12, 16, 9)),
) -> DataFrame:
    """Run the daily load with slice views and materialized copies at each
    time, letting each run's retention sweep expire the view tier by
    ``ref_keep_days``; then report what the view tier still holds:
    ``dataset, tier, tbl_dt, n_rows``.

    ``view`` rows are counted through the slice view itself, so a day
    reported there has a view in the catalog that still answers; the
    ``materialized`` rows are the partition counts of the materialized copy.
    """
    store, sources = _store(spark, folder, "view_sweep", CDR_TABLES)
    datasets = _datasets(spark, folder, store, sources)
    for now in runs:
        lifecycle.daily_load(store, datasets, now, with_materializations=True)
    parts = []
    for ds in datasets:
        for d in sorted(store.stored_day_keys(ds.name, VIEW)):
            view = spark.table(store.name(f"{ds.name}_{d}"))
            parts.append(
                view.agg(F.count(F.lit(1)).alias("n_rows")).select(
                    F.lit(ds.name).alias("dataset"), F.lit("view").alias("tier"), F.lit(d).alias("tbl_dt"), "n_rows"
                )
            )
        held = store.partition_counts(ds.name, MATERIALIZED)
        parts.append(held.select("dataset", F.lit("materialized").alias("tier"), "tbl_dt", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "tier", F.col("tbl_dt").cast("int").alias("tbl_dt"), "n_rows")


# Charging keeps two days of views and copies, switch one; each run sweeps
# with its newest requested day as anchor, so after the run of 2025-12-16
# (requesting the 13th to 15th) charging holds the 14th and 15th and switch
# the 15th, in both tiers.
VIEW_TIER_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT dataset, '{tier}' AS tier, CAST(tbl_dt AS INTEGER) AS tbl_dt, n_rows FROM ({_day_counts_sql(t, days)})"
    for tier in ("view", "materialized")
    for t, days in (("charging_cdr", [20251214, 20251215]), ("switch_cdr", [20251215]))
)


# ------------------------------------------------------------ whole runs


def scheduled_runs(
    spark: SparkSession,
    folder: str,
    runs: tuple[dt.datetime, ...] = (
        dt.datetime(2025, 12, 1, 7, 30), dt.datetime(2025, 12, 1, 9), dt.datetime(2025, 12, 3, 9),
    ),
) -> DataFrame:
    """Run the scheduled job at each time: rotate the monthly datasets, then
    load, publish and expire the daily ones.  Reports the monthly versions and
    daily snapshots then stored: ``dataset, tier, day_key, n_rows``."""
    store, sources = _store(spark, folder, "scheduled", CDR_TABLES)
    specs = read_table(spark, folder, "dataset_specs")
    monthly = {s.dataset: s for s in all_specs(specs) if (s.elt_type, s.ref_period_type) == ("reflection", "monthly")}
    daily = [s for s in load_active_specs(specs) if s.elt_type != "reflection"]
    chosen = [s for s in [*monthly.values(), *daily] if s.dataset in sources]
    datasets = lifecycle.resolve(spark, chosen, read_table(spark, folder, "manifest_columns"), sources)
    for now in runs:
        lifecycle.run_daily(store, datasets, now, with_materializations=False)
    parts = [
        rotation.version_report(store, ds.name).select(
            F.lit(ds.name).alias("dataset"),
            F.lit("version").alias("tier"),
            F.substring("version_name", -8, 8).cast("int").alias("day_key"),
            "n_rows",
        )
        for ds in datasets if ds.name in monthly
    ]
    loaded = [ds for ds in datasets if ds.name not in monthly]
    if loaded:
        days = lifecycle.stored_report(store, loaded)
        parts.append(days.select("dataset", F.lit("day").alias("tier"), F.col("tbl_dt").alias("day_key"), "n_rows"))
    return union_all(parts)


# The runs' business dates are 29 and 30 November and 2 December.  November's
# last version outlives the turn of the month.  Charging keeps all six days it
# was asked for; switch drops the 28th, four days old at the last run.
SCHEDULED_RUNS_SQL = (
    """
SELECT 'provisioning_cdr' AS dataset, 'version' AS tier, 20251130 AS day_key, COUNT(*) AS n_rows
FROM provisioning_cdr WHERE tbl_dt BETWEEN 20251101 AND 20251130
UNION ALL
SELECT 'provisioning_cdr', 'version', 20251202, COUNT(*) FROM provisioning_cdr WHERE tbl_dt BETWEEN 20251201 AND 20251231
UNION ALL
SELECT dataset, 'day', CAST(tbl_dt AS INTEGER), n_rows FROM ("""
    + _day_counts_sql("charging_cdr", [20251127, 20251128, 20251129, 20251130, 20251201, 20251202])
    + " UNION ALL "
    + _day_counts_sql("switch_cdr", [20251127, 20251129, 20251130, 20251201, 20251202])
    + ")"
)

NAMED_BLOCKS = {
    "A": backfill.Block("2025-11-13", None, ("switch_cdr", "provisioning_cdr")),
    "B": backfill.Block("20251112", "2025-11-14", ("switch_cdr",)),
    "C": backfill.Block("20251113", None, ("switch_cdr",)),
    "D": backfill.Block(None, None, ("switch_cdr",)),
}


def block_view_backfill(spark: SparkSession, folder: str, blocks: dict[str, backfill.Block] | None = None) -> DataFrame:
    """Backfill blocks of days twice through named slice views and stored copies.

    Views and copies are made only where absent (one view is there beforehand),
    while every run appends its rows again.  One row per run, block and dataset; a
    skipped block has neither view nor copy.
    """
    store, sources = _store(spark, folder, "block_views", ("switch_cdr", "provisioning_cdr"))
    manifest = read_table(spark, folder, "manifest_columns")
    columns = {d: display_columns(manifest, d) for d in sources}
    range_view(
        spark, store.name("provisioning_cdr_20251113"), sources["provisioning_cdr"], columns["provisioning_cdr"],
        20251113, 20251113,
    )
    copies: dict[str, int] = {}
    report = []
    for run in (1, 2):
        done = []
        for label, block in (blocks or NAMED_BLOCKS).items():
            for r in backfill.block_views_and_copies(store, sources, [block], columns).collect():
                made = r["copy_rows"] is not None and r["copy_rows"] >= 0
                if made:
                    copies[r["copy"]] = r["copy_rows"]
                done.append((run, label, r["dataset"], r["view"], r["view_created"], made, copies.get(r["copy"], 0)))
            outcomes = backfill.backfill_append(store, sources, [block], columns).collect()
            if any(r["outcome"] == "skipped" for r in outcomes):
                done += [(run, label, dataset, None, False, False, 0) for dataset in block.tables]
        totals = {d: store.read(d, "cumulative").count() if store.has_table(d, "cumulative") else 0 for d in {row[2] for row in done}}
        report += [(*row, totals[row[2]]) for row in done]
    return spark.createDataFrame(
        report,
        "run int, block string, dataset string, view_name string, view_made boolean, copy_made boolean, "
        "copy_rows bigint, table_rows bigint",
    )


BLOCK_VIEW_BACKFILL_SQL = """
WITH b AS (SELECT * FROM (VALUES
    ('A', 'switch_cdr', 'switch_cdr_20251113', TRUE, TRUE, 20251113, 20251113),
    ('A', 'provisioning_cdr', 'provisioning_cdr_20251113', FALSE, TRUE, 20251113, 20251113),
    ('B', 'switch_cdr', 'switch_cdr_20251112_20251114', TRUE, TRUE, 20251112, 20251114),
    ('C', 'switch_cdr', 'switch_cdr_20251113', FALSE, FALSE, 20251113, 20251113),
    ('D', 'switch_cdr', NULL, FALSE, FALSE, NULL, NULL)) v(block, dataset, view_name, vm, cm, lo, hi)),
s AS (SELECT 'switch_cdr' AS dataset, tbl_dt FROM switch_cdr UNION ALL SELECT 'provisioning_cdr', tbl_dt FROM provisioning_cdr),
n AS (SELECT b.*, (SELECT COUNT(*) FROM s WHERE s.dataset = b.dataset AND s.tbl_dt BETWEEN b.lo AND b.hi) AS copy_rows FROM b)
SELECT CAST(run AS INTEGER) AS run, block, dataset, view_name, vm AND run = 1 AS view_made, cm AND run = 1 AS copy_made, copy_rows,
       CAST(run * SUM(copy_rows) OVER (PARTITION BY run, dataset) AS BIGINT) AS table_rows
FROM n, (VALUES (1), (2)) r(run)
"""


def subscriber_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many different subscribers each service reached per week,
    month and overall, from the sketches stored with each day's load."""
    store, sources = _store(spark, folder, "reach", ("charging_cdr",))
    days = [r[0] for r in spark.table(sources["charging_cdr"]).select("tbl_dt").distinct().collect()]
    columns = ["tbl_dt", "servicetypeenrich", "msisdn_key"]
    ds = lifecycle.Dataset(DatasetSpec("charging_cdr"), sources["charging_cdr"], columns, summaries=(summaries.REACH,))
    if not days:
        return summaries.reach_by_period(summaries.subscriber_sketches(spark.table(sources["charging_cdr"])))
    lifecycle.load_days(store, ds, days)
    return summaries.reach_by_period(store.read("charging_cdr", summaries.REACH.tier()))


# Where each record table holds its subscribers' numbers.
SUBSCRIBER_COLUMNS = {
    "charging_cdr": ["msisdn_key"],
    "switch_cdr": ["msisdn_key"],
    "provisioning_cdr": ["msisdn"],
    "account_adjustments": ["subscribernumber", "accountnumber"],
}


def subscriber_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Store all days of the record tables, then erase everyone who has
    unsubscribed.  Reports the rows kept and erased per dataset and day."""
    store, sources = _store(spark, folder, "erasure", CDR_TABLES)
    left = read_table(spark, folder, "provisioning_cdr").where("action = 'UNSUBSCRIBE'")
    numbers = left.select(F.col("msisdn").alias("number"))
    parts, erased = [], []
    for name, columns in SUBSCRIBER_COLUMNS.items():
        days = [r[0] for r in spark.table(sources[name]).select("tbl_dt").where("tbl_dt IS NOT NULL").distinct().collect()]
        lifecycle.load_days(store, lifecycle.Dataset(DatasetSpec(name), sources[name], None), days)
        erased += [(name, day, n) for day, n in erase_records(store, name, numbers, columns).items()]
        parts.append(store.partition_counts(name))
    gone = spark.createDataFrame(erased, "dataset string, tbl_dt int, n bigint")
    return union_all(parts).join(gone, ["dataset", "tbl_dt"], "left").select(
        "dataset", "tbl_dt", F.col("n_rows").alias("n_kept"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_erased")
    )


SUBSCRIBER_ERASURE_SQL = """
WITH q AS (SELECT DISTINCT msisdn AS n FROM provisioning_cdr WHERE action = 'UNSUBSCRIBE' AND msisdn IS NOT NULL),
r AS (SELECT 'charging_cdr' AS dataset, tbl_dt, CAST(msisdn_key AS VARCHAR) AS a, NULL AS b FROM charging_cdr
      UNION ALL SELECT 'switch_cdr', tbl_dt, CAST(msisdn_key AS VARCHAR), NULL FROM switch_cdr
      UNION ALL SELECT 'provisioning_cdr', tbl_dt, msisdn, NULL FROM provisioning_cdr
      UNION ALL SELECT 'account_adjustments', tbl_dt, subscribernumber, accountnumber FROM account_adjustments),
m AS (SELECT dataset, tbl_dt, x.n IS NOT NULL OR y.n IS NOT NULL AS hit
      FROM r LEFT JOIN q x ON x.n = r.a LEFT JOIN q y ON y.n = r.b WHERE tbl_dt IS NOT NULL)
SELECT dataset, tbl_dt, COUNT(*) FILTER (WHERE NOT hit) AS n_kept, COUNT(*) FILTER (WHERE hit) AS n_erased
FROM m GROUP BY dataset, tbl_dt
"""


# Which number a record belongs to, what names the record, and when it happened.
RECORD_SUBJECTS = {
    "charging_cdr": ("concat(file_name, ':', file_offset)", "original_timestamp_enrich"),
    "switch_cdr": ("record_id", "event_timestamp_enrich"),
    "provisioning_cdr": ("request_id", None),
    "account_adjustments": ("cdrid", "timestamp_v"),
}


def subject_access_export(spark: SparkSession, folder: str) -> DataFrame:
    """Everything stored about subscribers who have left, in one table that is read by number.

    The export is sorted by subscriber, oldest record first, so one person's records lie
    together and a request for one number skips the other files.
    """
    store = DayStore.create(spark, "access")
    left = read_table(spark, folder, "provisioning_cdr").where("action = 'UNSUBSCRIBE'").select(F.col("msisdn").alias("number"))
    subjects = {
        name: Subject(
            tuple(SUBSCRIBER_COLUMNS[name]), F.expr(reference),
            written_time(F.col("transaction_date_time")) if time is None else F.col(time).cast("timestamp_ntz"),
        )
        for name, (reference, time) in RECORD_SUBJECTS.items()
    }
    records = access_records({name: read_table(spark, folder, name) for name in subjects}, subjects, left)
    materialize(store, "subject_access", records, Layout(lookup_by=("msisdn", "event_ts", "record_ref")))
    return spark.table(store.name("subject_access"))


# Without the column ``record``, whose formatting is free.
SUBJECT_ACCESS_SQL = """
WITH q AS (SELECT DISTINCT msisdn FROM provisioning_cdr WHERE action = 'UNSUBSCRIBE' AND msisdn IS NOT NULL),
r AS (SELECT 'charging_cdr' AS dataset, CAST(msisdn_key AS VARCHAR) AS a, NULL AS b, file_name || ':' || file_offset AS record_ref,
             original_timestamp_enrich AS event_ts, tbl_dt FROM charging_cdr
      UNION ALL SELECT 'switch_cdr', CAST(msisdn_key AS VARCHAR), NULL, record_id, event_timestamp_enrich, tbl_dt FROM switch_cdr
      UNION ALL SELECT 'provisioning_cdr', msisdn, NULL, request_id,
        CASE WHEN regexp_full_match(transaction_date_time, '\\d{4}-\\d\\d-\\d\\d( \\d\\d:\\d\\d:\\d\\d|T\\d\\d:\\d\\d:\\d\\d[.]\\d{3})')
             THEN TRY_CAST(transaction_date_time AS TIMESTAMP) END, tbl_dt FROM provisioning_cdr
      UNION ALL SELECT 'account_adjustments', subscribernumber, accountnumber, cdrid, timestamp_v, tbl_dt FROM account_adjustments)
SELECT q.msisdn, r.dataset, r.record_ref, r.event_ts, r.tbl_dt FROM r JOIN q ON q.msisdn = r.a OR q.msisdn = r.b
"""


def scripted_loads(spark: SparkSession, folder: str, start: int = 20251130, stored_until: int = 20251210) -> DataFrame:
    """Run the same SQL load script twice for two datasets, one of which has no target at first."""
    store, sources = _store(spark, folder, "scripted", ("switch_cdr", "provisioning_cdr"))
    held = spark.table(sources["switch_cdr"]).where(F.col("tbl_dt") <= stored_until)
    held.write.format("parquet").partitionBy("tbl_dt").saveAsTable(store.name("switch_cdr_target"))
    rows = []
    for run in (1, 2):
        for name, source in sources.items():
            done = run_load_script(spark, source, store.name(f"{name}_target"), start)
            rows.append((run, name, *done))
    return spark.createDataFrame(rows, "run int, dataset string, last_day int, created boolean, n_appended bigint, n_rows bigint")


SCRIPTED_LOADS_SQL = """
WITH s AS (SELECT 'switch_cdr' AS dataset, tbl_dt, 20251210 AS held FROM switch_cdr
           UNION ALL SELECT 'provisioning_cdr', tbl_dt, 0 FROM provisioning_cdr WHERE tbl_dt > 20251130),
t AS (SELECT dataset, MAX(tbl_dt) FILTER (WHERE tbl_dt <= held) AS first_last, MAX(tbl_dt) AS last_day,
             COUNT(*) FILTER (WHERE tbl_dt > COALESCE(held, 0)) AS fresh, COUNT(*) AS n_rows FROM s GROUP BY dataset)
SELECT CAST(run AS INTEGER) AS run, dataset, CAST(CASE run WHEN 1 THEN COALESCE(first_last, 20251130) ELSE last_day END AS INTEGER) AS last_day,
       run = 1 AND dataset = 'provisioning_cdr' AS created, CASE run WHEN 1 THEN fresh ELSE 0 END AS n_appended, n_rows
FROM t, (VALUES (1), (2)) r(run)
"""
