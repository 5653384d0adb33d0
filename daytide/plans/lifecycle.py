"""Daily lifecycle of day-partitioned datasets: load, rebuild, expire, publish.

A run is driven by small decision tables (which days are pending, which are
expired).  They are DataFrames computed from the run log and can be shown
before anything is applied; only their few rows are collected to the
driver.  The data itself moves in one pruned scan and one partitioned write
per dataset, however many days a run covers.
"""

from __future__ import annotations

import concurrent.futures
import dataclasses
import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.functions.dates import business_day, day_key, key_date, key_to_date, last_days
from daytide.operators import inventory
from daytide.operators.slicing import limit_per_day, project, slice_days
from daytide.plans.summaries import Summary, update
from daytide.sources.folders import refresh_days
from daytide.spec import DatasetSpec, Layout, manifest_entry
from daytide.store.claims import LEASE_SECONDS
from daytide.store.daystore import MATERIALIZED, SNAPSHOT, VIEW, DayStore
from daytide.store.materialize import apply_layout
from daytide.store.views import presentation_view, semantic_view, slice_view

# Days each run looks back, the business date included.
DEFAULT_DAYS_PER_RUN = 3

# Files of replaced days stay this long for readers that have begun.
REPLACED_SECONDS = 24 * 3600

# Datasets of one run are processed side by side, each in its own driver
# thread submitting its own Spark jobs; they touch disjoint tables.
MAX_PARALLEL_DATASETS = 8


def parallel_map(fn, items: list) -> list:
    """``fn`` over ``items`` in driver threads, results in input order; the
    first failure is raised after all started work has finished."""
    if len(items) <= 1:
        return [fn(i) for i in items]
    with concurrent.futures.ThreadPoolExecutor(max_workers=min(len(items), MAX_PARALLEL_DATASETS)) as pool:
        futures = [pool.submit(fn, i) for i in items]
        concurrent.futures.wait(futures)
        return [f.result() for f in futures]


@dataclasses.dataclass
class Dataset:
    """A dataset as a run sees it: its spec, source table and columns.

    ``columns`` is the slice and snapshot projection (None: every column);
    ``materialized_columns`` and ``layout`` describe its materialized copy,
    which keeps the manifest's columns even when the snapshot keeps all.
    ``summaries`` are taken of every day that is loaded or rebuilt.
    """

    spec: DatasetSpec
    source_table: str
    columns: list[str] | None
    materialized_columns: list[str] | None = None
    layout: Layout = Layout()
    summaries: tuple[Summary, ...] = ()

    @property
    def name(self) -> str:
        return self.spec.dataset


def resolve(
    spark: SparkSession,
    specs: list[DatasetSpec],
    manifest: DataFrame,
    sources: dict[str, str],
) -> list[Dataset]:
    """Pair active specs with their source table and display columns.

    ``all_columns`` keeps every column; otherwise the manifest's display
    columns are used, and a manifest that selects nothing is an error.
    """
    out = []
    for s in specs:
        if s.dataset not in sources:
            raise ValueError(f"active dataset {s.dataset!r} has no source")
        shown, layout = manifest_entry(manifest, s.dataset)
        if shown is None and not s.all_columns:
            raise ValueError(f"manifest of {s.dataset!r} selects no columns")
        cols = None if s.all_columns else shown
        out.append(Dataset(s, sources[s.dataset], cols, shown, layout))
    return out


def retention_ages(anchor: int, days: list[int]) -> dict[int, int]:
    a = key_date(anchor)
    return {d: (a - key_date(d)).days for d in days}


def expired(keep: int | None, lookback: int | None, ages: dict[int, int]) -> list[int]:
    """Days with ``keep <= age < lookback``; no look-back sweeps everything
    older than ``keep``; no keep expires nothing."""
    if keep is None:
        return []
    hi = lookback if lookback is not None else float("inf")
    return sorted(d for d, age in ages.items() if keep <= age < hi)


def load_days(
    store: DayStore,
    ds: Dataset,
    days: list[int],
    business_key: int | None = None,
    action: str = "load",
    fingerprints: bool = False,
) -> dict[int, int]:
    """One pruned scan of the source for ``days`` and one partitioned write."""
    refresh_days(store.spark, ds.source_table, days, store.key)
    src = store.spark.table(ds.source_table)
    sliced = project(slice_days(src, days, store.key), ds.columns)
    cores = store.spark.sparkContext.defaultParallelism
    if len(days) > 1 and sliced.rdd.getNumPartitions() < cores:
        # So few input splits would write day after day while the other cores wait.
        sliced = sliced.repartition(cores, store.key)
    if ds.spec.row_limit:
        sliced = limit_per_day(sliced, ds.spec.row_limit, store.key)
    counts = store.write_days(ds.name, sliced, days, SNAPSHOT, action, business_key, fingerprints)
    update(store, ds.name, days, ds.summaries)
    return counts


def publish(store: DayStore, ds: Dataset) -> None:
    """Republish the semantic and presentation views of a dataset."""
    if not store.has_table(ds.name):
        return
    semantic_view(store, ds.name)
    view = (ds.spec.view_name or ds.name).split(".")[-1]
    presentation_view(store, ds.name, f"{view}_presentation" if view.lower() == ds.name.lower() else view, ds.columns)


def expire(store: DayStore, ds: Dataset, anchor: int, business_key: int | None = None) -> dict[str, list[int]]:
    """Apply two-tier retention, anchored on ``anchor``.

    Snapshot days with ``s3_keep_days <= age < days_back_lookup`` are
    dropped; slice views with ``ref_keep_days <= age < days_back_lookup``
    too.  Each expiry is logged, so the day counts as missing again.
    """
    spec = ds.spec
    if (
        spec.s3_keep_days is not None
        and spec.days_back_lookup is not None
        and spec.s3_keep_days >= spec.days_back_lookup
    ):
        warnings.warn(f"{ds.name}: snapshot keep is not below look-back; snapshots never expire", stacklevel=2)
    snap_days = sorted(store.stored_day_keys(ds.name, SNAPSHOT))
    snap_drop = expired(spec.s3_keep_days, spec.days_back_lookup, retention_ages(anchor, snap_days))
    # The materialized copy goes before the view it was taken from.
    mat_days = sorted(store.stored_day_keys(ds.name, MATERIALIZED))
    mat_drop = expired(spec.ref_keep_days, spec.days_back_lookup, retention_ages(anchor, mat_days))
    store.drop_days(ds.name, mat_drop, MATERIALIZED, business_key)
    view_days = sorted(store.stored_day_keys(ds.name, VIEW))
    view_drop = expired(spec.ref_keep_days, spec.days_back_lookup, retention_ages(anchor, view_days))
    for d in view_drop:
        store.spark.sql(f"DROP VIEW IF EXISTS {store.name(f'{ds.name}_{d}')}")
    store.drop_days(ds.name, view_drop, VIEW, business_key)
    store.drop_days(ds.name, snap_drop, SNAPSHOT, business_key)
    store.drop_replaced(ds.name, SNAPSHOT, REPLACED_SECONDS)
    return {"snapshot": snap_drop, "view": view_drop}


def materialize_days(store: DayStore, ds: Dataset, days: list[int], business_key: int | None = None) -> dict[int, int]:
    """Materialize stored days in the manifest's columns and layout.

    Reads the already stored (projected) days and writes them distributed
    and sorted as the layout asks inside each day partition.  When the
    layout names columns the snapshot does not keep (a distribution key that
    is not displayed, say), the rows come from one pruned scan of the source
    for those days instead, laid out first and projected after; a capped
    dataset cannot do that (its cap keeps arbitrary rows), so there the
    missing layout columns are left out with a warning.
    """
    if not days:
        return {}
    stored = store.read(ds.name).where(F.col(store.key).isin(days))
    wanted = [*ds.layout.local_sort, *ds.layout.distribute_by]
    missing = [c for c in wanted if c not in stored.columns]
    layout = Layout((store.key,), ds.layout.local_sort, ds.layout.distribute_by)
    if missing and not ds.spec.row_limit:
        rows = slice_days(store.spark.table(ds.source_table), days, store.key)
    else:
        if missing:
            warnings.warn(f"{ds.name}: layout columns {missing} are not stored; left out of the layout", stacklevel=2)
            layout = Layout(
                (store.key,),
                tuple(c for c in ds.layout.local_sort if c not in missing),
                tuple(c for c in ds.layout.distribute_by if c not in missing),
            )
        rows = stored
    laid_out = project(apply_layout(rows, layout), ds.materialized_columns)
    return store.write_days(ds.name, laid_out, days, MATERIALIZED, "materialize", business_key)


def define_slice_views(store: DayStore, ds: Dataset, days: list[int], business_key: int | None) -> None:
    """Name each loaded day's slice in the view tier (created only if absent)."""
    made = []
    for d in days:
        slice_view(
            store.spark, store.name(f"{ds.name}_{d}"), ds.source_table, ds.columns, d, store.key, ds.spec.row_limit
        )
        made.append(d)
    store.log({"dataset": ds.name, "tier": VIEW, "tbl_dt": d, "action": "load", "business_key": business_key} for d in made)


def daily_load(
    store: DayStore,
    datasets: list[Dataset],
    now: dt.datetime,
    days: list[int] | None = None,
    n_days: int = DEFAULT_DAYS_PER_RUN,
    with_views: bool = True,
    publish_views: bool = True,
    with_materializations: bool = False,
    lease: float = LEASE_SECONDS,
) -> DataFrame:
    """Load the missing days of each dataset, publish, then expire.

    Days default to the business date at ``now`` and the ``n_days - 1`` days
    before it.  Stored days are skipped whatever they hold; an empty day is
    stored (and logged) with 0 rows.  Retention runs once per dataset,
    anchored on the newest requested day, after the views are republished.

    A run claims the days it is about to load, so runs may overlap: a day claimed by
    another run is left to it (``claimed``).  The claims of a run that dies lapse
    ``lease`` seconds after they were made; no load may take longer.
    Returns the decisions taken: ``dataset, tbl_dt, action, n_rows``.
    """
    bday = business_day(now)
    bkey = day_key(bday)
    requested = sorted({day_key(d) for d in days} if days else last_days(bday, n_days), reverse=True)
    anchor = max(requested)
    claims = store.claims(lease)

    def run_one(ds: Dataset) -> list[tuple]:
        missing = set(requested) - store.stored_day_keys(ds.name, SNAPSHOT)
        won = claims.take(f"{ds.name}_{d}" for d in missing) if missing else set()
        # Another run may have stored a day before this one claimed it.
        stored = store.stored_day_keys(ds.name, SNAPSHOT)
        pending = [d for d in requested if d not in stored and f"{ds.name}_{d}" in won]
        rows = [(ds.name, d, "skipped" if d in stored else "claimed", None) for d in requested if d not in pending]
        if pending:
            counts = load_days(store, ds, pending, bkey)
            if with_views:
                define_slice_views(store, ds, pending, bkey)
            if with_materializations and ds.spec.elt_type == "elt":
                materialize_days(store, ds, [d for d, n in counts.items() if n], bkey)
            rows += [(ds.name, d, "loaded" if n else "empty", n) for d, n in counts.items()]
        if publish_views:
            publish(store, ds)
        dropped = expire(store, ds, anchor, bkey)
        rows += [(ds.name, d, "expired", None) for d in dropped["snapshot"]]
        return rows

    report = []
    try:
        with store.batch():
            store.stored_day_keys("", SNAPSHOT)  # read the log once before the datasets run side by side
            for rows in parallel_map(run_one, datasets):
                report += rows
    finally:
        # Only now are the loads in the log, where other runs look for them.
        claims.give_back()
    return store.spark.createDataFrame(report, "dataset string, tbl_dt int, action string, n_rows bigint")


def daily_plan(store: DayStore, datasets: list[Dataset], now: dt.datetime, n_days: int = DEFAULT_DAYS_PER_RUN) -> DataFrame:
    """What :func:`daily_load` would do at ``now``, without doing it.

    ``dataset, tier, tbl_dt, action, age``: ``load`` for requested days not
    stored, ``skip`` for stored ones, ``expire`` for stored days the
    retention rule drops, anchored on the newest requested day; the days that
    the run itself loads count as stored in both tiers.  Computed from the run
    log as DataFrames; nothing is written.
    """
    spark = store.spark
    bday = business_day(now)
    requested = last_days(bday, n_days)
    specs = spark.createDataFrame(
        [(d.name, d.spec.ref_keep_days, d.spec.s3_keep_days, d.spec.days_back_lookup) for d in datasets],
        "dataset string, ref_keep_days int, s3_keep_days int, days_back_lookup int",
    )
    stored = store.stored_days(tier=SNAPSHOT).select("dataset", "tbl_dt").join(specs.select("dataset"), "dataset", "left_semi")
    pairs = inventory.requested_pairs(specs.select("dataset"), requested)
    to_load = inventory.pending_loads(pairs, stored).withColumn("action", F.lit("load"))
    to_skip = pairs.join(stored, ["dataset", "tbl_dt"], "left_semi").withColumn("action", F.lit("skip"))
    loaded = to_load.select("dataset", "tbl_dt")
    views = store.stored_days(tier=VIEW).select("dataset", "tbl_dt").unionByName(loaded).distinct()
    stored_tiers = (
        stored.unionByName(loaded).withColumn("tier", F.lit("snapshot")).unionByName(views.withColumn("tier", F.lit("view")))
    )
    to_expire = retention_plan(stored_tiers, specs, max(requested)).withColumn("action", F.lit("expire"))
    requested_rows = to_load.unionByName(to_skip).select(
        "dataset", F.lit("snapshot").alias("tier"), "tbl_dt", "action", F.lit(None).cast("int").alias("age")
    )
    return requested_rows.unionByName(to_expire.select("dataset", "tier", "tbl_dt", "action", "age"))


def force_rebuild(
    store: DayStore, ds: Dataset, days: list[int], business_key: int | None = None, fingerprints: bool = False
) -> dict[int, int]:
    """Replace the given days from the current source; other days stay.

    Each forced day changes over in one step, so readers find it whole.  Forced days
    that also have a slice view or a materialized copy get those replaced
    too: the view is redefined over the current source and the copy is
    rebuilt from the new snapshot.  Views are republished afterwards.
    """
    counts = load_days(store, ds, days, business_key, "rebuild", fingerprints)
    with_view = sorted(set(counts) & store.stored_day_keys(ds.name, VIEW))
    for d in with_view:
        slice_view(
            store.spark, store.name(f"{ds.name}_{d}"), ds.source_table, ds.columns, d, store.key,
            ds.spec.row_limit, replace=True,
        )
    store.log(
        {"dataset": ds.name, "tier": VIEW, "tbl_dt": d, "action": "rebuild", "business_key": business_key}
        for d in with_view
    )
    materialize_days(store, ds, sorted(set(counts) & store.stored_day_keys(ds.name, MATERIALIZED)), business_key)
    publish(store, ds)
    return counts


def replay(
    store: DayStore,
    datasets: list[Dataset],
    first_run: dt.date,
    last_run: dt.date,
    at: dt.time = dt.time(9, 0),
    with_views: bool = True,
) -> None:
    """Run the daily load once per day over a period, each run seeing the
    previous run's state (catch-up after an outage, or a dry replay)."""
    d = first_run
    while d <= last_run:
        daily_load(store, datasets, dt.datetime.combine(d, at), with_views=with_views)
        d += dt.timedelta(days=1)


def stored_report(store: DayStore, datasets: list[Dataset]) -> DataFrame:
    """``dataset, tbl_dt, n_rows, loaded_on`` of every stored snapshot day."""
    parts = []
    for ds in datasets:
        counts = store.partition_counts(ds.name)
        loaded = store.stored_days(ds.name).select("dataset", "tbl_dt", "loaded_on")
        parts.append(counts.join(loaded, ["dataset", "tbl_dt"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "tbl_dt", "n_rows", "loaded_on")


def snapshot_day(store: DayStore, ds: Dataset, day: int) -> int | None:
    """Store one day's slice unless that day is already stored.

    Returns the rows written, or None when the day was already stored.
    """
    if day in store.stored_day_keys(ds.name):
        return None
    return load_days(store, ds, [day])[day]


def retention_plan(
    stored: DataFrame,
    specs: DataFrame,
    anchor: int,
) -> DataFrame:
    """Which stored days expire in each tier.

    ``stored`` has ``dataset, tier ('view' or 'snapshot'), tbl_dt``; ``specs``
    has one row per active ``dataset`` with its retention.  Output:
    ``dataset, tier, tbl_dt, age`` for every day to drop.
    """
    anchor_date = F.lit(key_date(anchor))
    joined = stored.join(F.broadcast(specs.select("dataset", "ref_keep_days", "s3_keep_days", "days_back_lookup")), "dataset")
    age = F.datediff(anchor_date, key_to_date(F.col("tbl_dt")))
    keep = F.when(F.col("tier") == "view", F.col("ref_keep_days")).otherwise(F.col("s3_keep_days"))
    lookback_ok = F.col("days_back_lookup").isNull() | (F.col("age") < F.col("days_back_lookup"))
    return (
        joined.withColumn("age", age)
        .where(keep.isNotNull() & (F.col("age") >= keep) & lookback_ok)
        .select("dataset", "tier", "tbl_dt", F.col("age").cast("int"))
    )


def run_daily(
    store: DayStore,
    datasets: list[Dataset],
    now: dt.datetime,
    with_materializations: bool = True,
) -> DataFrame:
    """One scheduled run: monthly materialized datasets rotate their monthly
    version, every other dataset gets the daily load."""
    from daytide.plans.rotation import rotate_monthly

    daily = [d for d in datasets if not (d.spec.elt_type == "reflection" and d.spec.ref_period_type == "monthly")]
    monthly = [d for d in datasets if d not in daily]
    rows = []
    for ds in monthly:
        done = rotate_monthly(store, ds.name, ds.source_table, ds.materialized_columns, now, layout=ds.layout)
        rows.append((ds.name, None, "rotated" if done["created"] else "kept", None))
    out = store.spark.createDataFrame(rows, "dataset string, tbl_dt int, action string, n_rows bigint")
    if daily:
        out = out.unionByName(daily_load(store, daily, now, with_materializations=with_materializations))
    return out
