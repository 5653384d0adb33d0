"""Backfills: append listed days or ranges, or materialize missing copies.

Blocks name a start day (dashed or compact), an optional end (inclusive)
and the datasets to process.  Blocks without a start or without datasets
are skipped and reported.  Each dataset's cumulative table is fed by one
pruned scan and one write per run: the days every block selects are turned
into a small (day, copies) table, joined to the single scan, and a day
chosen by two blocks is emitted twice by a generator rather than by a
second scan.  Per-block slice views and their stored copies, when asked
for, are separate objects with a write each.
"""

from __future__ import annotations

import dataclasses
import warnings
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.functions.dates import day_key, day_range, parse_day
from daytide.functions.names import MATERIALIZATION_PREFIX, materialization_name
from daytide.operators.slicing import project, slice_days
from daytide.plans.lifecycle import parallel_map
from daytide.store.daystore import CUMULATIVE, MATERIALIZED, DayStore
from daytide.store.materialize import materialize
from daytide.store.views import range_view


@dataclasses.dataclass(frozen=True)
class Block:
    start: str | None
    end: str | None = None
    tables: tuple[str, ...] = ()


def block_outcomes(blocks: list[Block]) -> tuple[dict[str, Counter], list[tuple[int, str]]]:
    """Day multiplicities per dataset, and ``(block_no, reason)`` of skips."""
    picks: dict[str, Counter] = {}
    skipped = []
    for i, b in enumerate(blocks, 1):
        if not b.start:
            skipped.append((i, "no start"))
            continue
        if not b.tables:
            skipped.append((i, "no tables"))
            continue
        days = day_range(b.start, b.end)
        for t in b.tables:
            picks.setdefault(t.lower(), Counter()).update(days)
    return picks, skipped


def block_view_name(dataset: str, start: str, end: str | None) -> str:
    """``<dataset>_<start>`` for one day, ``<dataset>_<start>_<end>`` for a range."""
    lo = day_key(parse_day(start))
    return f"{dataset}_{lo}" if end in (None, "") else f"{dataset}_{lo}_{day_key(parse_day(end))}"


def block_views_and_copies(
    store: DayStore,
    sources: dict[str, str],
    blocks: list[Block],
    columns: dict[str, list[str] | None] | None = None,
    limits: dict[str, int] | None = None,
) -> DataFrame:
    """Per valid block and dataset: name the block's slice as a view
    (``<dataset>_<start>[_<end>]``) and store a copy of it
    (``rfl_<view>``), each only if absent.

    Returns ``block_no, dataset, view, view_created, copy, copy_rows`` with
    ``copy_rows`` -1 when the copy already existed, and null when it could not be
    made: that only warns, as the block's rows come from the source.  Each copy is one
    write of a pruned scan of the source.
    """
    out = []
    for i, b in enumerate(blocks, 1):
        if not b.start or not b.tables:
            continue
        days = day_range(b.start, b.end)
        for t in b.tables:
            dataset = t.lower()
            view = block_view_name(dataset, b.start, b.end)
            created = range_view(
                store.spark, store.name(view), sources[dataset], (columns or {}).get(dataset),
                days[0], days[-1], store.key, (limits or {}).get(dataset, 0),
            )
            copy = f"{MATERIALIZATION_PREFIX}{view}"
            try:
                n = materialize(store, copy, store.spark.table(store.name(view)), dataset=dataset, replace=False)
            except Exception as exc:
                warnings.warn(f"{copy} is not ready: {exc}", stacklevel=2)
                n = None
            out.append((i, dataset, view, created, copy, n))
    return store.spark.createDataFrame(
        out, "block_no int, dataset string, view string, view_created boolean, copy string, copy_rows bigint"
    )


def backfill_append(
    store: DayStore,
    sources: dict[str, str],
    blocks: list[Block],
    columns: dict[str, list[str] | None] | None = None,
    with_views: bool = False,
) -> DataFrame:
    """Append every block's days to each dataset's cumulative table.

    Creates an empty cumulative table with the slice's schema when absent,
    then appends (never overwrites): rerunning appends again.  With
    ``with_views`` each block's slice view and stored copy are made first
    (see :func:`block_views_and_copies`).  Returns the run's outcomes: one
    row per block (``skipped`` with a reason) and per dataset written.
    """
    spark = store.spark
    picks, skipped = block_outcomes(blocks)
    outcomes = [(i, None, "skipped", reason) for i, reason in skipped]
    if with_views:
        for r in block_views_and_copies(store, sources, blocks, columns).collect():
            detail = f"{r['view']} ({'created' if r['view_created'] else 'kept'}), {r['copy']} " + (
                "(not ready)" if r["copy_rows"] is None else "(kept)" if r["copy_rows"] < 0 else f"({r['copy_rows']} rows)"
            )
            outcomes.append((r["block_no"], r["dataset"], "viewed", detail))
    for dataset, days in sorted(picks.items()):
        src = spark.table(sources[dataset])
        cols = (columns or {}).get(dataset)
        mult = spark.createDataFrame(sorted(days.items()), f"{store.key} int, _copies int")
        sliced = project(slice_days(src, list(days), store.key), cols)
        rows = (
            sliced.join(F.broadcast(mult), store.key)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*sliced.columns)
        )
        store.append(dataset, rows)
        outcomes.append((None, dataset, "appended", f"{sum(days.values())} day slices"))
    return spark.createDataFrame(outcomes, "block_no int, dataset string, outcome string, detail string")


def resumable_backfill(
    store: DayStore, run: str, sources: dict[str, str], blocks: list[Block], columns: dict[str, list[str] | None] | None = None
) -> DataFrame:
    """Append every block's days to each dataset's cumulative table, block by block.

    ``run`` names the run.  Calling again with the same name goes on where a stopped
    run ended: blocks in the run log are left alone, and one that was stopped
    halfway is replaced as a whole, so no row is lost or doubled.  A new name appends
    everything again.  A dataset that fails is logged with the cause, and the others
    go on.  Returns ``block_no, dataset, outcome, detail`` with outcome ``appended``,
    ``failed`` or ``skipped`` (a block without a start or without tables).
    """
    _, skipped = block_outcomes(blocks)
    entries = store.run_log().where((F.col("tier") == CUMULATIVE) & (F.col("action") == "append"))
    done = {(r["dataset"], r["detail"]) for r in entries.select("dataset", "detail").collect()}
    left_out = {i for i, _ in skipped}
    valid = [(i, b) for i, b in enumerate(blocks, 1) if i not in left_out]

    def run_dataset(dataset: str) -> list[tuple]:
        outcomes = []
        for i, block in valid:
            if dataset not in {t.lower() for t in block.tables}:
                continue
            token = f"{run}-{i}"
            if (dataset, token) in done:
                outcomes.append((i, dataset, "appended", "earlier"))
                continue
            entry = {"dataset": dataset, "tier": CUMULATIVE, "detail": token}
            try:
                if dataset not in sources:
                    raise LookupError(f"{dataset} has no source")
                rows = slice_days(store.spark.table(sources[dataset]), day_range(block.start, block.end), store.key)
                n = sum(store.append(dataset, project(rows, (columns or {}).get(dataset)), token=token).values())
                store.log([entry | {"action": "append", "n_rows": n}])
                outcomes.append((i, dataset, "appended", f"{n} rows"))
            except Exception as exc:
                store.log([entry | {"action": "failed", "detail": f"{token}: {exc}"}])
                outcomes.append((i, dataset, "failed", str(exc)))
        return outcomes

    names = sorted({t.lower() for _, block in valid for t in block.tables})
    report = [(i, None, "skipped", reason) for i, reason in skipped]
    for outcomes in parallel_map(run_dataset, names):
        report += outcomes
    return store.spark.createDataFrame(report, "block_no int, dataset string, outcome string, detail string")


def materialize_missing(
    store: DayStore,
    pairs: DataFrame,
    sources: dict[str, str],
    columns: dict[str, list[str]],
) -> DataFrame:
    """Materialize each ``created`` pair of a decision table; record every
    pair's outcome.  A failure is recorded as ``failed: <reason>`` and the
    backfill goes on.

    ``pairs`` has ``dataset, tbl_dt, outcome``, the outcome being
    ``no_view``, ``no_columns``, ``exists`` or ``created`` (to do).  All the
    days to create of one dataset are written by one job.
    """
    spark = store.spark
    todo: dict[str, list[int]] = {}
    decided = pairs.select("dataset", "tbl_dt", "outcome").collect()
    for r in decided:
        if r["outcome"] == "created":
            todo.setdefault(r["dataset"], []).append(int(r["tbl_dt"]))
    failed: dict[tuple[str, int], str] = {}
    for dataset, days in todo.items():
        try:
            src = spark.table(sources[dataset])
            sliced = project(slice_days(src, days, store.key), columns[dataset])
            store.write_days(dataset, sliced, days, MATERIALIZED, action="materialize")
        except Exception as exc:  # recorded, the backfill continues
            for d in days:
                failed[(dataset, d)] = f"failed: {type(exc).__name__}"
    rows = [
        (r["dataset"], int(r["tbl_dt"]), failed.get((r["dataset"], int(r["tbl_dt"])), r["outcome"]))
        for r in decided
    ]
    return spark.createDataFrame(rows, "dataset string, tbl_dt int, outcome string")


def materialize_decisions(
    spark: SparkSession,
    datasets: list[str],
    days: list[int],
    views: DataFrame,
    existing: DataFrame,
    with_columns: list[str],
) -> DataFrame:
    """Decide, per (dataset, day), what a materialize-only backfill does.

    ``views``: lower-cased ``name`` of each existing slice view; ``existing``:
    lower-cased ``name`` of each existing copy; ``with_columns``: datasets
    whose manifest selects at least one column.  Outcomes, first match wins:
    ``no_view``, ``no_columns``, ``exists``, ``created``.
    """
    pairs = spark.createDataFrame(
        [(ds.lower(), int(d)) for ds in datasets for d in days], "dataset string, tbl_dt int"
    ).withColumn("view", F.concat_ws("_", "dataset", F.col("tbl_dt").cast("string")))
    pairs = pairs.withColumn("copy", F.concat(F.lit(MATERIALIZATION_PREFIX), F.col("view")))
    # Only the names of the requested pairs matter; filtering the listings to
    # them first bounds both sides by the number of pairs, so they can be
    # broadcast whatever the size of the listings they come from.
    view_names = [f"{ds.lower()}_{int(d)}" for ds in datasets for d in days]
    copy_names = [materialization_name(ds.lower(), int(d)) for ds in datasets for d in days]
    v = (
        views.where(F.col("name").isin(view_names))
        .select(F.col("name").alias("view"))
        .distinct()
        .withColumn("has_view", F.lit(True))
    )
    e = (
        existing.where(F.col("name").isin(copy_names))
        .select(F.col("name").alias("copy"))
        .distinct()
        .withColumn("has_copy", F.lit(True))
    )
    out = pairs.join(F.broadcast(v), "view", "left").join(F.broadcast(e), "copy", "left")
    cols_ok = F.col("dataset").isin([c.lower() for c in with_columns]) if with_columns else F.lit(False)
    outcome = (
        F.when(F.col("has_view").isNull(), "no_view")
        .when(~cols_ok, "no_columns")
        .when(F.col("has_copy").isNotNull(), "exists")
        .otherwise("created")
    )
    return out.select("dataset", "tbl_dt", outcome.alias("outcome"))
