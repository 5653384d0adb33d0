"""Published views: semantic, presentation, hot/cold, slices and unions.

Views are catalog objects defined in SQL over catalog tables, so a reader's
filter on the day key reaches the partitioned scan of the table below and
prunes to the requested days.  ``CREATE OR REPLACE VIEW`` swaps a definition
in one catalog call: readers see the old view or the new one, never neither.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daytide.store.daystore import DayStore, quote


def _cols(columns: list[str] | None) -> str:
    return "*" if not columns else ", ".join(f"`{c}`" for c in columns)


def publish_view(spark: SparkSession, view: str, select_sql: str, replace: bool = True) -> bool:
    """Create (or replace) a persistent view.  With ``replace=False`` an
    existing view is left alone.  Returns whether the view was (re)defined."""
    if not replace:
        parts = view.replace("`", "").split(".")
        if spark.catalog.tableExists(".".join(f"`{p}`" for p in parts)):
            return False
        spark.sql(f"CREATE VIEW IF NOT EXISTS {quote(view)} AS {select_sql}")
        return True
    spark.sql(f"CREATE OR REPLACE VIEW {quote(view)} AS {select_sql}")
    return True


def semantic_view(store: DayStore, dataset: str, tier: str = "snapshot") -> str:
    """Publish the dataset's view over all of its stored days.

    Fails, leaving any previous view in place, when nothing is stored.
    """
    if not store.has_table(dataset, tier):
        raise ValueError(f"{dataset}: no stored days to publish")
    view = store.name(dataset)
    publish_view(store.spark, view, f"SELECT * FROM {store.table_name(dataset, tier)}")
    return view


def presentation_view(store: DayStore, dataset: str, view_name: str, columns: list[str] | None) -> str:
    """Publish the manifest's display columns (or all) over the semantic view."""
    if columns is not None and not columns:
        raise ValueError(f"{dataset}: empty column selection")
    view = store.name(view_name)
    publish_view(store.spark, view, f"SELECT {_cols(columns)} FROM {store.name(dataset)}")
    return view


def union_all(dfs: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Concatenate shards keeping duplicates, aligning columns by name.

    An empty list is an error.
    """
    if not dfs:
        raise ValueError("union of no shards")
    out = reduce(lambda a, b: a.unionByName(b), dfs)
    return out.select(*columns) if columns else out


def shard_union_view(spark: SparkSession, view: str, shard_tables: list[str], columns: list[str] | None = None) -> str:
    """Publish ``UNION ALL`` of legacy day shards (any number of them).

    Columns are aligned by name: every shard is projected onto the first
    shard's column list.  With no shards the job fails and the old view stays.
    """
    if not shard_tables:
        raise ValueError("no shards to publish")
    cols = columns or spark.table(shard_tables[0]).columns
    sel = _cols(cols)
    body = " UNION ALL ".join(f"SELECT {sel} FROM {quote(t)}" for t in shard_tables)
    publish_view(spark, view, body)
    return view


def hot_cold_view(store: DayStore, dataset: str, source_table: str, view: str | None = None) -> str:
    """Stored days plus source rows older than the earliest stored day.

    The earliest stored day is resolved now and written into the view as a
    literal, so the cold side prunes source partitions; the two sides never
    overlap.
    """
    key = store.key
    stored = store.stored_day_keys(dataset)
    if not stored:
        raise ValueError(f"{dataset}: nothing stored")
    lo = min(stored)
    hot = store.table_name(dataset)
    cols = store.read(dataset).columns
    sel = _cols(cols)
    name = view or store.name(f"{dataset}_hot_cold")
    publish_view(
        store.spark,
        name,
        f"SELECT {sel}, 'hot' AS tier FROM {hot} "
        f"UNION ALL SELECT {sel}, 'cold' AS tier FROM {quote(source_table)} WHERE `{key}` < {int(lo)}",
    )
    return name


def slice_view(
    spark: SparkSession,
    view: str,
    source_table: str,
    columns: list[str] | None,
    day: int,
    key: str = "tbl_dt",
    limit: int = 0,
    replace: bool = False,
) -> bool:
    """Name a projected one-day slice; created only if absent, unless
    ``replace`` asks to redefine it (a forced rebuild of the day).

    ``limit`` caps the slice (0 means no cap).  Returns whether it was defined.
    """
    lim = f" LIMIT {int(limit)}" if limit else ""
    return publish_view(
        spark,
        view,
        f"SELECT {_cols(columns)} FROM {quote(source_table)} WHERE `{key}` = {int(day)}{lim}",
        replace=replace,
    )


def range_view(
    spark: SparkSession,
    view: str,
    source_table: str,
    columns: list[str] | None,
    first: int,
    last: int,
    key: str = "tbl_dt",
    limit: int = 0,
) -> bool:
    """Name a projected slice of the days ``first`` to ``last`` (both
    included); created only if absent.  ``limit`` caps it (0: no cap)."""
    lim = f" LIMIT {int(limit)}" if limit else ""
    return publish_view(
        spark,
        view,
        f"SELECT {_cols(columns)} FROM {quote(source_table)} "
        f"WHERE `{key}` BETWEEN {int(first)} AND {int(last)}{lim}",
        replace=False,
    )


def discover_shards(spark: SparkSession, database: str, dataset: str) -> dict[int, str]:
    """Legacy day shards ``<dataset>_<yyyyMMdd>`` of a database, by day.

    Names compare case-insensitively; the suffix must be a valid calendar
    day.  Every shard is returned: there is no cap on their number.
    """
    from daytide.functions.dates import day_key, parse_day

    prefix = f"{dataset.lower()}_"
    found: dict[int, str] = {}
    for t in spark.catalog.listTables(database):
        name = t.name.lower()
        if t.tableType == "VIEW" or not name.startswith(prefix):
            continue
        suffix = name[len(prefix):]
        if len(suffix) != 8 or not suffix.isdigit():
            continue
        try:
            d = day_key(parse_day(suffix))
        except ValueError:
            continue
        found.setdefault(d, f"{database}.{t.name}")
    return dict(sorted(found.items()))


def shard_schema_drift(spark: SparkSession, shards: dict[int, str]) -> DataFrame:
    """Compare every shard's columns with the newest shard's.

    One row per (shard, column) that differs: ``missing`` (in the newest
    shard only), ``extra`` (not in the newest) or ``type`` (same name, other
    type).  No rows means the shards can be unioned safely.  Reads only
    catalog metadata, never table data.
    """
    if not shards:
        raise ValueError("no shards to check")
    schemas = {d: {f.name: f.dataType.simpleString() for f in spark.table(t).schema} for d, t in shards.items()}
    ref_day = max(schemas)
    ref = schemas[ref_day]
    rows = []
    for d, cols in schemas.items():
        for c, typ in ref.items():
            if c not in cols:
                rows.append((shards[d], d, c, "missing", typ, None))
            elif cols[c] != typ:
                rows.append((shards[d], d, c, "type", typ, cols[c]))
        for c, typ in cols.items():
            if c not in ref:
                rows.append((shards[d], d, c, "extra", None, typ))
    return spark.createDataFrame(
        rows,
        "shard string, tbl_dt int, column_name string, drift string, expected_type string, found_type string",
    )
