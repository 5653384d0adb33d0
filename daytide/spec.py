"""Dataset specifications and column manifests.

A spec says how one dataset is loaded and kept: its source table, the view it
publishes, how long each tier keeps a day, and how far back a sweep looks.  A
manifest lists the dataset's columns with a ``display`` flag, plus optional
layout sections (``partition_by``, ``local_sort``, ``distribute_by``).

Both are small configuration tables.  They are read as DataFrames and only the
rows of the datasets a job touches are collected to the driver.
"""

from __future__ import annotations

import dataclasses
import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytide.functions.flags import active_flag, display_flag

DEFAULT_DAY_KEY = "tbl_dt"


@dataclasses.dataclass(frozen=True)
class DatasetSpec:
    """How one dataset is loaded, kept and published."""

    name: str
    source_table: str = ""
    view_name: str = ""
    is_active: bool = True
    elt_type: str = "elt"
    ref_period_type: str = "daily"
    all_columns: bool = False
    ref_keep_days: int | None = None
    s3_keep_days: int | None = None
    days_back_lookup: int | None = None
    row_limit: int = 0
    day_key: str = DEFAULT_DAY_KEY

    def __post_init__(self) -> None:
        if (
            self.s3_keep_days is not None
            and self.days_back_lookup is not None
            and self.s3_keep_days >= self.days_back_lookup
        ):
            warnings.warn(
                f"{self.name}: snapshot keep ({self.s3_keep_days}) is not below the "
                f"look-back ({self.days_back_lookup}); no snapshot will ever expire",
                stacklevel=2,
            )

    @property
    def dataset(self) -> str:
        """Case-insensitive identity of the dataset."""
        return self.name.lower()


def parse_specs(specs: DataFrame) -> DataFrame:
    """Spec rows with ``dataset`` (lower-cased name) and a parsed ``active``."""
    return specs.withColumn("dataset", F.lower("table_name")).withColumn(
        "active", active_flag(F.col("is_active"))
    )


def active_specs(specs: DataFrame) -> DataFrame:
    """One row per active dataset, parameters taken from its active row.

    Two active rows that differ only in case resolve to the first by name.
    """
    parsed = parse_specs(specs).where("active")
    w = Window.partitionBy("dataset").orderBy("table_name", "source_table")
    return parsed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _to_spec(row) -> DatasetSpec:
    d = row.asDict()
    return DatasetSpec(
        name=d["dataset"],
        source_table=d.get("source_table") or "",
        view_name=d.get("view_name") or "",
        is_active=bool(d.get("active")),
        elt_type=(d.get("elt_type") or "elt").lower(),
        ref_period_type=(d.get("ref_period_type") or "daily").lower(),
        all_columns=bool(d.get("all_columns")),
        ref_keep_days=d.get("ref_keep_days"),
        s3_keep_days=d.get("s3_keep_days"),
        days_back_lookup=d.get("days_back_lookup"),
        row_limit=int(d.get("row_limit") or 0),
    )


def load_active_specs(specs: DataFrame, names: list[str] | None = None) -> list[DatasetSpec]:
    """Collect the active specs (optionally only the named datasets)."""
    df = active_specs(specs)
    if names is not None:
        df = df.where(F.col("dataset").isin([n.lower() for n in names]))
    with warnings.catch_warnings():
        warnings.simplefilter("always")
        return [_to_spec(r) for r in df.orderBy("dataset").collect()]


def all_specs(specs: DataFrame) -> list[DatasetSpec]:
    """Collect every spec row, active or not, in name order."""
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return [_to_spec(r) for r in parse_specs(specs).orderBy("table_name").collect()]


def spec_check(specs: DataFrame) -> DataFrame:
    """Validate spec rows: activity, retention that never expires snapshots,
    and names that clash when compared case-insensitively."""
    w = Window.partitionBy(F.lower("table_name"))
    return specs.select(
        "table_name",
        active_flag(F.col("is_active")).alias("active"),
        (
            F.col("days_back_lookup").isNotNull()
            & F.coalesce(F.col("s3_keep_days") >= F.col("days_back_lookup"), F.lit(False))
        ).alias("never_expires"),
        (F.count(F.lit(1)).over(w) > 1).alias("name_clash"),
    )


# ------------------------------------------------------------------ manifests


@dataclasses.dataclass(frozen=True)
class Layout:
    """Physical layout of a stored copy.

    ``lookup_by`` is for copies read by key: rows are sorted by these columns across all
    files, and Bloom filters on the first one tell which files lack a value.
    """

    partition_by: tuple[str, ...] = ()
    local_sort: tuple[str, ...] = ()
    distribute_by: tuple[str, ...] = ()
    lookup_by: tuple[str, ...] = ()


def manifest_flags(manifest: DataFrame) -> DataFrame:
    """Rows of section ``columns`` with a parsed ``display_flag``."""
    return manifest.where(F.col("section") == "columns").select(
        "table_name", "ordinal", "column_name", display_flag(F.col("display")).alias("display_flag")
    )


def _sections(manifest: DataFrame, dataset: str) -> dict[str, list]:
    """A dataset's manifest rows by section, in ordinal order (one collect;
    a manifest is configuration, a few rows per dataset)."""
    rows = (
        manifest.where(F.lower("table_name") == dataset.lower())
        .select("section", "ordinal", "column_name", display_flag(F.col("display")).alias("flag"))
        .distinct()
        .orderBy("section", "ordinal", "column_name")
        .collect()
    )
    out: dict[str, list] = {}
    for r in rows:
        out.setdefault(r["section"], []).append(r)
    return out


def _display(sections: dict[str, list], dataset: str) -> list[str]:
    cols: list[str] = []
    for r in sections.get("columns", []):
        if r["flag"] and r["column_name"] not in cols:
            cols.append(r["column_name"])
    if not cols:
        raise ValueError(f"manifest of {dataset!r} selects no columns")
    return cols


def _layout(sections: dict[str, list]) -> Layout:
    def names(section: str) -> tuple[str, ...]:
        out: list[str] = []
        for r in sections.get(section, []):
            if r["column_name"] not in out:
                out.append(r["column_name"])
        return tuple(out)

    return Layout(names("partition_by"), names("local_sort"), names("distribute_by"))


def display_columns(manifest: DataFrame, dataset: str) -> list[str]:
    """Display-flagged columns of a dataset in manifest order.

    An empty selection is an error: a projection must keep something.
    """
    return _display(_sections(manifest, dataset), dataset)


def manifest_layout(manifest: DataFrame, dataset: str) -> Layout:
    """Partitioning, local sort and distribution columns from the manifest."""
    return _layout(_sections(manifest, dataset))


def manifest_entry(manifest: DataFrame, dataset: str) -> tuple[list[str] | None, Layout]:
    """Display columns (None when the manifest selects none) and layout of a
    dataset, read together."""
    sections = _sections(manifest, dataset)
    try:
        shown = _display(sections, dataset)
    except ValueError:
        shown = None
    return shown, _layout(sections)


def columns_from_json(manifest: object, dataset: str | None = None) -> list[str]:
    """Display columns from a JSON manifest in any accepted shape.

    Accepted: ``{dataset: {"columns": [...]}}``, ``{"columns": [...]}`` or a bare
    list.  Entries are ``{"name", "display"}`` objects or bare names (shown).
    """
    from daytide.functions.flags import display_flag_value

    entries = manifest
    if isinstance(entries, dict):
        if dataset is not None and dataset in entries:
            entries = entries[dataset]
        if isinstance(entries, dict):
            entries = entries.get("columns", [])
    if not isinstance(entries, list):
        raise ValueError("manifest has no column list")
    cols: list[str] = []
    for e in entries:
        if isinstance(e, str):
            cols.append(e)
        elif isinstance(e, dict) and display_flag_value(e.get("display")):
            cols.append(e["name"])
    if not cols:
        raise ValueError(f"manifest of {dataset!r} selects no columns")
    return cols
