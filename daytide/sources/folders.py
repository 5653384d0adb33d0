"""Register landed folders as catalog tables, refresh them, publish views.

A folder of Parquet files (optionally partitioned ``key=value``) or of
delimited text becomes an external table.  Registration discovers existing
partitions; a refresh makes files and partitions landed later visible.  A
table of a second-level partitioned source can add just one day's
partitions, for a known list of second-level values, without listing every
other day.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from daytide.sources.files import list_folders, path_exists
from daytide.store.daystore import partition_columns, quote
from daytide.store.views import publish_view

PARQUET_FORMATS = ("parquet",)
TEXT_FORMATS = ("csv", "text")

# Delimited-text defaults: double quote as quote and escape, '#' comments,
# '\n' line ends.
CSV_DEFAULTS = {"quote": '"', "escape": '"', "comment": "#", "lineSep": "\n"}


def _split(table: str) -> tuple[str | None, str]:
    parts = table.replace("`", "").split(".")
    return (".".join(parts[:-1]) or None, parts[-1])


def table_exists(spark: SparkSession, table: str) -> bool:
    db, name = _split(table)
    return spark.catalog.tableExists(f"`{db}`.`{name}`" if db else f"`{name}`")


def _recover(spark: SparkSession, table: str) -> None:
    if partition_columns(spark, table):
        spark.catalog.recoverPartitions(table.replace("`", ""))


def register_parquet_folder(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> str:
    """Expose a Parquet folder as an external table and discover its partitions.

    A missing path, or a format other than Parquet or delimited text, fails.
    """
    fmt = fmt.lower()
    if fmt in TEXT_FORMATS:
        return register_csv_folder(spark, table, path)
    if fmt not in PARQUET_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use parquet or csv")
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    spark.catalog.createTable(table.replace("`", ""), path=path, source="parquet")
    _recover(spark, table)
    return table


def register_csv_folder(
    spark: SparkSession,
    table: str,
    path: str,
    sep: str = ",",
    header: bool = False,
    multi_line: bool = False,
    schema: T.StructType | None = None,
    **options: str,
) -> str:
    """Expose a folder of delimited text files as an external table.

    All columns are strings.  With a header, names are taken from the first
    line and trimmed; without one, Spark's generated names ``_c0, _c1, …``
    are kept.  Lines starting with ``#`` are comments.  A known ``schema``
    skips reading the files for names (and allows a folder still empty).
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    opts = {**CSV_DEFAULTS, **options, "sep": sep, "header": str(header).lower(), "multiLine": str(multi_line).lower()}
    if schema is None:
        probe = spark.read.options(**opts).option("inferSchema", "false").csv(path)
        names = [c.strip() for c in probe.columns] if header else probe.columns
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    spark.catalog.createTable(table.replace("`", ""), path=path, source="csv", schema=schema, **opts)
    return table


def refresh_table(spark: SparkSession, table: str) -> None:
    """Make newly landed files and partitions of a registered table visible."""
    _recover(spark, table)
    spark.catalog.refreshTable(table.replace("`", ""))


def refresh_partitions(spark: SparkSession, table: str, specs: list[dict[str, object]]) -> None:
    """Add exactly the named partitions (one statement), then refresh.

    Other days are not discovered: nothing but the listed specs is added.
    """
    if specs:
        parts = []
        for spec in specs:
            kv = ", ".join(
                f"`{k}` = {v!r}" if isinstance(v, str) else f"`{k}` = {int(v)}" for k, v in spec.items()
            )
            parts.append(f"PARTITION ({kv})")
        spark.sql(f"ALTER TABLE {quote(table)} ADD IF NOT EXISTS {' '.join(parts)}")
    spark.catalog.refreshTable(table.replace("`", ""))


def refresh_days(spark: SparkSession, table: str, days: list[int], key: str) -> None:
    """Make what has landed for ``days`` visible before a load reads ``table``.

    A table partitioned by ``key`` gets the partitions of those days whose
    folders exist, and no others; any other table has its files listed anew.
    """
    columns = partition_columns(spark, table)
    if not columns or columns[0] != key:
        spark.catalog.refreshTable(table.replace("`", ""))
        return
    facts = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").select("col_name", "data_type").collect()}
    found: list[dict[str, object]] = []
    for day in days:
        level = [({key: int(day)}, f"{facts['Location']}/{key}={int(day)}")]
        level = [x for x in level if path_exists(spark, x[1])]
        for column in columns[1:]:
            level = [
                (spec | {column: unquote(name.split("=", 1)[1])}, f"{path}/{name}")
                for spec, path in level for name in list_folders(spark, path) if name.startswith(f"{column}=")
            ]
        found += [spec for spec, _ in level]
    refresh_partitions(spark, table, found)


def view_name_for(path: str) -> str:
    """``vw_<last path part>``."""
    last = path.rstrip("/").split("/")[-1]
    return f"vw_{last}"


def onboard_folder(
    spark: SparkSession,
    path: str,
    table: str,
    database: str,
    fmt: str = "parquet",
    **csv_options,
) -> tuple[str, str]:
    """Register the folder as a table, or refresh it when already registered,
    then replace view ``vw_<last path part>`` with a select-all over it.

    A missing path fails before anything is published.  Returns
    ``(action, view)`` where action is ``registered`` or ``refreshed``.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    if table_exists(spark, table):
        refresh_table(spark, table)
        action = "refreshed"
    elif fmt.lower() in TEXT_FORMATS:
        register_csv_folder(spark, table, path, **csv_options)
        action = "registered"
    else:
        register_parquet_folder(spark, table, path, fmt)
        action = "registered"
    view = f"{database}.{view_name_for(path)}"
    publish_view(spark, view, f"SELECT * FROM {quote(table)}")
    return action, view
