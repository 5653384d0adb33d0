"""Projections, day filters, windows and caps over day-keyed tables.

Every filter here compares the raw stored column with a literal of the
column's own type, so Catalyst can prune day partitions (``PartitionFilters``)
and push the predicate into the Parquet scan (``PushedFilters``).  Nothing is
wrapped around the stored column before comparing it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytide.functions.dates import day_key, midnight, parse_day
from daytide.spec import DEFAULT_DAY_KEY


def project(df: DataFrame, columns: list[str] | None, all_columns: bool = False) -> DataFrame:
    """Keep the listed columns in order, or every column when ``all_columns``."""
    if all_columns or columns is None:
        return df
    if not columns:
        raise ValueError("empty column selection")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def _key_literal(df: DataFrame, key: str, day: str | int | dt.date) -> Column:
    """A literal for ``day`` typed like the stored key column."""
    field = df.schema[key].dataType
    d = parse_day(day)
    if isinstance(field, T.DateType):
        return F.lit(d)
    if isinstance(field, T.StringType):
        return F.lit(str(day_key(d)))
    return F.lit(day_key(d)).cast(field)


def slice_day(df: DataFrame, day: str | int | dt.date, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """Rows of one day; the day may be written compact or dashed.

    A day that is not on the calendar is rejected before anything is read.
    """
    return df.where(F.col(key) == _key_literal(df, key, day))


def slice_day_range(
    df: DataFrame,
    start: str | int | dt.date,
    end: str | int | dt.date | None,
    key: str = DEFAULT_DAY_KEY,
) -> DataFrame:
    """Rows of an inclusive day range; no end selects the start day only."""
    if start in (None, ""):
        raise ValueError("a day range needs a start")
    if end in (None, ""):
        return slice_day(df, start, key)
    lo, hi = _key_literal(df, key, start), _key_literal(df, key, end)
    return df.where((F.col(key) >= lo) & (F.col(key) <= hi))


def slice_days(df: DataFrame, days: list[int], key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """Rows of a set of day keys, as one pruned scan."""
    if not days:
        return df.limit(0)
    lits = [_key_literal(df, key, d) for d in sorted(set(days))]
    return df.where(F.col(key).isin(*lits))


def slice_time_window(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= ts < end``; null timestamps never match."""
    typ = df.schema[ts].dataType
    cast = "timestamp_ntz" if isinstance(typ, T.TimestampNTZType) else "timestamp"
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(cast)
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(cast)
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def with_day_bucket(df: DataFrame, ts: str, name: str = "pickup_day") -> DataFrame:
    """Prepend ``name``: the timestamp truncated to midnight, same type."""
    return df.select(midnight(F.col(ts)).alias(name), "*")


# Input tasks are folded into this many groups per day before the final
# per-day cut, so no task ever ranks more than about this many times the cap.
CAP_FAN_IN = 256
_GROUP_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def limit_per_day(df: DataFrame, limit: int, key: str = DEFAULT_DAY_KEY) -> DataFrame:
    """Cap each day's rows at ``limit``; 0 means no cap.

    Every day is capped separately, so a multi-day slice keeps up to
    ``limit`` rows of each day; which rows are kept is not fixed.  The cut
    is a tree: each input task keeps at most ``limit`` rows per day (a
    partial group limit, before any shuffle), the tasks' survivors are cut
    again in ``CAP_FAN_IN`` groups per day, and only those groups' survivors
    meet in one task per day.  A day that fills many input splits therefore
    never sends one task more than about ``CAP_FAN_IN * limit`` rows.
    """
    if limit < 0:
        raise ValueError("limit must be >= 0")
    if limit == 0:
        return df
    # Spark cuts before the shuffle only up to this limit.
    conf = df.sparkSession.conf
    if int(conf.get(_GROUP_LIMIT, "1000")) < limit:
        conf.set(_GROUP_LIMIT, str(limit))
    tagged = df.withColumn("_ord", F.monotonically_increasing_id()).withColumn(
        "_grp", F.pmod(F.spark_partition_id(), F.lit(CAP_FAN_IN))
    )
    by_group = Window.partitionBy(key, "_grp").orderBy("_ord")
    first = tagged.withColumn("_rn", F.row_number().over(by_group)).where(F.col("_rn") <= limit)
    by_day = Window.partitionBy(key).orderBy("_ord")
    kept = first.withColumn("_rn", F.row_number().over(by_day)).where(F.col("_rn") <= limit)
    return kept.drop("_rn", "_ord", "_grp")


def page(df: DataFrame, order_by: list[Column], offset: int, limit: int) -> DataFrame:
    """One page of rows in a repeatable order, numbered from 1.

    ``order_by`` must make the order total (end it with a unique column) so
    a page repeats between calls.  Spark plans ``offset + limit`` as a top-k,
    so only that many rows per task reach the final sort.
    """
    top = df.orderBy(*order_by).limit(offset + limit)
    w = Window.orderBy(*order_by)
    numbered = top.withColumn("_pos", F.row_number().over(w))
    return numbered.where(F.col("_pos") > offset).withColumn(
        "row_no", (F.col("_pos") - F.lit(offset)).cast("int")
    ).drop("_pos")


def slice_date_typed(
    df: DataFrame, column: str, start: str | int | dt.date | None, end: str | int | dt.date | None = None
) -> DataFrame:
    """One day or an inclusive day range on a DATE (or timestamp) column.

    A start is required; no end selects the start day only.  Literals are
    typed like the column, so the comparison is pushed into the scan; null
    dates never match.
    """
    if start in (None, ""):
        raise ValueError("a date slice needs a start")
    lo = parse_day(start)
    hi = parse_day(end) if end not in (None, "") else lo
    typ = df.schema[column].dataType
    c = F.col(column)
    if isinstance(typ, T.DateType):
        return df.where((c >= F.lit(lo)) & (c <= F.lit(hi)))
    cast = "timestamp_ntz" if isinstance(typ, T.TimestampNTZType) else "timestamp"
    upper = hi + dt.timedelta(days=1)
    return df.where((c >= F.lit(lo.isoformat()).cast(cast)) & (c < F.lit(upper.isoformat()).cast(cast)))
