"""Order-free fingerprints of a day's rows, to find days whose values changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NESTED = (T.ArrayType, T.MapType, T.StructType)


def _column_hash(field: T.StructField) -> Column:
    """Name and value of a column as one number; 0 for null."""
    column = F.col(f"`{field.name}`")
    value = F.to_json(F.struct(column), {"ignoreNullFields": "false"}) if isinstance(field.dataType, _NESTED) else column
    return F.when(column.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(field.name.lower()), value))


def day_fingerprints(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys, n_rows, fingerprint`` for each day (or other group) of ``rows``.

    Two days have the same fingerprint when they hold the same rows equally often, in
    any order, with columns in any order; a column that is null throughout counts
    as absent.  Rows are hashed to 64 bits and the hashes summed up before the
    shuffle, so a day of any size sends one row a task.
    """
    columns = [_column_hash(field) for field in rows.schema.fields if field.name not in keys]
    row = F.xxhash64(reduce(Column.bitwiseXOR, columns, F.lit(0).cast("long")))
    total = F.sum(row.cast("decimal(38,0)")).cast("string")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), total.alias("fingerprint"))
