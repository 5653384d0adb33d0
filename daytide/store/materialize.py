"""Materializations: stored copies of chosen columns with a physical layout.

Layout options map to Spark as follows:

* ``partition_by`` -> directory partitioning of the written table;
* ``local_sort``   -> rows sorted inside every file (after the partition
  columns, so the writer needs no extra sort of its own);
* ``distribute_by`` -> a ``REBALANCE`` on those columns: rows with equal
  keys are co-located, but adaptive execution splits a partition that one hot
  key makes too large, so a key holding a third of the rows still spreads
  over many tasks and files;
* ``lookup_by``    -> ranges of rows in the order of those columns, one a file, and a
  Bloom filter on the first.  A frequent value is spread by the columns after it.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from daytide.spec import Layout
from daytide.store.daystore import MATERIALIZED, DayStore

#: Bytes of a row group in copies read by key: small ones are skipped more precisely.
LOOKUP_GROUP = 16 << 20


def apply_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Distribute and sort ``df`` as the layout asks, ready to be written."""
    out = df
    if layout.distribute_by:
        out = out.hint("rebalance", *layout.distribute_by)
    if layout.lookup_by:
        out = out.repartitionByRange(*layout.lookup_by)
    sort_cols = [*layout.partition_by, *layout.lookup_by, *layout.local_sort]
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    return out


def materialize(
    store: DayStore,
    name: str,
    df: DataFrame,
    layout: Layout = Layout(),
    dataset: str | None = None,
    period_key: int | None = None,
    replace: bool = True,
    columns: list[str] | None = None,
) -> int:
    """Store ``df`` as table ``name`` with ``layout``; returns the rows written.

    The count is observed while writing.  The materialization is recorded in
    the store's run log.  With ``replace=False`` an existing copy is kept and
    ``-1`` is returned.  With ``columns`` only those (and the partition columns)
    are kept; the layout may name others of ``df``.
    """
    if not replace and store.exists(name):
        return -1
    obs = Observation(f"mat_{uuid.uuid4().hex[:8]}")
    out = apply_layout(df.observe(obs, F.count(F.lit(1)).alias("n")), layout)
    if columns is not None:
        out = out.select(*columns, *[c for c in layout.partition_by if c not in columns])
    writer = out.write.format("parquet").mode("overwrite")
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    if layout.lookup_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{layout.lookup_by[0]}", "true").option("parquet.block.size", LOOKUP_GROUP)
    writer.saveAsTable(store.name(name))
    n = int(obs.get.get("n") or 0)
    store.log(
        [
            {
                "dataset": dataset or name,
                "tier": MATERIALIZED,
                "tbl_dt": period_key,
                "action": "materialize",
                "n_rows": n,
                "detail": name,
            }
        ]
    )
    return n


def read_accelerated(
    store: DayStore,
    materialization: str,
    status: str,
    source: DataFrame,
    columns: list[str],
    day: int,
) -> tuple[DataFrame, str]:
    """Read a day's columns from its materialization when it is ready and
    holds the needed columns, otherwise from the source.

    Returns ``(rows, served_from)``.  A copy that is not ready only warns.
    """
    key = store.key
    if status == "ready" and store.exists(materialization):
        mat = store.spark.table(store.name(materialization))
        if set(columns) <= set(mat.columns):
            return mat.where(F.col(key) == F.lit(int(day))).select(*columns), "materialization"
        warnings.warn(f"{materialization} lacks columns; reading the source", stacklevel=2)
    elif status != "ready":
        warnings.warn(f"{materialization} is {status}; reading the source", stacklevel=2)
    return source.where(F.col(key) == F.lit(int(day))).select(*columns), "source"
