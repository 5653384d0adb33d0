"""Source tables addressed by qualified names.

Upstream names have three parts (``source.schema.table``).  Spark's session
catalog has two levels, so the first two parts become one database name
(``source_schema``) made of catalog-safe characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytide.session import safe_name


def catalog_name(qualified: str) -> str:
    """Catalog name of a qualified source name: ``a.b.t`` -> ``a_b.t``."""
    parts = [p.strip("`\"") for p in qualified.split(".")]
    if len(parts) == 1:
        return f"`{safe_name(parts[0])}`"
    db = safe_name("_".join(parts[:-1]))
    return f"`{db}`.`{safe_name(parts[-1])}`"


def database_of(qualified: str) -> str:
    return catalog_name(qualified).split(".")[0].strip("`")


def scan_table(spark: SparkSession, qualified: str) -> DataFrame:
    """Read a (partitioned) source table by its qualified name; filters on
    its partition columns prune directories."""
    return spark.table(catalog_name(qualified))
