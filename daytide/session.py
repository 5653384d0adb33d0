"""Session helpers: where jobs keep their tables, and scoped session settings.

Every table a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder is visible to all executors, so written
tables and checkpoints survive the loss of any one executor.  A fresh run
folder is taken for each job so that reruns never collide.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; a session without it cannot run jobs
    that write, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; name a shared folder for written tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the work root that no other run uses."""
    return f"{work_root(spark)}/daytide/{safe_name(label)}_{uuid.uuid4().hex[:12]}"


def safe_name(name: str) -> str:
    """Map any dataset or path name to a catalog-safe identifier."""
    return re.sub(r"[^A-Za-z0-9_]", "_", name).lower()


def new_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a database whose managed tables live in a fresh run folder.

    Returns ``(database, location)``.  Tables created without a path inside it
    are managed, so dropping a partition or table also removes its files.
    """
    location = new_run_dir(spark, label)
    database = f"{safe_name(label)}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database, location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint into the shared folder so a lost executor cannot force a
    recompute of the whole lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    return df.checkpoint(eager=True)
