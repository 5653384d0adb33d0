"""File-system queries through Hadoop's ``FileSystem`` (any URI scheme the
cluster supports), so paths may be local, HDFS or object stores alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, str, int]]:
    """``(name, full_path, size_bytes)`` of the plain files directly in ``path``."""
    fs, p = _fs(spark, path)
    out = []
    for st in fs.listStatus(p):
        if st.isFile():
            out.append((st.getPath().getName(), st.getPath().toString(), int(st.getLen())))
    return out


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file that appears whole: written under a hidden name, then renamed."""
    folder, name = path.rsplit("/", 1)
    fs, hidden = _fs(spark, f"{folder}/_{name}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(hidden, _fs(spark, path)[1]):
        raise FileExistsError(path)


def list_times(spark: SparkSession, path: str) -> dict[str, int]:
    """Names of the files directly in ``path`` with the milliseconds of their last change."""
    fs, p = _fs(spark, path)
    return {st.getPath().getName(): int(st.getModificationTime()) for st in fs.listStatus(p) if st.isFile()}


def remove_file(spark: SparkSession, path: str) -> None:
    """Remove one file that the caller has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, False)


def file_inventory(spark: SparkSession, path: str, suffix: str = ".parquet") -> DataFrame:
    """Parquet files directly in ``path`` whose names end in ``suffix``
    (case-sensitive), with row counts and sizes.

    The listing is one metadata call; row counts come from one distributed
    scan that reads no column data (only the files' own metadata), grouped by
    file.  Files with no rows are listed with 0.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    files = [(n, full, size) for n, full, size in list_files(spark, path) if n.endswith(suffix)]
    listing = spark.createDataFrame(files, "file_name string, file_path string, size_bytes bigint")
    if not files:
        return listing.select("file_name", F.lit(0).cast("bigint").alias("n_rows"), "size_bytes")
    counts = (
        spark.read.parquet(*[full for _, full, _ in files])
        .select(F.col("_metadata.file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return listing.join(counts, "file_name", "left").select(
        "file_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "size_bytes"
    )
