"""Streams that keep each record once."""

from daytide.session import new_database, new_run_dir
from daytide.sources.files import list_times
from daytide.streaming.ingest import csv_header_schema, ingest_csv, ingest_dedup, read_ingested


def test_a_batch_adds_one_file_to_each_day(spark):
    db, _ = new_database(spark, "stream")
    landing, run = new_run_dir(spark, "landing"), new_run_dir(spark, "stream")
    rows = spark.range(400).selectExpr("concat('f', id % 7) AS file_name", "id AS file_offset", "CAST(20251201 + id % 2 AS int) AS tbl_dt")
    for _ in range(2):
        # The second delivery repeats the first and brings new records.
        rows.repartition(6).write.mode("append").parquet(landing)
        ingest_dedup(spark, landing, rows.schema, f"{db}.records", f"{run}/checkpoint", ["file_name", "file_offset"])
        rows = rows.unionByName(rows.selectExpr("file_name", "file_offset + 400 AS file_offset", "tbl_dt"))
    stored = spark.table(f"{db}.records")
    assert sorted(r.file_offset for r in stored.collect()) == list(range(800))
    place = spark.catalog.getDatabase(db).locationUri
    for day in (20251201, 20251202):
        assert len([f for f in list_times(spark, f"{place}/records/tbl_dt={day}") if f.endswith(".parquet")]) == 2


def test_text_files_add_one_file_to_each_day(spark):
    landing, run = new_run_dir(spark, "landing"), new_run_dir(spark, "stream")
    rows = spark.range(400).selectExpr("id AS event", "20251201 + id % 5 AS tbl_dt")
    rows.repartition(40).write.option("sep", ";").option("header", True).csv(landing)
    # Many landed files are read by several tasks, and each holds rows of most days.
    schema = csv_header_schema(spark, landing, ";")
    with_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "64m")
    try:
        ingest_csv(spark, landing, schema, f"{run}/store", f"{run}/checkpoint")
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", with_open_cost)
    assert sorted(int(r.event) for r in read_ingested(spark, f"{run}/store").collect()) == list(range(400))
    for day in range(20251201, 20251206):
        assert len([f for f in list_times(spark, f"{run}/store/tbl_dt={day}") if f.endswith(".parquet")]) == 1
