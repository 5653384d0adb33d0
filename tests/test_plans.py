"""Filters reach the scan, projections stay narrow, layouts reach the files."""

import glob
import os

import pyarrow.parquet as pq

from daytide.jobs import lifecycle, reports
from daytide.operators.slicing import slice_day, slice_day_range
from daytide.plans.lifecycle import Dataset, load_days
from daytide.spec import DatasetSpec
from daytide.store.daystore import DayStore


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_day_filter_pushed_into_file_scan(spark, sf):
    df = slice_day_range(spark.read.parquet(f"{sf}/switch_cdr.parquet"), "20251101", "20251107")
    p = plan(df)
    assert "GreaterThanOrEqual(tbl_dt,20251101)" in p and "LessThanOrEqual(tbl_dt,20251107)" in p


def test_day_filter_prunes_stored_partitions(spark, sf):
    store = DayStore.create(spark, "plan")
    src = store.register_source("switch_cdr", f"{sf}/switch_cdr.parquet")
    load_days(store, Dataset(DatasetSpec("switch_cdr"), src, None), [20251210, 20251211, 20251212])
    p = plan(slice_day(store.read("switch_cdr"), 20251212).select("record_id"))
    assert "PartitionFilters: [isnotnull(tbl_dt" in p and "(tbl_dt" in p and "= 20251212)" in p
    assert "ReadSchema: struct<record_id:string>" in p


def test_presentation_day_read_touches_one_partition(spark, sf):
    p = plan(lifecycle.switch_presentation_day(spark, sf))
    assert "PartitionFilters: [isnotnull(tbl_dt" in p and "= 20251212)" in p


def test_projection_reads_only_manifest_columns(spark, sf):
    p = plan(reports.provisioning_month(spark, sf))
    assert "ReadSchema: struct<msisdn:string,beneficiary_msisdn:string,consumer_msisdn:string,transaction_date_time:string,tbl_dt:int>" in p


def test_top_k_limited_per_task_before_shuffle(spark, sf):
    p = plan(reports.charging_top_subscribers(spark, sf))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_materialized_files_sorted_by_local_sort(spark, sf):
    df = lifecycle.charging_materialized_with_layout(spark, sf)
    files = df.inputFiles()
    assert files and all("/tbl_dt=" in f for f in files)
    checked = 0
    for f in files:
        keys = pq.read_table(f.replace("file://", ""), columns=["msisdn_key"]).column(0).to_pylist()
        non_null = [k for k in keys if k is not None]
        assert non_null == sorted(non_null)
        checked += 1
    assert checked > 0


def test_export_writes_one_output_per_day_with_bucket_first(spark, sf):
    summary = lifecycle.trips_daily_export(spark, sf).collect()
    assert len(summary) == 31
    # the run folder is the newest export under the work root
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root.replace("file:", "")
    exports = sorted(glob.glob(os.path.join(root, "daytide", "trips_export_*")), key=os.path.getmtime)
    out = exports[-1]
    days = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "export_day=*")))
    nonzero = [r for r in summary if r.n_rows > 0]
    assert len(days) == len(nonzero)
    one = glob.glob(os.path.join(out, days[0], "*.parquet"))[0]
    assert pq.read_schema(one).names[0] == "pickup_day"
    assert spark.read.parquet(out).count() == sum(r.n_rows for r in summary)


def test_day_profiles_combine_before_the_shuffle_and_read_two_columns(spark, sf):
    p = plan(reports.charging_party_number_formats(spark, sf))
    assert "ReadSchema: struct<otherpartymsisdn:string,tbl_dt:int>" in p
    assert "partial_count" in p and "Exchange hashpartitioning(tbl_dt" in p
