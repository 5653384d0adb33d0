"""Exports about people hold every record of theirs, and a lookup skips the other files."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from daytide.jobs import lifecycle
from daytide.plans.scripts import run_load_script
from daytide.spec import Layout
from daytide.store.daystore import DayStore
from daytide.store.materialize import materialize
from tests.oracle import assert_matches_sql


def test_export_equals_sql(spark, tiny):
    export = lifecycle.subject_access_export(spark, tiny)
    assert_matches_sql(export.drop("record"), tiny, lifecycle.SUBJECT_ACCESS_SQL)
    row = export.where("dataset = 'account_adjustments'").first()
    assert json.loads(row.record)["cdrid"] == row.record_ref


def test_a_lookup_reads_few_files(spark):
    store = DayStore.create(spark, "lookup")
    rows = spark.range(40_000).select((F.col("id") * 7919 % 20_000).cast("string").alias("number"), F.xxhash64("id").alias("value"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        materialize(store, "copy", rows, Layout(lookup_by=("number", "value")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    copy = spark.table(store.name("copy"))
    ends = copy.groupBy(F.col("_metadata.file_path")).agg(F.min("number").alias("low"), F.max("number").alias("high")).collect()
    assert len(ends) >= 6
    assert sum(r.low <= "777" <= r.high for r in ends) == 1
    assert copy.where("number = '777'").count() == 2


def test_a_script_creates_only_a_missing_target(spark):
    store = DayStore.create(spark, "script")
    source = store.register_frame("calls", spark.createDataFrame([(1, 20251201), (2, 20251202)], "line int, tbl_dt int"))
    target = store.name("calls_target")
    assert tuple(run_load_script(spark, source, target, 20251201)) == (20251201, True, 1, 1)
    assert tuple(run_load_script(spark, source, target, 20251201)) == (20251202, False, 0, 1)
    with pytest.raises(AnalysisException):
        run_load_script(spark, store.name("nowhere"), target, 20251201)
    with pytest.raises(AnalysisException):
        run_load_script(spark, store.name("nowhere"), store.name("other_target"), 20251201)
    assert not store.exists("other_target")
