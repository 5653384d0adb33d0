"""Edge cases of the day functions, flags, slices and retention rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daytide.functions.dates import (
    business_day,
    business_day_column,
    date_to_key,
    day_key,
    day_range,
    last_days,
    midnight,
    parse_day,
    parse_day_column,
)
from daytide.functions.flags import display_flag, display_flag_value
from daytide.operators.slicing import (
    limit_per_day,
    page,
    slice_date_typed,
    slice_day,
    slice_day_range,
    slice_time_window,
    with_day_bucket,
)
from daytide.plans.lifecycle import expired, retention_ages
from daytide.spec import columns_from_json
from daytide.store.views import union_all


def test_business_day_cutoff():
    assert business_day(dt.datetime(2024, 3, 1, 7, 59, 59)) == dt.date(2024, 2, 28)
    assert business_day(dt.datetime(2024, 3, 1, 8, 0, 0)) == dt.date(2024, 2, 29)


def test_business_day_column_matches_python(spark):
    times = [dt.datetime(2024, 3, 1, 7, 59, 59), dt.datetime(2024, 3, 1, 8, 0), dt.datetime(2025, 1, 1, 0, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r[0] for r in df.select(business_day_column(F.col("ts"))).collect()]
    assert got == [business_day(t) for t in times]


def test_look_back_crosses_month():
    assert last_days("20251201", 3) == [20251201, 20251130, 20251129]


def test_parse_day_forms():
    assert parse_day("20251101") == parse_day("2025-11-01") == dt.date(2025, 11, 1)
    for bad in ("20250230", "2025111", "01/11/2025", "", "2025-1-01"):
        with pytest.raises(ValueError):
            parse_day(bad)
    assert day_range("20251130", "2025-12-02") == [20251130, 20251201, 20251202]
    assert day_range("20251130", None) == [20251130]


def test_parse_day_column(spark):
    vals = ["20251101", " 2025-11-01 ", "20250230", "01/11/2025", "", None, "2025111", "00000000"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(date_to_key(parse_day_column(F.col("s")))).collect()]
    assert got == [20251101, 20251101, None, None, None, None, None, None]


def test_display_flags(spark):
    vals = ["true", " Yes ", "1", "1.0", "no", None, "Y", "TRUE"]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = [r[0] for r in df.select(display_flag(F.col("d"))).collect()]
    assert got == [True, True, True, False, False, False, True, True]
    assert display_flag_value(True) and not display_flag_value(1) and not display_flag_value(None)


def test_manifest_json_shapes():
    cols = [{"name": "a", "display": True}, {"name": "b", "display": " Yes "}, {"name": "c", "display": 1}, {"name": "d"}]
    assert columns_from_json({"t": {"columns": cols}}, "t") == ["a", "b"]
    assert columns_from_json({"columns": cols}) == ["a", "b"]
    assert columns_from_json(cols) == ["a", "b"]
    assert columns_from_json(["x", "y"]) == ["x", "y"]
    with pytest.raises(ValueError):
        columns_from_json([{"name": "a", "display": "no"}])


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "id int, tbl_dt int")


def test_day_and_range_slices(spark):
    df = _keyed(spark, [(1, 20251101), (2, 20251107), (3, 20251108), (4, 20251031)])
    assert {r.id for r in slice_day(df, "2025-11-01").collect()} == {1}
    assert {r.id for r in slice_day(df, "20251101").collect()} == {1}
    assert {r.id for r in slice_day_range(df, "20251101", "2025-11-07").collect()} == {1, 2}
    with pytest.raises(ValueError):
        slice_day(df, "20250230")


def test_date_typed_slice(spark):
    df = spark.createDataFrame(
        [(1, dt.date(1996, 3, 1)), (2, dt.date(1996, 3, 31)), (3, dt.date(1996, 4, 1)), (4, None)], "id int, d date"
    )
    assert {r.id for r in slice_date_typed(df, "d", "1996-03-01", "19960331").collect()} == {1, 2}
    assert {r.id for r in slice_date_typed(df, "d", "19960331").collect()} == {2}
    with pytest.raises(ValueError):
        slice_date_typed(df, "d", None, "19960331")


def test_time_window_half_open(spark):
    rows = [(1, dt.datetime(2026, 1, 10)), (2, dt.datetime(2026, 1, 10, 23, 59, 59, 999999)), (3, dt.datetime(2026, 1, 11)), (4, None)]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    got = {r.id for r in slice_time_window(df, "ts", dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 11)).collect()}
    assert got == {1, 2}


def test_day_bucket_first_and_same_type(spark):
    rows = [(dt.datetime(2026, 1, 10, 13, 5),), (dt.datetime(2026, 1, 11),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    out = with_day_bucket(df, "ts")
    assert out.columns == ["pickup_day", "ts"]
    assert out.schema["pickup_day"].dataType.typeName() == "timestamp_ntz"
    assert [r[0] for r in out.collect()] == [dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 11), None]


def test_limit_per_day(spark):
    rows = [(i, 20251201 + (i % 3)) for i in range(30)]
    df = _keyed(spark, rows)
    counts = {r[0]: r[1] for r in limit_per_day(df, 4).groupBy("tbl_dt").count().collect()}
    assert counts == {20251201: 4, 20251202: 4, 20251203: 4}
    assert limit_per_day(df, 0).count() == 30


def test_page_is_repeatable(spark):
    df = spark.createDataFrame([(i, i // 3) for i in range(20)], "id int, g int")
    p = page(df, [F.col("g").desc(), F.col("id").asc()], 5, 5).collect()
    assert [r.row_no for r in p] == [1, 2, 3, 4, 5]
    assert [r.id for r in p] == [12, 13, 14, 9, 10]


@pytest.mark.parametrize(
    "keep_view,keep_snap,lookback,views,snaps",
    [
        (2, 10, 17, set(range(2, 17)), set(range(10, 17))),
        (2, 15, 10, set(range(2, 10)), set()),
    ],
)
def test_retention_ages(keep_view, keep_snap, lookback, views, snaps):
    anchor = 20251220
    days = [day_key(dt.date(2025, 12, 20) - dt.timedelta(days=a)) for a in range(20)]
    ages = retention_ages(anchor, days)
    assert {ages[d] for d in expired(keep_view, lookback, ages)} == views
    assert {ages[d] for d in expired(keep_snap, lookback, ages)} == snaps


def test_union_keeps_duplicates_and_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, id int")
    out = union_all([a, b])
    assert out.columns == ["id", "v"] and out.count() == 2
    with pytest.raises(ValueError):
        union_all([])


def test_midnight_never_shifts(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 1, 10, 0, 30),)], "ts timestamp_ntz")
        assert df.select(midnight(F.col("ts"))).first()[0] == dt.datetime(2026, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_party_number_classes(spark):
    from daytide.operators.quality import party_number_formats

    # Made-up counterpart numbers, one or more of each layout.
    rows = [
        (1, "990000000123"),
        (1, "+990000000123"),
        (1, "  990000000123 "),
        (1, " +990000000123"),
        (1, "123"),
        (1, "123456"),
        (1, "1234567"),
        (1, None),
        (1, ""),
        (1, "abc"),
        (1, "+"),
        (1, " 12 34 "),
        (2, "\t990000000123"),
    ]
    df = spark.createDataFrame(rows, "tbl_dt int, n string")
    got = {r["tbl_dt"]: r.asDict() for r in party_number_formats(df, "n").collect()}
    assert got[1] == dict(
        tbl_dt=1, n_rows=12, n_plain=2, n_plus=1, n_short_code=2, n_padded=2, n_null=1, n_other=4
    )
    # A tab is not a blank that trimming removes.
    assert got[2]["n_other"] == 1 and got[2]["n_rows"] == 1


def test_limit_per_day_over_many_input_tasks(spark):
    # one hot day spread over many input partitions, a small day, a null day
    rows = [(i, 20251201) for i in range(3000)] + [(10_000 + i, 20251202) for i in range(7)]
    rows += [(20_000, None), (20_001, None)]
    df = spark.createDataFrame(rows, "id bigint, tbl_dt int").repartition(300)
    capped = limit_per_day(df, 40)
    got = capped.collect()
    counts = {}
    for r in got:
        counts[r.tbl_dt] = counts.get(r.tbl_dt, 0) + 1
    assert counts == {20251201: 40, 20251202: 7, None: 2}
    assert len({r.id for r in got}) == len(got)
    assert {r.id for r in got} <= {r[0] for r in rows}
    plan = capped._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Partial") >= 2
