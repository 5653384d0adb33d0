"""Estimates stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from daytide.jobs import lifecycle, reports
from tests.oracle import duckdb_over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_subscriber_estimate_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    est = {r.tbl_dt: r.est_subscribers for r in reports.charging_subscribers_estimate(spark, folder).collect()}
    src = spark.read.parquet(f"{folder}/charging_cdr.parquet")
    exact = {
        r.tbl_dt: r.n
        for r in src.groupBy("tbl_dt").agg(F.count_distinct("msisdn_key").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, (day, est[day], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r.servicetypeenrich: r for r in reports.charging_duration_quantiles(spark, folder).collect()}
    src = spark.read.parquet(f"{folder}/charging_cdr.parquet").where("serviceduration IS NOT NULL")
    values = {}
    for r in src.select("servicetypeenrich", "serviceduration").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for service, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[service]
        assert row.n_values == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            # ranks the reported value occupies among the sorted values
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (service, q, v, lo, hi, target)


REACH_SQL = """
WITH c AS (SELECT *, strptime(CAST(tbl_dt AS VARCHAR), '%Y%m%d') AS d FROM charging_cdr),
p AS (SELECT 'week' AS period_type, CAST(strftime(date_trunc('week', d), '%Y%m%d') AS INTEGER) AS period_start, * FROM c
      UNION ALL SELECT 'month', CAST(strftime(date_trunc('month', d), '%Y%m%d') AS INTEGER), * FROM c
      UNION ALL SELECT 'all', (SELECT MIN(tbl_dt) FROM c), * FROM c)
SELECT period_type, period_start, servicetypeenrich, COUNT(DISTINCT msisdn_key) FROM p
GROUP BY GROUPING SETS ((period_type, period_start, servicetypeenrich), (period_type, period_start))
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_of_every_period_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    found = {tuple(r)[:3]: r.est_subscribers for r in lifecycle.subscriber_reach(spark, folder).collect()}
    exact = {row[:3]: row[3] for row in duckdb_over(folder).sql(REACH_SQL).fetchall()}
    assert set(found) == set(exact)
    for period, n in exact.items():
        assert abs(found[period] - n) <= max(1, 0.05 * n), (period, found[period], n)
