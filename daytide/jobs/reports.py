"""Read-only reports over the landed tables of one folder.

Each job takes ``(spark, folder)``: the folder holds one Parquet file per
table (``<folder>/<table>.parquet``).  Parameters that pick days or limits
are keyword arguments with the values the reports are normally run with.

Beside most jobs is a SQL constant that states the same result over the same
tables (registered as views under their names), used by the tests to check
the Spark plan against an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.functions.dates import business_day_column, date_to_key, date_to_month_key, day_range, parse_day_column
from daytide.operators import attribution, inventory, quality, runs, usage
from daytide.plans.access import written_time
from daytide.plans.lifecycle import retention_plan
from daytide.operators.slicing import (
    limit_per_day,
    page,
    project,
    slice_date_typed,
    slice_day,
    slice_day_range,
    slice_time_window,
    with_day_bucket,
)
from daytide.session import read_table
from daytide.spec import (
    active_specs,
    display_columns,
    manifest_flags,
    spec_check,
)
from daytide.store.export import export_leftovers

CDR_TABLES = ("charging_cdr", "switch_cdr", "provisioning_cdr", "account_adjustments")
CHARGING_RECORD_KEY = ["file_name", "file_offset"]


def _tables(spark: SparkSession, folder: str, names=CDR_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


# ------------------------------------------------------------ dates


def trips_with_day_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with its pickup day (midnight, same type) as first column."""
    return with_day_bucket(read_table(spark, folder, "taxi_trips"), "tpep_pickup_datetime", "pickup_day")


TRIPS_WITH_DAY_BUCKET_SQL = """
SELECT CAST(date_trunc('day', tpep_pickup_datetime) AS TIMESTAMP) AS pickup_day, *
FROM taxi_trips
"""


def day_key_normalization(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse each distinct provisioning ``dt`` into date, day key, month key.

    ``strict=True`` fails on the first invalid value instead of flagging it.
    """
    vals = read_table(spark, folder, "provisioning_cdr").select("dt").where(F.col("dt").isNotNull()).distinct()
    d = parse_day_column(F.col("dt"))
    out = vals.select(
        "dt",
        d.isNotNull().alias("valid"),
        d.alias("day"),
        date_to_key(d).alias("day_key"),
        date_to_month_key(d).alias("month_key"),
    )
    if strict:
        out = out.where(F.assert_true(F.col("valid"), F.concat(F.lit("invalid day: "), F.col("dt"))).isNull())
    return out


DAY_KEY_NORMALIZATION_SQL = """
WITH v AS (SELECT DISTINCT dt FROM provisioning_cdr WHERE dt IS NOT NULL),
p AS (
  SELECT dt,
         CASE WHEN regexp_full_match(trim(dt), '[0-9]{8}') THEN try_strptime(trim(dt), '%Y%m%d')
              WHEN regexp_full_match(trim(dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(dt), '%Y-%m-%d')
         END AS ts
  FROM v)
SELECT dt, ts IS NOT NULL AS valid, CAST(ts AS DATE) AS day,
       CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS day_key,
       CAST(strftime(ts, '%Y%m') AS INTEGER) AS month_key
FROM p
"""


def job_business_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Business date of every job's submit time."""
    return runs.business_dates(read_table(spark, folder, "job_history"), "submitted_ts", "job_id")


JOB_BUSINESS_DATES_SQL = """
WITH b AS (
  SELECT job_id, CAST(submitted_ts AS DATE) - (CASE WHEN hour(submitted_ts) < 8 THEN 2 ELSE 1 END) AS business_day
  FROM job_history)
SELECT job_id, business_day, CAST(strftime(business_day, '%Y%m%d') AS INTEGER) AS business_key FROM b
"""


def business_date_load_days(spark: SparkSession, folder: str, n_days: int = 3) -> DataFrame:
    """The days that a load covers for each business date of the job log."""
    base = read_table(spark, folder, "job_history").select(business_day_column(F.col("submitted_ts")).alias("base"))
    days = inventory.expand_days(base.where("base IS NOT NULL").distinct(), "base", n_days)
    return days.select(date_to_key(F.col("base")).alias("base_key"), "age", "day_key")


BUSINESS_DATE_LOAD_DAYS_SQL = """
WITH b AS (SELECT DISTINCT CAST(submitted_ts AS DATE) - (CASE WHEN hour(submitted_ts) < 8 THEN 2 ELSE 1 END) AS d
           FROM job_history WHERE submitted_ts IS NOT NULL)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS base_key, CAST(age AS INTEGER) AS age,
       CAST(strftime(d - CAST(age AS INTEGER), '%Y%m%d') AS INTEGER) AS day_key FROM b, range(3) r(age)
"""


# ------------------------------------------------------------ inventory


def charging_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Days held by the charging records, ascending, with row counts."""
    return inventory.partition_inventory(read_table(spark, folder, "charging_cdr"))


CHARGING_PARTITION_INVENTORY_SQL = """
SELECT tbl_dt, COUNT(*) AS n_rows FROM charging_cdr GROUP BY tbl_dt ORDER BY tbl_dt
"""


def cdr_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, first and last day, and number of days of each call-record table."""
    return inventory.coverage_summary(_tables(spark, folder))


CDR_COVERAGE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, COUNT(*) AS n_rows, MIN(tbl_dt) AS min_tbl_dt, MAX(tbl_dt) AS max_tbl_dt, "
    f"COUNT(DISTINCT tbl_dt) AS n_days FROM {t}"
    for t in CDR_TABLES
)


def cdr_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days without rows inside each call-record table's day range."""
    return inventory.missing_days(_tables(spark, folder))


CDR_MISSING_DAYS_SQL = (
    "WITH t AS ("
    + " UNION ALL ".join(f"SELECT '{t}' AS dataset, tbl_dt FROM {t}" for t in CDR_TABLES)
    + """),
b AS (SELECT dataset, strptime(CAST(MIN(tbl_dt) AS VARCHAR), '%Y%m%d') AS lo,
             strptime(CAST(MAX(tbl_dt) AS VARCHAR), '%Y%m%d') AS hi FROM t GROUP BY dataset),
c AS (SELECT dataset, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS x FROM b),
k AS (SELECT dataset, CAST(strftime(x, '%Y%m%d') AS INTEGER) AS day_key FROM c)
SELECT dataset, day_key FROM k
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.dataset = k.dataset AND t.tbl_dt = k.day_key)
"""
)


SNAPSHOT_SCHEMA = "snap.cdr.{dataset}_parts"
VIEW_SCHEMA = "refs.cdr"


def pending_snapshot_loads(
    spark: SparkSession, folder: str, first_day: str = "20251209", last_day: str = "20251215"
) -> DataFrame:
    """Requested (active dataset, day) pairs with no stored snapshot shard."""
    active = active_specs(read_table(spark, folder, "dataset_specs")).select("dataset")
    listing = read_table(spark, folder, "catalog_listing")
    stored = inventory.catalog_days(listing, active, SNAPSHOT_SCHEMA, "TABLE")
    requested = inventory.requested_pairs(active, day_range(first_day, last_day))
    return inventory.pending_loads(requested, stored)


PENDING_SNAPSHOT_LOADS_SQL = """
WITH a AS (SELECT DISTINCT lower(table_name) AS dataset FROM dataset_specs WHERE lower(trim(is_active)) = 'true'),
d AS (SELECT CAST(strftime(x, '%Y%m%d') AS INTEGER) AS tbl_dt
      FROM (SELECT unnest(generate_series(TIMESTAMP '2025-12-09', TIMESTAMP '2025-12-15', INTERVAL 1 DAY)) AS x)),
s AS (SELECT DISTINCT table_schema, lower(table_name) AS n FROM catalog_listing WHERE table_type = 'TABLE')
SELECT a.dataset, d.tbl_dt FROM a CROSS JOIN d
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.table_schema = 'snap.cdr.' || a.dataset || '_parts'
                  AND s.n = a.dataset || '_' || CAST(d.tbl_dt AS VARCHAR))
"""


def catalog_shard_names(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog names split into base name and day key."""
    return inventory.shard_names(read_table(spark, folder, "catalog_listing"))


CATALOG_SHARD_NAMES_SQL = """
SELECT DISTINCT table_schema, table_name, table_type,
  lower(CASE WHEN contains(table_name, '_') THEN regexp_extract(table_name, '^(.*)_[^_]*$', 1) ELSE table_name END) AS base_name,
  CAST(strftime(CASE WHEN regexp_matches(table_name, '_[0-9]{8}$')
                     THEN try_strptime(regexp_extract(table_name, '_([0-9]{8})$', 1), '%Y%m%d') END, '%Y%m%d') AS INTEGER) AS day_key
FROM catalog_listing
"""


def retention_decisions(spark: SparkSession, folder: str, anchor: int = 20251215) -> DataFrame:
    """Stored days of each active dataset that expire, per tier."""
    specs = active_specs(read_table(spark, folder, "dataset_specs"))
    listing = read_table(spark, folder, "catalog_listing")
    ds = specs.select("dataset")
    stored = inventory.catalog_days(listing, ds, SNAPSHOT_SCHEMA, "TABLE").withColumn("tier", F.lit("snapshot"))
    stored = stored.unionByName(
        inventory.catalog_days(listing, ds, VIEW_SCHEMA, "VIEW").withColumn("tier", F.lit("view"))
    )
    return retention_plan(stored, specs, anchor)


RETENTION_DECISIONS_SQL = """
WITH a AS (SELECT lower(table_name) AS dataset, ref_keep_days, s3_keep_days, days_back_lookup
           FROM dataset_specs WHERE lower(trim(is_active)) = 'true'),
n AS (SELECT DISTINCT table_schema, table_type,
             lower(regexp_extract(table_name, '^(.*)_[^_]*$', 1)) AS base,
             CAST(try_strptime(regexp_extract(table_name, '_([0-9]{8})$', 1), '%Y%m%d') AS DATE) AS d
      FROM catalog_listing WHERE regexp_matches(table_name, '_[0-9]{8}$')),
s AS (SELECT DISTINCT a.dataset, a.ref_keep_days, a.s3_keep_days, a.days_back_lookup,
             CASE WHEN n.table_type = 'VIEW' THEN 'view' ELSE 'snapshot' END AS tier, n.d,
             CAST(DATE '2025-12-15' - n.d AS INTEGER) AS age
      FROM a JOIN n ON n.base = a.dataset AND n.d IS NOT NULL
       AND ((n.table_type = 'TABLE' AND n.table_schema = 'snap.cdr.' || a.dataset || '_parts')
         OR (n.table_type = 'VIEW' AND n.table_schema = 'refs.cdr')))
SELECT dataset, tier, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS tbl_dt, age FROM s
WHERE age >= (CASE WHEN tier = 'view' THEN ref_keep_days ELSE s3_keep_days END)
  AND (days_back_lookup IS NULL OR age < days_back_lookup)
"""


# ------------------------------------------------------------ specs and manifests


def dataset_spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Activity, never-expiring retention and case clashes of every spec row."""
    return spec_check(read_table(spark, folder, "dataset_specs"))


DATASET_SPEC_VALIDATION_SQL = """
SELECT table_name,
       coalesce(lower(trim(is_active)) = 'true', false) AS active,
       (days_back_lookup IS NOT NULL AND coalesce(s3_keep_days >= days_back_lookup, false)) AS never_expires,
       COUNT(*) OVER (PARTITION BY lower(table_name)) > 1 AS name_clash
FROM dataset_specs
"""


def manifest_display_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest column row with its parsed display flag."""
    return manifest_flags(read_table(spark, folder, "manifest_columns"))


MANIFEST_DISPLAY_COLUMNS_SQL = """
SELECT table_name, ordinal, column_name,
       coalesce(lower(trim(display)) IN ('true', '1', 'yes', 'y'), false) AS display_flag
FROM manifest_columns WHERE section = 'columns'
"""


# ------------------------------------------------------------ slices


def provisioning_manifest_projection(spark: SparkSession, folder: str, all_columns: bool = False) -> DataFrame:
    """Every provisioning record in the manifest's display columns."""
    manifest = read_table(spark, folder, "manifest_columns")
    cols = None if all_columns else display_columns(manifest, "provisioning_cdr")
    return project(read_table(spark, folder, "provisioning_cdr"), cols, all_columns)


PROVISIONING_COLUMNS = "msisdn, beneficiary_msisdn, consumer_msisdn, transaction_date_time, tbl_dt"
PROVISIONING_MANIFEST_PROJECTION_SQL = f"SELECT {PROVISIONING_COLUMNS} FROM provisioning_cdr"


def provisioning_month(spark: SparkSession, folder: str, month_key: int = 202511) -> DataFrame:
    """One calendar month of provisioning records, in display columns."""
    first = dt.date(month_key // 100, month_key % 100, 1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    manifest = read_table(spark, folder, "manifest_columns")
    src = read_table(spark, folder, "provisioning_cdr")
    return project(slice_day_range(src, first, last), display_columns(manifest, "provisioning_cdr"))


PROVISIONING_MONTH_SQL = (
    f"SELECT {PROVISIONING_COLUMNS} FROM provisioning_cdr WHERE tbl_dt BETWEEN 20251101 AND 20251130"
)


def provisioning_day(spark: SparkSession, folder: str, day: str = "2025-11-13") -> DataFrame:
    """Every provisioning record of one day, all columns."""
    return slice_day(read_table(spark, folder, "provisioning_cdr"), day)


PROVISIONING_DAY_SQL = "SELECT * FROM provisioning_cdr WHERE tbl_dt = 20251113"


def switch_day_range(spark: SparkSession, folder: str, start: str = "20251101", end: str = "2025-11-07") -> DataFrame:
    """Switch records of an inclusive day range, all columns."""
    return slice_day_range(read_table(spark, folder, "switch_cdr"), start, end)


SWITCH_DAY_RANGE_SQL = "SELECT * FROM switch_cdr WHERE tbl_dt BETWEEN 20251101 AND 20251107"


def orders_by_date(spark: SparkSession, folder: str, start: str = "1996-03-01", end: str | None = "19960331") -> DataFrame:
    """Orders of one day or an inclusive date range on a DATE column."""
    orders = read_table(spark, folder, "orders").select(
        "o_orderkey", "o_custkey", F.col("o_orderdate").cast("date").alias("o_orderdate"), "o_totalprice"
    )
    return slice_date_typed(orders, "o_orderdate", start, end)


ORDERS_BY_DATE_SQL = """
SELECT o_orderkey, o_custkey, CAST(o_orderdate AS DATE) AS o_orderdate, o_totalprice FROM orders
WHERE CAST(o_orderdate AS DATE) BETWEEN DATE '1996-03-01' AND DATE '1996-03-31'
"""


def trips_in_window(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 1, 10),
    end: dt.datetime = dt.datetime(2026, 1, 11),
) -> DataFrame:
    """Trips picked up in a half-open window."""
    return slice_time_window(read_table(spark, folder, "taxi_trips"), "tpep_pickup_datetime", start, end)


TRIPS_IN_WINDOW_SQL = """
SELECT * FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2026-01-10 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2026-01-11 00:00:00'
"""


def adjustments_capped_per_day(
    spark: SparkSession, folder: str, limits: tuple[int, ...] = (25, 0), start: str = "20251201", end: str = "20251207"
) -> DataFrame:
    """Rows kept per day when each day's slice is capped (0: no cap)."""
    src = slice_day_range(read_table(spark, folder, "account_adjustments"), start, end)
    parts = [
        limit_per_day(src, n)
        .groupBy("tbl_dt")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(n).cast("int").alias("row_limit"), "tbl_dt", "n_rows")
        for n in limits
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ADJUSTMENTS_CAPPED_PER_DAY_SQL = """
SELECT CAST(25 AS INTEGER) AS row_limit, tbl_dt, LEAST(COUNT(*), 25) AS n_rows FROM account_adjustments
WHERE tbl_dt BETWEEN 20251201 AND 20251207 GROUP BY tbl_dt
UNION ALL
SELECT CAST(0 AS INTEGER) AS row_limit, tbl_dt, COUNT(*) AS n_rows FROM account_adjustments
WHERE tbl_dt BETWEEN 20251201 AND 20251207 GROUP BY tbl_dt
"""


def job_history_page(spark: SparkSession, folder: str, offset: int = 100, limit: int = 100) -> DataFrame:
    """One page of the job history, newest first, repeatable."""
    jobs = read_table(spark, folder, "job_history")
    return page(jobs, [F.col("submitted_ts").desc(), F.col("job_id").asc()], offset, limit).select(
        "row_no", "job_id", "submitted_ts", "query_type"
    )


JOB_HISTORY_PAGE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY submitted_ts DESC, job_id ASC) - 100 AS INTEGER) AS row_no,
       job_id, submitted_ts, query_type
FROM job_history ORDER BY submitted_ts DESC, job_id ASC LIMIT 100 OFFSET 100
"""


# ------------------------------------------------------------ runs


def latest_materialization_job(
    spark: SparkSession, folder: str, dataset_path: str = "refs.cdr.charging_cdr_20251201"
) -> DataFrame:
    """Newest materialization job that touched one dataset path."""
    return runs.latest_run(read_table(spark, folder, "job_history"), dataset_path)


LATEST_MATERIALIZATION_JOB_SQL = """
SELECT job_id, submitted_ts, job_state FROM job_history
WHERE query_type = 'ACCELERATOR_CREATE'
  AND list_contains(list_transform(string_split(coalesce(queried_datasets, ''), ','), lambda x: trim(x)),
                    'refs.cdr.charging_cdr_20251201')
ORDER BY submitted_ts DESC, job_id DESC LIMIT 1
"""


def latest_materialization_job_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Newest materialization job of every dataset path."""
    return runs.latest_run_per_dataset(read_table(spark, folder, "job_history"))


LATEST_MATERIALIZATION_JOB_PER_DATASET_SQL = """
WITH e AS (
  SELECT DISTINCT job_id, submitted_ts, job_state, trim(unnest(string_split(queried_datasets, ','))) AS dataset_path
  FROM job_history WHERE query_type = 'ACCELERATOR_CREATE' AND queried_datasets IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_path ORDER BY submitted_ts DESC, job_id DESC) AS rn
      FROM e WHERE dataset_path <> '')
SELECT dataset_path, job_id, submitted_ts, job_state FROM r WHERE rn = 1
"""


def materialization_states(spark: SparkSession, folder: str) -> DataFrame:
    """Ready, failed or pending class of every materialization."""
    return runs.materialization_status(read_table(spark, folder, "reflection_states"))


MATERIALIZATION_STATES_SQL = """
WITH c AS (
  SELECT reflection_id, observed_ts,
         CASE WHEN upper(status) IN ('ACTIVE', 'CAN_ACCELERATE', 'OK') THEN 1
              WHEN upper(status) IN ('FAILED', 'INVALID', 'DEPRECATED') THEN 3 ELSE 2 END AS sev
  FROM reflection_states),
m AS (SELECT reflection_id, MAX(observed_ts) AS last_observed FROM c GROUP BY reflection_id)
SELECT m.reflection_id, m.last_observed,
       CASE MAX(c.sev) WHEN 3 THEN 'failed' WHEN 2 THEN 'pending' ELSE 'ready' END AS status_class
FROM m JOIN c ON c.reflection_id = m.reflection_id AND c.observed_ts = m.last_observed
GROUP BY m.reflection_id, m.last_observed
"""


# ------------------------------------------------------------ quality and usage


def charging_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered charging records per load day."""
    return quality.duplicate_delivery_report(read_table(spark, folder, "charging_cdr"), CHARGING_RECORD_KEY)


CHARGING_REDELIVERIES_SQL = """
WITH r AS (SELECT tbl_dt, file_name, file_offset, COUNT(*) AS c FROM charging_cdr GROUP BY ALL)
SELECT tbl_dt, CAST(SUM(c) AS BIGINT) AS n_rows, COUNT(*) AS n_records,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS n_extra, CAST(count_if(c > 1) AS BIGINT) AS n_repeated
FROM r GROUP BY tbl_dt
"""


def charging_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day, records by days between event date and load day."""
    return quality.late_arrival_profile(read_table(spark, folder, "charging_cdr"), "original_timestamp_enrich")


CHARGING_LATENESS_SQL = """
WITH l AS (
  SELECT tbl_dt, CAST(strptime(CAST(tbl_dt AS VARCHAR), '%Y%m%d') AS DATE) - CAST(original_timestamp_enrich AS DATE) AS lag
  FROM charging_cdr)
SELECT tbl_dt, COUNT(*) AS n_rows,
       CAST(count_if(lag = 0) AS BIGINT) AS n_lag0, CAST(count_if(lag = 1) AS BIGINT) AS n_lag1,
       CAST(count_if(lag >= 2) AS BIGINT) AS n_lag2plus, CAST(count_if(lag < 0) AS BIGINT) AS n_future,
       CAST(count_if(lag IS NULL) AS BIGINT) AS n_no_event
FROM l GROUP BY tbl_dt
"""


def charging_usage_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Usage per load day and service type over distinct charging records."""
    charging = read_table(spark, folder, "charging_cdr")
    return usage.daily_service_usage(usage.distinct_records(charging, CHARGING_RECORD_KEY, usage.USAGE_COLUMNS))


CHARGING_USAGE_BY_SERVICE_SQL = """
WITH r AS (SELECT DISTINCT ON (file_name, file_offset) * FROM charging_cdr)
SELECT tbl_dt, servicetypeenrich, COUNT(*) AS n_records, COUNT(DISTINCT msisdn_key) AS n_subscribers,
       CAST(SUM(totalcharge_money) AS DECIMAL(28, 4)) AS total_charge,
       CAST(COALESCE(SUM(CASE WHEN serviceduration_unit = 's' THEN serviceduration END), 0) AS BIGINT) AS voice_seconds,
       CAST(COALESCE(SUM(CASE WHEN serviceduration_unit = 'bytes' THEN serviceduration END), 0) AS BIGINT) AS data_bytes
FROM r GROUP BY tbl_dt, servicetypeenrich
"""


def active_base_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers active in the last 30 days, for every day, and who joined and left."""
    names = ("charging_cdr", "switch_cdr", "provisioning_cdr")
    return usage.active_base_movement([read_table(spark, folder, n) for n in names])


ACTIVE_BASE_MOVEMENT_SQL = """
WITH r AS (SELECT msisdn_key, tbl_dt FROM charging_cdr UNION SELECT msisdn_key, tbl_dt FROM switch_cdr
           UNION SELECT msisdn_key, tbl_dt FROM provisioning_cdr),
s AS (SELECT msisdn_key AS k, CAST(strptime(CAST(tbl_dt AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM r WHERE tbl_dt IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM s),
a AS (SELECT DISTINCT c.d, k FROM c JOIN s ON s.d BETWEEN c.d - 29 AND c.d WHERE k IS NOT NULL),
j AS (SELECT a.d, COUNT(*) AS n_active, COUNT(*) FILTER (WHERE p.k IS NULL) AS n_joined
      FROM a LEFT JOIN a p ON p.k = a.k AND p.d = a.d - 1 GROUP BY a.d),
l AS (SELECT a.d + 1 AS d, COUNT(*) AS n_left FROM a ANTI JOIN a n ON n.k = a.k AND n.d = a.d + 1 GROUP BY a.d)
SELECT CAST(strftime(c.d, '%Y%m%d') AS INTEGER) AS tbl_dt, COALESCE(n_active, 0) AS n_active,
       COALESCE(n_joined, 0) AS n_joined, COALESCE(n_left, 0) AS n_left
FROM c LEFT JOIN j ON j.d = c.d LEFT JOIN l ON l.d = c.d
"""


def call_charge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and seconds the switch saw against those charged, per call day and subscriber."""
    return usage.call_charge_reconciliation(
        read_table(spark, folder, "switch_cdr"), read_table(spark, folder, "charging_cdr")
    )


CALL_CHARGE_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT ON (record_id) CAST(event_timestamp_enrich AS DATE) AS call_day, msisdn_key, duration AS sec
           FROM switch_cdr WHERE record_type = 'MOC' AND duration > 0),
c AS (SELECT DISTINCT ON (file_name, file_offset) CAST(original_timestamp_enrich AS DATE) AS call_day, msisdn_key,
             serviceduration AS sec FROM charging_cdr
      WHERE servicetypeenrich IN ('VOICE', 'VoLTE') AND serviceduration_unit = 's' AND serviceduration > 0),
u AS (SELECT call_day, msisdn_key, 1 AS a, sec AS b, 0 AS c, 0 AS d FROM s
      UNION ALL SELECT call_day, msisdn_key, 0, 0, 1, sec FROM c)
SELECT call_day, msisdn_key, CAST(SUM(a) AS BIGINT) AS switch_calls, CAST(SUM(b) AS BIGINT) AS switch_seconds,
       CAST(SUM(c) AS BIGINT) AS charged_calls, CAST(SUM(d) AS BIGINT) AS charged_seconds,
       CAST(SUM(b) - SUM(d) AS BIGINT) AS gap_seconds
FROM u GROUP BY call_day, msisdn_key
"""


def product_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Mobile data and its charges per day and the product each subscriber had bought last."""
    requests = read_table(spark, folder, "provisioning_cdr").withColumn("at", written_time(F.col("transaction_date_time")))
    return attribution.product_usage(read_table(spark, folder, "charging_cdr"), requests)


PRODUCT_USAGE_SQL = """
WITH p AS (
  SELECT msisdn_key, TRY_CAST(transaction_date_time AS TIMESTAMP) AS at, MAX(product_id) AS product_id FROM provisioning_cdr
  WHERE lower(trim(status)) = 'success' AND action IS DISTINCT FROM 'UNSUBSCRIBE' AND product_type IN ('DATA', 'BUNDLE')
    AND regexp_full_match(transaction_date_time, '\\d{4}-\\d\\d-\\d\\d( \\d\\d:\\d\\d:\\d\\d|T\\d\\d:\\d\\d:\\d\\d[.]\\d{3})')
  GROUP BY ALL),
u AS (SELECT DISTINCT ON (file_name, file_offset) * FROM charging_cdr WHERE servicetypeenrich = 'GPRS')
SELECT u.tbl_dt, p.product_id, COUNT(*) AS n_records, COUNT(DISTINCT u.msisdn_key) AS n_subscribers,
       CAST(SUM(serviceduration) AS BIGINT) AS data_bytes, CAST(SUM(totalcharge_money) AS DECIMAL(28, 4)) AS total_charge
FROM u ASOF LEFT JOIN p ON p.msisdn_key = u.msisdn_key AND p.at <= u.original_timestamp_enrich
GROUP BY u.tbl_dt, p.product_id
"""


def charging_subscribers_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct subscribers per load day (HyperLogLog++, ~1% error)."""
    return usage.approx_daily_subscribers(read_table(spark, folder, "charging_cdr"))


def charging_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of duration per service type."""
    return usage.approx_duration_quantiles(read_table(spark, folder, "charging_cdr"))


def charging_top_subscribers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three busiest subscribers per load day."""
    return usage.top_subscribers_per_day(read_table(spark, folder, "charging_cdr"), k)


CHARGING_TOP_SUBSCRIBERS_SQL = """
SELECT tbl_dt, CAST("rank" AS INTEGER) AS "rank", msisdn_key, n_rows FROM (
  SELECT tbl_dt, msisdn_key, COUNT(*) AS n_rows,
         row_number() OVER (PARTITION BY tbl_dt ORDER BY COUNT(*) DESC, msisdn_key ASC) AS "rank"
  FROM charging_cdr WHERE msisdn_key IS NOT NULL GROUP BY tbl_dt, msisdn_key)
WHERE "rank" <= 3
"""


def provisioning_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of each provisioning request across retries."""
    return quality.latest_request_state(read_table(spark, folder, "provisioning_cdr"))


PROVISIONING_LATEST_STATE_SQL = r"""
WITH p AS (
  SELECT request_id, msisdn, status, tbl_dt,
         CASE WHEN regexp_full_match(transaction_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(transaction_date_time, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(transaction_date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
                THEN try_strptime(transaction_date_time, '%Y-%m-%dT%H:%M:%S.%g') END AS txn_time
  FROM provisioning_cdr),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id
        ORDER BY txn_time DESC NULLS LAST, tbl_dt DESC, status ASC NULLS LAST, msisdn ASC) AS rn FROM p)
SELECT request_id, msisdn, status, txn_time, tbl_dt FROM r WHERE rn = 1
"""


def trip_export_accounting(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    end: dt.datetime = dt.datetime(2026, 2, 1),
) -> DataFrame:
    """Every trip accounted for against the monthly export window."""
    return export_leftovers(read_table(spark, folder, "taxi_trips"), "tpep_pickup_datetime", start, end)


TRIP_EXPORT_ACCOUNTING_SQL = """
SELECT CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
            WHEN tpep_pickup_datetime < TIMESTAMP '2026-01-01' THEN 'before_range'
            WHEN tpep_pickup_datetime >= TIMESTAMP '2026-02-01' THEN 'after_range'
            ELSE 'exported' END AS reason, COUNT(*) AS n_rows
FROM taxi_trips GROUP BY 1
"""


SUBSCRIBER_KEYED_TABLES = ("charging_cdr", "switch_cdr", "provisioning_cdr")


def cdr_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest subscriber's share of each subscriber-keyed call-record table."""
    return quality.key_skew_report(_tables(spark, folder, SUBSCRIBER_KEYED_TABLES))


CDR_KEY_SKEW_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH k AS (SELECT msisdn_key, COUNT(*) AS c FROM {t} GROUP BY msisdn_key),
  top AS (SELECT msisdn_key, c FROM k WHERE msisdn_key IS NOT NULL ORDER BY c DESC, msisdn_key ASC LIMIT 1)
  SELECT '{t}' AS dataset, CAST((SELECT SUM(c) FROM k) AS BIGINT) AS n_rows,
         (SELECT COUNT(*) FROM k WHERE msisdn_key IS NOT NULL) AS n_keys,
         top.msisdn_key AS top_key, top.c AS top_rows, top.c / (SELECT SUM(c) FROM k) AS top_share
  FROM top)"""
    for t in SUBSCRIBER_KEYED_TABLES
)


def charging_service_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw service-type spellings per normalized type in charging records."""
    return quality.service_type_variants(read_table(spark, folder, "charging_cdr"))


CHARGING_SERVICE_TYPE_VARIANTS_SQL = """
SELECT upper(trim(servicetype)) AS service_norm, servicetype, servicetypeenrich, COUNT(*) AS n_rows
FROM charging_cdr GROUP BY ALL
"""


def charging_party_number_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day, how charging records write the other party's number."""
    return quality.party_number_formats(read_table(spark, folder, "charging_cdr"), "otherpartymsisdn")


CHARGING_PARTY_NUMBER_FORMATS_SQL = r"""
WITH f AS (
  SELECT tbl_dt, CASE
    WHEN otherpartymsisdn IS NULL THEN 'null'
    WHEN regexp_full_match(otherpartymsisdn, '[0-9]{7,}') THEN 'plain'
    WHEN regexp_full_match(otherpartymsisdn, '\+[0-9]+') THEN 'plus'
    WHEN regexp_full_match(otherpartymsisdn, '[0-9]{1,6}') THEN 'short_code'
    WHEN trim(otherpartymsisdn) <> otherpartymsisdn
         AND regexp_full_match(trim(otherpartymsisdn), '\+?[0-9]+') THEN 'padded'
    ELSE 'other' END AS fmt
  FROM charging_cdr)
SELECT tbl_dt, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE fmt = 'plain') AS n_plain,
       COUNT(*) FILTER (WHERE fmt = 'plus') AS n_plus,
       COUNT(*) FILTER (WHERE fmt = 'short_code') AS n_short_code,
       COUNT(*) FILTER (WHERE fmt = 'padded') AS n_padded,
       COUNT(*) FILTER (WHERE fmt = 'null') AS n_null,
       COUNT(*) FILTER (WHERE fmt = 'other') AS n_other
FROM f GROUP BY tbl_dt
"""
