"""Each read-only report agrees with its SQL statement of the same result."""

import pytest

from daytide.jobs import reports as r
from tests.oracle import assert_matches_sql

PAIRS = [
    (r.trips_with_day_bucket, r.TRIPS_WITH_DAY_BUCKET_SQL),
    (r.day_key_normalization, r.DAY_KEY_NORMALIZATION_SQL),
    (r.job_business_dates, r.JOB_BUSINESS_DATES_SQL),
    (r.charging_partition_inventory, r.CHARGING_PARTITION_INVENTORY_SQL),
    (r.cdr_coverage_summary, r.CDR_COVERAGE_SUMMARY_SQL),
    (r.cdr_missing_days, r.CDR_MISSING_DAYS_SQL),
    (r.pending_snapshot_loads, r.PENDING_SNAPSHOT_LOADS_SQL),
    (r.catalog_shard_names, r.CATALOG_SHARD_NAMES_SQL),
    (r.retention_decisions, r.RETENTION_DECISIONS_SQL),
    (r.dataset_spec_validation, r.DATASET_SPEC_VALIDATION_SQL),
    (r.manifest_display_columns, r.MANIFEST_DISPLAY_COLUMNS_SQL),
    (r.provisioning_manifest_projection, r.PROVISIONING_MANIFEST_PROJECTION_SQL),
    (r.provisioning_month, r.PROVISIONING_MONTH_SQL),
    (r.provisioning_day, r.PROVISIONING_DAY_SQL),
    (r.switch_day_range, r.SWITCH_DAY_RANGE_SQL),
    (r.orders_by_date, r.ORDERS_BY_DATE_SQL),
    (r.trips_in_window, r.TRIPS_IN_WINDOW_SQL),
    (r.adjustments_capped_per_day, r.ADJUSTMENTS_CAPPED_PER_DAY_SQL),
    (r.job_history_page, r.JOB_HISTORY_PAGE_SQL),
    (r.latest_materialization_job, r.LATEST_MATERIALIZATION_JOB_SQL),
    (r.latest_materialization_job_per_dataset, r.LATEST_MATERIALIZATION_JOB_PER_DATASET_SQL),
    (r.materialization_states, r.MATERIALIZATION_STATES_SQL),
    (r.charging_redeliveries, r.CHARGING_REDELIVERIES_SQL),
    (r.charging_lateness, r.CHARGING_LATENESS_SQL),
    (r.charging_usage_by_service, r.CHARGING_USAGE_BY_SERVICE_SQL),
    (r.charging_top_subscribers, r.CHARGING_TOP_SUBSCRIBERS_SQL),
    (r.provisioning_latest_state, r.PROVISIONING_LATEST_STATE_SQL),
    (r.trip_export_accounting, r.TRIP_EXPORT_ACCOUNTING_SQL),
    (r.cdr_key_skew, r.CDR_KEY_SKEW_SQL),
    (r.charging_service_type_variants, r.CHARGING_SERVICE_TYPE_VARIANTS_SQL),
    (r.active_base_movement, r.ACTIVE_BASE_MOVEMENT_SQL),
    (r.call_charge_reconciliation, r.CALL_CHARGE_RECONCILIATION_SQL),
    (r.product_usage, r.PRODUCT_USAGE_SQL),
    (r.business_date_load_days, r.BUSINESS_DATE_LOAD_DAYS_SQL),
    (r.charging_party_number_formats, r.CHARGING_PARTY_NUMBER_FORMATS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_matches_sql(job(spark, folder), folder, sql)
