"""Each lifecycle job leaves the store holding what its SQL statement says."""

import pytest

from daytide.jobs import lifecycle as j
from tests.oracle import assert_matches_sql

PAIRS = [
    (j.daily_cdr_load, j.DAILY_CDR_LOAD_SQL),
    (j.catch_up_replay, j.CATCH_UP_REPLAY_SQL),
    (j.wide_snapshot_roundtrip, j.WIDE_SNAPSHOT_ROUNDTRIP_SQL),
    (j.append_slice_twice, j.APPEND_SLICE_TWICE_SQL),
    (j.switch_presentation, j.SWITCH_PRESENTATION_SQL),
    (j.switch_presentation_day, j.SWITCH_PRESENTATION_DAY_SQL),
    (j.switch_hot_cold, j.SWITCH_HOT_COLD_SQL),
    (j.switch_slice_view, j.SWITCH_SLICE_VIEW_SQL),
    (j.charging_materialized_with_layout, j.CHARGING_MATERIALIZED_WITH_LAYOUT_SQL),
    (j.switch_accelerated_read, j.SWITCH_ACCELERATED_READ_SQL),
    (j.provisioning_monthly_rotation, j.PROVISIONING_MONTHLY_ROTATION_SQL),
    (j.cumulative_backfill, j.CUMULATIVE_BACKFILL_SQL),
    (j.materialize_only_backfill, j.MATERIALIZE_ONLY_BACKFILL_SQL),
    (j.trips_daily_export, j.TRIPS_DAILY_EXPORT_SQL),
    (j.switch_statement_batch, j.SWITCH_STATEMENT_BATCH_SQL),
    (j.stored_day_audit, j.STORED_DAY_AUDIT_SQL),
    (j.next_load_plan, j.NEXT_LOAD_PLAN_SQL),
    (j.scheduled_runs, j.SCHEDULED_RUNS_SQL),
    (j.block_view_backfill, j.BLOCK_VIEW_BACKFILL_SQL),
    (j.subscriber_erasure, j.SUBSCRIBER_ERASURE_SQL),
    (j.view_tier_sweep, j.VIEW_TIER_SWEEP_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lifecycle_job_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_matches_sql(job(spark, folder), folder, sql)
