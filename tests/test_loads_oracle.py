"""Stateful daily-load jobs against reference SQL of the states they must reach."""

import pytest

from tapline.plans import loads
from tests.oracle import assert_same_rows

CASES = [
    (loads.build_bronze, loads.BUILD_BRONZE_SQL),
    (loads.refresh_dimensions, loads.REFRESH_DIMENSIONS_SQL),
    (loads.build_silver, loads.BUILD_SILVER_SQL),
    (loads.build_gold, loads.BUILD_GOLD_SQL),
    (loads.run_daily_load, loads.RUN_DAILY_LOAD_SQL),
    (loads.first_run_empty_state, loads.FIRST_RUN_EMPTY_STATE_SQL),
    (loads.rerun_same_run, loads.RERUN_SAME_RUN_SQL),
    (loads.rebuild_gold, loads.REBUILD_GOLD_SQL),
    (loads.stale_gold_groups, loads.STALE_GOLD_GROUPS_SQL),
    (loads.summary_reconciliation, loads.SUMMARY_RECONCILIATION_SQL),
    (loads.status_flag_drift, loads.STATUS_FLAG_DRIFT_SQL),
    (loads.preview_limit, loads.PREVIEW_LIMIT_SQL),
    (loads.stage_row_counts, loads.STAGE_ROW_COUNTS_SQL),
    (loads.export_reports, loads.EXPORT_REPORTS_SQL),
    (loads.touched_dates_recompute, loads.TOUCHED_DATES_RECOMPUTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)
