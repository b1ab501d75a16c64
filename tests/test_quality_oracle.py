"""Data-quality reports against their reference SQL."""

import pytest

from tapline.plans import quality
from tests.oracle import assert_same_rows

CASES = [
    (quality.cross_feed_duplicates, quality.CROSS_FEED_DUPLICATES_SQL),
    (quality.late_tap_report, quality.LATE_TAP_REPORT_SQL),
    (quality.unattributed_taps, quality.UNATTRIBUTED_TAPS_SQL),
    (quality.roster_fanout, quality.ROSTER_FANOUT_SQL),
    (quality.balance_mismatch, quality.BALANCE_MISMATCH_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.card_type_variants, quality.CARD_TYPE_VARIANTS_SQL),
    (quality.shelter_name_near_matches, quality.SHELTER_NAME_NEAR_MATCHES_SQL),
    (quality.body_number_near_matches, quality.BODY_NUMBER_NEAR_MATCHES_SQL),
    (quality.unknown_status_codes, quality.UNKNOWN_STATUS_CODES_SQL),
    (quality.constraint_check, quality.CONSTRAINT_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, folder), sql, folder)
