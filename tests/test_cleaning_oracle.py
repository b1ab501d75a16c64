"""Lookups, dedup, normalisation and the clean batch against their reference SQL."""

import pytest

from tapline.plans import cleaning, dimensions, summaries
from tapline.plans import sqltext
from tests.oracle import assert_same_rows

CASES = [
    (dimensions.dim_routes, sqltext.DIM_ROUTES),
    (dimensions.dim_shelters, sqltext.DIM_SHELTERS),
    (dimensions.dim_roster, sqltext.DIM_ROSTER),
    (cleaning.dedup_keep_first, cleaning.DEDUP_KEEP_FIRST_SQL),
    (cleaning.clean_batch, cleaning.CLEAN_BATCH_SQL),
    (summaries.summary_by_card_type, summaries.SUMMARY_BY_CARD_TYPE_SQL),
    (summaries.summary_by_fare, summaries.SUMMARY_BY_FARE_SQL),
    (summaries.summary_bus_routes, summaries.SUMMARY_BUS_ROUTES_SQL),
    (summaries.summary_shelter_routes, summaries.SUMMARY_SHELTER_ROUTES_SQL),
    (summaries.summary_by_route, summaries.SUMMARY_BY_ROUTE_SQL),
    (summaries.roster_dated_attribution, summaries.ROSTER_DATED_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, folder), sql, folder)
