"""Reports against reference SQL, and approximate answers against exact counts."""

import pytest
from pyspark.sql import functions as F

from tapline.plans import reports, sqltext
from tests.oracle import assert_same_rows, duck

CASES = [
    (reports.daily_totals, reports.DAILY_TOTALS_SQL),
    (reports.hourly_profile, reports.HOURLY_PROFILE_SQL),
    (reports.card_activity, reports.CARD_ACTIVITY_SQL),
    (reports.top_shelters_daily, reports.TOP_SHELTERS_DAILY_SQL),
    (reports.top_routes_by_revenue, reports.TOP_ROUTES_BY_REVENUE_SQL),
    (reports.route_daily_share, reports.ROUTE_DAILY_SHARE_SQL),
    (reports.fare_mix_by_card_type, reports.FARE_MIX_BY_CARD_TYPE_SQL),
    (reports.direction_balance_by_shelter, reports.DIRECTION_BALANCE_BY_SHELTER_SQL),
    (reports.rolling_7day_ridership, reports.ROLLING_7DAY_RIDERSHIP_SQL),
    (reports.card_type_day_over_day, reports.CARD_TYPE_DAY_OVER_DAY_SQL),
    (reports.free_service_daily, reports.FREE_SERVICE_DAILY_SQL),
    (reports.low_balance_cards, reports.LOW_BALANCE_CARDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, folder), sql, folder)


def test_distinct_card_estimates_within_five_percent(spark, odd_dir):
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_cards_daily(spark, odd_dir).collect()}
    exact = duck(odd_dir).sql(
        f"SELECT tanggal, card_type_var, count(DISTINCT card_number_var) FROM ({reports._S}) "
        "WHERE card_number_var IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for day, kind, n in exact:
        assert abs(got[(day, kind)] - n) <= 0.05 * n


def test_distinct_cards_per_route_within_five_percent(spark, small_dir):
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_cards_by_route(spark, small_dir).collect()}
    exact = duck(small_dir).sql(
        f"SELECT b.route_code, b.route_name, count(DISTINCT t.card_number_var) FROM ({reports._S}) t JOIN ({sqltext.ROUTE_BRIDGE}) b "
        "ON b.sumber = t.sumber AND b.lokasi_var = t.lokasi_var WHERE t.card_number_var IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(exact) > 0
    for code, name, n in exact:
        assert abs(got[(code, name)] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, odd_dir):
    taps = reports.successful_taps(spark, odd_dir).where(F.col("balance_before_int").isNotNull())
    values = {}
    for kind, bal in taps.select("card_type_var", "balance_before_int").collect():
        values.setdefault(kind, []).append(bal)
    for row in reports.approx_balance_quantiles(spark, odd_dir).collect():
        vals = sorted(values[row["card_type_var"]])
        n = len(vals)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks and min(ranks) <= q * n + 0.01 * n + 1 and max(ranks) >= q * n - 0.01 * n - 1


def test_top_cards_cover_heavy_hitters(spark, odd_dir):
    taps = reports.successful_taps(spark, odd_dir).where(F.col("card_number_var").isNotNull())
    counts = {r[0]: r[1] for r in taps.groupBy("card_number_var").count().collect()}
    total = sum(counts.values())
    got = {r[0]: r[1] for r in reports.approx_top_cards(spark, odd_dir).collect()}
    for card, n in counts.items():
        if n >= 0.001 * total:
            assert card in got and abs(got[card] - n) <= 0.0005 * total
        if n < 0.0005 * total:
            assert card not in got
