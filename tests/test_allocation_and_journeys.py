"""Route allocation, trips and balance gaps against reference SQL; the forecast's backtest against its limits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline.plans import allocation, journeys, models
from tapline.plans.summaries import summary_by_card_type
from tests.conftest import data_root
from tests.oracle import assert_same_rows, normalized

CASES = [
    (allocation.route_revenue_allocation, allocation.ROUTE_REVENUE_ALLOCATION_SQL),
    (journeys.shelter_trip_matrix, journeys.SHELTER_TRIP_MATRIX_SQL),
    (journeys.card_balance_gaps, journeys.CARD_BALANCE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, folder), sql, folder)


def test_allocated_revenue_adds_up(spark, small_dir):
    totals = lambda df: normalized(df.groupBy("tanggal", "gate_in_boo").agg(F.sum("jumlah_pelanggan"), F.sum("total_amount")).collect())
    assert totals(allocation.route_revenue_allocation(spark, small_dir)) == totals(summary_by_card_type(spark, small_dir))


def test_trips_of_made_up_taps(spark):
    at = lambda day, minute: dt.datetime(2025, 7, day, 8, minute)
    rows = [("c1", at(1, 0), "HALTE", "A", True), ("c1", at(1, 30), "HALTE", "B", False),  # a trip
            ("c1", at(2, 0), "HALTE", "A", True), ("c1", at(2, 5), "BUS", "X", True), ("c1", at(2, 9), "HALTE", "B", False),  # a bus in between
            ("c2", at(1, 0), "HALTE", "B", False), ("c2", at(1, 0), "HALTE", "A", True),  # equal times: in before out
            ("c3", at(1, 59), "HALTE", "A", True), ("c3", at(2, 0), "HALTE", "B", False),  # another day
            ("c4", at(1, 0), "HALTE", "A", True), ("c4", at(1, 1), "HALTE", None, False), (None, at(1, 0), "HALTE", "A", True)]
    taps = spark.createDataFrame([(f"u{i}", c, t, t.date(), s, p, d) for i, (c, t, s, p, d) in enumerate(rows)],
                                 "uuid string, card_number_var string, waktu_transaksi timestamp_ntz, tanggal date, sumber string, lokasi_var string, gate_in_boo boolean")
    assert sorted(map(tuple, journeys.trips(taps).collect())) == [("A", "B", 0.0), ("A", "B", 30.0)]


def test_backtest_beats_the_average(spark):
    found = models.route_day_forecast_backtest(spark, f"{data_root()}/sf0.01").collect()
    error = lambda column: sum((r[column] - r.actual_taps) ** 2 for r in found)
    enough = sum(r.actual_taps for r in found) >= 10_000
    assert error("forecast_taps") < (1 if enough else 1.1) * error("average_taps")
    assert len({r.tanggal for r in found}) == 7 and min(r.forecast_taps for r in found) >= 0


def test_held_out_days_have_no_influence(spark):
    # Made-up counts: one route ends early, one starts in the held-out week, one has no name.
    rows = [(dt.date(2025, 7, d), "1", "A - B", 10 + d % 7) for d in range(1, 29)] + [(dt.date(2025, 7, 3), "2", None, 7), (dt.date(2025, 7, 25), "3", "C", 9)]
    days = spark.createDataFrame(rows, "tanggal date, route_code string, route_name string, taps bigint")
    plain = {(r.tanggal, r.route_code): r for r in models.backtest(days).collect()}
    other = models.backtest(days.withColumn("taps", F.when(F.col("tanggal") > dt.date(2025, 7, 21), F.col("taps") * 9).otherwise(F.col("taps"))))
    assert len(plain) == 21
    for r in other.collect():
        known = plain[r.tanggal, r.route_code]
        assert (r.average_taps, r.forecast_taps, r.actual_taps) == (known.average_taps, known.forecast_taps, 9 * known.actual_taps)
    assert plain[dt.date(2025, 7, 22), "2"].average_taps == 7 / 21 and plain[dt.date(2025, 7, 25), "3"].forecast_taps == 0
    assert models.backtest(days.limit(0)).count() == 0
