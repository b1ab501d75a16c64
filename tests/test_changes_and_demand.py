"""Summaries from changed days, tap versions, transfers and peaks, against reference SQL and made-up taps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.summaries import successful, tap_cells
from tapline.plans import allocation, changes, demand, history, partitions, quality
from tapline.plans.cleaning import clean_batch
from tapline.plans.runs import DAILY_RUN, PRIOR_RUN
from tapline.session import fresh_folder
from tapline.sources.partitioned import PartitionedTable
from tapline.sources.tables import Sources
from tapline.sources.warehouse import StateTable
from tests.oracle import assert_same_rows, normalized

CASES = [
    (changes.summaries_from_changes, changes.SUMMARIES_FROM_CHANGES_SQL),
    (history.tap_history, history.TAP_HISTORY_SQL),
    (demand.route_transfer_matrix, demand.ROUTE_TRANSFER_MATRIX_SQL),
    (demand.shelter_peak_demand, demand.SHELTER_PEAK_DEMAND_SQL),
    (allocation.route_revenue_allocation, allocation.ROUTE_REVENUE_ALLOCATION_SQL),
    (quality.constraint_check, quality.CONSTRAINT_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    if (job, which) == (history.tap_history, "odd"):
        pytest.skip("some stored taps lack only the standard location, which the SQL leaves out")
    assert_same_rows(job(spark, folder), sql, folder)


def test_history_holds_every_state(spark, odd_dir):
    found = history.tap_history(spark, odd_dir)
    states = {PRIOR_RUN: Sources(spark, odd_dir).clean_taps_prior, DAILY_RUN: clean_batch(spark, odd_dir)}
    for run, taps in states.items():
        assert normalized(history.state_of(found, run.run_id).collect()) == normalized(taps.select(*history.VALUES).collect())


def _taps(spark, rows):
    """Cleaned taps with made-up uuids, days, fares and flags; all other columns are NULL."""
    df = spark.createDataFrame([(u, dt.date(2025, 7, d), fare, ok) for u, d, fare, ok in rows], "uuid string, tanggal date, fare_int int, is_pelanggan boolean")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.SILVER.fields])


def test_cells_follow_the_taps(spark):
    root = fresh_folder(spark, "cells")
    table, cells = PartitionedTable(spark, f"{root}/taps", schemas.SILVER, "tanggal"), StateTable(spark, f"{root}/cells", changes.CELLS)
    same = lambda: normalized(changes.priced(changes.refresh_cells(cells, table)).collect()) == normalized(
        tap_cells(successful(table.read())).select(*changes.CELLS.fieldNames(), "amount").collect())
    table.write(_taps(spark, [("a", 1, 5, True), ("b", 2, 5, True), ("c", 2, None, True), ("d", 3, 7, False)]))
    assert same() and cells.read().count() == 3
    first = table.current()
    # "b" was the only tap of its group and fails now; "e" is new.
    partitions.merge_touched(table, _taps(spark, [("b", 2, 5, False), ("e", 3, 7, True)]), DAILY_RUN)
    read = changes.cell_changes(table, first).inputFiles()
    assert read and not any("part=2025-07-01" in file for file in read)
    assert same() and cells.read().where("tanggal = '2025-07-02'").count() == 1
    state = cells.current()
    assert same() and cells.current() == state
    table.replace(_taps(spark, []), table.parts())
    assert same() and cells.read().count() == 0


def test_versions_that_end_and_return(spark):
    versions = StateTable(spark, fresh_folder(spark, "history") + "/versions", history.HISTORY, bucket_key="uuid")
    states = {"run1": [("a", 1, 5, True), ("b", 1, 5, True)], "run2": [("a", 1, 6, True), ("c", 1, None, True)], "run3": [("a", 1, 5, True), ("c", 1, None, True)]}
    for run, rows in states.items():
        history.add_state(versions, _taps(spark, rows), run)
    latest = versions.current()
    history.add_state(versions, _taps(spark, states["run3"]), "run3")
    assert versions.current() == latest
    found = {(r.uuid, r.fare_int, r.valid_from, r.valid_to) for r in versions.read().collect()}
    assert found == {("a", 5, "run1", "run2"), ("a", 6, "run2", "run3"), ("a", 5, "run3", None), ("b", 5, "run1", "run2"), ("c", None, "run2", None)}
    for run, rows in states.items():
        assert {(r.uuid, r.fare_int) for r in history.state_of(versions.read(), run).collect()} == {(u, fare) for u, _, fare, _ in rows}


def test_transfers_of_made_up_taps(spark):
    at = lambda day, hour, minute, second=0: dt.datetime(2025, 7, day, hour, minute, second)
    rows = [("c1", at(1, 23, 30), "1", True), ("c1", at(2, 0, 30), "2", True),  # an hour, across midnight
            ("c2", at(1, 8, 0), "1", True), ("c2", at(1, 9, 0, 1), "2", True),  # a second too late
            ("c3", at(1, 8, 0), "1", True), ("c3", at(1, 8, 5), None, True), ("c3", at(1, 8, 9), "2", True),  # no route in between
            ("c4", at(1, 8, 0), "1", True), ("c4", at(1, 8, 5), "3", False), ("c4", at(1, 8, 10), "1", True), ("c4", at(1, 8, 16), "2", True)]
    taps = spark.createDataFrame([(f"u{i:02}", *r) for i, r in enumerate(rows)],
                                 "uuid string, card_number_var string, waktu_transaksi timestamp_ntz, route_code string, gate_in_boo boolean")
    assert sorted(map(tuple, demand.transfers(taps).collect())) == [("1", "2", 6.0), ("1", "2", 60.0)]


def test_peaks_of_made_up_taps(spark):
    at = lambda minute, second=0: dt.datetime(2025, 7, 1, 8, minute, second)
    rows = [("A", t) for t in (at(0), at(14, 59), at(15), at(15), at(29, 58), at(29, 59), at(50), at(50), at(50), at(51))] + [("B", at(3)), ("B", None), (None, at(3))]
    taps = spark.createDataFrame([(p, t, dt.date(2025, 7, 1)) for p, t in rows], "lokasi_var string, waktu_transaksi timestamp_ntz, tanggal date")
    found = {r.lokasi_var: (r.taps, r.peak_taps, r.peak_start) for r in demand.peaks(taps).collect()}
    assert found == {"A": (10, 4, at(14, 59)), "B": (1, 1, at(3))}


def test_every_table_is_checked_in_one_scan(spark, small_dir):
    plan = quality.constraint_check(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(schemas.LENGTH_LIMITS)
