"""Date-partitioned cleaned taps: merges rewrite only the days they touch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline import schemas
from tapline.plans import partitions
from tapline.plans.daily import KeyViolation
from tapline.plans.runs import DAILY_RUN
from tapline.session import fresh_folder
from tapline.sources.partitioned import PartitionedTable
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(partitions.touched_partition_merge(spark, folder), partitions.TOUCHED_PARTITION_MERGE_SQL, folder)


def _taps(spark, rows):
    """Cleaned taps with made-up uuids, days and flags; all other columns are NULL."""
    df = spark.createDataFrame([(u, dt.date(2025, 7, d) if d else None, ok) for u, d, ok in rows], "uuid string, tanggal date, is_pelanggan boolean")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.SILVER.fields])


def _rows(table, state=None):
    return {(r.uuid, r.tanggal.day if r.tanggal else None, r.is_pelanggan) for r in table.read(state).collect()}


def test_untouched_days_keep_their_files(spark):
    table = PartitionedTable(spark, fresh_folder(spark, "parts") + "/taps", schemas.SILVER, "tanggal")
    table.write(_taps(spark, [("a", 1, True), ("b", 2, True), ("c", 3, True), ("d", None, True)]))
    before, first = table.parts(), table.current()
    # "b" moved to day 5 in the feed and stays where it is stored; "e" is new.
    assert partitions.merge_touched(table, _taps(spark, [("b", 5, False), ("e", 3, True)]), DAILY_RUN) == {"2025-07-02", "2025-07-03"}
    assert _rows(table) == {("a", 1, True), ("b", 2, False), ("c", 3, True), ("e", 3, True), ("d", None, True)}
    assert {p: table.parts()[p] for p in ("2025-07-01", "none")} == {p: before[p] for p in ("2025-07-01", "none")}
    assert _rows(table, first) == {("a", 1, True), ("b", 2, True), ("c", 3, True), ("d", None, True)}
    assert table.retirable() == []
    assert {x.rsplit("/", 1)[1] for x in table.retirable(keep=1)} == {"part=2025-07-02", "part=2025-07-03"}


def test_failed_merge_leaves_the_table(spark):
    table = PartitionedTable(spark, fresh_folder(spark, "parts") + "/taps", schemas.SILVER, "tanggal")
    table.write(_taps(spark, [("a", 1, True)]))
    state = table.current()
    with pytest.raises(KeyViolation):
        partitions.merge_touched(table, _taps(spark, [("b", 1, True), ("b", 1, True)]), DAILY_RUN)
    assert table.current() == state and _rows(table) == {("a", 1, True)}
    with pytest.raises(ValueError):
        table.replace(_taps(spark, [("x", 1, True)]), touched=[])
    assert table.current() == state


def test_empty_batch_and_empty_table(spark):
    table = PartitionedTable(spark, fresh_folder(spark, "parts") + "/taps", schemas.SILVER, "tanggal")
    assert table.read().count() == 0
    partitions.merge_touched(table, _taps(spark, [("a", 1, True)]), DAILY_RUN)
    assert partitions.merge_touched(table, _taps(spark, []), DAILY_RUN) == set()
    assert _rows(table) == {("a", 1, True)}
