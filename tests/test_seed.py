"""Seeding the typed bus table from its text export."""

import pytest
from pyspark.sql import functions as F

from tapline import schemas
from tapline.plans import seed
from tapline.session import fresh_folder
from tapline.sources.warehouse import StateTable
from tests.oracle import assert_same_rows

TEXT_COLS = schemas.BUS_TAP_TEXT.fieldNames()


def _line(**values):
    row = {c: None for c in TEXT_COLS}
    row.update(values)
    return tuple(row[c] for c in TEXT_COLS)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quarantine_matches_reference_sql(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(seed.seed_bus_feed_quarantine(spark, folder), seed.SEED_BUS_FEED_QUARANTINE_SQL, folder)


def test_all_or_nothing_rejects_repeated_uuids(spark, small_dir):
    assert seed.seed_bus_feed(spark, small_dir).count() == 0
    assert_same_rows(seed.seed_bus_feed(spark, small_dir), seed.SEED_BUS_FEED_SQL, small_dir)


def test_parsers_and_failure_keeps_target(spark):
    good = spark.createDataFrame([
        _line(uuid="a", waktu_transaksi="2025-07-01T08:00:00.5", fare_int=" 3500.0", gate_in_boo="",
              free_service_boo="F", insert_on_dtm="2025-07-01 08:05:00", p_latitude_flo="x"),
        _line(uuid="b", waktu_transaksi="2025-07-01 09:00:00", fare_int="x", gate_in_boo="t", insert_on_dtm=None),
    ], schemas.BUS_TAP_TEXT)
    target = StateTable(spark, fresh_folder(spark, "seed-test") + "/bus", schemas.BUS_TAPS)
    assert seed.seed_source(target, good) == 2
    rows = {r["uuid"]: r for r in target.read().collect()}
    assert rows["a"]["fare_int"] == 3500 and rows["a"]["gate_in_boo"] is True
    assert rows["a"]["free_service_boo"] is False and rows["a"]["p_latitude_flo"] is None
    assert str(rows["a"]["waktu_transaksi"]) == "2025-07-01 08:00:00.500000"
    assert rows["b"]["fare_int"] is None and rows["b"]["insert_on_dtm"] is None
    bad = spark.createDataFrame([_line(uuid="c", fare_int="3.5"), _line(uuid="d", insert_on_dtm="")],
                                schemas.BUS_TAP_TEXT)
    with pytest.raises(seed.LoadRejected):
        seed.seed_source(target, bad)
    assert sorted(r["uuid"] for r in target.read().collect()) == ["a", "b"]


def test_every_line_lands_once(spark, odd_dir):
    root = fresh_folder(spark, "seed-q")
    target = StateTable(spark, root + "/t", schemas.BUS_TAPS)
    quarantine = StateTable(spark, root + "/q", seed.QUARANTINE)
    text = spark.read.parquet(f"{odd_dir}/bus_tap_text.parquet")
    counts = seed.seed_with_quarantine(target, quarantine, text)
    assert counts["good"] + counts["bad"] == text.count()
    assert quarantine.read().where(F.col("reason").isNull()).count() == 0
