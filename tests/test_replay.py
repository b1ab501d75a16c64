"""Month replays against a closed form of what sequential merges must leave."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.dedup import first_inserted, keep_first
from tapline.plans import replay
from tapline.plans.cleaning import stack_feeds, standardize
from tapline.sources.tables import Sources
from tests.oracle import assert_same_rows, normalized


def closed_form(spark, folder):
    """Frozen columns from the copy kept on the first day a uuid was seen; flags from all copies."""
    src = Sources(spark, folder)
    raw = stack_feeds(src.bus_taps, src.shelter_taps)
    first_day = F.greatest(F.lit(replay.FIRST_DAY), F.coalesce(F.to_date("insert_on_dtm"), F.lit(replay.FIRST_DAY)))
    raw = raw.withColumn("seen_from", first_day).where(F.col("seen_from") <= F.lit(replay.LAST_DAY))
    raw = raw.withColumn("first_seen", F.min("seen_from").over(Window.partitionBy("uuid")))
    frozen = keep_first(raw.where(F.col("seen_from") == F.col("first_seen")), ["uuid"], first_inserted())
    latest = standardize(keep_first(raw, ["uuid"], first_inserted())).select(
        "uuid", F.col("lokasi_standardized").alias("std"), F.col("is_pelanggan").alias("flag"))
    last = replay.RunStamp.scheduled(replay.LAST_DAY)
    out = frozen.join(latest, "uuid").withColumns({
        "lokasi_standardized": F.col("std"), "is_pelanggan": F.col("flag"),
        "etl_run_id": F.lit(last.run_id),
        "etl_loaded_at": F.lit(last.loaded_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")})
    return out.select(*schemas.SILVER.fieldNames())


def test_replay_equals_closed_form(spark, small_dir):
    got = replay.replay_daily_runs(spark, small_dir)
    assert normalized(got.collect()) == normalized(closed_form(spark, small_dir).collect())


def _tap(uuid, inserted, status, fare=3500, card="a"):
    row = {"uuid": uuid, "waktu_transaksi": dt.datetime(2025, 7, 1, 8), "no_body_var": "ABC12", "card_type_var": card,
           "fare_int": fare, "gate_in_boo": True, "status_var": status, "insert_on_dtm": inserted}
    return tuple(row.get(f.name) for f in schemas.BUS_TAPS.fields)


def test_summary_keeps_groups_that_lost_their_last_tap(spark):
    # Made-up taps: x succeeds until a timed copy that failed turns up on the third day; z turns up on the second.
    third = dt.datetime(2025, 7, 3, 9)
    bus = spark.createDataFrame([
        _tap("x", None, "S", card="lost"), _tap("x", third, "F", card="other"),
        _tap("y", dt.datetime(2025, 6, 1), "S", fare=None), _tap("z", dt.datetime(2025, 7, 2), "S", fare=2000),
        _tap("late", dt.datetime(2025, 7, 9), "S")], schemas.BUS_TAPS)
    shelter = spark.createDataFrame([], schemas.SHELTER_TAPS)
    days = replay.run_days(dt.date(2025, 7, 1), dt.date(2025, 7, 4))
    changes = replay.tap_changes(bus, shelter, days)
    got = {r["card_type_var"]: (r["jumlah_pelanggan"], r["total_amount"], r["etl_run_id"][11:21])
           for r in replay.summary_after(changes, days).collect()}
    assert got == {"lost": (1, 3500, "2025-07-02"), "a": (2, 2000, "2025-07-04")}
    states = [{r["uuid"]: r["is_pelanggan"] for r in replay.state_after(changes, days, run).collect()} for run in (0, 1, 2)]
    assert states == [{"x": True, "y": True}, {"x": True, "y": True, "z": True}, {"x": False, "y": True, "z": True}]


def test_visible_at():
    assert replay.next_midnight(dt.date(2025, 7, 31)) == dt.datetime(2025, 8, 1)
    assert len(replay.run_days()) == 37


def test_late_tap_update_matches_reference_sql(spark, small_dir):
    assert_same_rows(replay.late_tap_update(spark, small_dir), replay.LATE_TAP_UPDATE_SQL, small_dir)
