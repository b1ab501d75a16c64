"""Streaming jobs: several batches in mixed order and a restart give the batch results."""

from pyspark.sql import functions as F

from tapline.plans import cleaning, summaries
from tapline.session import fresh_folder
from tapline.sources.tables import Sources
from tapline.streaming import jobs
from tapline.streaming.feeds import tap_stream
from tapline.streaming.kept import KeptTaps, run_kept_stream
from tapline.streaming.landing import land_stream, read_landed
from tests.oracle import normalized


def _split(df, folder, parts, key, salt=""):
    """Write ``df`` as ``parts`` files under ``folder``, rows spread by a salted hash of ``key``."""
    bucket = F.abs(F.xxhash64(F.lit(salt), key)) % parts
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _stage(spark, root, first, last):
    """Copy split files ``first`` to ``last - 1`` of each feed into the watched folders."""
    for feed in ("bus", "shelter"):
        for i in range(first, last):
            spark.read.parquet(f"{root}/split_{feed}/part{i}").write.mode("overwrite").parquet(f"{root}/{feed}/p{i}")


def test_dedup_and_summary_survive_restart(spark, small_dir):
    src = Sources(spark, small_dir)
    root = fresh_folder(spark, "stream-test")
    # Different salts put the two copies of a uuid in different batches, in either order.
    _split(src.bus_taps, f"{root}/split_bus", 3, F.col("uuid"), salt="bus")
    _split(src.shelter_taps, f"{root}/split_shelter", 3, F.col("uuid"), salt="shelter")
    state = fresh_folder(spark, "stream-state")
    sink = KeptTaps(spark, state, [jobs.card_type_state(spark, state), jobs.route_state(spark, state, small_dir)])
    for first, last in ((0, 1), (1, 3)):
        _stage(spark, root, first, last)
        stream = tap_stream(spark, f"{root}/bus/*", f"{root}/shelter/*", files_per_trigger=1)
        run_kept_stream(spark, stream, sink, f"{state}/checkpoint")
    want = cleaning.clean_batch(spark, small_dir).drop("etl_run_id", "etl_loaded_at")
    assert normalized(sink.result().collect()) == normalized(want.collect())
    card = summaries.summary_by_card_type(spark, small_dir).drop("etl_run_id", "etl_loaded_at")
    assert normalized(sink.summaries[0].table.read().collect()) == normalized(card.collect())
    route = summaries.summary_by_route(spark, small_dir).drop("etl_run_id", "etl_loaded_at")
    assert normalized(sink.summaries[1].table.read().collect()) == normalized(route.collect())


def test_landing_exactly_once_across_restart(spark, small_dir):
    src = Sources(spark, small_dir)
    root = fresh_folder(spark, "land-test")
    _split(src.bus_taps, f"{root}/split_bus", 2, F.col("uuid"))
    _split(src.shelter_taps, f"{root}/split_shelter", 2, F.col("uuid"))
    for first, last in ((0, 1), (1, 2), (2, 2)):
        _stage(spark, root, first, last)
        land_stream(spark, f"{root}/bus/*", f"{root}/shelter/*", f"{root}/out", f"{root}/cp")
    landed = read_landed(spark, f"{root}/out")
    assert landed.count() == src.bus_taps.count() + src.shelter_taps.count()
    assert landed.groupBy("uuid", "sumber").count().where("count > 1").count() == 0


def test_failed_rate_matches_batch(spark, small_dir):
    got = jobs.stream_failed_tap_rate(spark, small_dir)
    want = jobs.failed_rate_stream(Sources(spark, small_dir).shelter_taps)
    assert normalized(got.collect()) == normalized(want.collect())
