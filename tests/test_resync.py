"""Resynced taps and restated summaries against reference SQL and their laws."""

import pytest
from pyspark.sql import functions as F

from tapline.plans import loads, resync
from tapline.plans.cleaning import clean_batch
from tapline.plans.runs import DAILY_RUN
from tapline.sources.tables import Sources
from tests.oracle import assert_same_rows, normalized


@pytest.mark.parametrize("which", ["small", "odd"])
def test_resync(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    wh, log = resync._resynced(spark, folder, "resync-test")
    stored, batch, prior = wh.silver.read(), clean_batch(spark, folder), Sources(spark, folder).clean_taps_prior
    # The reference SQL knows no standard body numbers, so that column's changes are compared here.
    others = log.withColumn("changed_columns", F.btrim(F.regexp_replace("changed_columns", "(^|,)lokasi_standardized", ""), F.lit(",")))
    assert_same_rows(others.where("change != 'changed' or changed_columns != ''"), resync.RESYNC_CLEANED_TAPS_SQL, folder)
    other = batch.select("uuid", F.col("lokasi_standardized").alias("now"))
    moved = prior.join(other, "uuid").where(~F.col("now").eqNullSafe(F.col("lokasi_standardized"))).select("uuid")
    assert sorted(moved.collect()) == sorted(log.where("changed_columns like '%lokasi_standardized%'").select("uuid").collect())
    assert normalized(stored.drop(*resync.LINEAGE).collect()) == normalized(batch.drop(*resync.LINEAGE).collect())
    revenue = lambda taps: taps.where("is_pelanggan").agg(F.coalesce(F.sum("fare_int"), F.lit(0))).first()[0]
    assert revenue(prior) + (log.agg(F.sum("revenue_change")).first()[0] or 0) == revenue(batch)
    kept = stored.join(log, "uuid", "left_anti").select("uuid", *resync.LINEAGE)
    assert kept.exceptAll(prior.select("uuid", *resync.LINEAGE)).count() == 0
    assert stored.join(log.where("change != 'removed'"), "uuid").where(F.col("etl_run_id") != DAILY_RUN.run_id).count() == 0
    assert resync.resync_taps(wh, batch, DAILY_RUN).count() == 0


def test_restated_summaries(spark, small_dir):
    assert_same_rows(resync.restate_summaries(spark, small_dir), resync.RESTATE_SUMMARIES_SQL, small_dir)


def test_figures_without_taps_go(spark, small_dir):
    src = Sources(spark, small_dir)
    wh = loads.new_warehouse(spark, "restate-test")
    loads.adopt_prior_state(wh, src)
    day = wh.gold.read().agg(F.max("tanggal")).first()[0]
    resync.resync_taps(wh, wh.silver.read().where(F.col("tanggal") != day), DAILY_RUN)
    before = wh.gold.read()
    gone = resync.restate(wh, DAILY_RUN)
    assert gone.count() == before.where(F.col("tanggal") == day).count() > 0
    assert gone.where("taps_after is not null or amount_after is not null").count() == 0
    assert normalized(wh.gold.read().collect()) == normalized(before.where(F.col("tanggal") != day).collect())
