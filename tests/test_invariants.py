"""Invariants of the stored summaries, and independence from input order and partitioning."""

from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.summaries import successful, summarize
from tapline.plans import loads
from tapline.plans.cleaning import clean_feeds
from tapline.plans.summaries import batch_lookups, by_route
from tapline.sources.tables import Sources
from tests.oracle import normalized


def test_stored_summaries_hold_their_invariants(spark, small_dir):
    gold = loads.build_gold(spark, small_dir)
    recon = loads.summary_reconciliation(spark, small_dir)
    assert recon.where(~F.col("card_fare_agree")).count() == 0
    fares = gold.where((F.col("summary") == "fare") & F.col("fare_int").isNotNull())
    assert fares.where(F.col("total_amount") != F.col("fare_int") * F.col("jumlah_pelanggan")).count() == 0
    assert gold.groupBy(*schemas.GOLD_KEY).count().where("count > 1").count() == 0


def test_results_ignore_input_order_and_partitioning(spark, small_dir):
    src = Sources(spark, small_dir)
    plain = clean_feeds(src.bus_taps, src.shelter_taps)
    shuffled = clean_feeds(src.bus_taps.repartition(7).orderBy(F.rand(3)), src.shelter_taps.repartition(3))
    assert normalized(plain.collect()) == normalized(shuffled.collect())
    lookups = batch_lookups(src)
    a = by_route(successful(plain), lookups)
    b = by_route(successful(shuffled.repartition(5, "lokasi_var")), lookups)
    assert normalized(a.collect()) == normalized(b.collect())
    assert normalized(summarize(successful(plain), schemas.FARE_KEY).collect()) == normalized(
        summarize(successful(shuffled), schemas.FARE_KEY).collect())
