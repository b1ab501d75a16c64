"""Models: held-out failures, a forecast that beats the mean, and a planted odd tap."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tapline.plans import models


def test_failure_model_finds_held_out_failures(spark):
    # Made-up taps: the reader at "gate 3" fails nine times in ten, the others once in twenty.
    rows = [(f"tap-{i}", "HALTE", f"gate {i % 10}", "a", "true", "3500", str(i % 24),
             float(i % 100 < 90 if i % 10 == 3 else i % 20 == 0), i % 7 > 0) for i in range(4000)]
    examples = spark.createDataFrame(rows, "uuid string, sumber string, lokasi_var string, card_type_var string, direction string, "
                                           "fare_level string, hour string, label double, is_train boolean")
    scored = models.score_failures(models._written(examples, spark.newSession(), "examples"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_failed").evaluate(scored)
    found = scored.where("label = 1").agg(F.avg("predicted")).first()[0]
    assert auc > 0.75 and found > 0.6


def test_failure_model_scores_each_held_out_tap(spark, odd_dir):
    scored = models.tap_failure_model(spark, odd_dir)
    assert scored.count() > 0
    assert scored.where("p_failed IS NULL OR p_failed < 0 OR p_failed > 1").count() == 0


def test_forecast_beats_the_mean_on_a_held_out_week(spark):
    # Made-up route days: busy working days, quiet weekends, none on Sundays, slowly growing.
    start = dt.date(2024, 1, 1)
    days = [(start + dt.timedelta(days=i), "R1", None, (1000 + 5 * i) // (1 if i % 7 < 5 else 4)) for i in range(69) if i % 7 != 6]
    frame = spark.createDataFrame(days, "tanggal date, route_code string, route_name string, taps bigint")
    last_week = start + dt.timedelta(days=61)
    known, held_out = frame.where(F.col("tanggal") <= last_week), {d: n for d, _, _, n in days if d > last_week}
    forecast = {r["tanggal"]: r["forecast_taps"] for r in models.forecast_days(known).collect()}
    assert sorted(forecast) == [last_week + dt.timedelta(days=i) for i in range(1, 8)]
    mean = sum(n for d, _, _, n in days if d <= last_week) / 62

    def error(guess):
        return sum(abs(guess(d) - held_out.get(d, 0)) for d in forecast)

    assert error(forecast.get) < 0.5 * error(lambda d: mean)


def test_forecast_covers_a_week_per_route(spark, small_dir):
    fc = models.ridership_forecast(spark, small_dir)
    per_route = fc.groupBy("route_code", "route_name").agg(F.count(F.lit(1)).alias("n"), F.sum("forecast_taps").alias("taps"))
    assert per_route.count() > 0 and per_route.where("n != 7 OR taps <= 0").count() == 0


def test_odd_tap_ranks_first_and_a_hot_card_is_split(spark):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    session = spark.newSession()
    for name, value in low.items():
        session.conf.set(name, value)
    # Made-up taps: one card holds most of them, and one tap of another card loses 50,000.
    taps = session.range(0, 60000, 1, 8).select(
        F.concat(F.lit("tap-"), "id").alias("uuid"),
        F.when(F.col("id") % 10 < 9, "hot").otherwise(F.concat(F.lit("card-"), F.col("id") % 500)).alias("card_number_var"),
        F.lit(dt.date(2024, 1, 1)).alias("tanggal"), F.when(F.col("id") == 19, 50000).otherwise(F.lit(0)).cast("bigint").alias("movement"))
    scored = models.score_movements(models._written(taps, session, "taps"))
    placed = models._written(scored.withColumn("part", F.spark_partition_id()), session, "scored")
    assert placed.where("card_number_var = 'hot'").select("part").distinct().count() > 1
    assert scored.count() == 60000
    assert scored.orderBy(F.col("score").desc()).first()["uuid"] == "tap-19"
