"""Models over taps: failure prediction, a ridership forecast and balance-anomaly scores."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.operators.summaries import successful
from tapline.plans.cleaning import clean_feeds, stack_feeds
from tapline.plans.reports import route_days
from tapline.plans.runs import DAILY_RUN
from tapline.session import fresh_folder
from tapline.sources.tables import Sources

FAILURE_FEATURES = ["sumber", "lokasi_var", "card_type_var", "fare_level", "direction", "hour"]


def _written(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back by ``spark``."""
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def failure_examples(raw: DataFrame) -> DataFrame:
    """One example per feed row: label 1.0 when the tap failed (status not exactly 'S').

    All copies of a tap fall on the same side of the split.
    """
    return raw.select(
        "uuid", "sumber", "lokasi_var", "card_type_var",
        F.col("gate_in_boo").cast("string").alias("direction"),
        F.col("fare_int").cast("string").alias("fare_level"),
        F.hour("waktu_transaksi").cast("string").alias("hour"),
        F.when(F.col("status_var") == F.lit("S"), 0.0).otherwise(1.0).alias("label"),
        (F.pmod(F.xxhash64("uuid"), F.lit(10)) < 8).alias("is_train"),
    )


def score_failures(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training examples and score the others.

    Failures are rare, so both classes get the same total weight; a tap is
    predicted to fail when that makes failure the likelier class. Categories
    are as many as the network has locations, card types and fares. Without
    both classes to learn from, nothing is scored.
    """
    # The encoder takes no empty category, so every value carries its column's name.
    examples = examples.withColumns({f"{c}_value": F.concat(F.lit(f"{c}="), c) for c in FAILURE_FEATURES})
    train = examples.where("is_train")
    share = train.agg(F.avg("label")).first()[0]
    out = ["uuid", "sumber", "label", "p_failed", "predicted"]
    if not share or share == 1.0:
        return examples.where("false").withColumns({"p_failed": F.lit(0.0), "predicted": F.lit(0.0)}).select(out)
    weight = F.when(F.col("label") == 1.0, 0.5 / share).otherwise(0.5 / (1 - share))
    values, indexed, encoded = [f"{c}_value" for c in FAILURE_FEATURES], [f"{c}_index" for c in FAILURE_FEATURES], [f"{c}_vector" for c in FAILURE_FEATURES]
    model = Pipeline(stages=[
        StringIndexer(inputCols=values, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(maxIter=30, regParam=0.001, weightCol="weight"),
    ]).fit(train.withColumn("weight", weight))
    scored = model.transform(examples.where("NOT is_train").withColumn("weight", F.lit(1.0)))
    return scored.withColumn("p_failed", vector_to_array("probability")[1]).withColumnRenamed("prediction", "predicted").select(out)


def tap_failure_model(spark: SparkSession, sources: str) -> DataFrame:
    """Held-out taps with the probability that they fail, the prediction and what happened.

    Training and scoring run in a sibling session (same cluster): model
    closures capture session state, and a session that has recorded write
    observations cannot be serialised into them.
    """
    src = Sources(spark.newSession(), sources)
    return _written(score_failures(failure_examples(stack_feeds(src.bus_taps, src.shelter_taps))), spark, "failure_scores")


#: A day with less than this share of its weekday's usual taps counts as a day without service.
LEAST_SERVICE = 0.1
#: Expected taps on a weekday at which a route's own pattern weighs as much as the network's.
PATTERN_TAPS = 200


def forecast_days(days: DataFrame, horizon: int = 7, half_life_weeks: float = 4.0, until: dt.date | None = None) -> DataFrame:
    """Per route, expected taps for each of the ``horizon`` days after the last one in ``days``, or after ``until``.

    A route's mean per day times the weekday's share in the whole network, drawn
    towards the route's own taps on that weekday the more of them there are.
    Days without taps count as zero, days on which hardly anything ran are left
    out. A week's weight halves every ``half_life_weeks``.
    """
    first, last = days.agg(F.min("tanggal"), F.max("tanggal")).first()
    if last is None:
        return days.select("route_code", "route_name", "tanggal", F.lit(0.0).alias("forecast_taps")).where("false")
    last = until or last
    one, weekday = days.sparkSession.range(1), F.dayofweek("tanggal").alias("weekday")

    def calendar(start: dt.date, end: dt.date) -> DataFrame:
        return one.select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("tanggal")).select("tanggal", weekday)

    per_day = calendar(first, last).join(days.groupBy("tanggal").agg(F.sum("taps").alias("all_taps")), "tanggal", "left").fillna(0, ["all_taps"])
    usual = F.percentile("all_taps", F.lit(0.5)).over(Window.partitionBy("weekday"))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), F.col("tanggal")) / F.lit(7 * half_life_weeks))
    served = per_day.withColumn("usual", usual).where(F.col("all_taps") >= LEAST_SERVICE * F.col("usual")).withColumn("weight", weight)
    weekdays = served.groupBy("weekday").agg(F.sum("weight").alias("days"), F.sum(F.col("weight") * F.col("all_taps")).alias("network"))
    whole = served.agg(F.sum("weight").alias("all_days"), F.sum(F.col("weight") * F.col("all_taps")).alias("all_network"))

    route = ["route_code", "route_name"]
    own = days.join(served.select("tanggal", "weekday", "weight"), "tanggal").groupBy(*route, "weekday").agg(F.sum(F.col("taps") * F.col("weight")).alias("own"))
    listed = days.select(*route).distinct().withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
    known = listed.join(own, [listed[c].eqNullSafe(own[c]) for c in [*route, "weekday"]], "left").select(
        *[listed[c] for c in [*route, "weekday"]], F.coalesce("own", F.lit(0.0)).alias("own"))
    known = known.withColumn("every", F.sum("own").over(Window.partitionBy(*route)))
    ahead = calendar(last + dt.timedelta(days=1), last + dt.timedelta(days=horizon)).join(weekdays, "weekday", "left").join(F.broadcast(whole))
    share = F.coalesce(F.try_divide(F.col("network") / F.col("days"), F.col("all_network") / F.col("all_days")), F.lit(1.0))
    expected = F.col("every") / F.col("all_days") * share
    seen = F.coalesce("days", F.lit(0.0)) * expected
    return known.join(ahead, "weekday").select(
        *route, "tanggal", F.coalesce(expected * (F.col("own") + PATTERN_TAPS) / (seen + PATTERN_TAPS), F.lit(0.0)).alias("forecast_taps"))


def ridership_forecast(spark: SparkSession, sources: str) -> DataFrame:
    """Expected successful taps per route for each day of the week after the data ends."""
    days = route_days(spark, sources).where(F.col("tanggal").isNotNull())
    return forecast_days(_written(days, spark, "route_days"))


def backtest(days: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast the last ``horizon`` days from those before them, beside each route's plain daily average.

    One row per held-out day and route found anywhere in ``days``, a stored table
    of ``tanggal``, ``route_code``, ``route_name`` and ``taps``.
    """
    first, last = days.agg(F.min("tanggal"), F.max("tanggal")).first()
    if last is None:
        return days.select("tanggal", "route_code", "route_name", F.col("taps").alias("actual_taps"), F.lit(0.0).alias("average_taps"),
                           F.lit(0.0).alias("forecast_taps"))
    until = last - dt.timedelta(days=horizon)
    known = days.where(F.col("tanggal") <= F.lit(until))
    route = ["route_code", "route_name"]
    rows = days.select(*route).distinct().withColumn("tanggal", F.explode(F.sequence(F.lit(until + dt.timedelta(days=1)), F.lit(last))))
    n_days = max((until - first).days + 1, 1)
    added = {
        "actual_taps": days.where(F.col("tanggal") > F.lit(until)),
        "average_taps": known.groupBy(*route).agg((F.sum("taps") / n_days).alias("taps")),
        "forecast_taps": forecast_days(known, horizon, until=until).withColumnRenamed("forecast_taps", "taps"),
    }
    for name, found in added.items():
        keys = [c for c in ("tanggal", *route) if c in found.columns]
        found = found.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("taps").alias(name))
        rows = rows.join(found, [rows[k].eqNullSafe(found[f"of_{k}"]) for k in keys], "left").drop(*[f"of_{k}" for k in keys])
    return rows.select("tanggal", *route, F.coalesce("actual_taps", F.lit(0)).cast("bigint").alias("actual_taps"),
                       *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("average_taps", "forecast_taps")])


def route_day_forecast_backtest(spark: SparkSession, sources: str) -> DataFrame:
    """The ridership forecast for the last week of the data, made without it, beside what happened."""
    days = route_days(spark, sources).where(F.col("tanggal").isNotNull())
    return backtest(_written(days, spark, "route_days"))


def score_movements(taps: DataFrame) -> DataFrame:
    """Score taps by how far their balance ``movement`` departs from their card's usual one.

    Taps and per-card statistics are both stored tables, so their join has
    nothing between shuffle and join and adaptive execution can split the taps
    of a hot card over several tasks.
    """
    spark = taps.sparkSession
    per_card = _written(taps.groupBy("card_number_var").agg(
        F.count(F.lit(1)).alias("card_taps"), F.avg("movement").alias("card_mean"),
        F.coalesce(F.stddev_pop("movement"), F.lit(0.0)).alias("card_std"),
    ), spark, "card_movements")
    unusual = F.abs(F.col("movement") - F.col("card_mean")) / (F.col("card_std") + F.lit(1.0))
    return taps.join(per_card, "card_number_var").select(
        "uuid", "card_number_var", "tanggal", "movement", "card_taps", "card_mean", "card_std",
        (unusual + F.abs(F.col("movement")) / F.lit(1000.0)).alias("score"))


def balance_anomaly_scores(spark: SparkSession, sources: str) -> DataFrame:
    """Every successful tap with a score of how unusual its balance movement is for the card.

    The movement is balance before minus fare minus balance after, so zero when
    the books balance. The feeds are cleaned once.
    """
    src = Sources(spark, sources)
    movement = F.col("balance_before_int").cast("bigint") - F.col("fare_int") - F.col("balance_after_int")
    taps = successful(clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN)).select(
        "uuid", "card_number_var", "tanggal", movement.alias("movement"))
    return score_movements(_written(taps.where("card_number_var IS NOT NULL AND movement IS NOT NULL"), spark, "tap_movements"))
