"""Ridership and revenue reports over one run's cleaned taps and its summaries.

Groupings are aggregated before any window, so windows only ever see
summary-sized rows (days x routes, days x shelters), never raw taps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.attribution import attribute
from tapline.operators.summaries import successful, summarize
from tapline.plans import sqltext
from tapline.plans.cleaning import clean_feeds
from tapline.plans.runs import DAILY_RUN
from tapline.plans.summaries import batch_lookups, by_route
from tapline.sources.tables import Sources


def successful_taps(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    return successful(clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN))


def route_summary(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    return by_route(successful(clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN)), batch_lookups(src))


def daily_totals(spark: SparkSession, sources: str) -> DataFrame:
    taps = successful_taps(spark, sources)
    return taps.groupBy("tanggal").agg(
        F.count(F.lit(1)).alias("taps"),
        F.count_if(F.col("sumber") == "BUS").alias("bus_taps"),
        F.count_if(F.col("sumber") == "HALTE").alias("shelter_taps"),
        F.sum("fare_int").cast("bigint").alias("total_amount"),
        F.countDistinct("card_number_var").alias("distinct_cards"),
    )


def hourly_profile(spark: SparkSession, sources: str) -> DataFrame:
    taps = successful_taps(spark, sources).where(F.col("waktu_transaksi").isNotNull())
    return taps.groupBy("sumber", F.hour("waktu_transaksi").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("taps"),
        F.count_if(F.col("gate_in_boo")).alias("tap_ins"),
        F.countDistinct("tanggal").alias("days"),
    )


def card_activity(spark: SparkSession, sources: str) -> DataFrame:
    """Per card; taps are first counted per card, day and card type, so no row is copied per distinct count."""
    taps = successful_taps(spark, sources).where(F.col("card_number_var").isNotNull())
    per_day = taps.groupBy("card_number_var", "tanggal", "card_type_var").agg(
        F.count(F.lit(1)).alias("taps"), F.sum("fare_int").alias("fare"),
        F.min("waktu_transaksi").alias("first_tap"), F.max("waktu_transaksi").alias("last_tap"))
    return per_day.groupBy("card_number_var").agg(
        F.sum("taps").alias("taps"),
        F.sum("fare").cast("bigint").alias("total_fare"),
        F.size(F.collect_set("tanggal")).cast("bigint").alias("active_days"),
        F.min("first_tap").alias("first_tap"),
        F.max("last_tap").alias("last_tap"),
        F.size(F.collect_set("card_type_var")).cast("bigint").alias("card_types"),
    )


def top_shelters_daily(spark: SparkSession, sources: str) -> DataFrame:
    taps = successful_taps(spark, sources).where(
        (F.col("sumber") == "HALTE") & F.col("tanggal").isNotNull() & F.col("lokasi_var").isNotNull()
    )
    per_shelter = taps.groupBy("tanggal", "lokasi_var").agg(
        F.count(F.lit(1)).alias("taps"), F.sum("fare_int").cast("bigint").alias("total_amount")
    )
    order = Window.partitionBy("tanggal").orderBy(F.col("taps").desc(), F.col("lokasi_var").asc())
    ranked = per_shelter.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= 5).select("tanggal", "rank", "lokasi_var", "taps", "total_amount")


def top_routes_by_revenue(spark: SparkSession, sources: str) -> DataFrame:
    per_route = route_summary(spark, sources).groupBy("route_code", "route_name").agg(
        F.sum("jumlah_pelanggan").cast("bigint").alias("taps"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("bigint").alias("total_amount"),
    )
    order = [F.col("total_amount").desc(), F.col("taps").desc(), F.col("route_code").asc(),
             F.col("route_name").asc_nulls_first()]
    top = per_route.orderBy(*order).limit(10)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "route_code", "route_name", "taps", "total_amount")


def route_days(spark: SparkSession, sources: str) -> DataFrame:
    return route_summary(spark, sources).groupBy("tanggal", "route_code", "route_name").agg(
        F.sum("jumlah_pelanggan").cast("bigint").alias("taps"),
        F.sum("total_amount").cast("bigint").alias("total_amount"),
    )


def route_daily_share(spark: SparkSession, sources: str) -> DataFrame:
    days = route_days(spark, sources)
    day_taps = F.sum("taps").over(Window.partitionBy("tanggal")).cast("bigint")
    return days.select("tanggal", "route_code", "route_name", "taps", day_taps.alias("day_taps")).withColumn(
        "share", (F.col("taps") / F.col("day_taps")).cast("double")
    )


def fare_mix_by_card_type(spark: SparkSession, sources: str) -> DataFrame:
    pairs = successful_taps(spark, sources).groupBy("card_type_var", "fare_int").agg(
        F.count(F.lit(1)).alias("taps")
    )
    per_type = Window.partitionBy("card_type_var")
    return pairs.withColumn("card_type_taps", F.sum("taps").over(per_type).cast("bigint")).withColumn(
        "share", (F.col("taps") / F.col("card_type_taps")).cast("double")
    )


def direction_balance_by_shelter(spark: SparkSession, sources: str) -> DataFrame:
    taps = successful_taps(spark, sources).where(F.col("sumber") == "HALTE")
    out = taps.groupBy("tanggal", "lokasi_var").agg(
        F.count_if(F.col("gate_in_boo")).alias("tap_ins"),
        F.count_if(~F.col("gate_in_boo")).alias("tap_outs"),
        F.count_if(F.col("gate_in_boo").isNull()).alias("unknown"),
    )
    return out.withColumn("net", (F.col("tap_ins") - F.col("tap_outs")).cast("bigint"))


def rolling_7day_ridership(spark: SparkSession, sources: str) -> DataFrame:
    """Trailing seven calendar days per route, as a range window over the day number."""
    days = route_days(spark, sources).where(F.col("tanggal").isNotNull())
    week = (Window.partitionBy("route_code", "route_name").orderBy(F.unix_date("tanggal"))
            .rangeBetween(-6, 0))
    return days.select(
        "tanggal", "route_code", "route_name",
        F.sum("taps").over(week).cast("bigint").alias("taps_7d"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).over(week).cast("bigint").alias("amount_7d"),
        F.count(F.lit(1)).over(week).cast("int").alias("days_present"),
    )


def card_type_day_over_day(spark: SparkSession, sources: str) -> DataFrame:
    taps = successful_taps(spark, sources)
    per_day = summarize(taps, schemas.CARD_TYPE_KEY).where(F.col("tanggal").isNotNull()).groupBy(
        "tanggal", "card_type_var"
    ).agg(F.sum("jumlah_pelanggan").cast("bigint").alias("taps"))
    prev = per_day.select(F.date_add("tanggal", 1).alias("p_tanggal"),
                          F.col("card_type_var").alias("p_card_type_var"), F.col("taps").alias("p_taps"))
    joined = per_day.join(
        prev, (per_day["tanggal"] == prev["p_tanggal"]) & per_day["card_type_var"].eqNullSafe(prev["p_card_type_var"]),
        "left",
    )
    return joined.select(
        "tanggal", "card_type_var", "taps",
        F.coalesce(F.col("p_taps"), F.lit(0)).cast("bigint").alias("prev_taps"),
        (F.col("taps") - F.coalesce(F.col("p_taps"), F.lit(0))).cast("bigint").alias("change"),
    )


# ---------------------------------------------------------------- approximate answers

def approx_distinct_cards_daily(spark: SparkSession, sources: str) -> DataFrame:
    """HyperLogLog++ estimate (1% standard error) per day and card type."""
    taps = successful_taps(spark, sources).where(F.col("card_number_var").isNotNull())
    return taps.groupBy("tanggal", "card_type_var").agg(
        F.approx_count_distinct("card_number_var", rsd=0.01).cast("double").alias("distinct_cards")
    )


def approx_distinct_cards_by_route(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    taps = successful(clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN)).where(
        F.col("card_number_var").isNotNull()
    )
    combos = attribute(taps, batch_lookups(src))
    return combos.groupBy("route_code", "route_name").agg(
        F.approx_count_distinct("card_number_var", rsd=0.01).cast("double").alias("distinct_cards")
    )


def approx_balance_quantiles(spark: SparkSession, sources: str) -> DataFrame:
    """Greenwald-Khanna quantiles with rank error of at most n/10000."""
    taps = successful_taps(spark, sources).where(F.col("balance_before_int").isNotNull())
    q = F.percentile_approx("balance_before_int", [0.5, 0.9, 0.99], 10000)
    out = taps.groupBy("card_type_var").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("card_type_var", "n", *[F.col("q")[i].cast("int").alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_cards(spark: SparkSession, sources: str, share: float = 0.001) -> DataFrame:
    """Cards with at least ``share`` of all successful taps, with estimated tap counts.

    One pass with a frequent-items sketch of bounded size. Its counts are off
    by less than a quarter of ``share``, so the cut at three quarters keeps
    every such card and none with less than half of it.
    """
    taps = successful_taps(spark, sources).where(F.col("card_number_var").isNotNull())
    sketch = F.expr(f"approx_top_k(card_number_var, {round(2 / share)}, {round(10 / share)})")
    found = taps.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top"))
    return found.select("total", F.inline("top").alias("card_number_var", "n")).where(
        F.col("n") >= F.lit(0.75 * share) * F.col("total")
    ).select("card_number_var", F.col("n").cast("double").alias("est_taps"))


# ---------------------------------------------------------------- reference SQL

_S = sqltext.successful_sql(sqltext.CLEAN_BATCH)
_ROUTE = f"""
SELECT tanggal, route_code, route_name, gate_in_boo, CAST(sum(jumlah_pelanggan) AS BIGINT) AS jumlah_pelanggan,
       CAST(sum(total_amount) AS BIGINT) AS total_amount
FROM ({sqltext.route_group_sql(_S)}) GROUP BY ALL
"""
_ROUTE_DAYS = f"""
SELECT tanggal, route_code, route_name, CAST(sum(jumlah_pelanggan) AS BIGINT) AS taps,
       CAST(sum(total_amount) AS BIGINT) AS total_amount
FROM ({_ROUTE}) GROUP BY tanggal, route_code, route_name
"""

DAILY_TOTALS_SQL = f"""
SELECT tanggal, count(*) AS taps, count(*) FILTER (WHERE sumber = 'BUS') AS bus_taps, count(*) FILTER (WHERE sumber = 'HALTE') AS shelter_taps,
       CAST(sum(fare_int) AS BIGINT) AS total_amount, count(DISTINCT card_number_var) AS distinct_cards
FROM ({_S}) GROUP BY tanggal
"""
HOURLY_PROFILE_SQL = f"""
SELECT sumber, CAST(hour(waktu_transaksi) AS INTEGER) AS hour, count(*) AS taps, count(*) FILTER (WHERE gate_in_boo) AS tap_ins,
       count(DISTINCT tanggal) AS days
FROM ({_S}) WHERE waktu_transaksi IS NOT NULL GROUP BY ALL
"""
CARD_ACTIVITY_SQL = f"""
SELECT card_number_var, count(*) AS taps, CAST(sum(fare_int) AS BIGINT) AS total_fare,
       count(DISTINCT tanggal) AS active_days, min(waktu_transaksi) AS first_tap, max(waktu_transaksi) AS last_tap,
       count(DISTINCT card_type_var) AS card_types
FROM ({_S}) WHERE card_number_var IS NOT NULL GROUP BY card_number_var
"""
TOP_SHELTERS_DAILY_SQL = f"""
SELECT tanggal, rank, lokasi_var, taps, total_amount FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tanggal ORDER BY taps DESC, lokasi_var ASC) AS INTEGER) AS rank
  FROM (SELECT tanggal, lokasi_var, count(*) AS taps, CAST(sum(fare_int) AS BIGINT) AS total_amount
        FROM ({_S}) WHERE sumber = 'HALTE' AND tanggal IS NOT NULL AND lokasi_var IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""
TOP_ROUTES_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, taps DESC, route_code ASC, route_name ASC NULLS FIRST) AS INTEGER) AS rank,
       route_code, route_name, taps, total_amount
FROM (SELECT route_code, route_name, CAST(sum(jumlah_pelanggan) AS BIGINT) AS taps,
             CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_amount FROM ({_ROUTE}) GROUP BY ALL)
ORDER BY rank LIMIT 10
"""
ROUTE_DAILY_SHARE_SQL = f"""
SELECT tanggal, route_code, route_name, taps, CAST(sum(taps) OVER (PARTITION BY tanggal) AS BIGINT) AS day_taps,
       taps / sum(taps) OVER (PARTITION BY tanggal) AS share
FROM ({_ROUTE_DAYS})
"""
FARE_MIX_BY_CARD_TYPE_SQL = f"""
SELECT card_type_var, fare_int, taps, CAST(sum(taps) OVER (PARTITION BY card_type_var) AS BIGINT) AS card_type_taps,
       taps / sum(taps) OVER (PARTITION BY card_type_var) AS share
FROM (SELECT card_type_var, fare_int, count(*) AS taps FROM ({_S}) GROUP BY ALL)
"""
DIRECTION_BALANCE_BY_SHELTER_SQL = f"""
SELECT tanggal, lokasi_var, count(*) FILTER (WHERE gate_in_boo) AS tap_ins, count(*) FILTER (WHERE NOT gate_in_boo) AS tap_outs,
       count(*) FILTER (WHERE gate_in_boo IS NULL) AS unknown, count(*) FILTER (WHERE gate_in_boo) - count(*) FILTER (WHERE NOT gate_in_boo) AS net
FROM ({_S}) WHERE sumber = 'HALTE' GROUP BY ALL
"""
ROLLING_7DAY_RIDERSHIP_SQL = f"""
SELECT a.tanggal, a.route_code, a.route_name, CAST(sum(b.taps) AS BIGINT) AS taps_7d,
       CAST(sum(coalesce(b.total_amount, 0)) AS BIGINT) AS amount_7d, CAST(count(*) AS INTEGER) AS days_present
FROM ({_ROUTE_DAYS}) a JOIN ({_ROUTE_DAYS}) b
  ON a.route_code = b.route_code AND a.route_name IS NOT DISTINCT FROM b.route_name
 AND b.tanggal BETWEEN a.tanggal - INTERVAL 6 DAY AND a.tanggal
WHERE a.tanggal IS NOT NULL AND b.tanggal IS NOT NULL
GROUP BY a.tanggal, a.route_code, a.route_name
"""
CARD_TYPE_DAY_OVER_DAY_SQL = f"""
WITH d AS (SELECT tanggal, card_type_var, count(*) AS taps FROM ({_S}) WHERE tanggal IS NOT NULL GROUP BY ALL)
SELECT a.tanggal, a.card_type_var, a.taps, CAST(coalesce(p.taps, 0) AS BIGINT) AS prev_taps,
       CAST(a.taps - coalesce(p.taps, 0) AS BIGINT) AS change
FROM d a LEFT JOIN d p ON p.tanggal = a.tanggal - INTERVAL 1 DAY AND p.card_type_var IS NOT DISTINCT FROM a.card_type_var
"""


# ---------------------------------------------------------------- further reports

def free_service_daily(spark: SparkSession, sources: str) -> DataFrame:
    """Per day and feed: successful taps, free-service taps, their share and their fares."""
    taps = successful_taps(spark, sources)
    out = taps.groupBy("tanggal", "sumber").agg(
        F.count(F.lit(1)).alias("taps"),
        F.count_if(F.col("free_service_boo")).alias("free_taps"),
        F.sum(F.when(F.col("free_service_boo"), F.col("fare_int"))).cast("bigint").alias("free_amount"),
    )
    return out.withColumn("free_share", (F.col("free_taps") / F.col("taps")).cast("double"))


def low_balance_cards(spark: SparkSession, sources: str) -> DataFrame:
    """Per day, cards whose last successful tap left less than the lowest non-zero fare of the day.

    The last tap per card and day is found with ``max_by`` (partially
    aggregated, so a heavy card is combined map-side); ties on the tap time
    take the lower balance.
    """
    taps = successful_taps(spark, sources).where(F.col("tanggal").isNotNull())
    per_card = taps.groupBy("tanggal", "card_number_var").agg(
        F.max_by("balance_after_int", F.when(
            F.col("waktu_transaksi").isNotNull() & F.col("balance_after_int").isNotNull(),
            F.struct(F.col("waktu_transaksi"), -F.col("balance_after_int").cast("bigint")))).alias("balance"),
        F.min(F.when(F.col("fare_int") > 0, F.col("fare_int"))).alias("lowest_fare"),
    )
    floor = per_card.groupBy("tanggal").agg(F.min("lowest_fare").alias("lowest_fare"))
    return per_card.drop("lowest_fare").join(floor, "tanggal").where(
        F.col("card_number_var").isNotNull() & (F.col("balance") < F.col("lowest_fare"))
    ).select("tanggal", "card_number_var", "balance", "lowest_fare")


FREE_SERVICE_DAILY_SQL = f"""
SELECT tanggal, sumber, count(*) AS taps, count(*) FILTER (WHERE free_service_boo) AS free_taps,
       CAST(sum(CASE WHEN free_service_boo THEN fare_int END) AS BIGINT) AS free_amount,
       (count(*) FILTER (WHERE free_service_boo)) / count(*) AS free_share
FROM ({_S}) GROUP BY tanggal, sumber
"""
LOW_BALANCE_CARDS_SQL = f"""
WITH t AS (SELECT * FROM ({_S}) WHERE tanggal IS NOT NULL),
last AS (SELECT tanggal, card_number_var, balance_after_int AS balance FROM (
  SELECT *, row_number() OVER (PARTITION BY tanggal, card_number_var ORDER BY waktu_transaksi DESC, balance_after_int ASC) AS rn
  FROM t WHERE card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL AND balance_after_int IS NOT NULL)
  WHERE rn = 1),
low AS (SELECT tanggal, min(fare_int) AS lowest_fare FROM t WHERE fare_int > 0 GROUP BY tanggal)
SELECT l.tanggal, l.card_number_var, l.balance, w.lowest_fare
FROM last l JOIN low w ON w.tanggal = l.tanggal WHERE l.balance < w.lowest_fare
"""
