"""Taps that follow each other closely: changes between routes, and the busiest minutes of shelters.

Both look a fixed time ahead of a tap. Time is cut into slots of that length, and
every tap is also shown to the slot before its own. A slot then holds all that its
taps can see, so a busy card or shelter is spread over its slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.operators.summaries import successful
from tapline.plans import sqltext
from tapline.plans.allocation import LOCATION, TAP_ROUTES_SQL, allocate, route_of_day
from tapline.plans.cleaning import clean_batch
from tapline.plans.dimensions import clean_roster, clean_routes, clean_shelters
from tapline.sources.tables import Sources

MINUTE = 60_000_000
TRANSFER, PEAK = 60 * MINUTE, 15 * MINUTE


def _microseconds(time: Column) -> Column:
    """Wall-clock time as a whole number, whatever the session's time zone."""
    seconds = F.unix_date(time.cast("date")).cast("bigint") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def _with_slots(rows: DataFrame, length: int) -> DataFrame:
    """Every row once in its own slot (``own``) and once in the slot before."""
    timed = rows.withColumn("at", _microseconds(F.col("waktu_transaksi")))
    slot = F.floor(F.col("at") / length)
    shown = [F.struct((slot - back).alias("slot"), F.lit(back == 0).alias("own")) for back in (0, 1)]
    return timed.select("*", F.inline(F.array(*shown)))


def transfers(taps: DataFrame) -> DataFrame:
    """(from_route, to_route, minutes): a card's tap-in and its next one within an hour, on another route.

    A tap-in without a route is still the next one, so it breaks the transfer.
    """
    tap = F.struct("at", "route_code")
    order = Window.partitionBy("card_number_var", "slot").orderBy("at", "uuid")
    slots = _with_slots(taps.where(F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull() & F.col("gate_in_boo")), TRANSFER)
    pairs = slots.select("own", tap.alias("start"), F.lead(tap).over(order).alias("next"))
    gap = F.col("next.at") - F.col("start.at")
    return pairs.where(F.col("own") & (gap <= TRANSFER) & (F.col("start.route_code") != F.col("next.route_code"))).select(
        F.col("start.route_code").alias("from_route"), F.col("next.route_code").alias("to_route"), (gap / MINUTE).alias("minutes"))


def route_transfer_matrix(spark: SparkSession, sources: str) -> DataFrame:
    """Changes between routes by the same card within an hour, and the mean time between the two taps."""
    src = Sources(spark, sources)
    taps = successful(clean_batch(spark, sources)).select("uuid", "card_number_var", "waktu_transaksi", "gate_in_boo", "tanggal", *LOCATION)
    assigned = route_of_day(clean_roster(src.bus_roster), clean_shelters(src.shelter_corridors), clean_routes(src.routes))
    places = allocate(taps.select("tanggal", *LOCATION).distinct(), assigned).drop("route_name")
    return transfers(taps.join(places, ["tanggal", *LOCATION], "left")).groupBy("from_route", "to_route").agg(
        F.count(F.lit(1)).alias("transfers"), F.avg("minutes").alias("avg_minutes"))


def peaks(taps: DataFrame) -> DataFrame:
    """Per day and location: its taps, the most taps in any fifteen minutes of the day, and when the first such time begins."""
    place = ["tanggal", "lokasi_var"]
    times = taps.where(F.col("waktu_transaksi").isNotNull() & F.col("lokasi_var").isNotNull()).groupBy(*place, "waktu_transaksi").agg(
        F.count(F.lit(1)).alias("taps"))
    ahead = Window.partitionBy(*place, "slot").orderBy("at").rangeBetween(0, PEAK - 1)
    starts = _with_slots(times, PEAK).withColumn("held", F.sum("taps").over(ahead)).where("own")
    best = F.max_by(F.struct("held", "waktu_transaksi"), F.struct("held", -F.col("at")))
    return starts.groupBy(*place).agg(F.sum("taps").alias("taps"), best.alias("best")).select(
        *place, "taps", F.col("best.held").alias("peak_taps"), F.col("best.waktu_transaksi").alias("peak_start"))


def shelter_peak_demand(spark: SparkSession, sources: str) -> DataFrame:
    """The busiest fifteen minutes of every shelter and day."""
    return peaks(successful(clean_batch(spark, sources)).where(F.col("sumber") == "HALTE"))


_S = sqltext.successful_sql(sqltext.CLEAN_BATCH)
ROUTE_TRANSFER_MATRIX_SQL = f"""
SELECT route_code AS from_route, next_route AS to_route, count(*) AS transfers, avg(date_diff('microsecond', waktu_transaksi, next_time) / 60e6) AS avg_minutes
FROM (SELECT route_code, waktu_transaksi, lead(route_code) OVER w AS next_route, lead(waktu_transaksi) OVER w AS next_time
      FROM ({_S}) t LEFT JOIN ({TAP_ROUTES_SQL}) r ON r.uuid = t.uuid
      WHERE gate_in_boo AND card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL
      WINDOW w AS (PARTITION BY card_number_var ORDER BY waktu_transaksi, t.uuid))
WHERE route_code <> next_route AND next_time <= waktu_transaksi + INTERVAL 60 MINUTE
GROUP BY ALL
"""
SHELTER_PEAK_DEMAND_SQL = f"""
SELECT tanggal, lokasi_var, count(*) AS taps, max(held) AS peak_taps, arg_min(waktu_transaksi, (-held, waktu_transaksi)) AS peak_start
FROM (SELECT *, count(*) OVER (PARTITION BY tanggal, lokasi_var ORDER BY waktu_transaksi
                               RANGE BETWEEN CURRENT ROW AND INTERVAL 899999999 MICROSECOND FOLLOWING) AS held
      FROM ({_S}) WHERE sumber = 'HALTE' AND waktu_transaksi IS NOT NULL AND lokasi_var IS NOT NULL)
GROUP BY tanggal, lokasi_var
"""
