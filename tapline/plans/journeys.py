"""What consecutive taps of a card tell: trips between shelters, and money that moved between taps.

Taps are put in order per card and day, so the taps of a heavy card spread over
its days. Where a pair of taps spans midnight, one row per card and day is
enough to join the last tap of a day to the first of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.operators.summaries import successful
from tapline.plans import sqltext
from tapline.plans.cleaning import clean_batch

CARD_DAY = ["card_number_var", "tanggal"]


def _timed(taps: DataFrame) -> DataFrame:
    return taps.where(F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull())


def _second_of_day(time: Column) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time).cast("double")


def trips(taps: DataFrame) -> DataFrame:
    """(origin, destination, minutes): a tap into a shelter whose card's next tap is out of a shelter on the same day.

    At equal times taps in come first, then taps out, then those without a
    direction. Any other tap in between breaks the trip.
    """
    direction = F.when(F.col("gate_in_boo"), 0).when(~F.col("gate_in_boo"), 1).otherwise(2)
    order = Window.partitionBy(*CARD_DAY).orderBy("waktu_transaksi", direction, "uuid")
    tap = F.struct("sumber", "gate_in_boo", "lokasi_var", "waktu_transaksi")
    paired = _timed(taps).select(tap.alias("start"), F.lead(tap).over(order).alias("end"))
    at_shelters = (F.col("start.sumber") == "HALTE") & (F.col("end.sumber") == "HALTE")
    return paired.where(at_shelters & F.col("start.gate_in_boo") & ~F.col("end.gate_in_boo")).select(
        F.col("start.lokasi_var").alias("origin"), F.col("end.lokasi_var").alias("destination"),
        ((_second_of_day(F.col("end.waktu_transaksi")) - _second_of_day(F.col("start.waktu_transaksi"))) / 60).alias("minutes"),
    ).where(F.col("origin").isNotNull() & F.col("destination").isNotNull())


def shelter_trip_matrix(spark: SparkSession, sources: str) -> DataFrame:
    """Trips and their mean duration for every pair of shelters."""
    return trips(successful(clean_batch(spark, sources))).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("minutes").alias("avg_minutes"))


def balance_gaps(taps: DataFrame) -> DataFrame:
    """Per day of the later tap, how card balances moved between a tap and the one before it.

    A balance that rose was topped up; one that fell was spent on taps that
    never arrived. A gap with an unknown balance counts as such.
    """
    order = Window.partitionBy(*CARD_DAY).orderBy("waktu_transaksi", "uuid")
    left = F.struct(F.col("balance_after_int").cast("bigint").alias("left"))
    found = F.col("balance_before_int").cast("bigint")
    within = _timed(taps).select(*CARD_DAY, "waktu_transaksi", "uuid", found.alias("found"), left.alias("own"), F.lag(left).over(order).alias("earlier"))

    def measures(earlier: Column, balance: Column) -> dict[str, Column]:
        gap = F.when(earlier.isNotNull(), balance - earlier["left"])
        return {"pairs": earlier.isNotNull().cast("int"), "unknown": (earlier.isNotNull() & gap.isNull()).cast("int"),
                "top_ups": F.coalesce((gap > 0).cast("int"), F.lit(0)), "top_up_amount": F.coalesce(F.greatest(gap, F.lit(0)), F.lit(0)),
                "missing": F.coalesce((gap < 0).cast("int"), F.lit(0)), "missing_amount": F.coalesce(F.greatest(-gap, F.lit(0)), F.lit(0))}

    names, at = list(measures(F.col("earlier"), F.col("found"))), F.struct("waktu_transaksi", "uuid")
    days = within.groupBy(*CARD_DAY).agg(
        *[F.sum(c).alias(name) for name, c in measures(F.col("earlier"), F.col("found")).items()],
        F.min_by(F.struct("found"), at).alias("first"), F.max_by("own", at).alias("last"))
    overnight = F.lag("last").over(Window.partitionBy("card_number_var").orderBy("tanggal"))
    joined = days.withColumn("earlier", overnight)
    rows = joined.select("tanggal", *[(F.col(n) + c).alias(n) for n, c in measures(F.col("earlier"), F.col("first.found")).items()])
    return rows.groupBy("tanggal").agg(*[F.sum(n).cast("bigint").alias(n) for n in names]).where("pairs > 0")


def card_balance_gaps(spark: SparkSession, sources: str) -> DataFrame:
    """Money loaded onto and missing from cards between taps, per day; failed taps count too."""
    return balance_gaps(clean_batch(spark, sources))


SHELTER_TRIP_MATRIX_SQL = f"""
SELECT lokasi_var AS origin, next_place AS destination, count(*) AS trips, avg(date_diff('microsecond', waktu_transaksi, next_time) / 60e6) AS avg_minutes
FROM (SELECT *, lead(lokasi_var) OVER w AS next_place, lead(waktu_transaksi) OVER w AS next_time, lead(tanggal) OVER w AS next_day,
             lead(sumber) OVER w AS next_feed, lead(gate_in_boo) OVER w AS next_in
      FROM ({sqltext.successful_sql(sqltext.CLEAN_BATCH)}) WHERE card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL
      WINDOW w AS (PARTITION BY card_number_var
                   ORDER BY waktu_transaksi, CASE WHEN gate_in_boo THEN 0 WHEN NOT gate_in_boo THEN 1 ELSE 2 END, uuid))
WHERE gate_in_boo AND NOT next_in AND sumber = 'HALTE' AND next_feed = 'HALTE' AND next_day = tanggal
  AND lokasi_var IS NOT NULL AND next_place IS NOT NULL
GROUP BY ALL
"""
CARD_BALANCE_GAPS_SQL = f"""
SELECT tanggal, count(*) AS pairs, count(*) FILTER (WHERE gap IS NULL) AS unknown,
  count(*) FILTER (WHERE gap > 0) AS top_ups, CAST(coalesce(sum(gap) FILTER (WHERE gap > 0), 0) AS BIGINT) AS top_up_amount,
  count(*) FILTER (WHERE gap < 0) AS missing, CAST(coalesce(-sum(gap) FILTER (WHERE gap < 0), 0) AS BIGINT) AS missing_amount
FROM (SELECT tanggal, CAST(balance_before_int AS BIGINT) - lag(balance_after_int) OVER w AS gap, row_number() OVER w AS place
      FROM ({sqltext.CLEAN_BATCH}) WHERE card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL
      WINDOW w AS (PARTITION BY card_number_var ORDER BY waktu_transaksi, uuid))
WHERE place > 1 GROUP BY tanggal
"""
