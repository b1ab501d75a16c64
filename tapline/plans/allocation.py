"""Route revenue: every successful tap on exactly one route or none, so that revenue adds up to the fares collected.

The route summary counts a tap on every route that its bus or shelter may stand
for. Here the roster row in force on the tap's day decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.operators.summaries import roll_up, successful, tap_cells
from tapline.plans import sqltext
from tapline.plans.cleaning import clean_batch
from tapline.plans.dimensions import clean_roster, clean_routes, clean_shelters
from tapline.sources.tables import Sources

LOCATION = ["sumber", "lokasi_var"]


def route_of_day(roster: DataFrame, shelters: DataFrame, routes: DataFrame) -> DataFrame:
    """(sumber, lokasi_var, tanggal, route): the first route, by code and then name, that a location had from a day on.

    ``tanggal`` is NULL for rows without a date, as all shelters are. Repeated
    lines collapse.
    """
    buses = roster.select(F.lit("BUS").alias("sumber"), F.col("bus_body_no").alias("lokasi_var"), F.col("tanggal_realisasi").alias("tanggal"),
                          F.col("rute_realisasi").alias("route_code"))
    stops = shelters.select(F.lit("HALTE").alias("sumber"), F.col("shelter_name_var").alias("lokasi_var"), F.lit(None).cast("date").alias("tanggal"),
                            F.col("corridor_code").alias("route_code"))
    name_last = F.struct("route_code", F.col("route_name").isNull().alias("unnamed"), "route_name")
    named = buses.unionByName(stops).where(F.col("lokasi_var").isNotNull())
    return named.join(routes, "route_code").groupBy(*LOCATION, "tanggal").agg(F.min(name_last).alias("route"))


def allocate(cells: DataFrame, assigned: DataFrame) -> DataFrame:
    """Give each cell of taps the route in force at its location on its day.

    That is the latest assignment up to the day, else the earliest after it, else
    one without a date; cells without a day take the first of all routes. Cells
    and assignments of a location are put in order of their days, so a location
    takes time in proportion to its days.
    """
    events = cells.withColumn("route", F.lit(None).cast(assigned.schema["route"].dataType)).withColumn("is_cell", F.lit(True)).unionByName(
        assigned.withColumn("is_cell", F.lit(False)), allowMissingColumns=True)
    place = Window.partitionBy(*LOCATION)
    in_order = place.orderBy(F.col("tanggal").asc_nulls_first(), "is_cell")
    dated = F.when(F.col("tanggal").isNotNull(), F.col("route"))
    before = F.last(dated, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(dated, ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    undated = F.min(F.when(F.col("tanggal").isNull(), F.col("route"))).over(place)
    found = F.when(F.col("tanggal").isNull(), F.min("route").over(place)).otherwise(F.coalesce(before, after, undated))
    return events.withColumn("found", found).where("is_cell").select(*cells.columns, "found.route_code", "found.route_name")


def route_revenue_allocation(spark: SparkSession, sources: str) -> DataFrame:
    """Taps and revenue per day, route and direction; taps without a route are counted under none."""
    src = Sources(spark, sources)
    assigned = route_of_day(clean_roster(src.bus_roster), clean_shelters(src.shelter_corridors), clean_routes(src.routes))
    cells = roll_up(tap_cells(successful(clean_batch(spark, sources))), ["tanggal", *LOCATION, "gate_in_boo"]).select(
        "tanggal", *LOCATION, "gate_in_boo", F.col("jumlah_pelanggan").alias("taps"), F.col("total_amount").alias("amount"))
    return roll_up(allocate(cells, assigned), ["tanggal", "route_code", "route_name", "gate_in_boo"])


TAP_ROUTES_SQL = f"""
SELECT * FROM (
  SELECT t.uuid, b.route_code, b.route_name,
    CASE WHEN t.tanggal IS NULL THEN 0 WHEN b.tanggal <= t.tanggal THEN 1 WHEN b.tanggal > t.tanggal THEN 2 ELSE 3 END AS choice,
    CASE WHEN t.tanggal IS NULL THEN 0 ELSE abs(date_diff('day', b.tanggal, t.tanggal)) END AS days_off
  FROM ({sqltext.successful_sql(sqltext.CLEAN_BATCH)}) t JOIN ({sqltext.ROUTE_BRIDGE}) b ON b.sumber = t.sumber AND b.lokasi_var = t.lokasi_var)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY choice, days_off, route_code, route_name NULLS LAST) = 1
"""
ROUTE_REVENUE_ALLOCATION_SQL = f"""
SELECT t.tanggal, c.route_code, c.route_name, t.gate_in_boo, count(*) AS jumlah_pelanggan, CAST(sum(t.fare_int) AS BIGINT) AS total_amount
FROM ({sqltext.successful_sql(sqltext.CLEAN_BATCH)}) t LEFT JOIN ({TAP_ROUTES_SQL}) c ON c.uuid IS NOT DISTINCT FROM t.uuid GROUP BY ALL
"""
