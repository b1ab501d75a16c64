"""Daily summaries of one run's cleaned taps: by card type, by fare and by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.attribution import RouteLookups, attribute, route_lookups
from tapline.operators.conform import stamp_lineage
from tapline.operators.summaries import successful, summarize
from tapline.plans import sqltext
from tapline.plans.cleaning import clean_feeds
from tapline.plans.dimensions import clean_roster, clean_routes, clean_shelters
from tapline.plans.runs import DAILY_RUN
from tapline.sources.tables import Sources


def successful_batch(src: Sources) -> DataFrame:
    return successful(clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN))


def batch_lookups(src: Sources, dated: bool = False) -> RouteLookups:
    return route_lookups(clean_roster(src.bus_roster), clean_shelters(src.shelter_corridors),
                        clean_routes(src.routes), dated=dated)


def by_route(taps: DataFrame, lookups: RouteLookups) -> DataFrame:
    """Route summary of successful taps attributed through ``lookups``."""
    return summarize(attribute(taps, lookups), schemas.ROUTE_GROUP)


def summary_by_card_type(spark: SparkSession, sources: str) -> DataFrame:
    taps = successful_batch(Sources(spark, sources))
    out = summarize(taps, schemas.CARD_TYPE_KEY)
    return stamp_lineage(out, DAILY_RUN.run_id, DAILY_RUN.loaded_at)


def summary_by_fare(spark: SparkSession, sources: str) -> DataFrame:
    taps = successful_batch(Sources(spark, sources))
    out = summarize(taps, schemas.FARE_KEY)
    return stamp_lineage(out, DAILY_RUN.run_id, DAILY_RUN.loaded_at)


def summary_bus_routes(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    taps = successful_batch(src).where(F.col("sumber") == "BUS")
    return by_route(taps, batch_lookups(src).only("BUS"))


def summary_shelter_routes(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    taps = successful_batch(src).where(F.col("sumber") == "HALTE")
    return by_route(taps, batch_lookups(src).only("HALTE"))


def summary_by_route(spark: SparkSession, sources: str) -> DataFrame:
    """Bus and shelter attributions added together, in one join and one aggregation.

    Adding the two partial summaries group by group equals attributing every
    successful tap through the combined lookups and aggregating once.
    """
    src = Sources(spark, sources)
    out = by_route(successful_batch(src), batch_lookups(src))
    return stamp_lineage(out, DAILY_RUN.run_id, DAILY_RUN.loaded_at)


def roster_dated_attribution(spark: SparkSession, sources: str) -> DataFrame:
    """Bus route summary that uses only the roster rows of the tap's own day."""
    src = Sources(spark, sources)
    taps = successful_batch(src).where(F.col("sumber") == "BUS")
    return by_route(taps, batch_lookups(src, dated=True))


_SUCCESS = sqltext.successful_sql(sqltext.CLEAN_BATCH)


def _grouped(keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS jumlah_pelanggan, CAST(sum(fare_int) AS BIGINT) AS total_amount,
       {sqltext.RUN_ID} AS etl_run_id, {sqltext.LOADED_AT} AS etl_loaded_at
FROM ({_SUCCESS}) GROUP BY {keys}
"""


SUMMARY_BY_CARD_TYPE_SQL = _grouped("tanggal, card_type_var, gate_in_boo")
SUMMARY_BY_FARE_SQL = _grouped("tanggal, fare_int, gate_in_boo")
SUMMARY_BUS_ROUTES_SQL = sqltext.route_group_sql(f"SELECT * FROM ({_SUCCESS}) WHERE sumber = 'BUS'")
SUMMARY_SHELTER_ROUTES_SQL = sqltext.route_group_sql(f"SELECT * FROM ({_SUCCESS}) WHERE sumber = 'HALTE'")
SUMMARY_BY_ROUTE_SQL = f"""
SELECT tanggal, route_code, route_name, gate_in_boo,
       CAST(sum(jumlah_pelanggan) AS BIGINT) AS jumlah_pelanggan, CAST(sum(total_amount) AS BIGINT) AS total_amount,
       {sqltext.RUN_ID} AS etl_run_id, {sqltext.LOADED_AT} AS etl_loaded_at
FROM ({SUMMARY_BUS_ROUTES_SQL} UNION ALL {SUMMARY_SHELTER_ROUTES_SQL})
GROUP BY tanggal, route_code, route_name, gate_in_boo
"""
ROSTER_DATED_ATTRIBUTION_SQL = sqltext.route_group_sql(
    f"SELECT * FROM ({_SUCCESS}) WHERE sumber = 'BUS'", dated=True
)
