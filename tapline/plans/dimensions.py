"""Lookups: routes, shelter corridors and the bus roster, cleaned from their raw lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions import parse_month_first_date, trim_key
from tapline.sources.tables import Sources


def clean_routes(routes: DataFrame) -> DataFrame:
    """Route codes as trimmed text; names unchanged; every input row kept."""
    return routes.select(trim_key("route_code").alias("route_code"), F.col("route_name"))


def clean_shelters(shelters: DataFrame) -> DataFrame:
    """Shelter names and corridor codes trimmed; corridor names unchanged."""
    return shelters.select(
        trim_key("shelter_name_var").alias("shelter_name_var"),
        trim_key("corridor_code").alias("corridor_code"),
        F.col("corridor_name"),
    )


def clean_roster(roster: DataFrame) -> DataFrame:
    """Roster date parsed month-first, body number trimmed, route code as given."""
    return roster.select(
        parse_month_first_date("tanggal_realisasi").alias("tanggal_realisasi"),
        trim_key("bus_body_no").alias("bus_body_no"),
        F.col("rute_realisasi"),
    )


def dim_routes(spark: SparkSession, sources: str) -> DataFrame:
    return clean_routes(Sources(spark, sources).routes)


def dim_shelters(spark: SparkSession, sources: str) -> DataFrame:
    return clean_shelters(Sources(spark, sources).shelter_corridors)


def dim_roster(spark: SparkSession, sources: str) -> DataFrame:
    return clean_roster(Sources(spark, sources).bus_roster)
