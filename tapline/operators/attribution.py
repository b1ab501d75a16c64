"""Route attribution: which routes a tap counts on.

A bus tap counts on every roster row of its bus (raw body number, any date)
and a shelter tap on every listed row of its shelter; each of those lookup
rows then counts on every route row with its code. Taps are joined to the
(source, location) lookup rows and then to the routes, with multiplicity
kept, so bus and shelter taps are attributed in one pass.

No broadcast is forced: Spark broadcasts a lookup when its scanned size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise, and
adaptive execution re-checks the real size at run time. Lookups are the size
of the network (fleet, shelters, routes), so in practice both joins are
broadcast and the taps, with the busiest shelter among them, never move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RouteLookups:
    """Location rows ``(sumber, lokasi_var, route_code[, tanggal])`` and route rows ``(route_code, route_name)``."""

    locations: DataFrame
    routes: DataFrame
    dated: bool = False

    def only(self, sumber: str) -> "RouteLookups":
        return RouteLookups(self.locations.where(F.col("sumber") == F.lit(sumber)), self.routes, self.dated)


def route_lookups(roster: DataFrame, shelters: DataFrame, routes: DataFrame, dated: bool = False) -> RouteLookups:
    """Lookups from the cleaned roster, shelter list and routes.

    With ``dated`` the roster rows carry their date as ``tanggal`` and match
    only taps of that day; shelter rows are then left out.
    """
    bus_cols = [F.lit("BUS").alias("sumber"), F.col("bus_body_no").alias("lokasi_var"),
                F.col("rute_realisasi").alias("route_code")]
    shelter_cols = [F.lit("HALTE").alias("sumber"), F.col("shelter_name_var").alias("lokasi_var"),
                    F.col("corridor_code").alias("route_code")]
    if dated:
        locations = roster.select(*bus_cols, F.col("tanggal_realisasi").alias("tanggal"))
    else:
        locations = roster.select(*bus_cols).unionByName(shelters.select(*shelter_cols))
    return RouteLookups(locations, routes.select("route_code", "route_name"), dated)


def attribute(taps: DataFrame, lookups: RouteLookups) -> DataFrame:
    """One row per tap-lookup-route combination (inner joins; unmatched taps drop out)."""
    keys = ["sumber", "lokasi_var"] + (["tanggal"] if lookups.dated else [])
    return taps.join(lookups.locations, keys, "inner").join(lookups.routes, "route_code", "inner")
