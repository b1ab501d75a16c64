"""Declared schemas and keys of every table the load reads or writes.

Schemas are declared, never inferred: a scan binds columns by name and casts
to these types, and a missing stored table is read as an empty DataFrame of
its declared schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """Build a nullable StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns])


# Tap columns shared by both feeds, after the feed-specific pair.
_TAP_TAIL = [
    ("card_number_var", "string"),
    ("card_type_var", "string"),
    ("balance_before_int", "int"),
    ("fare_int", "int"),
    ("balance_after_int", "int"),
    ("transcode_txt", "string"),
    ("gate_in_boo", "boolean"),
    ("p_latitude_flo", "double"),
    ("p_longitude_flo", "double"),
    ("status_var", "string"),
    ("free_service_boo", "boolean"),
    ("insert_on_dtm", "timestamp_ntz"),
]

BUS_TAPS = struct(
    [("uuid", "string"), ("waktu_transaksi", "timestamp_ntz"),
     ("armada_id_var", "string"), ("no_body_var", "string")] + _TAP_TAIL
)
SHELTER_TAPS = struct(
    [("uuid", "string"), ("waktu_transaksi", "timestamp_ntz"),
     ("shelter_name_var", "string"), ("terminal_name_var", "string")] + _TAP_TAIL
)
# Raw text export of the bus feed: the same 16 columns, every one as text.
BUS_TAP_TEXT = struct([(f.name, "string") for f in BUS_TAPS.fields])

ROUTES = struct([("route_code", "string"), ("route_name", "string")])
SHELTER_CORRIDORS = struct(
    [("shelter_name_var", "string"), ("corridor_code", "string"), ("corridor_name", "string")]
)
BUS_ROSTER_RAW = struct(
    [("tanggal_realisasi", "string"), ("bus_body_no", "string"), ("rute_realisasi", "string")]
)
BUS_ROSTER = struct(
    [("tanggal_realisasi", "date"), ("bus_body_no", "string"), ("rute_realisasi", "string")]
)

LINEAGE = [("etl_run_id", "string"), ("etl_loaded_at", "timestamp_ntz")]

# Raw layer: one row per feed row and run.
BRONZE_COLUMNS = [
    ("uuid", "string"), ("sumber", "string"), ("waktu_transaksi", "timestamp_ntz"),
    ("tanggal", "date"), ("lokasi_var", "string"),
] + _TAP_TAIL
BRONZE = struct(BRONZE_COLUMNS + LINEAGE)

# Cleaned taps: one row per uuid.
SILVER_COLUMNS = [
    ("uuid", "string"), ("sumber", "string"), ("waktu_transaksi", "timestamp_ntz"),
    ("tanggal", "date"), ("lokasi_var", "string"), ("lokasi_standardized", "string"),
    ("card_number_var", "string"), ("card_type_var", "string"),
    ("balance_before_int", "int"), ("fare_int", "int"), ("balance_after_int", "int"),
    ("gate_in_boo", "boolean"), ("status_var", "string"), ("is_pelanggan", "boolean"),
    ("free_service_boo", "boolean"),
]
SILVER = struct(SILVER_COLUMNS + LINEAGE)
SILVER_KEY = ["uuid"]
# Columns a merge may change on a tap that is already stored.
SILVER_UPDATABLE = ["lokasi_standardized", "is_pelanggan", "etl_run_id", "etl_loaded_at"]

MEASURES = [("jumlah_pelanggan", "bigint"), ("total_amount", "bigint")]

CARD_TYPE_KEY = ["tanggal", "card_type_var", "gate_in_boo"]
FARE_KEY = ["tanggal", "fare_int", "gate_in_boo"]
ROUTE_GROUP = ["tanggal", "route_code", "route_name", "gate_in_boo"]
ROUTE_KEY = ["tanggal", "route_code", "gate_in_boo"]

BY_CARD_TYPE = struct(
    [("tanggal", "date"), ("card_type_var", "string"), ("gate_in_boo", "boolean")] + MEASURES + LINEAGE
)
BY_FARE = struct(
    [("tanggal", "date"), ("fare_int", "int"), ("gate_in_boo", "boolean")] + MEASURES + LINEAGE
)
BY_ROUTE = struct(
    [("tanggal", "date"), ("route_code", "string"), ("route_name", "string"),
     ("gate_in_boo", "boolean")] + MEASURES + LINEAGE
)

# The three summaries stacked in one table; each row fills only its own
# dimension columns.
GOLD_COLUMNS = [
    ("summary", "string"), ("tanggal", "date"), ("card_type_var", "string"), ("fare_int", "int"),
    ("route_code", "string"), ("route_name", "string"), ("gate_in_boo", "boolean"),
] + MEASURES + LINEAGE
GOLD = struct(GOLD_COLUMNS)
GOLD_KEY = ["summary", "tanggal", "card_type_var", "fare_int", "route_code", "gate_in_boo"]
SUMMARY_NAMES = {"card_type": BY_CARD_TYPE, "fare": BY_FARE, "route": BY_ROUTE}

# Declared text lengths of the source system, checked by the constraint report.
LENGTH_LIMITS = {
    "bus_taps": {"uuid": 36, "armada_id_var": 20, "no_body_var": 20, "card_number_var": 20,
                 "card_type_var": 30, "transcode_txt": 20, "status_var": 5},
    "shelter_taps": {"uuid": 36, "shelter_name_var": 100, "terminal_name_var": 100,
                     "card_number_var": 20, "card_type_var": 30, "transcode_txt": 20,
                     "status_var": 5},
    "routes": {"route_code": 10, "route_name": 100},
    "shelter_corridors": {"shelter_name_var": 100, "corridor_code": 10, "corridor_name": 100},
    "bus_roster": {"bus_body_no": 20, "rute_realisasi": 20},
    "clean_taps_prior": {"lokasi_var": 100, "lokasi_standardized": 20, "etl_run_id": 50},
}

SOURCE_SCHEMAS = {
    "bus_taps": BUS_TAPS,
    "shelter_taps": SHELTER_TAPS,
    "bus_tap_text": BUS_TAP_TEXT,
    "routes": ROUTES,
    "shelter_corridors": SHELTER_CORRIDORS,
    "bus_roster": BUS_ROSTER_RAW,
    "clean_taps_prior": SILVER,
}
