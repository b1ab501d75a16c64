"""Shared fragments of the reference SQL (DuckDB dialect) that tests compare jobs with.

The fragments spell out the same rules as the Spark code: Unicode white-space
trimming, month-first dates and the stacked feeds. They leave out the standard
body number, whose rule is tested on its own.
"""

from tapline.functions.text import WHITESPACE, WHITESPACE_CLASS
from tapline.plans.runs import DAILY_RUN, PRIOR_RUN

WS_CLASS = WHITESPACE_CLASS
WS_CHARS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {WS_CHARS})"


def mdy_date_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END"
    )


RUN_ID = f"'{DAILY_RUN.run_id}'"
LOADED_AT = f"TIMESTAMP '{DAILY_RUN.loaded_at:%Y-%m-%d %H:%M:%S}'"
PRIOR_RUN_ID = f"'{PRIOR_RUN.run_id}'"
PRIOR_LOADED_AT = f"TIMESTAMP '{PRIOR_RUN.loaded_at:%Y-%m-%d %H:%M:%S}'"

_TAIL = ("card_number_var, card_type_var, balance_before_int, fare_int, balance_after_int, "
         "transcode_txt, gate_in_boo, p_latitude_flo, p_longitude_flo, status_var, "
         "free_service_boo, insert_on_dtm")

# Both feeds stacked as the raw layer holds them (without lineage columns).
RAW_FEEDS = f"""
SELECT uuid, 'BUS' AS sumber, waktu_transaksi, CAST(waktu_transaksi AS DATE) AS tanggal,
       no_body_var AS lokasi_var, {_TAIL}
FROM bus_taps
UNION ALL
SELECT uuid, 'HALTE' AS sumber, waktu_transaksi, CAST(waktu_transaksi AS DATE) AS tanggal,
       shelter_name_var AS lokasi_var, {_TAIL}
FROM shelter_taps
"""

KEEP_FIRST_ORDER = ("insert_on_dtm ASC NULLS LAST, CASE WHEN sumber = 'BUS' THEN 0 ELSE 1 END, "
                    "waktu_transaksi ASC NULLS LAST, status_var ASC NULLS LAST, fare_int ASC NULLS LAST")


def clean_sql(raw: str, run_id: str = RUN_ID, loaded_at: str = LOADED_AT) -> str:
    """One cleaned row per uuid of the stacked rows ``raw``."""
    return f"""
SELECT uuid, sumber, waktu_transaksi, tanggal, lokasi_var,
       card_number_var, card_type_var, balance_before_int, fare_int, balance_after_int,
       gate_in_boo, status_var, status_var = 'S' AS is_pelanggan, free_service_boo,
       {run_id} AS etl_run_id, {loaded_at} AS etl_loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY {KEEP_FIRST_ORDER}) AS rn FROM ({raw}))
WHERE rn = 1
"""


CLEAN_BATCH = clean_sql(RAW_FEEDS)

DIM_ROUTES = f"SELECT {trim_sql('route_code')} AS route_code, route_name FROM routes"
DIM_SHELTERS = (f"SELECT {trim_sql('shelter_name_var')} AS shelter_name_var, "
                f"{trim_sql('corridor_code')} AS corridor_code, corridor_name FROM shelter_corridors")
DIM_ROSTER = (f"SELECT {mdy_date_sql('tanggal_realisasi')} AS tanggal_realisasi, "
              f"{trim_sql('bus_body_no')} AS bus_body_no, rute_realisasi FROM bus_roster")

# Bridge from (source, location) to route rows, with multiplicity.
ROUTE_BRIDGE = f"""
SELECT l.sumber, l.lokasi_var, l.tanggal, r.route_code, r.route_name
FROM (SELECT 'BUS' AS sumber, bus_body_no AS lokasi_var, rute_realisasi AS code, tanggal_realisasi AS tanggal
      FROM ({DIM_ROSTER})
      UNION ALL
      SELECT 'HALTE', shelter_name_var, corridor_code, CAST(NULL AS DATE) FROM ({DIM_SHELTERS})) l
JOIN ({DIM_ROUTES}) r ON r.route_code = l.code
"""


def route_group_sql(taps: str, bridge: str = ROUTE_BRIDGE, dated: bool = False) -> str:
    """Route summary of successful taps ``taps`` through ``bridge``."""
    on = "b.sumber = t.sumber AND b.lokasi_var = t.lokasi_var"
    if dated:
        on += " AND b.tanggal = t.tanggal"
    return f"""
SELECT t.tanggal, b.route_code, b.route_name, t.gate_in_boo,
       count(*) AS jumlah_pelanggan, CAST(sum(t.fare_int) AS BIGINT) AS total_amount
FROM ({taps}) t JOIN ({bridge}) b ON {on}
GROUP BY ALL
"""


def successful_sql(silver: str) -> str:
    return f"SELECT * FROM ({silver}) WHERE is_pelanggan"
