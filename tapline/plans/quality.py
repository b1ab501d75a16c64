"""Data-quality reports: duplicates across feeds, lateness, attribution gaps, dirty keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline import schemas
from tapline.functions import fold_spaces, normalize_identifier, strip_whitespace, trim_key
from tapline.operators.quality import column_profile as profile_columns
from tapline.operators.quality import rule_violations, union_all
from tapline.operators.summaries import successful
from tapline.plans import sqltext
from tapline.plans.cleaning import clean_feeds, stack_feeds
from tapline.plans.dimensions import clean_roster, clean_routes, clean_shelters
from tapline.plans.runs import DAILY_RUN
from tapline.sources.tables import Sources


def cross_feed_duplicates(spark: SparkSession, sources: str) -> DataFrame:
    """Taps in both feeds, each copy's insert time, the kept copy and whether they agree."""
    src = Sources(spark, sources)
    bus = src.bus_taps.select("uuid", F.col("insert_on_dtm").alias("bus_insert"),
                              F.col("status_var").alias("b_status"), F.col("fare_int").alias("b_fare"))
    shelter = src.shelter_taps.select("uuid", F.col("insert_on_dtm").alias("shelter_insert"),
                                      F.col("status_var").alias("s_status"), F.col("fare_int").alias("s_fare"))
    both = bus.join(shelter, "uuid", "inner")
    shelter_first = F.col("shelter_insert").isNotNull() & (
        F.col("bus_insert").isNull() | (F.col("shelter_insert") < F.col("bus_insert"))
    )
    return both.select(
        "uuid", "bus_insert", "shelter_insert",
        F.when(shelter_first, F.lit("HALTE")).otherwise(F.lit("BUS")).alias("kept"),
        (F.col("b_status") == F.col("s_status")).alias("same_status"),
        (F.col("b_fare") == F.col("s_fare")).alias("same_fare"),
    )


def lateness(raw: DataFrame) -> DataFrame:
    """Per tap date and feed: rows, rows inserted 24 hours or more after the tap, and the largest delay.

    The delay is whole seconds truncated toward zero, so an insert 1.5 s
    before the tap counts as -1.
    """
    timed = raw.where(F.col("waktu_transaksi").isNotNull() & F.col("insert_on_dtm").isNotNull())
    delay_us = F.timestamp_diff("MICROSECOND", F.col("waktu_transaksi"), F.col("insert_on_dtm"))
    per_row = timed.select("tanggal", "sumber", delay_us.alias("us"))
    return per_row.groupBy("tanggal", "sumber").agg(
        F.count(F.lit(1)).alias("taps"),
        F.count_if(F.col("us") >= F.lit(86_400_000_000)).alias("late_taps"),
        (F.max("us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def late_tap_report(spark: SparkSession, sources: str) -> DataFrame:
    """How late taps reach the source, per tap date and feed (cross-feed copies count in their feed)."""
    src = Sources(spark, sources)
    return lateness(stack_feeds(src.bus_taps, src.shelter_taps))


def location_rows(src: Sources) -> DataFrame:
    """(sumber, lokasi_var, code) for every roster and shelter row."""
    roster = clean_roster(src.bus_roster).select(F.lit("BUS").alias("sumber"), F.col("bus_body_no").alias("lokasi_var"),
                                                 F.col("rute_realisasi").alias("code"))
    shelters = clean_shelters(src.shelter_corridors).select(
        F.lit("HALTE").alias("sumber"), F.col("shelter_name_var").alias("lokasi_var"), F.col("corridor_code").alias("code")
    )
    return roster.unionByName(shelters)


def unattributed_taps(spark: SparkSession, sources: str) -> DataFrame:
    """Successful taps the route summary drops, by day, feed and reason.

    Taps are first aggregated per day, feed and location, so the join to the
    per-location lookup flags sees one row per location and day, however many
    taps the busiest shelter has.
    """
    src = Sources(spark, sources)
    taps = successful(clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN))
    cells = taps.groupBy("tanggal", "sumber", "lokasi_var").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_int").cast("bigint").alias("amount")
    )
    codes = clean_routes(src.routes).select(F.col("route_code").alias("code"), F.lit(True).alias("known")).distinct()
    per_location = location_rows(src).join(codes, "code", "left").groupBy("sumber", "lokasi_var").agg(
        F.max(F.coalesce(F.col("known"), F.lit(False))).alias("any_route")
    )
    flagged = cells.join(per_location, ["sumber", "lokasi_var"], "left")
    reason = (
        F.when(F.col("lokasi_var").isNull(), F.lit("null_location"))
        .when(F.col("any_route").isNull(), F.lit("no_lookup_row"))
        .when(~F.col("any_route"), F.lit("no_route"))
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).groupBy(
        "tanggal", "sumber", "reason"
    ).agg(F.sum("n").cast("bigint").alias("taps"), F.sum("amount").cast("bigint").alias("total_amount"))


def roster_fanout(spark: SparkSession, sources: str) -> DataFrame:
    """Buses whose several roster rows multiply their taps in the route summary."""
    src = Sources(spark, sources)
    roster = clean_roster(src.bus_roster)
    routes = clean_routes(src.routes).groupBy("route_code").agg(F.count(F.lit(1)).alias("route_rows"))
    matched = roster.join(routes, roster["rute_realisasi"] == routes["route_code"], "left")
    per_bus = matched.groupBy("bus_body_no").agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.count("route_code").alias("matching_rows"),
        F.countDistinct("route_code").alias("routes"),
        F.coalesce(F.sum("route_rows"), F.lit(0)).cast("bigint").alias("combos"),
    ).where((F.col("matching_rows") >= 2) & F.col("bus_body_no").isNotNull())
    taps = successful(clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN)).where(F.col("sumber") == "BUS")
    per_location = taps.groupBy(F.col("lokasi_var").alias("bus_body_no")).agg(F.count(F.lit(1)).alias("taps"))
    out = per_bus.join(per_location, "bus_body_no", "left").withColumn("taps", F.coalesce("taps", F.lit(0)))
    return out.select(
        "bus_body_no", "roster_rows", "routes", F.col("taps").cast("bigint").alias("taps"),
        (F.col("taps") * F.col("combos")).cast("bigint").alias("counted"),
        (F.col("taps") * F.col("combos") - F.col("taps")).cast("bigint").alias("extra_taps"),
    )


def body_number_collisions(spark: SparkSession, sources: str) -> DataFrame:
    """Standard body numbers shared by distinct raw roster numbers."""
    src = Sources(spark, sources)
    roster = clean_roster(src.bus_roster).where(F.col("bus_body_no").isNotNull())
    codes = clean_routes(src.routes).select(F.col("route_code").alias("rute_realisasi"), F.lit(True).alias("known")).distinct()
    rows = roster.join(codes, "rute_realisasi", "left").withColumn(
        "lokasi_standardized", normalize_identifier("bus_body_no")
    )
    per_std = rows.groupBy("lokasi_standardized").agg(
        F.countDistinct("bus_body_no").alias("raw_numbers"),
        F.countDistinct(F.when(F.col("known"), F.col("rute_realisasi"))).alias("routes"),
    ).where(F.col("raw_numbers") >= 2)
    return per_std.withColumn("different_routes", F.col("routes") >= 2)


def balance_mismatch(spark: SparkSession, sources: str) -> DataFrame:
    """Successful taps whose balance does not drop by exactly the fare."""
    src = Sources(spark, sources)
    taps = successful(clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN)).where(
        F.col("balance_before_int").isNotNull() & F.col("fare_int").isNotNull() & F.col("balance_after_int").isNotNull()
    )
    diff = F.col("balance_after_int").cast("bigint") - (
        F.col("balance_before_int").cast("bigint") - F.col("fare_int").cast("bigint")
    )
    return taps.select("uuid", "sumber", "tanggal", "card_number_var", "balance_before_int", "fare_int",
                       "balance_after_int", diff.alias("difference")).where(F.col("difference") != 0)


def column_profile(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    return profile_columns(src.bus_taps, "bus_taps").unionByName(profile_columns(src.shelter_taps, "shelter_taps"))


def card_type_variants(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    cards = src.bus_taps.select("card_type_var").unionByName(src.shelter_taps.select("card_type_var"))
    per_value = cards.where(F.col("card_type_var").isNotNull()).groupBy("card_type_var").agg(
        F.count(F.lit(1)).alias("taps")
    ).withColumn("folded", F.lower(strip_whitespace("card_type_var")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return per_value.select("card_type_var", "folded", "taps", variants.cast("bigint").alias("variants"))


def shelter_name_near_matches(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    listed = clean_shelters(src.shelter_corridors).select("shelter_name_var").where(
        F.col("shelter_name_var").isNotNull()
    ).distinct()
    names = src.shelter_taps.where(F.col("shelter_name_var").isNotNull()).groupBy("shelter_name_var").agg(
        F.count(F.lit(1)).alias("taps")
    )
    unmatched = names.join(listed, "shelter_name_var", "left_anti")
    folded = listed.select(F.col("shelter_name_var").alias("matched_name"), fold_spaces("shelter_name_var").alias("f"))
    near = unmatched.withColumn("f", fold_spaces("shelter_name_var")).join(folded, "f")
    return near.groupBy("shelter_name_var").agg(F.min("matched_name").alias("matched_name"), F.first("taps").alias("taps"))


def body_number_near_matches(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    roster = clean_roster(src.bus_roster).select("bus_body_no").where(F.col("bus_body_no").isNotNull()).distinct()
    numbers = src.bus_taps.where(F.col("no_body_var").isNotNull()).groupBy("no_body_var").agg(
        F.count(F.lit(1)).alias("taps")
    )
    unmatched = numbers.join(roster, numbers["no_body_var"] == roster["bus_body_no"], "left_anti")
    keyed = roster.select(F.col("bus_body_no").alias("matched_body_no"), F.upper("bus_body_no").alias("k"))
    near = unmatched.withColumn("k", F.upper(trim_key("no_body_var"))).join(keyed, "k")
    return near.groupBy("no_body_var").agg(F.min("matched_body_no").alias("matched_body_no"), F.first("taps").alias("taps"))


def unknown_status_codes(spark: SparkSession, sources: str) -> DataFrame:
    src = Sources(spark, sources)
    raw = stack_feeds(src.bus_taps, src.shelter_taps)
    return raw.groupBy("sumber", "status_var").agg(F.count(F.lit(1)).alias("taps")).withColumn(
        "is_success", F.col("status_var") == F.lit("S")
    )


def constraint_check(spark: SparkSession, sources: str) -> DataFrame:
    """Key and length violations of sources, lookups and stored cleaned taps; every table is scanned once."""
    src = Sources(spark, sources)
    keys = {"bus_taps": "uuid", "shelter_taps": "uuid", "clean_taps_prior": "uuid", "routes": "route_code", "shelter_corridors": "shelter_name_var"}
    trimmed = {table: trim_key(keys[table]) for table in ("routes", "shelter_corridors")}
    return union_all([rule_violations(getattr(src, table), table, limits, keys.get(table), trimmed.get(table))
                      for table, limits in schemas.LENGTH_LIMITS.items()])


# ---------------------------------------------------------------- reference SQL

_S = sqltext.successful_sql(sqltext.CLEAN_BATCH)

CROSS_FEED_DUPLICATES_SQL = """
SELECT b.uuid, b.insert_on_dtm AS bus_insert, s.insert_on_dtm AS shelter_insert,
       CASE WHEN s.insert_on_dtm IS NOT NULL AND (b.insert_on_dtm IS NULL OR s.insert_on_dtm < b.insert_on_dtm)
            THEN 'HALTE' ELSE 'BUS' END AS kept,
       b.status_var = s.status_var AS same_status, b.fare_int = s.fare_int AS same_fare
FROM bus_taps b JOIN shelter_taps s ON b.uuid = s.uuid
"""
LATE_TAP_REPORT_SQL = f"""
SELECT tanggal, sumber, count(*) AS taps, count(*) FILTER (WHERE us >= 86400000000) AS late_taps,
       CAST(trunc(max(us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (SELECT tanggal, sumber, date_diff('microsecond', waktu_transaksi, insert_on_dtm) AS us
      FROM ({sqltext.RAW_FEEDS}) WHERE waktu_transaksi IS NOT NULL AND insert_on_dtm IS NOT NULL)
GROUP BY tanggal, sumber
"""
_LOOKUPS = f"""
SELECT 'BUS' AS sumber, bus_body_no AS lokasi_var, rute_realisasi AS code FROM ({sqltext.DIM_ROSTER})
UNION ALL SELECT 'HALTE', shelter_name_var, corridor_code FROM ({sqltext.DIM_SHELTERS})
"""
UNATTRIBUTED_TAPS_SQL = f"""
WITH loc AS (
  SELECT l.sumber, l.lokasi_var, bool_or(r.route_code IS NOT NULL) AS any_route
  FROM ({_LOOKUPS}) l LEFT JOIN (SELECT DISTINCT route_code FROM ({sqltext.DIM_ROUTES})) r ON r.route_code = l.code
  GROUP BY l.sumber, l.lokasi_var)
SELECT tanggal, sumber, reason, count(*) AS taps, CAST(sum(fare_int) AS BIGINT) AS total_amount FROM (
  SELECT t.*, CASE WHEN t.lokasi_var IS NULL THEN 'null_location' WHEN loc.any_route IS NULL THEN 'no_lookup_row'
                   WHEN NOT loc.any_route THEN 'no_route' END AS reason
  FROM ({_S}) t LEFT JOIN loc ON loc.sumber = t.sumber AND loc.lokasi_var = t.lokasi_var)
WHERE reason IS NOT NULL GROUP BY tanggal, sumber, reason
"""
ROSTER_FANOUT_SQL = f"""
WITH r AS (SELECT route_code, count(*) AS route_rows FROM ({sqltext.DIM_ROUTES}) GROUP BY route_code),
bus AS (
  SELECT ro.bus_body_no, count(*) AS roster_rows, count(r.route_code) AS matching_rows,
         count(DISTINCT r.route_code) AS routes, coalesce(sum(r.route_rows), 0) AS combos
  FROM ({sqltext.DIM_ROSTER}) ro LEFT JOIN r ON ro.rute_realisasi = r.route_code
  WHERE ro.bus_body_no IS NOT NULL GROUP BY ro.bus_body_no HAVING count(r.route_code) >= 2),
t AS (SELECT lokasi_var, count(*) AS taps FROM ({_S}) WHERE sumber = 'BUS' GROUP BY lokasi_var)
SELECT bus.bus_body_no, bus.roster_rows, bus.routes, CAST(coalesce(t.taps, 0) AS BIGINT) AS taps,
       CAST(coalesce(t.taps, 0) * bus.combos AS BIGINT) AS counted,
       CAST(coalesce(t.taps, 0) * bus.combos - coalesce(t.taps, 0) AS BIGINT) AS extra_taps
FROM bus LEFT JOIN t ON t.lokasi_var = bus.bus_body_no
"""
BALANCE_MISMATCH_SQL = f"""
SELECT uuid, sumber, tanggal, card_number_var, balance_before_int, fare_int, balance_after_int,
       CAST(balance_after_int AS BIGINT) - (CAST(balance_before_int AS BIGINT) - fare_int) AS difference
FROM ({_S}) WHERE balance_before_int IS NOT NULL AND fare_int IS NOT NULL AND balance_after_int IS NOT NULL
  AND CAST(balance_after_int AS BIGINT) <> CAST(balance_before_int AS BIGINT) - fare_int
"""
CARD_TYPE_VARIANTS_SQL = f"""
SELECT card_type_var, folded, taps, count(*) OVER (PARTITION BY folded) AS variants
FROM (SELECT card_type_var, lower(regexp_replace(card_type_var, '{sqltext.WS_CLASS}', '', 'g')) AS folded, count(*) AS taps
      FROM (SELECT card_type_var FROM bus_taps UNION ALL SELECT card_type_var FROM shelter_taps)
      WHERE card_type_var IS NOT NULL GROUP BY card_type_var)
"""


def _fold_sql(expr: str) -> str:
    return f"trim(regexp_replace(lower({expr}), '{sqltext.WS_CLASS}+', ' ', 'g'), ' ')"


SHELTER_NAME_NEAR_MATCHES_SQL = f"""
WITH listed AS (SELECT DISTINCT shelter_name_var FROM ({sqltext.DIM_SHELTERS}) WHERE shelter_name_var IS NOT NULL),
names AS (SELECT shelter_name_var, count(*) AS taps FROM shelter_taps WHERE shelter_name_var IS NOT NULL GROUP BY 1)
SELECT n.shelter_name_var, min(l.shelter_name_var) AS matched_name, any_value(n.taps) AS taps
FROM names n JOIN listed l ON {_fold_sql('n.shelter_name_var')} = {_fold_sql('l.shelter_name_var')}
WHERE n.shelter_name_var NOT IN (SELECT shelter_name_var FROM listed)
GROUP BY n.shelter_name_var
"""
BODY_NUMBER_NEAR_MATCHES_SQL = f"""
WITH roster AS (SELECT DISTINCT bus_body_no FROM ({sqltext.DIM_ROSTER}) WHERE bus_body_no IS NOT NULL),
nums AS (SELECT no_body_var, count(*) AS taps FROM bus_taps WHERE no_body_var IS NOT NULL GROUP BY 1)
SELECT n.no_body_var, min(r.bus_body_no) AS matched_body_no, any_value(n.taps) AS taps
FROM nums n JOIN roster r ON upper({sqltext.trim_sql('n.no_body_var')}) = upper(r.bus_body_no)
WHERE n.no_body_var NOT IN (SELECT bus_body_no FROM roster)
GROUP BY n.no_body_var
"""
UNKNOWN_STATUS_CODES_SQL = f"""
SELECT sumber, status_var, count(*) AS taps, status_var = 'S' AS is_success
FROM ({sqltext.RAW_FEEDS}) GROUP BY sumber, status_var
"""


def _keys_sql(table: str, key: str, source: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'null_key' AS rule, '{key}' AS column_name,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS violations FROM (SELECT {key} AS k FROM ({source}))
UNION ALL
SELECT '{table}', 'duplicate_key', '{key}', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT k, count(*) AS n FROM (SELECT {key} AS k FROM ({source})) WHERE k IS NOT NULL GROUP BY k)
"""


CONSTRAINT_CHECK_SQL = " UNION ALL ".join(
    [_keys_sql("bus_taps", "uuid", "SELECT * FROM bus_taps"),
     _keys_sql("shelter_taps", "uuid", "SELECT * FROM shelter_taps"),
     _keys_sql("clean_taps_prior", "uuid", "SELECT * FROM clean_taps_prior"),
     _keys_sql("routes", "route_code", sqltext.DIM_ROUTES),
     _keys_sql("shelter_corridors", "shelter_name_var", sqltext.DIM_SHELTERS)]
    + [f"SELECT '{t}', 'too_long', '{c}', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM {t}"
       for t, limits in schemas.LENGTH_LIMITS.items() for c, n in limits.items()]
)


def _profile_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        c = f.name
        if f.dataType.simpleString() == "string":
            blank = f"count(*) FILTER (WHERE {sqltext.trim_sql(c)} = '')"
            padded = (f"count(*) FILTER (WHERE {sqltext.trim_sql(c)} <> '' AND {sqltext.trim_sql(c)} <> {c})")
        else:
            blank = padded = "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows_total, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST({blank} AS BIGINT) AS blanks, "
            f"CAST({padded} AS BIGINT) AS padded, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {table}"
        )
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql("bus_taps", schemas.BUS_TAPS) + " UNION ALL " + _profile_sql(
    "shelter_taps", schemas.SHELTER_TAPS
)
