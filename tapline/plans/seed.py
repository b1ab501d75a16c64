"""Seeding the typed source tables of the tap feeds from their raw text exports.

Text is read by header name, parsed with the column parsers, and checked
before anything is written: a line needs a non-empty uuid that no other line
carries, readable timestamps and whole-number integers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapline import schemas
from tapline.functions import coerce_bool, coerce_double, coerce_int, int_is_fractional, int_is_too_large, parse_iso_timestamp
from tapline.plans.daily import Feeds
from tapline.session import fresh_folder
from tapline.sources.csv import read_csv_by_header, read_csv_text
from tapline.sources.tables import Sources, conform_to, empty
from tapline.sources.warehouse import StateTable, Warehouse

TIMESTAMPS = ["waktu_transaksi", "insert_on_dtm"]
INTEGERS = ["balance_before_int", "fare_int", "balance_after_int"]
BOOLEANS = ["gate_in_boo", "free_service_boo"]
DOUBLES = ["p_latitude_flo", "p_longitude_flo"]


class LoadRejected(ValueError):
    """Raised when an all-or-nothing load finds a line it cannot load."""


def parse_lines(text: DataFrame, schema: StructType = schemas.BUS_TAPS) -> DataFrame:
    """The feed's typed columns plus ``reason`` (NULL for a loadable line), text kept as ``raw_*``.

    Repeated uuids are found by counting per uuid (partially aggregated, so a
    hot uuid is combined map-side) and joining the repeats back; lines without
    a uuid go around both.
    """
    lines = conform_to(text, schemas.struct([(name, "string") for name in schema.fieldNames()]))
    has_uuid = F.col("uuid").isNotNull() & (F.col("uuid") != F.lit(""))
    repeats = (lines.where(has_uuid).groupBy("uuid").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).select("uuid", F.lit(True).alias("repeated")))
    flagged = lines.where(has_uuid).join(repeats, "uuid", "left").unionByName(
        lines.where(~has_uuid | F.col("uuid").isNull()).withColumn("repeated", F.lit(None).cast("boolean")))
    bad_ts = F.lit(False)
    for c in TIMESTAMPS:
        bad_ts = bad_ts | (F.col(c).isNotNull() & parse_iso_timestamp(c).isNull())
    fractional = too_large = F.lit(False)
    for c in INTEGERS:
        fractional, too_large = fractional | int_is_fractional(c), too_large | int_is_too_large(c)
    reason = (
        F.when(~has_uuid, F.lit("missing_uuid"))
        .when(F.col("repeated"), F.lit("repeated_uuid"))
        .when(bad_ts, F.lit("bad_timestamp"))
        .when(fractional, F.lit("fractional_integer"))
        .when(too_large, F.lit("integer_out_of_range"))
    )
    parsed = {c: parse_iso_timestamp(c) for c in TIMESTAMPS}
    parsed.update({c: coerce_int(c) for c in INTEGERS})
    parsed.update({c: coerce_bool(c, blank=True) for c in BOOLEANS})
    parsed.update({c: coerce_double(c) for c in DOUBLES})
    cols = [(parsed[f.name] if f.name in parsed else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    raw = [F.col(f.name).alias(f"raw_{f.name}") for f in schema.fields]
    return flagged.select(*cols, *raw, reason.alias("reason"))


REASONS = ["missing_uuid", "repeated_uuid", "bad_timestamp", "fractional_integer", "integer_out_of_range"]


def seed_source(target: StateTable, text: DataFrame) -> int:
    """Replace the target's rows with the parsed lines, or raise and leave it unchanged.

    One pass: bad lines are counted by an observation while the typed rows
    are written to the next state, which is committed only if there were none.
    """
    bad = Observation(f"seed_{uuid.uuid4().hex}")
    lines = parse_lines(text, target.schema).observe(bad, *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])

    def reject_bad_lines(_written: DataFrame) -> None:
        found = {r: n for r, n in bad.get.items() if n}
        if found:
            raise LoadRejected("lines rejected: " + ", ".join(f"{r}={n}" for r, n in found.items()))

    return target.write(lines.select(*target.schema.fieldNames()), validate=reject_bad_lines)


def seed_from_csv(wh: Warehouse, folder: str) -> Feeds:
    """Seed both feeds from ``bus_taps.csv`` and ``shelter_taps.csv`` and read the three lookups beside them.

    Any line that cannot be loaded raises; the feed's stored table then keeps
    its rows.
    """
    seed_source(wh.bus_taps, read_csv_text(wh.spark, f"{folder}/bus_taps.csv"))
    seed_source(wh.shelter_taps, read_csv_text(wh.spark, f"{folder}/shelter_taps.csv"))
    lookups = [read_csv_by_header(wh.spark, f"{folder}/{name}.csv", schemas.SOURCE_SCHEMAS[name])
               for name in ("routes", "shelter_corridors", "bus_roster")]
    return Feeds(wh.bus_taps.read(), wh.shelter_taps.read(), *lookups)


def seed_with_quarantine(target: StateTable, quarantine: StateTable, text: DataFrame) -> dict[str, int]:
    """Load good lines into the target and set bad lines aside, as text, with a reason.

    The parsed lines are checkpointed so both writes read one computation.
    """
    lines = parse_lines(text).checkpoint()
    good = target.write(lines.where(F.col("reason").isNull()).select(*schemas.BUS_TAPS.fieldNames()))
    bad = quarantine.write(
        lines.where(F.col("reason").isNotNull()).select(
            *[F.col(f"raw_{f.name}").alias(f.name) for f in schemas.BUS_TAP_TEXT.fields], "reason"
        )
    )
    return {"good": good, "bad": bad}


QUARANTINE = schemas.struct([(f.name, "string") for f in schemas.BUS_TAP_TEXT.fields] + [("reason", "string")])


def seed_bus_feed(spark: SparkSession, sources: str) -> DataFrame:
    """The typed bus table after an all-or-nothing seed; no rows when the load is rejected."""
    target = StateTable(spark, fresh_folder(spark, "seed_bus_feed") + "/bus_taps", schemas.BUS_TAPS)
    try:
        seed_source(target, Sources(spark, sources).bus_tap_text)
    except LoadRejected:
        return empty(spark, schemas.BUS_TAPS)
    return target.read()


def seed_bus_feed_quarantine(spark: SparkSession, sources: str) -> DataFrame:
    """The typed bus table after a quarantining seed: every loadable line."""
    root = fresh_folder(spark, "seed_quarantine")
    target = StateTable(spark, f"{root}/bus_taps", schemas.BUS_TAPS)
    quarantine = StateTable(spark, f"{root}/bus_taps_quarantine", QUARANTINE)
    seed_with_quarantine(target, quarantine, Sources(spark, sources).bus_tap_text)
    return target.read()




def _ts_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?') "
            f"THEN try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) END")


def _num_sql(c: str) -> str:
    from tapline.plans.sqltext import trim_sql
    t = trim_sql(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({t} AS DECIMAL(38,9)) END"


def _int_sql(c: str) -> str:
    n = _num_sql(c)
    return f"CASE WHEN {n} = floor({n}) THEN try_cast({n} AS INTEGER) END"


def _bool_sql(c: str) -> str:
    from tapline.plans.sqltext import trim_sql
    t = f"lower({trim_sql(c)})"
    return (f"CASE WHEN {t} IN ('true', 't', '1') THEN TRUE WHEN {t} IN ('false', 'f', '0') THEN FALSE "
            f"WHEN {t} = '' THEN TRUE END")


def _double_sql(c: str) -> str:
    from tapline.plans.sqltext import trim_sql
    t = trim_sql(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast({t} AS DOUBLE) END"


def _typed_sql() -> str:
    cols = []
    for f in schemas.BUS_TAPS.fields:
        c = f.name
        if c in TIMESTAMPS:
            cols.append(f"{_ts_sql(c)} AS {c}")
        elif c in INTEGERS:
            cols.append(f"{_int_sql(c)} AS {c}")
        elif c in BOOLEANS:
            cols.append(f"{_bool_sql(c)} AS {c}")
        elif c in DOUBLES:
            cols.append(f"{_double_sql(c)} AS {c}")
        else:
            cols.append(c)
    bad_ts = " OR ".join(f"({c} IS NOT NULL AND {_ts_sql(c)} IS NULL)" for c in TIMESTAMPS)
    frac = " OR ".join(f"coalesce({_num_sql(c)} <> floor({_num_sql(c)}), FALSE)" for c in INTEGERS)
    return f"""
SELECT {', '.join(cols)},
  uuid IS NULL OR uuid = '' OR count(*) OVER (PARTITION BY uuid) > 1 OR {bad_ts} OR {frac} AS bad
FROM bus_tap_text
"""


SEED_BUS_FEED_QUARANTINE_SQL = (f"SELECT {', '.join(schemas.BUS_TAPS.fieldNames())} FROM ({_typed_sql()}) "
                                "WHERE NOT bad")
SEED_BUS_FEED_SQL = (f"SELECT {', '.join(schemas.BUS_TAPS.fieldNames())} FROM ({_typed_sql()}) "
                     "WHERE NOT EXISTS (SELECT 1 FROM (" + _typed_sql() + ") WHERE bad) ")
