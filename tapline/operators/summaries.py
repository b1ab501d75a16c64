"""Daily summaries of successful taps and their validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.attribution import RouteLookups, attribute

# Finest grain the three summaries share: rolling them up from this grain is
# exact because counts and integer sums are additive.
TAP_CELL = ["tanggal", "sumber", "lokasi_var", "card_type_var", "fare_int", "gate_in_boo"]


def successful(df: DataFrame) -> DataFrame:
    """Successful taps only: ``is_pelanggan`` true, so FALSE and NULL are dropped."""
    return df.where(F.col("is_pelanggan"))


def summarize(taps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tap count and fare sum per key; NULL keys form their own groups."""
    return taps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("jumlah_pelanggan"),
        F.sum("fare_int").cast("bigint").alias("total_amount"),
    )


def tap_cells(taps: DataFrame) -> DataFrame:
    """Pre-aggregate successful taps to the shared grain (one scan for all summaries)."""
    return taps.groupBy(*TAP_CELL).agg(
        F.count(F.lit(1)).alias("taps"), F.sum("fare_int").cast("bigint").alias("amount")
    )


def roll_up(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll pre-aggregated cells up to ``keys``; a sum is NULL only if every part is."""
    return cells.groupBy(*keys).agg(
        F.sum("taps").cast("bigint").alias("jumlah_pelanggan"),
        F.sum("amount").cast("bigint").alias("total_amount"),
    )


def route_summary_from_cells(cells: DataFrame, lookups: RouteLookups) -> DataFrame:
    """Route summary from cells: each cell counts once per lookup-route combination it matches."""
    by_location = roll_up(cells, ["tanggal", "sumber", "lokasi_var", "gate_in_boo"]).select(
        "tanggal", "sumber", "lokasi_var", "gate_in_boo",
        F.col("jumlah_pelanggan").alias("taps"), F.col("total_amount").alias("amount"),
    )
    return roll_up(attribute(by_location, lookups), schemas.ROUTE_GROUP)


def stack_summaries(card_type: DataFrame | None = None, fare: DataFrame | None = None,
                    route: DataFrame | None = None) -> DataFrame:
    """Stack summaries in the stored form; each fills only its own dimension columns."""
    parts = []
    for name, df in (("card_type", card_type), ("fare", fare), ("route", route)):
        if df is None:
            continue
        cols = []
        for f in schemas.GOLD.fields:
            if f.name == "summary":
                cols.append(F.lit(name).alias("summary"))
            elif f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unstack(gold: DataFrame, summary: str) -> DataFrame:
    """One summary's rows from the stacked form, with its own columns."""
    schema = schemas.SUMMARY_NAMES[summary]
    return gold.where(F.col("summary") == summary).select(*schema.fieldNames())


class SummaryRejected(ValueError):
    """Raised when new summaries break a key rule; nothing is written."""


def gold_violations(gold: DataFrame) -> dict[str, int]:
    """Key-rule violations of stacked summaries, counted in one pass.

    ``null_key``: a summary row with a NULL key column (a successful tap with
    no date, card type, fare or direction). ``duplicate_key``: two rows with
    one stored key, which for the route summary means a code with two names.
    """
    null_key = (
        F.col("tanggal").isNull() | F.col("gate_in_boo").isNull()
        | ((F.col("summary") == "card_type") & F.col("card_type_var").isNull())
        | ((F.col("summary") == "fare") & F.col("fare_int").isNull())
        | ((F.col("summary") == "route") & F.col("route_code").isNull())
    )
    per_key = gold.groupBy(*schemas.GOLD_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max(null_key.cast("int")).alias("null_key")
    )
    row = per_key.agg(
        F.coalesce(F.sum("null_key"), F.lit(0)).alias("null_key"),
        F.count_if(F.col("n") > 1).alias("duplicate_key"),
    ).first()
    return {"null_key": int(row["null_key"]), "duplicate_key": int(row["duplicate_key"])}


def validate_gold(gold: DataFrame) -> None:
    """Raise ``SummaryRejected`` if any summary breaks a key rule."""
    bad = {rule: n for rule, n in gold_violations(gold).items() if n}
    if bad:
        raise SummaryRejected(f"summaries rejected: {bad}")
