"""Bringing stored taps and summaries back in line with the feeds.

The daily merge adds taps and refreshes a few columns. It never repairs a
corrected fare and never removes a tap deleted at the source. A resync replaces
the stored taps by what the feeds hold now, and says what that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.plans import daily, loads, sqltext
from tapline.plans.cleaning import clean_feeds
from tapline.plans.runs import DAILY_RUN, PRIOR_RUN, RunStamp
from tapline.sources.tables import Sources
from tapline.sources.warehouse import Warehouse

LINEAGE = ["etl_run_id", "etl_loaded_at"]
COMPARED = [c for c in schemas.SILVER.fieldNames() if c not in [*schemas.SILVER_KEY, *LINEAGE]]


def _side(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct(*df.columns).alias(name))


def side_by_side(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """(before, after): whole rows as structs, matched on ``keys`` with NULLs equal; NULL where a side has no row."""
    same = [F.col(f"before_{k}").eqNullSafe(F.col(f"after_{k}")) for k in keys]
    if keys == schemas.SILVER_KEY:  # never NULL; a plain comparison keeps the buckets of both sides
        same = [F.col("before_uuid") == F.col("after_uuid")]
    return _side(before, keys, "before").join(_side(after, keys, "after"), same, "full_outer").select("before", "after")


def differs(columns: list[str]) -> Column:
    """True where a side is missing or any of the columns differs."""
    equal = F.col("before").isNotNull() & F.col("after").isNotNull()
    for c in columns:
        equal = equal & F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))
    return ~equal


def restamped(both: DataFrame, columns: list[str], compared: list[str]) -> DataFrame:
    """The rows of the after side; those that equal their row before keep its run id and load time."""
    new = differs(compared)
    return both.where(F.col("after").isNotNull()).select(
        *[(F.when(new, F.col(f"after.{c}")).otherwise(F.col(f"before.{c}")) if c in LINEAGE else F.col(f"after.{c}")).alias(c) for c in columns])


def tap_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per tap that was added, removed or changed, with the columns that differ and the effect on revenue."""

    def revenue(side: str) -> Column:
        return F.when(F.col(f"{side}.is_pelanggan"), F.coalesce(F.col(f"{side}.fare_int"), F.lit(0)).cast("bigint")).otherwise(0)

    names = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in COMPARED]
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return side_by_side(before, after, schemas.SILVER_KEY).where(differs(COMPARED)).select(
        F.coalesce("before.uuid", "after.uuid").alias("uuid"), change.alias("change"),
        F.when(change == "changed", F.concat_ws(",", *names)).alias("changed_columns"),
        (revenue("after") - revenue("before")).cast("bigint").alias("revenue_change"))


def resync_taps(wh: Warehouse, fresh: DataFrame, stamp: RunStamp) -> DataFrame:
    """Replace the stored taps by ``fresh`` and return the log of changes, which becomes current with them.

    The log compares two states bucketed by uuid, so making it moves no taps.
    """
    before = wh.silver.read()
    rows = restamped(side_by_side(before, fresh, schemas.SILVER_KEY), schemas.SILVER.fieldNames(), COMPARED)
    wh.silver.write(rows, stamp.run_id, stamp.loaded_at, validate=daily.check_unique_key(schemas.SILVER_KEY),
                    beside={"changes": lambda written: tap_changes(before, written)})
    return wh.silver.read_beside("changes")


def _resynced(spark: SparkSession, sources: str, label: str) -> tuple[Warehouse, DataFrame]:
    src, wh = Sources(spark, sources), loads.new_warehouse(spark, label)
    loads.adopt_prior_state(wh, src, with_gold=False)
    return wh, resync_taps(wh, clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN), DAILY_RUN)


def resync_cleaned_taps(spark: SparkSession, sources: str) -> DataFrame:
    """Every tap whose stored row did not agree with the feeds, and what was wrong with it."""
    return _resynced(spark, sources, "resync")[1]


GROUP = ["summary", "tanggal", "card_type_var", "fare_int", "route_code", "route_name", "gate_in_boo"]
FIGURES = ["jumlah_pelanggan", "total_amount"]


def restate(wh: Warehouse, stamp: RunStamp) -> DataFrame:
    """Make the stored summaries those of the stored taps and return every figure that changed.

    Groups without a tap go. All three summaries and the list of corrections
    become current together; the reports are exported again.
    """
    before = wh.gold.read()
    fresh = daily.new_summaries(wh.silver.read(), daily.current_lookups(wh), stamp)

    def corrections(written: DataFrame) -> DataFrame:
        return side_by_side(before, written, GROUP).where(differs(FIGURES)).select(
            *[F.when(F.col("after").isNotNull(), F.col(f"after.{c}")).otherwise(F.col(f"before.{c}")).alias(c) for c in GROUP],
            *[F.col(f"{side}.{c}").alias(f"{short}_{side}") for side in ("before", "after")
              for c, short in zip(FIGURES, ("taps", "amount"), strict=True)])

    wh.gold.write(restamped(side_by_side(before, fresh, GROUP), schemas.GOLD.fieldNames(), FIGURES), stamp.run_id, stamp.loaded_at,
                  beside={"corrections": corrections})
    daily.export_reports(wh)
    return wh.gold.read_beside("corrections")


def restate_summaries(spark: SparkSession, sources: str) -> DataFrame:
    """Every published figure that a resync of the taps corrects."""
    src = Sources(spark, sources)
    wh, _ = _resynced(spark, sources, "restate")
    daily.refresh_dimensions(wh, src.routes, src.shelter_corridors, src.bus_roster, DAILY_RUN)
    wh.gold.write(daily.new_summaries(src.clean_taps_prior, daily.current_lookups(wh), PRIOR_RUN), PRIOR_RUN.run_id, PRIOR_RUN.loaded_at)
    return restate(wh, DAILY_RUN)


# The reference SQL leaves out standard body numbers, so it compares all other columns.
_TESTED = [c for c in COMPARED if c != "lokasi_standardized"]
_DIFFERENT = ", ".join(f"CASE WHEN p.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in _TESTED)
RESYNC_CLEANED_TAPS_SQL = f"""
SELECT * FROM (
  SELECT coalesce(p.uuid, c.uuid) AS uuid,
    CASE WHEN p.uuid IS NULL THEN 'added' WHEN c.uuid IS NULL THEN 'removed' WHEN concat_ws(',', {_DIFFERENT}) <> '' THEN 'changed' END AS change,
    CASE WHEN p.uuid IS NOT NULL AND c.uuid IS NOT NULL THEN concat_ws(',', {_DIFFERENT}) END AS changed_columns,
    CAST(CASE WHEN c.is_pelanggan THEN coalesce(c.fare_int, 0) ELSE 0 END - CASE WHEN p.is_pelanggan THEN coalesce(p.fare_int, 0) ELSE 0 END AS BIGINT)
      AS revenue_change
  FROM clean_taps_prior p FULL OUTER JOIN ({sqltext.CLEAN_BATCH}) c ON p.uuid = c.uuid)
WHERE change IS NOT NULL
"""
RESTATE_SUMMARIES_SQL = f"""
SELECT {', '.join(f'CASE WHEN a.here THEN a.{c} ELSE b.{c} END AS {c}' for c in GROUP)},
  b.jumlah_pelanggan AS taps_before, b.total_amount AS amount_before, a.jumlah_pelanggan AS taps_after, a.total_amount AS amount_after
FROM (SELECT *, TRUE AS here FROM ({loads.PRIOR_GOLD_SQL})) b
FULL OUTER JOIN (SELECT *, TRUE AS here FROM ({loads.FIRST_RUN_EMPTY_STATE_SQL})) a
  ON {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in GROUP)}
WHERE a.here IS NULL OR b.here IS NULL OR a.jumlah_pelanggan <> b.jumlah_pelanggan OR a.total_amount IS DISTINCT FROM b.total_amount
"""
