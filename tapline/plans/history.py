"""Every version of each cleaned tap, with the runs between which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.conform import timestamp_literal
from tapline.plans import sqltext
from tapline.plans.cleaning import clean_feeds
from tapline.plans.runs import DAILY_RUN, PRIOR_RUN, RunStamp
from tapline.session import fresh_folder
from tapline.sources.tables import Sources
from tapline.sources.warehouse import StateTable

VALUES = [name for name, _ in schemas.SILVER_COLUMNS]
HISTORY = schemas.struct([*schemas.SILVER_COLUMNS, ("valid_from", "string"), ("valid_to", "string")])


def add_state(history: StateTable, taps: DataFrame, run_id: str) -> None:
    """Make ``taps`` the latest state: versions they lack end with this run, and those they bring begin with it.

    ``taps`` has one row per uuid. Adding the latest run again changes nothing. Both sides meet on uuid, by
    which the history is bucketed.
    """
    if history.current_if_of(run_id):
        return
    stored = history.read()
    valid = stored.where("valid_to is null").select(F.col("uuid").alias("old_uuid"), F.struct(*HISTORY.fieldNames()).alias("old"))
    fresh = taps.select(F.col("uuid").alias("new_uuid"), F.struct(*VALUES, F.lit(run_id).alias("valid_from"), F.lit(None).cast("string").alias("valid_to")).alias("new"))
    both = valid.join(fresh, F.col("old_uuid") == F.col("new_uuid"), "full_outer")
    same = F.col("old_uuid").isNotNull() & F.col("new_uuid").isNotNull()
    for name in VALUES:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    ended = F.when(F.col("old_uuid").isNotNull(), F.col("old").withField("valid_to", F.when(~same, F.lit(run_id))))
    begun = F.when(~same & F.col("new_uuid").isNotNull(), F.col("new"))
    versions = both.select(F.explode(F.array_compact(F.array(ended, begun))).alias("version")).select("version.*")
    history.write(stored.where("valid_to is not null").unionByName(versions), run_id=run_id)


def state_of(history: DataFrame, run_id: str) -> DataFrame:
    """The cleaned taps as they were after a run; run ids sort by time."""
    return history.where((F.col("valid_from") <= run_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > run_id))).select(*VALUES)


EVE_RUN = RunStamp.scheduled(dt.date(2025, 7, 23))


def tap_history(spark: SparkSession, sources: str) -> DataFrame:
    """The history of three states: the stored taps, and the feeds as they stood before and after the latest day."""
    src, history = Sources(spark, sources), StateTable(spark, fresh_folder(spark, "tap_history") + "/versions", HISTORY, bucket_key="uuid")
    known = F.col("insert_on_dtm") < timestamp_literal(dt.datetime.combine(DAILY_RUN.loaded_at.date(), dt.time()))
    add_state(history, src.clean_taps_prior, PRIOR_RUN.run_id)
    add_state(history, clean_feeds(src.bus_taps.where(known), src.shelter_taps.where(known), EVE_RUN), EVE_RUN.run_id)
    add_state(history, clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN), DAILY_RUN.run_id)
    return history.read()


# The reference SQL leaves out standard body numbers, so it misses versions that differ in nothing else.
_VALUES = ", ".join(c for c in VALUES if c != "lokasi_standardized")
_KNOWN = f"SELECT * FROM ({sqltext.RAW_FEEDS}) WHERE insert_on_dtm < TIMESTAMP '2025-07-24 00:00:00'"
_RUNS = f"['{PRIOR_RUN.run_id}', '{EVE_RUN.run_id}', '{DAILY_RUN.run_id}']"
TAP_HISTORY_SQL = f"""
WITH states AS (
  SELECT {_VALUES}, 1 AS n FROM clean_taps_prior
  UNION ALL SELECT {_VALUES}, 2 FROM ({sqltext.clean_sql(_KNOWN)})
  UNION ALL SELECT {_VALUES}, 3 FROM ({sqltext.CLEAN_BATCH})),
stretches AS (SELECT *, n - row_number() OVER (PARTITION BY {_VALUES} ORDER BY n) AS stretch FROM states)
SELECT {_VALUES}, {_RUNS}[min(n)] AS valid_from, {_RUNS}[max(n) + 1] AS valid_to FROM stretches GROUP BY {_VALUES}, stretch
"""
