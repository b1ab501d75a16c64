"""Replays: daily runs over the month, as the schedule would have run them.

A run on day D sees the feed rows inserted before D+1 00:00 (and, for a
month replay, rows with no insert time). A month replay stores what each run
adds or changes, not the whole table, so the state after any run can be read
back and the run repeated from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.conform import stamp_lineage
from tapline.operators.dedup import first_inserted, keep_first
from tapline.plans import daily
from tapline.plans.cleaning import stack_feeds, standardize
from tapline.plans.loads import feeds_of, new_warehouse
from tapline.plans.runs import RunStamp
from tapline.session import fresh_folder
from tapline.sources.tables import Sources

FIRST_DAY = dt.date(2025, 7, 1)
LAST_DAY = dt.date(2025, 8, 6)


def visible_at(df: DataFrame, cutoff: dt.datetime, include_unknown: bool) -> DataFrame:
    """Rows inserted before ``cutoff``; with ``include_unknown`` also rows with no insert time."""
    seen = F.col("insert_on_dtm") < F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    if include_unknown:
        seen = seen | F.col("insert_on_dtm").isNull()
    return df.where(seen)


def run_days(first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def next_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def tap_changes(bus: DataFrame, shelter: DataFrame, days: list[dt.date]) -> DataFrame:
    """The cleaned taps that each run adds or changes; ``run`` is its place in ``days``.

    A run updates a stored tap only when it sees an earlier-inserted copy than
    those before. Copies turn up in the order of their insert times, so that
    happens once at most, when the stored copy has no insert time. An update
    keeps the columns that a merge may not touch; ``was_pelanggan`` is the flag
    it replaces. One shuffle on uuid serves all runs.
    """
    run = F.greatest(F.lit(0), F.coalesce(F.datediff(F.to_date("insert_on_dtm"), F.lit(days[0])), F.lit(0)))
    seen = standardize(stack_feeds(bus, shelter)).withColumn("run", run).where(F.col("run") < len(days))
    fixed = [c for c in schemas.SILVER.fieldNames() if c not in [*schemas.SILVER_KEY, *schemas.SILVER_UPDATABLE]]
    copies = Window.partitionBy("uuid")
    by_run, by_insert = copies.orderBy("run", *first_inserted()), copies.orderBy(*first_inserted())
    ranked = seen.withColumns({
        "added": F.row_number().over(by_run) == 1,
        "kept": F.row_number().over(by_insert) == 1,
        "first_copy": F.first(F.struct("run", "is_pelanggan", *fixed)).over(by_run),
    }).where(F.col("added") | (F.col("kept") & (F.col("run") > F.col("first_copy.run"))))
    return ranked.select(
        "uuid", *[F.col(f"first_copy.{c}").alias(c) for c in fixed], "lokasi_standardized", "is_pelanggan",
        F.when(~F.col("added"), F.col("first_copy.is_pelanggan")).alias("was_pelanggan"), "run")


def stored_changes(spark: SparkSession, sources: str, days: list[dt.date]) -> DataFrame:
    """``tap_changes`` of the feeds, written with one partition per run."""
    src = Sources(spark, sources)
    path = fresh_folder(spark, "tap_changes")
    changes = tap_changes(src.bus_taps, src.shelter_taps, days)
    changes.write.partitionBy("run").parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


def state_after(changes: DataFrame, days: list[dt.date], run: int) -> DataFrame:
    """The cleaned taps as run number ``run`` left them; every tap carries that run's stamp."""
    latest = keep_first(changes.where(F.col("run") <= run), schemas.SILVER_KEY, [F.col("run").desc()])
    stamp = RunStamp.scheduled(days[run])
    return stamp_lineage(latest, stamp.run_id, stamp.loaded_at).select(*schemas.SILVER.fieldNames())


def replay_daily_runs(spark: SparkSession, sources: str) -> DataFrame:
    """The cleaned-tap table after replaying every daily merge of the month from empty."""
    days = run_days()
    return state_after(stored_changes(spark, sources, days), days, len(days) - 1)


def summary_after(changes: DataFrame, days: list[dt.date]) -> DataFrame:
    """The stored card-type summary after the last of the runs.

    Changed taps become additions to and removals from their group. Their
    running totals are the group's measures after each run. A run recomputes
    every group with a successful tap, so the group's stored row is that of the
    last run before it ran empty for good, or of the last run.
    """
    key = schemas.CARD_TYPE_KEY
    change = F.coalesce(F.col("is_pelanggan"), F.lit(False)).cast("int") - F.coalesce(F.col("was_pelanggan"), F.lit(False)).cast("int")
    per_run = changes.withColumn("change", change).where(F.col("change") != 0).groupBy(*key, "run").agg(
        F.sum("change").alias("taps"), F.sum(F.col("change") * F.col("fare_int").cast("bigint")).alias("amount"),
        F.sum(F.when(F.col("fare_int").isNotNull(), F.col("change"))).alias("priced"))
    in_order = Window.partitionBy(*key).orderBy("run")
    totals = per_run.select(
        *key, "run", *[F.sum(c).over(in_order).alias(c) for c in ("taps", "amount", "priced")],
        (F.lead("run", 1, len(days)).over(in_order) - 1).alias("last_run"))
    latest = keep_first(totals.where(F.col("taps") > 0), key, [F.col("run").desc()])
    stamps = [RunStamp.scheduled(day) for day in days]
    runs = changes.sparkSession.createDataFrame(
        [(i, s.run_id, s.loaded_at) for i, s in enumerate(stamps)], "last_run int, etl_run_id string, etl_loaded_at timestamp_ntz")
    return latest.join(runs, "last_run").select(
        *key, F.col("taps").alias("jumlah_pelanggan"), F.when(F.col("priced") > 0, F.col("amount")).alias("total_amount"),
        "etl_run_id", "etl_loaded_at")


def replay_daily_gold(spark: SparkSession, sources: str) -> DataFrame:
    """The stored card-type summary after replaying every daily run of the month."""
    days = run_days()
    return summary_after(stored_changes(spark, sources, days), days)


RUN_A = RunStamp.scheduled(dt.date(2025, 7, 23))
RUN_B = RunStamp.scheduled(dt.date(2025, 7, 24))


def late_tap_update(spark: SparkSession, sources: str) -> DataFrame:
    """Past days of the card-type summary that a later run with late taps changed or added."""
    src = Sources(spark, sources)
    wh = new_warehouse(spark, "late_taps")
    feeds = feeds_of(src)
    cutoff = next_midnight(RUN_A.loaded_at.date())
    early = daily.Feeds(bus=visible_at(feeds.bus, cutoff, False), shelter=visible_at(feeds.shelter, cutoff, False),
                        routes=feeds.routes, shelters=feeds.shelters, roster=feeds.roster)
    daily.run_daily_load(wh, early, RUN_A, stop_after="gold")
    state_a = wh.gold.current()
    daily.run_daily_load(wh, feeds, RUN_B, stop_after="gold")
    before = wh.gold.read(state_a).where(F.col("summary") == "card_type").select(
        *[F.col(k).alias(f"a_{k}") for k in schemas.CARD_TYPE_KEY],
        F.col("jumlah_pelanggan").alias("taps_before"), F.col("total_amount").alias("amount_before"),
    )
    after = wh.gold.read().where((F.col("summary") == "card_type") & (F.col("tanggal") < F.lit(RUN_B.loaded_at.date())))
    cond = [after[k].eqNullSafe(before[f"a_{k}"]) for k in schemas.CARD_TYPE_KEY]
    joined = after.join(before, cond, "left")
    changed = (F.col("a_tanggal").isNull() & F.col("taps_before").isNull()) | ~(
        F.col("jumlah_pelanggan").eqNullSafe(F.col("taps_before")) & F.col("total_amount").eqNullSafe(F.col("amount_before"))
    )
    return joined.where(changed).select("tanggal", "card_type_var", "gate_in_boo", "taps_before", "amount_before",
                                        "jumlah_pelanggan", "total_amount", "etl_run_id")


def _late_tap_update_sql() -> str:
    from tapline.plans import loads, sqltext

    def stamp(run: RunStamp) -> tuple[str, str]:
        return f"'{run.run_id}'", f"TIMESTAMP '{run.loaded_at:%Y-%m-%d %H:%M:%S}'"

    early = sqltext.RAW_FEEDS.replace("FROM bus_taps", "FROM bus_taps WHERE insert_on_dtm < TIMESTAMP '2025-07-24 00:00:00'").replace(
        "FROM shelter_taps", "FROM shelter_taps WHERE insert_on_dtm < TIMESTAMP '2025-07-24 00:00:00'")
    silver_a = sqltext.clean_sql(early, *stamp(RUN_A))
    gold_a = loads.gold_sql(silver_a, *stamp(RUN_A))
    silver_b = loads.merge_silver_sql(silver_a, sqltext.clean_sql(sqltext.RAW_FEEDS, *stamp(RUN_B)))
    gold_b = loads.merge_gold_sql(gold_a, loads.gold_sql(silver_b, *stamp(RUN_B)))
    return f"""
SELECT b.tanggal, b.card_type_var, b.gate_in_boo, a.jumlah_pelanggan AS taps_before, a.total_amount AS amount_before,
       b.jumlah_pelanggan, b.total_amount, b.etl_run_id
FROM (SELECT * FROM ({gold_b}) WHERE summary = 'card_type' AND tanggal < DATE '2025-07-24') b
LEFT JOIN (SELECT * FROM ({gold_a}) WHERE summary = 'card_type') a
  ON a.tanggal IS NOT DISTINCT FROM b.tanggal AND a.card_type_var IS NOT DISTINCT FROM b.card_type_var
 AND a.gate_in_boo IS NOT DISTINCT FROM b.gate_in_boo
WHERE a.summary IS NULL OR a.jumlah_pelanggan IS DISTINCT FROM b.jumlah_pelanggan
   OR a.total_amount IS DISTINCT FROM b.total_amount
"""


LATE_TAP_UPDATE_SQL = _late_tap_update_sql()
