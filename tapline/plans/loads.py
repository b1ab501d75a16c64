"""Daily-load jobs over a source folder, each in a warehouse of its own.

The stored state a job starts from is built the way the schedule would have
left it: the cleaned taps of earlier runs (``clean_taps_prior``) and the
summaries of the last earlier run computed over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.summaries import stack_summaries, successful, summarize
from tapline.operators.conform import stamp_lineage
from tapline.plans import daily, sqltext
from tapline.plans.daily import Feeds
from tapline.plans.runs import DAILY_RUN, PRIOR_RUN, RunStamp
from tapline.session import fresh_folder
from tapline.sources.tables import Sources
from tapline.sources.warehouse import Warehouse


def feeds_of(src: Sources) -> Feeds:
    return Feeds(bus=src.bus_taps, shelter=src.shelter_taps, routes=src.routes,
                 shelters=src.shelter_corridors, roster=src.bus_roster)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, label))


def adopt_prior_state(wh: Warehouse, src: Sources, with_gold: bool = True) -> None:
    """Store the earlier runs' cleaned taps and, optionally, their summaries.

    The adopted taps are not key-checked on their own: the first merge into
    them checks the merged table, which keeps any repeated or NULL uuid.
    """
    wh.silver.write(src.clean_taps_prior, PRIOR_RUN.run_id, PRIOR_RUN.loaded_at)
    if with_gold:
        daily.refresh_dimensions(wh, src.routes, src.shelter_corridors, src.bus_roster, PRIOR_RUN)
        daily.build_gold(wh, PRIOR_RUN)


def _daily_state(spark: SparkSession, sources: str, label: str, stop_after: str | None = None) -> Warehouse:
    src = Sources(spark, sources)
    wh = new_warehouse(spark, label)
    adopt_prior_state(wh, src)
    daily.run_daily_load(wh, feeds_of(src), DAILY_RUN, stop_after=stop_after)
    return wh


def build_bronze(spark: SparkSession, sources: str) -> DataFrame:
    """Run R of the raw layer after landing both feeds."""
    src = Sources(spark, sources)
    wh = new_warehouse(spark, "build_bronze")
    daily.build_bronze(wh, src.bus_taps, src.shelter_taps, DAILY_RUN)
    return wh.raw.run(DAILY_RUN.run_id)


def refresh_dimensions(spark: SparkSession, sources: str) -> DataFrame:
    """Rows written to each lookup."""
    src = Sources(spark, sources)
    wh = new_warehouse(spark, "refresh_dimensions")
    written = daily.refresh_dimensions(wh, src.routes, src.shelter_corridors, src.bus_roster, DAILY_RUN)
    return spark.createDataFrame(list(written.items()), "table_name string, row_count bigint")


def build_silver(spark: SparkSession, sources: str) -> DataFrame:
    """The cleaned-tap table after merging run R into the earlier runs' taps."""
    src = Sources(spark, sources)
    wh = new_warehouse(spark, "build_silver")
    adopt_prior_state(wh, src, with_gold=False)
    daily.build_bronze(wh, src.bus_taps, src.shelter_taps, DAILY_RUN)
    daily.build_silver(wh, DAILY_RUN)
    return wh.silver.read()


def build_gold(spark: SparkSession, sources: str) -> DataFrame:
    """The stored summaries after run R's recompute and merge."""
    return _daily_state(spark, sources, "build_gold", stop_after="gold").gold.read()


def run_daily_load(spark: SparkSession, sources: str) -> DataFrame:
    """The whole daily load for run R; returns the stored summaries."""
    return _daily_state(spark, sources, "run_daily_load").gold.read()


def export_reports(spark: SparkSession, sources: str) -> DataFrame:
    """Every line of the three CSV reports written by the daily load."""
    wh = _daily_state(spark, sources, "export_reports", stop_after="gold")
    frames = daily.export_reports(wh)
    parts = [lines.select(F.lit(name).alias("report"), "line_no", "line") for name, lines in frames.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def first_run_empty_state(spark: SparkSession, sources: str) -> DataFrame:
    """The daily load with nothing stored yet; missing tables read as empty typed tables."""
    src = Sources(spark, sources)
    wh = new_warehouse(spark, "first_run")
    daily.run_daily_load(wh, feeds_of(src), DAILY_RUN)
    return wh.gold.read()


RERUN = RunStamp(DAILY_RUN.run_id, DAILY_RUN.loaded_at.replace(minute=30, second=0))


def rerun_same_run(spark: SparkSession, sources: str) -> DataFrame:
    """Run R twice; the second run only changes load times."""
    src = Sources(spark, sources)
    wh = new_warehouse(spark, "rerun")
    adopt_prior_state(wh, src)
    daily.run_daily_load(wh, feeds_of(src), DAILY_RUN)
    daily.run_daily_load(wh, feeds_of(src), RERUN)
    return wh.gold.read()


def stage_row_counts(spark: SparkSession, sources: str) -> DataFrame:
    """Rows read or written by each stage of the daily load."""
    src = Sources(spark, sources)
    wh = new_warehouse(spark, "stage_counts")
    adopt_prior_state(wh, src)
    counts = daily.run_daily_load(wh, feeds_of(src), DAILY_RUN).counts
    bus, shelter = src.bus_taps.count(), src.shelter_taps.count()
    rows = [
        ("bus_read", bus), ("shelter_read", shelter),
        ("bronze_written", wh.raw.run(DAILY_RUN.run_id).count()),
        ("routes_written", counts["routes_written"]), ("shelters_written", counts["shelters_written"]),
        ("roster_written", counts["roster_written"]),
        ("silver_batch", counts["silver_batch"]), ("silver_total", counts["silver_total"]),
        ("gold_card_type", counts["gold_card_type"]), ("gold_fare", counts["gold_fare"]),
        ("gold_route", counts["gold_route"]),
        ("report_lines", counts["gold_card_type"] + counts["gold_fare"] + counts["gold_route"]),
    ]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def preview_limit(spark: SparkSession, sources: str) -> DataFrame:
    """The first ten stored route rows in a repeatable order."""
    gold = build_gold(spark, sources)
    route = gold.where(F.col("summary") == "route").drop("summary", "card_type_var", "fare_int")
    order = [F.col("tanggal").asc_nulls_first(), F.col("route_code").asc_nulls_first(),
             F.col("gate_in_boo").asc_nulls_first()]
    top = route.orderBy(*order).limit(10)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *schemas.BY_ROUTE.fieldNames())


def rebuild(silver: DataFrame, lookups, stamp: RunStamp) -> DataFrame:
    """The three summaries from scratch over ``silver``, stacked, with no merge."""
    return daily.new_summaries(silver, lookups, stamp)


def _silver_after_run(spark: SparkSession, sources: str, label: str) -> tuple[Warehouse, Sources]:
    src = Sources(spark, sources)
    wh = new_warehouse(spark, label)
    adopt_prior_state(wh, src, with_gold=False)
    daily.build_bronze(wh, src.bus_taps, src.shelter_taps, DAILY_RUN)
    daily.refresh_dimensions(wh, src.routes, src.shelter_corridors, src.bus_roster, DAILY_RUN)
    daily.build_silver(wh, DAILY_RUN)
    return wh, src


def rebuild_gold(spark: SparkSession, sources: str) -> DataFrame:
    """Summaries rebuilt from all cleaned taps after run R; unsupported groups are absent."""
    wh, _ = _silver_after_run(spark, sources, "rebuild_gold")
    return rebuild(wh.silver.read(), daily.current_lookups(wh), DAILY_RUN)


def _null_safe_key(a: DataFrame, b: DataFrame):
    return [a[k].eqNullSafe(b[k]) for k in schemas.GOLD_KEY]


def stale_gold_groups(spark: SparkSession, sources: str) -> DataFrame:
    """Stored summary rows that no current successful tap supports any more."""
    wh = _daily_state(spark, sources, "stale_gold", stop_after="gold")
    stored = wh.gold.read()
    fresh = rebuild(wh.silver.read(), daily.current_lookups(wh), DAILY_RUN).select(*schemas.GOLD_KEY)
    return stored.join(fresh, _null_safe_key(stored, fresh), "left_anti")


def summary_reconciliation(spark: SparkSession, sources: str) -> DataFrame:
    """Per day and direction, the three stored summaries' tap and fare totals side by side."""
    gold = build_gold(spark, sources)
    sums = []
    for s in ("card_type", "fare", "route"):
        sums += [F.sum(F.when(F.col("summary") == s, F.col("jumlah_pelanggan"))).alias(f"taps_{s}"),
                 F.sum(F.when(F.col("summary") == s, F.col("total_amount"))).alias(f"amount_{s}")]
    per_day = gold.groupBy("tanggal", "gate_in_boo").agg(*sums)
    filled = per_day.select("tanggal", "gate_in_boo", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in per_day.columns[2:]
    ])
    agree = (F.col("taps_card_type") == F.col("taps_fare")) & (F.col("amount_card_type") == F.col("amount_fare"))
    return filled.withColumn("card_fare_agree", agree)


def status_flag_drift(spark: SparkSession, sources: str) -> DataFrame:
    """Cleaned taps whose success flag disagrees with their stored status (NULL-safe)."""
    silver = build_silver(spark, sources)
    drift = ~F.col("is_pelanggan").eqNullSafe(F.col("status_var") == F.lit("S"))
    return silver.where(drift).select("uuid", "sumber", "tanggal", "status_var", "is_pelanggan", "etl_run_id")


def touched_dates_recompute(spark: SparkSession, sources: str) -> DataFrame:
    """Card-type and fare summaries recomputed only for the days run R touched.

    Touched days are those of taps the merge inserted or whose flag it
    changed. Merging these rows into the earlier summaries gives the same
    measures as a full rebuild on every day with successful taps.
    """
    src = Sources(spark, sources)
    wh, _ = _silver_after_run(spark, sources, "touched_dates")
    after = wh.silver.read()
    before = src.clean_taps_prior.select("uuid", F.col("is_pelanggan").alias("was_pelanggan"),
                                         F.lit(True).alias("was_stored"))
    changed = after.join(before, "uuid", "left").where(
        F.col("was_stored").isNull() | ~F.col("is_pelanggan").eqNullSafe(F.col("was_pelanggan"))
    )
    days = changed.select("tanggal").distinct()
    taps = successful(after).join(days, after["tanggal"].eqNullSafe(days["tanggal"]), "left_semi")
    stacked = stack_summaries(card_type=summarize(taps, schemas.CARD_TYPE_KEY), fare=summarize(taps, schemas.FARE_KEY))
    stamped = stamp_lineage(stacked, DAILY_RUN.run_id, DAILY_RUN.loaded_at)
    return stamped.select("summary", "tanggal", "card_type_var", "fare_int", "gate_in_boo",
                          "jumlah_pelanggan", "total_amount", "etl_run_id", "etl_loaded_at")


# ---------------------------------------------------------------- reference SQL

_SILVER_COLS = [c for c in schemas.SILVER.fieldNames() if c != "lokasi_standardized"]

BUILD_BRONZE_SQL = (f"SELECT *, {sqltext.RUN_ID} AS etl_run_id, {sqltext.LOADED_AT} AS etl_loaded_at "
                    f"FROM ({sqltext.RAW_FEEDS})")

REFRESH_DIMENSIONS_SQL = """
SELECT 'routes' AS table_name, count(*) AS row_count FROM routes
UNION ALL SELECT 'shelter_corridors', count(*) FROM shelter_corridors
UNION ALL SELECT 'bus_roster', count(*) FROM bus_roster
"""


def merge_silver_sql(target: str, batch: str) -> str:
    cols = []
    for c in _SILVER_COLS:
        if c in schemas.SILVER_UPDATABLE:
            cols.append(f"CASE WHEN b.uuid IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN t.uuid IS NOT NULL THEN t.{c} ELSE b.{c} END AS {c}")
    return f"SELECT {', '.join(cols)} FROM ({target}) t FULL OUTER JOIN ({batch}) b ON t.uuid = b.uuid"


BUILD_SILVER_SQL = merge_silver_sql("SELECT * FROM clean_taps_prior", sqltext.CLEAN_BATCH)


def gold_sql(silver: str, run_id: str, loaded_at: str) -> str:
    """The three summaries over ``silver``, stacked, stamped."""
    succ = sqltext.successful_sql(silver)
    stamp = f"{run_id} AS etl_run_id, {loaded_at} AS etl_loaded_at"
    measures = "count(*) AS jumlah_pelanggan, CAST(sum(fare_int) AS BIGINT) AS total_amount"
    route = sqltext.route_group_sql(succ)
    return f"""
SELECT 'card_type' AS summary, tanggal, card_type_var, CAST(NULL AS INTEGER) AS fare_int,
       CAST(NULL AS VARCHAR) AS route_code, CAST(NULL AS VARCHAR) AS route_name, gate_in_boo, {measures}, {stamp}
FROM ({succ}) GROUP BY tanggal, card_type_var, gate_in_boo
UNION ALL
SELECT 'fare', tanggal, NULL, fare_int, NULL, NULL, gate_in_boo, {measures}, {stamp}
FROM ({succ}) GROUP BY tanggal, fare_int, gate_in_boo
UNION ALL
SELECT 'route', tanggal, NULL, NULL, route_code, route_name, gate_in_boo, jumlah_pelanggan, total_amount, {stamp}
FROM ({route})
"""


def merge_gold_sql(stored: str, fresh: str) -> str:
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM n.{k}" for k in schemas.GOLD_KEY)
    cols = []
    for c in schemas.GOLD.fieldNames():
        side = "s" if c in schemas.GOLD_KEY else "n"
        other = "n" if side == "s" else "s"
        marker = "s_present" if side == "s" else "n_present"
        cols.append(f"CASE WHEN {side}.{marker} THEN {side}.{c} ELSE {other}.{c} END AS {c}")
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, TRUE AS s_present FROM ({stored})) s "
            f"FULL OUTER JOIN (SELECT *, TRUE AS n_present FROM ({fresh})) n ON {on}")


PRIOR_GOLD_SQL = gold_sql("SELECT * FROM clean_taps_prior", sqltext.PRIOR_RUN_ID, sqltext.PRIOR_LOADED_AT)
REBUILD_GOLD_SQL = gold_sql(BUILD_SILVER_SQL, sqltext.RUN_ID, sqltext.LOADED_AT)
BUILD_GOLD_SQL = merge_gold_sql(PRIOR_GOLD_SQL, REBUILD_GOLD_SQL)
RUN_DAILY_LOAD_SQL = BUILD_GOLD_SQL
FIRST_RUN_EMPTY_STATE_SQL = gold_sql(sqltext.CLEAN_BATCH, sqltext.RUN_ID, sqltext.LOADED_AT)
RERUN_SAME_RUN_SQL = merge_gold_sql(
    PRIOR_GOLD_SQL, gold_sql(BUILD_SILVER_SQL, sqltext.RUN_ID, f"TIMESTAMP '{RERUN.loaded_at:%Y-%m-%d %H:%M:%S}'")
)

STALE_GOLD_GROUPS_SQL = f"""
SELECT g.* FROM ({BUILD_GOLD_SQL}) g
WHERE NOT EXISTS (SELECT 1 FROM ({REBUILD_GOLD_SQL}) r WHERE
  {' AND '.join(f'g.{k} IS NOT DISTINCT FROM r.{k}' for k in schemas.GOLD_KEY)})
"""

SUMMARY_RECONCILIATION_SQL = f"""
SELECT tanggal, gate_in_boo,
  CAST(coalesce(sum(CASE WHEN summary = 'card_type' THEN jumlah_pelanggan END), 0) AS BIGINT) AS taps_card_type,
  CAST(coalesce(sum(CASE WHEN summary = 'card_type' THEN total_amount END), 0) AS BIGINT) AS amount_card_type,
  CAST(coalesce(sum(CASE WHEN summary = 'fare' THEN jumlah_pelanggan END), 0) AS BIGINT) AS taps_fare,
  CAST(coalesce(sum(CASE WHEN summary = 'fare' THEN total_amount END), 0) AS BIGINT) AS amount_fare,
  CAST(coalesce(sum(CASE WHEN summary = 'route' THEN jumlah_pelanggan END), 0) AS BIGINT) AS taps_route,
  CAST(coalesce(sum(CASE WHEN summary = 'route' THEN total_amount END), 0) AS BIGINT) AS amount_route,
  coalesce(sum(CASE WHEN summary = 'card_type' THEN jumlah_pelanggan END), 0)
    = coalesce(sum(CASE WHEN summary = 'fare' THEN jumlah_pelanggan END), 0)
  AND coalesce(sum(CASE WHEN summary = 'card_type' THEN total_amount END), 0)
    = coalesce(sum(CASE WHEN summary = 'fare' THEN total_amount END), 0) AS card_fare_agree
FROM ({BUILD_GOLD_SQL}) GROUP BY tanggal, gate_in_boo
"""

STATUS_FLAG_DRIFT_SQL = f"""
SELECT uuid, sumber, tanggal, status_var, is_pelanggan, etl_run_id FROM ({BUILD_SILVER_SQL})
WHERE is_pelanggan IS DISTINCT FROM (status_var = 'S')
"""

PREVIEW_LIMIT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tanggal NULLS FIRST, route_code NULLS FIRST, gate_in_boo NULLS FIRST) AS INTEGER) AS rank,
       tanggal, route_code, route_name, gate_in_boo, jumlah_pelanggan, total_amount, etl_run_id, etl_loaded_at
FROM ({BUILD_GOLD_SQL}) WHERE summary = 'route'
ORDER BY tanggal NULLS FIRST, route_code NULLS FIRST, gate_in_boo NULLS FIRST LIMIT 10
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH g AS ({BUILD_GOLD_SQL})
SELECT 'bus_read' AS stage, (SELECT count(*) FROM bus_taps) AS row_count
UNION ALL SELECT 'shelter_read', (SELECT count(*) FROM shelter_taps)
UNION ALL SELECT 'bronze_written', (SELECT count(*) FROM bus_taps) + (SELECT count(*) FROM shelter_taps)
UNION ALL SELECT 'routes_written', (SELECT count(*) FROM routes)
UNION ALL SELECT 'shelters_written', (SELECT count(*) FROM shelter_corridors)
UNION ALL SELECT 'roster_written', (SELECT count(*) FROM bus_roster)
UNION ALL SELECT 'silver_batch', (SELECT count(DISTINCT uuid) FROM ({sqltext.RAW_FEEDS}))
UNION ALL SELECT 'silver_total', (SELECT count(*) FROM ({BUILD_SILVER_SQL}))
UNION ALL SELECT 'gold_card_type', (SELECT count(*) FROM g WHERE summary = 'card_type')
UNION ALL SELECT 'gold_fare', (SELECT count(*) FROM g WHERE summary = 'fare')
UNION ALL SELECT 'gold_route', (SELECT count(*) FROM g WHERE summary = 'route')
UNION ALL SELECT 'report_lines', (SELECT count(*) FROM g)
"""


def _csv_sql(expr: str, kind: str) -> str:
    if kind == "bool":
        return f"coalesce(CASE WHEN {expr} THEN 'True' WHEN NOT {expr} THEN 'False' END, '')"
    if kind == "date":
        return f"coalesce(strftime({expr}, '%Y-%m-%d'), '')"
    if kind == "ts":
        return f"coalesce(strftime({expr}, '%Y-%m-%d %H:%M:%S.%f'), '')"
    if kind == "text":
        return (f"coalesce(CASE WHEN regexp_matches({expr}, '[\",\\r\\n]') "
                f"THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE {expr} END, '')")
    return f"coalesce(CAST({expr} AS VARCHAR), '')"


def _report_sql(name: str, summary: str, dims: list[tuple[str, str]], order_dim: str) -> str:
    cols = [("tanggal", "date")] + dims + [("gate_in_boo", "bool"), ("jumlah_pelanggan", "int"),
                                           ("total_amount", "int"), ("etl_run_id", "text"), ("etl_loaded_at", "ts")]
    header = ",".join(c for c, _ in cols)
    line = " || ',' || ".join(_csv_sql(c, k) for c, k in cols)
    return f"""
SELECT '{name}' AS report, CAST(1 AS BIGINT) AS line_no, '{header}' AS line
UNION ALL
SELECT '{name}', CAST(1 + row_number() OVER (ORDER BY tanggal NULLS FIRST, {order_dim} NULLS FIRST, gate_in_boo NULLS FIRST) AS BIGINT),
       {line}
FROM ({BUILD_GOLD_SQL}) WHERE summary = '{summary}'
"""


EXPORT_REPORTS_SQL = " UNION ALL ".join([
    _report_sql("by_card_type", "card_type", [("card_type_var", "text")], "card_type_var"),
    _report_sql("by_route", "route", [("route_code", "text"), ("route_name", "text")], "route_code"),
    _report_sql("by_fare", "fare", [("fare_int", "int")], "fare_int"),
])


def _card_fare_sql(silver: str, days: str) -> str:
    succ = f"SELECT * FROM ({sqltext.successful_sql(silver)}) s WHERE EXISTS (SELECT 1 FROM ({days}) d WHERE d.tanggal IS NOT DISTINCT FROM s.tanggal)"
    stamp = f"{sqltext.RUN_ID} AS etl_run_id, {sqltext.LOADED_AT} AS etl_loaded_at"
    measures = "count(*) AS jumlah_pelanggan, CAST(sum(fare_int) AS BIGINT) AS total_amount"
    return f"""
SELECT 'card_type' AS summary, tanggal, card_type_var, CAST(NULL AS INTEGER) AS fare_int, gate_in_boo, {measures}, {stamp}
FROM ({succ}) GROUP BY tanggal, card_type_var, gate_in_boo
UNION ALL
SELECT 'fare', tanggal, NULL, fare_int, gate_in_boo, {measures}, {stamp}
FROM ({succ}) GROUP BY tanggal, fare_int, gate_in_boo
"""


_TOUCHED_DAYS = f"""
SELECT DISTINCT a.tanggal FROM ({BUILD_SILVER_SQL}) a LEFT JOIN clean_taps_prior p ON p.uuid = a.uuid
WHERE p.uuid IS NULL OR a.is_pelanggan IS DISTINCT FROM p.is_pelanggan
"""
TOUCHED_DATES_RECOMPUTE_SQL = _card_fare_sql(BUILD_SILVER_SQL, _TOUCHED_DAYS)
