"""Streaming jobs over a source folder, each with its own checkpoint and stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.plans import sqltext
from tapline.plans import summaries as summary_jobs
from tapline.operators.summaries import successful, summarize
from tapline.operators.attribution import attribute, route_lookups
from tapline.plans.dimensions import clean_roster, clean_routes, clean_shelters
from tapline.session import fresh_folder
from tapline.sources.tables import Sources
from tapline.sources.warehouse import StateTable
from tapline.streaming.feeds import read_stream, table_paths, tap_stream
from tapline.streaming.kept import (
    BY_CARD_TYPE_STREAM, BY_ROUTE_STREAM, KeptTaps, SummaryState, batch_name, card_type_summary, run_kept_stream,
)


def _run(spark: SparkSession, sources: str, label: str, summaries_for=None, files_per_trigger: int | None = None):
    root = fresh_folder(spark, label)
    summaries = summaries_for(root) if summaries_for else []
    sink = KeptTaps(spark, root, summaries)
    bus, shelter = table_paths(sources)
    run_kept_stream(spark, tap_stream(spark, bus, shelter, files_per_trigger), sink, f"{root}/checkpoint")
    return sink, summaries


def stream_dedup_taps(spark: SparkSession, sources: str) -> DataFrame:
    sink, _ = _run(spark, sources, "stream_dedup")
    return sink.result()


def card_type_state(spark: SparkSession, root: str) -> SummaryState:
    return SummaryState(StateTable(spark, f"{root}/by_card_type", BY_CARD_TYPE_STREAM), card_type_summary,
                        schemas.CARD_TYPE_KEY)


def route_state(spark: SparkSession, root: str, sources: str) -> SummaryState:
    """Route summary through lookups fixed for the stream's lifetime."""
    src = Sources(spark, sources)
    lookups = route_lookups(clean_roster(src.bus_roster), clean_shelters(src.shelter_corridors), clean_routes(src.routes))

    def compute(taps: DataFrame) -> DataFrame:
        return summarize(attribute(successful(taps), lookups), schemas.ROUTE_GROUP)

    return SummaryState(StateTable(spark, f"{root}/by_route", BY_ROUTE_STREAM), compute, schemas.ROUTE_GROUP)


def stream_card_type_summary(spark: SparkSession, sources: str) -> DataFrame:
    _, (summary,) = _run(spark, sources, "stream_card_type", lambda root: [card_type_state(spark, root)])
    return summary.table.read()


def stream_route_summary(spark: SparkSession, sources: str) -> DataFrame:
    _, (summary,) = _run(spark, sources, "stream_route", lambda root: [route_state(spark, root, sources)])
    return summary.table.read()


FAILED_RATE = schemas.struct([("lokasi_var", "string"), ("hour_start", "timestamp_ntz"), ("taps", "bigint"),
                              ("failed", "bigint"), ("failed_share", "double")])


def failed_rate_stream(shelter: DataFrame) -> DataFrame:
    """Running tap and failure counts per shelter and hour (every row counts)."""
    rows = shelter.where(F.col("shelter_name_var").isNotNull() & F.col("waktu_transaksi").isNotNull())
    hour = F.date_trunc("hour", F.col("waktu_transaksi")).cast("timestamp_ntz")
    failed = F.coalesce(F.col("status_var") != F.lit("S"), F.lit(True))
    return rows.groupBy(F.col("shelter_name_var").alias("lokasi_var"), hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("taps"), F.count_if(failed).alias("failed")
    ).withColumn("failed_share", F.col("failed") / F.col("taps"))


class SnapshotSink:
    """``foreachBatch`` sink storing each complete result once per batch id."""

    def __init__(self, table: StateTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run = batch_name(batch, batch_id)
        if not self.table.current_if_of(run):
            self.table.write(batch, run_id=run)


def stream_failed_tap_rate(spark: SparkSession, sources: str) -> DataFrame:
    root = fresh_folder(spark, "stream_failed_rate")
    table = StateTable(spark, f"{root}/failed_rate", FAILED_RATE)
    _, shelter_path = table_paths(sources)
    query = (failed_rate_stream(read_stream(spark, shelter_path, schemas.SHELTER_TAPS)).writeStream
             .outputMode("complete").foreachBatch(SnapshotSink(table))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()


# Reference SQL: a finished stream must equal the batch results over the same rows.
STREAM_DEDUP_TAPS_SQL = f"SELECT * EXCLUDE (etl_run_id, etl_loaded_at) FROM ({sqltext.CLEAN_BATCH})"
STREAM_CARD_TYPE_SUMMARY_SQL = ("SELECT tanggal, card_type_var, gate_in_boo, jumlah_pelanggan, total_amount "
                                f"FROM ({summary_jobs.SUMMARY_BY_CARD_TYPE_SQL})")
STREAM_ROUTE_SUMMARY_SQL = ("SELECT tanggal, route_code, route_name, gate_in_boo, jumlah_pelanggan, total_amount "
                            f"FROM ({summary_jobs.SUMMARY_BY_ROUTE_SQL})")
STREAM_FAILED_TAP_RATE_SQL = """
SELECT shelter_name_var AS lokasi_var, CAST(date_trunc('hour', waktu_transaksi) AS TIMESTAMP) AS hour_start,
       count(*) AS taps, count(*) FILTER (WHERE status_var IS NULL OR status_var <> 'S') AS failed,
       (count(*) FILTER (WHERE status_var IS NULL OR status_var <> 'S')) / count(*) AS failed_share
FROM shelter_taps WHERE shelter_name_var IS NOT NULL AND waktu_transaksi IS NOT NULL GROUP BY ALL
"""
