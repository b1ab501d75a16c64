"""Landing and cleaning: stack the feeds, keep the first copy of each tap, standardise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.functions import normalize_identifier, service_date
from tapline.operators.conform import align_columns, conform_feed, stamp_lineage, union_feeds
from tapline.operators.dedup import first_inserted, keep_first
from tapline.plans import sqltext
from tapline.plans.runs import DAILY_RUN, RunStamp
from tapline.sources.tables import Sources


def stack_feeds(bus: DataFrame, shelter: DataFrame) -> DataFrame:
    """Both feeds in the raw layer's shape, without lineage: tagged, keyed by location."""
    tagged = union_feeds(
        conform_feed(bus, "BUS", "no_body_var", drop=["armada_id_var"]),
        conform_feed(shelter, "HALTE", "shelter_name_var", drop=["terminal_name_var"]),
    )
    raw = tagged.withColumn("tanggal", service_date("waktu_transaksi"))
    return raw.select(*[c for c in schemas.BRONZE.fieldNames() if c not in ("etl_run_id", "etl_loaded_at")])


def land_feeds(bus: DataFrame, shelter: DataFrame, stamp: RunStamp) -> DataFrame:
    """One raw-layer row per feed row, stamped with the run."""
    return align_columns(stamp_lineage(stack_feeds(bus, shelter), stamp.run_id, stamp.loaded_at), schemas.BRONZE)


def standardize(kept: DataFrame) -> DataFrame:
    """Standard body number for bus rows, success flag from the exact status ``'S'``."""
    return kept.withColumns({
        "lokasi_standardized": F.when(F.col("sumber") == "BUS", normalize_identifier("lokasi_var"))
        .otherwise(F.col("lokasi_var")),
        "is_pelanggan": F.col("status_var") == F.lit("S"),
    })


def clean_taps(raw: DataFrame, stamp: RunStamp) -> DataFrame:
    """One cleaned row per uuid: the earliest-inserted copy, standardised and flagged.

    The copy is chosen before the status is looked at, so an early failed copy
    hides a later successful one.
    """
    kept = keep_first(raw, ["uuid"], first_inserted())
    return align_columns(stamp_lineage(standardize(kept), stamp.run_id, stamp.loaded_at), schemas.SILVER)


def clean_feeds(bus: DataFrame, shelter: DataFrame, stamp: RunStamp = DAILY_RUN) -> DataFrame:
    return clean_taps(stack_feeds(bus, shelter), stamp)


def dedup_keep_first(spark: SparkSession, sources: str) -> DataFrame:
    """The copy of each uuid that reached the source first, and how many copies there were."""
    src = Sources(spark, sources)
    kept = keep_first(stack_feeds(src.bus_taps, src.shelter_taps), ["uuid"], first_inserted(), copies_col="copies")
    return kept.select("uuid", "sumber", "insert_on_dtm", "status_var", F.col("copies").cast("bigint"))


DEDUP_KEEP_FIRST_SQL = f"""
SELECT uuid, sumber, insert_on_dtm, status_var, copies
FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY {sqltext.KEEP_FIRST_ORDER}) AS rn,
             count(*) OVER (PARTITION BY uuid) AS copies
      FROM ({sqltext.RAW_FEEDS}))
WHERE rn = 1
"""


def normalize_body_number(spark: SparkSession, sources: str) -> DataFrame:
    """Each raw body number on bus taps (NULL included) with its standard form and tap count."""
    bus = Sources(spark, sources).bus_taps
    counts = bus.groupBy("no_body_var").agg(F.count(F.lit(1)).alias("taps"))
    return counts.select("no_body_var", normalize_identifier("no_body_var").alias("lokasi_standardized"), "taps")


def clean_batch(spark: SparkSession, sources: str) -> DataFrame:
    """One run's cleaned taps, straight from both feeds."""
    src = Sources(spark, sources)
    return clean_feeds(src.bus_taps, src.shelter_taps, DAILY_RUN)


CLEAN_BATCH_SQL = sqltext.CLEAN_BATCH
