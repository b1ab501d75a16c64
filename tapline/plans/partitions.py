"""Merging a run into cleaned taps that are stored by day, rewriting only the days it touches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.conform import timestamp_literal
from tapline.operators.merge import upsert
from tapline.plans import loads, sqltext
from tapline.plans.cleaning import clean_taps, stack_feeds
from tapline.plans.daily import check_unique_key
from tapline.plans.runs import DAILY_RUN, PRIOR_RUN, RunStamp
from tapline.session import fresh_folder
from tapline.sources.partitioned import PartitionedTable
from tapline.sources.tables import Sources


def clean_recent_taps(bus: DataFrame, shelter: DataFrame, since: dt.datetime, stamp: RunStamp) -> DataFrame:
    """Cleaned taps with a copy that reached a feed at or after ``since``.

    All copies of such a tap count when one is chosen. Choosing it and looking
    for recent copies share one shuffle on uuid.
    """
    copies = stack_feeds(bus, shelter).withColumn("last_seen", F.max("insert_on_dtm").over(Window.partitionBy("uuid")))
    return clean_taps(copies.where(F.col("last_seen") >= timestamp_literal(since)).drop("last_seen"), stamp)


def merge_touched(table: PartitionedTable, batch: DataFrame, stamp: RunStamp) -> set[str]:
    """Merge cleaned taps into the table; returns the partitions rewritten.

    A stored tap stays in its partition even if the batch has it on another day,
    so partitions are found by uuid: one pass over the stored uuids and nothing
    else. Only the partitions that hold a matched tap or get a new one are then
    read, merged and written. ``batch`` is used twice; store it if it is costly.
    """
    place = table.part_of().alias("part")
    stored = table.read().select("uuid", place)
    found = batch.select("uuid", place.alias("own")).join(stored, "uuid", "left")
    touched = {r.part for r in found.select(F.coalesce("part", "own").alias("part")).distinct().collect()}
    merged = upsert(table.read(only=touched), batch, schemas.SILVER_KEY, schemas.SILVER_UPDATABLE)
    table.replace(merged, touched, stamp.run_id, stamp.loaded_at, validate=check_unique_key(schemas.SILVER_KEY))
    return touched


def prior_table(src: Sources, root: str) -> PartitionedTable:
    """The cleaned taps that earlier runs left, stored by day."""
    table = PartitionedTable(src.spark, f"{root}/clean_taps", schemas.SILVER, "tanggal")
    table.write(src.clean_taps_prior, PRIOR_RUN.run_id, PRIOR_RUN.loaded_at)
    return table


def latest_taps(src: Sources, root: str) -> DataFrame:
    """Cleaned taps that came in since the last run's day, stored under ``root``."""
    since = dt.datetime.combine(PRIOR_RUN.loaded_at.date(), dt.time())
    clean_recent_taps(src.bus_taps, src.shelter_taps, since, DAILY_RUN).write.parquet(f"{root}/batch")
    return src.spark.read.schema(schemas.SILVER).parquet(f"{root}/batch")


def touched_partition_merge(spark: SparkSession, sources: str) -> DataFrame:
    """The cleaned taps after merging what came in since the last run's day; ``rewritten`` marks replaced partitions."""
    src, root = Sources(spark, sources), fresh_folder(spark, "touched_partitions")
    table = prior_table(src, root)
    merge_touched(table, latest_taps(src, root), DAILY_RUN)
    new = table.rewritten()
    return table.read(only=new).withColumn("rewritten", F.lit(True)).unionByName(
        table.read(only=set(table.parts()) - new).withColumn("rewritten", F.lit(False)))


_RECENT = f"""
SELECT c.* FROM ({sqltext.CLEAN_BATCH}) c
WHERE c.uuid IN (SELECT uuid FROM ({sqltext.RAW_FEEDS}) WHERE insert_on_dtm >= TIMESTAMP '2025-07-16 00:00:00')
"""
MERGED_SQL = loads.merge_silver_sql("SELECT * FROM clean_taps_prior", _RECENT)
TOUCHED_PARTITION_MERGE_SQL = f"""
WITH batch AS ({_RECENT}),
merged AS ({MERGED_SQL}),
touched AS (SELECT DISTINCT m.tanggal FROM merged m JOIN batch b ON b.uuid = m.uuid)
SELECT m.*, EXISTS (SELECT 1 FROM touched t WHERE t.tanggal IS NOT DISTINCT FROM m.tanggal) AS rewritten FROM merged m
"""
