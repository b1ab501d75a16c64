"""Streaming landing of both feeds in the raw layer, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline import schemas
from tapline.plans import sqltext
from tapline.session import fresh_folder
from tapline.streaming.feeds import table_paths, tap_stream

RAW_STREAM = schemas.struct([(f.name, f.dataType.simpleString()) for f in schemas.BRONZE.fields
                             if f.name not in ("etl_run_id", "etl_loaded_at")])


def land_stream(spark: SparkSession, bus_path: str, shelter_path: str, out: str, checkpoint: str,
                files_per_trigger: int | None = None) -> None:
    """Process all available input into the Parquet file sink at ``out``.

    The file sink commits each batch in its metadata log, so a restart from
    ``checkpoint`` neither loses nor repeats rows.
    """
    query = (tap_stream(spark, bus_path, shelter_path, files_per_trigger).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    query.awaitTermination()


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """Landed rows; only files committed by the sink's log are read."""
    return spark.read.schema(RAW_STREAM).parquet(out)


def stream_bronze_append(spark: SparkSession, sources: str) -> DataFrame:
    root = fresh_folder(spark, "stream_bronze")
    land_stream(spark, *table_paths(sources), out=f"{root}/raw", checkpoint=f"{root}/checkpoint")
    return read_landed(spark, f"{root}/raw")


# Reference SQL: every feed row, stacked as the raw layer holds it.
STREAM_BRONZE_APPEND_SQL = sqltext.RAW_FEEDS
