"""Streaming scans of the tap feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tapline import schemas
from tapline.plans.cleaning import stack_feeds


def watch_path(path: str) -> str:
    """A file source watches a folder or a glob; a single file is watched as a one-file glob."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[: -len(".parquet")] + "[.]parquet"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A folder's files as a stream; a batch takes all new files unless a number is given."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(watch_path(path))


def tap_stream(spark: SparkSession, bus_path: str, shelter_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream in the raw layer's shape (without lineage)."""
    return stack_feeds(read_stream(spark, bus_path, schemas.BUS_TAPS, files_per_trigger),
                       read_stream(spark, shelter_path, schemas.SHELTER_TAPS, files_per_trigger))


def table_paths(sources: str) -> tuple[str, str]:
    folder = sources.rstrip("/")
    return f"{folder}/bus_taps.parquet", f"{folder}/shelter_taps.parquet"
