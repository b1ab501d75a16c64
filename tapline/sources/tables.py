"""Scans of the source tables, bound by column name to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline import schemas


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them; absent columns read NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform_to(df, schemas.SOURCE_SCHEMAS[name])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table with a declared schema (a stored table that does not exist yet)."""
    return spark.createDataFrame([], schema)


class Sources:
    """The source tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCE_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
