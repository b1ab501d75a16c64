"""JDBC source and sink for the tap feeds' home database.

Reads are split into ``partitions`` range queries over a numeric or date
column so that executors pull in parallel; loads replace a table's rows but
keep its declared schema (``truncate``), as a source table's owner expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tapline.sources.tables import conform_to


def read_table(spark: SparkSession, url: str, table: str, schema: T.StructType, properties: dict[str, str],
               split_column: str | None = None, lower: str | None = None, upper: str | None = None,
               partitions: int = 1) -> DataFrame:
    """Read a whole table, optionally as ``partitions`` parallel range scans on ``split_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if split_column:
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return conform_to(reader.load(), schema)


def truncate_load(df: DataFrame, url: str, table: str, schema: T.StructType, properties: dict[str, str]) -> None:
    """Replace all rows of ``table``, keeping its declared columns and types."""
    (conform_to(df, schema).write.format("jdbc").option("url", url).option("dbtable", table)
     .option("truncate", True).options(**properties).mode("overwrite").save())
