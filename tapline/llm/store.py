"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapline.session import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage; the copy survives the loss of any executor.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
