"""Keep-first deduplication: one whole row per key, chosen by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
               copies_col: str | None = None) -> DataFrame:
    """Keep the first row per key under ``order_by``; optionally count the copies.

    Spark plans ``row_number() = 1`` as a top-1 window group limit, so each
    task trims its rows before and after the shuffle on the key. The order
    must be total for the result to be repeatable.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn("_keep_rank", F.row_number().over(window))
    if copies_col:
        ranked = ranked.withColumn(copies_col, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return ranked.where(F.col("_keep_rank") == 1).drop("_keep_rank")


def source_rank(tag_col: str = "sumber", preferred: str = "BUS") -> Column:
    """0 for the preferred feed, 1 for any other: the tie-break between feeds."""
    return F.when(F.col(tag_col) == F.lit(preferred), F.lit(0)).otherwise(F.lit(1))


def first_inserted() -> list[Column]:
    """Earliest insert time first, NULL times last, the bus copy on ties."""
    return [
        F.col("insert_on_dtm").asc_nulls_last(),
        source_rank().asc(),
        F.col("waktu_transaksi").asc_nulls_last(),
        F.col("status_var").asc_nulls_last(),
        F.col("fare_int").asc_nulls_last(),
    ]
