"""Conforming feeds: tag, rename, stack by name, align to a schema, stamp lineage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.sources.tables import conform_to


def conform_feed(df: DataFrame, tag: str, location_col: str, drop: Iterable[str] = (),
                 tag_col: str = "sumber", key_col: str = "lokasi_var") -> DataFrame:
    """Tag a feed's rows with their source and copy its location column to the shared key."""
    return df.withColumns({tag_col: F.lit(tag), key_col: F.col(location_col)}).drop(location_col, *drop)


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Stack feeds by column name, keeping duplicates; absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def align_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns in its order, cast; absent ones read NULL, others are dropped."""
    return conform_to(df, schema)


def timestamp_literal(value: dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def stamp_lineage(df: DataFrame, run_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Add the run id and one load time shared by the whole batch."""
    return df.withColumns({"etl_run_id": F.lit(run_id), "etl_loaded_at": timestamp_literal(loaded_at)})
