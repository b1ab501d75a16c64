"""Constraint checks and column profiles, as DataFrames of violation counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.text import is_blank, is_padded

VIOLATIONS = "table_name string, rule string, column_name string, violations bigint"


def _long(rows: DataFrame, table: str, items: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one aggregated row into (table_name, rule, column_name, violations) rows."""
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                        F.col(alias).cast("bigint").alias("violations")) for rule, col, alias in items]
    return rows.select(F.inline(F.array(*structs)))


def rule_violations(df: DataFrame, table: str, limits: Mapping[str, int], key: str | None = None, key_value: Column | None = None) -> DataFrame:
    """Broken key and length rules of a table, counted in one scan.

    ``null_key`` and ``duplicate_key`` count rows whose key (``key_value``, if it
    is not the column as it stands) is NULL or occurs more than once;
    ``too_long`` counts texts with more code points than their limit. A row gives
    one entry for its key and one per broken limit, so only keys are shuffled.
    """
    entry = "struct<rule:int,value:string>"
    entries = [F.when(F.length(c) > n, F.struct(F.lit(i), F.lit(None)).cast(entry)) for i, (c, n) in enumerate(limits.items(), 1)]
    if key:
        entries.append(F.struct(F.lit(0), (F.col(key) if key_value is None else key_value).cast("string")).cast(entry))
    counted = df.select(F.inline(F.array_compact(F.array(*entries)))).groupBy("rule", "value").agg(F.count(F.lit(1)).alias("n"))
    of_key, null = F.col("rule") == 0, F.col("value").isNull()
    rules = {("null_key", key): of_key & null, ("duplicate_key", key): of_key & ~null & (F.col("n") > 1)} if key else {}
    rules |= {("too_long", c): F.col("rule") == i for i, c in enumerate(limits, 1)}
    row = counted.agg(*[F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0)).alias(f"v{i}") for i, broken in enumerate(rules.values())])
    return _long(row, table, [(rule, c, f"v{i}") for i, (rule, c) in enumerate(rules)])


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs, blank and padded text, and distinct values of every column, in one pass."""
    aggs, items = [F.count(F.lit(1)).alias("rows_total")], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        text = isinstance(field.dataType, T.StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(is_blank(c)) if text else F.lit(0)).alias(f"b{i}"),
            (F.count_if(is_padded(c)) if text else F.lit(0)).alias(f"p{i}"),
            F.countDistinct(c).alias(f"d{i}"),
        ]
        items.append((field.name, i))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                        F.col("rows_total").cast("bigint").alias("rows_total"),
                        F.col(f"n{i}").cast("bigint").alias("nulls"), F.col(f"b{i}").cast("bigint").alias("blanks"),
                        F.col(f"p{i}").cast("bigint").alias("padded"),
                        F.col(f"d{i}").cast("bigint").alias("distinct_values")) for name, i in items]
    return row.select(F.inline(F.array(*structs)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
