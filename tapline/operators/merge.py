"""Merges into stored tables: selective upsert and run-scoped replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           update_columns: Sequence[str] | None = None, null_safe_keys: bool = False) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``; no row is ever deleted.

    A key only in the target keeps its row; a key only in the batch takes the
    batch row; a key in both keeps the target's values except for
    ``update_columns`` (default: every non-key column), which take the batch's
    values, NULLs included. Sides are told apart by presence markers, never by
    ``coalesce``, so an incoming NULL overwrites. One shuffle join on the key.
    """
    columns = list(target.columns)
    updatable = set(columns) - set(keys) if update_columns is None else set(update_columns)
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in columns], F.lit(True).alias("t__present"))
    b = batch.select(*[F.col(c).alias(f"b__{c}") for c in columns], F.lit(True).alias("b__present"))
    if null_safe_keys:
        cond = [F.col(f"t__{k}").eqNullSafe(F.col(f"b__{k}")) for k in keys]
    else:
        cond = [F.col(f"t__{k}") == F.col(f"b__{k}") for k in keys]
    joined = t.join(b, cond, "full_outer")
    out = []
    for c in columns:
        if c in updatable and c not in keys:
            expr = F.when(F.col("b__present"), F.col(f"b__{c}")).otherwise(F.col(f"t__{c}"))
        else:
            expr = F.when(F.col("t__present"), F.col(f"t__{c}")).otherwise(F.col(f"b__{c}"))
        out.append(expr.alias(c))
    return joined.select(*out)


def replace_run(stored: DataFrame, batch: DataFrame, run_id: str, run_col: str = "etl_run_id") -> DataFrame:
    """Drop run ``run_id`` from ``stored`` and append ``batch``; other runs stay as they are."""
    kept = stored.where(~F.col(run_col).eqNullSafe(F.lit(run_id)))
    return kept.unionByName(batch.select(*stored.columns))
