"""A stored table in date partitions, of which a run replaces only those it touches.

Every state is a commit file that lists its partitions and the state whose
folder holds each. A new state writes folders for the replaced partitions and
refers to the old ones for all others, so untouched files are neither read nor
written. As with every state table, nothing changes before the commit file is
there.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.sources import fs
from tapline.sources.tables import conform_to, empty
from tapline.sources.warehouse import COMMIT_FILE, StateTable

#: Name of the partition that holds rows without a value.
NO_VALUE = "none"


class PartitionedTable(StateTable):
    """A state table partitioned by ``part_col``, a date or another column with few values that make folder names."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part_col: str):
        super().__init__(spark, path, schema)
        self.part_col = part_col

    def part_of(self, column: Column | None = None) -> Column:
        """The partition that rows with this value belong to."""
        value = F.col(self.part_col) if column is None else column
        return F.coalesce(value.cast("string"), F.lit(NO_VALUE))

    def parts(self, state: str | None = None) -> dict[str, str]:
        """Partition -> the state whose folder holds it."""
        record = self.commit_record(state)
        return record["parts"] if record else {}

    def rewritten(self, state: str | None = None) -> set[str]:
        """The partitions that the state wrote itself."""
        state = state or self.current()
        return {part for part, holder in self.parts(state).items() if holder == state}

    def read(self, state: str | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """All partitions of a state, or only some; the others' files are not listed."""
        parts = self.parts(state)
        chosen = parts if only is None else [p for p in only if p in parts]
        return self._read_folders([f"{self.path}/{parts[p]}/data/part={p}" for p in sorted(chosen)])

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders).select(*self.schema.fieldNames())

    def write(self, df: DataFrame, run_id: str | None = None, loaded_at: dt.datetime | None = None,
              validate: Callable[[DataFrame], None] | None = None) -> int:
        """Replace the whole table."""
        return self.replace(df, self.parts(), run_id, loaded_at, validate)

    def replace(self, df: DataFrame, touched: Iterable[str], run_id: str | None = None, loaded_at: dt.datetime | None = None,
                validate: Callable[[DataFrame], None] | None = None) -> int:
        """Put ``df`` in the place of the ``touched`` partitions and keep all others; returns the rows written.

        ``df`` may also bring new partitions, but none that exist and are not
        touched. ``validate`` sees the rows written. Large partitions are spread
        over several files, small ones get one.
        """
        kept = {part: holder for part, holder in self.parts().items() if part not in set(touched)}
        states = self._states()
        state = f"{(int(states[-1]) + 1) if states else 1:08d}"
        data = f"{self.path}/{state}/data"
        placed = conform_to(df, self.schema).withColumn("part", self.part_of())
        placed.hint("rebalance", "part").write.partitionBy("part").parquet(data)
        written = [name[len("part="):] for name in fs.list_dirs(self.spark, data) if name.startswith("part=")]
        if clash := set(written) & set(kept):
            raise ValueError(f"rows for partitions that were not to be replaced: {sorted(clash)}")
        rows = self._read_folders([f"{data}/part={p}" for p in written])
        if validate is not None:
            validate(rows)
        record = {"state": state, "etl_run_id": run_id, "row_count": rows.count(), "parts": kept | dict.fromkeys(written, state),
                  "etl_loaded_at": loaded_at.isoformat(sep=" ") if loaded_at else None}
        fs.write_text(self.spark, f"{self.path}/{state}/{COMMIT_FILE}", json.dumps(record))
        return record["row_count"]

    def retirable(self, keep: int = 2) -> list[str]:
        """Partition folders that none of the newest ``keep`` committed states refers to."""
        committed = [n for n in self._states() if fs.exists(self.spark, f"{self.path}/{n}/{COMMIT_FILE}")]
        used = {(part, holder) for n in committed[-keep:] for part, holder in self.parts(n).items()}
        return [f"{self.path}/{n}/data/part={part}" for n in committed[:-keep] for part in sorted(self.rewritten(n)) if (part, n) not in used]
