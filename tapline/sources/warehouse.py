"""The stored layers of the daily load.

* The raw layer is a Parquet folder partitioned by run id and read by path, so
  every session sees all runs. A run's new files are staged and take the place
  of its old ones only when all are written: a failed reload keeps the stored
  run, other runs are never touched, and an empty batch clears its run.
* Lookups, cleaned taps and summaries are *state tables*: every write goes to
  a new numbered folder and a state becomes current only once its commit
  file is written, after any validation. A job therefore never overwrites
  what it reads, a failed or interrupted write leaves the previous state
  current, and a retry simply writes the next folder.
* Reports are CSV folders, overwritten each run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline import schemas
from tapline.sources import fs
from tapline.sources.tables import conform_to, empty

# Written last, once a state's data is complete and validated.
COMMIT_FILE = "_COMMITTED.json"


class StateTable:
    """A stored table written as a sequence of immutable, committed states.

    With ``bucket_key`` each state is a Parquet table bucketed and sorted on
    that key, declared in the session catalog. Joins and groupings on the key
    (the next merge, the key check) then read the state already co-partitioned
    and only shuffle the other side. The bucket count is the session's
    shuffle partition count at write time and is kept in the commit file.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None, bucket_key: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []
        self.bucket_key = bucket_key
        self._pending_buckets: dict[str, int] = {}

    def _table(self, state: str) -> str:
        return "tapline_state_" + hashlib.sha1(f"{self.path}/{state}".encode()).hexdigest()[:16]

    def _declare(self, state: str, buckets: int) -> str:
        """Declare a bucketed state in this session's catalog (idempotent)."""
        name = self._table(state)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        key = self.bucket_key
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) "
            f"SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION {_sql_text(f'{self.path}/{state}/data')}"
        )
        return name

    def _states(self) -> list[str]:
        return [name for name in fs.list_dirs(self.spark, self.path) if name.isdigit()]

    def current(self) -> str | None:
        """The newest committed state, or None when nothing is stored yet."""
        for name in reversed(self._states()):
            if fs.exists(self.spark, f"{self.path}/{name}/{COMMIT_FILE}"):
                return name
        return None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, state: str | None = None) -> DataFrame:
        """The current (or a given) state; an empty typed table when none exists."""
        state = state or self.current()
        if state is None:
            return empty(self.spark, self.schema)
        if self.bucket_key:
            buckets = self._pending_buckets.get(state) or self.commit_record(state)["buckets"]
            return self.spark.table(self._declare(state, buckets)).select(*self.schema.fieldNames())
        df = self.spark.read.schema(self.schema).parquet(f"{self.path}/{state}/data")
        return df.select(*self.schema.fieldNames())

    def read_beside(self, name: str, state: str | None = None) -> DataFrame:
        """A table that was written beside the current (or a given) state."""
        return self.spark.read.parquet(f"{self.path}/{state or self.current()}/{name}")

    def commit_record(self, state: str | None = None) -> dict | None:
        """Run id, load time and row count of the current (or a given) state."""
        state = state or self.current()
        if state is None:
            return None
        return json.loads(fs.read_text(self.spark, f"{self.path}/{state}/{COMMIT_FILE}"))

    def retirable(self, keep: int = 2) -> list[str]:
        """Folders of states older than the newest ``keep`` committed ones.

        Nothing here deletes them: removing old states is left to whoever
        owns the storage (a retention job or a lifecycle rule), since a run
        may still be reading one of them.
        """
        committed = [n for n in self._states() if fs.exists(self.spark, f"{self.path}/{n}/{COMMIT_FILE}")]
        if len(committed) <= keep:
            return []
        oldest_kept = committed[-keep]
        return [f"{self.path}/{n}" for n in self._states() if n < oldest_kept]

    def committed_before(self, state: str) -> str | None:
        """The newest committed state older than ``state``."""
        for name in reversed(self._states()):
            if name < state and fs.exists(self.spark, f"{self.path}/{name}/{COMMIT_FILE}"):
                return name
        return None

    def current_if_of(self, run_id: str) -> str | None:
        """The current state if run ``run_id`` wrote it. Only that one commit file is read."""
        state = self.current()
        return state if state and self.commit_record(state)["etl_run_id"] == run_id else None

    def write(self, df: DataFrame, run_id: str | None = None, loaded_at: dt.datetime | None = None,
              validate: Callable[[DataFrame], None] | None = None,
              beside: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> int:
        """Write ``df`` as the next state and commit it; returns the row count.

        ``validate`` sees the written rows before the commit and raises to
        reject them, in which case the previous state stays current. ``beside``
        makes further tables from the written rows, such as a change log, which
        become current together with them (see ``read_beside``).
        """
        states = self._states()
        state = f"{(int(states[-1]) + 1) if states else 1:08d}"
        data = f"{self.path}/{state}/data"
        rows = Observation(f"rows_{uuid.uuid4().hex}")
        observed = conform_to(df, self.schema).observe(rows, F.count(F.lit(1)).alias("n"))
        writer = observed.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        buckets = None
        if self.bucket_key:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self._pending_buckets[state] = buckets
            writer.bucketBy(buckets, self.bucket_key).sortBy(self.bucket_key).option("path", data).saveAsTable(
                self._table(state))
        else:
            writer.parquet(data)
        if validate is not None:
            validate(self.read(state))
        for name, make in (beside or {}).items():
            make(self.read(state)).write.parquet(f"{self.path}/{state}/{name}")
        count = int(rows.get["n"])
        record = {"state": state, "etl_run_id": run_id, "row_count": count, "buckets": buckets,
                  "etl_loaded_at": loaded_at.isoformat(sep=" ") if loaded_at else None}
        fs.write_text(self.spark, f"{self.path}/{state}/{COMMIT_FILE}", json.dumps(record))
        return count


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class RawLayer:
    """The raw tap layer: a Parquet table partitioned by ``etl_run_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = "tapline_raw_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.BRONZE.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet "
            f"PARTITIONED BY (etl_run_id) LOCATION {_sql_text(self.path)}"
        )

    def replace_run(self, batch: DataFrame, run_id: str) -> int:
        """Put ``batch`` in the place of run ``run_id``; returns the rows written.

        Only a batch that was computed to its end replaces what is stored.
        """
        rows = Observation(f"raw_{uuid.uuid4().hex}")
        staged = conform_to(batch, schemas.BRONZE).withColumn("etl_run_id", F.lit(run_id)).observe(rows, F.count(F.lit(1)).alias("n"))
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("etl_run_id").parquet(self.path))
        if not rows.get["n"]:
            self._clear(run_id)
        return int(rows.get["n"])

    def _clear(self, run_id: str) -> None:
        """A dynamic overwrite leaves partitions alone that get no rows, so name this one."""
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schemas.BRONZE.fields if f.name != "etl_run_id")
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (etl_run_id = {_sql_text(run_id)}) SELECT {columns} WHERE false")

    def read(self) -> DataFrame:
        if not any(name.startswith("etl_run_id=") for name in fs.list_dirs(self.spark, self.path)):
            return empty(self.spark, schemas.BRONZE)
        return self.spark.read.schema(schemas.BRONZE).parquet(self.path).select(*schemas.BRONZE.fieldNames())

    def run(self, run_id: str) -> DataFrame:
        """One run's rows; the filter prunes to that run's partition."""
        return self.read().where(F.col("etl_run_id") == F.lit(run_id))


class Warehouse:
    """All stored layers of one deployment, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawLayer(spark, f"{self.root}/raw_taps")
        self.routes = StateTable(spark, f"{self.root}/routes", schemas.ROUTES)
        self.shelters = StateTable(spark, f"{self.root}/shelter_corridors", schemas.SHELTER_CORRIDORS)
        self.roster = StateTable(spark, f"{self.root}/bus_roster", schemas.BUS_ROSTER)
        self.silver = StateTable(spark, f"{self.root}/clean_taps", schemas.SILVER, bucket_key="uuid")
        self.gold = StateTable(spark, f"{self.root}/summaries", schemas.GOLD, partition_by=["summary"])
        # The feeds themselves, where they are seeded from files.
        self.bus_taps = StateTable(spark, f"{self.root}/bus_taps", schemas.BUS_TAPS)
        self.shelter_taps = StateTable(spark, f"{self.root}/shelter_taps", schemas.SHELTER_TAPS)
        self.reports = f"{self.root}/reports"

    def state_tables(self) -> list[StateTable]:
        return [self.routes, self.shelters, self.roster, self.silver, self.gold]

    def create_missing(self) -> list[str]:
        """Create every missing stored table as an empty committed state of its declared schema."""
        created = []
        for table in self.state_tables():
            if not table.exists():
                table.write(empty(self.spark, table.schema))
                created.append(table.path)
        return created
