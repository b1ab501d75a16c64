"""Streaming dedup with retraction: the first-inserted copy per uuid, whatever the arrival order.

Each micro-batch is merged into a stored table of kept copies; a copy that
arrives later but was inserted earlier replaces the kept one, and every
summary kept beside it recomputes exactly the groups the batch touched (the
groups of the replaced and of the new copies), so a replaced copy's
contribution is retracted. States record the stream and batch that wrote them:
a batch re-run after a restart finds its state committed and changes nothing,
while a stream with a new checkpoint, whose batches count from 0 again, goes on
with the stored taps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tapline import schemas
from tapline.operators.dedup import first_inserted, keep_first
from tapline.operators.summaries import successful, summarize
from tapline.plans.cleaning import standardize
from tapline.sources.tables import empty
from tapline.sources.warehouse import StateTable
from tapline.streaming.landing import RAW_STREAM

CLEAN_STREAM = schemas.struct([(f.name, f.dataType.simpleString()) for f in schemas.SILVER.fields
                               if f.name not in ("etl_run_id", "etl_loaded_at")])


def cleaned(kept: DataFrame) -> DataFrame:
    return standardize(kept).select(*CLEAN_STREAM.fieldNames())


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """The batch number with the id of its stream, which lives as long as the checkpoint."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"


class SummaryState:
    """A summary of the kept taps, stored as a state table and refreshed per touched group."""

    def __init__(self, table: StateTable, compute: Callable[[DataFrame], DataFrame], keys: Sequence[str]):
        self.table, self.compute, self.keys = table, compute, list(keys)

    def _same_key(self, a: DataFrame, b: DataFrame) -> list:
        return [a[k].eqNullSafe(b[k]) for k in self.keys]

    def refresh(self, changed: DataFrame, after: DataFrame, run: str) -> None:
        if self.table.current_if_of(run):
            return
        touched = self.compute(cleaned(changed)).select(*self.keys).distinct()
        # Every summary group lies within one day and direction, so only the
        # kept taps of the touched (day, direction) pairs are recomputed.
        coords = changed.select("tanggal", "gate_in_boo").distinct()
        near = after.join(coords, [after[c].eqNullSafe(coords[c]) for c in ("tanggal", "gate_in_boo")], "left_semi")
        fresh = self.compute(cleaned(near))
        fresh = fresh.join(touched, self._same_key(fresh, touched), "left_semi")
        stored = self.table.read()
        kept = stored.join(touched, self._same_key(stored, touched), "left_anti")
        self.table.write(kept.unionByName(fresh.select(*stored.columns)), run_id=run)


class KeptTaps:
    """``foreachBatch`` sink keeping one copy per uuid and the summaries derived from them."""

    def __init__(self, spark: SparkSession, root: str, summaries: Sequence[SummaryState] = ()):
        self.spark = spark
        self.kept = StateTable(spark, f"{root}/kept", RAW_STREAM, bucket_key="uuid")
        self.summaries = list(summaries)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run = batch_name(batch, batch_id)
        touched = batch.select("uuid").distinct()
        if not self.kept.current_if_of(run):
            before = self.kept.read()
            candidates = before.join(touched, "uuid", "left_semi").unionByName(batch.select(*RAW_STREAM.fieldNames()))
            winners = keep_first(candidates, ["uuid"], first_inserted())
            untouched = before.join(touched, "uuid", "left_anti")
            self.kept.write(untouched.unionByName(winners), run_id=run)
        after_state = self.kept.current_if_of(run)
        before_state = self.kept.committed_before(after_state)
        before = self.kept.read(before_state) if before_state else empty(self.spark, RAW_STREAM)
        after = self.kept.read(after_state)
        changed = before.join(touched, "uuid", "left_semi").unionByName(after.join(touched, "uuid", "left_semi"))
        for summary in self.summaries:
            summary.refresh(changed, after, run)

    def result(self) -> DataFrame:
        return cleaned(self.kept.read())


def card_type_summary(taps: DataFrame) -> DataFrame:
    return summarize(successful(taps), schemas.CARD_TYPE_KEY)


BY_CARD_TYPE_STREAM = schemas.struct([("tanggal", "date"), ("card_type_var", "string"), ("gate_in_boo", "boolean"),
                                      ("jumlah_pelanggan", "bigint"), ("total_amount", "bigint")])
BY_ROUTE_STREAM = schemas.struct([("tanggal", "date"), ("route_code", "string"), ("route_name", "string"),
                                  ("gate_in_boo", "boolean"), ("jumlah_pelanggan", "bigint"), ("total_amount", "bigint")])


def run_kept_stream(spark: SparkSession, stream: DataFrame, sink: KeptTaps, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()

