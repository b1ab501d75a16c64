"""Daily summaries kept current from the days that a run rewrote, without a scan of all cleaned taps.

Beside the taps lies a small table of cells: successful taps per day, location,
card type, fare and direction. The cells name the state of the taps that they
describe. Days stored anew since then are taken off with what they held and added
with what they hold now. All three summaries follow from the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.attribution import route_lookups
from tapline.operators.summaries import TAP_CELL, successful
from tapline.plans import daily, loads, partitions, sqltext
from tapline.plans.dimensions import clean_roster, clean_routes, clean_shelters
from tapline.plans.runs import DAILY_RUN
from tapline.session import fresh_folder
from tapline.sources.partitioned import PartitionedTable
from tapline.sources.tables import Sources
from tapline.sources.warehouse import StateTable

CELLS = schemas.struct([(f.name, f.dataType.simpleString()) for f in schemas.SILVER.fields if f.name in TAP_CELL] + [("taps", "bigint")])


def cell_changes(table: PartitionedTable, since: str | None) -> DataFrame:
    """Cells with the number of successful taps that came (or, negative, went) after state ``since``; only replaced partitions are read."""
    before, after = table.parts(since) if since else {}, table.parts()
    replaced = {part for part in {*before, *after} if before.get(part) != after.get(part)}

    def counted(state: str | None, only: set[str], sign: int) -> DataFrame:
        return successful(table.read(state, only=only)).groupBy(*TAP_CELL).agg((F.count(F.lit(1)) * sign).alias("taps"))

    return counted(None, replaced, 1).unionByName(counted(since, replaced & set(before), -1))


def refresh_cells(cells: StateTable, table: PartitionedTable) -> DataFrame:
    """Bring the cells up to the current state of the taps; cells without a tap go.

    The commit of the cells names that state, so a repeated or interrupted
    refresh counts no tap twice.
    """
    record, now = cells.commit_record(), table.current()
    since = record["etl_run_id"] if record else None
    if since != now:
        merged = cells.read().unionByName(cell_changes(table, since)).groupBy(*TAP_CELL).agg(F.sum("taps").alias("taps"))
        cells.write(merged.where("taps != 0"), run_id=now)
    return cells.read()


def priced(cells: DataFrame) -> DataFrame:
    """Cells with their revenue, which is unknown where the fare is."""
    return cells.withColumn("amount", F.col("taps") * F.col("fare_int"))


def summaries_from_changes(spark: SparkSession, sources: str) -> DataFrame:
    """The three summaries after the latest taps were merged into the stored ones, made from the days rewritten."""
    src, root = Sources(spark, sources), fresh_folder(spark, "summaries_from_changes")
    table, cells = partitions.prior_table(src, root), StateTable(spark, f"{root}/cells", CELLS)
    refresh_cells(cells, table)
    partitions.merge_touched(table, partitions.latest_taps(src, root), DAILY_RUN)
    lookups = route_lookups(clean_roster(src.bus_roster), clean_shelters(src.shelter_corridors), clean_routes(src.routes))
    return daily.summaries_of_cells(priced(refresh_cells(cells, table)), lookups, DAILY_RUN)


SUMMARIES_FROM_CHANGES_SQL = loads.gold_sql(partitions.MERGED_SQL, sqltext.RUN_ID, sqltext.LOADED_AT)
