"""The daily load: raw layer, lookups, cleaned taps, summaries and reports.

Each stage reads the current stored state and writes a new one, so any stage
can be repeated with the same run id: the raw layer replaces the run, lookups
are replaced, cleaned taps and summaries are merged idempotently, and
reports are overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.attribution import RouteLookups, route_lookups
from tapline.operators.conform import stamp_lineage
from tapline.operators.merge import upsert
from tapline.operators.summaries import (
    roll_up, route_summary_from_cells, stack_summaries, successful, tap_cells, unstack, validate_gold,
)
from tapline.plans.cleaning import clean_taps, land_feeds
from tapline.plans.dimensions import clean_roster, clean_routes, clean_shelters
from tapline.plans.runs import RunStamp
from tapline.sources.csv import report_lines, write_report
from tapline.sources.warehouse import Warehouse

STAGES = ("bronze", "dimensions", "silver", "gold", "reports")

REPORTS = {
    "by_card_type": ("card_type", "card_type_var"),
    "by_route": ("route", "route_code"),
    "by_fare": ("fare", "fare_int"),
}


class KeyViolation(ValueError):
    """Raised when a table to be stored has NULL or repeated key values."""


@dataclass
class Feeds:
    """The inputs of one daily run."""

    bus: DataFrame
    shelter: DataFrame
    routes: DataFrame
    shelters: DataFrame
    roster: DataFrame


@dataclass
class RunCounts:
    """Rows read or written by each stage of one run."""

    counts: dict[str, int] = field(default_factory=dict)


def build_bronze(wh: Warehouse, bus: DataFrame, shelter: DataFrame, stamp: RunStamp) -> None:
    """Land both feeds as run ``stamp.run_id``, replacing that run only."""
    wh.raw.replace_run(land_feeds(bus, shelter, stamp), stamp.run_id)


def refresh_dimensions(wh: Warehouse, routes: DataFrame, shelters: DataFrame, roster: DataFrame,
                       stamp: RunStamp) -> dict[str, int]:
    """Replace the three lookups with their cleaned raw lists; returns rows written."""
    return {
        "routes": wh.routes.write(clean_routes(routes), stamp.run_id, stamp.loaded_at),
        "shelter_corridors": wh.shelters.write(clean_shelters(shelters), stamp.run_id, stamp.loaded_at),
        "bus_roster": wh.roster.write(clean_roster(roster), stamp.run_id, stamp.loaded_at),
    }


def check_unique_key(keys: list[str]):
    """A validator rejecting NULL or repeated values of ``keys``."""

    def validate(df: DataFrame) -> None:
        null_any = F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull().cast("int")
        row = (
            df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(null_any).alias("null_key"))
            .agg(F.count_if(F.col("n") > 1).alias("dup"), F.coalesce(F.sum("null_key"), F.lit(0)).alias("nulls"))
            .first()
        )
        if row["dup"] or row["nulls"]:
            raise KeyViolation(f"key {keys}: {row['dup']} repeated, {row['nulls']} null")

    return validate


def build_silver(wh: Warehouse, stamp: RunStamp, validate: bool = True) -> dict[str, int]:
    """Clean run ``stamp.run_id`` from the raw layer and merge it into the cleaned taps.

    The run is selected before deduplication (a partition-pruned scan). On a
    uuid already stored only the four updatable columns change.
    """
    raw = wh.raw.run(stamp.run_id)
    batch_rows = Observation(f"silver_batch_{uuid.uuid4().hex}")
    batch = clean_taps(raw, stamp).observe(batch_rows, F.count(F.lit(1)).alias("n"))
    merged = upsert(wh.silver.read(), batch, schemas.SILVER_KEY, schemas.SILVER_UPDATABLE)
    total = wh.silver.write(merged, stamp.run_id, stamp.loaded_at,
                            validate=check_unique_key(schemas.SILVER_KEY) if validate else None)
    return {"silver_batch": int(batch_rows.get["n"]), "silver_total": total}


def new_summaries(silver: DataFrame, lookups: RouteLookups, stamp: RunStamp) -> DataFrame:
    """The three summaries of all successful cleaned taps, stacked and stamped.

    Successful taps are pre-aggregated once to (day, source, location, card
    type, fare, direction); the three summaries roll up from those cells, so
    the cleaned taps are scanned and shuffled once for all of them.
    """
    return summaries_of_cells(tap_cells(successful(silver)), lookups, stamp)


def summaries_of_cells(cells: DataFrame, lookups: RouteLookups, stamp: RunStamp) -> DataFrame:
    """The three summaries, stacked and stamped, of pre-aggregated taps."""
    stacked = stack_summaries(
        card_type=roll_up(cells, schemas.CARD_TYPE_KEY),
        fare=roll_up(cells, schemas.FARE_KEY),
        route=route_summary_from_cells(cells, lookups),
    )
    return stamp_lineage(stacked, stamp.run_id, stamp.loaded_at).select(*schemas.GOLD.fieldNames())


def current_lookups(wh: Warehouse) -> RouteLookups:
    return route_lookups(wh.roster.read(), wh.shelters.read(), wh.routes.read())


def build_gold(wh: Warehouse, stamp: RunStamp) -> dict[str, int]:
    """Recompute the summaries from all cleaned taps, merge them, validate, then commit.

    The merged state is written to a new folder and validated there before it
    becomes current, so all three summaries are published together or not at
    all. Validating the merged rows is equivalent to validating the new
    summaries: the merge deletes nothing, and the stored state was valid when
    it was committed. The merge never deletes: groups no longer supported
    keep their old measures and stamps.
    """
    fresh = new_summaries(wh.silver.read(), current_lookups(wh), stamp)
    merged = upsert(wh.gold.read(), fresh, schemas.GOLD_KEY, null_safe_keys=True)
    per_summary = Observation(f"gold_{uuid.uuid4().hex}")
    observed = merged.observe(
        per_summary, *[F.count_if(F.col("summary") == s).alias(s) for s in schemas.SUMMARY_NAMES]
    )
    wh.gold.write(observed, stamp.run_id, stamp.loaded_at, validate=validate_gold)
    got = per_summary.get
    return {f"gold_{s}": int(got[s]) for s in schemas.SUMMARY_NAMES}


def report_frames(gold: DataFrame) -> dict[str, DataFrame]:
    """The three reports' lines (line_no, line) from stacked stored summaries."""
    out = {}
    for name, (summary, dim) in REPORTS.items():
        rows = unstack(gold, summary)
        order = [F.col("tanggal").asc_nulls_first(), F.col(dim).asc_nulls_first(), F.col("gate_in_boo").asc_nulls_first()]
        out[name] = report_lines(rows, order)
    return out


def export_reports(wh: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the three CSV reports from the current stored summaries."""
    frames = report_frames(wh.gold.read())
    for name, lines in frames.items():
        write_report(lines, f"{wh.reports}/{name}")
    return frames


def run_daily_load(wh: Warehouse, feeds: Feeds, stamp: RunStamp, stop_after: str | None = None) -> RunCounts:
    """Run the stages in order for one run id; safe to repeat with the same id.

    Stored tables that do not exist yet are first created empty with their
    declared schemas. ``stop_after`` ends the run after the named stage. A
    failing stage raises and later stages do not run, so the stored summaries
    stay as they were.
    """
    counts: dict[str, int] = {}
    wh.create_missing()
    build_bronze(wh, feeds.bus, feeds.shelter, stamp)
    if stop_after == "bronze":
        return RunCounts(counts)
    written = refresh_dimensions(wh, feeds.routes, feeds.shelters, feeds.roster, stamp)
    counts.update({"routes_written": written["routes"], "shelters_written": written["shelter_corridors"],
                   "roster_written": written["bus_roster"]})
    if stop_after == "dimensions":
        return RunCounts(counts)
    counts.update(build_silver(wh, stamp))
    if stop_after == "silver":
        return RunCounts(counts)
    counts.update(build_gold(wh, stamp))
    if stop_after == "gold":
        return RunCounts(counts)
    export_reports(wh)
    return RunCounts(counts)
