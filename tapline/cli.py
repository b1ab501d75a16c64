"""Command line: run the daily load for one run date.

    python -m tapline.cli --sources DIR --warehouse DIR --run-date 2025-07-24

``--sources`` holds the tables (bus_taps, shelter_taps, routes,
shelter_corridors, bus_roster) as Parquet or, with ``--format csv``, as headered
CSV; ``--warehouse`` is where the stored layers and CSV reports live. Repeating a
run date is safe.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from tapline.plans import daily
from tapline.plans.loads import feeds_of
from tapline.plans.runs import RunStamp
from tapline.plans.seed import seed_from_csv
from tapline.session import build_session
from tapline.sources.tables import Sources
from tapline.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--sources", required=True)
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--run-date", required=True, type=dt.date.fromisoformat)
    parser.add_argument("--run-id", help="defaults to the scheduled run id of the date")
    parser.add_argument("--stop-after", choices=daily.STAGES)
    args = parser.parse_args(argv)
    spark = build_session()
    stamp = RunStamp.scheduled(args.run_date)
    if args.run_id:
        stamp = RunStamp(args.run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    warehouse = Warehouse(spark, args.warehouse)
    feeds = seed_from_csv(warehouse, args.sources) if args.format == "csv" else feeds_of(Sources(spark, args.sources))
    counts = daily.run_daily_load(warehouse, feeds, stamp, stop_after=args.stop_after)
    print(json.dumps({"run_id": stamp.run_id, **counts.counts}))


if __name__ == "__main__":
    main()
