"""Command-line backfills and upkeep, for schedulers and ``spark-submit``.

    python -m gridspill grid-backfill --source /data/grid --as-of 2026-06-01 --days 30
    python -m gridspill weather-backfill --source /data/grid --as-of 2026-06-01 --days 365
    python -m gridspill compact --source /data/grid

A backfill rebuilds its tables for the N + 1 days ending the day before ``--as-of``
(default: today, UTC) and prints the stored row counts. ``compact`` merges the small
files that upserts and streams left, while none of them runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from gridspill.plans import incremental, ingest
from gridspill.session import build_session
from gridspill.sources import feeds
from gridspill.sources.store import TableStore
from gridspill.streaming.ingest import live_store


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridspill", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name, days in (("grid-backfill", 30), ("weather-backfill", 365)):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder holding the raw feed tables")
        p.add_argument("--as-of", default=None, help="YYYY-MM-DD; default today (UTC)")
        p.add_argument("--days", type=int, default=days, help="N: rebuild N + 1 days")
        p.add_argument("--store", default=None, help="table store root; default under "
                                                      "spark.checkpoint.dir")
    p = sub.add_parser("compact")
    p.add_argument("--source", required=True, help="folder holding the raw feed tables")
    p.add_argument("--store", default=None, help="table store root; default under spark.checkpoint.dir")
    args = parser.parse_args(argv)
    if args.command == "compact":
        spark = build_session()
        for tables in (TableStore(spark, args.store, args.source), live_store(spark, args.store, args.source)):
            for name, days in incremental.compact_tables(tables).items():
                print(f"{tables.path(name)}: {days} days rewritten")
        return 0
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).date().isoformat()
    first, last = feeds.trailing_days(as_of, args.days)
    spark = build_session()
    if args.command == "grid-backfill":
        curt = ingest.run_curtailment_backfill(spark, args.source, first, last, args.store)
        gen = ingest.run_generation_load_backfill(spark, args.source, first, last, args.store)
        print(f"{first}..{last}: curtailment {curt.rows} rows, "
              f"{curt.missing_days.count()} zone-days missing; generation_load {gen.rows} rows, "
              f"{gen.missing_days.count()} region-days missing")
    else:
        weather = ingest.run_weather_backfill(spark, args.source, first, last, args.store)
        print(f"{first}..{last}: weather {weather.rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
