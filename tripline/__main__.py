"""Command line: run the pipeline's jobs against folders of monthly trip files.

    python -m tripline full-refresh --yellow PATH... --green PATH... --fhv PATH... \\
        --root /shared/warehouse/trips --database trips --periods 2023-01:2023-12
    python -m tripline refresh --root ... --database ...
    python -m tripline stream --landing /landing/trips --root /shared/stream/trips

Uses the active Spark configuration (spark-submit or environment); the
tables are written under ``--root`` and registered in ``--database``.
"""

from __future__ import annotations

import argparse
import sys


def parse_periods(text: str) -> list[tuple[int, int]]:
    """``2023-01:2023-12`` or ``2023-03,2023-07`` to (year, month) pairs."""
    out: list[tuple[int, int]] = []
    for part in text.split(","):
        if ":" in part:
            lo, hi = part.split(":")
            (y0, m0), (y1, m1) = (tuple(int(x) for x in lo.split("-")), tuple(int(x) for x in hi.split("-")))
            code, last = y0 * 12 + m0 - 1, y1 * 12 + m1 - 1
            while code <= last:
                out.append((code // 12, code % 12 + 1))
                code += 1
        else:
            y, m = part.split("-")
            out.append((int(y), int(m)))
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripline")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="load, clean and refresh for a set of file periods")
    for cab_type in ("yellow", "green", "fhv"):
        full.add_argument(f"--{cab_type}", nargs="*", default=[], help=f"{cab_type} monthly files or folders")
    full.add_argument("--periods", default="2023-01:2023-12")
    refresh = sub.add_parser("refresh", help="refresh the summaries from the stored trip table")
    for p in (full, refresh):
        p.add_argument("--root", required=True, help="shared folder for the tables")
        p.add_argument("--database", required=True, help="catalog database for the tables")
    stream = sub.add_parser("stream", help="process the files in a landing folder and stop")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--root", required=True)
    stream.add_argument("--max-files-per-trigger", type=int, default=1000)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tripline.plans import jobs
    from tripline.plans.tables import Warehouse
    from tripline.streaming import stream_trip_files

    spark = SparkSession.builder.appName(f"tripline-{args.command}").getOrCreate()
    if args.command == "stream":
        stream_trip_files(spark, args.landing, args.root, args.max_files_per_trigger)
        return 0
    wh = Warehouse(spark, args.root, args.database)
    if args.command == "full-refresh":
        sources = {c: getattr(args, c) for c in ("yellow", "green", "fhv") if getattr(args, c)}
        result = jobs.full_refresh(spark, sources, wh, parse_periods(args.periods))
    else:
        result = jobs.refresh_summaries(spark, wh)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
