"""Run a report job from the command line.

    python -m pricebook distinct <input> <output> [options]
    spark-submit pricebook/__main__.py full <input> <output> --shards 2 --quarantine <folder>

``<input>`` is a folder or glob of space-separated text feed files, or, with
``--input-format parquet``, a logged feed table. ``<output>`` must not exist.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pricebook.plans import jobs
from pricebook.sources.feed import read_feed_lines, read_text_feed

JOBS = {
    "distinct": jobs.distinct_price_report_job,
    "full": jobs.full_price_report_job,
    "exact": jobs.full_price_report_exact_job,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="pricebook", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(JOBS), help="which report to write")
    parser.add_argument("input", help="feed folder or glob (text), or feed table (parquet)")
    parser.add_argument("output", help="output folder; must not exist")
    parser.add_argument("--input-format", choices=("text", "parquet"), default="text")
    parser.add_argument("--marker", default="price", help="path word that marks price files")
    parser.add_argument("--quarantine", help="folder for refused lines (Parquet)")
    parser.add_argument("--strict", action="store_true", help="fail on the first invalid line")
    parser.add_argument("--shards", type=int, default=2, help="shards of the full reports")
    parser.add_argument(
        "--spread", type=int, default=1, help="ordered files that each shard is split into",
    )
    parser.add_argument("--recursive", action="store_true", help="read text sub-folders too")
    parser.add_argument(
        "--part-files", action="store_true",
        help="write the distinct report as ordered part files instead of one file",
    )
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"pricebook-{args.report}").getOrCreate()
    if args.input_format == "text":
        lines = read_text_feed(spark, args.input, recursive=args.recursive)
    else:
        lines = read_feed_lines(spark, args.input)
    options = dict(
        output=args.output, quarantine=args.quarantine, strict=args.strict,
        marker=args.marker,
    )
    if args.report == "distinct":
        options.update(single_file=not args.part_files)
    else:
        options.update(shards=args.shards, spread=args.spread)
    JOBS[args.report](lines, **options)
    return 0


if __name__ == "__main__":
    sys.exit(main())
