"""End-to-end report jobs over the raw feed.

A job reads feed lines, drops hidden files and redelivered copies, routes each
line by its path, validates it, sets invalid lines aside in a quarantine,
parses the rest into names and prices, builds a report and writes it as
tab-separated text.

``strict=True`` reproduces a parser that fails on the first bad line: the job
checks validity in its own action and raises before anything is written.

``dedupe_copies`` collapses rows logged twice under one (source_path,
line_offset). Lines read from text folders carry no byte offsets, so each of
them counts; switching it off there only saves a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators.records import (
    invalid_lines,
    parse_names,
    parse_prices,
    parse_tagged,
    require_valid,
    validate_lines,
)
from pricebook.plans.reports import distinct_price_report, full_price_report, labelled_report
from pricebook.sources.feed import unique_lines, visible_lines
from pricebook.sources.text_sink import path_exists, write_kv_text, write_sharded_kv_text, write_single_kv_text


def validated_feed(lines: DataFrame, marker: str = "price", dedupe_copies: bool = True) -> DataFrame:
    """Visible, de-duplicated feed lines with ``kind``, ``valid_64`` and ``valid_32``."""
    return once_per_line(validate_lines(visible_lines(lines, False), marker), dedupe_copies)


def once_per_line(df: DataFrame, dedupe_copies: bool = True) -> DataFrame:
    """Keep one row per (source_path, line_offset) when copies are to be collapsed.

    Copies of a line are identical, so anything derived from a line row by row
    (its kind, validity, parsed fields) is identical across copies too. The
    jobs therefore filter and parse first and collapse copies last: each
    de-duplication shuffles only the rows and narrow columns its output needs.
    """
    return unique_lines(df) if dedupe_copies else df


@dataclass(frozen=True)
class FeedRecords:
    """Typed records parsed from the valid lines of a feed."""

    names: DataFrame
    prices: DataFrame
    quarantine: DataFrame


def feed_records(lines: DataFrame, bits: int = 64, marker: str = "price",
                 dedupe_copies: bool = True, strict: bool = False) -> FeedRecords:
    validated = validated_feed(lines, marker, dedupe_copies=False)
    if strict:
        require_valid(validated, bits)
    return FeedRecords(
        names=once_per_line(parse_names(validated, bits, marker), dedupe_copies).select("item_id", "name"),
        prices=once_per_line(parse_prices(validated, bits, marker), dedupe_copies).select(
            "item_id", "price", "price_text"
        ),
        quarantine=once_per_line(invalid_lines(validated, bits), dedupe_copies),
    )


def require_new(spark: SparkSession, *paths: str | None) -> None:
    """Refuse outputs that exist, before any work is done."""
    for path in paths:
        if path and path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Keep refused lines, with where they came from, as their own table."""
    quarantine.write.mode("errorifexists").parquet(path)


def distinct_price_report_job(lines: DataFrame, output: str | None = None,
                              quarantine: str | None = None, strict: bool = False,
                              marker: str = "price", dedupe_copies: bool = True,
                              single_file: bool = True) -> DataFrame:
    """The distinct report from the raw feed, optionally written as one sorted file.

    Copies of a line cannot change a distinct price or a greatest name, so the
    report skips the copy de-duplication (a shuffle of every line); the
    quarantine, which lists lines, still counts each line once.

    One file is written by one task. With ``single_file=False`` the report is
    written as the ordered part files of its range partitioning instead, one
    task each; read in name order they give the same total order.
    """
    require_new(lines.sparkSession, output, quarantine)
    records = feed_records(lines, 64, marker, dedupe_copies=False, strict=strict)
    report = distinct_price_report(records.names, records.prices)
    if quarantine:
        write_quarantine(feed_records(lines, 64, marker, dedupe_copies).quarantine, quarantine)
    if output:
        if single_file:
            write_single_kv_text(report, output, ["item_id", "price"], "name", "price")
        else:
            write_kv_text(report, output, "name", "price")
    return report


def full_price_report_job(lines: DataFrame, output: str | None = None,
                          quarantine: str | None = None, strict: bool = False,
                          shards: int = 2, spread: int = 1,
                          marker: str = "price", dedupe_copies: bool = True) -> DataFrame:
    """The full report from the raw feed, written as one text file per shard.

    File ``part-<k>`` holds shard ``k``. A larger ``spread`` splits every shard
    into so many ordered files, balanced whatever the skew.
    """
    require_new(lines.sparkSession, output, quarantine)
    records = feed_records(lines, 64, marker, dedupe_copies, strict)
    report = full_price_report(records.names, records.prices, shards, spread)
    if quarantine:
        write_quarantine(records.quarantine, quarantine)
    if output:
        write_sharded_kv_text(report, output, "name", "price")
    return report


def full_price_report_exact_job(lines: DataFrame, output: str | None = None,
                                quarantine: str | None = None, strict: bool = False,
                                shards: int = 2, spread: int = 1,
                                marker: str = "price", dedupe_copies: bool = True) -> DataFrame:
    """The exact report from the raw feed, with 32-bit integers.

    Lines whose integers exceed 32 bits are refused like any other bad line.
    Each price record's payload is its token as spelt.
    """
    require_new(lines.sparkSession, output, quarantine)
    # The strict check and the quarantine; the report itself parses both kinds
    # of line in one pass, so the feed is scanned once for it.
    records = feed_records(lines, 32, marker, dedupe_copies, strict)
    validated = validated_feed(lines, marker, dedupe_copies=False)
    tagged = once_per_line(parse_tagged(validated, 32), dedupe_copies)
    report = labelled_report(tagged, shards, spread)
    if quarantine:
        write_quarantine(records.quarantine, quarantine)
    if output:
        write_sharded_kv_text(report, output, "label", "payload")
    return report
