"""Every job of the package, run over a folder of Parquet tables.

Each function takes a :class:`SparkSession` and the folder holding
``feed_lines``, ``item_names`` and ``item_prices`` (one ``<name>.parquet``
each), and returns the job's result as a DataFrame. Jobs that write files put
them in a new folder under :func:`output_root` and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import aggregates, joins, ordering, records, windows
from pricebook.plans import audits, catalogue_jobs, item_merge, jobs, near_names as names_apart, price_changes, price_quantiles, price_screening, reports, rerun_checks
from pricebook.plans.jobs import once_per_line, validated_feed
from pricebook.sources.feed import read_feed_lines, visible_lines
from pricebook.sources.tables import named, priced, read_item_names, read_item_prices, read_table, table_path
from pricebook.session import output_root
from pricebook.sources import text_sink

def new_output(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run's output."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex}")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_lines(spark, table_path(tables_dir, "feed_lines"))


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_item_names(spark, tables_dir)


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_item_prices(spark, tables_dir)


# Reading the feed ------------------------------------------------------------


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as a text reader sees it: one ``line`` per visible line."""
    return visible_lines(_feed(spark, tables_dir)).select("line")


def scan_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible lines with their file path and byte offset."""
    return visible_lines(_feed(spark, tables_dir)).select("source_path", "line_offset", "line")


def route_by_path(spark: SparkSession, tables_dir: str, marker: str = "price") -> DataFrame:
    """Visible lines with the kind their path gives them."""
    lines = visible_lines(_feed(spark, tables_dir))
    return records.route_by_path(lines, marker).select("source_path", "line_offset", "line", "kind")


def validate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible lines flagged valid or not for their kind, under 64 and 32 bits."""
    return validated_feed(_feed(spark, tables_dir)).select(
        "source_path", "line_offset", "line", "kind", "valid_64", "valid_32"
    )


def parse_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid name lines as typed records."""
    validated = validated_feed(_feed(spark, tables_dir), dedupe_copies=False)
    return once_per_line(records.parse_names(validated, 64, "price"))


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid price lines as typed records, with the price as spelt."""
    validated = validated_feed(_feed(spark, tables_dir), dedupe_copies=False)
    return once_per_line(records.parse_prices(validated, 64, "price"))


# Operators on the typed tables ------------------------------------------------


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    names, prices = _names(spark, tables_dir), _prices(spark, tables_dir)
    return records.tagged_union(named(names), priced(prices, keep_text=True))


def split_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.split_tagged(tagged_union(spark, tables_dir))


def join_keep_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.join_keep_orphans(_prices(spark, tables_dir), _names(spark, tables_dir))


def join_one_to_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.join_one_to_many(_prices(spark, tables_dir), _names(spark, tables_dir))


def cogroup_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.cogroup_items(_names(spark, tables_dir), _prices(spark, tables_dir))


def distinct_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.distinct_prices(_prices(spark, tables_dir))


def resolve_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.resolve_name(_names(spark, tables_dir))


def sorted_price_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.sorted_price_set(_prices(spark, tables_dir))


def explode_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.price_positions(_prices(spark, tables_dir))


def label_by_first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.label_by_first_row(tagged_union(spark, tables_dir))


def global_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.global_sort(_prices(spark, tables_dir))


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.secondary_sort(_prices(spark, tables_dir))


def shard_by_modulo(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    return ordering.shard_by_modulo(_prices(spark, tables_dir), shards)


def item_price_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.item_price_lists(_names(spark, tables_dir), _prices(spark, tables_dir))


# Reports on the typed tables --------------------------------------------------


def distinct_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_price_report(_names(spark, tables_dir), _prices(spark, tables_dir))


def full_price_report(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    return reports.full_price_report(_names(spark, tables_dir), _prices(spark, tables_dir), shards)


def full_price_report_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.full_price_report_exact(_names(spark, tables_dir), _prices(spark, tables_dir))


def item_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.item_price_summary(_names(spark, tables_dir), _prices(spark, tables_dir))


# Text output ----------------------------------------------------------------------


def write_kv_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the orphan-keeping join as ``name<TAB>price`` text; return the lines written."""
    rows = joins.join_keep_orphans(_prices(spark, tables_dir), _names(spark, tables_dir))
    path = new_output(spark, "kv-text")
    text_sink.write_kv_text(rows, path, "name", "price")
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_sharded_kv_text(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    """Write the full report as one ordered text file per shard, ``part-<shard>``.

    Returns ``(shard, pos, line)``: each record with its 0-based position in
    its shard's file, from the layout that was written.
    """
    names, prices = _names(spark, tables_dir), _prices(spark, tables_dir)
    positioned = reports.full_price_report_positions(names, prices, shards)
    path = new_output(spark, "sharded-kv-text")
    text_sink.write_sharded_kv_text(positioned, path, "name", "price")
    return positioned.select("shard", "pos", F.concat_ws("\t", "name", F.col("price").cast("string")).alias("line"))


# End-to-end jobs on the feed -------------------------------------------------------


def distinct_price_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct report from the feed, written as one sorted text file."""
    path = new_output(spark, "distinct-price-report")
    return jobs.distinct_price_report_job(
        _feed(spark, tables_dir), output=path + "/report", quarantine=path + "/quarantine"
    )


def full_price_report_job(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    """The full report from the feed, written as one text file per shard."""
    path = new_output(spark, "full-price-report")
    return jobs.full_price_report_job(
        _feed(spark, tables_dir), output=path + "/report", quarantine=path + "/quarantine",
        shards=shards,
    )


def full_price_report_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact report from the feed, 32-bit rules, written per shard."""
    path = new_output(spark, "full-price-report-exact")
    return jobs.full_price_report_exact_job(
        _feed(spark, tables_dir), output=path + "/report", quarantine=path + "/quarantine"
    )


def catalog_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's names and prices that the typed tables lack, added to new copies of the tables."""
    path = new_output(spark, "catalogue-load")
    return catalogue_jobs.catalog_load_job(
        _feed(spark, tables_dir), read_table(spark, tables_dir, "item_names"), read_table(spark, tables_dir, "item_prices"),
        output=path + "/tables", quarantine=path + "/quarantine",
    )


def feed_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's lines, mended where possible, written as text that strict reports accept."""
    path = new_output(spark, "feed-repair")
    return catalogue_jobs.feed_repair_job(_feed(spark, tables_dir), output=path + "/feed", quarantine=path + "/quarantine")


def item_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that share a name under one id, in new copies of the tables; the old and new id of every item."""
    return item_merge.item_merge_job(
        read_table(spark, tables_dir, "item_names"), read_table(spark, tables_dir, "item_prices"), output=new_output(spark, "item-merge"))


# Feed audits -------------------------------------------------------------------------


def feed_quarantine(spark: SparkSession, tables_dir: str, bits: int = 64) -> DataFrame:
    """Refused feed lines, written to their own table and read back."""
    path = new_output(spark, "quarantine")
    jobs.write_quarantine(audits.feed_quarantine(_feed(spark, tables_dir), bits), path)
    return spark.read.parquet(path)


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.feed_file_summary(_feed(spark, tables_dir))


def feed_item_price_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.feed_item_price_lists(_feed(spark, tables_dir))


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.item_price_history(_feed(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_files(_feed(spark, tables_dir))


def orphan_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_prices(_feed(spark, tables_dir))


def unpriced_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unpriced_items(_feed(spark, tables_dir))


def name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.name_conflicts(_feed(spark, tables_dir))


def shared_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.shared_names(_feed(spark, tables_dir))


def routing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.routing_audit(_feed(spark, tables_dir))


def feed_offset_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.feed_offset_check(_feed(spark, tables_dir))


def feed_copy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rerun_checks.feed_copy_audit(_feed(spark, tables_dir))


def report_upgrade_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rerun_checks.report_upgrade_check(_feed(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rerun_checks.late_file_report(_feed(spark, tables_dir))


# Prices over time -----------------------------------------------------------------------


def price_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods of each item's price and name, written to their own table and read back."""
    path = new_output(spark, "periods")
    price_changes.price_periods(_feed(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def price_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes.price_runs(_feed(spark, tables_dir))


def repriced_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes.repriced_together(_feed(spark, tables_dir))


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes.delivery_gaps(_feed(spark, tables_dir))


def price_quantiles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of every calendar month, from daily summaries written to their own table."""
    path = new_output(spark, "daily-summaries")
    price_quantiles.daily_price_summaries(_feed(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return price_quantiles.price_quantiles(spark.read.parquet(path))


def price_screening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's prices with a verdict; sound ones written as the report, suspect ones to a table."""
    path = new_output(spark, "screening")
    return price_screening.price_screening_job(
        _feed(spark, tables_dir), output=path + "/report", suspects=path + "/suspects", quarantine=path + "/quarantine")


def near_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names_apart.near_names(_names(spark, tables_dir))
