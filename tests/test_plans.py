"""The physical plans: no Python, pushed-down scans, no single-task stages."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from pricebook.operators import records
from pricebook.plans import jobs, on_tables
from pricebook.sources.feed import read_feed_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

# Running sums over a balanced total order (ordered layouts, positions, price
# history) put a table of one row per partition through a single task: the
# sums of the partitions before each, and the groups that each begins and ends
# with. Nothing else may go there.
PARTITION_COLUMNS = {"_part", "_rows", "_first", "_last", "_part_start", "_total", "_last_local", "_goes_on"}
SINGLE_TASK = re.compile(r"Input \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition")

PLANNED = [
    "scan_lines", "scan_with_source", "route_by_path", "validate_lines", "parse_names",
    "parse_prices", "tagged_union", "split_tagged", "join_keep_orphans", "join_one_to_many",
    "cogroup_items", "distinct_prices", "resolve_name", "sorted_price_set", "explode_prices",
    "label_by_first_row", "global_sort", "secondary_sort", "shard_by_modulo", "item_price_lists",
    "distinct_price_report", "full_price_report", "full_price_report_exact",
    "feed_file_summary", "feed_item_price_lists", "orphan_prices", "unpriced_items",
    "name_conflicts", "shared_names", "routing_audit", "feed_offset_check", "item_price_history",
    "late_files", "feed_copy_audit", "item_price_summary",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PLANNED)
def test_plan_has_no_python_and_no_single_task_stage(spark, sf_small, job):
    text = plan_text(getattr(on_tables, job)(spark, sf_small))
    for node in PYTHON_NODES:
        assert node not in text
    inputs = SINGLE_TASK.findall(text)
    assert len(inputs) == text.count("Arguments: SinglePartition")
    for columns in inputs:
        assert set(re.findall(r"(\w+)#", columns)) <= PARTITION_COLUMNS


def test_price_scan_is_pruned_and_filtered(spark, sf_small):
    text = plan_text(on_tables.join_keep_orphans(spark, sf_small))
    assert "PushedFilters: [IsNotNull(price)" in text
    assert "ReadSchema: struct<item_id:bigint,price:bigint>" in text


def test_feed_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(on_tables.parse_prices(spark, sf_small))
    assert "landed_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_distinct_report_job_skips_the_copy_shuffle(spark, sf_small):
    lines = read_feed_lines(spark, os.path.join(sf_small, "feed_lines.parquet"))
    text = plan_text(jobs.distinct_price_report_job(lines))
    assert "line_offset" not in text


def test_feed_scans_take_the_routing_filter(spark, sf_small):
    prices = plan_text(on_tables.parse_prices(spark, sf_small))
    names = plan_text(on_tables.parse_names(spark, sf_small))
    assert "StringContains(source_path,price)" in prices.split("PushedFilters:")[1].split("\n")[0]
    assert "Not(StringContains(source_path,price))" in names.split("PushedFilters:")[1].split("\n")[0]


def test_routing_filter_changes_no_record(spark, sf_small):
    validated = jobs.validated_feed(
        read_feed_lines(spark, os.path.join(sf_small, "feed_lines.parquet")), "price", dedupe_copies=False
    )
    for parse in (records.parse_names, records.parse_prices):
        with_filter = parse(validated, 64, "price")
        without = parse(validated, 64)
        assert with_filter.exceptAll(without).count() == 0
        assert without.exceptAll(with_filter).count() == 0


def test_exact_job_scans_the_feed_once(spark, sf_small):
    lines = read_feed_lines(spark, os.path.join(sf_small, "feed_lines.parquet"))
    tagged = jobs.once_per_line(
        records.parse_tagged(jobs.validated_feed(lines, dedupe_copies=False), 32)
    )
    scans = [line for line in plan_text(tagged).splitlines() if re.match(r"\(\d+\) Scan parquet", line)]
    assert len(scans) == 1


def test_late_files_scans_the_feed_once(spark, sf_small):
    text = plan_text(on_tables.late_files(spark, sf_small))
    assert len([line for line in text.splitlines() if re.match(r"\(\d+\) Scan parquet", line)]) == 1
