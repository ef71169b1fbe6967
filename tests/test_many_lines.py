"""Copies of lines are merged in many small tasks, never while a task reads a file of millions of lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricebook.plans import audits, price_changes, rerun_checks
from pricebook.sources.feed import unique_lines

LINES = 20_000


@pytest.fixture(scope="module")
def delivered_twice(spark):
    once = spark.range(LINES).select(
        F.concat(F.lit("/feed/batch=1/prices/part-"), (F.col("id") % 3).cast("string")).alias("source_path"),
        (F.col("id") * 8).alias("line_offset"),
        F.concat_ws(" ", F.col("id") % 100, F.lit("25")).alias("line"),
        F.timestamp_seconds(F.lit(1_700_000_000)).alias("landed_at"),
    )
    return once.unionByName(once)


def test_no_task_merges_a_large_share_of_the_lines(delivered_twice):
    sizes = [r["count"] for r in unique_lines(delivered_twice).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == LINES
    assert max(sizes) < LINES / 50


@pytest.mark.parametrize("audit", [
    audits.routing_audit, audits.feed_file_summary, audits.feed_offset_check, audits.late_files,
    rerun_checks.feed_copy_audit,
], ids=lambda audit: audit.__name__)
def test_audits_spread_lines_before_they_merge_them(delivered_twice, capsys, audit):
    audit(delivered_twice).explain()
    # The plan prints what runs first last.
    read_and_spread = capsys.readouterr().out.rpartition("REPARTITION_BY_NUM")
    assert read_and_spread[1]
    assert "Aggregate" not in read_and_spread[2]


def test_delivery_gaps_count_each_line_once(delivered_twice):
    assert [(r.files, r.lines) for r in price_changes.delivery_gaps(delivered_twice).collect()] == [(3, LINES)]
