"""Written files keep the order the reports promise, across many partitions."""

from __future__ import annotations

import os

import pytest

from pricebook.plans import jobs, reports
from pricebook.sources.feed import read_feed_lines
from pricebook.sources.tables import read_item_names, read_item_prices
from tests.helpers import read_part_files


@pytest.fixture()
def many_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", old)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_positions_match_the_files_written(spark, sf_small, many_partitions):
    positioned = reports.full_price_report_positions(
        read_item_names(spark, sf_small), read_item_prices(spark, sf_small)
    )
    rows = positioned.collect()
    for shard in (0, 1):
        mine = sorted((r.pos, r.item_id, r.price) for r in rows if r.shard == shard)
        assert [p for p, _, _ in mine] == list(range(len(mine)))
        assert [(i, p) for _, i, p in mine] == sorted((i, p) for _, i, p in mine)


def test_distinct_job_part_files_keep_the_total_order(spark, sf_mid, scratch_dir, many_partitions):
    lines = read_feed_lines(spark, os.path.join(sf_mid, "feed_lines.parquet"))
    single, parts = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "parts")
    jobs.distinct_price_report_job(lines, output=single)
    jobs.distinct_price_report_job(lines, output=parts, single_file=False)
    assert len([f for f in os.listdir(parts) if f.startswith("part-")]) > 1
    assert read_part_files(parts) == read_part_files(single)
