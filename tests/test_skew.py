"""A hot item holding a third of all rows is spread evenly over the output.

The rows are made up for the test: 30,000 price rows, 10,000 of them for one
item with only three distinct prices, the rest spread over many items.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricebook.operators import ordering
from pricebook.operators.multiplicity import expand
from pricebook.plans import reports

PARTS = 8
HOT = 42


@pytest.fixture(scope="module")
def skewed(spark):
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(F.col("id") % 5000 + 100).alias("item_id"),
        F.when(F.col("id") % 3 == 0, F.col("id") % 3 + F.col("id") % 2).otherwise(F.col("id") % 97).alias("price"),
    ).withColumn("price_text", F.col("price").cast("string"))
    names = spark.range(100, 5100).select(
        F.col("id").alias("item_id"), F.concat(F.lit("item"), F.col("id").cast("string")).alias("name")
    ).union(spark.createDataFrame([(HOT, "hot")], "item_id BIGINT, name STRING"))
    return names, rows


def partition_sizes(df):
    return df.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()


def assert_balanced(df, total):
    sizes = [r["count"] for r in partition_sizes(df)]
    assert sum(sizes) == total
    # No partition holds the hot item's third of the rows.
    assert max(sizes) < total / 4


def test_full_report_spread_splits_the_hot_item(spark, skewed):
    names, prices = skewed
    report = reports.full_price_report(names, prices, spread=PARTS // 2, chunk_rows=500)
    assert_balanced(report, 30_000)


def test_global_sort_splits_the_hot_item(spark, skewed):
    _, prices = skewed
    assert_balanced(ordering.global_sort(prices, chunk_rows=500, num_partitions=PARTS), 30_000)


def test_joins_re_create_hot_rows_in_many_tasks(spark, skewed):
    names, prices = skewed
    assert_balanced(expand(prices.groupBy("item_id", "price").count().withColumnRenamed("count", "n"),
                                 "n", ["item_id", "price"], chunk_rows=500, num_partitions=PARTS), 30_000)


def test_spread_shards_split_the_hot_shard(spark, skewed):
    _, prices = skewed
    placed = ordering.shard_by_modulo(prices, shards=2, spread=4, chunk_rows=500)
    assert_balanced(placed, 30_000)
