"""Readers for the typed catalogue tables and the shapes the operators use.

``item_names (item_id BIGINT, name STRING)`` and
``item_prices (item_id BIGINT, price BIGINT, price_text STRING)``. Rows are not
cleaned: ids repeat, whole rows repeat, names and prices may be null. The
helpers here only drop the nulls the reports ignore; everything else (case,
edge spaces, Unicode form) passes through untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_names").select("item_id", "name")


def read_item_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_prices").select("item_id", "price", "price_text")


def named(names: DataFrame) -> DataFrame:
    """Name rows that carry a name; repeats stay."""
    return names.where(F.col("name").isNotNull()).select("item_id", "name")


def priced(prices: DataFrame, keep_text: bool = False) -> DataFrame:
    """Price rows that carry a usable price; repeats stay."""
    cols = ["item_id", "price"] + (["price_text"] if keep_text else [])
    return prices.where(F.col("price").isNotNull()).select(*cols)
