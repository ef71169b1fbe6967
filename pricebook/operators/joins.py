"""Joins of names to prices on the item id.

The price side is large and skewed (one item may hold a third of all price
rows), the name side is small per item. The joins therefore work on counted
keys: repeated rows on either side are first collapsed into
``(key..., n)``, the counted sides are joined, and rows are re-created last.
The join itself is a plain equi-join; adaptive execution turns it into a
broadcast join when the name side proves small at run time and splits skewed
partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.multiplicity import count_rows, expand
from pricebook.sources.tables import named, priced


def _join_counted(prices: DataFrame, names: DataFrame, how: str) -> DataFrame:
    price_keys = count_rows(priced(prices), ["item_id", "price"], "n_price")
    name_keys = count_rows(named(names), ["item_id", "name"], "n_name")
    pairs = price_keys.join(name_keys, "item_id", how).select(
        "item_id",
        "name",
        "price",
        (F.col("n_price") * F.coalesce(F.col("n_name"), F.lit(1))).alias("n"),
    )
    return expand(pairs, "n", keys=["item_id", "name", "price"])


def join_keep_orphans(prices: DataFrame, names: DataFrame) -> DataFrame:
    """Left outer join from prices: ``(item_id, name, price)``.

    Every price row pairs with each name row of its id; a price with no name
    survives once with a null name; a name with no price gives nothing.
    Repeats multiply as in SQL.
    """
    return _join_counted(prices, names, "left")


def join_one_to_many(prices: DataFrame, names: DataFrame) -> DataFrame:
    """Inner join: every priced, named pair, repeats kept."""
    return _join_counted(prices, names, "inner")


def _repeated_sorted(counted: DataFrame, value: str, out: str) -> DataFrame:
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("n").alias("n"))))
    return counted.groupBy("item_id").agg(
        F.flatten(F.transform(pairs, lambda x: F.array_repeat(x["v"], x["n"].cast("int")))).alias(out)
    )


def cogroup_items(names: DataFrame, prices: DataFrame) -> DataFrame:
    """Per id found on either side: all its names and all its prices.

    Both arrays keep repeats and ascend (names by code point, prices
    numerically); a side with no rows gives an empty array. Repeats are
    counted before the shuffle, so the hot item's long price list is shipped
    as a few (price, count) pairs and only unrolled in its final row.
    """
    name_lists = _repeated_sorted(
        count_rows(named(names), ["item_id", "name"]), "name", "names"
    )
    price_lists = _repeated_sorted(
        count_rows(priced(prices), ["item_id", "price"]), "price", "prices"
    )
    return name_lists.join(price_lists, "item_id", "full").select(
        "item_id",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        F.coalesce("prices", F.array().cast("array<bigint>")).alias("prices"),
    )
