"""Per-item aggregates: distinct prices, the chosen name and price sets.

Every aggregate here is a hash aggregate with a map-side partial step, so
repeats are merged before they cross the network. Aggregates that end in one
row per item first take the distinct (item, price) pairs, which spreads a hot
item over many tasks by price before its (much smaller) set is assembled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.sources.tables import named, priced


def distinct_prices(prices: DataFrame) -> DataFrame:
    """One row per distinct ``(item_id, price)``; spelling does not matter."""
    return priced(prices).distinct()


def resolve_name(names: DataFrame) -> DataFrame:
    """One name per item id: the greatest by Unicode code point.

    Spark compares strings by their UTF-8 bytes, which is code point order.
    Nothing is trimmed or normalised, so ``'a'`` beats ``'A'`` and
    ``'Kettle '`` beats ``'Kettle'``. An id whose names are all null keeps a
    null name.
    """
    return names.groupBy("item_id").agg(F.max("name").alias("name"))


def sorted_price_set(prices: DataFrame) -> DataFrame:
    """Each priced item's distinct prices as an ascending array."""
    return (
        distinct_prices(prices)
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list("price")).alias("prices"))
    )


def item_price_lists(names: DataFrame, prices: DataFrame) -> DataFrame:
    """Per priced item: its chosen name and its ascending set of distinct prices."""
    chosen = resolve_name(named(names))
    return sorted_price_set(prices).join(chosen, "item_id", "left").select(
        "item_id", "name", "prices"
    )
