"""The three price reports over typed names and prices.

* :func:`distinct_price_report`: each item's distinct prices with its chosen
  name, one total ascending (item_id, price) order. Prices of unnamed items are
  kept with a null name.
* :func:`full_price_report`: every price row of a named item, repeats kept,
  sharded by ``item_id mod shards`` and ascending inside each shard.
* :func:`full_price_report_exact`: the second report as the tagged-record
  algorithm computes it: each item's records ordered by sort key, the first one
  used as a label for the rest, names printed with their ``name`` tag.

Inputs are ``names (item_id, name)`` and ``prices (item_id, price[,
price_text])``; null names and null prices are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions import modulo_shard
from pricebook.operators.aggregates import distinct_prices, resolve_name
from pricebook.operators.multiplicity import DEFAULT_CHUNK_ROWS, chunked, count_rows, unfold
from pricebook.operators.ordering import (
    place_by_id,
    positions_in_order,
    reliable_checkpoint,
    running_starts,
    weighted_order,
)
from pricebook.operators.records import tagged_union
from pricebook.operators.windows import RECORD_KEY, label_counted
from pricebook.sources.tables import named, priced


def distinct_price_report(names: DataFrame, prices: DataFrame) -> DataFrame:
    """``(item_id, name, price)``: one row per distinct price, in total order.

    Plan: distinct (item_id, price) and the greatest name per id are both
    partial aggregates; the left join keeps unnamed prices; the final sort is a
    range partitioning over distinct keys, so no task holds more than its share
    even when one item dominates.
    """
    chosen = resolve_name(named(names))
    return (
        distinct_prices(prices)
        .join(chosen, "item_id", "left")
        .select("item_id", "name", "price")
        .orderBy("item_id", "price")
    )


def shard_layout(counted: DataFrame, order: list, shards: int, spread: int = 1, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Unfold counted rows so that shard ``k`` alone fills ``spread`` partitions from ``k * spread`` on, in order."""
    if spread < 1:
        raise ValueError(f"spread must be positive, got {spread!r}")
    if spread > 1:
        return weighted_order(counted, ["shard", *order], "n", chunk_rows, shards * spread, "shard", spread)
    return unfold(place_by_id(chunked(counted, "n", chunk_rows), "shard", shards).sortWithinPartitions(*order, "_chunk"))


def full_price_report(names: DataFrame, prices: DataFrame, shards: int = 2,
                      spread: int = 1, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(shard, item_id, name, price)``: every price row of a named item.

    Repeated price rows give repeated output rows. Repeats are counted before
    the join and re-created after the final layout, so the shuffles carry one
    row per distinct (item_id, price) and a hot item is spread over tasks.
    """
    counted = count_rows(priced(prices), ["item_id", "price"])
    return full_price_report_from_counts(names, counted, shards, spread, chunk_rows)


def full_price_report_from_counts(names: DataFrame, counted: DataFrame, shards: int = 2,
                                  spread: int = 1, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The full report from price rows already counted as ``(item_id, price, n)``."""
    chosen = resolve_name(named(names))
    joined = (
        counted.join(chosen, "item_id", "inner")
        .withColumn("shard", modulo_shard("item_id", shards))
    )
    return shard_layout(joined, ["item_id", "price"], shards, spread, chunk_rows).select(
        "shard", "item_id", "name", "price"
    )


def exact_records(names: DataFrame, prices: DataFrame) -> DataFrame:
    """Tagged records of non-null names and prices (repeats kept)."""
    text = ["price_text"] if "price_text" in prices.columns else []
    return tagged_union(named(names), prices.where(F.col("price").isNotNull()).select("item_id", "price", *text))


def full_price_report_exact(names: DataFrame, prices: DataFrame, shards: int = 2,
                            spread: int = 1, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(shard, item_id, label, payload)`` as the tagged-record algorithm prints it.

    Per item the records are ordered by sort key ascending, then payload
    descending; the first is the label and every later record gives one row.
    So an item with one record gives nothing, an unnamed item's lowest price
    becomes its label, a price below -1 outranks the name and a second name is
    printed as a payload. Rows ascend by item_id, then sort key, inside each
    shard.
    """
    return labelled_report(exact_records(names, prices), shards, spread, chunk_rows)


def exact_order() -> list:
    """Row order of the exact report inside a shard."""
    return ["item_id", "sort_key", F.col("payload").desc()]


def labelled_report(tagged: DataFrame, shards: int = 2, spread: int = 1, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The exact report over an already tagged record stream.
    """
    # Labelling reads the counts three times (lowest key, tied records, every
    # record) and the optimizer plans each read from the input anew; stored
    # once, the input is read and counted once.
    counted = reliable_checkpoint(count_rows(tagged.select(*RECORD_KEY), RECORD_KEY))
    return labelled_report_from_counts(counted, shards, spread, chunk_rows)


def labelled_report_from_counts(counted: DataFrame, shards: int = 2, spread: int = 1, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The exact report from records counted as ``(item_id, sort_key, payload, n)``."""
    labelled = label_counted(counted).withColumn("shard", modulo_shard("item_id", shards))
    return shard_layout(labelled, exact_order(), shards, spread, chunk_rows).select("shard", "item_id", "label", "payload")


def full_price_report_positions(names: DataFrame, prices: DataFrame, shards: int = 2, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The full report with ``pos``, each row's 0-based position inside its shard.

    Partition ``k`` holds shard ``k`` in (item_id, price) order, so a row's
    position is also its place in the shard's file.
    """
    chosen = resolve_name(named(names))
    counted = (
        count_rows(priced(prices), ["item_id", "price"])
        .join(chosen, "item_id", "inner")
        .withColumn("shard", modulo_shard("item_id", shards))
    )
    return positions_in_order(
        counted, ["shard", "item_id", "price"], pos="pos", chunk_rows=chunk_rows,
        num_partitions=shards, restart_by="shard", spread=1,
    ).select("shard", "pos", "item_id", "name", "price")


def item_price_summary(names: DataFrame, prices: DataFrame) -> DataFrame:
    """Per priced item: its name, quotes, and lowest, median, highest and usual price.

    ``quotes`` counts price rows, repeats included. ``median`` is the middle
    price, or the mean of the two middle ones; ``usual`` the most frequent
    price, the least of equally frequent ones.

    Medians are exact and no task holds an item's prices: the middle price is
    the one whose running count in (item_id, price) order passes half.
    """
    counted = count_rows(priced(prices), ["item_id", "price"])
    placed = running_starts(counted, ["item_id", "price"], "n", restart_by="item_id")
    most = placed.groupBy("item_id").agg(F.max("n").alias("_most"), F.sum("n").alias("_group_rows"))
    start = F.col("_start") - F.col("_group_start")

    def price_at(position: str) -> Column:
        at = F.expr(position)
        return F.max(F.when((start <= at) & (at < start + F.col("n")), F.col("price"))).cast("double")

    summary = placed.join(most, "item_id").groupBy("item_id").agg(
        F.sum("n").alias("quotes"),
        F.count(F.lit(1)).alias("distinct_prices"),
        F.min("price").alias("low"),
        ((price_at("(_group_rows - 1) div 2") + price_at("_group_rows div 2")) / 2).alias("median"),
        F.max("price").alias("high"),
        F.min(F.when(F.col("n") == F.col("_most"), F.col("price"))).alias("usual"),
    )
    return summary.join(resolve_name(named(names)), "item_id", "left").select(
        "item_id", "name", "quotes", "distinct_prices", "low", "median", "high", "usual")
