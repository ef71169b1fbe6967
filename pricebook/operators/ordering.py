"""Total order, per-item order and modulo sharding.

Order is the product of the reports, so these operators decide the physical
layout of their output. The inputs repeat heavily and one item may hold a
third of all rows, so a plain ``orderBy`` (whose sampled range bounds cannot
split equal keys) would leave the hot item in one task. Instead:

1. Repeated rows are counted, ``(key..., n)``, and each count is split into
   chunks of at most ``chunk_rows`` copies: the *descriptors*.
2. The descriptors are range-partitioned and sorted (they are few, so this is
   cheap), and the partitioning is checkpointed so that it cannot change
   between the steps that read it.
3. Each descriptor's first position in the total order is the running sum of
   the copies before it: a running sum inside its partition plus the copies in
   earlier partitions (a table of one row per partition).
4. Each descriptor goes to output partition ``floor(start * P / total)``: every
   output partition receives the same number of rows (to within one chunk),
   the partitions follow each other in order, and one hot key is spread over
   as many partitions as its rows fill.
5. Rows are re-created from the descriptors inside their final partitions, and
   a row's position is its chunk's start plus its copy number.

No operator numbers rows in a single task or collects them to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions import modulo_shard
from pricebook.operators.multiplicity import (
    DEFAULT_CHUNK_ROWS,
    chunked,
    count_rows,
    shuffle_partitions,
    unfold,
)
from pricebook.session import checkpoint_dir
from pricebook.sources.tables import priced


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    The checkpointed data keeps its partitioning and ordering, and a lost
    executor can no longer change which rows sit in which partition.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def range_sorted(df: DataFrame, order: Sequence[str | Column],
                 num_partitions: int | None = None) -> DataFrame:
    """Range-partition on ``order`` and sort each partition: a total order.

    Balanced only when the keys are distinct. The partition count is fixed
    rather than left to adaptive coalescing.
    """
    cols = _cols(order)
    n = num_partitions or shuffle_partitions(df)
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def running_starts(rows: DataFrame, order: Sequence[str | Column], weight: str,
                   num_partitions: int | None = None,
                   restart_by: str | None = None) -> DataFrame:
    """``rows`` with ``_start``, the sum of ``weight`` over every row before it in ``order``.

    ``rows`` is distinct on ``order``, so a range partitioning of it is
    balanced. A running sum is taken inside each partition and stored in the
    checkpoint folder; a table of one row per partition supplies the sums of the
    partitions before it. ``_total`` is the sum over all rows. No step holds
    more than one partition's rows or orders rows in a single task.

    With ``restart_by`` (the leading column of ``order``), ``_group_start`` is
    the ``_start`` of that column's first row, so ``_start - _group_start``
    restarts from 0 in each group. Only a partition's first group can have begun
    earlier, and the table of partitions says where.
    """
    parts_out = num_partitions or shuffle_partitions(rows)
    key = _cols(order)
    in_part = Window.partitionBy("_part")
    local = range_sorted(rows, key, parts_out).withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.coalesce(F.sum(weight).over(in_part.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint"))
    if restart_by:
        local = local.withColumn("_group_local", F.min("_local").over(Window.partitionBy("_part", restart_by)))
    stored = reliable_checkpoint(local)

    # One row per partition: a size bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = [F.max(F.col("_local") + F.col(weight)).alias("_rows")]
    if restart_by:
        ends += [F.min(restart_by).alias("_first"), F.max(restart_by).alias("_last"), F.max("_group_local").alias("_last_local")]
    parts = stored.groupBy("_part").agg(*ends).select(
        "*",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("bigint").alias("_part_start"),
        F.sum("_rows").over(Window.partitionBy(F.lit(0))).cast("double").alias("_total"),
    )
    start = F.col("_part_start") + F.col("_local")
    if not restart_by:
        return stored.join(F.broadcast(parts.drop("_rows")), "_part").withColumn("_start", start).drop("_part", "_local", "_part_start")
    goes_on = F.coalesce(F.lag("_last").over(Window.orderBy("_part")) == F.col("_first"), F.lit(False))
    began = F.when(~F.col("_goes_on") | (F.col("_first") != F.col("_last")), F.col("_part_start") + F.col("_last_local"))
    parts = parts.withColumn("_goes_on", goes_on).withColumn("_began", F.last(began, ignorenulls=True).over(before)).select(
        "_part", "_part_start", "_total", F.when(F.col("_goes_on"), F.col("_first")).alias("_open"), "_began")
    group_start = F.when(F.col(restart_by) == F.col("_open"), F.col("_began")).otherwise(F.col("_part_start") + F.col("_group_local"))
    return stored.join(F.broadcast(parts), "_part").withColumns({"_start": start, "_group_start": group_start}).drop(
        "_part", "_local", "_group_local", "_part_start", "_open", "_began")


def weighted_order(counted: DataFrame, order: Sequence[str | Column], n: str = "n",
                   chunk_rows: int = DEFAULT_CHUNK_ROWS,
                   num_partitions: int | None = None,
                   restart_by: str | None = None, spread: int | None = None) -> DataFrame:
    """``n`` copies of each row of ``counted``, in total ``order``, balanced by rows.

    ``counted`` is distinct on ``order``. The result is partitioned so that
    partition ``k`` holds the ``k``-th slice of the order, all slices of equal
    size to within one chunk, each sorted. It carries ``_start`` (the position
    of the row's chunk in the order), ``_chunk`` and ``_copy`` (the copy number
    inside the chunk): ``_start + _copy`` is the row's 0-based position.

    With ``restart_by`` (the leading column of ``order``), ``_group_start`` is
    the position of that column's first row, so ``_start - _group_start +
    _copy`` counts from 0 in each group. It is a minimum over the chunk
    descriptors, never over rows.

    With ``spread`` as well, ``restart_by`` holds whole numbers from 0 and group
    ``k`` fills partitions ``k * spread`` to ``k * spread + spread - 1`` alone,
    in equal slices; ``num_partitions`` is then the number of groups times ``spread``.
    """
    parts_out = num_partitions or shuffle_partitions(counted)
    key = [*order, "_chunk"]
    placed = running_starts(chunked(counted, n, chunk_rows), key, "_chunk_n", parts_out, restart_by)
    target = F.least(
        F.floor(F.col("_start") / F.col("_total") * parts_out), F.lit(parts_out - 1)
    ).cast("int")
    if spread:
        # As many rows as there are groups, each with partitions of its own.
        sizes = placed.groupBy(restart_by).agg(F.sum("_chunk_n").alias("_group_rows"))
        placed = placed.join(F.broadcast(sizes), restart_by)
        share = F.floor((F.col("_start") - F.col("_group_start")) / F.col("_group_rows") * spread)
        target = (F.col(restart_by) * spread + F.least(share, F.lit(spread - 1))).cast("int")
    laid = (
        placed.withColumn("_target", target)
        .drop("_total", "_group_rows")
        .repartitionById(parts_out, "_target")
        .sortWithinPartitions(*_cols(key))
    )
    return unfold(laid, index="_copy", drop=("_target",))


def unfold_in_order(counted: DataFrame, order: Sequence[str | Column], n: str = "n",
                    chunk_rows: int = DEFAULT_CHUNK_ROWS,
                    num_partitions: int | None = None) -> DataFrame:
    """Rows of ``counted`` (distinct on ``order``, multiplicity ``n``) in total order."""
    return weighted_order(counted, order, n, chunk_rows, num_partitions).drop(
        "_start", "_chunk", "_copy"
    )


def positions_in_order(counted: DataFrame, order: Sequence[str | Column], n: str = "n",
                       pos: str = "pos", chunk_rows: int = DEFAULT_CHUNK_ROWS,
                       num_partitions: int | None = None,
                       restart_by: str | None = None, spread: int | None = None) -> DataFrame:
    """As :func:`unfold_in_order`, with ``pos`` the 0-based position in the order.

    With ``restart_by``, positions count from 0 within each value of that
    leading column of ``order``.
    """
    rows = weighted_order(counted, order, n, chunk_rows, num_partitions, restart_by, spread)
    position = F.col("_start") + F.col("_copy")
    if restart_by:
        position = position - F.col("_group_start")
    return rows.withColumn(pos, position).drop("_start", "_chunk", "_copy", "_group_start")


def global_sort(prices: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                num_partitions: int | None = None) -> DataFrame:
    """All non-null prices in ascending (item_id, price) order, with ``pos``.

    Repeated rows are kept; ``pos`` is the 0-based position in the total
    order. Partition ``k`` holds the ``k``-th equal slice of the order, so
    reading (or writing) the partitions in index order gives the total order.
    """
    counted = count_rows(priced(prices), ["item_id", "price"])
    return positions_in_order(
        counted, ["item_id", "price"], chunk_rows=chunk_rows, num_partitions=num_partitions
    ).select("pos", "item_id", "price")


def secondary_sort(prices: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                   num_partitions: int | None = None) -> DataFrame:
    """Each item's prices contiguous and ascending, with ``pos_in_item``.

    The rows are laid out in (item_id, price) order in equal slices, so a hot
    item's rows span several partitions, still contiguous and ascending; an
    item's first position comes from its chunk descriptors.
    """
    counted = count_rows(priced(prices), ["item_id", "price"])
    return positions_in_order(
        counted, ["item_id", "price"], pos="pos_in_item", chunk_rows=chunk_rows,
        num_partitions=num_partitions, restart_by="item_id",
    ).select("item_id", "pos_in_item", "price")


def price_positions(prices: DataFrame) -> DataFrame:
    """Each item's distinct prices with ``pos``, their 0-based place in the item's ascending set.

    The same rows as exploding the sorted sets, but no set is ever put
    together: a place is a running count in (item_id, price) order.
    """
    placed = running_starts(
        priced(prices).distinct().withColumn("_one", F.lit(1)), ["item_id", "price"], "_one", restart_by="item_id")
    return placed.select("item_id", (F.col("_start") - F.col("_group_start")).alias("pos"), "price")


def place_by_id(df: DataFrame, partition: str | Column, num_partitions: int) -> DataFrame:
    """Send each row to the output partition named by an integer column."""
    return df.repartitionById(num_partitions, partition)


def shard_by_modulo(prices: DataFrame, shards: int = 2, spread: int = 1,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every non-null price row with ``shard = item_id mod shards`` (non-negative).

    Shard ``k``'s rows are placed in output partitions ``k * spread`` up to
    ``k * spread + spread - 1``; with the default ``spread=1`` partition ``k``
    holds exactly shard ``k``. A larger ``spread`` splits each shard (and the
    hot item inside it) over several tasks, by a hash of the price and of the
    chunk number of repeated rows.
    """
    if spread < 1:
        raise ValueError(f"spread must be positive, got {spread!r}")
    counted = count_rows(priced(prices), ["item_id", "price"])
    parts = chunked(counted, "n", chunk_rows).withColumn("shard", modulo_shard("item_id", shards))
    target = F.col("shard") * F.lit(spread)
    if spread > 1:
        target = target + F.pmod(F.xxhash64("item_id", "price", "_chunk"), F.lit(spread)).cast("int")
    placed = place_by_id(parts, target.cast("int"), shards * spread)
    return unfold(placed).select("shard", "item_id", "price")
