"""Prices and names over time: what was in force when, and how prices move.

A valid line takes effect when its file lands. At any moment an item has the
price and the name of its latest price and name line so far; of lines that land
together, the one of the greatest path and offset counts. Copies of a line count
once, at their earliest landing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions import first_token, second_token
from pricebook.operators.multiplicity import shuffle_partitions
from pricebook.operators.ordering import reliable_checkpoint
from pricebook.operators.slices import last_before, next_time, running_sum
from pricebook.plans.jobs import validated_feed
from pricebook.sources.feed import by_place, unique_lines, visible_lines

#: Sets of moments, and moments in them, that a task holds of either side when it compares them.
BLOCK_SETS = 1 << 14
BLOCK_MOMENTS = 1 << 22
#: A task hands on the pairs it finds once it has about so many.
PAIRS_AT_ONCE = 1 << 16


def landed_values(lines: DataFrame, marker: str = "price") -> DataFrame:
    """``(item_id, at, price, name)`` per item and landing, with ``price_before`` and ``name_before`` it.

    A landing that brings no price keeps the one before it, and so for names.
    """
    valid = validated_feed(lines, marker, dedupe_copies=False).where("valid_64")
    is_name = F.col("kind") == "name"
    values = unique_lines(valid.select(
        "source_path", "line_offset", "landed_at",
        F.when(is_name, second_token("line")).otherwise(first_token("line")).try_cast("bigint").alias("item_id"),
        F.when(~is_name, second_token("line").try_cast("bigint")).alias("price"),
        F.when(is_name, first_token("line")).alias("name"),
    ), beside="item_id")
    latest = lambda v: F.max_by(v, F.when(F.col(v).isNotNull(), F.struct("source_path", "line_offset"))).alias(v)
    landed = values.groupBy("item_id", F.col("landed_at").alias("at")).agg(latest("price"), latest("name"))
    known = last_before(reliable_checkpoint(landed), ["item_id"], "at", ["price", "name"])
    return known.withColumns({v: F.coalesce(v, f"{v}_before") for v in ("price", "name")})


def price_periods(lines: DataFrame, marker: str = "price") -> DataFrame:
    """``(item_id, name, price, valid_from, valid_until)``: the longest periods with one price and name.

    An item's periods follow each other without gaps from its first price on;
    ``valid_until`` is the next one's start, null for the last.
    """
    changed = F.col("price_before").isNull() | (F.col("price") != F.col("price_before")) | ~F.col("name").eqNullSafe(F.col("name_before"))
    starts = landed_values(lines, marker).where(F.col("price").isNotNull() & changed).select(
        "item_id", "name", "price", F.col("at").alias("valid_from"))
    return next_time(reliable_checkpoint(starts), ["item_id"], "valid_from", "valid_until").select(
        "item_id", "name", "price", "valid_from", "valid_until")


def look_up(periods: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked (item_id, moment, ...)`` with the ``name`` and ``price`` in force, null before an item's first price.

    Periods and questions are merged in order of time, day by day, so an item
    with many of both is never joined all against all.
    """
    none = F.lit(None).cast("struct<name:string,price:bigint>")
    merged = periods.select("item_id", F.col("valid_from").alias("moment"), F.struct("name", "price").alias("state"), F.lit(False).alias("asked")).unionByName(
        asked.select("item_id", "moment", none.alias("state"), F.lit(True).alias("asked")))
    times = merged.where("item_id IS NOT NULL AND moment IS NOT NULL").groupBy("item_id", "moment").agg(
        F.max("state").alias("state"), F.max("asked").alias("asked"))
    known = last_before(reliable_checkpoint(times), ["item_id"], "moment", ["state"]).where("asked").select(
        "item_id", "moment", F.coalesce("state", "state_before").alias("_state"))
    return asked.join(known, ["item_id", "moment"], "left").select(*asked.columns, "_state.name", "_state.price")


def price_changes(lines: DataFrame, marker: str = "price") -> DataFrame:
    """``(item_id, at, price_before, price)``: each change from one price in force to the next."""
    return landed_values(lines, marker).where(F.col("price") != F.col("price_before")).select("item_id", "at", "price_before", "price")


def price_runs(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Each item's longest unbroken series of price rises and of cuts, the earliest of equally long ones.

    Every change learns whether it turns the direction; the turns so far number
    the series, which are then plain aggregates.
    """
    moves = reliable_checkpoint(price_changes(lines, marker).withColumn("rising", F.col("price") > F.col("price_before")))
    turned = last_before(moves, ["item_id"], "at", ["rising"]).withColumn(
        "_turn", (~F.col("rising").eqNullSafe(F.col("rising_before"))).cast("bigint"))
    runs = running_sum(reliable_checkpoint(turned), ["item_id"], "at", "_turn", "_run").groupBy("item_id", "rising", "_run").agg(
        F.count("*").alias("changes"),
        F.min_by("price_before", "at").alias("from_price"),
        F.max_by("price", "at").alias("to_price"),
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
    )
    longest = F.max_by(
        F.struct("changes", "from_price", "to_price", "started_at", "ended_at"), F.struct("changes", -F.col("_run")))
    return runs.groupBy("item_id", F.when(F.col("rising"), "rising").otherwise("falling").alias("direction")).agg(
        longest.alias("run")).select("item_id", "direction", "run.*")


def _compare_sets(times: int, share: float):
    """For two blocks ``(block, set_id, moments, n)`` of sets of moments: the pairs of sets that agree enough."""

    def pairs(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("set_a", "set_b", "together", "either"), map(np.concatenate, zip(*found)))))

    def compare(blocks: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = pd.concat(list(batches), ignore_index=True)
        a, b = (sets[sets["block"] == k] for k in blocks)
        if a.empty or b.empty:
            return
        ids, sizes = b["set_id"].to_numpy(), b["n"].to_numpy()
        moments = np.concatenate(b["moments"].to_list())
        by_moment = np.argsort(moments, kind="stable")
        moments, holders = moments[by_moment], np.repeat(np.arange(len(b)), sizes)[by_moment]
        found, rows = [], 0
        for set_id, own in zip(a["set_id"], a["moments"]):
            spans = zip(np.searchsorted(moments, own, "left"), np.searchsorted(moments, own, "right"))
            shared = np.bincount(np.concatenate([holders[i:j] for i, j in spans]), minlength=len(b))
            near = np.flatnonzero(shared >= max(times, share * len(own), 1))
            together, either = shared[near], len(own) + sizes[near] - shared[near]
            # Within one block every pair is met from both sides.
            agree = (together >= share * either) & ((ids[near] > set_id) | (blocks[0] != blocks[1]))
            if agree.any():
                found.append((np.full(agree.sum(), set_id), ids[near][agree], together[agree], either[agree]))
                rows += len(found[-1][0])
            if rows >= PAIRS_AT_ONCE:
                yield pairs(found)
                found, rows = [], 0
        if found:
            yield pairs(found)

    return compare


def repriced_together(lines: DataFrame, times: int = 3, share: float = 0.5, marker: str = "price",
                      block_sets: int = BLOCK_SETS, block_moments: int = BLOCK_MOMENTS) -> DataFrame:
    """Pairs of items that changed price at the same moments: ``(item_a, item_b, together, either)``.

    ``together`` counts the moments at which both changed and is at least ``times``
    and at least ``share`` of ``either``, those at which one of them did.

    Items with the same moments count as one until the end. Their sets of moments
    are dealt into blocks, and each two blocks are compared by one task, which
    counts what a set shares with all sets of the other block at once. Pairs that
    share a moment, of which a delivery of many prices makes millions, never
    become rows. A block has about ``block_sets`` sets and ``block_moments`` moments at most.
    """
    changes = price_changes(lines, marker).select("item_id", F.unix_micros("at").alias("at"))
    sets = changes.groupBy("item_id").agg(F.array_sort(F.collect_list("at")).alias("moments")).where(F.size("moments") >= times)
    members = reliable_checkpoint(sets.withColumn("set_id", F.xxhash64("moments")))
    classes = reliable_checkpoint(members.groupBy("set_id").agg(
        F.any_value("moments").alias("moments"), F.count("*").alias("items")).withColumn("n", F.size("moments")))
    held = classes.agg(F.count("*").alias("sets"), F.coalesce(F.sum("n"), F.lit(0)).alias("moments")).first()
    # At least so many that there is a pair of blocks for every task.
    blocks = max(math.ceil(held.sets / block_sets), math.ceil(held.moments / block_moments), math.ceil(math.sqrt(2 * shuffle_partitions(lines))))
    block, other = F.pmod("set_id", F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = classes.select("set_id", "moments", "n", block.alias("block"), other.alias("other")).select(
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "set_id", "moments", "n")
    compared = dealt.groupBy("first", "second").applyInPandas(
        _compare_sets(times, share), "set_a BIGINT, set_b BIGINT, together BIGINT, either BIGINT")
    same = classes.where("items > 1").select(
        F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.col("n").cast("bigint").alias("together"), F.col("n").cast("bigint").alias("either"))
    item = lambda x: members.select(F.col("set_id").alias(f"set_{x}"), F.col("item_id").alias(f"item_{x}"))
    pairs = compared.unionByName(same).join(item("a"), "set_a").join(item("b"), "set_b").where("set_a <> set_b OR item_a < item_b")
    return pairs.select(F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"), "together", "either")


def delivery_gaps(lines: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """When the feed delivered and fell silent: ``(started_at, ended_at, files, lines, next_at)`` per burst.

    In a burst each landing follows the one before by less than the pause. A
    file lands when its first copy does.
    """
    placed = by_place(visible_lines(lines, dedupe_copies=False).select("source_path", "line_offset", "landed_at"))
    files = placed.groupBy("source_path", "line_offset").agg(F.min("landed_at").alias("at")).groupBy(
        "source_path").agg(F.min("at").alias("at"), F.count("*").alias("lines"))
    landings = files.groupBy("at").agg(F.count("*").alias("files"), F.sum("lines").alias("lines")).withColumn("last", F.col("at"))
    known = last_before(reliable_checkpoint(landings), [], "at", ["last"])
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    begins = F.col("last_before").isNull() | (F.col("at") - F.col("last_before") >= pause)
    bursts = running_sum(reliable_checkpoint(known.withColumn("_begins", begins.cast("bigint"))), [], "at", "_begins", "_burst").groupBy("_burst").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("files").alias("files"), F.sum("lines").alias("lines"))
    return next_time(reliable_checkpoint(bursts), [], "started_at", "next_at").select("started_at", "ended_at", "files", "lines", "next_at")
