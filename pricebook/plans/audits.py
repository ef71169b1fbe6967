"""Audits of the raw feed: what the reports refuse, drop or merge, and why.

Each audit is a short aggregate over the validated feed. Wherever a count per
file or per item is needed, lines are first reduced per (file, offset), in many
small tasks, and then per file or item, so a file or item holding a large share
of the feed never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions import is_hidden, line_kind, name_line_valid, price_line_valid
from pricebook.operators.aggregates import item_price_lists, resolve_name
from pricebook.operators.ordering import reliable_checkpoint, running_starts
from pricebook.operators.records import invalid_lines, parse_names, parse_prices
from pricebook.plans.jobs import once_per_line, validated_feed
from pricebook.sources.feed import by_place, copies_together, visible_lines

# Width, in bytes of a file, of the slices that the offset check orders lines
# in. A slice is the largest group one task sorts; files larger than this are
# checked by many tasks.
OFFSET_SLICE_BYTES = 1 << 26


def feed_quarantine(lines: DataFrame, bits: int = 64, marker: str = "price") -> DataFrame:
    """Every visible line invalid for its kind: ``(source_path, line_offset, kind, line, landed_at)``."""
    return once_per_line(invalid_lines(validated_feed(lines, marker, dedupe_copies=False), bits))


def feed_file_summary(lines: DataFrame, marker: str = "price") -> DataFrame:
    """One row of accounts per delivered file, hidden files included.

    ``lines`` counts distinct offsets, ``copies`` every logged row,
    ``valid_lines`` distinct lines valid for the file's kind (64-bit rules).
    """
    kind = line_kind("source_path", marker)
    valid = F.when(kind == "price", price_line_valid("line")).otherwise(name_line_valid("line"))
    checked = lines.select("source_path", "line_offset", "landed_at", valid.cast("int").alias("valid"))
    per_line = copies_together(checked).groupBy("source_path", "line_offset", "_number").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("valid").alias("valid"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_line.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("copies").alias("copies"),
        F.sum("valid").cast("bigint").alias("valid_lines"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    ).select(
        "source_path",
        is_hidden("source_path").alias("hidden"),
        line_kind("source_path", marker).alias("kind"),
        "lines",
        "copies",
        "valid_lines",
        "first_landed_at",
        "last_landed_at",
    )


def routing_audit(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Per visible file: how many of its lines parse as names and as prices.

    A name file whose lines mostly parse as prices (or the reverse) was routed
    to the wrong kind by its path.
    """
    checked = lines.where(~is_hidden("source_path")).select(
        "source_path",
        "line_offset",
        name_line_valid("line").cast("int").alias("as_name"),
        price_line_valid("line").cast("int").alias("as_price"),
    )
    per_line = copies_together(checked).groupBy("source_path", "line_offset", "_number").agg(
        F.max("as_name").alias("as_name"), F.max("as_price").alias("as_price"))
    return per_line.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("as_name").cast("bigint").alias("as_name"),
        F.sum("as_price").cast("bigint").alias("as_price"),
    ).select("source_path", line_kind("source_path", marker).alias("kind"), "lines", "as_name", "as_price")


def feed_offset_check(lines: DataFrame, slice_bytes: int = OFFSET_SLICE_BYTES) -> DataFrame:
    """Lines whose byte offset does not follow from the line before them.

    In a file, the first line starts at 0 and each next line at the previous
    offset plus the previous line's UTF-8 length plus one (the LF). Each
    breaking line gives ``(source_path, line_offset, expected)``.

    The predecessor of a line is found with a ``lag`` over slices of the file
    (``line_offset div slice_bytes``), so one huge file is ordered by many
    tasks; the first line of a slice takes its predecessor's end from the
    previous non-empty slice, a table of one row per slice.
    """
    width = F.lit(slice_bytes).cast("bigint")
    distinct = (
        by_place(lines.select("source_path", "line_offset", "line"))
        .distinct()
        .withColumn("_end", F.col("line_offset") + F.octet_length("line") + 1)
        .withColumn("_slice", F.floor(F.col("line_offset") / width).cast("bigint"))
    )
    in_slice = Window.partitionBy("source_path", "_slice").orderBy("line_offset", "line")
    with_prev = distinct.withColumn("_prev_end", F.lag("_end").over(in_slice))
    slice_ends = distinct.groupBy("source_path", "_slice").agg(
        F.max_by("_end", "line_offset").alias("_slice_end")
    )
    earlier = Window.partitionBy("source_path").orderBy("_slice")
    carried = slice_ends.select(
        "source_path", "_slice", F.lag("_slice_end").over(earlier).alias("_carry")
    )
    expected = F.coalesce("_prev_end", "_carry", F.lit(0).cast("bigint"))
    return (
        with_prev.join(carried, ["source_path", "_slice"])
        .withColumn("expected", expected)
        .where(F.col("line_offset") != F.col("expected"))
        .select("source_path", "line_offset", "expected")
    )


def _valid_records(lines: DataFrame, marker: str = "price", dedupe_copies: bool = True):
    validated = validated_feed(lines, marker, dedupe_copies=False)
    return (
        once_per_line(parse_names(validated, 64, marker), dedupe_copies),
        once_per_line(parse_prices(validated, 64, marker), dedupe_copies),
    )


def feed_item_price_lists(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Per item with a valid price line: its chosen name and ascending distinct prices.

    Copies cannot change a distinct price or a greatest name, so lines are not
    de-duplicated first.
    """
    names, prices = _valid_records(lines, marker, dedupe_copies=False)
    return item_price_lists(names.select("item_id", "name"), prices.select("item_id", "price"))


def orphan_prices(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Items with valid price lines but no valid name line.

    ``price_lines`` counts the item's distinct valid price lines, ``low`` and
    ``high`` bound their values.
    """
    names, prices = _valid_records(lines, marker)
    per_item = prices.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("price_lines"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    # Distinct ids on both sides: the anti-join never ships an item's raw lines.
    return per_item.join(names.select("item_id").distinct(), "item_id", "left_anti")


def unpriced_items(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Items with a valid name line but no valid price line, with their chosen name."""
    names, prices = _valid_records(lines, marker, dedupe_copies=False)
    chosen = resolve_name(names.select("item_id", "name"))
    priced_ids = prices.select("item_id").distinct()
    return chosen.join(priced_ids, "item_id", "left_anti").select("item_id", "name")


def name_conflicts(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Items delivered under two or more distinct names, and the name chosen."""
    names, _ = _valid_records(lines, marker, dedupe_copies=False)
    return (
        names.select("item_id", "name")
        .distinct()
        .groupBy("item_id")
        .agg(
            F.sort_array(F.collect_list("name")).alias("names"),
            F.max("name").alias("chosen"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .select("item_id", "names", "chosen")
    )


def shared_names(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Names that two or more item ids carry, with those ids ascending."""
    names, _ = _valid_records(lines, marker, dedupe_copies=False)
    return (
        names.select("name", "item_id")
        .distinct()
        .groupBy("name")
        .agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("name", "item_ids")
    )


def item_price_history(lines: DataFrame, marker: str = "price",
                       num_partitions: int | None = None) -> DataFrame:
    """When each distinct price of an item first appeared, and how the item's price set grew.

    ``(item_id, price, first_landed_at, prices_known)``: one row per distinct
    (item_id, price) of the valid price lines, with the earliest landing time
    of a line quoting it and the number of the item's distinct prices known
    once that landing was in (prices first seen at the same moment count
    together). An item whose set keeps growing is one that reprices; a late
    first appearance points at a late file.

    First sightings are a map-side ``min``; the growth is a running sum of new
    prices per landing, taken over a balanced order of (item, landing) rows
    rather than a window per item, so a hot item that reprices in every file
    is spread over tasks. Copies of a line cannot move a first sighting, so
    lines are not de-duplicated. The first sightings, far fewer than the
    lines, are stored in the checkpoint folder and read from there.
    """
    validated = validated_feed(lines, marker, dedupe_copies=False)
    # Read twice (growth per landing, then each price's row): stored once so
    # the feed is scanned once.
    seen = reliable_checkpoint(
        parse_prices(validated, 64, marker, keep=["landed_at"])
        .groupBy("item_id", "price")
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    growth = seen.groupBy("item_id", "first_landed_at").agg(F.count(F.lit(1)).alias("_new"))
    known = running_starts(
        growth, ["item_id", "first_landed_at"], "_new", num_partitions, restart_by="item_id"
    ).select(
        "item_id",
        "first_landed_at",
        (F.col("_start") - F.col("_group_start") + F.col("_new")).alias("prices_known"),
    )
    return seen.join(known, ["item_id", "first_landed_at"]).select(
        "item_id", "price", "first_landed_at", "prices_known"
    )


# The batch a file belongs to: the value of its ``batch=`` folder.
BATCH_FOLDER = r"batch=([^/]*)"


def late_files(lines: DataFrame, marker: str = "price", late_after_hours: int = 24) -> DataFrame:
    """Visible files that landed more than ``late_after_hours`` after their batch began.

    ``(source_path, batch, kind, landed_at, batch_first_landed_at, late_by,
    lines)``: a file's batch is the value of the ``batch=`` folder in its path,
    a batch begins when its first visible file lands, ``late_by`` is the
    interval between the two and ``lines`` counts the file's distinct offsets
    (its rows, for lines read from text without offsets).
    A report run when the batch began would have missed these files' lines.
    Files outside any ``batch=`` folder have no batch to be late for.

    Lines are merged in many small tasks, then per file; a batch's start is a
    ``min`` over its files' rows (one row per file, never per line), so the
    feed is scanned once.
    """
    visible = visible_lines(lines, dedupe_copies=False)
    # Lines read from text folders carry no offset: each of their rows is a line.
    files = (
        copies_together(visible.select("source_path", "line_offset", "landed_at"))
        .groupBy("source_path", "line_offset", "_number")
        .agg(F.min("landed_at").alias("landed_at"))
        .groupBy("source_path")
        .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"))
        .withColumn("batch", F.regexp_extract("source_path", BATCH_FOLDER, 1))
        .where(F.col("batch") != "")
    )
    in_batch = Window.partitionBy("batch")
    late_by = F.col("landed_at") - F.col("batch_first_landed_at")
    return (
        files.withColumn("batch_first_landed_at", F.min("landed_at").over(in_batch))
        .where(late_by > F.make_dt_interval(hours=F.lit(late_after_hours)))
        .select(
            "source_path",
            "batch",
            line_kind("source_path", marker).alias("kind"),
            "landed_at",
            "batch_first_landed_at",
            late_by.alias("late_by"),
            "lines",
        )
    )
