"""Routing, validation and parsing of feed lines, and the tagged record stream.

All of these are projections and filters: they run inside the scan's stage,
with no shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions import (
    NAME_TAG,
    first_token,
    line_kind,
    name_line_valid,
    path_of_kind,
    price_line_valid,
    second_token,
)


class InvalidFeedLine(ValueError):
    """Raised by a strict run when the feed holds a line it cannot parse."""


def route_by_path(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Add ``kind``: ``'price'`` when the file's full path contains ``marker``.

    The content is never looked at, so a folder ``Prices_legacy`` routes to
    names and ``names_from_price_team`` to prices, exactly as the path says.
    """
    return lines.withColumn("kind", line_kind("source_path", marker))


def validate_lines(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Route each line and flag whether it parses for its kind.

    Adds ``kind``, ``valid_64`` and ``valid_32``: a name line is valid when its
    second token is an integer, a price line when its first two tokens are; the
    integer must fit signed 64 or 32 bits. Blank lines, doubled spaces, trailing
    tabs, decimals and non-ASCII digits are invalid.
    """
    routed = route_by_path(lines, marker)
    is_price = F.col("kind") == "price"
    return routed.withColumn(
        "valid_64",
        F.when(is_price, price_line_valid("line", 64)).otherwise(name_line_valid("line", 64)),
    ).withColumn(
        "valid_32",
        F.when(is_price, price_line_valid("line", 32)).otherwise(name_line_valid("line", 32)),
    )


def _valid_col(bits: int) -> str:
    if bits not in (64, 32):
        raise ValueError(f"bits must be 64 or 32, got {bits!r}")
    return f"valid_{bits}"


def _of_kind(validated: DataFrame, kind: str, bits: int, marker: str | None) -> DataFrame:
    """Valid lines of one kind; with the routing ``marker``, also a path filter the scan takes."""
    rows = validated.where((F.col("kind") == kind) & F.col(_valid_col(bits)))
    return rows if marker is None else rows.where(path_of_kind("source_path", kind, marker))


def parse_names(validated: DataFrame, bits: int = 64, marker: str | None = None) -> DataFrame:
    """Valid name lines as ``(source_path, line_offset, item_id, name)``.

    The id is the value of the second token (``000123`` and ``+123`` are 123);
    the name is the first token exactly as written, possibly empty. Later
    tokens are ignored. ``marker``, when given, must be the one the lines were
    routed with; it lets the scan skip files of prices.
    """
    return _of_kind(validated, "name", bits, marker).select(
        "source_path",
        "line_offset",
        second_token("line").try_cast("bigint").alias("item_id"),
        first_token("line").alias("name"),
    )


def parse_prices(validated: DataFrame, bits: int = 64, marker: str | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Valid price lines as ``(source_path, line_offset, item_id, price, price_text)``.

    ``price_text`` keeps the second token as spelt (``007``, ``+8``, ``-1``).
    ``marker`` works as in :func:`parse_names`; ``keep`` names further columns
    of the lines to carry along, such as ``landed_at``.
    """
    return _of_kind(validated, "price", bits, marker).select(
        "source_path",
        "line_offset",
        first_token("line").try_cast("bigint").alias("item_id"),
        second_token("line").try_cast("bigint").alias("price"),
        second_token("line").alias("price_text"),
        *keep,
    )


def invalid_lines(validated: DataFrame, bits: int = 64) -> DataFrame:
    """Lines that fail their kind's rule: the quarantine."""
    return validated.where(~F.col(_valid_col(bits))).select(
        "source_path", "line_offset", "kind", "line", "landed_at"
    )


def require_valid(validated: DataFrame, bits: int = 64) -> None:
    """Fail when any line is invalid, naming the first offending line.

    This is its own action on purpose: a later write that never reads an
    invalid line's value would otherwise succeed on bad input.
    """
    bad = invalid_lines(validated, bits).select("source_path", "line_offset", "kind").limit(1).collect()
    if bad:
        row = bad[0]
        raise InvalidFeedLine(
            f"invalid {row.kind} line at byte {row.line_offset} of {row.source_path}"
        )


def tagged_union(names: DataFrame, prices: DataFrame) -> DataFrame:
    """Names and prices as one stream of tagged records.

    A name gives ``(item_id, 'name', -1, 'name' + name)``; a price gives
    ``(item_id, 'price', price, spelling)``, the spelling being ``price_text``
    or, when that is missing, the price in plain decimal. ``sort_key`` orders
    an item's records: its name sorts before every price of -1 or more.
    """
    name_rows = names.select(
        "item_id",
        F.lit("name").alias("kind"),
        F.lit(-1).cast("bigint").alias("sort_key"),
        F.concat(F.lit(NAME_TAG), F.col("name")).alias("payload"),
    )
    text = F.col("price_text") if "price_text" in prices.columns else F.lit(None).cast("string")
    price_rows = prices.select(
        "item_id",
        F.lit("price").alias("kind"),
        F.col("price").alias("sort_key"),
        F.coalesce(text, F.col("price").cast("string")).alias("payload"),
    )
    return name_rows.unionByName(price_rows)


def parse_tagged(validated: DataFrame, bits: int = 64) -> DataFrame:
    """Valid lines of both kinds as tagged records, in one pass over the feed.

    The same records as :func:`tagged_union` over :func:`parse_names` and
    :func:`parse_prices`, with ``source_path`` and ``line_offset`` kept: a
    name line gives ``(id, 'name', -1, 'name' + name)`` and a price line
    ``(id, 'price', price, price as spelt)``. One projection instead of a
    union of two filtered reads, so the feed is scanned once.
    """
    is_name = F.col("kind") == "name"
    first, second = first_token("line"), second_token("line")
    return validated.where(F.col(_valid_col(bits))).select(
        "source_path",
        "line_offset",
        F.when(is_name, second).otherwise(first).try_cast("bigint").alias("item_id"),
        "kind",
        F.when(is_name, F.lit(-1).cast("bigint")).otherwise(second.try_cast("bigint")).alias("sort_key"),
        F.when(is_name, F.concat(F.lit(NAME_TAG), first)).otherwise(second).alias("payload"),
    )


def split_tagged(tagged: DataFrame) -> DataFrame:
    """Back from tagged records to ``(item_id, name, price)``.

    The tag is told by ``kind``, never by the payload's text, so a name that
    itself starts with ``name`` keeps it.
    """
    is_name = F.col("kind") == "name"
    return tagged.select(
        "item_id",
        F.when(is_name, F.substr("payload", F.lit(len(NAME_TAG) + 1))).alias("name"),
        F.when(F.col("kind") == "price", F.col("sort_key")).alias("price"),
    )
