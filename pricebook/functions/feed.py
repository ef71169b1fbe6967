"""Expressions over the raw feed: paths, tokens and integer checks.

A feed line is ``<name> <item_id>`` in a name file and ``<item_id> <price>`` in
a price file, fields split by exactly one space. Which kind a file holds is told
by its path alone: a path containing the marker word (``price`` by default,
case-sensitive, parent folders included) holds prices, every other path names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer token: an optional sign, then one or more ASCII digits and nothing
# else. ``\z`` (not ``$``) so that a trailing line end can never pass.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"

# Prefix that marks a name record in the tagged stream of the full report.
NAME_TAG = "name"

_INTEGER_TYPES = {64: "bigint", 32: "int"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden(path: Column | str) -> Column:
    """True for files a text reader skips: base names starting ``_`` or ``.``.

    These are in-progress copies (``_x._COPYING_``) and checksum files
    (``.x.crc``) that sit beside the real files.
    """
    name = base_name(path)
    return name.startswith("_") | name.startswith(".")


def line_kind(path: Column | str, marker: str = "price") -> Column:
    """``'price'`` when the full path contains ``marker``, else ``'name'``."""
    return F.when(_col(path).contains(marker), F.lit("price")).otherwise(F.lit("name"))


def path_of_kind(path: Column | str, kind: str, marker: str = "price") -> Column:
    """True for paths that :func:`line_kind` routes to ``kind``.

    A plain ``contains`` (or its negation) on the path, which a Parquet scan
    takes as a pushed filter and can use to skip row groups holding only the
    other kind.
    """
    has_marker = _col(path).contains(marker)
    if kind == "price":
        return has_marker
    if kind == "name":
        return ~has_marker
    raise ValueError(f"kind must be 'name' or 'price', got {kind!r}")


def tokens(line: Column | str) -> Column:
    """Split a line at every single space, keeping empty tokens."""
    return F.split(_col(line), " ", -1)


def token(line: Column | str, index: int) -> Column:
    """The 0-based ``index``-th token of a line, or null when there is none."""
    return F.get(tokens(line), index)


def first_token(line: Column | str) -> Column:
    """Text before the first space (the whole line when it has none)."""
    return F.substring_index(_col(line), " ", 1)


def second_token(line: Column | str) -> Column:
    """Text between the first and second space; null when the line has no space.

    Cheaper than splitting the whole line: no array is built.
    """
    line = _col(line)
    return F.when(
        F.instr(line, " ") > 0, F.substring_index(F.substring_index(line, " ", 2), " ", -1)
    )


def integer_token(tok: Column | str, bits: int = 64) -> Column:
    """The value of an integer token as BIGINT, or null.

    Null when the token is missing, is not an optional sign followed by ASCII
    digits only, or does not fit a signed integer of ``bits`` (64 or 32) bits.
    Leading zeros and a leading ``+`` are accepted: ``007`` is 7.
    """
    if bits not in _INTEGER_TYPES:
        raise ValueError(f"bits must be 64 or 32, got {bits!r}")
    tok = _col(tok)
    value = tok.try_cast(_INTEGER_TYPES[bits]).cast("bigint")
    return F.when(tok.rlike(INTEGER_TOKEN), value)


# Digits that always fit: 18 for signed 64-bit, 9 for signed 32-bit.
_SAFE_DIGITS = {64: 18, 32: 9}
_INT = r"[+-]?[0-9]"
_END = r"(?: |\z)"


def _line_valid(line: Column, head: str, checks: list[Column], bits: int) -> Column:
    """A line is valid when ``head`` (a regex of the leading fields) matches.

    Integers of up to the safe number of digits need no range check, so most
    lines cost one anchored regex. Longer digit runs (large values or many
    leading zeros) fall back to casting each token.
    """
    if bits not in _SAFE_DIGITS:
        raise ValueError(f"bits must be 64 or 32, got {bits!r}")
    short = head.format(int=f"{_INT}{{1,{_SAFE_DIGITS[bits]}}}")
    general = head.format(int=f"{_INT}+")
    in_range = checks[0]
    for check in checks[1:]:
        in_range = in_range & check
    return line.rlike(short) | (line.rlike(general) & in_range)


def name_line_valid(line: Column | str, bits: int = 64) -> Column:
    """A name line needs an integer second token; the first may be any text."""
    line = _col(line)
    head = "^[^ ]* {int}" + _END
    return _line_valid(line, head, [integer_token(second_token(line), bits).isNotNull()], bits)


def price_line_valid(line: Column | str, bits: int = 64) -> Column:
    """A price line needs integer first and second tokens."""
    line = _col(line)
    head = "^{int} {int}" + _END
    checks = [
        integer_token(first_token(line), bits).isNotNull(),
        integer_token(second_token(line), bits).isNotNull(),
    ]
    return _line_valid(line, head, checks, bits)
