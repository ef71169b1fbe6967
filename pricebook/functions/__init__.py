"""Column expressions shared by the operators.

Everything here builds a :class:`pyspark.sql.Column`; nothing touches rows in
Python, so every expression stays inside whole-stage code generation.
"""

from pricebook.functions.feed import (
    INTEGER_TOKEN,
    NAME_TAG,
    base_name,
    first_token,
    integer_token,
    is_hidden,
    line_kind,
    name_line_valid,
    path_of_kind,
    price_line_valid,
    second_token,
    token,
    tokens,
)

__all__ = [
    "INTEGER_TOKEN",
    "NAME_TAG",
    "base_name",
    "first_token",
    "integer_token",
    "is_hidden",
    "line_kind",
    "name_line_valid",
    "path_of_kind",
    "price_line_valid",
    "second_token",
    "token",
    "tokens",
]
