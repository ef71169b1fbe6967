"""Catalogue names one or two typing errors apart.

Names are never compared all against all. Two texts within two edits become
equal when up to two characters are taken out of each, so names meet at the
hashes of what is left of them. That makes a hundred hashes and more of a name
of usual length, and far too many of a long one. Long names are cut in three instead:
two edits leave one piece whole and move it by two places at most.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricebook.operators.multiplicity import shuffle_partitions
from pricebook.operators.ordering import reliable_checkpoint

#: Up to this length characters are taken out; names of two less and more are cut.
SHORT = 26

#: The characters of the Unicode property White_Space.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names without differences of case, width, composition and white space."""
    fold = lambda n: _SPACES.sub(" ", unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", n).casefold())).strip(" ")
    return names.map(fold, na_action="ignore")


def folded_names(names: DataFrame) -> DataFrame:
    """The different ``(item_id, folded)`` of ``names (item_id, name)``; null and blank names are left out."""
    known = names.select("item_id", "name").where("name IS NOT NULL").distinct()
    return known.select("item_id", folded_name("name").alias("folded")).where("folded <> ''").distinct()


def _without_two(text: str) -> str:
    """SQL for an array of ``text`` and all that taking one or two characters out of it leaves."""
    # The first one goes at i and the second at j + 1, after it; there is no second where j + 1 = i.
    left = f"concat(left({text}, i - 1), substr({text}, i + 1, j - i), substr({text}, j + 2))"
    ends = f"sequence(i - 1, greatest(length({text}) - 1, 0))"
    return f"array_append(flatten(transform(sequence(1, greatest(length({text}), 1)), i -> transform({ends}, j -> {left}))), {text})"


def _short_keys(texts: DataFrame) -> DataFrame:
    """``(key, id)`` of short names, where names that may be two edits apart have a key in common.

    Near names have the same digits, so only the other characters are taken out:
    without their digits two names are no further apart than with them.

    Most keys belong to one name alone and are left out. To tell them, names with
    the same digits are brought to one task before their keys are made, so that the
    keys need not move. Only where these are many, as names without a digit may be,
    the keys themselves are dealt to all tasks.
    """
    tasks = shuffle_partitions(texts)
    short = texts.where(F.length("folded") <= SHORT).select(
        "id", "digits", F.regexp_replace("folded", r"\p{Nd}+", "").alias("others"), F.xxhash64("digits").alias("model"))
    # Digits of more than a quarter of a task's share of names: four for every task at most, however many names there are.
    common = F.broadcast(short.groupBy("digits").count().where(F.col("count") > short.count() / (4 * tasks)).select("digits"))

    def shared(names: DataFrame, *key: str) -> DataFrame:
        made = names.select("id", "model", F.explode(F.expr(f"array_distinct(transform({_without_two('others')}, v -> xxhash64(v, digits)))")).alias("key"))
        return made.select("id", *key).withColumn("names", F.count("*").over(Window.partitionBy(*key))).where("names > 1").select("key", "id")

    apart = short.join(common, "digits", "left_anti").repartition(tasks, "model")
    return shared(apart, "key", "model").unionByName(shared(short.join(common, "digits", "left_semi"), "key"))


def _piece_keys(texts: DataFrame) -> DataFrame:
    """``(key, id, own)`` of long names: what each has where a third of a name two edits away may be.

    ``size`` is the length of the shorter name, whose thirds count, and ``longer``
    what the other one has more. If the first third is whole, it begins both names;
    if the last one is, it ends both. Else each of these two has one edit, and the
    middle one moved by what the first gained or lost: one place at most, as the
    last makes up the rest of ``longer``.
    """
    places = "(0, 0, 0), (0, 1, 0), (0, 1, -1), (0, 1, 1), (0, 2, 0), (1, 0, 0), (1, 1, 0), (1, 1, 1), (1, 2, 1), (2, 0, 0), (2, 1, 1), (2, 2, 2)"
    pieces = texts.where(F.length("folded") >= SHORT - 1).select(
        "id", "folded", "digits", F.inline(F.expr(f"array({places})")).alias("longer", "piece", "moved")).withColumn(
        "size", F.length("folded") - F.col("longer"))
    at, end = F.expr("piece * size div 3"), F.expr("(piece + 1) * size div 3")
    return pieces.select(
        "id", ((F.col("longer") == 0) & (F.col("moved") == 0)).alias("own"),
        F.xxhash64("size", "piece", "digits", F.substr("folded", (at + F.col("moved") + 1).cast("int"), (end - at).cast("int"))).alias("key"))


def _meetings(texts: DataFrame) -> DataFrame:
    """Pairs ``(id_a, id_b)`` of ``texts (id, folded, digits)`` that may be two edits apart.

    The size of the names does not tell how many keys they have in common, so the
    joins are asked to merge: keys gathered for a broadcast would fill the driver.
    """
    shared = reliable_checkpoint(_short_keys(texts))
    cut = _piece_keys(texts)

    def pairs(a: DataFrame, b: DataFrame, different: str) -> DataFrame:
        met = a.select("key", F.col("id").alias("a")).hint("merge").join(b.select("key", F.col("id").alias("b")), "key").where(different)
        return met.select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"))

    return pairs(shared, shared, "a < b").unionByName(pairs(cut.where("own"), cut, "a <> b")).distinct()


def near_names(names: DataFrame) -> DataFrame:
    """``(name_a, name_b, edits, items_a, items_b)``: folded names one or two edits apart.

    An edit adds, removes or replaces one character. Names with other digits are
    other models and never near. ``items_*`` count the items with each name: the
    rarer spelling is likely the wrong one.
    """
    used = folded_names(names).groupBy("folded").agg(F.count("*").alias("items"))
    # A fixed number of partitions: names are small, but taking characters out of them is most of the work.
    texts = reliable_checkpoint(used.select(
        F.xxhash64("folded").alias("id"), "folded", "items", F.regexp_replace("folded", r"\P{Nd}+", "").alias("digits"),
    ).repartition(shuffle_partitions(names), "id"))
    of = lambda x: texts.select(*(F.col(c).alias(f"{c}_{x}") for c in texts.columns)).hint("merge")
    near = _meetings(texts).join(of("a"), "id_a").join(of("b"), "id_b").where("digits_a = digits_b").withColumn(
        "edits", F.levenshtein("folded_a", "folded_b", 2)).where("edits BETWEEN 1 AND 2")
    first = F.col("folded_a") < F.col("folded_b")
    in_order = lambda c, name: [F.when(first, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(f"{name}_{x}") for x, y in ("ab", "ba")]
    return near.select(*in_order("folded", "name"), "edits", *in_order("items", "items"))
