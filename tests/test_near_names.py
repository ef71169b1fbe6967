"""Near names against all pairs by plain edit distance, on made-up names."""

from __future__ import annotations

import os
import random
import unicodedata
from itertools import combinations

from pyspark.sql import functions as F

from pricebook.plans.near_names import _piece_keys, _short_keys, near_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def mistyped(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(1, 3)):
        at = rng.randrange(len(name) + 1)
        name = rng.choice([name[:at] + rng.choice("abé7") + name[at:], name[:at] + name[at + 1 :], name[:at] + rng.choice("xy") + name[at + 1 :]])
    return name


def near_pairs(items: dict[str, set]) -> set[tuple]:
    digits = lambda s: [c for c in s if unicodedata.category(c) == "Nd"]
    want = set()
    for a, b in combinations(sorted(items), 2):
        if abs(len(a) - len(b)) <= 2 and digits(a) == digits(b) and distance(a, b) <= 2:
            want.add((a, b, distance(a, b), len(items[a]), len(items[b])))
    return want


def test_no_pair_is_lost(spark):
    rng = random.Random(5)
    names = ["", "a", "ab", "cd", "x1", "x2", "kettle", "kettel", "😀 mug", "mug"]
    for length in [5, 9, 14, 22, 23, 24, 25, 26, 27, 28, 29, 40, 41, 700]:
        base = "".join(rng.choices("abcdefgh 12", k=length)).strip() + "z"
        names += [base] + [mistyped(rng, base) for _ in range(14)]
    rows = [(i % 50, n) for i, n in enumerate(names)] + [(999, names[12]), (999, names[12]), (3, None), (4, "  "), (5, "ＫＥＴＴＬＥ ")]
    items: dict[str, set] = {}
    for item, name in rows:
        fold = " ".join(unicodedata.normalize("NFKC", name or "").casefold().split())
        if fold:
            items.setdefault(fold, set()).add(item)
    want = near_pairs(items)
    assert len(want) > 100
    got = near_names(spark.createDataFrame(rows, "item_id BIGINT, name STRING")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_names(spark):
    assert near_names(spark.createDataFrame([], "item_id BIGINT, name STRING")).count() == 0


def test_names_do_not_meet_in_the_driver(spark, scratch_dir, capsys):
    """A small file of names gives hundreds of keys a name: none of them may be gathered for a broadcast."""
    path = os.path.join(scratch_dir, "names")
    spark.range(50).selectExpr("id AS item_id", "concat('kettle ', id) AS name").write.parquet(path)
    near_names(spark.read.parquet(path)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_digits_that_move(spark):
    """Edits may move a digit past other characters, or replace one while another character becomes the same digit."""
    names = ["1", "12", "a1", "1a", "1ab", "a1b", "ab1", "xab1", "1aby", "ab 12", "12 ab", "a1 b2", "a1b 2", "1a b2", "12ab", "ab12", "a12b", "٣ab", "ab٣"]
    names += [f"{n} of the long garden table {m}" for n in ("7", "x7", "7y") for m in ("", "8", "z8", "8z")]
    want = near_pairs({n.strip(): {i} for i, n in enumerate(names)})
    assert len(want) > 30
    got = near_names(spark.createDataFrame(list(enumerate(names)), "item_id BIGINT, name STRING")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_keys_of_names_with_digits_stay_where_they_are_made(spark, capsys):
    rows = [(2 * n + i, f"{name} {n}", str(n)) for n in range(100) for i, name in enumerate(["kettle", "kettel" if n < 50 else "mug"])]
    keys = _short_keys(spark.createDataFrame(rows, "id BIGINT, folded STRING, digits STRING"))
    assert {r.id for r in keys.collect()} == set(range(100))
    keys.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[: plan.index("Generate explode")]


def test_long_names_have_few_keys(spark):
    texts = spark.createDataFrame([(1, "a long name of a garden table", "")], "id BIGINT, folded STRING, digits STRING")
    keys = _piece_keys(texts)
    assert keys.count() == 12
    assert keys.where("own").agg(F.count("*")).first()[0] == 3
