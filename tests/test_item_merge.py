"""Merged items against plain union-find, on made-up names and on the test tables."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from pricebook.plans.item_merge import item_merge_job
from pricebook.sources.tables import read_table

NAMES = "item_id BIGINT, name STRING, shelf STRING"
PRICES = "item_id BIGINT, price BIGINT, price_text STRING"


def merged_ids(names: list[tuple], others: list) -> dict:
    root: dict = {i: i for i in [n[0] for n in names] + others}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holder: dict[str, int] = {}
    for item, name in names:
        fold = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name or "").casefold())
        fold = " ".join(fold.split())
        if fold and item is not None:
            a, b = find(item), find(holder.setdefault(fold, item))
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in root}


def check(spark, names, prices, output: str) -> dict:
    """Run the job, compare every id and every updated row, and run it again on what it wrote."""
    got = {r.item_id: r.merged_id for r in item_merge_job(names, prices, output).collect()}
    old = [r for r in names.collect()]
    want = merged_ids([(r.item_id, r.name) for r in old], [r.item_id for r in prices.select("item_id").distinct().collect()])
    assert got == want
    for table, rows in (("item_names", old), ("item_prices", prices.collect())):
        updated = read_table(spark, output, table)
        assert updated.columns == list((names if table == "item_names" else prices).columns)
        assert Counter(map(tuple, updated.collect())) == Counter((want[r[0]], *r[1:]) for r in rows)
    again = item_merge_job(read_table(spark, output, "item_names"), read_table(spark, output, "item_prices"), output + "-again")
    assert again.where("NOT item_id <=> merged_id").count() == 0
    return got


def test_chains_and_folds(spark, scratch_dir):
    chain = [(1000 - i, f"link {i + k}", "c") for i in range(200) for k in (0, 1)]
    names = [
        (7, "Kettle", "a"), (5, " KETTLE　", "b"), (5, " KETTLE　", "b"), (9, "ｋｅｔｔｌｅ", None), (9, "Straße 1", None),
        (12, "STRASSE  1", "x"), (2, "café", "a"), (3, "cafe", "a"), (4, "café", "a"), (20, None, "a"), (21, None, "a"),
        (22, " ", "a"), (23, "", "a"), (None, "Kettle", "a"),
    ]
    prices = [(12, 5, "5"), (12, 5, "5"), (99, None, "n/a"), (4, 3, "+3"), (None, 1, "1")]
    got = check(spark, spark.createDataFrame(names + chain, NAMES), spark.createDataFrame(prices, PRICES), scratch_dir + "/out")
    assert got[7] == got[9] == got[12] == 5 and got[4] == 2 and got[3] == 3
    assert got[1000] == 801 and got[99] == 99 and got[20] == 20 and got[21] == 21


def test_one_name_for_most_items(spark, scratch_dir):
    names = spark.range(1, 5001).selectExpr("id AS item_id", "IF(id % 3 = 0, concat('only ', id), 'unknown') AS name")
    got = check(spark, names, spark.createDataFrame([], PRICES), scratch_dir + "/out")
    assert Counter(got.values())[1] == 3334


def test_no_items(spark, scratch_dir):
    assert check(spark, spark.createDataFrame([], NAMES), spark.createDataFrame([], PRICES), scratch_dir + "/out") == {}


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_on_tables(spark, request, scratch_dir, folder):
    tables_dir = request.getfixturevalue(folder)
    check(spark, read_table(spark, tables_dir, "item_names"), read_table(spark, tables_dir, "item_prices"), scratch_dir + "/out")
