"""Best inner products against a plain search."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pricebook.llm import on_tables, top_scores
from pricebook.sources.tables import read_table


def plain_search(rows, k):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, wanted in usable:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(wanted, v)), i) for i, v in usable if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_every_query_of_the_table(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding").collect()
    got = [tuple(r) for r in on_tables.nearest_vectors(spark, tables_dir).collect()]
    assert len(set(got)) == len(got) and set(got) == plain_search(rows, 20)


def test_ties_odd_vectors_and_small_shards(spark, monkeypatch):
    """Made-up vectors: many equal ones, large and missing components, and unequal lengths."""
    monkeypatch.setattr(top_scores, "SHARD_VECTORS", 10)
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, 900.0]) for _ in range(rng.choice([3, 3, 2, 0]))]) for i in range(400)]
    rows += [(1000 + i, [0.5, 0.5, 0.5]) for i in range(60)]
    rows += [(2000, None), (2020, [1.0, None]), (2040, [float("nan"), 1.0, 1.0]), (2041, [float("inf")]), (None, [900.0, 900.0])]
    table = spark.createDataFrame([(*r, "other", 1) for r in rows], "vec_id bigint, embedding array<float>, score string, id int")
    got = top_scores.top_scores(table, F.col("id") % 20 == 0, k=7)
    assert {tuple(r) for r in got.collect()} == plain_search(rows, 7)
    assert top_scores.top_scores(table.limit(0), F.col("id") % 20 == 0).count() == 0
