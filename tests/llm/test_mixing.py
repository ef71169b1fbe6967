"""Shares of the drawn tokens against the targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pricebook.llm.mixing import mix_sources

TARGETS = {"a": 0.5, "b": 0.5}


@pytest.mark.parametrize("whole", [0.25, 0.0])
def test_drawn_tokens_follow_skewed_targets(spark, whole):
    """Source b holds a tenth of the tokens, in words of its own, and is to make up half."""
    rng = random.Random(1)
    rows = [(i, " ".join(f"{s}{rng.randrange(40)}" for _ in range(20)), "en", s) for i in range(3000) for s in ["b" if i % 10 == 0 else "a"]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    mixed = mix_sources(docs, {"source": TARGETS}, whole=whole)
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n")).collect()}
    assert tokens["b"] / sum(tokens.values()) == pytest.approx(TARGETS["b"], abs=0.04)
    most = mixed.agg(F.max("copies")).first()[0]
    assert 1 < most < 30 if whole else most == 1


def test_cells_without_tokens_stay(spark):
    """Unless the targets leave out their source."""
    rows = [(i, f"one two three {i}", "en", "a") for i in range(20)] + [(20, None, "en", "b"), (21, "", None, "a"), (22, "!", "en", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    copies = {r.doc_id: r.copies for r in mix_sources(docs, {"source": TARGETS}).collect()}
    assert [copies[i] for i in (20, 21, 22)] == [1, 1, 0]
