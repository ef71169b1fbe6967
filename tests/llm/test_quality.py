"""Texts with remains of markup among clean ones."""

from __future__ import annotations

import random

from pricebook.llm.quality import reject_outliers


def test_rare_symbols_stand_out_where_there_are_none(spark):
    """Made-up texts of 300 words; in five of them every tenth word has a symbol."""
    rng = random.Random(1)
    texts = [["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(300)] for _ in range(300)]
    rows = [(i, " ".join(f"{w}#" if i < 5 and k % 10 == 0 else w for k, w in enumerate(t)), "en", "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert sorted(r.doc_id for r in reject_outliers(docs).where("outlier").collect()) == [0, 1, 2, 3, 4]


def test_alike_texts_of_a_small_group_are_judged_alike_at_every_size(spark):
    """Made-up texts: one language has 49 or 50 copies of a text unlike those of the other language."""
    rng = random.Random(2)
    words = lambda low, high: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(low, high))) for _ in range(200))
    others = [(i, words(3, 8), "en", "s") for i in range(300)]
    copy = words(5, 12)
    for n in (49, 50):
        docs = spark.createDataFrame(others + [(1000 + i, copy, "de", "s") for i in range(n)], "doc_id bigint, text string, lang string, source string")
        assert reject_outliers(docs).where("outlier AND doc_id >= 1000").count() == 0
