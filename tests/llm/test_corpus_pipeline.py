"""Every stage on rows without an id, rows given several times and ids given to two texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES


def made_up(seed: int) -> str:
    """A harmless text made up for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40))


ONCE = [(1, made_up(1), "en", "s"), (2, made_up(2), "en", "s"), (2, made_up(3), "en", "s"),
        (None, made_up(4), "en", "s"), (None, made_up(5), None, None), (None, None, None, "s"), (None, None, "s", None)]
ROWS = ONCE + [ONCE[0], ONCE[4], ONCE[4]]


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_keeps_every_document(spark, sf_small, name, stage):
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in ROWS], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = stage(spark, docs, sf_small).collect()
    if name == "packing":
        assert Counter(r.doc_id for r in got) == Counter(r[0] for r in ROWS)
    else:
        want = ROWS if name == "toxicity" else ONCE
        assert Counter((r.doc_id, r.text or "", r.lang, r.source) for r in got) == Counter((i, t or "", *r) for i, t, *r in want)
