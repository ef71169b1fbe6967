"""The numeric cores against plain Python on small inputs."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricebook.llm import simple8b
from pricebook.llm.packing import plan_sequences
from pricebook.llm.suffix_merge import repeated_stretches
from pricebook.llm.text_batches import shingles, words
from pricebook.llm.tokens import TextEncoder


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=400))
def test_simple8b_round_trip(values):
    numbers = np.array(values, dtype=np.uint64)
    coded, taken = simple8b.encode(numbers)
    assert (simple8b.decode(coded, taken, len(numbers)) == numbers).all()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab", max_size=30), min_size=1, max_size=12), st.integers(1, 6))
def test_repeated_stretches_name_their_smallest_owner(texts, width):
    strings = [t.encode() for t in texts]
    owners = np.array([(7 * i) % 5 for i in range(len(strings))])
    least: dict[bytes, int] = {}
    for s, o in zip(strings, owners.tolist()):
        for i in range(len(s) - width + 1):
            least[s[i : i + width]] = min(o, least.get(s[i : i + width], o))
    found = repeated_stretches(strings, owners, width)
    assert [f.tolist() for f in found] == [[least[s[i : i + width]] for i in range(len(s) - width + 1)] for s in strings]


def test_words_and_shingles():
    texts = pa.array(["One two, one TWO", None, "", "é1 x", "one two one two three four"])
    found = words(texts)
    assert found.counts().tolist() == [4, 0, 0, 2, 6]
    h = found.hashes()
    assert h[0] == h[2] == h[6] and h[1] == h[3] and len({*h.tolist()}) == 6
    runs, first = shingles(found, 5)
    assert np.diff(first).tolist() == [1, 0, 0, 1, 2]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_whole_texts(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), keep=50)
    rng = random.Random(1)
    # Made-up texts of everything that decides where a tokenizer cuts.
    bits = ["a", "Bc", " ", "  ", "\n", "\t", "'s", "é", "́", "12", ".", "!!", "\x01", " ", "<|endoftext|>", " word"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(2000)] + ["", None, " ", " a", "a "]
    for at in range(0, len(texts), 200):
        part = texts[at : at + 200]
        ids, starts = encoder.encode(part)
        for i, text in enumerate(part):
            assert ids[starts[i] : starts[i + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=30, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=20))
def test_sequence_plan_places_every_piece_once(histogram):
    placed: dict[int, int] = {}
    plan = plan_sequences(histogram, 64)
    for lengths, n in plan:
        assert sum(lengths) <= 64 and n > 0
        for length in lengths:
            placed[length] = placed.get(length, 0) + n
    assert placed == histogram
    tokens = sum(length * n for length, n in histogram.items())
    assert sum(n for _, n in plan) <= 2 * tokens / 64 + 1
