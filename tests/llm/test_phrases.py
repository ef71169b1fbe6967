"""Fixed phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricebook.llm import on_tables, phrase_trie
from pricebook.llm.phrases import collocations
from pricebook.sources.tables import read_table


def plain_count(docs, least, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for width in range(1, 5):
                counts[lang].update(zip(*(words[i:] for i in range(width))))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i : i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= 80 * f[p[i : i + n]]}
        rows = []
        for p, a in found.items():
            if p not in held:
                score, cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_phrases_of_the_table(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    docs = [tuple(r) for r in read_table(spark, tables_dir, "documents").select("text", "lang").collect()]
    got = [tuple(r) for r in on_tables.fixed_phrases(spark, tables_dir).collect()]
    want = plain_count(docs, 30)
    assert want and len(got) == len(want) and set(got) == want


def test_odd_texts(spark, monkeypatch):
    """Made-up texts: a long one, texts that meet without a gap, ties, and tries that burst and spill all the time."""
    monkeypatch.setattr(phrase_trie, "BURST", 3)
    monkeypatch.setattr(phrase_trie.PhraseTrie.__init__, "__defaults__", (40,))
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice(["Ab", "é", "a b", "the", "x"]) + rng.choice([" ", "  ", "\t", ". ", "\n"]) for _ in range(n))
    docs = [(text(rng.randrange(60)).strip(), rng.choice(["en", None, "und"])) for _ in range(200)]
    docs += [(text(200_000), "en"), (None, "en"), ("", None), ("...", "fr"), ("alone", "fr")]
    table = spark.createDataFrame([(*d, 1, "y") for d in docs], "text string, lang string, n int, phrase string")
    assert {tuple(r) for r in collocations(table, least=5, top=50).collect()} == plain_count(docs, 5, 50)
    assert collocations(table.limit(0)).count() == 0


def test_runs_add_up_to_all_phrases():
    rng = np.random.default_rng(3)
    trie, runs = phrase_trie.PhraseTrie(3, limit=100), defaultdict(list)
    words = rng.integers(-20, 20, (3, 5000))
    spilled = [run for part in np.split(words, 50, axis=1) for run in trie.add(part)] + list(trie.rest())
    for prefix, phrases, counts in spilled:
        runs[prefix].append((phrases, counts))
    got = Counter()
    for parts in runs.values():
        phrases, counts = phrase_trie.merged(parts)
        got.update(dict(zip(zip(*phrases.tolist()), counts.tolist())))
    assert got == Counter(zip(*words.tolist()))
