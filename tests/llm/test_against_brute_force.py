"""Text operators over whole small tables against plain Python written from their definitions."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricebook.llm import on_tables
from pricebook.llm.repeated_passages import remove_repeated_passages
from pricebook.llm.similar_texts import similar_texts
from pricebook.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    return {r.doc_id: r.text or "" for r in read_table(spark, sf_small, "documents").select("doc_id", "text").collect()}


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def encoded(name, texts, end_id):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {d: tokenizer.encode(t, add_special_tokens=False).ids + [end_id] for d, t in texts.items()}


def test_archived_pages(spark, sf_small):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, sf_small, "pages").collect()}
    last = {payload: page for page, payload in sorted(pages.items())}
    want = {(page, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == page else "revisit",
             None if last[p] == page else last[p]) for page, p in pages.items()}
    got = [tuple(r) for r in on_tables.archived_pages(spark, sf_small).collect()]
    assert len(got) == len(pages) and set(got) == want


def test_token_files(spark, sf_small, texts):
    want, start = set(), 0
    for doc, ids in sorted(encoded("word_bpe_49k.json", texts, 1).items()):
        want.add((doc, start, len(ids), checksum(ids)))
        start += len(ids)
    assert {tuple(r) for r in on_tables.token_id_files(spark, sf_small).collect()} == want


def test_packing_keeps_every_token_once_without_gaps(spark, sf_small, texts):
    ids = encoded("byte_bpe_50k.json", texts, 2)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in on_tables.packed_documents(spark, sf_small).collect():
        assert r.ids_crc32 == checksum(ids[r.doc_id][r.start : r.start + r.length])
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, all_ids in ids.items():
        at = 0
        for k, (piece, start, length) in enumerate(sorted(pieces[doc])):
            assert (piece, start) == (k, at)
            at += length
        assert at == len(all_ids) and len(pieces[doc]) == -(-len(all_ids) // 1024)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 1024 + 1


def test_word_statistics(spark, sf_small, texts):
    for r in on_tables.quality_outliers(spark, sf_small).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()),
            len(repeated), failed)
        assert not (failed and r.kept)


@pytest.fixture(scope="module")
def edited(spark):
    """Made-up texts: copies with a few words changed, and passages moved between texts."""
    rng = random.Random(5)
    out: list[str] = []
    for _ in range(120):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 90))]
        if out and rng.random() < 0.6:
            words = rng.choice(out).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"é{rng.randrange(400)}"
            words = words[rng.randrange(4):] or ["x"]
        out.append(" ".join(words))
    return dict(enumerate(out)), spark.createDataFrame(list(enumerate(out)), "doc_id bigint, text string")


@pytest.fixture(scope="module")
def crowd(spark):
    """Made-up texts: hundreds of edits of one text, each ninth with another second half."""
    rng = random.Random(3)
    out: list[str] = []
    for i in range(400):
        words = [f"w{k}" for k in range(120)]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        if i % 9 == 0:
            words[60:] = [f"y{rng.randrange(10**6)}" for _ in range(60)]
        out.append(" ".join(words))
    return dict(enumerate(out)), spark.createDataFrame(list(enumerate(out)), "doc_id bigint, text string")


@pytest.mark.parametrize("group", ["edited", "crowd"])
def test_similar_texts_lose_no_link(request, group):
    texts, docs = request.getfixturevalue(group)
    sets = {}
    for doc, text in texts.items():
        words = text.split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    links = {a: [b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    first = {a: a for a in sets}
    for _ in sets:
        first = {a: min(first[b] for b in [a, *links[a]]) for a in sets}
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(docs).collect()}
    assert got == {a: (first[a], len(links[a])) for a in sets} and max(map(len, links.values())) > 1


def test_repeated_passages_to_the_byte(edited):
    texts, docs = edited
    seen: set[bytes] = set()
    want = {}
    for doc, text in texts.items():
        data = text.encode()
        starts = [i for i in range(len(data) - 49) if data[i : i + 50] in seen]
        gone = {i + k for i in starts for k in range(50)}
        want[doc] = bytes(b for i, b in enumerate(data) if i not in gone)
        seen |= {data[i : i + 50] for i in range(len(data) - 49)}
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(docs).collect()} == want


def test_toxicity_on_documents_it_never_saw(spark):
    """On the largest tables: the smaller ones have too few toxic texts in each language to learn from."""
    large = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.toxic for r in read_table(spark, large, "labels").collect()}
    rows = [(r.score, labels[r.doc_id]) for r in on_tables.toxicity_scores(spark, large).where("held_out").collect()
            if labels.get(r.doc_id) is not None]
    toxic, clean = ([s for s, label in rows if label == k] for k in (1, 0))
    above = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert above / (len(toxic) * len(clean)) > 0.95
