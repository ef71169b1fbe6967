"""Licence notices in texts, exact and with a bounded number of edits.

Texts are compared as their lower-case words with one space between. A notice
with at most ``k`` edits, cut into ``k + 1`` parts, has at least one part
unharmed: an Aho-Corasick automaton over all parts finds every place worth
checking in one pass, and the regex library's bounded-error matching decides
there and reports the span. Short phrases that must stand word for word are
searched beside them.

Null texts count as empty; texts without words have no matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pricebook.llm.text_batches import LOWER, pieces, text_bytes, words
from pricebook.llm.tokens import ragged

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices looked for with up to one edit in twelve characters, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it": "gpl",
    "permission is hereby granted free of charge to any person": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

MATCH = "array<struct<label:string,notice:string,first_word:bigint,last_word:bigint,edits:int,phrase:boolean>>"
_MATCH = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                             ("last_word", pa.int64()), ("edits", pa.int32()), ("phrase", pa.bool_())]))


def allowed_edits(notice: str) -> int:
    return len(notice) // 12


@lru_cache(maxsize=4)
def _searcher(notices: tuple[str, ...]):
    automaton = ahocorasick.Automaton()
    seeds: dict[str, list[tuple[int, int]]] = {}
    for n, notice in enumerate(notices):
        cuts = np.linspace(0, len(notice), allowed_edits(notice) + 2).astype(int)
        for a, b in zip(cuts[:-1], cuts[1:]):
            seeds.setdefault(notice[a:b], []).append((n, int(a)))
    for seed, uses in seeds.items():
        automaton.add_word(seed, (len(seed), uses))
    automaton.make_automaton()
    exact = [regex.compile(f"(?b)(?<![^ \\n])(?:{regex.escape(n, literal_spaces=True)}){{e<={allowed_edits(n)}}}(?![^ \\n])") for n in notices]
    return automaton, exact


def _find(texts: pa.Array, phrases: dict[str, str], notices: dict[str, str]) -> tuple[np.ndarray, list[list[tuple]]]:
    """Word counts, and each text's matches."""
    found = words(texts)
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    if not len(found.starts):
        return found.counts(), matches
    # All words with one character between: a space, or a line feed where the next text starts.
    data, _ = text_bytes(texts)
    lengths = found.ends - found.starts + 1
    joined = LOWER[np.append(data, np.uint8(32))[ragged(found.starts, lengths)]]
    after = np.cumsum(lengths)
    joined[after - 1] = 32
    joined[after[found.rows[1:][found.rows[1:] > 0] - 1] - 1] = 10
    text = joined.tobytes().decode("latin-1")
    word_starts = after - lengths

    def add(label: str, notice: str, start: int, end: int, edits: int, phrase: bool) -> None:
        first, last = np.searchsorted(word_starts, (start, end - 1), "right") - 1
        row = int(np.searchsorted(found.rows, first, "right")) - 1
        matches[row].append((label, notice, int(first - found.rows[row]), int(last - found.rows[row]), edits, phrase))

    for phrase, label in phrases.items():
        for m in re.finditer(rf"(?<![^ \n]){phrase}(?![^ \n])", text):
            add(label, phrase, m.start(), m.end(), 0, True)
    names = tuple(notices)
    automaton, exact = _searcher(names)
    checked = [-1] * len(names)
    for end, (length, uses) in automaton.iter(text):
        for n, offset in uses:
            slack = allowed_edits(names[n])
            begin = end + 1 - length - offset
            if begin < checked[n]:
                continue
            low = text.rfind("\n", max(0, begin - slack), end) + 1 or max(0, begin - slack)
            high = begin + len(names[n]) + slack + 1
            stop = text.find("\n", end, high)
            m = exact[n].search(text, low, stop if stop >= 0 else high)
            if m:
                add(notices[names[n]], names[n], m.start(), m.end(), sum(m.fuzzy_counts), False)
                checked[n] = m.end()
    return found.counts(), matches


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, n_words, matches`` for ``docs (doc_id, text)``: label, notice, span in words from 0, edits."""
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            counts, matches = _find(batch.column("text"), phrases, notices)
            rows = [[dict(zip(("label", "notice", "first_word", "last_word", "edits", "phrase"), m)) for m in ms] for ms in matches]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(rows, _MATCH)],
                                             names=["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, n_words bigint, matches {MATCH}")
