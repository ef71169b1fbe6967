"""Word positions and word hashes of whole Arrow text columns, without a loop per word.

A word is a longest run of ASCII letters, digits and non-ASCII characters;
ASCII capitals count as small letters. Hashes are polynomial over the bytes, so
the hash of any part of a word comes from the same prefix sums, and are mixed
before use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[ord("0") : ord("9") + 1] = True
IN_WORD[ord("a") : ord("z") + 1] = True
IN_WORD[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, rows kept whole."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's start (one more entry than rows)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    starts = starts.astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


@dataclass
class Words:
    """The words of a text column, in order; ``rows[i]`` is the first word of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    _sums: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def hashes(self, first: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``first`` bytes where it is longer."""
        ends = self.ends if first is None else np.minimum(self.ends, self.starts + first)
        _, down = _powers(len(self._sums))
        return mix((self._sums[ends] - self._sums[self.starts]) * down[self.starts])


def words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    low = LOWER[data]
    inside = IN_WORD[low]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before = before.copy()
    before[cuts] = False
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside.copy()
    after[cuts - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, _ = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return Words(starts, ends, np.searchsorted(starts, offsets), sums)


def shingles(found: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words, and each text's first run.

    A text of fewer words has one run: all of its words. A text without words has none.
    """
    h, rows = found.hashes(), found.rows
    counts = np.diff(rows)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    first = np.concatenate(([0], np.cumsum(runs)))
    at = np.repeat(rows[:-1] - first[:-1], runs) + np.arange(first[-1])
    last = np.repeat(rows[1:], runs)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        there = at + k < last
        word = np.where(there, h[np.minimum(at + k, len(h) - 1)], np.uint64(k + 1)) if len(h) else out
        out = mix(out * _BASE + word)
    return out, first
