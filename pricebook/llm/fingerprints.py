"""Threshold-scaled sketches: every shingle hash below a fixed fraction of all hashes.

Because the threshold does not depend on the text, sketches of parts merge by
union, and the share of one sketch found in another estimates containment even
between a paragraph and a book. A sketch is a sorted ``array<bigint>``.

Odd texts: one of under five words has a single shingle, all its words; one
without words (null counts as empty) has the hash of its bytes. Where no hash
falls below the threshold the smallest one stands in, so no sketch is empty and
different short texts differ.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebook.llm.text_batches import mix, pieces, shingles, text_bytes, words

FRACTION = 1 / 4


def sketches(texts: pa.Array, fraction: float, width: int) -> pa.Array:
    hashes, first = shingles(words(texts), width)
    data, offsets = text_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    wordless = np.flatnonzero(np.diff(first) == 0)
    if len(wordless):
        raw = [zlib.crc32(data[offsets[i] : offsets[i + 1]].tobytes()) for i in wordless]
        hashes = np.concatenate((hashes, mix(np.array(raw, dtype=np.uint64) + np.uint64(1))))
        rows = np.concatenate((rows, wordless))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new_row = np.diff(rows, prepend=-1) > 0
    # A row's smallest hash always stays; the others stay below the threshold.
    keep = (new_row | (np.diff(hashes, prepend=np.uint64(0)) != 0)) & (new_row | (hashes < np.uint64(int(fraction * 2**64) - 1)))
    kept = rows[keep]
    ends = np.concatenate(([0], np.cumsum(np.bincount(kept, minlength=len(texts)))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[keep].view(np.int64)))


def sketch(text: Column, fraction: float = FRACTION, width: int = 5) -> Column:
    """The sketch of a text column, over shingles of ``width`` words."""

    @F.arrow_udf("array<bigint>")
    def of(texts: pa.Array) -> pa.Array:
        table = [pa.RecordBatch.from_arrays([texts], names=["text"])]
        done = [sketches(b.column("text"), fraction, width) for b in pieces(iter(table), "text")]
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int64()))

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have (0 to 1)."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too (0 to 1)."""
    return F.size(F.array_intersect(part, whole)) / F.size(part)


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts taken together."""
    return F.array_sort(F.array_union(a, b))


def as_text(fingerprint: Column) -> Column:
    """A sketch as a string of hexadecimal hashes; equal sketches give equal strings."""
    return F.concat_ws(" ", F.transform(fingerprint, F.hex))
