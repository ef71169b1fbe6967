"""Packing documents into training sequences by patterns fitted to the histogram of lengths.

Only the longest documents are cut: into full sequences, the remainder first. All
other pieces are placed by their lengths alone. Patterns of two or three lengths
that fill a sequence exactly are fitted to the histogram by non-negative least
squares and rounded down; what the patterns leave over is packed best fit,
longest first. All of this works on counts of lengths, a table no longer than a
sequence. Each piece then looks up its place by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.text_batches import pieces as text_pieces
from pricebook.llm.tokens import encoder, with_end
from pricebook.session import checkpoint_dir

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """The pieces of ``docs (doc_id, text)`` after tokenizing; a null text is empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for batch in text_pieces(batches, "text", 1 << 20):
            ids, starts = with_end(*encoder(tokenizer).encode(batch.column("text").to_pylist()), end_id)
            ids = ids.astype("<u4")
            rows = []
            for doc_id, first, end in zip(batch.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                at, to, piece = first, end - (end - first - 1) // size * size, 0
                while at < end:
                    rows.append((doc_id, piece, at - first, to - at, zlib.crc32(ids[at:to]), task))
                    at, to, piece = to, to + size, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def _patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows of three lengths, 0 for none, that occur and add up to ``size``."""
    there = np.zeros(size + 1, dtype=bool)
    there[lengths] = True
    there[0] = True
    a, b = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = size - a - b
    right = (a <= b) & (b <= c)
    a, b, c = a[right], b[right], c[right]
    keep = there[c]
    return np.stack((a[keep], b[keep], c[keep]), axis=1)


def _fit(patterns: np.ndarray, wanted: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeats x >= 0 of each pattern that minimise the squared misses of ``wanted`` (accelerated gradient)."""
    uses = lambda x: np.bincount(patterns.ravel(), np.repeat(x, 3), len(wanted)) * (np.arange(len(wanted)) > 0)
    gain = lambda r: r[patterns].sum(axis=1)
    x = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        x = gain(uses(x))
        norm = np.linalg.norm(x)
        x /= norm
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y + gain((wanted - uses(y)) * (np.arange(len(wanted)) > 0)) / (1.05 * norm))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = new, new + (t - 1) / t_new * (new - x), t_new
    return x


def plan_sequences(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that hold the given numbers of pieces of each length, as (lengths, repeats)."""
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    patterns = _patterns(np.flatnonzero(left), size)
    if len(patterns):
        fitted = _fit(patterns, left.astype(float))
        for k in np.argsort(-fitted, kind="stable"):
            if fitted[k] < 0.5:
                break
            pattern = tuple(int(v) for v in patterns[k][::-1] if v)
            n = min(int(fitted[k] + 0.5), *(int(left[v]) // pattern.count(v) for v in pattern))
            if n > 0:
                plan.append((pattern, n))
                for v in pattern:
                    left[v] -= n
    return plan + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, on counts: sequences of equal content move together."""
    room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            space = min((r for r, held in room.items() if r >= length and held), default=size)
            content, there = room[space].popitem() if room[space] else ((), n)
            each = min(space // length, n)
            used = min(there, n // each)
            if content and used < there:
                room[space][content] = there - used
            held = room[space - each * length]
            filled = content + (length,) * each
            held[filled] = held.get(filled, 0) + used
            n -= used * each
    return [(content, n) for held in room.values() for content, n in held.items()]


def _places(plan: list[tuple[tuple[int, ...], int]], span: int) -> tuple[np.ndarray, ...]:
    """For each length in each pattern: first rank, pieces a sequence, first sequence, first offset."""
    seen: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, n in plan:
        offset = 0
        for length in dict.fromkeys(pattern):
            each = pattern.count(length)
            rows.append((length * span + seen[length], each, sequence, offset))
            seen[length] += each * n
            offset += each * length
        sequence += n
    return tuple(np.array(c, dtype=np.int64) for c in zip(*sorted(rows))) if rows else (np.zeros(0, np.int64),) * 4


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024) -> DataFrame:
    """Place every token of ``docs (doc_id, text)`` in sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Repeated documents are packed as often as they come; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    cut = cut_documents(docs, tokenizer, end_id, size).checkpoint()
    counted = cut.groupBy("length", "task").count()
    before = counted.selectExpr(
        "length", "task", "sum(count) OVER (PARTITION BY length ORDER BY task) - count AS before")
    histogram = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    span = 1 << 48
    keys, each, sequence, offset = _places(plan_sequences(histogram, size), span)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() * span + rank.to_numpy()
        at = np.searchsorted(keys, key, "right") - 1
        nth = key - keys[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // each[at],
                             "offset": offset[at] + nth % each[at] * length.to_numpy()})

    ranked = cut.selectExpr(
        "*", "row_number() OVER (PARTITION BY task, length ORDER BY doc_id, piece) - 1 AS nth"
    ).join(before, ["length", "task"]).withColumn("placed", place("length", F.expr("nth + before")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "placed.sequence_id", "placed.offset")
