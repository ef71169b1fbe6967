"""Repeated stretches among byte strings, by merging shard Burrows-Wheeler transforms.

Two shards of strings are sorted by themselves. The merged order is never sorted:
it starts as one shard after the other, and every pass of the refinement deals the
rows out by the byte before them, which orders them by one byte more. Where a
pass separates two neighbours, their common prefix ends; after ``width`` passes,
neighbours still together start with the same ``width`` bytes.
"""

from __future__ import annotations

import numpy as np

from pricebook.llm.tokens import ragged


def _transform(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and transform of strings laid end to end, each closed by a 0; equal suffixes by place."""
    n = len(text)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)  # bytes to the string's end, the 0 included
    # Seven bytes at a time to begin with, then twice as many in every round.
    key = np.zeros(n, dtype=np.int64)
    for k in range(7):
        m = max(n - k, 0)
        key <<= 9
        key[:m] += np.where(left[:m] > k, text[k : k + m].astype(np.int64) + 1, 0)
    width = 7
    order = np.argsort(key, kind="stable")
    while width < left.max(initial=0):
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        key = rank * (n + 2)
        inner = np.flatnonzero(left > width)
        key[inner] += rank[inner + width] + 1
        order = np.argsort(key, kind="stable")
        width *= 2
    before = text[order - 1].copy()
    before[np.isin(order, np.concatenate(([0], ends[:-1])))] = 0
    return order, before


def repeated_stretches(strings: list[bytes], owners: np.ndarray, width: int) -> list[np.ndarray]:
    """For each string, the smallest owner of the ``width`` bytes from each place where so many are left."""
    sizes = np.array([len(s) + 1 for s in strings], dtype=np.int64)
    data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    kind = np.uint8 if data.max() < 255 else np.uint16  # one byte a symbol unless 255, which UTF-8 lacks, occurs
    text = data.astype(kind) + kind(1)
    ends = np.cumsum(sizes)
    text[ends - 1] = 0
    half = max(1, len(strings) // 2)
    cut = int(ends[half - 1])
    rows, before = _transform(text[:cut], ends[:half])
    more, after = _transform(text[cut:], ends[half:] - cut) if half < len(strings) else (rows[:0], before[:0])
    n, closed = len(text), len(strings)
    second = np.arange(n) >= cut  # the shard of each row in the merged order
    block = np.zeros(n, dtype=np.int32)
    merged = np.empty(n, dtype=kind)
    new = np.ones(n, dtype=bool)
    for _ in range(width):
        merged[~second], merged[second] = before, after
        order = np.argsort(merged, kind="stable")
        byte, group = merged[order], block[order]
        second = second[order]
        second[:closed] = np.arange(closed) >= half  # the closing zeros, in the order of their strings
        new[closed + 1 :] = (byte[closed + 1 :] != byte[closed:-1]) | (group[closed + 1 :] != group[closed:-1])
        block = np.cumsum(new, dtype=np.int32) - 1
    place = np.empty(n, dtype=np.int64)
    place[~second], place[second] = rows, more + cut
    owner = np.repeat(owners, sizes)[place]
    starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    smallest = np.empty(n, dtype=np.int64)
    smallest[place] = np.minimum.reduceat(owner, starts)[block]
    windows = np.maximum(sizes - width, 0)
    return np.split(smallest[ragged(ends - sizes, windows)], np.cumsum(windows)[:-1])
