"""Simple-8b coding of whole numbers: as many equal-width values to a 64-bit word as fit.

The top four bits of a word select how many values the other 60 bits hold, from
sixty of one bit to one of sixty. Values of more than 60 bits take two words: an
escape with their upper half, then one with the lower half. Numbers are coded in
runs of 128, each starting a new word, and the words of every run are counted:
runs are encoded and decoded side by side, and any of them can be read alone.
"""

from __future__ import annotations

import numpy as np

RUN = 128
ESCAPE_HIGH, ESCAPE_LOW = 0, 1
#: Values in a word, by selector from 2.
COUNTS = np.array([0, 1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
WIDTHS = np.array([32, 32, *(60 // COUNTS[2:])], dtype=np.int64)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``values``, and how many of them each run of 128 values takes."""
    n_runs = -(-len(values) // RUN)
    grid = np.zeros((n_runs, RUN + 60), dtype=np.uint64)
    padded = np.zeros(n_runs * RUN, dtype=np.uint64)
    padded[: len(values)] = values
    grid[:, :RUN] = padded.reshape(n_runs, RUN)
    widest = _bits(grid)
    # From one value up to sixty: the largest count whose values all fit wins.
    choice = np.where(widest[:, :RUN] > 60, ESCAPE_LOW, 15).astype(np.uint8)
    have, window = 1, widest
    for selector in range(14, 1, -1):
        count = int(COUNTS[selector])
        while have < count:
            step = min(have, count - have)
            window = np.maximum(window[:, : window.shape[1] - step], window[:, step:])
            have += step
        choice[window[:, :RUN] <= WIDTHS[selector]] = selector
    ends = np.full(n_runs, RUN)
    if n_runs:
        ends[-1] = len(values) - RUN * (n_runs - 1)
    run, at = np.arange(n_runs), np.zeros(n_runs, dtype=np.int64)
    taken = np.zeros(n_runs, dtype=np.int64)
    found: list[tuple[np.ndarray, ...]] = []
    while len(run):
        selector = choice[run, at[run]].astype(np.int64)
        found.append((run, at[run], selector, taken[run]))
        taken[run] += 1 + (selector == ESCAPE_LOW)
        at[run] += COUNTS[selector]
        run = run[at[run] < ends[run]]
    words = np.zeros(int(taken.sum()), dtype=np.uint64)
    if not found:
        return words, taken.astype(np.uint8)
    run, start, selector, place = (np.concatenate(x) for x in zip(*found))
    place = place + (np.cumsum(taken) - taken)[run]
    for s in np.unique(selector):
        of = selector == s
        if s == ESCAPE_LOW:
            value = grid[run[of], start[of]]
            words[place[of]] = value >> np.uint64(32)
            words[place[of] + 1] = np.uint64(s << 60) | (value & np.uint64(0xFFFFFFFF))
            continue
        word = np.full(int(of.sum()), s << 60, dtype=np.uint64)
        for k in range(COUNTS[s]):
            word |= grid[run[of], start[of] + k] << np.uint64(k * WIDTHS[s])
        words[place[of]] = word
    return words, taken.astype(np.uint8)


def decode(words: np.ndarray, taken: np.ndarray, n_values: int) -> np.ndarray:
    """The ``n_values`` numbers that ``encode`` turned into these words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    run = np.repeat(np.arange(len(taken)), taken)
    first = np.cumsum(taken, dtype=np.int64) - taken
    at = before - before[first][run] if len(words) else before
    grid = np.zeros((len(taken), RUN + 60), dtype=np.uint64)
    for s in np.unique(selector):
        of = np.flatnonzero(selector == s)
        if s == ESCAPE_HIGH:
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            grid[run[of], at[of] + k] = (words[of] >> np.uint64(k * WIDTHS[s])) & mask
    high = np.flatnonzero(selector == ESCAPE_HIGH)
    grid[run[high], at[high]] |= words[high] << np.uint64(32)
    return grid[:, :RUN].reshape(-1)[:n_values]
