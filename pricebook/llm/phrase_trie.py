"""Phrase counts in a trie over word ids whose leaves are hash tables that burst.

A phrase is a tuple of word ids. All phrases start out in one hash table. A table
that outgrows ``BURST`` splits by its phrases' first word, and then by their second,
into ``fan`` tables each. Where the trie as a whole grows beyond ``limit`` phrases, its
largest subtrees leave as sorted runs, one for each pair of branches: the *prefix*
under which the runs of all tasks meet again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np

BURST = 1 << 14
DEPTH = 2

#: Prefix, words (one row for each place in the phrase) and counts, in the order of the words.
Run = tuple[int, np.ndarray, np.ndarray]


class PhraseTrie:
    def __init__(self, fan: int, limit: int = 400_000):
        self.fan, self.limit = fan, limit
        self.root: Counter | dict = Counter()

    def add(self, words: np.ndarray) -> Iterator[Run]:
        """Count phrases, given as one row of word ids for each place; yields the runs that have to leave."""
        self.root = self._add(self.root, 0, words)
        sizes = {branch: _size(node) for branch, node in self.root.items()} if type(self.root) is dict else {}
        held = sum(sizes.values())
        if held > self.limit:
            for branch in sorted(sizes, key=sizes.get, reverse=True):
                if held <= self.limit // 2:
                    break
                held -= sizes[branch]
                yield from self._runs(self.root.pop(branch))

    def rest(self) -> Iterator[Run]:
        node, self.root = self.root, Counter()
        yield from self._runs(node)

    def _add(self, node: Counter | dict, depth: int, words: np.ndarray) -> Counter | dict:
        if type(node) is Counter:
            node.update(zip(*words.tolist()))
            return self._burst(node, depth) if depth < DEPTH and len(node) > BURST else node
        branches = words[depth] % self.fan
        order = np.argsort(branches, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(branches[order])) + 1):
            if len(part):
                branch = int(branches[part[0]])
                node[branch] = self._add(node.get(branch, Counter()), depth + 1, words[:, part])
        return node

    def _burst(self, table: Counter, depth: int) -> dict:
        node: dict[int, Counter] = {}
        for phrase, n in table.items():
            node.setdefault(phrase[depth] % self.fan, Counter())[phrase] = n
        return node

    def _runs(self, node: Counter | dict) -> Iterator[Run]:
        if type(node) is dict:
            for child in node.values():
                yield from self._runs(child)
            return
        for width in {len(phrase) for phrase in node}:
            phrases = [p for p in node if len(p) == width]
            words = np.fromiter(chain.from_iterable(phrases), np.int64, width * len(phrases)).reshape(-1, width).T
            counts = np.fromiter(map(node.__getitem__, phrases), np.int64, len(phrases))
            prefix = words[0] % self.fan * self.fan + words[1] % self.fan
            order = np.lexsort((*words[::-1], prefix))
            for part in np.split(order, np.flatnonzero(np.diff(prefix[order])) + 1):
                if len(part):
                    yield int(prefix[part[0]]), words[:, part], counts[part]


def _size(node: Counter | dict) -> int:
    return len(node) if type(node) is Counter else sum(map(_size, node.values()))


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted runs of phrases of one length made one, with their counts added up."""
    words, counts = np.concatenate([w for w, _ in runs], axis=1), np.concatenate([c for _, c in runs])
    order = np.lexsort(words[::-1])
    words, counts = words[:, order], counts[order]
    first = np.flatnonzero(np.append(True, (words[:, 1:] != words[:, :-1]).any(axis=0)))
    return words[:, first], np.add.reduceat(counts, first)
