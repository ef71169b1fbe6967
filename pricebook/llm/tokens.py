"""Token ids of whole text columns, each distinct stretch of text tokenized once.

The tokenizers used here never join characters across a space that is followed
by another character: such a space starts a new stretch. Texts are therefore
cut there, the stretches not seen before are tokenized together, and the ids of
a text are those of its stretches in order: the same ids as the whole text gives.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

KEEP_WORDS = 700_000
_MARK = "\x01"
_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")
_EDGE = re.compile(r"\s\Z|\x01|\A\s\s|\A[^\S ]|\A'")


class TextEncoder:
    """Encodes lists of texts with a tokenizer file, remembering up to ``keep`` stretches."""

    def __init__(self, path: str, keep: int = KEEP_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keep = keep
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(keep + 1, dtype=np.int64)
        # A stretch is separated from the next by a mark that no token but its own holds.
        self.joint = next((s for s in (_MARK, f" {_MARK} ") if self._separates(s)), None)
        self.mark_id = self.tokenizer.encode(self.joint, add_special_tokens=False).ids[0] if self.joint else -1

    def _separates(self, joint: str) -> bool:
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        mark, parts = encode(joint), ["word,", " ab", " (c).", " 12"]
        joined = [i for p in parts for i in (*encode(p), *mark)]
        return len(mark) == 1 and encode(joint.join(parts) + joint) == joined

    def _encode_new(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given stretches and the end of each."""
        odd = [i for i, w in enumerate(new) if self.joint is None or _EDGE.search(w)]
        plain = sorted(set(range(len(new))).difference(odd)) if odd else range(len(new))
        parts: list[np.ndarray] = []
        lengths = np.zeros(len(new), dtype=np.int64)
        order: list[int] = []
        groups = [plain[at : at + 256] for at in range(0, len(plain), 256)]
        joined = [self.joint.join([new[i] for i in group]) + self.joint for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, dtype=np.uint32)
            marks = np.flatnonzero(ids == self.mark_id)
            lengths[list(group)] = np.diff(marks, prepend=-1) - 1
            parts.append(np.delete(ids, marks))
            order.extend(group)
        for i in odd:
            ids = np.array(self.tokenizer.encode(new[i], add_special_tokens=False).ids, dtype=np.uint32)
            lengths[i] = len(ids)
            parts.append(ids)
            order.append(i)
        flat = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
        if odd:  # back into the order of the stretches
            ends = np.cumsum(lengths[order])
            start = np.empty(len(new), dtype=np.int64)
            start[order] = ends - lengths[order]
            flat = flat[ragged(start, lengths)]
        return flat, np.cumsum(lengths)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and each text's start (one more entry than texts)."""
        stretches: list[str] = []
        rows = [0]
        for text in texts:
            if text:
                cut = _CUT.split(text) if _ODD_SPACE.search(text) else text.split(" ")
                stretches.append(cut[0])
                stretches.extend([" " + w for w in cut[1:]])
            rows.append(len(stretches))
        known = self.codes
        codes = np.array([known.get(w, -1) for w in stretches], dtype=np.int64)
        lacking = np.flatnonzero(codes < 0)
        size = len(known)
        ids, starts = self.ids, self.starts[: size + 1]
        if len(lacking):
            fresh: dict[str, int] = {}
            codes[lacking] = [size + fresh.setdefault(stretches[i], len(fresh)) for i in lacking]
            new_ids, ends = self._encode_new(list(fresh))
            used = int(starts[-1])
            add = min(len(fresh), self.keep - size)
            if add:
                kept = int(ends[add - 1])
                if used + kept > len(self.ids):
                    self.ids = np.concatenate((self.ids[:used], np.zeros(used + 2 * kept, np.uint32)))
                self.ids[used : used + kept] = new_ids[:kept]
                self.starts[size + 1 : size + add + 1] = used + ends[:add]
                for word, k in fresh.items():
                    if k == add:
                        break
                    known[word] = size + k
            ids = np.concatenate((ids[:used], new_ids)) if add < len(fresh) else self.ids
            starts = np.concatenate((starts, used + ends))
        lengths = starts[codes + 1] - starts[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return ids[ragged(starts[codes], lengths)], ends[np.array(rows)]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of ranges laid end to end: starts[0], starts[0] + 1, ..., starts[1], ..."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text."""
    return np.insert(ids, starts[1:], end_id).astype(np.uint32), starts + np.arange(len(starts))
