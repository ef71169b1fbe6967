"""Removal of passages that an earlier document already has, to the byte.

A byte goes if it lies in a string of ``width`` (50) bytes that also starts in a
document with a smaller id. Three steps keep the work near the repeats:

1. Every such string has an anchor: the smallest hash of sixteen bytes in it.
   Equal strings have equal anchors, so only anchors that two documents share
   matter.
2. Around each shared anchor, the stretch of text whose strings have it goes to
   the anchor's task. Equal stretches collapse to one with its smallest document.
3. Different stretches with one anchor are compared by merging their shards'
   Burrows-Wheeler transforms (see ``suffix_merge``).

What a batch of documents can settle among its own is settled there, so a passage
that a third of all documents share sends few rows to its task. Copies of whole
texts are found by their hash first and take no part in this. Null texts are empty; texts under ``width`` bytes
never change.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.suffix_merge import repeated_stretches
from pricebook.llm.text_batches import _BASE, _powers, mix, pieces, text_bytes

WIDTH = 50
GRAM = 16
MERGE_BYTES = 1 << 20
SETTLE_ROWS = 20_000


def _anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of places whose strings share an anchor: row, first place, last place, hash and the anchor's place."""
    n = len(data) - width + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    bits = np.uint64(32)  # the same for every batch, so that equal strings break ties alike
    low = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    have, wanted = 1, width - GRAM + 1
    while have < wanted:
        step = min(have, wanted - have)
        low = np.minimum(low[: len(low) - step], low[step:])
        have += step
    at = (low[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    inside = np.arange(n) + width <= ends
    new = np.ones(n, dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | ~inside[:-1] | (ends[1:] != ends[:-1])
    first = np.flatnonzero(new & inside)
    last = np.append(np.flatnonzero(new[1:] | ~inside[1:]), n - 1)
    last = last[inside[last]]
    return np.searchsorted(offsets, first, "right") - 1, first, last, grams[at[first]], at[first]


def _packed(bucket: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(bucket[part[0]]), [v[part] for v in values]


def _send_anchors(width: int, buckets: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            row, first, _, gram, _ = _anchors(data, offsets, width)
            doc, start = batch.column("doc_id").to_numpy()[row], first - offsets[row]
            order = np.lexsort((doc, gram))
            gram, doc, start = gram[order], doc[order], start[order]
            group, shared = _shared(gram, doc)
            # Known to be shared: 1 for the one that tells the others, 2 for those that only pass through.
            known = np.where(shared, np.where(np.diff(group, prepend=-1) > 0, 1, 2), 0).astype(np.uint8)
            spread = np.where(known == 2, mix(doc.astype(np.int64).view(np.uint64)), gram)
            parts = list(_packed((spread % np.uint64(buckets)).astype(np.int32), gram >> np.uint64(32), doc, start, known))
            columns = [pa.array([b for b, _ in parts], pa.int32())]
            columns += [pa.array([_planes(v[k], kind) for _, v in parts], pa.binary()) for k, kind in enumerate(_KINDS)]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", *_FIELDS])
    return of


#: Anchors on their way to their bucket: half the hash (the bucket tells some more), document, place and what is known.
_FIELDS, _KINDS = ("gram", "doc", "start", "known"), ("<u4", "<i8", "<u4", "u1")


def _planes(values: np.ndarray, kind: str) -> bytes:
    """All first bytes, then all second bytes, and so on: the upper ones are mostly 0 and compress to nothing."""
    width = np.dtype(kind).itemsize
    return values.astype(kind).view(np.uint8).reshape(-1, width).T.tobytes()


def _from_planes(data: pa.Buffer, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _shared(gram: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of equal hashes in rows sorted by hash and document, and whether a row's group has two documents."""
    new = np.ones(len(gram), dtype=bool)
    new[1:] = gram[1:] != gram[:-1]
    group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    ends = np.append(starts[1:], len(gram)) - 1
    return group, (doc[starts] != doc[ends])[group] if len(gram) else new


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[pa.Buffer]]]:
    """The packed columns of each bucket's rows, as views of the batches they came in."""
    name, rows = None, []
    for batch in batches:
        columns = [batch.column(f) for f in _FIELDS]
        for i, bucket in enumerate(batch.column("bucket").to_pylist()):
            if bucket != name and rows:
                yield rows
                rows = []
            name = bucket
            rows.append([c[i].as_buffer() for c in columns])
    if rows:
        yield rows


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _by_bucket(batches):
        gram, doc, start, known = (np.concatenate([_from_planes(r[f], k) for r in rows]) for f, k in enumerate(_KINDS))
        order = np.lexsort((doc, np.where(known == 2, 0, gram), known == 2))
        gram, doc, start, known = gram[order], doc[order], start[order], known[order]
        n = int((known < 2).sum())
        group, shared = _shared(gram[:n], doc[:n])
        told = np.bincount(group, known[:n]) > 0 if n else np.zeros(0, bool)
        kept = np.concatenate((np.flatnonzero(shared | told[group]), np.arange(n, len(gram))))
        yield pa.RecordBatch.from_arrays([pa.array(doc[kept]), pa.array(start[kept].astype(np.int32))], names=["doc_id", "start"])


#: ``place`` packs a stretch's start, its number of windows and its anchor's place in it, 16 bits for each of the last two.
STRETCH = "gram bigint, doc_id bigint, place bigint, bytes binary"
_STRETCH = ["gram", "doc_id", "place", "bytes"]


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 32, (place >> 16) & 0xFFFF, place & 0xFFFF


def _send_stretches(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            row, first, last, gram, at = _anchors(data, offsets, width)
            wanted = batch.column("starts")
            span = np.int64(1 << 40)
            listed = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy())) * span + wanted.flatten().to_numpy()
            chosen = np.flatnonzero(np.isin(row * span + (first - offsets[row]), listed))
            whole = data.tobytes()
            ids = batch.column("doc_id").to_numpy()
            texts = [whole[first[i] : last[i] + width] for i in chosen]
            # Of equal stretches in this batch, the one with the smallest id goes on; the others are known to repeat it.
            least: dict[tuple[int, bytes], int] = {}
            for i, text in zip(chosen, texts):
                key = (int(gram[i]), text)
                if least.get(key, 1 << 63) > ids[row[i]]:
                    least[key] = int(ids[row[i]])
            doc = ids[row[chosen]]
            onward = np.array([least[int(gram[i]), t] == d for i, t, d in zip(chosen, texts, doc.tolist())], dtype=bool)
            # Those that only pass through go anywhere, by their document.
            key = np.where(onward, gram[chosen], mix(doc.astype(np.int64).view(np.uint64))).view(np.int64)
            place = ((first - offsets[row])[chosen] << 32) | ((last - first + 1)[chosen] << 16) | (at - first)[chosen]
            yield pa.RecordBatch.from_arrays([
                pa.array(key), pa.array(doc, pa.int64()), pa.array(place.astype(np.int64)),
                pa.array([t if o else None for t, o in zip(texts, onward.tolist())], pa.binary())], names=_STRETCH)
    return of


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last place of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist())


def _may_share(texts: list[bytes], at: np.ndarray, anchor: np.ndarray, width: int) -> np.ndarray:
    """Which of several different stretches may have ``width`` bytes in common with another one.

    Two that do share their anchor and, to its left or to its right, at least half of the other bytes.
    """
    side = (width - GRAM + 1) // 2
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data, starts = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes
    may = np.zeros(len(texts), dtype=bool)
    for first in (at - side, at + GRAM):
        rows = np.flatnonzero((first >= 0) & (first + side <= sizes))
        key = mix(anchor[rows].astype(np.uint64))
        for k in range(side):
            key = key * _BASE + data[starts[rows] + first[rows] + k]
        _, which, uses = np.unique(key, return_inverse=True, return_counts=True)
        may[rows] |= uses[which] > 1
    return may


def _covered(width: int):
    """Spans of each document that an earlier one has, from stretches sorted by anchor."""

    def spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (doc, start, end)], names=["doc_id", "a", "b"])

    def settle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """All stretches of some anchors."""
        gram, doc = batch.column("gram").to_numpy(), batch.column("doc_id").to_numpy()
        start, windows, inner = _unpacked(batch.column("place").to_numpy())
        codes: dict[bytes, int] = {}
        which = np.array([codes.setdefault(t, len(codes)) for t in batch.column("bytes").to_pylist()], dtype=np.int64)
        texts = list(codes)
        order = np.lexsort((doc, which))
        first = order[np.flatnonzero(np.diff(which[order], prepend=-1))]  # each stretch in its smallest document
        least = doc[first]
        later = doc > least[which]
        yield spans(doc[later], start[later], start[later] + windows[later] + width - 1)
        # Stretches that share their anchor with another one are compared, whole anchors at a time.
        _, anchor, uses = np.unique(gram[first], return_inverse=True, return_counts=True)
        compared = np.flatnonzero(uses[anchor] > 1)
        compared = compared[np.argsort(anchor[compared], kind="stable")]
        compared = compared[_may_share([texts[i] for i in compared], inner[first][compared], anchor[compared], width)]
        if not len(compared):
            return
        places: dict[int, list[int]] = defaultdict(list)
        for at in np.flatnonzero(~later).tolist():
            places[int(which[at])].append(int(start[at]))
        load = np.cumsum([len(texts[i]) for i in compared]) // MERGE_BYTES
        load = np.maximum.accumulate(load[np.searchsorted(anchor[compared], anchor[compared])])
        for part in np.split(compared, np.flatnonzero(np.diff(load)) + 1):
            out: list[tuple[int, int, int]] = []
            for i, owners in zip(part.tolist(), repeated_stretches([texts[i] for i in part], least[part], width)):
                for a, b in _runs(owners < least[i]):
                    out.extend((int(least[i]), at + a, at + b + width) for at in places[i])
            if out:
                yield spans(*(np.array(c) for c in zip(*out)))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            known = batch.filter(batch.column("bytes").is_null())
            start, windows, _ = _unpacked(known.column("place").to_numpy())
            yield spans(known.column("doc_id").to_numpy(), start, start + windows + width - 1)
            rest = batch.filter(batch.column("bytes").is_valid())
            if not rest.num_rows:
                continue
            gram = rest.column("gram").to_numpy()
            before = waiting[-1].column("gram")[-1].as_py() if waiting else gram[0]
            new = np.flatnonzero(np.diff(gram, prepend=before))
            # All but the last anchor have all their stretches.
            if len(new) and sum(b.num_rows for b in waiting) + new[-1] >= SETTLE_ROWS:
                yield from settle(pa.concat_batches([*waiting, rest.slice(0, new[-1])]))
                waiting, rest = [], rest.slice(new[-1])
            waiting.append(rest)
        if waiting:
            yield from settle(pa.concat_batches(waiting))
    return of


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data = (text or "").encode()
            gone: list[list[int]] = []
            for a, b in sorted((s["a"], s["b"]) for s in spans) if spans is not None else []:
                if gone and a <= gone[-1][1]:
                    gone[-1][1] = max(gone[-1][1], b)
                else:
                    gone.append([a, b])
            at, kept = 0, []
            for a, b in gone:
                kept.append(data[at:a])
                at = b
            kept.append(data[at:])
            whole = text or "" if not gone else "".join(k.decode(errors="ignore") for k in kept)
            rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in gone], b"".join(kept), whole))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept", "text"])


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_bytes, removed, kept, text`` for ``docs (doc_id, text)`` with unique ids.

    Rows without an id come back whole.

    ``removed`` lists the longest runs of removed bytes, ``kept`` holds the other
    bytes and ``text`` their whole characters: a cut may fall inside one.
    """
    spark = docs.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = every.where("doc_id IS NOT NULL")
    grouped = lambda df, by, to, schema: df.repartition(by).sortWithinPartitions(by).mapInArrow(to, schema)

    marked = base.select("doc_id", F.md5(F.col("text").cast("binary")).alias("mark"), F.octet_length("text").alias("b")).where(F.col("b") >= width)
    first = marked.groupBy("mark").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = marked.join(first, "mark").where("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("a"), F.col("b").cast("long").alias("b"))

    # Each join below reads the texts from one and the same exchange by id.
    single = base.join(copies.select("doc_id"), "doc_id", "left_anti")
    sent = "bucket int, gram binary, doc binary, start binary, known binary"
    shared = grouped(single.mapInArrow(_send_anchors(width, buckets), sent), "bucket", _shared_anchors, "doc_id bigint, start int")
    starts = shared.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    stretches = base.join(starts, "doc_id").mapInArrow(_send_stretches(width), STRETCH)
    covered = grouped(stretches, "gram", _covered(width), "doc_id bigint, a bigint, b bigint").unionByName(copies)
    spans = covered.groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
    nameless = every.where("doc_id IS NULL").join(spans.limit(0), "doc_id", "left")  # in no order: left as they are
    return base.join(spans, "doc_id", "left").unionByName(nameless).mapInPandas(
        _cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary, text string")
