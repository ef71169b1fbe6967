"""Jaccard join of texts on their word shingles, by chosen paths.

In every run each set of shingles samples a few of its own, by a hash that all
sets share, and goes into one bucket for each. Similar sets share most shingles,
so they nearly always meet. Small buckets are compared pair by pair; the sets of
a large one sample again, with the path so far in the hash, and split further.
Five runs miss a pair at the threshold less than once in a thousand.

Texts with equal shingle sets are one class from the start and travel as one set.
What remains large after the last split (thousands of near copies) is compared
in blocks, so no task holds it whole. Null texts and texts without words are
similar to nothing; a text of under five words has one shingle, all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.components import connected
from pricebook.llm.text_batches import mix, pieces, shingles, words
from pricebook.session import checkpoint_dir

RUNS = 5
SAMPLES = 3.0
SMALL_BUCKET = 100
SPLITS = 3
BLOCK_SETS = 128


def _sampled(sets: np.ndarray, rows: np.ndarray, sizes: np.ndarray, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row's path, the longer paths through the shingles it samples."""
    h = mix(sets ^ path[rows])
    taken = h < (np.minimum(SAMPLES / np.maximum(sizes, 1), 1.0) * float(2**64 - 2**12)).astype(np.uint64)[rows]
    return rows[taken], mix(h[taken] + path[rows][taken])


def _unique(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles in order, and the text of each; ``first`` has the texts' first shingles."""
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[start:end].sort()
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keep = np.ones(len(rows), dtype=bool)
    keep[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[keep], rows[keep]


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _summaries(width: int, runs: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            n = batch.num_rows
            hashes, first = shingles(words(batch.column("text")), width)
            sets, rows = _unique(hashes, first)
            sizes = np.bincount(rows, minlength=n)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(k))))) for k in range(2)]
            totals = [np.diff(s[ends]) for s in sums]
            found = [_sampled(sets, rows, sizes, np.full(n, mix(np.array([r + 1], dtype=np.uint64))[0])) for r in range(runs)]
            at, paths = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(at, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(t.view(np.int64)) for t in totals), _lists(paths[order].view(np.int64), at[order], n)],
                names=["doc_id", "size", "mark1", "mark2", "paths"])
    return of


def _sets(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, first = shingles(words(batch.column("text")), width)
            # Half a hash tells the shingles of two texts apart well enough to count the common ones.
            sets, rows = _unique((hashes >> np.uint64(32)).astype(np.uint32), first)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(sets.view(np.int32), rows, batch.num_rows)], names=["doc_id", "shingles"])
    return of


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("shingles")
        sizes = np.diff(lists.offsets.to_numpy())
        path = batch.column("path").to_numpy().view(np.uint64)
        rows, paths = _sampled(lists.flatten().to_numpy().view(np.uint32).astype(np.uint64), np.repeat(np.arange(len(path)), sizes), sizes, path)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths.view(np.int64)), batch.column("doc_id").take(pa.array(rows)), pa.array(sizes[rows].astype(np.int64))],
            names=["path", "doc_id", "size"])


def _compared(threshold: float):
    """Compares the sets of each ``part`` whose rows come one after the other."""

    def compare(part: list[tuple]) -> dict[str, list]:
        ids = np.array([p[0] for p in part], dtype=np.int64)
        copies = np.array([p[1] for p in part], dtype=np.int64)
        side = np.array([p[2] for p in part], dtype=np.int64)
        sizes = np.array([len(p[3]) for p in part], dtype=np.int64)
        _, known, uses = np.unique(np.concatenate([p[3] for p in part]), return_inverse=True, return_counts=True)
        # A shingle that only one set has adds nothing to what two sets share.
        common = uses > 1
        n_common, in_two = int(common.sum()), common[known]
        rows = np.repeat(np.arange(len(part)), sizes)[in_two]
        known = (np.cumsum(common) - 1)[known[in_two]]
        shared = np.zeros((len(part), len(part)), dtype=np.float32)
        for at in range(0, n_common, 1 << 15):  # a bounded slice of shingles at a time
            in_slice = (known >= at) & (known < at + (1 << 15))
            there = np.zeros((len(part), min(1 << 15, n_common - at)), dtype=np.float32)
            there[rows[in_slice], known[in_slice] - at] = 1
            shared += there @ there.T
        similar = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        np.fill_diagonal(similar, False)
        if side.any():  # two blocks: only pairs across them
            similar &= side[:, None] != side[None, :]
        links = similar @ copies
        a, b = _forest(similar)
        linked = np.flatnonzero(links)
        return {"doc_id": [*ids[linked], *ids[a]], "links": [*links[linked], *([0] * len(a))], "partner": [*ids[linked], *ids[b]]}

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name, out = [], None, {"doc_id": [], "links": [], "partner": []}
        names = ["doc_id", "links", "partner"]
        for batch in batches:
            lists = batch.column("shingles")
            flat, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
            ends = ends - ends[0]
            for i, (key, *row) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "copies", "side")))):
                if key != name and part:
                    for c, values in (compare(part) if len(part) > 1 else {}).items():
                        out[c].extend(values)
                    part = []
                name = key
                part.append((*row, flat[ends[i] : ends[i + 1]]))
            if len(out["doc_id"]) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(out[c], pa.int64()) for c in names], names=names)
                out = {c: [] for c in names}
        if len(part) > 1:
            for c, values in compare(part).items():
                out[c].extend(values)
        if out["doc_id"]:
            yield pa.RecordBatch.from_arrays([pa.array(out[c], pa.int64()) for c in names], names=names)

    return of


def _forest(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each connected group of a symmetric matrix to its first row."""
    group = np.arange(len(similar))
    while True:
        lower = np.minimum(group, np.where(similar, group[None, :], len(similar)).min(axis=1))
        lower = lower[lower]
        if (lower == group).all():
            break
        group = lower
    a = np.flatnonzero(group != np.arange(len(similar)))
    return a, group[a]


LARGE = f"count > {SMALL_BUCKET}"


def _small_groups(buckets: DataFrame, threshold: float) -> DataFrame:
    """``ids`` of each small bucket, without sets that no other in it comes near in size; equal lists once.

    Similar sets meet in many buckets, which then list the same members.
    """
    by_size = buckets.where(f"NOT ({LARGE})").groupBy("path").agg(F.sort_array(F.collect_list(F.struct("size", "doc_id"))).alias("m"))
    near = (f"filter(m, (x, i) -> (i > 0 AND m[greatest(i - 1, 0)].size >= {threshold} * x.size)"
            f" OR (i < size(m) - 1 AND x.size >= {threshold} * m[least(i + 1, size(m) - 1)].size))")
    return by_size.select(F.expr(f"array_sort(transform({near}, x -> x.doc_id))").alias("ids")).where("size(ids) > 1").distinct()


def _in_parts(groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets of each group of ``groups (grp, doc_id, copies, members)``, large groups in pairs of blocks."""
    blocks = f"CAST(ceil(members / {BLOCK_SETS}) AS INT)"
    own = "CAST(pmod(xxhash64(doc_id, 3), blocks) AS INT)"
    dealt = groups.withColumn("blocks", F.expr(blocks)).withColumn("own", F.expr(own)).selectExpr(
        "grp", "doc_id", "copies", "own", "explode(sequence(0, blocks - 1)) AS other")
    keyed = dealt.selectExpr(
        "xxhash64(grp, least(own, other), greatest(own, other)) AS part", "doc_id", "copies", "CAST(own > other AS INT) AS side")
    # Ordering by part brings its sets together without holding more than one part.
    together = keyed.join(sets, "doc_id").repartition("part").sortWithinPartitions("part")
    return together.mapInArrow(_compared(threshold), "doc_id bigint, links bigint, partner bigint")


def similar_texts(docs: DataFrame, threshold: float = 0.8, width: int = 5, runs: int = RUNS) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: ``doc_id, class_id, n_links``.

    ``class_id`` is the smallest id of all texts joined to this one by a chain of
    similar texts; ``n_links`` counts the other documents at least ``threshold`` similar.
    """
    checkpoint_dir(docs.sparkSession)
    base = docs.select("doc_id", "text")
    heads = base.mapInArrow(_summaries(width, runs), "doc_id bigint, size bigint, mark1 bigint, mark2 bigint, paths array<bigint>").checkpoint()
    worded = heads.where("size > 0")
    classes = worded.groupBy("mark1", "mark2", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    members = worded.join(classes, ["mark1", "mark2", "size"]).select("doc_id", "first", "copies", "size", "paths").checkpoint()
    firsts = members.where("doc_id = first")

    met = lambda paths: paths.join(paths.groupBy("path").count().where("count > 1"), "path").checkpoint()
    buckets = met(firsts.select(F.explode("paths").alias("path"), "doc_id", "size"))
    once = _small_groups(buckets, threshold)
    needed = once.select(F.explode("ids").alias("doc_id")).unionByName(buckets.where(LARGE).select("doc_id")).distinct()
    sets = base.join(needed, "doc_id").mapInArrow(_sets(width), "doc_id bigint, shingles array<int>").checkpoint()
    for _ in range(SPLITS):
        large = buckets.where(LARGE)
        if large.isEmpty():
            break
        buckets = met(large.join(sets, "doc_id").select("path", "doc_id", "shingles").mapInArrow(
            _split, "path bigint, doc_id bigint, size bigint").distinct())
        once = once.unionByName(_small_groups(buckets, threshold))
    groups = once.distinct().selectExpr("xxhash64(ids) AS grp", "explode(ids) AS doc_id", "1L AS copies", "size(ids) AS members").unionByName(
        buckets.where(LARGE).selectExpr("path AS grp", "doc_id", "1L AS copies", "count AS members"))
    links = _in_parts(groups, sets, threshold)
    joined = connected(links.select(F.col("doc_id").alias("a"), F.col("partner").alias("b")))

    inside = joined.join(firsts, joined.node == firsts.doc_id).select("component", "doc_id", "copies")
    sizes = inside.groupBy("component").agg(F.count("*").alias("members"))
    counted = _in_parts(inside.join(sizes, "component").withColumnRenamed("component", "grp"), sets, threshold)
    n_links = counted.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = joined.withColumnRenamed("node", "first").join(n_links.withColumnRenamed("doc_id", "first"), "first", "left")
    known = members.select("doc_id", "first", "copies").join(found, "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return known.unionByName(heads.where("size = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
