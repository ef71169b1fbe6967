"""Exact best inner products of query vectors against a whole table, by MaxScore.

Every component is a search term, every vector a document that weighs it. A shard
of vectors bounds what each term can add to a query's score. The terms with the
smallest bounds, as many as stay below the score to beat together, are
non-essential: no vector gets in on them alone. A query runs through its
essential terms for all vectors of the shard, and probes the others only for
vectors that can still compete.

The score to beat comes from a few shards searched first, so the other shards send
on little more than what ends up in the result. A task holds one shard, of
``SHARD_VECTORS`` at most on average, and lets the queries stream past it.

Vectors that are null or hold a null, NaN or infinite component take no part, nor
do rows without an id. Rows with the query's id are its own. Where vectors differ
in length, missing components count as 0. Scores have to fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.session import checkpoint_dir

SHARD_VECTORS = 1 << 18
LEAST_SHARDS = 16
SEED_SHARE = 16  # one shard in so many gives the scores to beat
TILE = 1 << 23  # scores worked on at once

FOUND = "query_id bigint, vec_id bigint, score bigint"
LOWEST = -(1 << 62)  # nothing to beat yet


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A list column as a table of numbers: as wide as asked for, or as its longest row."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(column), width), dtype=np.int64)
    row = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = at < width
    out[row[inside], at[inside]] = values[inside]
    return out


def _exact(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type that adds up every product of the two tables without rounding."""
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def best_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  to_beat: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per query: its id, and the ids and scores of its ``k`` best vectors that reach ``to_beat``; ties to smaller ids."""
    kind = _exact(queries, vectors)
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    bounds = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0)).astype(np.float64)
    order = np.argsort(bounds, axis=1)
    small = np.take_along_axis(bounds, order, axis=1).cumsum(axis=1) < to_beat[:, None]
    essential = np.ones(bounds.shape, dtype=bool)
    np.put_along_axis(essential, order, ~np.logical_and.accumulate(small, axis=1), axis=1)
    missing = np.where(essential, 0, bounds).sum(axis=1)
    step = max(1, TILE // len(ids))
    for a in range(0, len(queries), step):
        partial = np.where(essential[a : a + step], queries[a : a + step], 0) @ vectors.T
        for i, reached in enumerate(partial, a):
            competing = np.flatnonzero((reached >= to_beat[i] - missing[i]) & (ids != query_ids[i]))
            scores = reached[competing]
            if not essential[i].all():
                others = np.flatnonzero(~essential[i])
                scores = scores + vectors[np.ix_(competing, others)] @ queries[i, others]
            scores = scores.astype(np.int64)
            in_reach = scores >= to_beat[i]
            if in_reach.sum() > k:
                in_reach = scores >= np.partition(scores[in_reach], -k)[-k]
            found, scores = ids[competing[in_reach]], scores[in_reach]
            best = np.lexsort((found, -scores))[:k]
            yield np.full(len(best), query_ids[i]), found[best], scores[best]


def _search(k: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, ids, vectors = None, [], None, None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if shards[a] != shard:
                    shard, held, ids, vectors = shards[a], [], None, None
                part = batch.slice(a, b - a)
                asked = part.column("asked").to_numpy(zero_copy_only=False)
                if not asked.all():
                    held.append(part.filter(pa.array(~asked)).select(["id", "terms"]))
                if not asked.any() or not held:
                    continue
                if vectors is None:  # a shard's vectors come before the queries
                    whole = pa.Table.from_batches(held).combine_chunks()
                    ids, vectors = whole["id"].to_numpy(), _matrix(whole["terms"].chunk(0))
                queries = part.filter(pa.array(asked))
                found = best_in_shard(ids, vectors, queries.column("id").to_numpy(),
                                      _matrix(queries.column("terms"), vectors.shape[1]), queries.column("to_beat").to_numpy(), k)
                for columns in _joined(found):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])
    return of


def _joined(found: Iterator[tuple[np.ndarray, ...]], queries: int = 1 << 12) -> Iterator[list[np.ndarray]]:
    while waiting := list(islice(found, queries)):
        yield [np.concatenate(c) for c in zip(*waiting)]


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id, terms``: each usable vector with its components times ``scale``, rounded down."""
    terms = F.transform(vector_column, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_column).cast("long").alias("id"), terms.alias("terms"))


def top_scores(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id",
               vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows of ``vectors`` for each row that ``queries`` picks.

    ``queries`` is a condition on the column ``id``.
    """
    whole = whole_vectors(vectors, id_column, vector_column, scale)
    shards = max(LEAST_SHARDS, -(-whole.count() // SHARD_VECTORS))
    lowest = F.lit(LOWEST).cast("long")
    stored = whole.select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asked"), "id", "terms", lowest.alias("to_beat"))
    asking = whole.where(queries)

    def search(asking: DataFrame, seeds: bool) -> DataFrame:
        numbers = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: (s % SEED_SHARE == 0) == F.lit(seeds))
        sent = asking.select(F.explode(numbers).alias("shard"), F.lit(True).alias("asked"), "id", "terms", "to_beat")
        held = stored.where((F.col("shard") % SEED_SHARE == 0) == F.lit(seeds))
        return held.unionByName(sent).repartition("shard").sortWithinPartitions("shard", "asked").mapInArrow(_search(k), FOUND)

    checkpoint_dir(vectors.sparkSession)
    seeds = search(asking.withColumn("to_beat", lowest), seeds=True).checkpoint()
    to_beat = seeds.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("least")).select(
        "id", F.when(F.col("n") >= k, F.col("least")).otherwise(lowest).alias("to_beat"))
    rest = search(asking.join(to_beat, "id", "left").fillna(LOWEST, ["to_beat"]), seeds=False)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return seeds.unionByName(rest).withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
