"""Carry repeated rows as counts, and turn counts back into rows.

The feed repeats itself heavily: the same item quotes the same price many
times, and one hot item can hold a large share of all rows. Shuffling every
repeat would send the hot item's rows to one task. Instead the operators
collapse repeats into ``(key..., n)`` with a map-side combined aggregate,
shuffle and join the counts, and only re-create the rows at the very end.

Re-creating rows is done in chunks of at most ``chunk_rows`` so that no single
generated array is large and a key with billions of repeats is spread over
many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 16


def count_rows(df: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """One row per distinct ``keys`` with its number of rows ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n))


def chunked(df: DataFrame, n: str = "n", chunk_rows: int = DEFAULT_CHUNK_ROWS,
            chunk: str = "_chunk", chunk_n: str = "_chunk_n") -> DataFrame:
    """Split each row of multiplicity ``n`` into chunks of at most ``chunk_rows``.

    Adds ``chunk`` (0-based) and ``chunk_n`` (rows in that chunk) and drops ``n``.
    Chunk ``c`` holds copies ``c * chunk_rows`` up to ``c * chunk_rows + chunk_n - 1``.
    """
    size = F.lit(chunk_rows).cast("bigint")
    last = F.floor((F.col(n) - 1) / size).cast("bigint")
    return (
        df.where(F.col(n) > 0)
        .withColumn(chunk, F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
        .withColumn(chunk_n, F.least(size, F.col(n) - F.col(chunk) * size))
        .drop(n)
    )


def unfold(df: DataFrame, chunk_n: str = "_chunk_n", index: str | None = None,
           drop: Sequence[str] = ("_chunk",)) -> DataFrame:
    """Turn each chunk row into ``chunk_n`` rows, keeping the input order.

    With ``index`` set, each new row carries its 0-based copy number within
    the chunk. The generator runs inside the current stage, so a sorted input
    stays sorted.
    """
    copies: Column = F.sequence(F.lit(0).cast("bigint"), F.col(chunk_n) - 1)
    name = index or "_copy"
    out = df.withColumn(name, F.explode(copies)).drop(chunk_n, *drop)
    return out if index else out.drop(name)


def expand(df: DataFrame, n: str = "n", keys: Sequence[str] | None = None,
           chunk_rows: int = DEFAULT_CHUNK_ROWS, num_partitions: int | None = None) -> DataFrame:
    """Turn ``(key..., n)`` rows back into ``n`` identical rows each.

    The chunk descriptors are hash-partitioned on the key and chunk number
    before they are unfolded, so the copies of one hot key are generated by
    many tasks. Only the small descriptors cross the network.
    """
    keys = list(keys) if keys is not None else [c for c in df.columns if c != n]
    parts = chunked(df, n, chunk_rows)
    cols = [F.col(k) for k in keys] + [F.col("_chunk")]
    # A fixed partition count: the descriptors are tiny, and letting adaptive
    # execution coalesce them would put all generated rows back in one task.
    spread = parts.repartition(num_partitions or shuffle_partitions(df), *cols)
    return unfold(spread)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
