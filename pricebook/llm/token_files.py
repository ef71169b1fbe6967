"""Token-id files: every document's ids in ascending document order, Simple-8b coded.

A token file is a Parquet file of blocks. A block holds the ids of whole
documents: about 65,536 ids, more only where one document is longer. Its columns:

* ``shard``, ``block``: the file's place in the order, and the block's in the file;
* ``doc_ids``, ``n_tokens``: the block's documents and their numbers of ids;
* ``run_words``: one byte for each run of 128 ids, the 64-bit words it takes;
* ``words``: the coded ids as little-endian 64-bit words (see ``simple8b``).

Null texts count as empty. An empty document has its end id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import simple8b
from pricebook.llm.text_batches import pieces
from pricebook.llm.tokens import encoder, with_end

BLOCK_IDS = 1 << 16
BLOCK = "shard int, block int, doc_ids array<bigint>, n_tokens array<int>, n_ids bigint, run_words binary, words binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``docs (doc_id, text)`` and write their ids to the new folder ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        counts: list[int] = []
        waiting: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            ids = np.concatenate(waiting)
            words, taken = simple8b.encode(ids)
            row = {"shard": shard, "block": block, "doc_ids": doc_ids, "n_tokens": counts, "n_ids": len(ids),
                   "run_words": taken.tobytes(), "words": words.astype("<u8").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in pieces(batches, "text", 1 << 20):
            ids, starts = with_end(*encoder(tokenizer).encode(batch.column("text").to_pylist()), end_id)
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), starts[:-1], starts[1:]):
                doc_ids.append(doc_id)
                counts.append(int(end - start))
                waiting.append(ids[start:end])
                if sum(counts[-1:]) + sum(counts[:-1]) >= BLOCK_IDS:
                    yield packed()
                    doc_ids, counts, waiting, block = [], [], [], block + 1
        if doc_ids:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK).write.mode("errorifexists").parquet(path)


BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
    ("n_ids", pa.int64()), ("run_words", pa.binary()), ("words", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    stored = spark.read.schema(BLOCK).parquet(path)
    # One row per block: its first id's place among all ids is a sum within its file and one over files.
    sizes = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = {r["shard"]: r["n"] for r in sizes.collect()}  # one number per file
    order = sorted(shards)
    base = dict(zip(order, np.cumsum([0, *(shards[s] for s in order)]).tolist()))
    blocks = stored.select("shard", "block", "n_ids").selectExpr(
        "shard", "block", "sum(n_ids) OVER (PARTITION BY shard ORDER BY block) - n_ids AS before")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], "<u8")
                ids = simple8b.decode(words, np.frombuffer(row["run_words"], np.uint8), row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + (base[row["shard"]] + row["before"]), pa.int64()),
                     pa.array(row["n_tokens"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return stored.join(blocks, ["shard", "block"]).mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
