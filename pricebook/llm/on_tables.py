"""The text operators as functions of ``(spark, tables_dir)`` over whole Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.licenses import find_licenses
from pricebook.llm.mixing import mix_sources
from pricebook.llm.packing import pack_documents
from pricebook.llm.phrases import collocations
from pricebook.llm.quality import reject_outliers
from pricebook.llm.repeated_passages import remove_repeated_passages
from pricebook.llm.similar_texts import similar_texts
from pricebook.llm.token_files import read_token_files, write_token_files
from pricebook.llm.top_scores import top_scores
from pricebook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pricebook.llm.web_archive import base32_sha1, find_captures, read_captures, write_archives, write_index
from pricebook.session import output_root
from pricebook.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for each run's output."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document written to token files, and each one's place and checksum read back from them."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with labels and a score for the closest notice."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    return found.selectExpr(
        "doc_id", "n_words", "filter(matches, m -> m.phrase) AS base", "matches",
    ).selectExpr(
        "doc_id", "n_words", "CAST(size(base) AS BIGINT) AS n_base",
        "array_min(base.first_word) AS first_word", "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(transform(matches, m -> 1 - m.edits / length(m.notice))), 0.0D) AS score",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2, size=1024)


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and whether it is kept: no fixed rule broken and no outlier among its like."""
    failed = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    rows = reject_outliers(read_table(spark, tables_dir, "documents"), judged=F.expr(f"NOT {failed}"))
    return rows.withColumn("base_failed", F.expr(failed)).withColumn("kept", F.expr("NOT base_failed AND NOT outlier"))


HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Learnt from three quarters of the labelled documents; the others stay for measuring it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(f"NOT ({HELD_OUT})")
    return fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, tables_dir)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives, looked up by its URL in their index, and read back.

    Length and digest of a response are computed from the payload that was read;
    a revisit takes those of the response it refers to.
    """
    archives, index = new_folder(spark, "warc"), new_folder(spark, "capture-index")
    pages = read_table(spark, tables_dir, "pages")
    write_archives(pages, archives)
    write_index(spark, archives, index)
    records = read_captures(find_captures(spark, index, pages))
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload").cast("binary")), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of similar texts (0.8 of five-word shingles) and its number of links."""
    return similar_texts(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document has."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's sampling probability after raking sources, languages and topics, and how often it is drawn."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 other vectors with the greatest inner product, for every twentieth vector."""
    return top_scores(read_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)


def fixed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in every language."""
    return collocations(read_table(spark, tables_dir, "documents"))
