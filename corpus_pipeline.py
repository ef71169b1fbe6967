"""From raw documents to packed training sequences, one stage after the other.

Toxic documents go, then near copies, then passages that an earlier document
has; the rest is sampled to balanced sources, languages and topics, and packed.
Every stage but the last returns the columns of ``documents``. Rows without an id
are documents like any other, and come after those with one. A row given several
times is one document from the near copies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.mixing import mix_sources
from pricebook.llm.on_tables import new_folder, tokenizer_file, toxicity_model
from pricebook.llm.packing import pack_documents
from pricebook.llm.repeated_passages import remove_repeated_passages
from pricebook.llm.similar_texts import similar_texts
from pricebook.llm.toxicity import score_toxicity
from pricebook.sources.tables import read_table

TOXIC_FROM = 0.3


def with_keys(docs: DataFrame) -> DataFrame:
    """Each different row of ``docs`` once, with a ``_key`` of its own.

    That is its id, or a hash of the row, above all ids, where it has none or another row has the same.
    """
    values = [v for c in docs.columns for v in (F.col(c).isNull(), F.col(c))]
    content = F.shiftrightunsigned(F.xxhash64(*values), 2) + F.lit(1 << 62)
    keyed = docs.withColumn("_key", F.coalesce("doc_id", content))
    if keyed.groupBy("_key").count().where("count > 1").isEmpty():
        return keyed
    nth = F.row_number().over(Window.partitionBy("_key").orderBy(content))
    return keyed.distinct().withColumn("_nth", nth).withColumn(
        "_key", F.when(F.col("_nth") == 1, F.col("_key")).otherwise(content)).drop("_nth")


def by_key(keyed: DataFrame) -> DataFrame:
    return keyed.withColumn("doc_id", F.col("_key")).drop("_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir), to="_score")
    return scored.where(F.col("_score") < TOXIC_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each class of similar texts, the document with the smallest id stays."""
    keyed = with_keys(docs)
    first = similar_texts(by_key(keyed)).where("doc_id = class_id").selectExpr("doc_id AS _key")
    return keyed.join(first, "_key").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages an earlier document has; documents that have nothing else go."""
    keyed = with_keys(docs)
    cut = remove_repeated_passages(by_key(keyed)).where("n_bytes = 0 OR text <> ''").selectExpr("doc_id AS _key", "text")
    return keyed.drop("text", "n_chars").join(cut, "_key").withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def sample_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix asks for."""
    keyed = with_keys(docs)
    drawn = mix_sources(by_key(keyed)).where("kept").select(F.col("doc_id").alias("_key"), F.expr("explode(sequence(1L, copies))"))
    return keyed.join(drawn, "_key").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, size=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", sample_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, each to what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
