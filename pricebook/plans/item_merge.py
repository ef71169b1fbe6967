"""One id for each product that the catalogue lists under several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.components import connected
from pricebook.plans.jobs import require_new
from pricebook.plans.near_names import folded_names
from pricebook.sources.tables import table_path


def same_items(names: DataFrame) -> DataFrame:
    """``(item_id, merged_id)`` of the items of ``names`` that share a name with another.

    Names are compared as folded, and chains of shared names count: ``merged_id``
    is the least id at any distance. Each item is linked to the least id with its
    name only, so a name that very many items have makes one link for each.
    """
    folded = folded_names(names).where("item_id IS NOT NULL")
    least = folded.groupBy("folded").agg(F.min("item_id").alias("b"), F.count("*").alias("items")).where("items > 1")
    links = folded.join(least, "folded").select(F.col("item_id").alias("a"), "b")
    return connected(links).select(F.col("node").alias("item_id"), F.col("component").alias("merged_id"))


def item_merge_job(names: DataFrame, prices: DataFrame, output: str) -> DataFrame:
    """Give items that share a name one id in both tables; return ``(item_id, merged_id)`` of every item.

    ``output`` receives the updated ``item_names`` and ``item_prices``, every row
    of the old ones with nothing changed but its id, and the ids themselves as
    ``merged_items``. Null and blank names match nothing, and rows without an id keep
    none. A second run on the updated tables merges nothing.
    """
    spark = names.sparkSession
    require_new(spark, output)
    ids = names.select("item_id").unionByName(prices.select("item_id")).distinct()
    merged_path = table_path(output, "merged_items")
    ids.join(same_items(names), "item_id", "left").select("item_id", F.coalesce("merged_id", "item_id").alias("merged_id")).write.mode(
        "errorifexists").parquet(merged_path)
    merged = spark.read.parquet(merged_path)

    # Only ids that change are looked up, and the old rows are the join's kept side: a hot item's rows can be split.
    changed = merged.where("merged_id <> item_id").select(F.col("item_id").alias("_old"), F.col("merged_id").alias("_new"))
    for table, rows in (("item_names", names), ("item_prices", prices)):
        updated = rows.join(changed, rows["item_id"] == changed["_old"], "left").withColumn("item_id", F.coalesce("_new", "item_id"))
        updated.select(*rows.columns).write.mode("errorifexists").parquet(table_path(output, table))
    return merged
