"""Jobs that bring a feed into shape: load it into the typed catalogue, or repair it."""

from __future__ import annotations

import os
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions import name_line_valid, price_line_valid
from pricebook.operators.ordering import reliable_checkpoint
from pricebook.plans.jobs import feed_records, require_new, write_quarantine
from pricebook.sources.feed import visible_lines
from pricebook.sources.tables import table_path


def catalog_load_job(lines: DataFrame, names: DataFrame, prices: DataFrame, output: str,
                     quarantine: str | None = None, strict: bool = False, marker: str = "price") -> DataFrame:
    """Add every name and price of the feed that the catalogue lacks.

    ``output`` receives the updated ``item_names`` and ``item_prices``: all old
    rows unchanged, then each new row once. It can be given to any report on a
    folder of tables. Returns the rows added, ``(kind, item_id, name, price)``,
    from the table ``added_rows`` written beside them. Names compare exactly,
    prices by value. A second load adds nothing.
    """
    spark = lines.sparkSession
    require_new(spark, output, quarantine)
    records = feed_records(lines, 64, marker, dedupe_copies=False, strict=strict)
    if quarantine:
        write_quarantine(feed_records(lines, 64, marker).quarantine, quarantine)

    def lacking(found: DataFrame, held: DataFrame, key: list[str]) -> DataFrame:
        return found.select(*key).distinct().join(held.select(*key).distinct(), key, "left_anti")

    new_names = lacking(records.names, names, ["item_id", "name"]).select(
        F.lit("name").alias("kind"), "item_id", "name", F.lit(None).cast("bigint").alias("price"))
    new_prices = lacking(records.prices, prices, ["item_id", "price"]).select(
        F.lit("price").alias("kind"), "item_id", F.lit(None).cast("string").alias("name"), "price")
    added_path = table_path(output, "added_rows")
    new_names.unionByName(new_prices).write.mode("errorifexists").parquet(added_path)
    added = spark.read.parquet(added_path)

    more_names = added.where("kind = 'name'").select("item_id", "name")
    more_prices = added.where("kind = 'price'").select("item_id", "price", F.col("price").cast("string").alias("price_text"))
    for table, old, new in (("item_names", names, more_names), ("item_prices", prices, more_prices)):
        old.unionByName(new, allowMissingColumns=True).write.mode("errorifexists").parquet(table_path(output, table))
    return added


def ascii_digits(text: Column) -> Column:
    """Every Unicode decimal digit as the ASCII digit of its value."""
    digits = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return F.translate(text, "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits))


def mended(line: Column, is_price: Column) -> Column:
    """A line with single spaces, none at its ends, and ASCII digits in its integer tokens."""
    tokens = F.split(F.regexp_replace(F.regexp_replace(line, r"\A[ \t]+|[ \t]+\z", ""), r"[ \t]+", " "), " ", -1)
    return F.array_join(
        F.transform(tokens, lambda t, i: F.when((i == 1) | ((i == 0) & is_price), ascii_digits(t)).otherwise(t)), " ")


def repaired_lines(lines: DataFrame) -> DataFrame:
    """``(source_path, line_offset, kind, line, clean)``: each visible line, filed by what its file holds.

    A file holds prices when more than half of its lines read as prices,
    whatever its path says. ``clean`` is the line itself when valid, else the
    mended line, or null when that is not valid either.
    """
    once = visible_lines(lines).select("source_path", "line_offset", "line")
    price_share = F.avg(price_line_valid("line").cast("int"))
    kinds = once.groupBy("source_path").agg(
        F.when(price_share > 0.5, F.lit("price")).otherwise(F.lit("name")).alias("kind"))
    is_price = F.col("kind") == "price"

    def if_valid(text: str) -> Column:
        return F.when(F.when(is_price, price_line_valid(text)).otherwise(name_line_valid(text)), F.col(text))

    return (
        once.join(kinds, "source_path")
        .withColumn("_valid", if_valid("line"))
        .withColumn("_mended", F.when(F.col("_valid").isNull(), mended(F.col("line"), is_price)))
        .select("source_path", "line_offset", "kind", "line", F.coalesce("_valid", if_valid("_mended")).alias("clean"))
    )


def feed_repair_job(lines: DataFrame, output: str, quarantine: str | None = None, marker: str = "price") -> DataFrame:
    """Write the repaired feed as text that a strict report accepts; return :func:`repaired_lines`.

    Price lines go to a folder of ``output`` whose name holds ``marker``, name
    lines to ``output``/names; lines beyond mending go to ``quarantine``. Paths
    route lines, so an ``output`` that itself holds the marker is refused.
    """
    if marker in output:
        raise ValueError(f"output path must not contain {marker!r}, which marks price files: {output}")
    require_new(lines.sparkSession, output, quarantine)
    # Written three times over; stored once, the feed is mended once.
    repaired = reliable_checkpoint(repaired_lines(lines))
    for kind, folder in (("price", f"{marker}s"), ("name", "names")):
        clean = repaired.where((F.col("kind") == kind) & F.col("clean").isNotNull())
        clean.select("clean").write.mode("errorifexists").text(os.path.join(output, folder))
    if quarantine:
        write_quarantine(repaired.where("clean IS NULL").drop("clean"), quarantine)
    return repaired
