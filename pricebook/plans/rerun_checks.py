"""Checks that tell whether a report has to be run again, or would change if replaced.

They run the reports' own operators over parts of the feed and compare the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions import NAME_TAG
from pricebook.operators.aggregates import distinct_prices, resolve_name
from pricebook.operators.multiplicity import count_rows
from pricebook.operators.ordering import reliable_checkpoint
from pricebook.operators.records import parse_names, parse_prices, parse_tagged
from pricebook.operators.windows import RECORD_KEY, label_counted
from pricebook.plans.jobs import once_per_line, validated_feed
from pricebook.sources.feed import by_place, visible_lines

# The first folder of a path that names a batch.
BATCH_FOLDER = r"(?:^|/)(batch=[^/]*)/"
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def feed_copy_audit(lines: DataFrame) -> DataFrame:
    """Files delivered more than once: ``(source_path, deliveries, lines, differing_lines, identical)``.

    ``deliveries`` is the greatest number of rows that one offset of the file
    has. A line differs when it came fewer times than that or with different
    texts, so a copy that lost lines is not identical. Hidden files count.
    Lines without offsets, as text folders give them, are never copies.

    Lines are merged per text, then per offset, then per number of copies, so
    the window sees a few rows per file and no task sees a whole file.
    """
    per_line = (
        by_place(lines.where(F.col("line_offset").isNotNull()).select("source_path", "line_offset", "line"))
        .groupBy("source_path", "line_offset", "line").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("source_path", "line_offset").agg(F.sum("_n").alias("_copies"), F.count(F.lit(1)).alias("_texts"))
    )
    per_count = per_line.groupBy("source_path", "_copies", (F.col("_texts") > 1).alias("_mixed")).agg(
        F.count(F.lit(1)).alias("_lines"))
    differs = F.col("_mixed") | (F.col("_copies") < F.col("deliveries"))
    return (
        per_count.withColumn("deliveries", F.max("_copies").over(Window.partitionBy("source_path")))
        .where("deliveries >= 2")
        .groupBy("source_path", "deliveries")
        .agg(F.sum("_lines").alias("lines"), F.sum(F.when(differs, F.col("_lines")).otherwise(0)).alias("differing_lines"))
        .withColumn("identical", F.col("differing_lines") == 0)
    )


def report_upgrade_check(lines: DataFrame, marker: str = "price") -> DataFrame:
    """Per item, how the distinct report and the exact full report differ.

    ``name`` and ``first_rows`` come from the distinct report, ``label`` and
    ``second_rows`` from the exact one. ``lost_prices`` are prices that only
    the first prints, ``stray_names`` the names that the second prints where a
    price belongs, repeats kept.
    """
    validated = validated_feed(lines, marker, dedupe_copies=False)
    first = distinct_prices(parse_prices(validated, 64, marker))
    tagged = once_per_line(parse_tagged(validated, 32))
    # Labelling reads the counts three times; stored once, the feed is read once for it.
    second = label_counted(reliable_checkpoint(count_rows(tagged, RECORD_KEY)))

    # Price payloads start with a digit or a sign, so the tag tells names apart.
    is_name = F.col("payload").startswith(NAME_TAG)
    printed = second.where(~is_name).select("item_id", F.col("sort_key").alias("price")).distinct()
    lost = first.join(printed, ["item_id", "price"], "left_anti").groupBy("item_id").agg(
        F.sort_array(F.collect_list("price")).alias("lost_prices"))
    names = F.array_repeat(F.substr("payload", F.lit(len(NAME_TAG) + 1)), F.col("n").cast("int"))
    in_second = second.groupBy("item_id").agg(
        F.max("label").alias("label"),
        F.sum("n").alias("second_rows"),
        F.sort_array(F.flatten(F.collect_list(F.when(is_name, names)))).alias("stray_names"),
    )
    in_first = count_rows(first, ["item_id"], "first_rows").join(
        resolve_name(parse_names(validated, 64, marker)), "item_id", "left")
    zero = F.lit(0).cast("bigint")
    return in_first.join(in_second, "item_id", "full").join(lost, "item_id", "left").select(
        "item_id",
        "name",
        "label",
        F.coalesce("first_rows", zero).alias("first_rows"),
        F.coalesce("second_rows", zero).alias("second_rows"),
        F.coalesce("lost_prices", F.array().cast("array<bigint>")).alias("lost_prices"),
        F.coalesce("stray_names", F.array().cast("array<string>")).alias("stray_names"),
    )


def _landings(lines: DataFrame, late_after_hours: int) -> DataFrame:
    """Per visible file: ``_landed``, and ``_late`` when that is long after its batch's first file."""
    files = visible_lines(lines, dedupe_copies=False).groupBy("source_path").agg(F.min("landed_at").alias("_landed"))
    batch = F.regexp_extract("source_path", BATCH_FOLDER, 1)
    began = F.min("_landed").over(Window.partitionBy(batch))
    return files.withColumn(
        "_late", (batch != "") & (F.col("_landed") - began > F.make_dt_interval(hours=F.lit(late_after_hours))))


def late_file_report(lines: DataFrame, marker: str = "price", late_after_hours: int = 24) -> DataFrame:
    """What each late file changes in each report: ``(source_path, report, item_id, label, value, change)``.

    A report over the files that landed before the late one is compared with
    the report over those files and itself. ``change`` is how many more (or
    fewer) times a row occurs; a changed name gives a negative and a positive row.
    A late file without rows here needs no rerun.

    Only items that a late file names are compared, from counted records. The
    reports' own operators run once for all files: their item key is the item
    together with the late file and the side of the comparison.
    """
    tagged = once_per_line(parse_tagged(validated_feed(lines, marker, dedupe_copies=False), 64))
    counted = reliable_checkpoint(
        count_rows(tagged, ["source_path", *RECORD_KEY]).join(_landings(lines, late_after_hours), "source_path"))
    late = counted.where("_late").select(F.col("source_path").alias("late_file"), F.col("_landed").alias("_until"), "item_id")
    earlier = F.col("_landed") < F.col("_until")
    own = F.col("source_path") == F.col("late_file")
    compared = reliable_checkpoint(
        counted.join(late.distinct(), "item_id").where(earlier | own)
        .groupBy("late_file", *RECORD_KEY)
        .agg(F.sum(F.when(earlier, F.col("n")).otherwise(0)).alias("_before"), F.sum("n").alias("_after"))
    )
    sides = F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("_before").alias("n")),
        F.struct(F.lit(1).alias("sign"), F.col("_after").alias("n")),
    ))
    records = compared.withColumn("_side", sides).where("_side.n > 0").select(
        F.struct("late_file", "_side.sign", "item_id").alias("item_id"), "sort_key", "payload", F.col("_side.n").alias("n"))

    is_name = F.col("payload").startswith(NAME_TAG)
    names = resolve_name(records.where(is_name).select("item_id", F.substr("payload", F.lit(len(NAME_TAG) + 1)).alias("name")))
    prices = records.where(~is_name).groupBy("item_id", F.col("sort_key").alias("price")).agg(F.sum("n").alias("n"))
    narrow = records.where(F.col("item_id.item_id").between(INT_MIN, INT_MAX) & F.col("sort_key").between(INT_MIN, INT_MAX))

    def rows(report: str, df: DataFrame, label: str, value: str, n: str) -> DataFrame:
        return df.select(
            F.col("item_id.late_file").alias("source_path"),
            F.lit(report).alias("report"),
            F.col("item_id.item_id").alias("item_id"),
            F.col(label).alias("label"),
            F.col(value).cast("string").alias("value"),
            (F.col("item_id.sign") * F.expr(n)).alias("_change"),
        )

    changes = (
        rows("distinct_price_report_job", prices.join(names, "item_id", "left"), "name", "price", "1L")
        .unionByName(rows("full_price_report_job", prices.join(names, "item_id"), "name", "price", "n"))
        .unionByName(rows("full_price_report_exact_job", label_counted(narrow), "label", "payload", "n"))
    )
    return (
        changes.groupBy("source_path", "report", "item_id", "label", "value")
        .agg(F.sum("_change").alias("change")).where("change <> 0")
    )
