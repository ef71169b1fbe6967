"""Readers for the raw catalogue feed.

The feed arrives either as a table of logged lines (``feed_lines``: one row
per line with its file path, byte offset and landing time) or as folders of
space-separated text files. Both readers return the same *lines* shape:

``source_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions import is_hidden
from pricebook.operators.multiplicity import shuffle_partitions

LINE_COLUMNS = ("source_path", "line_offset", "line", "landed_at")

#: Copies of lines are merged by at least so many tasks. A shuffle into up to
#: 200 partitions is written row by row, without holding any in memory.
MERGING_TASKS = 200

#: Bytes of a file whose lines about one item are merged by the same task: 65,536 lines at most.
STRETCH = 1 << 18


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a logged feed table (Parquet) and keep the line columns."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def plain_path(encoded: Column) -> Column:
    """A file path as people write it: the scan reports it URL-encoded, with ``+`` standing for itself."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def line_number(offset: str = "line_offset") -> Column:
    """A number of its own for each line that has no offset, else null.

    Copies of a line are told by its offset. Text readers give none, so there
    every line stands for itself, equal ones too.
    """
    return F.when(F.col(offset).isNull(), F.monotonically_increasing_id())


def by_place(lines: DataFrame, *also: str, offset: str = "line_offset") -> DataFrame:
    """``lines`` with all rows of one (source_path, line_offset) in the same of many small tasks.

    Nearly all lines come once, so merging copies before they are shuffled saves
    little, and a task that reads a well compressed file would hold millions of
    lines to do it. The number of tasks is fixed: adaptive execution goes by
    compressed bytes and would put as many lines together again.
    """
    return lines.repartition(max(MERGING_TASKS, shuffle_partitions(lines)), "source_path", offset, *also)


def copies_together(lines: DataFrame, beside: str | None = None) -> DataFrame:
    """:func:`by_place` with each line's :func:`line_number` as ``_number``, so that lines without offsets are spread too.

    With ``beside``, a column that copies agree in, lines that are equal in it are
    in one task too if they are in the same ``_stretch`` of a file.
    """
    numbered = lines.withColumn("_number", line_number())
    if beside is None:
        return by_place(numbered, "_number")
    return by_place(numbered.withColumn("_stretch", F.floor(F.col("line_offset") / STRETCH)), "_number", beside, offset="_stretch")


def read_text_feed(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read a file, folder or glob of text feed files as lines.

    Spark's text reader already splits on LF, CR and CRLF, decompresses by file
    suffix and skips files whose names start with ``_`` or ``.``. The file path
    comes from the scan's ``_metadata`` column, so a filter on it prunes files
    before they are opened. A text reader does not report byte offsets, so
    ``line_offset`` is null; the landing time is the file's modification time.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path).select(
        plain_path(F.col("_metadata.file_path")).alias("source_path"),
        F.lit(None).cast("bigint").alias("line_offset"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def visible_lines(lines: DataFrame, dedupe_copies: bool = True) -> DataFrame:
    """Lines of real files, each (path, offset) once.

    Hidden files (in-progress ``_*`` copies and ``.*`` checksums) are dropped.
    A redelivered file repeats its lines under the same path and offsets; those
    copies are collapsed.
    """
    shown = lines.where(~is_hidden("source_path"))
    return unique_lines(shown) if dedupe_copies else shown


def unique_lines(lines: DataFrame, beside: str | None = None) -> DataFrame:
    """One row per (source_path, line_offset), the earliest landing kept.

    Copies of a line agree in every column but their landing time, so those
    columns join the grouping key. The de-duplication then stays a hash
    aggregate; picking one value of a string column per key would instead sort
    every line. A line without an offset is never a copy.

    Name the column that the lines are grouped by next as ``beside``: most lines of
    a group then meet before that shuffle, which moves one row for them.
    """
    numbered = copies_together(lines, beside)
    if "landed_at" not in lines.columns:
        return numbered.distinct().select(*lines.columns)
    return numbered.groupBy(*(c for c in numbered.columns if c != "landed_at")).agg(F.min("landed_at").alias("landed_at")).select(*lines.columns)
