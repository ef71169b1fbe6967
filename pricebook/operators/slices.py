"""Looking back and ahead in long histories, a day at a time.

A window over an item's whole history puts it into one task, however hot the
item is. Here the history is cut into days: each day is a window of its own, and
what one day hands to the next comes from a table of one row per day. Rows have
a time that occurs once in their group; ``group`` may be empty, for one history.

The rows are read twice, so callers pass stored ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _days(rows: DataFrame, group: Sequence[str], at: str) -> tuple[DataFrame, list[str]]:
    return rows.withColumn("_day", F.to_date(at)), [*group, "_day"]


def last_before(rows: DataFrame, group: Sequence[str], at: str, values: Sequence[str]) -> DataFrame:
    """Adds ``<value>_before``: the latest value that is not null among the group's earlier rows."""
    days, key = _days(rows, group, at)
    earlier = Window.unboundedPreceding, -1
    in_day = Window.partitionBy(*key).orderBy(at).rowsBetween(*earlier)
    over_days = Window.partitionBy(*group).orderBy("_day").rowsBetween(*earlier)
    ends = days.groupBy(*key).agg(*(F.max_by(v, F.when(F.col(v).isNotNull(), F.col(at))).alias(v) for v in values))
    handed = ends.select(*key, *(F.last(v, ignorenulls=True).over(over_days).alias(f"_handed_{v}") for v in values))
    found = days.withColumns({f"{v}_before": F.last(v, ignorenulls=True).over(in_day) for v in values}).join(handed, key)
    return found.withColumns({f"{v}_before": F.coalesce(f"{v}_before", f"_handed_{v}") for v in values}).drop(
        "_day", *(f"_handed_{v}" for v in values))


def running_sum(rows: DataFrame, group: Sequence[str], at: str, value: str, to: str) -> DataFrame:
    """Adds ``to``: the sum of ``value`` over the group's rows up to this one."""
    days, key = _days(rows, group, at)
    in_day = Window.partitionBy(*key).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    over_days = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    handed = days.groupBy(*key).agg(F.sum(value).alias("_sum")).select(
        *key, F.coalesce(F.sum("_sum").over(over_days), F.lit(0)).alias("_handed"))
    return days.withColumn(to, F.sum(value).over(in_day)).join(handed, key).withColumn(
        to, F.col(to) + F.col("_handed")).drop("_day", "_handed")


def next_time(rows: DataFrame, group: Sequence[str], at: str, to: str) -> DataFrame:
    """Adds ``to``: the time of the group's next row, null for its last."""
    days, key = _days(rows, group, at)
    over_days = Window.partitionBy(*group).orderBy("_day")
    handed = days.groupBy(*key).agg(F.min(at).alias("_first")).select(*key, F.lead("_first").over(over_days).alias("_handed"))
    return days.withColumn(to, F.lead(at).over(Window.partitionBy(*key).orderBy(at))).join(handed, key).withColumn(
        to, F.coalesce(to, "_handed")).drop("_day", "_handed")
