"""Low, middle and high prices of any range of days, from stored daily summaries.

Each item's prices of a day are kept as one small quantile sketch. Sketches of
several days merge into that of the whole range, so a question about a year reads
one row per item and day and never the feed.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.records import parse_prices
from pricebook.plans.jobs import once_per_line, validated_feed

#: Up to so many prices are kept as they are; beyond, ranks are off by about 0.3 %, and by less than 1 % all but always.
SKETCH_SIZE = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def daily_price_summaries(lines: DataFrame, marker: str = "price") -> DataFrame:
    """``(item_id, day, prices, sketch)``: every item's valid price lines of a UTC day, copies counted once."""
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(landed_at) / 86400000000D) AS INT))")
    prices = once_per_line(parse_prices(validated_feed(lines, marker, dedupe_copies=False), 64, marker, keep=["landed_at"]))
    return prices.groupBy("item_id", day.alias("day")).agg(
        F.count("*").alias("prices"), F.kll_sketch_agg_bigint("price", SKETCH_SIZE).alias("sketch"))


def price_quantiles(summaries: DataFrame, ranges: Sequence[tuple[datetime.date, datetime.date]] | None = None) -> DataFrame:
    """``(first_day, last_day, item_id, prices, p10, p50, p90)`` per range of days and item with a price in it.

    ``ranges`` defaults to every calendar month of which there is a summary.
    """
    if ranges is None:
        asked = summaries.select(F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day")).distinct()
    else:
        asked = summaries.sparkSession.createDataFrame(list(ranges), "first_day DATE, last_day DATE").where("first_day <= last_day")
    days = asked.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = summaries.join(days, "day").groupBy("first_day", "last_day", "item_id").agg(
        F.sum("prices").alias("prices"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("first_day", "last_day", "item_id", "prices", *(
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))
