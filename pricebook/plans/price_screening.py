"""Setting aside prices far from an item's other quotes, such as slipped decimal points.

Two prices agree when both are above zero and neither is more than ``factor``
times the other. A price is suspect unless more than half of its item's quotes
agree with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.aggregates import resolve_name
from pricebook.operators.multiplicity import count_rows
from pricebook.operators.ordering import reliable_checkpoint, running_starts
from pricebook.plans.jobs import feed_records, require_new, write_quarantine
from pricebook.sources.text_sink import write_single_kv_text


def agreeing_quotes(prices: DataFrame, factor: int = 10) -> DataFrame:
    """``(item_id, price, quotes, agreeing)`` per distinct price of ``prices (item_id, price)``.

    The prices that agree with one lie between a lowest and a highest value. Both
    ends are put in order among all prices, where the running count of quotes at
    one end less that at the other is the answer: no price meets another, and a
    hot item is spread over tasks.
    """
    counted = reliable_checkpoint(count_rows(prices.select("item_id", "price"), ["item_id", "price"]))
    exact = F.col("price").cast("decimal(38,0)")
    least = F.expr(f"price div {factor} + CAST(price % {factor} > 0 AS BIGINT)").cast("decimal(38,0)")
    above = counted.where("price > 0")
    place = lambda rows, value, side, n: rows.select("item_id", value.alias("value"), F.lit(side).alias("side"), "price", n.alias("n"))
    none = F.lit(0).cast("bigint")
    # At equal values the lower end comes before the quotes and the upper end after them.
    points = place(above, least, 0, none).unionByName(place(counted, exact, 1, F.col("n"))).unionByName(
        place(above, (exact * factor).cast("decimal(38,0)"), 2, none))
    placed = running_starts(points, ["item_id", "value", "side", "price"], "n")
    end = lambda side: F.max(F.when(F.col("side") == side, F.col("_start")))
    agreeing = placed.groupBy("item_id", "price").agg(F.coalesce(end(2) - end(0), none).alias("agreeing"))
    quotes = counted.groupBy("item_id").agg(F.sum("n").alias("quotes"))
    return agreeing.join(quotes, "item_id").select("item_id", "price", "quotes", "agreeing")


def price_screening_job(lines: DataFrame, output: str | None = None, suspects: str | None = None, quarantine: str | None = None,
                        factor: int = 10, marker: str = "price") -> DataFrame:
    """``(item_id, name, price, quotes, agreeing, suspect)`` per distinct price of the feed.

    The prices that are not suspect are written as the distinct report, one sorted
    text file; suspect ones and invalid lines go to tables of their own. An output
    that exists is left untouched and fails the job.
    """
    require_new(lines.sparkSession, output, suspects, quarantine)
    records = feed_records(lines, 64, marker)
    verdicts = agreeing_quotes(records.prices, factor).join(resolve_name(records.names), "item_id", "left")
    screened = reliable_checkpoint(verdicts.select(
        "item_id", "name", "price", "quotes", "agreeing", (F.col("agreeing") * 2 <= F.col("quotes")).alias("suspect")))
    if quarantine:
        write_quarantine(records.quarantine, quarantine)
    if suspects:
        screened.where("suspect").write.mode("errorifexists").parquet(suspects)
    if output:
        write_single_kv_text(screened.where("NOT suspect"), output, ["item_id", "price"], "name", "price")
    return screened
