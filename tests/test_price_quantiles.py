"""Quantiles from daily summaries, and the screening of prices, on made-up feed lines."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from pricebook.plans.price_quantiles import daily_price_summaries, price_quantiles
from pricebook.plans.price_screening import agreeing_quotes, price_screening_job
from tests.helpers import read_part_files

SCHEMA = "source_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP"
T0 = dt.datetime(2026, 1, 30)


def test_quantiles_of_any_range_keep_their_bound(spark, scratch_dir):
    rng = random.Random(4)
    rows, prices = [], defaultdict(list)
    for day in range(4):
        for i in range(12_000):
            item, price = (1, int(rng.lognormvariate(6, 2))) if i % 4 else (rng.randint(2, 5), rng.randint(-3, 3))
            rows.append((f"/feed/price/{day}", i, f"{item} {price}", T0 + dt.timedelta(days=day)))
            prices[day, item].append(price)
    rows += rows[:100] + [("/feed/price/0", 999_999, "1 x", T0)]
    path = os.path.join(scratch_dir, "days")
    daily_price_summaries(spark.createDataFrame(rows, SCHEMA)).write.parquet(path)
    ranges = [(T0.date() + dt.timedelta(days=a), T0.date() + dt.timedelta(days=b)) for a, b in ((0, 3), (1, 2), (2, 2), (9, 10))]
    for asked, spans in ((ranges, [(0, 3), (1, 2), (2, 2)]), (None, [(0, 1), (2, 3)])):
        found = price_quantiles(spark.read.parquet(path), asked).collect()
        assert len(found) == 5 * len(spans)
        for first, last, item, n, *values in found:
            inside = [p for (day, i), ps in prices.items() if i == item and first <= (T0 + dt.timedelta(days=day)).date() <= last for p in ps]
            assert n == len(inside)
            for q, v in zip((0.1, 0.5, 0.9), values):
                assert v in inside
                assert sum(p < v for p in inside) <= (q + 0.01) * n
                assert sum(p <= v for p in inside) >= (q - 0.01) * n


@pytest.mark.parametrize("factor", [1, 3, 10])
def test_agreeing_quotes_equal_all_pairs(spark, factor):
    rng = random.Random(factor)
    rows = [(rng.randint(1, 3), rng.choice([rng.randint(-5, 40), rng.randint(1, 4000), 10 ** rng.randint(0, 5)])) for _ in range(400)]
    rows += [(9, 2**63 - 1), (9, 2**63 - 1), (9, (2**63 - 1) // 10), (9, -(2**63))]
    want = set()
    for item, price in set(rows):
        quotes = [p for i, p in rows if i == item]
        agreeing = sum(price > 0 and p > 0 and p <= factor * price and price <= factor * p for p in quotes)
        want.add((item, price, len(quotes), agreeing))
    assert set(map(tuple, agreeing_quotes(spark.createDataFrame(rows, "item_id BIGINT, price BIGINT"), factor).collect())) == want


def test_screening_writes_sound_prices_only(spark, scratch_dir):
    texts = ["1 100", "1 110", "1 11000", "2 5", "3 -4", "4 x"]
    rows = [("/feed/price/a", i, t, T0) for i, t in enumerate(texts)] + [("/feed/names/a", 0, "pen 1", T0)]
    report, suspects, refused = (os.path.join(scratch_dir, d) for d in ("report", "suspects", "refused"))
    lines = spark.createDataFrame(rows, SCHEMA)
    screened = price_screening_job(lines, report, suspects, refused)
    assert screened.count() == 5
    assert read_part_files(report) == ["pen\t100", "pen\t110", "5"]
    assert {(r.item_id, r.price) for r in spark.read.parquet(suspects).collect()} == {(1, 11000), (3, -4)}
    assert spark.read.parquet(refused).count() == 1
    with pytest.raises(FileExistsError):
        price_screening_job(lines, report)
