"""Prices over time against plain Python on made-up feed lines.

The lines are made up for the test: one item reprices in most files over several
days, others follow it or not, files land together, and a file comes twice.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pricebook.plans import price_changes as changes
from pricebook.sources.feed import STRETCH, copies_together

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "source_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP"


def feed_rows() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for f in range(60):
        at = T0 + dt.timedelta(hours=2 * (f - f % 3 // 2))
        texts = [f"7 {rng.randint(1, 4)}", f"8 {rng.randint(1, 4)}", f"7 {rng.randint(1, 4)}"]
        texts += [f"{item} {f // 4}" for item in (20, 21, 22)] if f % 4 == 0 else []
        texts += [f"22 {f}"] if f == 50 else []
        rows += [(f"/feed/prices/{f:03d}", 10 * i, text, at) for i, text in enumerate(texts)]
        if f % 7 == 0:
            rows.append((f"/feed/names/{f:03d}", 0, f"name{f // 14} 7", at))
    rows += [(p, o, line, at + dt.timedelta(days=30)) for p, o, line, at in rows if p.endswith("/003")]
    rows += [("/feed/names/n", 0, "unpriced 99", T0), ("/feed/prices/_x", 0, "7 1000", T0), ("/feed/prices/y", 0, "7 1.5", T0)]
    return rows


def states() -> dict[int, list[tuple]]:
    """Per item, the price and name after each landing."""
    first: dict[tuple, tuple] = {}
    for path, offset, line, at in feed_rows():
        if "/_" not in path and "." not in line:
            first[path, offset] = min(first.get((path, offset), (at, line)), (at, line))
    landed = defaultdict(lambda: defaultdict(dict))
    for (path, offset), (at, line) in sorted(first.items()):
        a, b = line.split(" ")
        if "price" in path:
            landed[int(a)][at]["price"] = int(b)
        else:
            landed[int(b)][at]["name"] = a
    out = {}
    for item, times in landed.items():
        price = name = None
        out[item] = []
        for at in sorted(times):
            price, name = times[at].get("price", price), times[at].get("name", name)
            out[item].append((at, price, name))
    return out


def price_moves() -> dict[int, list[tuple]]:
    out = {}
    for item, known in states().items():
        priced = [(at, p) for at, p, _ in known if p is not None]
        out[item] = [(at, p, q) for (_, p), (at, q) in zip(priced, priced[1:]) if p != q]
    return out


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(feed_rows(), SCHEMA)


def test_periods_and_look_up(spark, lines):
    want = []
    for item, known in states().items():
        starts, last = [], None
        for at, price, name in known:
            if price is not None and (price, name) != last:
                starts.append((at, price, name))
                last = (price, name)
        ends = [at for at, _, _ in starts[1:]] + [None]
        want += [(item, name, price, at, end) for (at, price, name), end in zip(starts, ends)]
    periods = changes.price_periods(lines)
    key = lambda r: (r[0], r[3])
    assert sorted(map(tuple, periods.collect()), key=key) == sorted(want, key=key)

    moments = [(item, T0 + dt.timedelta(hours=h)) for item in (7, 20, 99, 1) for h in range(-1, 130, 1)] * 2 + [(None, T0), (7, None)]
    asked = spark.createDataFrame(moments, "item_id BIGINT, moment TIMESTAMP")
    answers = changes.look_up(periods, asked).collect()
    assert len(answers) == len(moments)
    for item, moment, name, price in answers:
        found = [(n, p) for i, n, p, a, b in want if i == item and moment and a <= moment and (b is None or moment < b)]
        assert [(name, price)] == (found or [(None, None)])


def test_longest_runs(lines):
    want = set()
    for item, moves in price_moves().items():
        runs = []
        for at, p, q in moves:
            if runs and (runs[-1][-1][2] > runs[-1][-1][1]) == (q > p):
                runs[-1].append((at, p, q))
            else:
                runs.append([(at, p, q)])
        for rising in (True, False):
            mine = [r for r in runs if (r[0][2] > r[0][1]) == rising]
            if mine:
                r = max(mine, key=len)
                want.add((item, "rising" if rising else "falling", len(r), r[0][1], r[-1][2], r[0][0], r[-1][0]))
    assert set(map(tuple, changes.price_runs(lines).collect())) == want


@pytest.mark.parametrize("times, share", [(3, 0.5), (1, 0.2), (10, 0.9)])
def test_items_repriced_together(lines, times, share):
    moments = {item: {at for at, _, _ in moves} for item, moves in price_moves().items()}
    want = set()
    for a, b in combinations(sorted(moments), 2):
        both, either = len(moments[a] & moments[b]), len(moments[a] | moments[b])
        if both >= times and both >= share * either:
            want.add((a, b, both, either))
    assert want
    assert sorted(map(tuple, changes.repriced_together(lines, times, share).collect())) == sorted(want)


def test_items_repriced_by_the_same_deliveries(spark, capsys):
    """Every item shares moments with every other: they are compared in blocks, and no pair becomes a row before it counts."""
    rng = random.Random(3)
    moments = {item: set(rng.sample(range(1, 40), rng.randint(2, 30))) for item in range(120)}
    rows = [(f"/prices/{at}", item * 100, f"{item} {at + 1}", T0 + dt.timedelta(hours=at)) for item in moments for at in {0, *moments[item]}]
    together = changes.repriced_together(spark.createDataFrame(rows, SCHEMA), block_sets=25, block_moments=400)
    want = set()
    for a, b in combinations(sorted(moments), 2):
        both, either = len(moments[a] & moments[b]), len(moments[a] | moments[b])
        if both >= 3 and both >= 0.5 * either:
            want.add((a, b, both, either))
    assert len(want) > 100
    assert sorted(map(tuple, together.collect())) == sorted(want)
    together.explain()
    assert "[moment#" not in capsys.readouterr().out


@pytest.mark.parametrize("pause", [60, 120, 240])
def test_bursts_of_deliveries(lines, pause):
    files, offsets = {}, defaultdict(set)
    for path, offset, _, at in feed_rows():
        if "/_" not in path:
            files[path] = min(files.get(path, at), at)
            offsets[path].add(offset)
    bursts = []
    for at, path in sorted((at, path) for path, at in files.items()):
        if not bursts or at - bursts[-1][1] >= dt.timedelta(minutes=pause):
            bursts.append([at, at, 0, 0])
        bursts[-1][1:] = [at, bursts[-1][2] + 1, bursts[-1][3] + len(offsets[path])]
    want = [(*b, n[0] if n else None) for b, n in zip(bursts, [*bursts[1:], None])]
    assert sorted(map(tuple, changes.delivery_gaps(lines, pause).collect())) == want


def test_an_empty_feed(spark):
    none = spark.createDataFrame([], SCHEMA)
    for of in (changes.price_periods, changes.price_runs, changes.repriced_together, changes.delivery_gaps):
        assert of(none).count() == 0


def test_lines_about_an_item_meet_before_they_are_grouped(spark):
    """Near each other in a file they are merged by one task; a hot item's far lines are spread."""
    def tasks(step: int) -> int:
        rows = [("/prices/a", step * i, 7, T0) for i in range(300)]
        placed = copies_together(spark.createDataFrame(rows, "source_path STRING, line_offset BIGINT, item_id BIGINT, landed_at TIMESTAMP"), "item_id")
        return placed.select(F.spark_partition_id()).distinct().count()

    assert tasks(4) == 1
    assert tasks(STRETCH) > 50


def test_each_line_without_an_offset_counts(spark):
    texts = ["7 1", "7 2", "7 1", "7 2", "7 x", "", None]
    rows = [("/prices/a", None, text, T0 + dt.timedelta(hours=i)) for i, text in enumerate(texts)]
    rows += [("/prices/b", 0, "7 5", T0 + dt.timedelta(hours=i)) for i in (9, 8, 8, 30)]
    moves = changes.price_changes(spark.createDataFrame(rows, SCHEMA)).orderBy("at").collect()
    assert [(r.price_before, r.price) for r in moves] == [(1, 2), (2, 1), (1, 2), (2, 5)]
    assert moves[-1]["at"] == T0 + dt.timedelta(hours=8)
