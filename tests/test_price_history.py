"""Price history and late files against brute-force answers over made-up feed lines.

The feed rows are made up for the test: one hot item reprices in every file
over 40 landings and repeats old prices, two prices first appear at the same
landing, a file is logged twice, and a bad line and a hidden file must not
count.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pricebook.plans.audits import item_price_history, late_files

HOT = 7
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def feed_rows() -> list[tuple]:
    rows = []
    for f in range(40):
        path = f"/feed/batch={f:03d}/prices/part-{f:05d}"
        at = T0 + dt.timedelta(minutes=f)
        lines = [f"{HOT} {f}", f"{HOT} {f % 5}", f"{HOT} 0{f % 3}", f"{100 + f % 4} {f % 2}"]
        for offset, line in enumerate(lines):
            rows.append((path, offset * 10, line, at))
    # A file logged twice, its copies identical.
    again = "/feed/batch=000/prices/part-00000"
    rows += [r for r in rows if r[0] == again]
    # Two new prices for one item at the same landing.
    late = T0 + dt.timedelta(hours=5)
    rows += [("/feed/batch=999/prices/part-late", 0, "9 -3", late),
             ("/feed/batch=999/prices/part-late", 5, "9 +12", late)]
    # A bad line, a hidden copy and a name line must not count.
    rows += [("/feed/batch=999/prices/part-late", 11, "9 1.5", late),
             ("/feed/batch=999/prices/_part-late._COPYING_", 0, "9 77", T0),
             ("/feed/batch=999/names/part-n", 0, "widget 9", T0)]
    return rows


def brute_force(rows) -> set[tuple]:
    first = {}
    for path, _, line, at in rows:
        if "price" not in path or path.rsplit("/", 1)[1][:1] in "_.":
            continue
        parts = line.split(" ")
        try:
            item, price = int(parts[0]), int(parts[1])
        except ValueError:
            continue
        key = (item, price)
        first[key] = min(first.get(key, at), at)
    by_item = defaultdict(list)
    for (item, price), at in first.items():
        by_item[item].append(at)
    return {
        (item, price, at, sum(1 for other in by_item[item] if other <= at))
        for (item, price), at in first.items()
    }


def test_history_matches_brute_force(spark):
    rows = feed_rows()
    lines = spark.createDataFrame(
        rows, "source_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP"
    )
    got = {tuple(r) for r in item_price_history(lines, num_partitions=5).collect()}
    want = brute_force(rows)
    assert len(got) == len(want)
    assert {(i, p, a.replace(tzinfo=None), k) for i, p, a, k in got} == {
        (i, p, a.astimezone(dt.timezone.utc).replace(tzinfo=None), k) for i, p, a, k in want
    }
    # The hot item's set only grows, and ends at its number of distinct prices.
    hot = sorted((a, k) for i, _, a, k in got if i == HOT)
    assert [k for _, k in hot] == sorted(k for _, k in hot)
    assert hot[-1][1] == len({p for i, p, _, _ in got if i == HOT})


def test_late_files_edges(spark):
    day = dt.timedelta(hours=24)
    # Made up for the test: one batch with files at the start, exactly a day
    # later, a microsecond past a day, a hidden late copy and a file outside
    # any batch folder.
    rows = [
        ("/feed/batch=7/prices/part-0", 0, "1 5", T0),
        ("/feed/batch=7/prices/part-0", 4, "1 6", T0),
        ("/feed/batch=7/names/part-1", 0, "a 1", T0 + day),
        ("/feed/batch=7/prices/part-2", 0, "1 7", T0 + day + dt.timedelta(microseconds=1)),
        ("/feed/batch=7/prices/part-2", 0, "1 7", T0 + day + dt.timedelta(microseconds=1)),
        ("/feed/batch=7/prices/part-2", 4, "1 8", T0 + day + dt.timedelta(microseconds=1)),
        ("/feed/batch=7/prices/_part-3._COPYING_", 0, "1 9", T0 + 3 * day),
        ("/feed/loose/prices/part-4", 0, "1 9", T0 + 3 * day),
    ]
    lines = spark.createDataFrame(rows, "source_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP")
    got = late_files(lines).collect()
    assert [(r.source_path, r.batch, r.kind, r.lines) for r in got] == [
        ("/feed/batch=7/prices/part-2", "7", "price", 2)
    ]
    assert got[0].late_by == day + dt.timedelta(microseconds=1)


def test_late_files_counts_lines_without_offsets(spark):
    day = dt.timedelta(hours=24)
    # Made up for the test: lines as a text reader gives them, with no offsets.
    rows = [
        ("/feed/batch=1/prices/part-0", None, "1 5", T0),
        ("/feed/batch=1/prices/part-9", None, "1 6", T0 + 2 * day),
        ("/feed/batch=1/prices/part-9", None, "1 7", T0 + 2 * day),
        ("/feed/batch=1/prices/part-9", None, "1 7", T0 + 2 * day),
    ]
    lines = spark.createDataFrame(rows, "source_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP")
    got = late_files(lines).collect()
    assert [(r.source_path, r.lines) for r in got] == [("/feed/batch=1/prices/part-9", 3)]
