"""Reports and operators against brute-force Python on random small tables.

Tables are drawn with nulls, repeated rows, negative and large values and a
hot item. Small chunk sizes and several partitions force the chunked,
range-partitioned paths that large inputs take.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricebook.operators import joins, ordering
from pricebook.operators.records import tagged_union
from pricebook.plans import reports

NAMES = st.sampled_from(["pen", "Pen", "pen ", "é", "é", "", "name", "z" * 50, None])
IDS = st.one_of(st.just(7), st.integers(min_value=-3, max_value=6))
PRICES = st.one_of(st.none(), st.integers(min_value=-3, max_value=9), st.just(2**40), st.just(-2))

NAME_ROWS = st.lists(st.tuples(IDS, NAMES), max_size=12)
PRICE_ROWS = st.lists(st.tuples(IDS, PRICES), min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, name_rows, price_rows):
    names = spark.createDataFrame(name_rows, "item_id BIGINT, name STRING")
    prices = spark.createDataFrame(
        [(i, p, None if p is None else str(p)) for i, p in price_rows],
        "item_id BIGINT, price BIGINT, price_text STRING",
    )
    return names, prices


def chosen_names(name_rows):
    best = {}
    for i, n in name_rows:
        if n is not None and (i not in best or n > best[i]):
            best[i] = n
    return best


def test_distinct_report_matches_brute_force(spark):
    @SETTINGS
    @given(NAME_ROWS, PRICE_ROWS)
    def check(name_rows, price_rows):
        names, prices = frames(spark, name_rows, price_rows)
        got = [tuple(r) for r in reports.distinct_price_report(names, prices).collect()]
        best = chosen_names(name_rows)
        keys = sorted({(i, p) for i, p in price_rows if p is not None})
        assert got == [(i, best.get(i), p) for i, p in keys]

    check()


def test_full_report_matches_brute_force_in_both_spreads(spark):
    @SETTINGS
    @given(NAME_ROWS, PRICE_ROWS, st.sampled_from([1, 3]), st.integers(2, 3))
    def check(name_rows, price_rows, spread, shards):
        names, prices = frames(spark, name_rows, price_rows)
        df = reports.full_price_report(names, prices, shards, spread, chunk_rows=2)
        got = [tuple(r) for r in df.collect()]
        best = chosen_names(name_rows)
        want = sorted(
            (i % shards, i, best[i], p) for i, p in price_rows if p is not None and i in best
        )
        assert got == want

    check()


def exact_rows(name_rows, price_rows):
    records = defaultdict(list)
    for i, n in name_rows:
        if n is not None:
            records[i].append((-1, "name" + n))
    for i, p in price_rows:
        if p is not None:
            records[i].append((p, str(p)))
    rows = []
    for i, recs in records.items():
        recs.sort(key=lambda r: r[1], reverse=True)
        recs.sort(key=lambda r: r[0])
        label = recs[0][1]
        rows.extend((i % 2, i, label, sort_key, payload) for sort_key, payload in recs[1:])
    return rows


def test_exact_report_matches_brute_force(spark):
    @SETTINGS
    @given(NAME_ROWS, PRICE_ROWS)
    def check(name_rows, price_rows):
        names, prices = frames(spark, name_rows, price_rows)
        df = reports.full_price_report_exact(names, prices, chunk_rows=2)
        got = [tuple(r) for r in df.collect()]
        want = exact_rows(name_rows, price_rows)
        assert Counter(got) == Counter((s, i, lab, pay) for s, i, lab, _, pay in want)
        # Inside a shard rows ascend by item, then sort key (payload descending).
        order = {}
        for s, i, lab, k, pay in want:
            order.setdefault((s, i, pay), k)
        keys = [(s, i, order[(s, i, pay)]) for s, i, _, pay in got]
        assert keys == sorted(keys)

    check()


def test_positions_in_total_and_item_order(spark):
    @SETTINGS
    @given(PRICE_ROWS, st.integers(1, 3), st.integers(1, 5))
    def check(price_rows, chunk_rows, parts):
        _, prices = frames(spark, [], price_rows)
        want = sorted((i, p) for i, p in price_rows if p is not None)
        got = [tuple(r) for r in ordering.global_sort(prices, chunk_rows, parts).collect()]
        assert got == [(pos, i, p) for pos, (i, p) in enumerate(want)]

        seen = defaultdict(int)
        expected = []
        for i, p in want:
            expected.append((i, seen[i], p))
            seen[i] += 1
        got = [tuple(r) for r in ordering.secondary_sort(prices, chunk_rows, parts).collect()]
        assert got == expected

    check()


def test_joins_and_cogroup_match_brute_force(spark):
    @SETTINGS
    @given(NAME_ROWS, PRICE_ROWS)
    def check(name_rows, price_rows):
        names, prices = frames(spark, name_rows, price_rows)
        nm = [(i, n) for i, n in name_rows if n is not None]
        pr = [(i, p) for i, p in price_rows if p is not None]
        inner = Counter((i, n, p) for i, p in pr for j, n in nm if i == j)
        orphans = Counter((i, None, p) for i, p in pr if all(j != i for j, _ in nm))
        assert Counter(tuple(r) for r in joins.join_one_to_many(prices, names).collect()) == inner
        assert Counter(tuple(r) for r in joins.join_keep_orphans(prices, names).collect()) == inner + orphans
        ids = {i for i, _ in nm} | {i for i, _ in pr}
        want = {
            i: (sorted(n for j, n in nm if j == i), sorted(p for j, p in pr if j == i)) for i in ids
        }
        got = {r.item_id: (list(r.names), list(r.prices)) for r in joins.cogroup_items(names, prices).collect()}
        assert got == want

    check()


def test_modulo_shards_land_in_their_partitions(spark):
    @SETTINGS
    @given(PRICE_ROWS, st.integers(1, 4), st.integers(1, 3))
    def check(price_rows, shards, spread):
        _, prices = frames(spark, [], price_rows)
        df = ordering.shard_by_modulo(prices, shards, spread, chunk_rows=2)
        placed = df.rdd.mapPartitionsWithIndex(lambda k, rows: [(k, tuple(r)) for r in rows]).collect()
        assert all(k // spread == row[0] for k, row in placed)
        want = Counter((i % shards, i, p) for i, p in price_rows if p is not None)
        assert Counter(row for _, row in placed) == want

    check()


def test_running_starts_match_brute_force(spark):
    @SETTINGS
    @given(st.dictionaries(st.tuples(IDS, st.integers(min_value=-5, max_value=5)),
                           st.integers(min_value=0, max_value=9), min_size=1, max_size=40))
    def check(weights):
        rows = spark.createDataFrame(
            [(g, k, w) for (g, k), w in weights.items()], "g BIGINT, k BIGINT, w BIGINT"
        )
        got = {
            (r.g, r.k): (r._start, r._group_start)
            for r in ordering.running_starts(rows, ["g", "k"], "w", 4, restart_by="g").collect()
        }
        order = sorted(weights)
        want = {}
        for key in order:
            before = sum(weights[o] for o in order if o < key)
            group_before = sum(weights[o] for o in order if o < (key[0], -10**9))
            want[key] = (before, group_before)
        assert got == want

    check()
