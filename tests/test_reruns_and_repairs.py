"""Re-run checks, the catalogue load and the feed repair, on small feeds made up for the tests."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest

from pricebook.plans import catalogue_jobs, jobs, reports, rerun_checks
from pricebook.sources.feed import read_text_feed

DAY = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)


def feed(spark, files):
    """``files``: (path, hours after the first day began, lines)."""
    rows = []
    for path, hours, lines in files:
        offset = 0
        for line in lines:
            rows.append((path, offset, line, DAY + datetime.timedelta(hours=hours)))
            offset += len(line.encode()) + 1
    return spark.createDataFrame(rows, "source_path STRING, line_offset BIGINT, line STRING, landed_at TIMESTAMP")


FILES = [
    ("/f/batch=1/names/a", 0, ["lamp 1", "desk 2", "vase 4"]),
    ("/f/batch=1/prices/a", 1, ["1 5", "1 5", "2 7", "3 9", "9999999999 4"]),
    ("/f/batch=1/prices/b", 30, ["1 5", "1 6", "2 -4", "4 007"]),
    ("/f/batch=1/names/b", 40, ["lantern 1", "bowl 3", "bad line"]),
    ("/f/batch=1/names/_c", 50, ["zebra 1"]),
    ("/f/names/late-without-batch", 90, ["table 2"]),
    ("/f/batch=1/names/c", 99, ["lamp 1"]),
]
REPORTS = {
    "distinct_price_report_job": (jobs.distinct_price_report_job, "name", "price"),
    "full_price_report_job": (jobs.full_price_report_job, "name", "price"),
    "full_price_report_exact_job": (jobs.full_price_report_exact_job, "label", "payload"),
}


def test_late_files_change_what_a_rerun_changes(spark):
    want = {}
    for late in ("/f/batch=1/prices/b", "/f/batch=1/names/b", "/f/batch=1/names/c"):
        landed = next(hours for path, hours, _ in FILES if path == late)
        earlier = [f for f in FILES if f[1] < landed]
        for report, (job, label, value) in REPORTS.items():
            before, after = (
                Counter((r.item_id, r[label], str(r[value])) for r in job(feed(spark, part)).collect())
                for part in (earlier, earlier + [f for f in FILES if f[0] == late])
            )
            after.subtract(before)
            want |= {(late, report, *row): n for row, n in after.items() if n}
    got = {tuple(r)[:-1]: r.change for r in rerun_checks.late_file_report(feed(spark, FILES)).collect()}
    assert got == want and want


def test_upgrade_check_lists_lost_prices_and_stray_names(spark):
    got = {r.item_id: tuple(r)[1:] for r in rerun_checks.report_upgrade_check(feed(spark, FILES)).collect()}
    assert got == {
        1: ("lantern", "namelantern", 2, 6, [], ["lamp", "lamp"]),
        2: ("table", "-4", 2, 3, [-4], ["desk", "table"]),
        3: ("bowl", "namebowl", 1, 1, [], []),
        4: ("vase", "namevase", 1, 1, [], []),
        9999999999: (None, None, 1, 0, [4], []),
    }


def test_copies_that_lost_or_changed_lines_are_not_identical(spark):
    once = [("/f/a", 0, ["x 1", "y 2"]), ("/f/b", 0, ["x 1", "y 2"]), ("/f/c", 0, ["x 1", "y 2"]), ("/f/d", 0, ["x 1"])]
    again = [("/f/a", 1, ["x 1", "y 2"]), ("/f/b", 1, ["x 1"]), ("/f/c", 1, ["x 1", "Y 2"])]
    got = {tuple(r) for r in rerun_checks.feed_copy_audit(feed(spark, once + again)).collect()}
    assert got == {("/f/a", 2, 2, 0, True), ("/f/b", 2, 2, 1, False), ("/f/c", 2, 2, 1, False)}


def test_summary_of_even_and_odd_numbers_of_prices(spark):
    names = spark.createDataFrame([(1, "lamp"), (1, "desk")], "item_id BIGINT, name STRING")
    prices = [(1, 9), (1, 2), (1, 2), (1, 9), (1, 4), (1, 5), (2, -3), (2, 8), (2, 8), (3, None)]
    got = {tuple(r) for r in reports.item_price_summary(
        names, spark.createDataFrame(prices, "item_id BIGINT, price BIGINT")).collect()}
    assert got == {(1, "lamp", 6, 4, 2, 4.5, 9, 2), (2, None, 3, 2, -3, 8.0, 8, 8)}


def test_second_load_adds_nothing_and_reports_cover_the_feed(spark, scratch_dir):
    names = spark.createDataFrame([(1, "lamp"), (1, "lamp"), (7, None)], "item_id BIGINT, name STRING")
    prices = spark.createDataFrame([(1, 5, "05"), (8, None, None)], "item_id BIGINT, price BIGINT, price_text STRING")
    lines = feed(spark, FILES)
    first = os.path.join(scratch_dir, "first")
    added = catalogue_jobs.catalog_load_job(lines, names, prices, first)
    assert {(r.item_id, r.name) for r in added.where("kind = 'name'").collect()} == {
        (2, "desk"), (4, "vase"), (1, "lantern"), (3, "bowl"), (2, "table")}
    new_names, new_prices = (spark.read.parquet(f"{first}/{t}.parquet") for t in ("item_names", "item_prices"))
    assert new_names.count() == 3 + 5
    assert catalogue_jobs.catalog_load_job(lines, new_names, new_prices, os.path.join(scratch_dir, "second")).count() == 0
    covered = {(r.item_id, r.price) for r in reports.distinct_price_report(new_names, new_prices).collect()}
    assert {(r.item_id, r.price) for r in jobs.distinct_price_report_job(lines).collect()} <= covered


def test_repaired_feed_passes_a_strict_report(spark, scratch_dir):
    lines = feed(spark, [
        ("/f/prices/really-names", 0, ["lamp 1", " desk\t 2 ", "Kanne٣ ٣", "no-id"]),
        ("/f/names/really-numbers", 0, ["1 5", "2  7", "١ 𝟗 x٣", "3 9", "4 1", "5 1", "x y"]),
    ])
    output = os.path.join(scratch_dir, "feed")
    got = {r.line: (r.kind, r.clean) for r in catalogue_jobs.feed_repair_job(lines, output).collect()}
    assert got == {
        "lamp 1": ("name", "lamp 1"), " desk\t 2 ": ("name", "desk 2"), "Kanne٣ ٣": ("name", "Kanne٣ 3"),
        "no-id": ("name", None), "1 5": ("price", "1 5"), "2  7": ("price", "2 7"),
        "١ 𝟗 x٣": ("price", "1 9 x٣"), "3 9": ("price", "3 9"), "4 1": ("price", "4 1"), "5 1": ("price", "5 1"), "x y": ("price", None),
    }
    report = jobs.distinct_price_report_job(read_text_feed(spark, output, recursive=True), strict=True)
    assert {tuple(r) for r in report.collect()} == {
        (1, "lamp", 5), (1, "lamp", 9), (2, "desk", 7), (3, "Kanne٣", 9), (4, None, 1), (5, None, 1)}
    with pytest.raises(FileExistsError):
        catalogue_jobs.feed_repair_job(lines, output)
    with pytest.raises(ValueError):
        catalogue_jobs.feed_repair_job(lines, os.path.join(scratch_dir, "prices-2"))
