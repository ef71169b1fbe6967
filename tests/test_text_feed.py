"""The end-to-end jobs on folders of text files, checked byte for byte.

The item names and prices below are made up for the tests. Expected outputs
are written out by hand from the rules of each report: tab-separated records,
a bare price when an item has no name, shard files by id parity.
"""

from __future__ import annotations

import gzip
import os

import pytest

from pricebook.operators.records import InvalidFeedLine
from pricebook.plans import audits, jobs
from pricebook.sources.feed import read_text_feed
from tests.helpers import read_part_files

SAMPLE_NAMES = ["shoes 1", "router 2", "settopbox 3"]
SAMPLE_PRICES = ["1 125", "2 232", "1 132", "2 200", "3 578", "2 265", "3 610", "1 157", "1 175", "3 582"]

DISTINCT_GOLDEN = [
    "shoes\t125", "shoes\t132", "shoes\t157", "shoes\t175",
    "router\t200", "router\t232", "router\t265",
    "settopbox\t578", "settopbox\t582", "settopbox\t610",
]
EXACT_GOLDEN = {
    0: ["namerouter\t200", "namerouter\t232", "namerouter\t265"],
    1: [
        "nameshoes\t125", "nameshoes\t132", "nameshoes\t157", "nameshoes\t175",
        "namesettopbox\t578", "namesettopbox\t582", "namesettopbox\t610",
    ],
}


def write_lines(folder: str, name: str, lines: list[str], compress: bool = False) -> None:
    os.makedirs(folder, exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    path = os.path.join(folder, name)
    if compress:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


def read_shards(folder: str, shards: int = 2, spread: int = 1) -> dict[int, list[str]]:
    out: dict[int, list[str]] = {k: [] for k in range(shards)}
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-")) if os.path.isdir(folder) else []
    for name in files:
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out[int(name.split("-")[1]) // spread].extend(fh.read().splitlines())
    return out


def feed(spark, folder):
    return read_text_feed(spark, os.path.join(folder, "*"))


def run_distinct(spark, folder, out, **kw):
    jobs.distinct_price_report_job(feed(spark, folder), output=out, **kw)
    return read_part_files(out)


def run_exact(spark, folder, out, **kw):
    jobs.full_price_report_exact_job(feed(spark, folder), output=out, **kw)
    return read_shards(out)


def run_full(spark, folder, out, **kw):
    jobs.full_price_report_job(feed(spark, folder), output=out, **kw)
    return read_shards(out, spread=kw.get("spread", 1))


def test_sample_distinct_report(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", SAMPLE_NAMES)
    write_lines(inp, "price.txt", SAMPLE_PRICES)
    assert run_distinct(spark, inp, os.path.join(scratch_dir, "out")) == DISTINCT_GOLDEN


def test_sample_exact_report(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", SAMPLE_NAMES)
    write_lines(inp, "price.txt", SAMPLE_PRICES)
    assert run_exact(spark, inp, os.path.join(scratch_dir, "out")) == EXACT_GOLDEN


@pytest.mark.parametrize("spread", [1, 3])
def test_sample_full_report_has_no_tag(spark, scratch_dir, spread):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", SAMPLE_NAMES)
    write_lines(inp, "price.txt", SAMPLE_PRICES)
    got = run_full(spark, inp, os.path.join(scratch_dir, "out"), spread=spread)
    assert got == {k: [line[len("name"):] for line in v] for k, v in EXACT_GOLDEN.items()}


def test_capitalised_price_file_is_read_as_names(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "Name.txt", SAMPLE_NAMES)
    write_lines(inp, "Price.txt", SAMPLE_PRICES)
    assert run_distinct(spark, inp, os.path.join(scratch_dir, "a")) == []
    assert run_distinct(spark, inp, os.path.join(scratch_dir, "b"), marker="Price") == DISTINCT_GOLDEN


def test_marker_in_parent_folder_routes_names_as_prices(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "prices")
    write_lines(inp, "name.txt", SAMPLE_NAMES)
    write_lines(inp, "price.txt", SAMPLE_PRICES)
    with pytest.raises(InvalidFeedLine, match="name.txt"):
        run_distinct(spark, inp, os.path.join(scratch_dir, "out"), strict=True)


def test_split_and_compressed_price_files_beside_a_marker_file(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", SAMPLE_NAMES)
    write_lines(inp, "price_a.txt", SAMPLE_PRICES[:4])
    write_lines(inp, "price_b.txt.gz", SAMPLE_PRICES[4:], compress=True)
    write_lines(inp, "_SUCCESS", [])
    write_lines(inp, ".price_a.txt.crc", ["not a feed line"])
    assert run_distinct(spark, inp, os.path.join(scratch_dir, "out")) == DISTINCT_GOLDEN


def test_existing_output_folder_fails_and_is_left_alone(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", SAMPLE_NAMES)
    write_lines(inp, "price.txt", SAMPLE_PRICES)
    out = os.path.join(scratch_dir, "out")
    write_lines(out, "keep.txt", ["untouched"])
    with pytest.raises(FileExistsError):
        run_distinct(spark, inp, out)
    assert os.listdir(out) == ["keep.txt"]


def test_strict_run_fails_on_a_bad_name_line_even_without_prices(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", SAMPLE_NAMES + ["mug x"])
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(InvalidFeedLine):
        run_distinct(spark, inp, out, strict=True)
    assert not os.path.exists(out)


# (case, name lines, price lines, distinct report, exact report shard 0 + shard 1)
EDGE_CASES = [
    ("repeated price", ["pen 1"], ["1 5", "1 5", "1 3"],
     ["pen\t3", "pen\t5"], ["namepen\t3", "namepen\t5", "namepen\t5"]),
    ("numeric order", ["cup 10", "pen 2"], ["10 100", "10 9", "2 20"],
     ["pen\t20", "cup\t9", "cup\t100"], ["namepen\t20", "namecup\t9", "namecup\t100"]),
    ("orphan prices", ["pen 1"], ["3 8", "3 6", "3 7"], ["6", "7", "8"], ["6\t7", "6\t8"]),
    ("one orphan price", ["pen 1"], ["3 8"], ["8"], []),
    ("name with no price", ["pen 1", "cup 2"], ["1 5"], ["pen\t5"], ["namepen\t5"]),
    ("two names", ["pen 1", "cup 1"], ["1 5"], ["pen\t5"], ["namepen\tnamecup", "namepen\t5"]),
    ("one name two ids", ["pen 1", "pen 3"], ["1 5", "3 5"], ["pen\t5", "pen\t5"],
     ["namepen\t5", "namepen\t5"]),
    ("price below -1", ["pen 1"], ["1 -5", "1 4"], ["pen\t-5", "pen\t4"], ["-5\tnamepen", "-5\t4"]),
    ("price of -1", ["pen 1"], ["1 -1"], ["pen\t-1"], ["namepen\t-1"]),
    ("spelling", ["pen 1"], ["1 +8", "1 007"], ["pen\t7", "pen\t8"], ["namepen\t007", "namepen\t+8"]),
    ("extra tokens", ["pen 1 x"], ["1 5 y"], ["pen\t5"], ["namepen\t5"]),
    ("numeric second word", ["phone 6 1"], ["1 5", "6 9"], ["5", "phone\t9"], ["namephone\t9"]),
    ("empty name", [" 1"], ["1 5"], ["\t5"], ["name\t5"]),
    ("name starts with the tag", ["nameplate 1"], ["1 5"], ["nameplate\t5"], ["namenameplate\t5"]),
    ("negative odd id", ["pen -3"], ["-3 5"], ["pen\t5"], ["namepen\t5"]),
]


@pytest.mark.parametrize("case,names,prices,distinct,exact", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_case(spark, scratch_dir, case, names, prices, distinct, exact):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", names)
    write_lines(inp, "price.txt", prices)
    assert run_distinct(spark, inp, os.path.join(scratch_dir, "d")) == distinct
    shards = run_exact(spark, inp, os.path.join(scratch_dir, "e"))
    assert shards[0] + shards[1] == exact


def test_beyond_32_bits_is_fine_for_64_and_refused_for_32(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", ["pen 1"])
    write_lines(inp, "price.txt", ["1 2147483648"])
    assert run_distinct(spark, inp, os.path.join(scratch_dir, "d")) == ["pen\t2147483648"]
    assert run_exact(spark, inp, os.path.join(scratch_dir, "e")) == {0: [], 1: []}
    with pytest.raises(InvalidFeedLine):
        run_exact(spark, inp, os.path.join(scratch_dir, "f"), strict=True)


@pytest.mark.parametrize(
    "bad_price_lines",
    [["1 1.5"], ["1  5"], ["1 5", ""], ["1 namepen", "1 5"], ["1 5\t"], ["1 ٥"]],
    ids=["decimal", "doubled space", "blank line", "tag-like price", "trailing tab", "arabic digit"],
)
def test_bad_price_lines_fail_strict_runs_and_are_quarantined(spark, scratch_dir, bad_price_lines):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", ["pen 1"])
    write_lines(inp, "price.txt", bad_price_lines)
    with pytest.raises(InvalidFeedLine):
        run_distinct(spark, inp, os.path.join(scratch_dir, "d"), strict=True)
    quarantine = os.path.join(scratch_dir, "q")
    good = [line for line in bad_price_lines if line == "1 5"]
    got = run_distinct(spark, inp, os.path.join(scratch_dir, "d2"), quarantine=quarantine)
    assert got == ["pen\t5"] * len(good)
    refused = spark.read.parquet(quarantine)
    assert refused.count() == len(bad_price_lines) - len(good)
    assert set(refused.columns) == {"source_path", "line_offset", "kind", "line", "landed_at"}


def test_two_word_name_is_refused(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", ["red pen 1"])
    write_lines(inp, "price.txt", ["1 5"])
    with pytest.raises(InvalidFeedLine):
        run_distinct(spark, inp, os.path.join(scratch_dir, "d"), strict=True)


def test_sharded_output_into_existing_folder_fails_and_is_left_alone(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", SAMPLE_NAMES)
    write_lines(inp, "price.txt", SAMPLE_PRICES)
    out = os.path.join(scratch_dir, "out")
    write_lines(out, "keep.txt", ["untouched"])
    with pytest.raises(FileExistsError):
        run_full(spark, inp, out)
    assert os.listdir(out) == ["keep.txt"]


def test_equal_lines_of_a_text_file_all_count(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "list price é+1")
    write_lines(inp, "names.txt", ["x pen"])
    write_lines(inp, "a.txt", ["1 5", "1 5", "1 3", "bad", "bad"])
    lines = feed(spark, inp)
    assert {r.source_path.split("/")[-2] for r in lines.select("source_path").distinct().collect()} == {"list price é+1"}
    summary = {r.source_path.split("/")[-1]: (r.lines, r.valid_lines) for r in audits.feed_file_summary(lines, "list price").collect()}
    assert summary == {"a.txt": (5, 3), "names.txt": (1, 0)}
    assert [r.lines for r in audits.routing_audit(lines, "list price").orderBy("lines").collect()] == [1, 5]
    assert audits.feed_quarantine(lines, marker="list price").count() == 3
    prices = jobs.feed_records(lines, marker="list price").prices
    assert sorted(r.price for r in prices.collect()) == [3, 5, 5]


def test_a_refused_output_leaves_nothing_behind(spark, scratch_dir):
    inp, out, refused = (os.path.join(scratch_dir, n) for n in ("in", "out", "refused"))
    write_lines(inp, "price.txt", ["1 5"])
    write_lines(out, "there.txt", ["x"])
    for job in (jobs.distinct_price_report_job, jobs.full_price_report_job, jobs.full_price_report_exact_job):
        with pytest.raises(FileExistsError):
            job(feed(spark, inp), output=out, quarantine=refused)
    assert not os.path.exists(refused) and os.listdir(out) == ["there.txt"]
