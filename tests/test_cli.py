"""The command line runs a report job over a text feed folder."""

from __future__ import annotations

import os

from pricebook.__main__ import main
from tests.helpers import read_part_files
from tests.test_text_feed import DISTINCT_GOLDEN, EXACT_GOLDEN, SAMPLE_NAMES, SAMPLE_PRICES, read_shards, write_lines


def test_cli_writes_the_distinct_and_exact_reports(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", SAMPLE_NAMES)
    write_lines(inp, "price.txt", SAMPLE_PRICES)
    out = os.path.join(scratch_dir, "distinct")
    assert main(["distinct", os.path.join(inp, "*"), out]) == 0
    assert read_part_files(out) == DISTINCT_GOLDEN
    out = os.path.join(scratch_dir, "exact")
    assert main(["exact", os.path.join(inp, "*"), out, "--quarantine", os.path.join(scratch_dir, "q")]) == 0
    assert read_shards(out) == EXACT_GOLDEN


def test_cli_writes_the_distinct_report_as_part_files(spark, scratch_dir):
    inp = os.path.join(scratch_dir, "input")
    write_lines(inp, "name.txt", SAMPLE_NAMES)
    write_lines(inp, "price.txt", SAMPLE_PRICES)
    out = os.path.join(scratch_dir, "distinct")
    assert main(["distinct", os.path.join(inp, "*"), out, "--part-files"]) == 0
    assert read_part_files(out) == DISTINCT_GOLDEN
