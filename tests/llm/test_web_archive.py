"""Archives looked up by URL; the pages are made up."""

from __future__ import annotations

import gzip
import os
from pathlib import Path

from pricebook.llm.web_archive import find_captures, read_captures, write_archives, write_index

PAGES = "page_id bigint, url string, html string, sha1 string, refers_to bigint"
LONG = "<p>é\r\n\r\n</p>" * 300_000
ROWS = [
    (1, "http://www.a.org/x", "same", "c", 0), (2, "https://a.org/x", "same", "c", 0), (3, "http://a.org/\tx", LONG, None, 0),
    (4, None, None, None, None), (5, "http://A.org/x", "", None, 0), (None, "http://b.org", "no id", None, 0),
    (6, "http://b.org/\r\nWARC-Type: x", "WARC/1.1\r\n\r\n", None, 0), (7, "", "same", None, 0), (8, "http://é.org/ü?q#f", "ü", None, 0),
]


def archived(spark, rows, folder, **options):
    write_archives(spark.createDataFrame(rows, PAGES), os.path.join(folder, "warc"))
    write_index(spark, os.path.join(folder, "warc"), os.path.join(folder, "index"), **options)
    return lambda *urls: read_captures(find_captures(spark, os.path.join(folder, "index"), spark.createDataFrame([(u,) for u in urls], "url string")))


def test_lookup_of_odd_urls(spark, scratch_dir):
    look_up = archived(spark, ROWS, scratch_dir)
    found = lambda *urls: sorted((r.page_id or 0 for r in look_up(*urls).collect()))
    assert found("http://a.org/x") == found("a.org/\tx", "https://A.ORG/x", "a.org/x") == [2, 3, 5]
    assert found(None) == found("") == [4, 7]
    assert found("http://b.org") == [0]
    assert found("http://b.org/WARC-Type: x") == [6]
    assert found("http://a.org/", "http://zzz.org", "http://www.a.org/x/") == []
    rows = {r.page_id: r for r in look_up(*(r[1] for r in ROWS)).collect()}
    assert len(rows) == len(ROWS)
    assert rows[3].payload == LONG and rows[3].payload_bytes == len(LONG.encode()) and rows[6].payload == "WARC/1.1\r\n\r\n"
    assert [(rows[i].record_type, rows[i].refers_to, rows[i].payload) for i in (1, 2, 7)] == [("revisit", 7, None), ("revisit", 7, None), ("response", None, "same")]
    assert (rows[4].record_type, rows[4].refers_to, rows[5].record_type, rows[5].payload) == ("revisit", 5, "response", "")


def test_archives_are_plain_gzip(spark, scratch_dir):
    archived(spark, ROWS, scratch_dir)
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in Path(scratch_dir, "warc").glob("part-*"))
    assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")
    assert whole.count(b"\r\nWARC-Payload-Digest: sha1:") == len(ROWS)


def test_no_pages(spark, scratch_dir):
    assert archived(spark, [], scratch_dir)("http://a.org/x").collect() == []


def test_lookup_across_many_blocks(spark, scratch_dir):
    rows = [(i, f"http://site{i % 40}.org/{i % 80}", f"page {i}", None, None) for i in range(2000)] + [
        (i, "http://site5.org/5", "hot", None, None) for i in range(2000, 3000)]
    look_up = archived(spark, rows, scratch_dir, block_entries=7)
    for wanted in ([3], [5], [79, 5, 0], list(range(80))):
        got = sorted(r.page_id for r in look_up(*(f"site{k % 40}.org/{k}" for k in wanted), "site5.org/6").collect())
        assert got == [i for i in range(3000) if (i % 80 if i < 2000 else 5) in wanted]
