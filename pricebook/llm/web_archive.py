"""WARC archives with a two-level capture index.

Every record is a gzip member of its own, as is usual for the format, so archives
are small and a record can be read without those before it. Spark writes them as
text whose line end is an empty member, so they land on any storage with its usual commit.

The index lists every capture by its reversed-host key (``com,example)/path``),
sorted and cut into compressed blocks of 1,000 entries. A sparse directory keeps
the first and last key of each block. Any number of URLs are looked up at once:
each is searched for first among the parts of the index, then among the blocks of
its part; only blocks that may hold a wanted key are opened, and of the archives
only the ranges that they name are read.

Archives are opened with Arrow's file systems (local, HDFS, S3, Google Cloud Storage).
A null page id or URL leaves its header out, a null payload counts as empty. Tabs and
line ends in URLs don't count when they are looked up; a null URL finds pages without one.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.multiplicity import shuffle_partitions
from pricebook.session import checkpoint_dir

RECORD_END = "\r\n\r\n"
GZIP = 31  # zlib's window setting for gzip members
EMPTY_MEMBER = zlib.compress(b"", wbits=GZIP).decode("latin-1")
ARCHIVE_RECORDS = 2_000
BLOCK_ENTRIES = 1_000
BATCH_BYTES = 16 << 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ENTRY = "\t"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in bare upper-case base 32: five hexadecimal digits make four characters."""
    digits = F.sha1(data)
    out = []
    for at in range(1, 41, 5):
        value = F.conv(F.substring(digits, at, 5), 16, 10).cast("int")
        out += [F.substring(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, 1) for shift in (15, 10, 5, 0)]
    return F.concat(*out)


def host_key(url: Column) -> Column:
    """``http://www.a.com/p?q`` as ``com,a,www)/p?q``: captures of a domain sort together."""
    rest = F.regexp_replace(F.translate(F.coalesce(url, F.lit("")), "\t\n\r", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.substring(rest, F.length(host) + 1, 1 << 30)
    return F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), path)


def with_record_types(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages (page_id, url, html)`` with ``sha1`` and ``refers_to``: the newest page of equal payloads is the response.

    Copies are found on digests alone. Payloads then move once, spread by page, so a payload
    that very many pages have does not gather in one task.
    """
    checkpoint_dir(pages.sparkSession)
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    digests = hashed.where(F.octet_length("html") >= least_bytes).select("page_id", "sha1").checkpoint()
    newest = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(newest.drop("copies"), "sha1").where("page_id <> refers_to").distinct()
    return hashed.join(revisits.hint("merge"), ["page_id", "sha1"], "left")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per page to the new folder ``path``; revisits carry no payload."""
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    known = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    clean = lambda c: F.regexp_replace(c, r"[\r\n]", "")
    typed = with_record_types(pages, least_bytes)
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        known("WARC-Record-ID", urn("page_id")),
        known("WARC-Refers-To", urn("refers_to")),
        known("WARC-Target-URI", clean(F.col("url"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html").cast("binary")))),
        line("WARC-Payload-Length", F.octet_length("html").cast("string")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit(RECORD_END), body, F.lit(RECORD_END))
    members = typed.select(record.cast("binary").alias("value")).mapInArrow(_members, "value binary")
    members.select(F.col("value").cast("string")).write.mode("errorifexists").option("lineSep", EMPTY_MEMBER).option(
        "encoding", "ISO-8859-1").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(r.as_buffer(), wbits=GZIP) for r in batch.column(0)], pa.binary())], names=["value"])


def _opened(file: str) -> io.BufferedReader:
    """An archive by the path that Spark gives it."""
    system, path = (fs.LocalFileSystem(), file.removeprefix("file:")) if file.startswith(("file:", "/")) else fs.FileSystem.from_uri(file)
    return io.BufferedReader(system.open_input_file(path), 1 << 20)


def _records(archive: io.BufferedReader) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each record, one member after the other."""
    start, waiting = 0, archive.read(1 << 14)
    while waiting:
        member, content, end = zlib.decompressobj(GZIP), [], start
        while not member.eof:
            content.append(member.decompress(waiting))
            end += len(waiting) - len(member.unused_data)
            waiting = member.unused_data or archive.read(1 << 14)
            if not waiting and not member.eof:
                raise EOFError("archive ends within a record")
        if any(content):
            yield start, end - start, b"".join(content)
        start = end


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record."""
    head, _, body = record.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body[: -len(RECORD_END)]


BLOCK = "part int, block int, first_key string, last_key string, entries int, data binary"
BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_key", pa.string()), ("last_key", pa.string()),
                          ("entries", pa.int32()), ("data", pa.binary())])
CAPTURE = "key string, file string, offset bigint, length bigint"


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """URL and place of every record."""
    for batch in batches:
        for file in batch.column("path").to_pylist():
            with _opened(file) as archive:
                rows = [(_parsed(record)[0].get("WARC-Target-URI"), file, at, n) for at, n, record in _records(archive)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.string(), pa.string(), pa.int64(), pa.int64()))], names=["url", "file", "offset", "length"])


def _blocks(size: int):
    """Puts sorted entries in compressed blocks of ``size``."""

    def packed(part: int, block: int, rows: list[tuple]) -> pa.RecordBatch:
        text = "\n".join(_ENTRY.join(map(str, r)) for r in rows).encode()
        return pa.RecordBatch.from_pylist([{
            "part": part, "block": block, "first_key": rows[0][0], "last_key": rows[-1][0], "entries": len(rows),
            "data": zlib.compress(text)}], schema=BLOCK_SCHEMA)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, waiting = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            waiting.extend(zip(*(c.to_pylist() for c in batch.columns)))
            while len(waiting) >= size:
                yield packed(part, block, waiting[:size])
                waiting, block = waiting[size:], block + 1
        if waiting:
            yield packed(part, block, waiting)

    return of


def write_index(spark: SparkSession, archives: str, path: str, block_entries: int = BLOCK_ENTRIES) -> None:
    """Index every record of the archives in ``archives`` into the new folder ``path``."""
    files = spark.read.format("binaryFile").load(archives).where("length > 0").select("path")
    keyed = files.mapInArrow(_entries, "url string, file string, offset bigint, length bigint").select(
        host_key(F.col("url")).alias("key"), "file", "offset", "length")
    ordered = keyed.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    ordered.mapInArrow(_blocks(block_entries), BLOCK).write.mode("errorifexists").parquet(path)


def _opened_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of index blocks."""
    for batch in batches:
        for data in batch.column("data"):
            keys, files, offsets, lengths = zip(*(e.split(_ENTRY) for e in zlib.decompress(data.as_py()).decode().split("\n")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(files), pa.array(map(int, offsets), pa.int64()), pa.array(map(int, lengths), pa.int64())],
                names=["key", "file", "offset", "length"])


def _sorted_keys(keys: list[str]) -> np.ndarray:
    """Keys as bytes, which sort as Spark compares strings."""
    out = np.empty(len(keys), dtype=object)
    out[:] = [k.encode() for k in keys]
    return out


def _between(keys: pa.Array, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: each key with the number of every range ``first`` to ``last`` that it may lie in."""
    wanted = _sorted_keys(keys.to_pylist())
    low, high = np.searchsorted(last, wanted, "left"), np.searchsorted(first, wanted, "right")
    n = np.maximum(high - low, 0)
    rows = np.repeat(np.arange(len(wanted)), n)
    return rows, low[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)


def _blocks_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each part's blocks, which come first, for the keys that follow them."""
    part, directory, first, last = None, [], None, None
    for batch in batches:
        parts = batch.column("part").to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for start, end in zip(starts[:-1], starts[1:]):
            rows = batch.slice(start, end - start)
            if start < end and parts[start] != part:
                part, directory, first = parts[start], [], None
            blocks = rows.num_rows - rows.column("block").null_count
            directory.extend(rows.slice(0, blocks).select(["block", "first_key", "last_key"]).to_pylist())
            if blocks < rows.num_rows:
                if first is None:
                    first, last = (_sorted_keys([d[c] for d in directory]) for c in ("first_key", "last_key"))
                found = np.unique(_between(rows.column("key").slice(blocks), first, last)[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(found), pa.int32()), pa.array([directory[i]["block"] for i in found], pa.int32())], names=["part", "block"])


def find_captures(spark: SparkSession, index: str, urls: DataFrame) -> DataFrame:
    """Index entries ``key, file, offset, length`` of all captures of ``urls (url)``."""
    stored = spark.read.schema(BLOCK).parquet(index)
    wanted = urls.select(host_key(F.col("url")).alias("key")).distinct()
    # One row for each partition that the index was written from.
    parts = stored.groupBy("part").agg(F.min("first_key").alias("first"), F.max("last_key").alias("last")).orderBy("part").collect()
    numbers = np.array([p["part"] for p in parts], dtype=np.int32)
    first, last = _sorted_keys([p["first"] for p in parts]), _sorted_keys([p["last"] for p in parts])

    def parts_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = _between(batch.column("key"), first, last)
            yield pa.RecordBatch.from_arrays([pa.array(numbers[found]), batch.column("key").take(pa.array(rows))], names=["part", "key"])

    directory = stored.select("part", "block", "first_key", "last_key")
    searched = directory.unionByName(wanted.mapInArrow(parts_of_keys, "part int, key string"), allowMissingColumns=True)
    hits = searched.repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_last()).mapInArrow(
        _blocks_of_parts, "part int, block int").distinct()
    return stored.join(hits, ["part", "block"]).select("data").mapInArrow(_opened_blocks, CAPTURE).join(wanted, "key", "left_semi")


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The record at each range, archive by archive."""
    page = lambda urn: int(urn[len("<urn:page:") : -1]) if urn else None
    name, archive, rows, held = None, None, [], 0
    for batch in batches:
        for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
            if file != name:
                if archive:
                    archive.close()
                name, archive = file, _opened(file)
            archive.seek(offset)
            h, payload = _parsed(zlib.decompress(archive.read(length), wbits=GZIP))
            rows.append({
                "page_id": page(h.get("WARC-Record-ID")), "url": h.get("WARC-Target-URI"), "record_type": h["WARC-Type"],
                "refers_to": page(h.get("WARC-Refers-To")), "payload_bytes": int(h["WARC-Payload-Length"]),
                "payload_digest": h["WARC-Payload-Digest"].removeprefix("sha1:"),
                "payload": None if h["WARC-Type"] == "revisit" else payload.decode()})
            held += len(payload)
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                rows, held = [], 0
    if archive:
        archive.close()
    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)


def read_captures(captures: DataFrame) -> DataFrame:
    """The records at the given index entries, read from their ranges of the archives.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``;
    a revisit's payload is null, its length and digest are those of the page it refers to.
    """
    # An archive has a bounded number of records, so its ranges are one task's work. The entries are far smaller
    # than what is read for them: a fixed number of partitions keeps Spark from merging them by their own size.
    tasks = shuffle_partitions(captures)
    return captures.select("file", "offset", "length").repartition(tasks, "file").sortWithinPartitions("file", "offset").mapInArrow(
        _read_ranges, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload string")
