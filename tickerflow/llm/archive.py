"""Web archive files (WARC) with a two-level index of what they hold.

Writing puts each page into a compressed record of its own; a payload that a
later page repeats is stored once, and the other records point to it.  The index
lists records by URL key (host name reversed, so that a site's pages lie
together) in compressed blocks; a sparse directory has the first key of each
block.  Looking a URL up takes two binary searches, one read of a block and one
read of each record, whatever the size of the archive.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.files import locate
from tickerflow.llm.tables import small_side, written
from tickerflow.session import new_work_dir

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
BLOCK_RECORDS = 1000
SHARD_RECORDS = 1_000_000

ENTRY_DDL = "url_key string, page_id long, file string, offset long, length long"
RECORD_DDL = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """``http://blog.Example.com:80/a?b#c`` -> ``com,example,blog:80)/a?b``; empty for no URL."""
    if not url:
        return ""
    match = re.match(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)", url)
    if not match:
        return url.partition("#")[0]
    host, port, rest = match.groups()
    return ",".join(reversed(host.lower().split("."))) + (port or "") + ")" + (rest if rest[:1] == "/" else "/" + rest)


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that holds only the HTTP head."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if url:
        head["WARC-Target-URI"] = re.sub(r"[\r\n]", "", url)
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(packed: bytes) -> dict:
    """The page that a record holds; a revisit has no payload, but its size and digest."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name].rpartition(":")[2].rstrip(">"))
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To") if revisit else None,
    }


def _with_originals(pages: DataFrame, least: int) -> DataFrame:
    """Adds each payload's digest and, for a repeated payload, the page that keeps it.

    Only digests are shuffled; payloads stay where they are unless the repeated
    digests are too many to broadcast.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha1("payload")
    )
    large = digested.where(F.octet_length("payload") >= least).select("digest", "page_id")
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    joined = digested.join(small_side(repeated.select("digest", "original"), "repeated"), "digest", "left")
    return joined.select("page_id", "url", "payload", "digest", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))


@dataclass(frozen=True)
class Archive:
    """A folder of archive files and index shards; ``shards`` has each shard's first key, in order."""

    folder: str
    shards: tuple[tuple[str, str], ...]


def write_archive(pages: DataFrame, least: int = MIN_REVISIT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> Archive:
    """Archives ``pages`` (page_id, url, html) and indexes them by URL.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest page_id keeps the payload.  A null html is an empty payload, a
    null url has the empty key.  Rows without page_id can't be referred to and
    are left out; repeated rows are archived as often as they occur.
    """
    spark = pages.sparkSession
    folder = new_work_dir(spark, "archive")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, offset = None, "", 0
        for batch in batches:
            entries = []
            for page_id, url, payload, digest, refers_to in zip(*(batch.column(i) for i in range(5))):
                if out is None or offset >= archive_bytes:
                    if out:
                        out.close()
                    # A name of its own per attempt: the index lists only those of attempts that count.
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    system, place = locate(f"{folder}/{name}")
                    out = system.open_output_stream(place, compression=None)
                packed = _record(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py())
                out.write(packed)
                entries.append({"url_key": url_key(url.as_py()), "page_id": page_id.as_py(), "file": name, "offset": offset, "length": len(packed)})
                offset += len(packed)
            yield pa.RecordBatch.from_pylist(entries, schema=ENTRIES)
        if out:
            out.close()

    spark.range(1).coalesce(1).write.parquet(f"{folder}/about")
    found = _with_originals(pages.where("page_id is not null"), least)
    entries = written(found.mapInArrow(store, ENTRY_DDL), "entries")
    return Archive(folder, _write_index(entries, folder))


ENTRIES = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _write_index(entries: DataFrame, folder: str) -> tuple[tuple[str, str], ...]:
    """Sorts the entries into shards of compressed blocks; returns each shard's first key and name."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, directory, offset, held, last = f"index-{uuid.uuid4().hex}", [], 0, [], ""
        system, place = locate(f"{folder}/{name}")
        with system.open_output_stream(f"{place}.blocks", compression=None) as out:

            def flush():
                nonlocal offset, held, last
                packed = gzip.compress("\n".join(json.dumps(list(e.values())) for e in held).encode(), 6, mtime=0)
                out.write(packed)
                directory.append([held[0]["url_key"], offset, len(packed)])
                offset, held, last = offset + len(packed), [], held[-1]["url_key"]

            for batch in batches:
                for entry in batch.to_pylist():
                    held.append(entry)
                    if len(held) == BLOCK_RECORDS:
                        flush()
            if held:
                flush()
        with system.open_output_stream(f"{place}.directory", compression=None) as out:
            out.write(json.dumps(directory).encode())
        if directory:
            yield pa.RecordBatch.from_pylist([{"first": directory[0][0], "last": last, "shard": name}])

    shards = 1 + entries.count() // SHARD_RECORDS
    ordered = entries.repartitionByRange(shards, "url_key", "page_id", "file", "offset").sortWithinPartitions("url_key", "page_id", "file", "offset")
    named = written(ordered.mapInArrow(index, "first string, last string, shard string"), "shards")
    # Of shards that begin with the same much-captured URL, the one that goes on to other URLs comes last.
    return tuple((first, shard) for first, _, shard in sorted(map(tuple, named.toLocalIterator())))


class _Shard:
    """Finds keys in one index shard."""

    def __init__(self, folder: str, name: str):
        self.system, place = locate(f"{folder}/{name}")
        with self.system.open_input_file(f"{place}.directory") as source:
            self.directory = json.loads(source.read())
        self.first_keys = [key for key, _, _ in self.directory]
        self.blocks = self.system.open_input_file(f"{place}.blocks")
        self.last: tuple[int, list] = (-1, [])

    def entries(self, key: str) -> Iterator[dict]:
        block = max(bisect_left(self.first_keys, key) - 1, 0)
        while block < len(self.directory) and self.first_keys[block] <= key:
            if self.last[0] != block:
                _, offset, length = self.directory[block]
                lines = gzip.decompress(self.blocks.read_at(length, offset)).decode().split("\n")
                self.last = block, [json.loads(line) for line in lines]
            found = self.last[1]
            for entry in found[bisect_left(found, key, key=lambda e: e[0]) : bisect_right(found, key, key=lambda e: e[0])]:
                yield dict(zip(ENTRIES.names, entry))
            block += 1


# A task passes on what it found after so many captures, as one URL can have any number of them.
FOUND_AT_ONCE = 4096


def look_up(archive: Archive, urls: DataFrame) -> DataFrame:
    """Where the captures of ``urls`` (url) lie: (url_key, page_id, file, offset, length), each once.

    URLs that differ only in scheme, host case or fragment share a key.
    Unknown URLs give no row; a null finds the pages without URL.
    """
    firsts = [first for first, _ in archive.shards]
    schema = pa.schema([("url_key", pa.string()), ("shard", pa.int32())])

    def route(batches):
        for batch in batches:
            keys = sorted({url_key(url.as_py()) for url in batch.column(0)})
            # A key's captures can go on in the following shards.
            rows = [(k, s) for k in keys for s in range(max(bisect_left(firsts, k) - 1, 0), bisect_right(firsts, k))]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.string()), pa.array([s for _, s in rows], pa.int32())], schema=schema)

    def search(batches):
        number, shard = -1, None
        for batch in batches:
            found = []
            for key, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != number:
                    number, shard = own, _Shard(archive.folder, archive.shards[own][1])
                for entry in shard.entries(key):
                    found.append(entry)
                    if len(found) == FOUND_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(found, schema=ENTRIES)
                        found = []
            yield pa.RecordBatch.from_pylist(found, schema=ENTRIES)

    wanted = urls.select(F.col("url").cast("string").alias("url")).mapInArrow(route, "url_key string, shard int").distinct()
    return wanted.repartitionByRange("shard", "url_key").sortWithinPartitions("shard", "url_key").mapInArrow(search, ENTRY_DDL)


def read_records(archive: Archive, captures: DataFrame) -> DataFrame:
    """The records at ``captures`` (file, offset, length), read in file order.

    Returns ``page_id``, ``url``, ``payload`` (null for revisits), ``payload_bytes``
    and ``payload_digest`` of the full payload, ``record_type`` and ``refers_to``.
    """

    def read(batches):
        name, source = "", None
        for batch in batches:
            pages = []
            for file, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if file != name:
                    system, place = locate(f"{archive.folder}/{file}")
                    name, source = file, system.open_input_file(place)
                pages.append(parse_record(source.read_at(length, offset)))
                if len(pages) == 256:
                    yield pa.RecordBatch.from_pylist(pages, schema=PAGES)
                    pages = []
            yield pa.RecordBatch.from_pylist(pages, schema=PAGES)

    places = captures.select("file", "offset", "length").repartitionByRange("file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_DDL)


PAGES = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64())]
    + [("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
)
