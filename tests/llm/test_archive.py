"""Round trips of made-up pages through archive files and their index."""

from __future__ import annotations

import hashlib

from tickerflow.llm import archive
from tickerflow.llm.archive import look_up, read_records, url_key, write_archive


def test_url_keys():
    assert url_key("http://Blog.Example.com/a/B?q=1#top") == "com,example,blog)/a/B?q=1"
    assert url_key("https://user@example.com:8080") == "com,example:8080)/"
    assert url_key("//x.org?a") == "org,x)/?a"
    assert url_key(None) == url_key("") == ""
    assert url_key("not a url#x") == "not a url"


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK_RECORDS", 3)
    monkeypatch.setattr(archive, "SHARD_RECORDS", 12)
    long, short = "<p>é\r\n\r\n</p>" * 100, "x" * 999
    pages = [(i, f"http://site{i % 4}.example.com/p{i % 7}", long if i % 3 == 0 else f"page {i}") for i in range(40)]
    pages += [(100, None, None), (101, None, short), (102, "", short), (103, "http://a.b/\n", ""), (104, "HTTP://A.b/#x", long)]
    table = spark.createDataFrame([(*p, 5) for p in pages], "page_id long, url string, html string, length int").repartition(3)
    stored = write_archive(table, archive_bytes=2_000)
    assert len(stored.shards) > 1
    rows = {r.page_id: r for r in read_records(stored, look_up(stored, table)).collect()}
    assert sorted(rows) == sorted(p[0] for p in pages)
    for page_id, url, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        revisit = html == long and page_id != 104
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 104) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload
        assert row.url == ((url or "").strip("\n") or None)
    one = look_up(stored, spark.createDataFrame([("https://site1.example.com/p1",), ("http://no.where/",)], "url string")).collect()
    assert {r.page_id for r in one} == {p[0] for p in pages[:40] if p[1] == "http://site1.example.com/p1"}


def test_url_with_many_captures(spark, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK_RECORDS", 5)
    monkeypatch.setattr(archive, "SHARD_RECORDS", 40)
    monkeypatch.setattr(archive, "FOUND_AT_ONCE", 7)
    pages = spark.createDataFrame([(i, "http://a.b/" if i % 10 else f"http://a.b/{i}", f"page {i}") for i in range(300)], "page_id long, url string, html string")
    stored = write_archive(pages)
    found = look_up(stored, pages.select("url")).collect()
    assert sorted(r.page_id for r in found) == list(range(300))


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    stored = write_archive(pages)
    assert read_records(stored, look_up(stored, pages)).collect() == []
