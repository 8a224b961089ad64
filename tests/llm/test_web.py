"""URL rules and web archives against brute force on invented pages."""

from __future__ import annotations

import base64
import heapq
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.llm import url_filter, warc
from ridelake.sources.layers import workspace

RULES = [*url_filter.RULES, ("sub.example.net", "/en/a", "block"), ("example.org", "/", "block")]
URLS = [
    "http://example.net/en/1",
    "https://SUB.Example.Net/en/abc/d?x=/de/",
    "https://sub.example.net/en/b#/en/a",
    "ftp://notexample.com/de/",
    "http://example.com/de",
    "http://example.com/de/",
    "http://a.b.c.example.com/de/x://y/",
    "http://www.example.org/fr/2",
    "http://net",
    "http://net/",
    "http://x.net?q=/",
    "http://x.net#/",
    "//example.net/en/",
    "://net/",
    "http:///en/",
    "example.net/en/",
    "http://example.net//en/",
    "http://example.net:80/en/",
    "http://..net/",
    "",
    None,
    "http://example.net/en/1",
]


def judged(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    for mark in "?#":
        rest = rest.split(mark, 1)[0]
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_equal_brute_force(spark):
    rows = [(i, url, "clash") for i, url in enumerate(URLS)]
    urls = spark.createDataFrame(rows, "page_id long, url string, short string")
    found = url_filter.filter_urls(urls, url_filter.rule_table(spark, RULES))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {i: judged(url) for i, url, _ in rows}
    assert url_filter.filter_urls(urls.limit(0), url_filter.rule_table(spark, RULES)).isEmpty()


PAGES = [
    (5, "http://b.example/x", "<p>same</p>"),
    (3, "http://b.example/x", "<p>same</p>"),
    (9, "http://a.b.example/", "<p>same</p>"),
    (1, "http://a.example/\r\nline", "two\r\n\r\nparts\r\n\r\nWARC/1.1\r\n\r\n"),
    (2, None, None),
    (7, "no url", ""),
    (None, "http://c.example/", "<p>same</p>"),
    (None, "http://c.example/", "only here"),
    (4, "http://ü.example/é", "ünïcode 日本 " * 3000),
    (4, "http://ü.example/é", "ünïcode 日本 " * 3000),
]


def test_long_urls_and_columns_of_the_same_names(spark):
    urls = ["http://a.example.net" + "/" * 100_000, "http://" + "a." * 100_000 + "net/x", "http://example.com/de/" + "x/" * 50_000]
    rows = [(i, url, "old", "old", "old") for i, url in enumerate(urls * 2)]
    frame = spark.createDataFrame(rows, "page_id long, url string, rule string, verdict string, host string")
    found = url_filter.filter_urls(frame, url_filter.rule_table(spark, RULES))
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == {i: judged(url) for i, url, *_ in rows}


def test_large_pages_and_page_ids(spark):
    """Archives larger than a task reads at once, and ids that are no time in seconds."""
    rows = spark.range(60).select((F.col("id") * 10**16).alias("page_id"), F.lit("http://a.example/").alias("url"), F.concat(F.col("id").cast("string"), F.repeat(F.lit("\r\n\r\nWARC/1.1\r\n"), 80_000)).alias("html"))
    folder = workspace(spark, "large-pages")
    rows.coalesce(1).write.parquet(f"{folder}/pages.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5m")
    try:
        found = warc.page_captures(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    payloads = {i * 10**16: f"{i}{'\r\n\r\nWARC/1.1\r\n' * 80_000}".encode() for i in range(60)}
    assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in found} == {
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for i, p in payloads.items()
    }
    assert len(found) == 60


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages.withColumn("captured_at", F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))), path, least)

    def key(html):
        return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()

    first: dict[str, int] = {}
    for page, _, html in PAGES:
        if page is not None and len((html or "").encode()) >= least:
            first[key(html)] = min(page, first.get(key(html), page))
    want = Counter()
    for page, _, html in PAGES:
        of = first.get(key(html))
        again = of is not None and of != page
        want[page, len((html or "").encode()), key(html), "revisit" if again else "response", of if again else None] += 1
    history = warc.capture_history(spark, path).collect()
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert Counter(tuple(r[n] for n in names) for r in history) == want
    order = [(r.url_key, r.captured_at, r.page_id is None, r.page_id or 0) for r in history]
    assert order == sorted(order)


def test_history_in_many_ranges_is_ordered(spark, tmp_path, monkeypatch):
    """One URL holds most captures, so its history spans ranges."""
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 50)
    draw = random.Random(4)
    rows = [(i, f"http://{draw.choice('aaaaab')}.example/", str(i)) for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(6)
    warc.write_archives(pages.withColumn("captured_at", F.timestamp_seconds("page_id")), str(tmp_path / "a"))
    found = [(r.url_key, r.page_id) for r in warc.capture_history(spark, str(tmp_path / "a")).collect()]
    assert found == sorted((warc.url_key(url), i) for i, url, _ in rows)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.capture_history(spark, str(tmp_path / "none")).isEmpty()


@pytest.mark.parametrize("k", [0, 1, 2, 3, 5, 8, 13])
def test_loser_tree_merges_like_a_heap(k):
    draw = random.Random(k)
    runs = [sorted((draw.choice("abc"), str(draw.randint(0, 9)), draw.randint(0, 99)) for _ in range(draw.randint(0, 20))) for _ in range(k)]
    assert list(warc.merge_runs(runs)) == list(heapq.merge(*runs))
