"""Period manifest, landing monthly files, and fetching with retries and a fallback."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import os

import pandas as pd

from tripmart.operators import copying
from tripmart.plans import transfer
from tripmart.sources import fetch


def test_period_manifest_names(spark):
    rows = transfer.period_manifest(spark, "2024-11", "2025-01", ("green",)).orderBy("month").collect()
    assert [r.file_name for r in rows] == [
        "green_tripdata_2024-11.csv", "green_tripdata_2024-12.csv", "green_tripdata_2025-01.csv"]
    assert rows[0].table_name == "green_tripdata_2024_11"


def _archive(path, content):
    path.write_bytes(gzip.compress(content))
    return str(path)


def test_a_copy_that_breaks_midway_is_tried_again(spark, tmp_path):
    good, bad = _archive(tmp_path / "good.csv.gz", b"a,b\n" * 1000), _archive(tmp_path / "bad.csv.gz", b"x" * 100)
    marker = str(tmp_path / "broke-once")

    class Broken(io.BytesIO):
        """Made up for the test: a connection that breaks after the first chunk."""

        def read(self, size=-1):
            if self.tell():
                raise ConnectionError("lost")
            return super().read(10)

    def flaky(source):
        if source == bad or not os.path.exists(marker):
            open(marker, "w").close()
            return Broken(b"y" * 50)
        return copying.open_archive(source)

    archives = spark.createDataFrame([("in/good.csv", good), ("bad.csv", bad)], "file string, source string").coalesce(1)
    found = {r.file: r for r in transfer.land_files(archives, str(tmp_path / "out"), flaky, backoff_s=0).collect()}
    assert (found["in/good.csv"].status, found["in/good.csv"].bytes) == ("landed", 4000)
    assert (found["bad.csv"].status, found["bad.csv"].attempts, found["bad.csv"].error) == ("failed", 3, "ConnectionError: lost")
    assert sum(r.attempts for r in found.values()) in (4, 5)
    assert [p.name for p in (tmp_path / "out").rglob("*") if p.is_file()] == ["good.csv"]
    assert (tmp_path / "out/in/good.csv").read_bytes() == b"a,b\n" * 1000


def test_mirror_takes_each_delivery_once(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 1, day)
    first, other = _archive(tmp_path / "1.gz", b"\xef\xbb\xbfone\n\n"), _archive(tmp_path / "2.gz", b"two\n")
    rows = [("a.csv", at(1), first), ("a.csv", at(2), first), ("a.csv", at(3), other), ("b.csv", at(1), other), ("c.csv", at(1), "/none.gz")]
    target, copies = str(tmp_path / "mirror"), str(tmp_path / "copies")

    def run(rows):
        deliveries = spark.createDataFrame(rows, "file string, arrived_at timestamp_ntz, source string")
        found = transfer.mirror_files(deliveries, target, copies, backoff_s=0).collect()
        return {r.file: (r.deliveries, r.writes, r.changed_at, r.bytes, r.md5) for r in found}

    md5 = hashlib.md5(b"two\n").hexdigest()
    assert run([]) == {}
    expected = {"a.csv": (3, 2, at(3), 4, md5), "b.csv": (1, 1, at(1), 4, md5)}
    assert run(rows) == expected and run(rows) == expected
    assert [(r.file, r.runs) for r in transfer.failed_copies(spark, copies).collect()] == [("c.csv", 2)]
    assert run([*rows, ("a.csv", at(4), other), ("b.csv", at(5), first)])["a.csv"] == (4, 2, at(3), 4, md5)
    assert (tmp_path / "mirror/b.csv").read_bytes() == b"\xef\xbb\xbfone\n\n"
    assert sorted(p.name for p in (tmp_path / "mirror").iterdir()) == ["a.csv", "b.csv"]


def test_fetch_retries_then_falls_back(spark, tmp_path):
    page = tmp_path / "page.json"
    page.write_text('{"products": []}')
    calls = spark.sparkContext.accumulator(0)

    def flaky(url):
        calls.add(1)
        if "missing" in url:
            raise ConnectionError("refused")
        return fetch.local_file_fetcher(url)

    # Made-up URLs for the test: one local file that exists, one that cannot be reached.
    urls = spark.createDataFrame([(page.as_uri(),), ("https://missing.example.test/x",)], "url string")
    out = {r.url: r for r in fetch.fetch_payloads(urls, flaky, fallback_body="{}", attempts=3, backoff_s=0).collect()}
    ok, bad = out[page.as_uri()], out["https://missing.example.test/x"]
    assert (ok.status_code, ok.body, ok.error, ok.attempts) == (200, '{"products": []}', None, 1)
    assert bad.body == "{}" and bad.error.startswith("ConnectionError") and bad.attempts == 3
    assert calls.value == 4


def test_each_feed_has_its_own_fallback(spark):
    # Made-up pages: one that arrives, two that do not exist.
    rows = [("products", 'data:application/json,{"products":[1]}'), ("products", "file:///no-such-page"), ("crew", "file:///none")]
    urls = spark.createDataFrame([*rows, rows[0]], "feed string, url string")
    out = {(r.feed, r.url): r for r in transfer.fetch_payloads(urls, backoff_s=0).collect()}
    assert len(out) == 3
    assert [out[r].body for r in rows] == ['{"products":[1]}', transfer.FALLBACK_PRODUCTS, None]
    assert [out[r].error is None for r in rows] == [True, False, False]


def test_pages_are_passed_on_before_all_are_fetched():
    """A task holds few pages at a time, however many URLs reach it together."""
    asked = []
    urls = pd.DataFrame({"url": [f"page:{i}" for i in range(1000)]})
    found = fetch.fetch_batches(iter([urls]), lambda url: (200, asked.append(url) or url.upper()))
    first = next(found)
    assert len(asked) == len(first) == fetch.PAGES_AT_ONCE
    pages = pd.concat([first, *found])
    assert pages["url"].tolist() == urls["url"].tolist() and pages["body"].tolist() == [u.upper() for u in urls["url"]]
