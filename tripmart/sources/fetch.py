"""Fetching payloads for a table of URLs inside Spark tasks.

The fetcher is supplied by the caller: ``fetcher(url) -> (status_code, body)``,
raising on transport errors.  Each task fetches its partition's URLs with
retries (``attempts`` tries, ``backoff_s`` apart) and returns one row per URL.
A failed fetch (an exception, or a status other than 200) keeps its error
text, and ``fallback_body`` (when given) stands in for its body, as the
payload pipeline does when the source is unavailable.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Fetcher = Callable[[str], tuple[int, str | None]]

# Pages that a task holds before it passes them on: pages may be far larger than their URLs.
PAGES_AT_ONCE = 100

FETCH_SCHEMA = "url string, status_code int, body string, error string, fetched_at timestamp_ntz, attempts int"


def local_file_fetcher(url: str) -> tuple[int, str | None]:
    """Serve ``file://`` URLs from the file system; other schemes are refused without a network call."""
    parts = urllib.parse.urlparse(url)
    if parts.scheme != "file":
        raise ConnectionError(f"no transport for {parts.scheme or 'relative'} URLs")
    path = Path(urllib.parse.unquote(parts.path))
    if not path.exists():
        return 404, None
    return 200, path.read_text(encoding="utf-8")


def open_url(url: str) -> tuple[int, str | None]:
    """Fetch an ``http(s)``, ``file`` or ``data`` URL; error statuses and broken connections raise."""
    with urllib.request.urlopen(url, timeout=30) as answer:
        return answer.status or 200, answer.read().decode("utf-8")


def _fetch_one(url: str, fetcher: Fetcher, attempts: int, backoff_s: float) -> tuple:
    error = None
    for attempt in range(1, attempts + 1):
        try:
            status, body = fetcher(url)
            if status == 200:
                return status, body, None, attempt
            error = f"status {status}"
            last = (status, body)
        except Exception as exc:  # a failed attempt is recorded and retried
            error, last = f"{type(exc).__name__}: {exc}", (None, None)
        if attempt < attempts:
            time.sleep(backoff_s)
    return last[0], last[1], error, attempts


def fetch_batches(
    batches: Iterator[pd.DataFrame], fetcher: Fetcher, attempts: int = 3, backoff_s: float = 0.5
) -> Iterator[pd.DataFrame]:
    """Fetch the URLs of ``batches`` and pass their pages on, a few at a time."""
    for batch in batches:
        for low in range(0, len(batch), PAGES_AT_ONCE):
            rows = []
            for url in batch["url"].iloc[low : low + PAGES_AT_ONCE]:
                status, body, error, tries = _fetch_one(url, fetcher, attempts, backoff_s)
                rows.append((url, status, body, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), tries))
            yield pd.DataFrame(rows, columns=["url", "status_code", "body", "error", "fetched_at", "attempts"])


def fetch_payloads(
    urls: DataFrame,
    fetcher: Fetcher,
    fallback_body: str | None = None,
    attempts: int = 3,
    backoff_s: float = 0.5,
) -> DataFrame:
    """One row per URL of ``urls.url``: status, body (or the fallback when the fetch failed), error."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return fetch_batches(batches, fetcher, attempts, backoff_s)

    fetched = urls.select("url").mapInPandas(fetch, FETCH_SCHEMA)
    if fallback_body is None:
        return fetched
    failed = F.col("error").isNotNull()
    return fetched.withColumn("body", F.when(failed, F.lit(fallback_body)).otherwise(F.col("body")))
