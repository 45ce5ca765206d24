"""Fetching paged feeds over HTTP on the executors.

The URLs are a DataFrame; each task fetches its share, so concurrency is bounded by the
number of partitions. Every attempt's outcome is recorded (status, body, transport error)
so that raw responses can be archived before anything parses them.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "URL string, FETCHED_AT timestamp, HTTP_STATUS bigint, BODY string, ERROR string"


ATTEMPT_SCHEMA = "URL string, ATTEMPT int, FETCHED_AT timestamp, HTTP_STATUS bigint, BODY string, ERROR string"


def _read_text(response, deadline: float) -> str:
    """The whole body, unless it takes beyond ``deadline``; a socket's own timeout only covers single reads."""
    parts = []
    while part := response.read1(1 << 16):
        parts.append(part)
        if time.monotonic() > deadline:
            raise TimeoutError("the response took too long")
    if getattr(response, "length", None):
        raise ConnectionError(f"{response.length} bytes of the response are missing")
    return b"".join(parts).decode("utf-8", errors="replace")


def urllib_fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url``, following redirects; returns (status, body). Raises without a complete response."""
    deadline = time.monotonic() + timeout
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, _read_text(resp, deadline)
    except urllib.error.HTTPError as err:
        with err:
            return err.code, _read_text(err.fp, deadline)


def _fetch_with_retries(url, fetch, timeout, retries, backoff):
    status, body, error = None, None, None
    for attempt in range(retries + 1):
        try:
            status, body = fetch(url, timeout)
            error = None
            if status is not None and status < 500:
                break
        except Exception as exc:  # transport failure: record and retry
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return status, body, error


def fetch_payloads(urls: DataFrame, url_col: str = "URL", timeout: float = 30.0,
                   retries: int = 2, backoff: float = 0.5,
                   fetch: Callable[[str, float], tuple[int | None, str | None]] | None = None,
                   max_concurrency: int | None = None) -> DataFrame:
    """Fetch every URL with a timeout and bounded retries (5xx and transport errors retry).

    Returns one row per URL: URL, FETCHED_AT, HTTP_STATUS (NULL without a response), BODY and
    ERROR. ``fetch`` can be replaced, for example to read from a recorded archive.
    """
    get = fetch or urllib_fetch
    src = urls.select(urls[url_col].alias("URL"))
    if max_concurrency:
        src = src.repartition(max_concurrency)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url in pdf["URL"]:
                status, body, error = _fetch_with_retries(url, get, timeout, retries, backoff)
                rows.append((url, dt.datetime.now(dt.timezone.utc), status, body, error))
            out = pd.DataFrame(rows, columns=["URL", "FETCHED_AT", "HTTP_STATUS", "BODY", "ERROR"])
            out["HTTP_STATUS"] = out["HTTP_STATUS"].astype("Int64")
            yield out

    return src.mapInPandas(run, FETCH_SCHEMA)


def _in_time(fetch, url: str, timeout: float) -> tuple[int | None, str | None]:
    """What ``fetch`` returns, or a ``TimeoutError`` after ``timeout`` seconds, even while a name is looked up."""
    result: list = []

    def run():
        try:
            result.append((fetch(url, timeout), None))
        except Exception as exc:
            result.append((None, exc))

    worker = threading.Thread(target=run, daemon=True)
    worker.start()
    worker.join(timeout)
    if not result:
        raise TimeoutError(f"no complete response within {timeout:g} s")
    answer, error = result[0]
    if error is not None:
        raise error
    return answer


def _attempts_of(url: str, attempts: int, timeout: float, backoff: float, fetch) -> list[tuple]:
    rows, ended = [], None
    for attempt in range(1, attempts + 1):
        status, body, error = None, None, None
        try:
            status, body = _in_time(fetch, url, timeout)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        now = dt.datetime.now(dt.timezone.utc)
        ended = now if ended is None else max(now, ended + dt.timedelta(microseconds=1))
        rows.append((url, attempt, ended, status, body, error))
        if error is None and status < 500:
            break
        if attempt < attempts:
            time.sleep(backoff * 2 ** (attempt - 1))
    return rows


def fetch_attempts(urls: DataFrame, attempts: int = 3, timeout: float = 30.0, backoff: float = 0.5,
                   fetch: Callable[[str, float], tuple[int | None, str | None]] | None = None,
                   tasks: int = 16, together: int = 8) -> DataFrame:
    """Request every URL (column URL) until a complete response with a status below 500 comes, at most
    ``attempts`` times, and return a row for each attempt.

    ``timeout`` bounds a whole request, in seconds. HTTP_STATUS and BODY are NULL without a complete
    response, and ERROR then says why; a URL that can't be requested gives such rows too. ``tasks`` tasks
    each make up to ``together`` requests at a time. Store the result before reading it twice: every
    read makes the requests again."""
    get = fetch or urllib_fetch

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(together) as pool:
            for pdf in batches:
                for rows in pool.map(lambda url: _attempts_of(url, attempts, timeout, backoff, get), pdf["URL"]):
                    out = pd.DataFrame(rows, columns=["URL", "ATTEMPT", "FETCHED_AT", "HTTP_STATUS", "BODY", "ERROR"])
                    out["HTTP_STATUS"] = out["HTTP_STATUS"].astype("Int64")
                    yield out

    return urls.select("URL").repartition(tasks).mapInPandas(run, ATTEMPT_SCHEMA)


def archive_payloads(payloads: DataFrame, path: str) -> None:
    """Store fetched responses as a raw table that parsing can replay (bodies kept whole).
    ``path`` must be new: an archive is never overwritten."""
    payloads.write.mode("errorifexists").parquet(path)
