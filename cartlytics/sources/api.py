"""Call the order API for a table of endpoints, on the executors.

Each endpoint is fetched with a timeout (30 s by default). A call that fails, by an
error or by a status other than 2xx, is made again after a pause: once after two
minutes by default. Calls run inside ``mapInPandas`` so that a large set of endpoints is
spread over the cluster; per-row Python here is only the HTTP call. An endpoint that
fails for good is recorded, not raised: ``error`` says why, so one bad endpoint never
fails the job. The result has the shape of the recorded ``api_responses`` table and feeds
the same validation and cleaning.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

DEFAULT_TIMEOUT_S = 30.0
DEFAULT_RETRIES = 1
DEFAULT_RETRY_DELAY_S = 120.0
#: A task hands on the bodies that it has fetched once they hold this many characters.
MAX_HELD_CHARS = 8_000_000

FETCH_SCHEMA = (
    "response_id long, endpoint string, fetched_at timestamp, status_code int, "
    "content_type string, body string, error string, n_calls int"
)


def fetch_payloads(
    endpoints: DataFrame,
    timeout: float = DEFAULT_TIMEOUT_S,
    retries: int = DEFAULT_RETRIES,
    retry_delay: float = DEFAULT_RETRY_DELAY_S,
    open_url: Callable = urllib.request.urlopen,
) -> DataFrame:
    """Fetch every ``endpoint`` of ``endpoints`` (columns ``response_id``,
    ``endpoint``) and keep status, content type and body of the last call, and the
    number of calls. Each further retry waits twice as long as the one before.
    ``open_url`` is called with the URL and ``timeout``.

    The calls are made when the result is computed, and again when it is computed
    again: ``checkpoint()`` it before sorting it or reading it twice."""

    max_held = MAX_HELD_CHARS

    # Defined here so that they travel to the executors with the task.
    def call(url: str) -> tuple:
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            with open_url(url, timeout=timeout) as resp:
                raw = resp.read()
                status = getattr(resp, "status", None) or 200
                ctype = resp.headers.get("Content-Type") if resp.headers else None
                return fetched_at, int(status), ctype, raw.decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            ctype = err.headers.get("Content-Type") if err.headers else None
            return fetched_at, int(err.code), ctype, body, None
        except Exception as err:
            return fetched_at, None, None, None, f"{type(err).__name__}: {err}"

    def call_until_good(url: str) -> tuple:
        for n_calls in range(1, retries + 2):
            answer = call(url)
            if n_calls > retries or 200 <= (answer[1] or 0) < 300:
                return *answer, n_calls
            time.sleep(retry_delay * 2 ** (n_calls - 1))

    def as_frame(rows: list[tuple]) -> pd.DataFrame:
        names = ["response_id", "endpoint", "fetched_at", "status_code", "content_type", "body", "error", "n_calls"]
        return pd.DataFrame(rows, columns=names).astype({"response_id": "Int64", "status_code": "Int32"})

    def fetch(batches):
        for pdf in batches:
            rows, held = [], 0
            for response_id, url in zip(pdf["response_id"].astype("Int64"), pdf["endpoint"]):
                rows.append((response_id, url, *call_until_good(url)))
                held += len(rows[-1][5] or "")
                if held >= max_held:
                    yield as_frame(rows)
                    rows, held = [], 0
            if rows:
                yield as_frame(rows)

    return endpoints.select("response_id", "endpoint").mapInPandas(fetch, FETCH_SCHEMA)
