"""Downloading a table of URLs from the executors."""

import threading
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, nvl, pmod, regexp_extract, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake.schemas import INT, STRING, TIMESTAMP, extend_schema

REQUEST_HEADERS = {"User-Agent": "Mozilla/5.0"}
TIMEOUT_SECONDS = 25

# Takes a row with a "url", the headers and the timeout; gives status and body, or raises.
Transport = Callable[[dict[str, Any], dict[str, str], float], tuple[int, str | None]]

_BATCH_RESPONSES = 256
_BATCH_CHARACTERS = 16 * 1024 * 1024
_LOCK_COUNT = 1024
_REDIRECT_STATUS_CODES = (301, 302, 303, 307, 308)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class RedirectHandler(urllib.request.HTTPRedirectHandler):
    """Follows longer chains than the standard library does by default."""

    max_redirections = 30


def http_get(
    row: dict[str, Any],
    headers: dict[str, str],
    timeout: float,
    opener: urllib.request.OpenerDirector | None = None,
) -> tuple[int, str]:
    """GET a web address, following redirects. An error status is an answer like any other.

    An ``opener`` may bring proxies, cookies or other handlers.
    """
    # Addresses come from other people's pages, which must not make us open local files.
    if urlsplit(row["url"]).scheme not in ("http", "https"):
        raise ValueError("not an absolute http or https address")
    request = urllib.request.Request(
        quote(row["url"], _URL_SAFE_CHARS), headers=headers
    )
    try:
        response = (opener or urllib.request.build_opener(RedirectHandler)).open(
            request, timeout=timeout
        )
    except HTTPError as error_response:
        if (
            error_response.code in _REDIRECT_STATUS_CODES
            and "Location" in error_response.headers
        ):
            raise ConnectionError(
                "too many redirects, or one that is not allowed"
            ) from None
        response = error_response
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, errors="replace")


def extract_host(url: str) -> Column:
    """The host in the named column of addresses, in lower case; empty if there is none."""
    host = regexp_extract(url, r"^[^/]*//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return lower(nvl(host, lit("")))


def _batch_responses(
    responses: Iterable[dict[str, Any]],
) -> Iterator[list[dict[str, Any]]]:
    """Group responses so that a batch ends as soon as it is long or its bodies are large."""
    batch, characters = [], 0
    for response in responses:
        batch.append(response)
        characters += len(response.get("body") or "")
        if len(batch) == _BATCH_RESPONSES or characters >= _BATCH_CHARACTERS:
            yield batch
            batch, characters = [], 0
    if batch:
        yield batch


def download(
    urls: DataFrame,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
    tasks: int | None = None,
    requests_per_task: int = 4,
    requests_per_host: int = 4,
) -> DataFrame:
    """Add ``fetched_at`` and either ``http_status`` and ``body`` or an ``error`` to each ``url``.

    No request fails the job, and no body is cut. At most ``tasks`` times ``requests_per_task`` are
    open at once. A host's addresses are dealt to ``requests_per_host`` lanes, each of which belongs
    to one task and serves one request at a time, so that limit holds for the whole cluster. Every
    action downloads anew, so write the result before using it.
    """
    schema = extend_schema(
        urls.schema, fetched_at=TIMESTAMP, http_status=INT, body=STRING, error=STRING
    )
    arrow_schema = to_arrow_schema(schema)

    def respond(row: dict[str, Any], lane: threading.Lock) -> dict[str, Any]:
        with lane:
            response = {**row, "fetched_at": datetime.now(timezone.utc)}
            try:
                response["http_status"], response["body"] = transport(
                    row, REQUEST_HEADERS, timeout
                )
            except Exception as error:
                response["error"] = f"{type(error).__name__}: {error}"
        return response

    def responses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        locks = [threading.Lock() for _ in range(_LOCK_COUNT)]
        waiting = deque()
        with ThreadPoolExecutor(requests_per_task) as pool:
            for row in (row for batch in batches for row in batch.to_pylist()):
                waiting.append(
                    pool.submit(respond, row, locks[row.pop("_lane") % _LOCK_COUNT])
                )
                if len(waiting) > 2 * requests_per_task:
                    yield waiting.popleft().result()
            yield from (request.result() for request in waiting)

    def respond_to_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_responses(responses(batches)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    lane = xxhash64(extract_host("url"), pmod(xxhash64("url"), lit(requests_per_host)))
    tasks = tasks or urls.sparkSession.sparkContext.defaultParallelism
    # Mixing the hosts keeps a task's threads from all waiting for the same lane.
    spread = urls.withColumn("_lane", lane).repartition(tasks, "_lane")
    return spread.sortWithinPartitions(F.hash("url")).mapInArrow(respond_to_all, schema)
