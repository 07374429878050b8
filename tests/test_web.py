"""Tests for downloads, using mocked HTTP responses."""

import io
import time
import urllib.request
from email import message_from_string
from urllib.error import HTTPError

import pytest

from pricelake.operators.links import compute_collection_outcomes
from pricelake.plans.capture import capture_requests, capture_sources
from pricelake.sources import web
from pricelake.sources.versions import VersionedFolder
from tests.compare import rows
from tests.samples import HEADER


def test_download_passes_user_agent_and_timeout_and_captures_errors(table):
    def fake_fetch(row, headers, timeout):
        if row["url"] == "7":
            raise TimeoutError("too slow")
        return 200, f"{headers['User-Agent']} {timeout}"

    urls_df = table("url string", [(str(n),) for n in range(600)])
    response_counts_df = (
        web.download(urls_df, fake_fetch, tasks=1)
        .groupBy("http_status", "body", "error")
        .count()
    )
    assert rows(response_counts_df) == [
        (200, "Mozilla/5.0 25", None, 599),
        (None, None, "TimeoutError: too slow", 1),
    ]


def test_capture_sources_follows_links_and_feeds_collection_outcomes(
    spark, table, tmp_path
):
    responses_by_url = {
        "a": (200, "<a href=shared.csv>"),
        "b": (200, "<a href=shared.csv>"),
        "c": (503, "<a href=status.csv>"),
        "shared.csv": (200, HEADER),
    }
    sources_df = table(
        "source_name string, url string", [(name, name) for name in "abcd"]
    )
    folder = VersionedFolder(spark, str(tmp_path))
    capture = capture_sources(
        sources_df, folder, lambda row, *_: responses_by_url[row["url"]]
    )
    assert rows(capture.sheets, "url") == [("shared.csv",)]
    outcomes = rows(compute_collection_outcomes(*capture), "source_name", "outcome")
    assert outcomes == [
        ("a", "OK"),
        ("b", "OK"),
        ("c", "PAGE_ERROR"),
        ("d", "PAGE_ERROR"),
    ]


def test_capture_requests_deduplicates_pages_and_sheets(spark, table, tmp_path):
    responses_by_url = {
        "page": (200, "<a href=linked.csv>"),
        "linked.csv": (200, HEADER),
        "gone": (404, ""),
    }
    request_rows = [
        ("page", True),
        ("page", True),
        (None, True),
        ("linked.csv", False),
        ("gone", False),
    ]
    requests_df = table("url string, is_page boolean", request_rows)
    folder = VersionedFolder(spark, str(tmp_path))
    capture = capture_requests(
        requests_df, folder, lambda row, *_: responses_by_url[row["url"]]
    )
    assert rows(capture.responses()) == [
        (None, True, None, None, "KeyError: None"),
        ("gone", False, 404, "", None),
        ("linked.csv", False, 200, HEADER, None),
        ("page", True, *responses_by_url["page"], None),
    ]


def test_per_host_concurrency_limit_applies_across_tasks(table):
    def timed_fetch(_row, _headers, _timeout):
        start_ns = time.time_ns()
        time.sleep(0.02)
        return 200, f"{start_ns} {time.time_ns()}"

    hosts = ["https://busy.example", "http://user@BUSY.example:8080"]
    urls_df = table(
        "url string", [(f"{host}/{n}",) for host in hosts for n in range(40)]
    )
    bodies = rows(
        web.download(urls_df, timed_fetch, requests_per_task=8, requests_per_host=2),
        "body",
    )
    intervals = [tuple(map(int, body.split())) for (body,) in bodies]
    assert len(intervals) == 80
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def test_large_response_bodies_are_not_truncated(table):
    urls_df = table("url string", [(str(n),) for n in range(5)])
    responses_df = web.download(urls_df, lambda *_: (200, "x" * 9_000_000), tasks=1)
    assert rows(responses_df.selectExpr("length(body)")) == [(9_000_000,)] * 5


def test_http_get_returns_error_response_decoded_with_declared_charset(monkeypatch):
    def raise_not_found(_opener, request, timeout):
        assert request.full_url == "https://prices.example/pre%C3%A7o%20x?a=%20"
        assert (request.get_header("User-agent"), timeout) == ("Mozilla/5.0", 25)
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        raise HTTPError(
            request.full_url, 404, "", headers, io.BytesIO("não".encode("latin-1"))
        )

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", raise_not_found)
    row = {"url": "https://prices.example/preço x?a=%20"}
    assert web.http_get(row, web.REQUEST_HEADERS, web.TIMEOUT_SECONDS) == (404, "não")


@pytest.mark.parametrize("url", ["files/current.csv", "file:///prices.csv"])
def test_http_get_rejects_relative_and_non_http_urls(url):
    with pytest.raises(ValueError, match="http"):
        web.http_get({"url": url}, {}, 1)
