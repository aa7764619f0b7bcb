import io
import json
import urllib.error
import urllib.response
from datetime import date, datetime, timedelta

import pytest
from tests.samples import DAY_MS, NOON_MS, record, response
from tremorlake.sources import live_feed

MIDNIGHT_MS = NOON_MS - DAY_MS // 2


@pytest.mark.parametrize("status, requests", [(503, 3), (400, 1)])
def test_only_transient_http_errors_are_retried(monkeypatch, status, requests):
    requested_urls = []

    def raise_http_error(url, timeout):
        requested_urls.append(url)
        raise urllib.error.HTTPError(url, status, "refused", None, None)

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert live_feed.request("https://feed.invalid", 3, 0, 1) == (status, None)
    assert len(requested_urls) == requests


@pytest.mark.parametrize(
    "broken_at, bodies", [(None, [0, 6, 12, 18]), ("2024-01-05T12:00:00", None)]
)
def test_oversized_time_range_is_split_and_fails_if_any_subrange_fails(
    monkeypatch, broken_at, bodies
):
    def fake_urlopen(url, timeout):
        start, end = map(datetime.fromisoformat, url.split())
        if end - start > timedelta(hours=6):
            raise urllib.error.HTTPError(url, 400, "too many events", None, None)
        if start.isoformat() == broken_at:
            raise urllib.error.HTTPError(url, 500, "failed", None, None)
        return urllib.response.addinfourl(
            io.BytesIO(str(start.hour).encode()), {}, url, 200
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    responses = live_feed.fetch_time_range(
        "{window_start} {window_end}",
        datetime(2024, 1, 5),
        datetime(2024, 1, 6),
        1,
        0,
        1,
    )
    assert responses == (
        [(200, str(hour)) for hour in bodies] if bodies else [(500, None)]
    )
