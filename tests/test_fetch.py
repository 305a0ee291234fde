"""Tests for fetching with a stubbed network. All URLs, headers and bodies are synthetic."""

import io
import time
from email.message import Message
from functools import partial
from pathlib import Path
from urllib.error import HTTPError, URLError
from uuid import uuid4

import pytest

from tests.builders import multiset, item, page, requests, responses, rows, values
from tierflow.errors import DataQualityError
from tierflow.plans.ingest.bronze import ORDERS, load_bronze
from tierflow.plans.ingest.fetch import fetch_json
from tierflow.plans.ingest.recovery import recover_missing_pages
from tierflow.plans.layers.daily import gold_table, run_daily_pipeline
from tierflow.schemas import RESPONSE_SCHEMA
from tierflow.sources.http import HttpTransport, RecordedTransport
from tierflow.sources.landing import landed_responses
from tierflow.streaming.layers import feed_table, start_bronze
from tierflow.streaming.replay import Replay, run_replays


def make_fake_opener(call_log_dir: Path):
    """Return a fake opener that responds based on the last URL segment and writes a marker file for each call."""

    def open_url(request, timeout):
        endpoint = request.full_url.rpartition("/")[2]
        previous_calls = len(list(call_log_dir.glob(f"{endpoint}-*")))
        (call_log_dir / f"{endpoint}-{uuid4()}").write_text(str(timeout))
        if endpoint == "gone" or (endpoint == "flaky" and not previous_calls):
            raise HTTPError(
                request.full_url, 404, "Not Found", Message(), io.BytesIO(b"{}")
            )
        if endpoint == "silent":
            raise URLError(TimeoutError())
        response = io.BytesIO(
            b"<html>" if endpoint == "html" else '{"id": 1, "note": "é"}'.encode()
        )
        response.status, response.headers = 200, Message()
        return response

    return open_url


def test_pages_are_fetched_on_executors_retried_and_landed_once(spark, lake, tmp_path):
    urls = [
        f"https://shop.example/{endpoint}"
        for endpoint in ("fine", "flaky", "gone", "silent", "html")
    ]
    df = requests(spark, *({"url": url} for url in [*urls, "", None]))
    result = fetch_json(
        df,
        HttpTransport(timeout=5, tasks=2, opener=make_fake_opener(tmp_path)),
        lake.landing_zone,
    )
    call_files = sorted(tmp_path.glob("*-*"))

    assert rows(result.outcomes) == multiset(
        (1, 1, "ok", 200, 22),
        (2, 2, "ok", 200, 22),
        (3, 3, "http_error", 404, 2),
        (4, 3, "timeout", None, None),
        (5, 3, "bad_json", 200, 6),
        (6, 0, "missing_url", None, None),
        (7, 0, "missing_url", None, None),
    )
    bronze = lake.table("bronze_orders")
    load_bronze(result.responses, ORDERS, bronze, lake.landing_zone)
    assert values(bronze.read(), "note") == ["é", "é"]
    assert [call_file.read_text() for call_file in call_files] == ["5"] * 12
    assert sorted(tmp_path.glob("*-*")) == call_files


def test_refetched_failed_page_loads_in_batch_and_streaming(spark, lake):
    results = [
        fetch_json(
            requests(spark, {}),
            RecordedTransport(responses(spark, response)),
            lake.landing_zone,
            retries=0,
        )
        for response in ({"status": 500}, page({"id": 1}))
    ]
    failed_df, success_df = (
        result.responses.select(RESPONSE_SCHEMA.names) for result in results
    )
    assert (
        load_bronze(
            failed_df.union(success_df),
            ORDERS,
            lake.table("in_batch"),
            lake.landing_zone,
        ).row_count
        == 1
    )
    assert values(landed_responses(spark, lake.landing_zone).read(), "status") == [
        200,
        500,
    ]

    run_replays(
        partial(start_bronze, lake=lake),
        Replay([failed_df, success_df], RESPONSE_SCHEMA),
    )
    assert values(feed_table(lake).read(), "id") == [1]


def test_recovery_fetches_only_missing_pages_and_backfills_each_layer_once(spark, lake):
    def make_page(request_id, attempt, **overrides):
        return (
            page(
                {"id": request_id, "products": [item()]},
                request_id=request_id,
                attempt=attempt,
            )
            | overrides
        )

    pages = [
        make_page(1, 1),
        make_page(1, 2),
        make_page(2, 1, body='"busy"'),
        make_page(2, 3),
        make_page(3, 6),
    ]
    requests_df = requests(spark, {}, {}, {}, {"url": None})
    transport = RecordedTransport(responses(spark, *pages))
    run_daily_pipeline(
        fetch_json(requests_df, transport, lake.landing_zone, retries=0).responses,
        lake,
        environment="prod",
    )

    def recover():
        return rows(
            recover_missing_pages(requests_df, transport, lake, "prod").pages,
            "request_id",
            "calls",
            "recovered",
        )

    assert recover() == multiset((2, 2, True), (3, 3, False), (4, 0, False))
    assert recover() == multiset((3, 2, True), (4, 0, False))
    gold = gold_table(lake)
    assert values(gold.read(), "order_id") == ["1", "2", "3"]
    assert [(load.mode, load.row_count) for load in gold.all_loads()] == [
        ("replace", 1),
        ("append", 1),
        ("append", 1),
    ]

    run_daily_pipeline(
        landed_responses(spark, lake.landing_zone).read(),
        lake,
        environment="prod",
        rerun=True,
    )
    assert values(gold.read(), "order_id") == ["1", "2", "3"]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [({"url": ""}, "no URL"), ({"request_id": 9}, "still failed")],
)
def test_strict_mode_raises_on_missing_url_or_failed_request(
    spark, lake, change, complaint
):
    transport = RecordedTransport(responses(spark, {}))
    with pytest.raises(DataQualityError, match=complaint):
        fetch_json(
            requests(spark, {}, change),
            transport,
            lake.landing_zone,
            retries=0,
            strict=True,
        )


def test_endless_slow_response_times_out():
    class SlowResponse(io.BytesIO):
        def read1(self, size):
            time.sleep(0.01)
            return b" "

    transport = HttpTransport(
        timeout=0.05, opener=lambda request, timeout: SlowResponse()
    )
    assert transport.get("https://shop.example/") == (None, None)


def test_untrusted_url_cannot_read_local_files(tmp_path):
    (tmp_path / "private.json").write_text("{}")
    assert HttpTransport().get((tmp_path / "private.json").as_uri()) == (None, None)


@pytest.mark.parametrize(
    ("charset", "encoding"),
    [("latin-1", "latin-1"), ("unheard-of", "utf-8"), ("utf-8", "utf-8-sig")],
)
def test_sends_headers_and_decodes_with_response_charset(charset, encoding):
    def open_url(request, timeout):
        response = io.BytesIO(
            f"{request.get_method()} {request.get_header('X-shop')} é".encode(encoding)
        )
        response.status, response.headers = 200, Message()
        response.headers["Content-Type"] = f"application/json; charset={charset}"
        return response

    assert HttpTransport(headers={"X-Shop": "7"}, opener=open_url).get(
        "http://shop.example/"
    ) == (200, "GET 7 é")
