"""Test extraction against a fake in-process API. All records and tokens are synthetic."""

import json
from datetime import timedelta
from math import ceil
from types import SimpleNamespace

import pytest

from hireloom.entities import ACTIVITY, APPLICATION, STAGE
from hireloom.plans.extract import Extract
from hireloom.plans.sync import Sync
from hireloom.sources import client as client_module
from hireloom.sources.client import ApiClient, Reply, http_transport
from hireloom.sources.pages import read_records
from hireloom.storage.warehouse import open_folders
from tests.builders import (
    API_BASE_URL,
    Tables,
    record,
    make_relationship,
    api_timestamp_at,
)
from tests.compare import to_dicts, df_from_columns, to_sorted_tuples

LANDING_TABLES = ["dim_pages", "fact_pages", "activity_pages", "link_responses"]


def make_fake_client(
    data_by_url: dict, failures: dict | None = None, request_log_path: str | None = None
) -> ApiClient:
    """Build a client for a fake API that paginates ``data_by_url``.

    Statuses in ``failures`` are returned first; a 200 there simulates a truncated body.
    """

    def connect():
        pending_failures = {
            key: list(statuses) for key, statuses in (failures or {}).items()
        }

        def send(request, headers):
            source = request["source"]
            url = request["url"]
            params = request["params"]
            if request_log_path:
                with open(request_log_path, "a") as log:
                    log.write(json.dumps([source, url, params]) + "\n")
            if headers != {"Authorization": f"made-up-{source}"}:
                return Reply(401)
            if statuses := pending_failures.get(
                (source, url, params.get("page[number]"))
            ):
                status = statuses.pop(0)
                return Reply(status, '{"data":[' if status == 200 else '{"data":[]}')
            data = data_by_url.get(url, [])
            if isinstance(data, dict) or not params:
                return Reply(200, json.dumps({"data": data}))
            page_size = int(params["page[size]"])
            page_number = int(params["page[number]"])
            page = data[(page_number - 1) * page_size : page_number * page_size]
            meta = {"page-count": ceil(len(data) / page_size)}
            return Reply(200, json.dumps({"data": page, "meta": meta}))

        return send

    return ApiClient(
        API_BASE_URL,
        lambda source: {"Authorization": f"made-up-{source}"},
        connect,
        2,
        first_wait=0,
    )


def test_delivery_is_extracted_without_duplicate_requests_and_syncs(
    spark, tmp_path, warehouse_dir
):
    tables = Tables(tmp_path / "data", without=LANDING_TABLES)
    tables.add_sources("north", "south")
    tables.add_sources("off", isactive="N")
    tables.add_stored(
        "wh_jobs", {"id": "1", "updated_at": api_timestamp_at(3, offset_hours=2)}
    )
    application_links = {
        "stage": make_relationship(f"{API_BASE_URL}/stage"),
        "job": make_relationship("https://elsewhere.example/job"),
    }
    candidate_links = {"activities": make_relationship(f"{API_BASE_URL}/acts")}
    data_by_url = {
        f"{API_BASE_URL}/company": record(1, name="Acme"),
        f"{API_BASE_URL}/job-applications": [
            record(n, application_links, updated_at=api_timestamp_at())
            for n in range(1, 62)
        ],
        f"{API_BASE_URL}/stage": record(5, name="Inbox"),
        f"{API_BASE_URL}/candidates": [
            record(1, candidate_links, updated_at=api_timestamp_at())
        ],
        f"{API_BASE_URL}/acts": [record(n, code="stage") for n in range(1, 32)],
    }
    failures = {
        ("north", f"{API_BASE_URL}/job-applications", "2"): [429, 503],
        ("south", f"{API_BASE_URL}/job-applications", "3"): [403],
    }
    request_log_path = tmp_path / "calls"
    data, warehouse = open_folders(spark, tables.path, warehouse_dir)
    client = make_fake_client(data_by_url, failures, str(request_log_path))
    delivery = Extract(
        data.active_sources(), data, warehouse, client, timedelta(days=1)
    ).run()
    result = Sync(data, warehouse, hold_back_incomplete=True).run()

    sent_requests = [
        json.loads(line) for line in request_log_path.read_text().splitlines()
    ]
    request_params = {
        (source, url.removeprefix(API_BASE_URL)): params
        for source, url, params in sent_requests
    }
    assert (
        len(sent_requests) == len(set(map(json.dumps, sent_requests))) + 2 == 2 * 14 + 2
    )
    assert request_params["north", "/company"] == {}
    assert request_params["north", "/jobs"] == {
        "include": "department,location,role,user",
        "filter[status]": "all",
        "filter[feed]": "public,internal",
        "filter[updated-at][from]": api_timestamp_at(2),
        "sort": "updated-at",
        "page[size]": "30",
        "page[number]": "1",
    }
    assert (
        request_params["south", "/jobs"]["filter[updated-at][from]"]
        == "2020-01-01T00:00:00.000+00:00"
    )
    assert sum(row["retries"] for row in to_dicts(delivery.counts)) == 2
    assert delivery.message == "Delivery 1: 30 requests, 1 pages and 2 links lost"
    log_entries = to_sorted_tuples(warehouse.run_log.read(), "log_type", "log_message")
    assert ("ERROR", delivery.message) in log_entries
    assert all(
        "/run_no=1/entity=" in file for file in data.read("fact_pages").inputFiles()
    )
    assert result.held_back == ["south/job_application"]
    assert to_sorted_tuples(
        warehouse.target(APPLICATION).read().groupBy("source").count()
    ) == [("north", 61)]
    assert to_sorted_tuples(warehouse.target(STAGE).read(), "source", "name") == [
        ("north", "Inbox")
    ]
    assert to_sorted_tuples(warehouse.target(ACTIVITY).read(), "id") == [
        ("31",),
        ("31",),
    ]


def test_truncated_first_page_is_retried_or_counted_as_lost(
    spark, tables, warehouse_dir
):
    url = f"{API_BASE_URL}/roles"
    failures = {("north", url, "1"): [200], ("south", url, "1"): [200] * 5}
    client = make_fake_client({url: [record(n) for n in range(61)]}, failures)
    data, warehouse = open_folders(spark, tables.path, warehouse_dir)
    delivery = Extract(data.active_sources(), data, warehouse, client).run("DIM")
    landed_counts_df = read_records(data.read("dim_pages")).groupBy("source").count()
    assert (to_sorted_tuples(landed_counts_df), delivery.lost_pages) == (
        [("north", 61)],
        1,
    )
    assert to_sorted_tuples(warehouse.run_log.read(), "log_type") == [("ERROR",)]


def test_failed_stage_link_request_logs_error(spark, tables, warehouse_dir):
    data_by_url = {
        f"{API_BASE_URL}/job-applications": [
            record(1, {"stage": make_relationship(f"{API_BASE_URL}/stage")})
        ]
    }
    client = make_fake_client(
        data_by_url, {("north", f"{API_BASE_URL}/stage", None): [404]}
    )
    data, warehouse = open_folders(spark, tables.path, warehouse_dir)
    delivery = Extract(data.active_sources(), data, warehouse, client).run("FACT")
    assert (delivery.lost_pages, delivery.lost_stages) == (0, 1)
    assert to_sorted_tuples(warehouse.run_log.read(), "log_type") == [("ERROR",)]


def test_each_delivery_gets_new_run_number_and_unique_ids(spark, tables, warehouse_dir):
    tables.add_page("roles", [], run_no=4)
    data, warehouse = open_folders(spark, tables.path, warehouse_dir)
    extract = Extract(data.active_sources(), data, warehouse, make_fake_client({}))
    for _ in range(2):
        extract.run("DIM")
    pages = to_dicts(data.read("dim_pages"))
    assert sorted(page["run_no"] for page in pages) == [4] + [5] * 12 + [6] * 12
    assert len({page["page_id"] for page in pages}) == 25
    assert len({page["scan_id"] for page in pages}) == 25


def test_retries_only_transient_failures_up_to_max_attempts(spark):
    statuses = {"a": [429, None, 500], "b": [401], "c": [503] * 9}
    failures = {
        ("north", f"{API_BASE_URL}/{name}", None): codes
        for name, codes in statuses.items()
    }
    urls = [
        *(f"{API_BASE_URL}/{name}" for name in statuses),
        f"{API_BASE_URL}.elsewhere.example/d",
    ]
    requests_df = df_from_columns(
        spark, source=["north"] * 4, entity=list("abcd"), url=urls
    )
    attempts_df = make_fake_client({}, failures).fetch(requests_df)
    actual = {}
    for _, name, status in to_sorted_tuples(
        attempts_df, "fetched_at", "entity", "status"
    ):
        actual.setdefault(name, []).append(status)
    assert actual == {
        "a": [429, None, 500, 200],
        "b": [401],
        "c": [503] * 5,
        "d": [421],
    }


def test_exponential_backoff_respects_retry_after_and_max_delay(monkeypatch):
    delays = []
    responses = iter([Reply(500), Reply(429, None, 300), *[Reply(500)] * 3])
    monkeypatch.setattr(client_module, "time", SimpleNamespace(sleep=delays.append))
    client = ApiClient(API_BASE_URL, dict, first_wait=2, longest_wait=10)
    list(client.attempts(lambda *_: next(responses), {"url": f"{API_BASE_URL}/a"}, {}))
    assert delays == [2, 300, 8, 10]


def test_http_transport_forwards_requests_and_handles_connection_errors():
    requests = pytest.importorskip("requests")
    sent_requests = []

    class FakeAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout, **_):
            sent_requests.append(
                (request.url, request.headers["Authorization"], timeout)
            )
            if "down" in request.url:
                raise requests.ConnectionError
            response = requests.Response()
            response.status_code, response._content = 429, "é".encode()
            response.headers["Retry-After"] = "3"
            return response

    session = requests.Session()
    session.mount("https://", FakeAdapter())
    send = http_transport(5, session)
    headers = {"Authorization": "made-up"}
    assert send(
        {"url": f"{API_BASE_URL}/jobs", "params": {"page[size]": "30"}}, headers
    ) == (429, "é", 3)
    assert send({"url": f"{API_BASE_URL}/down", "params": {}}, headers) == Reply(None)
    assert sent_requests[0] == (f"{API_BASE_URL}/jobs?page%5Bsize%5D=30", "made-up", 5)


@pytest.mark.parametrize(
    "header, seconds",
    [("7", 7), ("Thu, 01 Jan 1970 00:02:00 GMT", 20), ("soon", 0), ("", 0)],
)
def test_parse_retry_after_accepts_seconds_or_http_date(monkeypatch, header, seconds):
    monkeypatch.setattr(client_module, "time", SimpleNamespace(time=lambda: 100))
    assert client_module.parse_retry_after(header) == seconds
