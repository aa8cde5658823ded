"""Tests for API fetching, using fake services that need no network access."""

import io
import json
import sys
import urllib.error
import urllib.request
from dataclasses import replace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, expr

from atrium.cli import main
from atrium.footfall import cameras, people_flow
from atrium.plans.fetching import FetchRun, as_flow_pages, as_lookups, as_responses
from atrium.plans.loads import Setup, run_loads
from atrium.sources.services import (
    Response,
    RateLimitedClient,
    RequestLimits,
    Service,
    http_service,
)
from atrium.sources.tables import read_tables
from atrium.vehicles.lookups import get_latest_details, with_outcome
from atrium.vehicles.pricing import consolidate_vehicles
from atrium.vehicles.tables import PRICES
from tests.support import at, make_raw_df, collect_sorted_tuples, make_weather_response

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOW = at("2025-11-17 00:01")
NO_BACKOFF_LIMITS = RequestLimits(None, lanes=2, retries=1, first_backoff_seconds=0)


class FakeClock:
    now = 0.0

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


def make_scripted_lane(
    limits: RequestLimits, *responses: Response
) -> tuple[RateLimitedClient, list]:
    clock = FakeClock()
    calls = []
    response_iter = iter(responses)

    def transport(address, skip):
        calls.append((clock.now, skip))
        return next(response_iter)

    return RateLimitedClient(transport, limits, clock), calls


def ok(**document) -> Response:
    return Response(200, json.dumps(document))


def test_client_respects_its_share_of_rate_limit():
    client, calls = make_scripted_lane(
        RequestLimits(requests_per_minute=10, lanes=2), *[ok()] * 3
    )
    for _ in range(3):
        client.ask("x", None)
    assert [time for time, _ in calls] == [0, 12, 24]


def test_retries_only_transient_errors_with_exponential_backoff():
    client, calls = make_scripted_lane(
        RequestLimits(None, retries=3),
        Response(None),
        Response(429),
        Response(503),
        Response(404),
        Response(403),
    )
    assert [client.ask("x", None), client.ask("y", None)] == [
        (Response(404), 4),
        (Response(403), 1),
    ]
    assert [time for time, _ in calls] == [0, 5, 15, 35, 35]


def test_pagination_stops_at_empty_page_despite_has_more():
    client, calls = make_scripted_lane(
        NO_BACKOFF_LIMITS,
        ok(items=[1, 2], has_more=True),
        ok(items=[3], has_more=True),
        ok(items=[], has_more=True),
    )
    assert len(list(client.pages("x"))) == 3
    assert [skip for _, skip in calls] == [0, 2, 3]


def test_http_transport_builds_requests_and_handles_errors(spark, monkeypatch):
    sent_requests = []

    def failing_urlopen(request, timeout):
        sent_requests.append((request.full_url, request.get_header("Accept")))
        if "slow" in request.full_url:
            raise TimeoutError
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO("já".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    service = http_service(
        col("object_id"),
        NO_BACKOFF_LIMITS,
        {"Accept": "application/json"},
        page_size=50,
    )
    assert service.transport("https://counter.example/a?b=1", 100) == Response(
        429, "já"
    )
    assert service.transport("https://slow.example", None) == Response(None)
    assert sent_requests[0] == (
        "https://counter.example/a?b=1&skip=100&limit=50",
        "application/json",
    )


def test_cli_fetches_and_loads_responses(
    spark, warehouse, small_dir, tmp_path, monkeypatch
):
    body = make_weather_response(1, NOW, n_days=2)["body_json"]

    def fake_http_get(url, skip, **options):
        return (
            Response(200, body)
            if url == "https://weather.example/?city=1"
            else Response(404)
        )

    monkeypatch.setattr("atrium.sources.services.http_get", fake_http_get)
    weather_config = {
        "url": "https://weather.example/?city={object_id}",
        "limits": {"requests_per_minute": 6000},
    }
    (tmp_path / "services.json").write_text(json.dumps({"weather": weather_config}))
    path_args = ["--data", small_dir, "--warehouse", warehouse.folder.path]
    assert main(["fetch", str(tmp_path / "services.json"), *path_args]) == 0
    assert main(["run", "weather_load", "--fetched", *path_args]) == 0
    assert collect_sorted_tuples(
        warehouse.read("weather_forecast"), "id_cidade", "day_no"
    ) == [(1, 1), (1, 2)]


def make_service(transport, paged: bool = False, address: str = "object_id") -> Service:
    return Service(
        lambda requests: requests.withColumn("address", expr(address)),
        transport,
        NO_BACKOFF_LIMITS,
        paged,
    )


def test_people_counter_endpoints_are_crawled_and_responses_can_be_loaded(
    spark, warehouse
):
    def get_counts(time_range, skip):
        assert time_range == "2025-11-13T00:00:00-03:00 2025-11-16T23:59:59-03:00"
        return ok(
            items=[
                {
                    "created_at": f"2025-11-15T1{skip}:00:00Z",
                    "direction_in": {"total": 5},
                }
            ],
            has_more=skip == 0,
        )

    services = {
        "units": make_service(
            lambda _, skip: ok(
                items=[{"id": f"u{skip}", "name": "Boto"}], has_more=skip == 0
            ),
            paged=True,
        ),
        "unit": make_service(
            lambda unit, _: (
                ok(videos=[{"id": f"{unit}-cam"}]) if unit == "u1" else Response(500)
            )
        ),
        "video": make_service(lambda camera, _: ok(name=camera.upper())),
        "counts": make_service(
            get_counts, paged=True, address="start_time || ' ' || end_time"
        ),
    }
    run = FetchRun(warehouse, services, NOW)
    assert run.people_counters() == {"units": 2, "unit": 2, "video": 1, "counts": 2}

    malls = make_raw_df(
        spark, "malls", [{"ds_sigla": "BB", "mall_no": 1, "name_keys": ["boto"]}]
    )
    cameras.load_cameras(warehouse, as_responses(run.all_landed()), malls)
    assert collect_sorted_tuples(
        warehouse.read(cameras.CAMERAS), "id_unit", "ds_camera", "ds_sigla"
    ) == [("u1", "U1-CAM", "BB")]
    flow = people_flow.get_latest_counts(as_flow_pages(run.landed("counts")))
    assert collect_sorted_tuples(flow, "id_camera", "dt_fluxo", "nr_entrada") == [
        ("u1-cam", at("2025-11-15 07:00"), 5),
        ("u1-cam", at("2025-11-15 08:00"), 5),
    ]


def test_resumed_run_fetches_only_pending_requests(spark, warehouse):
    statuses = {
        "abc 1234": "N",
        "ABC1235": "E",
        "ABC1236": "S",
        "ABC1237": "N",
        "junk": "N",
    }
    queue = make_raw_df(
        spark,
        "plate_queue",
        (
            {"ds_placa": plate, "ds_status": status}
            for plate, status in statuses.items()
        ),
    )
    initial_responses = {
        "ABC-1234": ok(encontrado=True),
        "ABC-1235": Response(429),
        "ABC-1237": Response(404),
    }
    initial_service = make_service(
        lambda plate, _: initial_responses[plate], address="display_plate"
    )
    assert FetchRun(warehouse, {"registry": initial_service}, NOW).registry(queue) == {
        "registry": 3
    }

    resumed_run = FetchRun(
        warehouse, {"registry": make_service(lambda *_: ok(encontrado=False))}, NOW
    )
    assert resumed_run.registry(queue) == {"registry": 1}
    assert collect_sorted_tuples(
        with_outcome(as_lookups(resumed_run.landed("registry"))),
        "ds_placa",
        "outcome",
        "reason",
    ) == [
        ("ABC1234", "S", None),
        ("ABC1235", "I", "NOT_FOUND_IN_DATABASE"),
        ("ABC1237", "I", "404_NOT_FOUND"),
    ]


def test_http_errors_and_truncated_pages_are_reported_and_refetched(
    spark, warehouse, small_dir
):
    def truncate_second_page(_, skip):
        return (
            Response(200, '{"items": [{"id')
            if skip
            else ok(items=[{"id": "u"}], has_more=True)
        )

    tables = read_tables(spark, small_dir, "malls", "plate_queue", "price_catalog")
    failing_services = {
        "weather": make_service(lambda *_: Response(503)),
        "units": make_service(truncate_second_page, paged=True),
    }
    failures = FetchRun(warehouse, failing_services, NOW).everything(*tables).failures
    assert (
        "status 503" in failures["weather requests"]
        and "broken page" in failures["units requests"]
    )

    def get_valid_page(_, skip):
        return ok(items=[{"id": "u"}], has_more=not skip)

    healthy_services = {
        "weather": make_service(lambda *_: ok()),
        "units": make_service(get_valid_page, paged=True),
    }
    assert not FetchRun(warehouse, healthy_services, NOW).everything(*tables).failures


def test_responses_are_committed_in_batches(spark, warehouse, monkeypatch):
    original_store = FetchRun.store

    def store_then_fail(*args):
        raise OSError(f"power cut after {original_store(*args)} answers")

    service = replace(
        make_service(lambda *_: ok()),
        limits=RequestLimits(60_000, minutes_per_commit=10 / 60_000),
    )
    run = FetchRun(warehouse, {"video": service}, NOW)
    requests = spark.range(30).selectExpr("string(id) AS object_id")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FetchRun, "store", store_then_fail)
        run.land("video", requests)
    n_stored = run.landed("video").count()
    assert 0 < n_stored < 30 and run.land("video", requests) == {"video": 30 - n_stored}


def test_fetched_prices_are_loaded_into_price_table(spark, warehouse, awkward_dir):
    lookups, catalog = read_tables(spark, awkward_dir, "plate_lookups", "price_catalog")
    consolidate_vehicles(warehouse, get_latest_details(lookups), NOW)
    FetchRun(
        warehouse,
        {"prices": make_service(lambda *_: ok(valor="R$ 1,00"))},
        at("2025-10-01"),
    ).prices(catalog)
    FetchRun(
        warehouse, {"prices": make_service(lambda *_: ok(valor="R$ 2,00"))}, NOW
    ).prices(catalog)
    run_loads(
        Setup(warehouse, awkward_dir, fetched=True), {"vehicle_price_cycle": [NOW]}
    )
    assert set(collect_sorted_tuples(warehouse.read(PRICES), "vl_numerico")) == {(2,)}
