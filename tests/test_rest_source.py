"""The weather API data source, answered from files instead of the network."""

from __future__ import annotations

import json
import re

import pytest

from aerolake.plans.bronze import PagesNotRecovered, ingest_weather
from aerolake.plans.lake import Lake, current_marks, read_bronze
from aerolake.sources.rest import HttpWeatherApi, RecordedWeatherApi, fetch_every_page, page_url, url_key
from tests.lakefixtures import ts

BASE = "https://weather.invalid/v1/conditions"
# An invented credential for the test.
TOKEN = "made-up-token-123"


def micros(text: str) -> int:
    return int(ts(text).timestamp() * 1_000_000)


def write_answers(folder, after: str, pages: dict[int, list[dict]]):
    for page, answers in pages.items():
        path = folder / f"{url_key(page_url(BASE, after, page))}.json"
        path.write_text(json.dumps(answers))


RECORDS = [
    {"flight_id": "F1", "weather_conditions": "clear", "updated_at": "2024-01-03T06:00:00+02:00", "delay_minutes": 3},
    {"flight_id": "F2", "weather_conditions": "fog", "updated_at": "2024-01-01T00:00:00Z", "delay_minutes": 1},
]


def http(folder) -> HttpWeatherApi:
    return HttpWeatherApi(TOKEN, {"transport": f"files:{folder}", "backoff": "0"})


EMPTY = [{"status": 200, "body": "[]"}]


def test_pages_are_fetched_with_retries_until_an_empty_one(spark, tmp_path):
    after = "2024-01-02T00:00:00.000000Z"
    write_answers(tmp_path, after, {
        1: [{"status": 503, "body": "<html>503</html>"}, {"status": 200, "body": json.dumps(RECORDS)}],
        2: EMPTY,
    })
    df = fetch_every_page(spark, http(tmp_path), [BASE], micros("2024-01-02 00:00:00"), str(tmp_path / "landing"))
    rows = [(r["request_url"], r["status"]) for r in df.collect()]
    assert sorted(s for _, s in rows) == [200, 200, 503]
    assert all("updated_after=2024-01-02T00%3A00%3A00.000000Z" in u for u, _ in rows)
    assert len({u for u, _ in rows}) == 2


def test_token_stays_out_of_the_plan(spark, tmp_path, capsys):
    api = http(tmp_path)
    api.ask(spark, [(BASE, 1)], "").explain(True)
    assert TOKEN not in capsys.readouterr().out + repr(api)


def test_ingest_from_the_api_refilters_by_mark(spark, tmp_path):
    lake = Lake.fresh(spark, "rest")

    def fetch(low, landing):
        return fetch_every_page(spark, http(tmp_path), [BASE], low, landing)

    write_answers(tmp_path, "1970-01-01T00:00:00.000000Z", {1: [{"status": 200, "body": json.dumps(RECORDS)}], 2: EMPTY})
    batch = ingest_weather(spark, fetch, lake)
    assert batch.n_rows == 2
    assert current_marks(spark, lake)["api"] == micros("2024-01-03 04:00:00")
    # the next run sends the new mark; the server ignores it and repeats both records
    write_answers(tmp_path, "2024-01-03T04:00:00.000000Z", {1: [{"status": 200, "body": json.dumps(RECORDS)}], 2: EMPTY})
    assert ingest_weather(spark, fetch, lake).n_rows == 0


def _answers(spark, pages: dict[tuple[str, int], list[tuple[int, str]]]):
    rows = [(e, p, k, *answer) for (e, p), answers in pages.items() for k, answer in enumerate(answers, 1)]
    return spark.createDataFrame(rows, "endpoint string, page int, attempt int, status int, body string")


def _load(spark, answers, block=2):
    lake = Lake.fresh(spark, "live")
    endpoints = [r.endpoint for r in answers.select("endpoint").distinct().collect()]
    api = RecordedWeatherApi(answers)
    return lake, lambda: ingest_weather(spark, lambda low, landing: fetch_every_page(spark, api, endpoints, low, landing, block), lake)


def test_every_page_of_every_zone_is_loaded(spark):
    """Many more pages than one block, retries, and pages behind the end that never answer well."""
    def record(flight):
        return json.dumps([{"flight_id": flight, "updated_at": "2024-01-03T00:00:00Z"}])

    pages = {("a", p): [(503, "")] * (p % 4) + [(200, record(f"A{p}"))] for p in range(1, 24)}
    pages |= {("a", 24): [(200, "[]")], ("a", 25): [(500, "")] * 9, ("b", 1): [(200, record("B1"))], ("c", 1): [(200, "[]")], ("c", 2): [(200, record("C2"))]}
    lake, load = _load(spark, _answers(spark, pages))
    assert load().n_rows == 24
    assert {r.flight_id for r in read_bronze(spark, lake, "api").collect()} == {f"A{p}" for p in range(1, 24)} | {"B1"}


def test_a_page_that_stays_broken_fails_the_load(spark):
    lake, load = _load(spark, _answers(spark, {("a", 1): [(200, '[{"updated_at": "2024-01-03"}]')], ("a", 2): [(200, "[{")] * 5}))
    with pytest.raises(PagesNotRecovered):
        load()
    assert read_bronze(spark, lake, "api").count() == 0 and current_marks(spark, lake)["api"] == 0


def test_a_page_that_answers_well_late_is_loaded(spark):
    """However many attempts a recorded page needs; what it answered afterwards does not count."""
    def record(flight):
        return json.dumps([{"flight_id": flight, "updated_at": "2024-01-03T00:00:00Z"}])

    pages = {("a", 1): [(503, "")] * 6 + [(200, record("late")), (200, record("later"))], ("a", 2): [(429, "")] * 4 + [(200, "[]")]}
    lake, load = _load(spark, _answers(spark, pages))
    assert load().n_rows == 1
    assert [r.flight_id for r in read_bronze(spark, lake, "api").collect()] == ["late"]


def test_an_endpoint_that_is_down_ends_the_load(spark, tmp_path):
    """Made-up answers: every page fails, and so would any number of further ones."""
    write_answers(tmp_path, "1970-01-01T00:00:00.000000Z", {p: [{"status": 500, "body": ""}] for p in range(1, 5)})
    lake = Lake.fresh(spark, "down")
    with pytest.raises(PagesNotRecovered):
        ingest_weather(spark, lambda low, landing: fetch_every_page(spark, http(tmp_path), [BASE], low, landing), lake)
    asked = spark.read.parquet(lake.landing("weather_pages", 0))
    assert asked.agg({"page": "max"}).first()[0] == 4


def test_a_body_with_nan_is_asked_for_again(spark, tmp_path):
    good = json.dumps(RECORDS)
    write_answers(tmp_path, "1970-01-01T00:00:00.000000Z", {1: [{"status": 200, "body": good.replace("3}", "NaN}")}, {"status": 200, "body": good}], 2: EMPTY})
    lake = Lake.fresh(spark, "nan")
    batch = ingest_weather(spark, lambda low, landing: fetch_every_page(spark, http(tmp_path), [BASE], low, landing), lake)
    assert batch.n_rows == 2


def test_recorded_answers_are_not_broadcast(spark, tmp_path, capsys):
    """Only the requests travel to every task, however small the table of answers is.  The answer is made up."""
    path = str(tmp_path / "answers")
    _answers(spark, {("a", 1): [(200, "[]")]}).write.parquet(path)
    asked = RecordedWeatherApi(spark.read.parquet(path)).ask(spark, [("a", 1), ("a", 2)], "2024-01-01")
    asked.explain("formatted")
    sent = re.findall(r"BroadcastExchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sent and not any("body" in columns for columns in sent)
    assert sorted((r.page, r.body) for r in asked.collect()) == [(1, "[]"), (2, "[]")]
