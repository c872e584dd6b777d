"""The hand-sized golden case and multi-run scenarios of the incremental lake."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.plans.bronze import PagesNotRecovered, ingest_checkins, ingest_tickets, ingest_weather
from aerolake.plans.lake import Lake, current_marks, read_bronze, read_control
from aerolake.plans.layers import build_silver, publish_gold
from aerolake.sinks.layers import publish, replace_named_table
from aerolake.sources.tickets import TableTicketSource
from tests.lakefixtures import (
    GOLDEN_CHECKINS,
    GOLDEN_GOLD,
    GOLDEN_TICKETS,
    GOLDEN_WEATHER,
    HEADER,
    PAGE_URL,
    gold_tuples,
    lines_df,
    pages_df,
    tickets_df,
    ts,
)


def micros(text: str) -> int:
    return int(ts(text).timestamp() * 1_000_000)


@pytest.fixture
def feeds(spark):
    return {
        "lines": lines_df(spark, {"golden.csv": GOLDEN_CHECKINS}),
        "tickets": tickets_df(spark, GOLDEN_TICKETS),
        "pages": pages_df(spark, [(1, PAGE_URL, "2024-01-02 01:00:00", 200, GOLDEN_WEATHER)]),
    }


def load_all(spark, lake, f):
    return (
        ingest_checkins(spark, f["lines"], lake),
        ingest_tickets(spark, TableTicketSource(f["tickets"]), lake),
        ingest_weather(spark, f["pages"], lake),
    )


@pytest.fixture
def golden_lake(spark, feeds):
    lake = Lake.fresh(spark, "golden")
    load_all(spark, lake, feeds)
    build_silver(spark, lake)
    publish_gold(spark, lake)
    return lake


def control_count(spark, lake):
    return read_control(spark, lake).count()


def test_golden_gold(spark, golden_lake):
    gold = spark.read.parquet(golden_lake.gold)
    assert Counter(gold_tuples(gold)) == Counter(GOLDEN_GOLD)


def test_golden_marks(spark, golden_lake):
    assert current_marks(spark, golden_lake) == {
        "csv": micros("2024-01-02 11:00:00"),
        "sql": micros("2024-01-05 23:30:00"),
        "api": micros("2024-01-02 00:00:00"),
    }


def test_rerun_adds_nothing(spark, golden_lake, feeds):
    batches = load_all(spark, golden_lake, feeds)
    assert [b.n_rows for b in batches] == [0, 0, 0]
    assert not any(b.committed for b in batches)
    assert control_count(spark, golden_lake) == 3
    build_silver(spark, golden_lake)
    gold = publish_gold(spark, golden_lake)
    assert Counter(gold_tuples(gold)) == Counter(GOLDEN_GOLD)


def test_tie_with_mark_is_not_loaded(spark, golden_lake):
    late = lines_df(spark, {
        "golden.csv": GOLDEN_CHECKINS,
        "next.csv": [HEADER, "7,Gil,F1,MAD,LIM,2024-01-02 11:00:00", "8,Hana,F1,MAD,LIM,2024-01-02 11:00:00.000001"],
    })
    batch = ingest_checkins(spark, late, golden_lake)
    assert batch.n_rows == 1
    ids = [r["passenger_id"] for r in read_bronze(spark, golden_lake, specs.SOURCE_CSV).collect()]
    assert "8" in ids and "7" not in ids


def test_late_row_is_skipped(spark, golden_lake):
    late = lines_df(spark, {"golden.csv": GOLDEN_CHECKINS, "old.csv": [HEADER, "9,Ivo,F1,MAD,LIM,2023-12-31 10:00:00"]})
    assert ingest_checkins(spark, late, golden_lake).n_rows == 0


def test_failed_commit_then_retry(spark, golden_lake):
    more = lines_df(spark, {"golden.csv": GOLDEN_CHECKINS, "more.csv": [HEADER, "10,Jon,F3,SCL,EZE,2024-01-03 10:00:00"]})

    def crash(_):
        raise RuntimeError("injected")

    with pytest.raises(RuntimeError):
        ingest_checkins(spark, more, golden_lake, before_commit=crash)
    # the uncommitted batch is invisible
    assert read_bronze(spark, golden_lake, specs.SOURCE_CSV).count() == 4
    assert control_count(spark, golden_lake) == 3
    ingest_checkins(spark, more, golden_lake)
    rows = read_bronze(spark, golden_lake, specs.SOURCE_CSV).select("file_name", "line_no").collect()
    assert len(rows) == 5 and len(set(rows)) == 5
    assert control_count(spark, golden_lake) == 4


def test_empty_api_page_is_a_no_op(spark, golden_lake):
    pages = pages_df(spark, [(2, PAGE_URL + "2", "2024-01-03 00:00:00", 200, [])])
    batch = ingest_weather(spark, pages, golden_lake)
    assert batch.n_rows == 0 and not batch.committed
    assert control_count(spark, golden_lake) == 3


@pytest.mark.parametrize("body", ['{"error": "x"}', "<html>down</html>"])
def test_bad_api_page_fails_without_writing(spark, golden_lake, body):
    pages = pages_df(spark, [(3, PAGE_URL + "3", "2024-01-03 00:00:00", 200, body)])
    before = read_bronze(spark, golden_lake, specs.SOURCE_API).count()
    with pytest.raises(PagesNotRecovered):
        ingest_weather(spark, pages, golden_lake)
    assert read_bronze(spark, golden_lake, specs.SOURCE_API).count() == before
    assert current_marks(spark, golden_lake)["api"] == micros("2024-01-02 00:00:00")


def test_retried_page_is_recovered(spark, golden_lake):
    url = PAGE_URL + "4"
    rec = {"flight_id": "F3", "weather_conditions": "rain", "updated_at": "2024-01-03T00:00:00Z", "delay_minutes": 1}
    pages = pages_df(spark, [
        (4, url, "2024-01-03 00:00:00", 503, "<html>503</html>"),
        (5, url, "2024-01-03 00:05:00", 200, [rec]),
    ])
    assert ingest_weather(spark, pages, golden_lake).n_rows == 1


def test_mixed_offsets_mark_is_greatest_instant(spark, golden_lake):
    recs = [
        {"flight_id": "F1", "weather_conditions": "rain", "updated_at": "2024-01-03T01:00:00+02:00"},
        {"flight_id": "F1", "weather_conditions": "rain", "updated_at": "2024-01-02T23:30:00Z"},
    ]
    pages = pages_df(spark, [(6, PAGE_URL + "6", "2024-01-04 00:00:00", 200, recs)])
    batch = ingest_weather(spark, pages, golden_lake)
    assert batch.max_change_micros == micros("2024-01-02 23:30:00")


def test_reordered_header_is_quarantined(spark, golden_lake):
    bad = lines_df(spark, {
        "golden.csv": GOLDEN_CHECKINS,
        "swapped.csv": ["passenger_id,name,flight_id,destination,origin,created_at", "11,Kai,F1,LIM,MAD,2024-01-04 10:00:00"],
    })
    assert ingest_checkins(spark, bad, golden_lake).n_rows == 0
    quarantined = spark.read.parquet(golden_lake.quarantine("checkin_headers")).collect()
    assert [r["file_name"] for r in quarantined] == ["swapped.csv"]


def test_gold_overwrite_drops_other_dates(spark, golden_lake):
    one_day = spark.read.parquet(golden_lake.gold).filter(F.col("fecha") == "2024-01-05")
    publish(one_day, golden_lake.gold + "_copy", "fecha")
    publish(spark.read.parquet(golden_lake.gold + "_copy"), golden_lake.gold, "fecha")
    dates = {r["fecha"].isoformat() for r in spark.read.parquet(golden_lake.gold).select("fecha").distinct().collect()}
    assert dates == {"2024-01-05"}


def test_append_mode_keeps_dates(spark, golden_lake):
    day = spark.read.parquet(golden_lake.gold).filter(F.col("fecha") == "2024-01-02")
    publish(day, golden_lake.gold + "_appended", "fecha")
    publish(spark.read.parquet(golden_lake.gold).filter(F.col("fecha") == "2024-01-05"),
            golden_lake.gold + "_appended", "fecha", mode="append")
    dates = {r["fecha"].isoformat() for r in spark.read.parquet(golden_lake.gold + "_appended").select("fecha").distinct().collect()}
    assert dates == {"2024-01-02", "2024-01-05"}


def test_silver_without_ticket_layer(spark, feeds):
    lake = Lake.fresh(spark, "no-tickets")
    ingest_checkins(spark, feeds["lines"], lake)
    ingest_weather(spark, feeds["pages"], lake)
    silver = build_silver(spark, lake)
    # Ana x two F1 reports, passenger 2 (no flight), Caro (no report), Dani x one F2 report
    assert silver.count() == 5
    assert silver.filter(F.col("ticket_price").isNotNull()).count() == 0


def test_weather_join_emits_max_one_or_matches(spark, golden_lake):
    silver = spark.read.parquet(golden_lake.silver)
    per_flight = {r["flight_id"]: r["n"] for r in silver.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    # two reconciled rows x two reports; F2: two rows x one report; F3, F4, NULL: one row each
    assert per_flight == {"F1": 4, "F2": 2, "F3": 1, "F4": 1, None: 1}


def test_named_table_follows_the_lake_that_fills_it(spark, tmp_path):
    first, second = f"{tmp_path}/first", f"{tmp_path}/second lake's"
    schema = spark.range(0).withColumn("day", F.lit("")).schema
    try:
        replace_named_table(spark.range(3).withColumn("day", F.lit("a")), "moved_table", schema, first)
        for rows in (5, 2):
            table = replace_named_table(spark.range(rows).select(F.lit("b").alias("day"), "id"), "moved_table", schema, second)
            assert sorted(map(tuple, table.collect())) == [(i, "b") for i in range(rows)]
        assert spark.read.parquet(first).count() == 3
        assert spark.read.parquet(second).count() == 2
    finally:
        spark.sql("DROP TABLE IF EXISTS moved_table")
