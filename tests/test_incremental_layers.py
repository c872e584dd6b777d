"""Layers that are brought up to date in steps equal those built at once.  All feeds are invented."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolake import jobs, specs
from aerolake import reference_sql as ref
from aerolake.operators import asof
from aerolake.operators.asof import join_latest
from aerolake.plans import refresh
from aerolake.plans.bookings import read_ticket_history, update_ticket_history
from aerolake.plans.bronze import ingest_checkins, ingest_tickets, ingest_weather
from aerolake.plans.filelog import read_file_log, rows_by_run, take_new_files
from aerolake.plans.lake import Lake, read_bronze
from aerolake.plans.layers import build_silver, publish_gold, publish_passenger_sketches
from aerolake.plans.refresh import read_refreshed_silver, refresh_silver, start_silver
from aerolake.sources.tickets import TableTicketSource
from tests.conftest import data_dir, duck_rows, spark_rows
from tests.lakefixtures import HEADER, lines_df, pages_df, tickets_df


def random_feeds(spark, seed: int):
    """Three batches of each feed, later ones with later times, over few passengers and flights."""
    rng = random.Random(seed)
    files, tickets, pages = {}, [], []
    batches = []
    for day in (1, 2, 3):
        at = lambda: f"2024-01-0{day} {rng.randint(0, 23):02}:{rng.randint(0, 59):02}:00"
        who = lambda: rng.choice(["", *map(str, range(1, 15))])
        flight = lambda: rng.choice(["", "F1", "F2", "F3", "F4", "F5"])
        files[f"{day}.csv"] = [HEADER, *(f"{who()},N{rng.randint(1, 3)},{flight()},A,B,{at()}" for _ in range(rng.randint(0, 8)))]
        tickets += [(int(p) if (p := who()) else None, "T", flight() or None, "10.00", at()) for _ in range(rng.randint(0, 8))]
        records = [{"flight_id": flight(), "weather_conditions": "fog", "updated_at": at()} for _ in range(rng.randint(0, 3))]
        pages.append((day, f"https://weather.invalid/?page={day}", f"2024-01-0{day} 23:59:59", 200, records))
        batches.append((lines_df(spark, dict(files)), TableTicketSource(tickets_df(spark, list(tickets))), pages_df(spark, list(pages))))
    return batches


@pytest.mark.parametrize("seed", range(3))
def test_refreshed_silver_equals_a_rebuild(spark, seed):
    lake, before = Lake.fresh(spark, "random"), None
    for lines, tickets, pages in random_feeds(spark, seed):
        ingest_checkins(spark, lines, lake)
        ingest_tickets(spark, tickets, lake)
        ingest_weather(spark, pages, lake)
        changes = Counter()
        if before is None:
            start_silver(spark, lake)
        else:
            for *row, old, new in refresh_silver(spark, lake).collect():
                changes[tuple(row)] = new - old
            assert refresh_silver(spark, lake).count() == 0
        got = Counter(map(tuple, read_refreshed_silver(spark, lake).collect()))
        assert got == Counter(map(tuple, build_silver(spark, lake).collect()))
        if before is not None:
            assert changes == Counter({row: n for row in got | before if (n := got[row] - before[row])})
        before = got


def test_untouched_rows_stay_in_their_files(spark):
    lake = Lake.fresh(spark, "untouched")
    ingest_checkins(spark, lines_df(spark, {"a.csv": [HEADER, *(f"{i},N,F{i},A,B,2024-01-01 00:00:00" for i in range(20))]}), lake)
    start_silver(spark, lake)
    ingest_tickets(spark, TableTicketSource(tickets_df(spark, [(7, "T", "F7", "1.00", "2024-01-02 00:00:00")])), lake)
    changed = refresh_silver(spark, lake).collect()
    assert {(r.passenger_id, r.ticket_price, r.copies_before, r.copies_after) for r in changed} == {("7", None, 1, 0), ("7", 1.0, 0, 1)}
    written = spark.read.parquet(f"{lake.root}/silver/refreshed/passengers/rows/generation=1")
    assert [r.passenger_id for r in written.collect()] == ["7"]


@pytest.mark.parametrize("days", [(1, 2, 3, 4, 5, 6), (2, 5, 6), (6,)])
def test_file_runs_give_the_same_lake_however_they_are_grouped(spark, days):
    row = "1,N,F,A,B,2024-01-0{} 00:00:00"
    lines = lines_df(spark, {
        "first.csv": [HEADER, row.format(3), row.format(3)],
        "late.csv": [HEADER, row.format(1), "1,N,F,A,B,never"],
        "first_resend.csv": [HEADER, row.format(3), row.format(3)],
        "shuffled.csv": ["name,passenger_id,flight_id,origin,destination,created_at", row.format(1)],
        "not listed.csv": [HEADER, row.format(2)],
    })
    at = lambda d, h=0: dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [("first.csv", at(1, 5), 1), ("late.csv", at(4), 1), ("first_resend.csv", at(5, 1), 1), ("shuffled.csv", at(2), 1)], specs.CHECKIN_FILES
    )
    lake = Lake.fresh(spark, "by-file")
    for day in days:
        for _ in range(2):  # a repeated run changes nothing
            take_new_files(spark, lines, files, lake, dt.date(2024, 1, day), dt.date(2024, 1, 2))
    got = rows_by_run(read_bronze(spark, lake, specs.SOURCE_CSV, keep_batch=True)).select("run_date", "file_name", "line_no").collect()
    assert sorted((r.run_date.day, r.file_name, r.line_no) for r in got) == [(2, "first.csv", 2), (2, "first.csv", 3), (5, "late.csv", 2)]
    log = {r.file_name: (r.status, r.run_date.day) for r in read_file_log(spark, lake).collect()}
    assert log == {"first.csv": ("loaded", 2), "late.csv": ("loaded", 5), "first_resend.csv": ("resend", 6), "shuffled.csv": ("quarantined", 3)}


def test_history_by_small_loads_equals_one_load(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 6), rng.choice("NM"), rng.choice(["F1", "F2", None]), rng.choice(["1.00", "2.00", None]), f"2024-01-01 0{h}:00:00") for h in range(9) for _ in range(8)]
    source, small, whole = tickets_df(spark, rows), Lake.fresh(spark, "small"), Lake.fresh(spark, "whole")
    for hour in range(9):
        ingest_tickets(spark, TableTicketSource(source, as_of=dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)), small)
        update_ticket_history(spark, small)
    ingest_tickets(spark, TableTicketSource(source), whole)
    expected = Counter(map(tuple, update_ticket_history(spark, whole).collect()))
    assert Counter(map(tuple, read_ticket_history(spark, small).collect())) == expected
    assert Counter(map(tuple, update_ticket_history(spark, small).collect())) == expected


def test_latest_row_at_or_before_a_time(spark):
    """Against brute force, with ties, nulls, repeats, and a key that holds most of both sides."""
    rng = random.Random(7)
    moment = lambda: None if rng.random() < 0.05 else dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=30 * rng.randint(0, 200))
    key = lambda: rng.choice(["hot"] * 6 + ["a", "b", None])
    left = [(i // 2, key(), moment()) for i in range(300)]
    right = [(key(), moment(), rng.choice([None, 1, 2]), rng.choice("xyz")) for _ in range(300)]
    got = join_latest(
        spark.createDataFrame(left, "id int, k string, t timestamp"), spark.createDataFrame(right, "k string, t timestamp, tie int, v string"),
        ("k", "k"), ("t", "t"), ("tie", "v"),
    ).select("id", "k", F.unix_micros("t"), "latest.at", "latest.tie", "latest.v").collect()

    def micros(t):
        return t and int(t.timestamp() * 1_000_000)

    def latest(k, t):
        found = [(micros(u), tie, v) for l, u, tie, v in right if k and t and u and l == k and u <= t]
        return max(found, key=lambda x: (x[0], x[1] or 0, x[2]), default=(None, None, None))

    assert Counter(map(tuple, got)) == Counter((i, k, micros(t), *latest(k, t)) for i, k, t in left)


def test_rolling_passengers_are_close_to_the_exact_number(spark):
    folder = data_dir("sf0.01")
    _, exact = duck_rows(folder, ref.ROLLING_PASSENGERS_EXACT)
    got = {r[0]: r[1:] for r in spark_rows(jobs.rolling_passengers(spark, folder))}
    assert set(got) == {r[0] for r in exact}
    assert all(abs(e - g) <= 0.05 * e for day, *row in exact for e, g in zip(row, got[day]))


def test_a_further_day_leaves_the_other_sketches_alone(spark):
    lake = Lake.fresh(spark, "sketches")
    ingest_checkins(spark, lines_df(spark, {"a.csv": [HEADER, *(f"{i},N,F,A,B,2024-01-0{1 + i % 3} 00:00:00" for i in range(9))]}), lake)
    build_silver(spark, lake)
    publish_gold(spark, lake)
    files = lambda: {r.f for r in publish.select(F.input_file_name().alias("f")).collect()}
    publish = publish_passenger_sketches(spark, lake)
    before = files()
    publish = publish_passenger_sketches(spark, lake, dt.date(2024, 1, 2))
    assert len(before) == 3 and len(before & files()) == 2


def test_parts_of_a_refresh_follow_the_stored_rows(spark, monkeypatch):
    monkeypatch.setattr(refresh, "ROWS_PER_TASK", 1)
    lake, changes = Lake.fresh(spark, "parts"), None
    for day in (1, 2):
        tickets = tickets_df(spark, [(k, "T", "F1", "10.00", f"2024-01-0{day} 00:00:00") for k in range(3)])
        ingest_tickets(spark, TableTicketSource(tickets), lake)
        changes = start_silver(spark, lake) if changes is None else refresh_silver(spark, lake)
    stored = spark.read.parquet(f"{lake.root}/silver/refreshed/passengers/rows").count()
    assert re.search(rf"RepartitionByExpression .*\], {stored + 1}\n", changes._jdf.queryExecution().analyzed().toString())


def _as_of(spark):
    rows = spark.createDataFrame([(k % 3, k * 1000) for k in range(40)], "key int, s long").selectExpr("key", "timestamp_seconds(s) AS t")
    values = spark.createDataFrame([(k % 4, k * 1700, k) for k in range(20)], "k int, s long, v int").selectExpr("k", "timestamp_seconds(s) AS since", "v")
    return join_latest(rows, values, ("key", "k"), ("t", "since"), ("v",))


def test_only_busy_keys_are_cut_into_bins(spark, monkeypatch):
    whole = _as_of(spark)
    monkeypatch.setattr(asof, "BUSY_ROWS", 1)
    cut = _as_of(spark)
    windows = [df._jdf.queryExecution().optimizedPlan().toString().count("Window [") for df in (whole, cut)]
    assert windows == [1, 2]
    assert Counter(map(tuple, whole.collect())) == Counter(map(tuple, cut.collect()))
