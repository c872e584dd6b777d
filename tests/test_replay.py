"""The one-plan replay of the daily strict-mark load equals running the load day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerolake import specs
from aerolake.operators.replay import replay_loaded, replay_lost
from aerolake.plans.bronze import checkin_rows, ingest_checkins, visible_lines
from aerolake.plans.lake import Lake, read_bronze
from aerolake.sources.checkins import scan_checkin_lines
from tests.lakefixtures import HEADER, lines_df, ts

# Invented delivery history: late rows, a far-future time, a file landing exactly at
# midnight, unreadable times and a file with a wrong header.
FILES = {
    "a.csv": ("2024-01-01 10:00:00", ["1,A,F1,X,Y,2024-01-01 08:00:00", "2,B,F1,X,Y,2024-01-01 09:00:00"]),
    "b.csv": ("2024-01-02 05:00:00", ["3,C,F1,X,Y,2024-01-01 07:00:00", "4,D,F1,X,Y,2024-01-02 03:00:00"]),
    "c.csv": ("2024-01-03 12:00:00", ["5,E,F2,X,Y,2024-01-03 01:00:00", "6,F,F2,X,Y,N/A"]),
    "d.csv": ("2024-01-03 13:00:00", ["7,G,F2,X,Y,2024-01-02 23:00:00", "8,H,F2,X,Y,"]),
    "e.csv": ("2024-01-04 00:00:00", ["9,I,F3,X,Y,2024-01-03 22:00:00"]),
    "f.csv": ("2024-01-05 08:00:00", ["10,J,F3,X,Y,2099-01-01 00:00:00", "11,K,F3,X,Y,2024-01-05 01:00:00"]),
    "g.csv": ("2024-01-06 09:00:00", ["12,L,F4,X,Y,2024-01-06 02:00:00"]),
    "h.csv": ("2024-01-06 10:00:00", None),
}


def feeds(spark):
    files = {}
    for name, (_, rows) in FILES.items():
        files[name] = ["name,passenger_id,flight_id,origin,destination,created_at", "13,M,F5,X,Y,2024-01-07"] \
            if rows is None else [HEADER] + rows
    manifest = spark.createDataFrame([(n, ts(a)) for n, (a, _) in FILES.items()], "file_name string, arrived_at timestamp")
    return lines_df(spark, files), manifest


def test_replay_equals_day_by_day_runs(spark):
    lines, manifest = feeds(spark)
    lake = Lake.fresh(spark, "replay")
    expected = set()
    seen = set()
    day = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    last = dt.datetime(2024, 1, 7, tzinfo=dt.timezone.utc)
    while day <= last:
        ingest_checkins(spark, visible_lines(lines, manifest, day, inclusive=False), lake)
        now = {(r["file_name"], r["line_no"]) for r in read_bronze(spark, lake, specs.SOURCE_CSV).collect()}
        expected |= {(day.date(), f, n) for f, n in now - seen}
        seen = now
        day += dt.timedelta(days=1)

    rows = checkin_rows(lines).join(manifest, "file_name")
    got = {(r["run_date"], r["file_name"], r["line_no"]) for r in replay_loaded(rows, dt.date(2024, 1, 2)).collect()}
    assert got == expected
    loaded = {(f, n) for _, f, n in got}
    # line 1 is the header: b.csv line 2 is the late row; f.csv's far-future row is
    # loaded with its file and then blocks g.csv
    assert ("b.csv", 3) in loaded and ("b.csv", 2) not in loaded
    assert ("f.csv", 2) in loaded and ("f.csv", 3) in loaded and ("g.csv", 2) not in loaded


def test_lost_rows_are_the_valid_rows_never_loaded(spark):
    lines, manifest = feeds(spark)
    rows = checkin_rows(lines).join(manifest, "file_name")
    loaded = {(r["file_name"], r["line_no"]) for r in replay_loaded(rows, dt.date(2024, 1, 2)).collect()}
    lost = replay_lost(rows, dt.date(2024, 1, 2)).collect()
    valid = {(r["file_name"], r["line_no"]) for r in rows.filter(F.col("created_at") > F.lit(ts("1970-01-01 00:00:00"))).collect()}
    assert {(r["file_name"], r["line_no"]) for r in lost} == valid - loaded
    assert all(r["mark_at_arrival"] >= r["created_at"] for r in lost)
    assert {(r["file_name"], r["line_no"]) for r in lost} == {("b.csv", 2), ("g.csv", 2)}
    assert scan_checkin_lines(lines).filter(F.col("file_name") == "h.csv").count() == 0


def test_replayed_lake_equals_day_by_day_lake(spark):
    from aerolake.plans.lake import read_control
    from aerolake.plans.replay import replay_checkin_loads

    lines, manifest = feeds(spark)
    daily_lake = Lake.fresh(spark, "replay-daily")
    day = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    while day <= dt.datetime(2024, 1, 7, tzinfo=dt.timezone.utc):
        ingest_checkins(spark, visible_lines(lines, manifest, day, inclusive=False), daily_lake)
        day += dt.timedelta(days=1)
    one_plan_lake = Lake.fresh(spark, "replay-plan")
    rows = checkin_rows(lines).join(manifest, "file_name")
    replay_checkin_loads(spark, rows, one_plan_lake, dt.date(2024, 1, 2))

    def state(lake):
        bronze = sorted(tuple(r) for r in read_bronze(spark, lake, specs.SOURCE_CSV, keep_batch=True).collect())
        marks = sorted(r["ultima_fecha"] for r in read_control(spark, lake).collect())
        return bronze, marks

    assert state(one_plan_lake) == state(daily_lake)
