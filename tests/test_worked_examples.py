"""Small feeds, made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.functions.instants import utc_date
from aerolake.functions.jsonpages import allow_repeated_keys, is_json_array
from aerolake.operators.reconcile import flight_conflicts, reconcile
from aerolake.operators.stats import mean_delay_per_flight
from aerolake.plans.bronze import checkin_rows, ingest_checkins, ingest_tickets, recover_checkins
from aerolake.plans.lake import Lake, read_bronze, read_control, seed_control
from aerolake.plans.reports import checkin_rejects, fare_overcount, flight_revenue, future_dated, unmatched_weather, weather_delays
from aerolake.sinks.paths import shared_root
from aerolake.sources.checkins import scan_checkin_lines
from aerolake.sources.tickets import TableTicketSource, change_ranges
from tests.lakefixtures import HEADER, lines_df, tickets_df, ts

ROWS = [
    HEADER,
    "1,Ana,F1,MAD,LIM,2024-01-02 08:00:00",
    "1,Ana,F2,MAD,LIM,",
    "2,Ben,F1,MAD,LIM,15/01/2024 10:00",
    "3,Caro,f1,MAD,LIM,1970-01-01 00:00:00",
    "0,Group,F3,MAD,LIM,2031-05-05T00:00:00+02:00",
]
TICKETS = [
    (1, "ANA", "F1", "100.00", "2024-01-01 00:00:00"),
    (1, "ANA", "F9", "120.00", "2024-01-03 00:00:00"),
    (0, None, "F3", "10.00", "2024-01-01 00:00:00"),
    (0, None, "F3", "10.00", "2024-01-01 00:00:00"),
    (0, None, "F3", None, "2024-01-01 00:00:00"),
    (7, "EVA", None, "5.00", "2024-01-01 00:00:00"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    lake = Lake.fresh(spark, "worked")
    ingest_checkins(spark, lines_df(spark, {"a.csv": ROWS}), lake)
    ingest_tickets(spark, TableTicketSource(tickets_df(spark, TICKETS)), lake)
    return read_bronze(spark, lake, specs.SOURCE_CSV), read_bronze(spark, lake, specs.SOURCE_SQL)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_rejected_and_future_checkins(spark):
    lines = lines_df(spark, {"a.csv": ROWS})
    assert rows(checkin_rejects(scan_checkin_lines(lines), 0), "line_no", "reason") == [(3, "missing_time"), (4, "bad_time"), (5, "not_newer")]
    late = future_dated(checkin_rows(lines), dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    assert rows(late, "line_no", "passenger_id", F.unix_micros("created_at")) == [(6, "0", int(ts("2031-05-04 22:00:00").timestamp() * 1e6))]


def test_flight_conflicts_and_revenue(bronze):
    assert rows(flight_conflicts(*bronze), "passenger_id", "checkin_flight_id", "ticket_flight_id", "ticket_price") == [("1", "F1", "F9", 120.0)]
    assert rows(flight_revenue(*bronze)) == [("F3", 2, 0, Decimal("10.00")), ("F9", 1, 0, Decimal("120.00"))]


def test_unmatched_weather_and_overcounted_fares(spark, bronze):
    reconciled = reconcile(*bronze)
    weather = spark.createDataFrame([(1, 1, "F1"), (1, 2, "f1"), (1, 3, None), (1, 4, "F9")], "response_id long, record_no int, flight_id string")
    weather = weather.withColumns({"weather_conditions": F.lit("fog"), "updated_at": F.lit("2024-01-01")})
    # Ana's check-in flight F1 wins over F9, so no reconciled row holds F9.
    assert rows(unmatched_weather(weather, reconciled), "record_no") == [(2,), (3,), (4,)]
    twice = reconciled.unionByName(reconciled).withColumn("fecha", utc_date("created_at")).filter("flight_id = 'F1'")
    assert rows(fare_overcount(twice, reconciled.filter("flight_id = 'F1'"))) == [(dt.date(2024, 1, 2), 4, 2, 440.0, 220.0)]


def test_mean_delays_keep_every_digit(spark):
    delays = [("a", 0.12345678), ("b", 0.0000001), ("c", 1e25), ("d", 1.0), ("d", 2.0), ("d", None), ("e", None)]
    got = dict(rows(mean_delay_per_flight(spark.createDataFrame(delays, "flight_id string, delay_minutes double"))))
    assert got == {"a": 0.12345678, "b": 0.0000001, "c": 1e25, "d": 1.5, "e": None}


def test_delays_under_each_condition(spark):
    summary = [(" Fog ", "F1", "1"), ("fog", "F2", "1"), ("FOG", "F2", None), ("rain", "F1", "2"), (" ", "F3", "3"), (None, "F3", "3")]
    stats = [("F1", "A", 10.0), ("F1", "B", 10.0), ("F2", "A", 40.0), ("F3", "A", None)]
    got = weather_delays(
        spark.createDataFrame(summary, "weather_conditions string, flight_id string, passenger_id string"),
        spark.createDataFrame(stats, "flight_id string, origin string, average_delay_minutes double"),
    )
    assert rows(got) == [("fog", 2, 1, 25.0), ("rain", 1, 1, 10.0)]


@pytest.mark.parametrize(("micros", "day"), [
    (13_601_087_999_999_999, "2400-12-31"), (-1, "1969-12-31"), (0, "1970-01-01"), (86_400_000_000, "1970-01-02"), (-86_400_000_000, "1969-12-31"),
])
def test_dates_at_the_edges_of_days(spark, micros, day):
    assert spark.range(1).select(utc_date(F.timestamp_micros(F.lit(micros))).cast("string")).first()[0] == day


@pytest.mark.parametrize(("body", "accepted"), [
    ("[]", True), (' [{"a": 1}, 2]\n', True), ('[{"a": 1, "a": 2}]', True), ('[{"a": 1}] junk', False), ("[][]", False), ("[],[]", False),
    ("[1],0] junk", False), ('[{"a":1}],0]', False), ('["],0]"]', True), ("[NaN]", False),
    ("[{", False), ("{}", False), ("", False), (None, False), ("]}", False), ('[1]],"x":[[2]', False),
])
def test_only_whole_json_arrays_are_accepted(spark, body, accepted):
    allow_repeated_keys(spark)
    assert spark.createDataFrame([(body,)], "body string").select(is_json_array("body")).first()[0] is accepted


def test_control_log_keeps_empty_and_null_sources(spark):
    lake, given = Lake.fresh(spark, "control"), [("", ts("2024-01-01 00:00:00")), (None, None), ("csv", None), ("csv", None)]
    seed_control(spark.createDataFrame(given, specs.CONTROL), lake)
    assert rows(read_control(spark, lake), "fuente") == [("",), ("csv",), ("csv",), (None,)]


def test_reordered_files_are_recovered_once(spark):
    lines = lines_df(spark, {
        "good.csv": ROWS,
        "swapped.csv": ["created_at,name,passenger_id,flight_id,origin,destination", '2024-01-05,"Soto, Eva",9,F5,MAD,LIM', "bad,X,8,F5,MAD,LIM", ""],
        "short.csv": ["passenger_id,name", "1,Ana"],
        "twice.csv": ["passenger_id,name,name,flight_id,origin,created_at", "1,A,B,F1,MAD,2024-01-05"],
    })
    lake = Lake.fresh(spark, "recover")
    for _ in range(2):
        got = recover_checkins(spark, lines, lake)
        assert rows(got, "file_name", "line_no", "passenger_id", "name", "destination") == [("swapped.csv", 2, "9", "Soto, Eva", "LIM")]
    ingest_checkins(spark, lines, lake)
    assert read_bronze(spark, lake, specs.SOURCE_CSV).count() == 3


def test_ticket_ranges_cover_each_time_once():
    for low, oldest, high, parts in [(0, 100, 200, 8), (0, None, 5, 3), (7, 8, 8, 4), (0, 1, 3, 8), (5, None, 5, 2), (0, 10**15, 10**15 + 9, 3)]:
        ranges = change_ranges(low, oldest, high, parts)
        assert [a for a, _ in ranges] == [low, *(b for _, b in ranges)][: len(ranges)]
        assert len(ranges) <= parts and (ranges[-1][1] == high if ranges else low == high)
    assert len(change_ranges(0, 10**15, 10**15 + 800, 8)) == 8


def test_a_hot_id_without_a_match_is_spread_over_tasks(spark, tmp_path):
    """Nearly a third of the tickets belong to one holder who never checked in."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    tickets = spark.range(200_000, numPartitions=8).select(
        F.when(F.col("id") % 10 < 3, 5).otherwise(F.col("id") + 1000).alias("passenger_id"), F.sha2(F.col("id").cast("string"), 256).alias("name"),
        F.lit("F1").alias("flight_id"), F.lit(1).cast("decimal(12,2)").alias("ticket_price"), F.timestamp_micros("id").alias("fecha_actualizacion"),
    )
    tickets.write.parquet(str(tmp_path / "tickets"))
    checkins = lines_df(spark, {"a.csv": [HEADER, *(f"{i},A,F1,MAD,LIM,2024-01-01" for i in range(1000, 3000))]})
    checkin_rows(checkins).write.parquet(str(tmp_path / "checkins"))
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = reconcile(spark.read.parquet(str(tmp_path / "checkins")), spark.read.parquet(str(tmp_path / "tickets")))
        found.withColumn("task", F.spark_partition_id()).write.parquet(str(tmp_path / "out"))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    held = [r["count"] for r in spark.read.parquet(str(tmp_path / "out")).filter("passenger_id = '5'").groupBy("task").count().collect()]
    assert sum(held) == 60_000 and len(held) > 3 and max(held) < 30_000


def test_only_a_local_session_may_use_a_temporary_folder():
    class Context:
        def __init__(self, master):
            self.master, self.folder = master, None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    class Session:
        conf = {}

        def __init__(self, master):
            self.sparkContext = Context(master)

    assert shared_root(Session("local[4]"))
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]", "k8s://host"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_root(Session(master))
