"""Column functions: the time rule, CSV line splitting and weather record extraction."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolake.functions import json_array_elements, parse_instant, split_csv_line, utc_date
from aerolake.functions.jsonpages import is_json_object, weather_record

UTC = dt.timezone.utc

TIME_CASES = [
    ("2024-01-15 10:20:30", dt.datetime(2024, 1, 15, 10, 20, 30)),
    ("2024-01-15T10:20:30Z", dt.datetime(2024, 1, 15, 10, 20, 30)),
    ("2024-01-15T10:20:30+02:00", dt.datetime(2024, 1, 15, 8, 20, 30)),
    ("2024-01-15T23:30:00-05:00", dt.datetime(2024, 1, 16, 4, 30, 0)),
    ("2024-01-15 10:20:30.123456", dt.datetime(2024, 1, 15, 10, 20, 30, 123456)),
    ("2024-01-15 10:20", dt.datetime(2024, 1, 15, 10, 20)),
    ("2024-01-15", dt.datetime(2024, 1, 15)),
    ("  2024-01-15 10:20:30  ", dt.datetime(2024, 1, 15, 10, 20, 30)),
    ("1970-01-01 00:00:00", dt.datetime(1970, 1, 1)),
    ("2099-12-31 23:59:59", dt.datetime(2099, 12, 31, 23, 59, 59)),
    ("15/01/2024 10:20", None),
    ("N/A", None),
    ("not-a-date", None),
    ("2024-02-30 10:00:00", None),
    ("2024-01-15 25:00:00", None),
    ("2024-1-5 10:00:00", None),
    ("2024-01-15 10:00:00 +02:00", None),
    ("", None),
    (None, None),
]


def test_time_rule(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIME_CASES)], "i int, t string")
    got = {r["i"]: r["u"] for r in df.select("i", F.unix_micros(parse_instant("t")).alias("u")).collect()}
    for i, (text, want) in enumerate(TIME_CASES):
        expected = None if want is None else int((want - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
        assert got[i] == expected, text


def test_time_rule_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-15 23:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Lima")
        row = df.select(F.unix_micros(parse_instant("t")).alias("u"), utc_date(parse_instant("t")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["u"] == int(dt.datetime(2024, 1, 15, 23, 30, tzinfo=UTC).timestamp() * 1_000_000)
    assert row["d"] == dt.date(2024, 1, 15)


FIELDS = ("a", "b", "c")

CSV_CASES = [
    ("x,y,z", ("x", "y", "z")),
    ('x,"y, with comma",z', ("x", "y, with comma", "z")),
    ('x,"say ""hi""",z', ("x", 'say "hi"', "z")),
    ("x,,z", ("x", None, "z")),
    ("x,y", ("x", "y", None)),
    ("x,y,z,extra,more", ("x", "y", "z")),
    (" x , y ,z ", (" x ", " y ", "z ")),
    ("x,back\\slash,z", ("x", "back\\slash", "z")),
    (",y,", (None, "y", None)),
]


def test_csv_split(spark):
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(CSV_CASES)], "i int, line string")
    rows = df.select("i", split_csv_line("line", FIELDS).alias("s")).select("i", "s.*").collect()
    got = {r["i"]: (r["a"], r["b"], r["c"]) for r in rows}
    for i, (line, want) in enumerate(CSV_CASES):
        assert got[i] == want, line


def _quote(v: str) -> str:
    if any(c in v for c in ',"'):
        return '"' + v.replace('"', '""') + '"'
    return v


field_text = st.text(alphabet=st.sampled_from(list('ab ,"éÖ\\x')), min_size=1, max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(field_text, field_text, field_text), min_size=1, max_size=5))
def test_csv_split_round_trip(spark, rows):
    lines = [",".join(_quote(v) for v in r) for r in rows]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = df.select("i", split_csv_line("line", FIELDS).alias("s")).select("i", "s.*").orderBy("i").collect()
    assert [(r["a"], r["b"], r["c"]) for r in got] == [tuple(r) for r in rows]


# Made-up API bodies for the test, covering the shapes a page can take.
BODIES = [
    '[{"flight_id": "F1", "weather_conditions": "clear", "updated_at": "2024-01-01T06:00:00Z", "delay_minutes": 4}]',
    '[{"flight_id": 7, "weather_conditions": null, "delay_minutes": "24", "station": "W1"}, 3, '
    '{"flight_id": " f2 ", "weather_conditions": {"sky": "grey"}, "updated_at": "2024-01-01", "delay_minutes": 7.5}]',
    '{"error": "rate limit exceeded"}',
    "<html>503</html>",
    "",
    "[]",
]


def test_weather_records(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "i int, body string")
    arrays = {r["i"]: r["ok"] for r in df.select("i", json_array_elements("body").isNotNull().alias("ok")).collect()}
    assert arrays == {0: True, 1: True, 2: False, 3: False, 4: False, 5: True}
    el = df.select("i", F.posexplode(json_array_elements("body")).alias("pos", "e")).filter(is_json_object(F.col("e")))
    recs = el.select("i", "pos", weather_record(F.col("e")).alias("r")).select("i", "pos", "r.*").orderBy("i", "pos")
    got = [tuple(r) for r in recs.collect()]
    assert got == [
        (0, 0, "F1", "clear", "2024-01-01T06:00:00Z", 4.0),
        (1, 0, "7", None, None, None),
        (1, 2, " f2 ", '{"sky":"grey"}', "2024-01-01", 7.5),
    ]
