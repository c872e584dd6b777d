"""Small, hand-made feeds for the lake tests (all names, ids and times are invented)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import specs

UTC = dt.timezone.utc
HEADER = specs.CHECKIN_HEADER


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, specs.CHECKIN_LINES)


def tickets_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    data = [
        (pid, name, flight, None if price is None else Decimal(price), None if t is None else ts(t))
        for pid, name, flight, price, t in rows
    ]
    return spark.createDataFrame(data, specs.TICKETS)


def pages_df(spark: SparkSession, responses: list[tuple]) -> DataFrame:
    """``responses``: (response_id, url, fetched_at, status, body) tuples."""
    data = [
        (rid, url, ts(fetched), status, "application/json", body if isinstance(body, str) else json.dumps(body))
        for rid, url, fetched, status, body in responses
    ]
    return spark.createDataFrame(data, specs.WEATHER_PAGES)


GOLDEN_CHECKINS = [
    HEADER,
    "1,Ana,F1,MAD,LIM,2024-01-01 08:00:00",
    "2,,,MAD,BOG,2024-01-01 09:00:00",
    "3,Caro,F3,SCL,EZE,2024-01-02 10:00:00",
    ",Dani,F2,MAD,BOG,2024-01-02 11:00:00",
    "5,Eli,F1,MAD,LIM,not-a-date",
    "6,Fer,F1,MAD,LIM,1970-01-01 00:00:00",
]

GOLDEN_TICKETS = [
    (1, "Ana M", "F9", "100.00", "2024-01-03 00:00:00"),
    (1, "Ana M", "F1", "120.00", "2024-01-04 00:00:00"),
    (2, "Beto", "F2", "200.00", "2024-01-03 00:00:00"),
    (4, "Gabi", "F4", "50.00", "2024-01-05 23:30:00"),
    (None, "Hugo", None, "75.00", "2024-01-05 00:00:00"),
]

GOLDEN_WEATHER = [
    {"flight_id": "F1", "weather_conditions": "clear", "updated_at": "2024-01-01T06:00:00Z", "delay_minutes": 0},
    {"flight_id": "F1", "weather_conditions": "storm", "updated_at": "2024-01-01T12:00:00Z", "delay_minutes": 30},
    {"flight_id": "F2", "weather_conditions": "fog", "updated_at": "2024-01-01T07:00:00Z", "delay_minutes": 10},
    {"flight_id": "F8", "weather_conditions": "snow", "updated_at": "2024-01-02T00:00:00Z", "delay_minutes": 5},
]

PAGE_URL = "https://weather.invalid/v1/conditions?updated_after=1970-01-01T00:00:00Z&page=1"

# flight_id, passenger_id, name, origin, destination, ticket_price, created_at,
# weather_conditions, updated_at, fecha
GOLDEN_GOLD = [
    ("F1", "1", "Ana", "MAD", "LIM", 100.0, "2024-01-01 08:00:00", "clear", "2024-01-01 06:00:00", "2024-01-01"),
    ("F1", "1", "Ana", "MAD", "LIM", 100.0, "2024-01-01 08:00:00", "storm", "2024-01-01 12:00:00", "2024-01-01"),
    ("F1", "1", "Ana", "MAD", "LIM", 120.0, "2024-01-01 08:00:00", "clear", "2024-01-01 06:00:00", "2024-01-01"),
    ("F1", "1", "Ana", "MAD", "LIM", 120.0, "2024-01-01 08:00:00", "storm", "2024-01-01 12:00:00", "2024-01-01"),
    ("F2", "2", "Beto", "MAD", "BOG", 200.0, "2024-01-01 09:00:00", "fog", "2024-01-01 07:00:00", "2024-01-01"),
    ("F3", "3", "Caro", "SCL", "EZE", None, "2024-01-02 10:00:00", None, None, "2024-01-02"),
    ("F2", None, "Dani", "MAD", "BOG", None, "2024-01-02 11:00:00", "fog", "2024-01-01 07:00:00", "2024-01-02"),
    ("F4", "4", "Gabi", None, None, 50.0, "2024-01-05 23:30:00", None, None, "2024-01-05"),
    (None, None, "Hugo", None, None, 75.0, "2024-01-05 00:00:00", None, None, "2024-01-05"),
]


def gold_tuples(df: DataFrame) -> list[tuple]:
    """Gold rows with instants rendered in UTC text (the session is pinned to UTC)."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    shown = df.select(
        "flight_id", "passenger_id", "name", "origin", "destination", "ticket_price",
        F.date_format("created_at", fmt), "weather_conditions", F.date_format("updated_at", fmt),
        F.col("fecha").cast("string"),
    )
    return [tuple(r) for r in shown.collect()]
