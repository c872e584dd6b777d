"""Column specifications of the airline feeds and of every layer.

The names and types here are part of the data contract between the layers; the
functions of the library take column names from this module instead of
hard-coding them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The header every check-in CSV file must carry, exactly, as its first line.
CHECKIN_HEADER = "passenger_id,name,flight_id,origin,destination,created_at"
CHECKIN_FIELDS = ("passenger_id", "name", "flight_id", "origin", "destination", "created_at")

# Control-log source names, compared case-sensitively.
SOURCE_CSV = "csv"
SOURCE_SQL = "sql"
SOURCE_API = "api"
SOURCES = (SOURCE_CSV, SOURCE_SQL, SOURCE_API)

# The first run of a source loads everything strictly after the Unix epoch.
EPOCH_MICROS = 0


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHECKIN_LINES = _schema([
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
])

CHECKIN_FILES = _schema([
    ("file_name", T.StringType()),
    ("arrived_at", T.TimestampType()),
    ("size_bytes", T.LongType()),
])

# Rows of a scanned check-in file: every value as text.
CHECKIN_SCAN = _schema(
    [("file_name", T.StringType()), ("line_no", T.IntegerType())]
    + [(f, T.StringType()) for f in CHECKIN_FIELDS]
)

# Bronze check-in layer: the scan with created_at as a UTC instant.
BRONZE_CHECKINS = _schema(
    [("file_name", T.StringType()), ("line_no", T.IntegerType())]
    + [(f, T.StringType()) for f in CHECKIN_FIELDS[:-1]]
    + [("created_at", T.TimestampType())]
)

# The booking database's passenger_data table, and the bronze ticket layer.
TICKETS = _schema([
    ("passenger_id", T.LongType()),
    ("name", T.StringType()),
    ("flight_id", T.StringType()),
    ("ticket_price", T.DecimalType(12, 2)),
    ("fecha_actualizacion", T.TimestampType()),
])

# One row per HTTP response of the weather API.
WEATHER_PAGES = _schema([
    ("response_id", T.LongType()),
    ("request_url", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("status", T.IntegerType()),
    ("content_type", T.StringType()),
    ("body", T.StringType()),
])

# One row per answer of the live weather API.
WEATHER_API = _schema([
    ("endpoint", T.StringType()),
    ("page", T.IntegerType()),
    ("attempt", T.IntegerType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
])

# One row per record of an accepted weather page.
WEATHER_RECORDS = _schema([
    ("response_id", T.LongType()),
    ("request_url", T.StringType()),
    ("record_no", T.IntegerType()),
    ("flight_id", T.StringType()),
    ("weather_conditions", T.StringType()),
    ("updated_at", T.StringType()),
    ("delay_minutes", T.DoubleType()),
])

# Bronze weather layer: loaded records, updated_at kept as sent.
BRONZE_WEATHER = _schema([
    ("response_id", T.LongType()),
    ("record_no", T.IntegerType()),
    ("flight_id", T.StringType()),
    ("weather_conditions", T.StringType()),
    ("updated_at", T.StringType()),
    ("delay_minutes", T.DoubleType()),
])

CONTROL = _schema([
    ("fuente", T.StringType()),
    ("ultima_fecha", T.TimestampType()),
])

RECONCILED = _schema([
    ("passenger_id", T.StringType()),
    ("name", T.StringType()),
    ("flight_id", T.StringType()),
    ("origin", T.StringType()),
    ("destination", T.StringType()),
    ("ticket_price", T.DoubleType()),
    ("created_at", T.TimestampType()),
])

TICKET_HISTORY = _schema([
    ("passenger_id", T.LongType()),
    ("name", T.StringType()),
    ("flight_id", T.StringType()),
    ("ticket_price", T.DecimalType(12, 2)),
    ("valid_from", T.TimestampType()),
    ("valid_to", T.TimestampType()),
    ("is_current", T.BooleanType()),
])

SILVER = _schema([
    ("flight_id", T.StringType()),
    ("passenger_id", T.StringType()),
    ("name", T.StringType()),
    ("origin", T.StringType()),
    ("destination", T.StringType()),
    ("ticket_price", T.DoubleType()),
    ("created_at", T.TimestampType()),
    ("weather_conditions", T.StringType()),
    ("updated_at", T.TimestampType()),
])

GOLD = _schema([(f.name, f.dataType) for f in SILVER.fields] + [("fecha", T.DateType())])

# passenger_summary as the warehouse DDL declares it, in DDL order.
PASSENGER_SUMMARY = _schema([
    ("passenger_id", T.StringType()),
    ("name", T.StringType()),
    ("flight_id", T.StringType()),
    ("origin", T.StringType()),
    ("destination", T.StringType()),
    ("flight_date", T.DateType()),
    ("ticket_price", T.DoubleType()),
    ("weather_conditions", T.StringType()),
    ("created_at", T.TimestampType()),
])

FLIGHT_STATS = _schema([
    ("flight_id", T.StringType()),
    ("origin", T.StringType()),
    ("destination", T.StringType()),
    ("average_delay_minutes", T.DoubleType()),
    ("num_passengers", T.LongType()),
    ("processed_at", T.TimestampType()),
])
