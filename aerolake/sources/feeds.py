"""Raw feeds kept as Parquet tables in one folder (``<folder>/<name>.parquet``).

``checkin_lines`` holds every text line of every delivered check-in file,
``checkin_files`` the arrival manifest, ``tickets`` the booking database table,
``weather_pages`` every HTTP response of the weather API and ``ingest_control`` the
log of committed high-water marks.  Each reader casts to the declared schema so the
rest of the library sees stable types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerolake import specs


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one feed with its declared schema (no inference pass over the files)."""
    return spark.read.schema(schema).parquet(_path(folder, name))


def checkin_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkin_lines", specs.CHECKIN_LINES)


def checkin_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkin_files", specs.CHECKIN_FILES)


def tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tickets", specs.TICKETS)


def weather_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_pages", specs.WEATHER_PAGES)


def weather_api(spark: SparkSession, folder: str) -> DataFrame:
    """What the live API answers, attempt by attempt."""
    return read_table(spark, folder, "weather_api", specs.WEATHER_API)


def ingest_control(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_control", specs.CONTROL)
