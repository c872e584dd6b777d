"""Silver and gold.

* ``build_silver`` rebuilds the silver passengers table from every committed bronze
  batch: reconcile check-ins with tickets on the passenger id, then attach every
  weather record of the resulting flight.  The snapshot is replaced in full.
* ``publish_gold`` publishes silver with ``fecha``, the UTC calendar date of
  ``created_at``, partitioned by that date.  Nothing is aggregated: it is a row-level
  copy that replaces the whole table; ``publish_gold_day`` adds a further day instead.
* ``publish_declared_summary`` and ``publish_flight_stats`` fill the warehouse tables
  as their DDL declares them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.functions.instants import utc_date
from aerolake.operators.reconcile import attach_weather, conform_weather, reconcile
from aerolake.operators.sketches import daily_sketches
from aerolake.operators.stats import flight_stats
from aerolake.plans.lake import Lake, current_marks, read_bronze, read_gold, read_silver
from aerolake.sinks.layers import create_table, insert_into, overwrite_layer, publish, replace_named_table


def reconciled_from_bronze(
    spark: SparkSession, lake: Lake, on: Sequence[str] = ("passenger_id",), marks: dict[str, int] | None = None
) -> DataFrame:
    marks = marks if marks is not None else current_marks(spark, lake)
    return reconcile(
        read_bronze(spark, lake, specs.SOURCE_CSV, marks), read_bronze(spark, lake, specs.SOURCE_SQL, marks), on
    )


def read_reconciled(spark: SparkSession, lake: Lake) -> DataFrame:
    """Reconciled rows as the last silver run stored them, before weather was attached."""
    return spark.read.schema(specs.RECONCILED).parquet(lake.work("reconciled"))


def build_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild silver from all of bronze and return the written table.

    The reconciled rows are stored once in the lake's work area, and the weather
    records are attached from that table with joins that stay balanced when one
    flight holds a large share of the passengers or of the reports.
    """
    marks = current_marks(spark, lake)
    work = lake.work("reconciled")
    overwrite_layer(reconciled_from_bronze(spark, lake, marks=marks), work)
    reconciled = read_reconciled(spark, lake)
    weather = conform_weather(read_bronze(spark, lake, specs.SOURCE_API, marks))
    overwrite_layer(attach_weather(reconciled, weather), lake.silver)
    return read_silver(spark, lake)


def with_record_date(df: DataFrame, ts_col: str = "created_at", out: str = "fecha") -> DataFrame:
    return df.withColumn(out, utc_date(ts_col))


def publish_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Publish silver as gold ``passenger_summary`` partitioned by ``fecha``."""
    publish(with_record_date(read_silver(spark, lake)), lake.gold, "fecha")
    return read_gold(spark, lake)


def publish_gold_day(spark: SparkSession, lake: Lake, day: dt.date) -> DataFrame:
    """Publish one day of silver into the existing gold table.

    Only that day's partition is written, and it is replaced, so a repeated run adds no row
    twice.  Without rows of that day gold stays as it is.
    """
    rows = with_record_date(read_silver(spark, lake)).filter(F.col("fecha") == F.lit(day))
    publish(rows, lake.gold, "fecha", mode="replace")
    return read_gold(spark, lake)


def publish_gold_until(spark: SparkSession, lake: Lake, day: dt.date) -> DataFrame:
    """Publish the rows of silver dated before ``day`` as the whole gold table."""
    publish(with_record_date(read_silver(spark, lake)).filter(F.col("fecha") < F.lit(day)), lake.gold, "fecha")
    return read_gold(spark, lake)


def publish_passenger_sketches(spark: SparkSession, lake: Lake, day: dt.date | None = None) -> DataFrame:
    """Store a sketch of the passengers of every date in gold, or of one ``day`` only, and return all that are stored.
    Each date has its own partition, so a further one leaves the others as they are."""
    gold, path = read_gold(spark, lake), f"{lake.root}/gold/passenger_sketches"
    if day is not None:
        gold = gold.filter(F.col("fecha") == F.lit(day))
    publish(daily_sketches(gold), path, "fecha", mode="replace")
    return spark.read.schema("passengers binary, fecha date").parquet(path)


def read_gold_day(spark: SparkSession, lake: Lake, day: dt.date) -> DataFrame:
    """One day of gold; the filter prunes every other date partition."""
    return read_gold(spark, lake).filter(F.col("fecha") == F.lit(day))


def declared_summary(gold: DataFrame) -> DataFrame:
    """Gold projected onto the declared passenger_summary columns, in DDL order."""
    return gold.select(
        "passenger_id",
        "name",
        "flight_id",
        "origin",
        "destination",
        F.col("fecha").alias("flight_date"),
        "ticket_price",
        "weather_conditions",
        "created_at",
    )


def create_warehouse_tables(spark: SparkSession, lake: Lake) -> None:
    """Create (or replace) the empty declared tables."""
    create_table(spark, lake.warehouse("passenger_summary"), specs.PASSENGER_SUMMARY)
    create_table(spark, lake.warehouse("flight_stats"), specs.FLIGHT_STATS)


def publish_declared_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    path = lake.warehouse("passenger_summary")
    insert_into(declared_summary(read_gold(spark, lake)), path)
    return spark.read.schema(specs.PASSENGER_SUMMARY).parquet(path)


def publish_named_tables(spark: SparkSession, lake: Lake, processed_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Fill the catalog tables ``passenger_summary`` and ``flight_stats``, replacing their rows,
    and return both as read by name."""
    stats = flight_stats(read_silver(spark, lake), read_bronze(spark, lake, specs.SOURCE_API), processed_at)
    return (
        replace_named_table(
            declared_summary(read_gold(spark, lake)), "passenger_summary", specs.PASSENGER_SUMMARY, lake.warehouse("passenger_summary")
        ),
        replace_named_table(stats, "flight_stats", specs.FLIGHT_STATS, lake.warehouse("flight_stats")),
    )


def publish_flight_stats(
    spark: SparkSession, lake: Lake, processed_at: dt.datetime, approximate: bool = False
) -> DataFrame:
    path = lake.warehouse("flight_stats")
    stats = flight_stats(read_silver(spark, lake), read_bronze(spark, lake, specs.SOURCE_API), processed_at, approximate)
    insert_into(stats, path)
    return spark.read.schema(specs.FLIGHT_STATS).parquet(path)
