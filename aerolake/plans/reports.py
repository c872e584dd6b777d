"""Data-quality reports that make the silent drops of the daily jobs visible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.instants import parse_instant, utc_date
from aerolake.operators.joins import stored_keys


def checkin_rejects(scan: DataFrame, mark_micros: int) -> DataFrame:
    """Every scanned check-in row the incremental load leaves out, with its reason:
    ``missing_time`` (no value), ``bad_time`` (a value the time rule cannot read) or
    ``not_newer`` (at or before the mark)."""
    t = parse_instant("created_at")
    mark = F.timestamp_micros(F.lit(int(mark_micros)))
    reason = (
        F.when(F.col("created_at").isNull(), F.lit("missing_time"))
        .when(t.isNull(), F.lit("bad_time"))
        .when(t <= mark, F.lit("not_newer"))
    )
    return scan.select("file_name", "line_no", "created_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def future_dated(rows: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Rows dated strictly after the run time (they would push the mark ahead)."""
    return rows.filter(F.col("created_at") > F.lit(run_time)).select(
        "file_name", "line_no", "passenger_id", "created_at"
    )


def unmatched_weather(records: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Weather records whose flight no reconciled row holds (or with no flight).  The flights are stored
    first, so that the join can split one with very many records."""
    flights = stored_keys(reconciled.filter(F.col("flight_id").isNotNull()), ["flight_id"])
    cols = ["response_id", "record_no", "flight_id", "weather_conditions", "updated_at"]
    return records.join(flights, "flight_id", "left_anti").select(*cols)


def fare_overcount(gold: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Per gold date: rows and fare sums of gold against the reconciled rows, showing
    how repeated weather reports inflate summed fares.  Sums are exact decimals."""
    price = F.col("ticket_price").cast("decimal(38,2)")
    g = gold.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("gold_rows"), F.sum(price).cast("double").alias("gold_fare_sum")
    )
    r = (
        reconciled.withColumn("fecha", utc_date("created_at"))
        .groupBy("fecha")
        .agg(F.count(F.lit(1)).alias("reconciled_rows"), F.sum(price).cast("double").alias("reconciled_fare_sum"))
    )
    return g.join(r, "fecha", "left").select(
        "fecha",
        "gold_rows",
        F.coalesce(F.col("reconciled_rows"), F.lit(0)).cast("long").alias("reconciled_rows"),
        "gold_fare_sum",
        "reconciled_fare_sum",
    )


def flight_revenue(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    """``seats``, ``checked_in`` and ``revenue`` of every flight, each booking counted once.

    A holder's latest ticket version counts (ties: greatest flight, then fare).  Id 0 and null
    stand for no single holder, so each distinct row of theirs is a seat of its own.
    """
    held = F.coalesce(F.col("passenger_id") != 0, F.lit(False))
    latest = F.max(F.struct("fecha_actualizacion", "flight_id", "ticket_price")).alias("last")
    own = tickets.filter(held).groupBy("passenger_id").agg(latest).select("passenger_id", "last.flight_id", "last.ticket_price")
    shared = tickets.filter(~held).distinct().select(F.lit(None).cast("long").alias("passenger_id"), "flight_id", "ticket_price")
    present = stored_keys(checkins.filter("passenger_id IS NOT NULL AND flight_id IS NOT NULL"), ["passenger_id", "flight_id"])
    present = present.select(F.col("passenger_id").alias("holder"), F.col("flight_id").alias("flight"))
    seated = own.join(present, (F.col("passenger_id").cast("string") == F.col("holder")) & (F.col("flight_id") == F.col("flight")), "left")
    seats = seated.select("flight_id", "ticket_price", "holder").unionByName(
        shared.select("flight_id", "ticket_price", F.lit(None).cast("string").alias("holder"))
    )
    return (
        seats.filter("flight_id IS NOT NULL")
        .groupBy("flight_id")
        .agg(F.count("*").alias("seats"), F.count("holder").alias("checked_in"), F.sum("ticket_price").alias("revenue"))
    )


def weather_delays(summary: DataFrame, stats: DataFrame) -> DataFrame:
    """Flights, passengers and mean delay under each weather condition, from the warehouse tables
    ``passenger_summary`` and ``flight_stats``.  A flight counts once for each of its conditions."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    condition = F.translate(F.trim("weather_conditions"), letters, letters.lower())
    known = summary.select(condition.alias("condition"), "flight_id", "passenger_id").filter("condition <> ''")
    delays = stats.select("flight_id", "average_delay_minutes").distinct()
    flights = (
        known.select("condition", "flight_id")
        .distinct()
        .join(delays, "flight_id", "left")
        .groupBy("condition")
        .agg(F.count("flight_id").alias("num_flights"), F.avg("average_delay_minutes").alias("average_delay_minutes"))
    )
    passengers = known.groupBy("condition").agg(F.countDistinct("passenger_id").alias("num_passengers"))
    return flights.join(passengers, "condition").select("condition", "num_flights", "num_passengers", "average_delay_minutes")


def key_concentration(checkins: DataFrame, tickets: DataFrame, top: int = 20) -> DataFrame:
    """The passenger ids that produce the most reconciled rows: ``passenger_id,
    checkins, tickets, reconciled_rows`` (``m x n`` when both sides hold the id,
    else the side's count), the ``top`` largest, ties by id.

    Both sides are counted per id first (combined map-side), so the join sees one row
    per id and side however hot an id is.  This is the list to watch when a single
    id (such as a group booking holder) starts to dominate the reconciliation.
    """
    c = checkins.filter(F.col("passenger_id").isNotNull()).groupBy(
        F.col("passenger_id").cast("string").alias("passenger_id")
    ).agg(F.count(F.lit(1)).alias("checkins"))
    t = tickets.filter(F.col("passenger_id").isNotNull()).groupBy(
        F.col("passenger_id").cast("string").alias("passenger_id")
    ).agg(F.count(F.lit(1)).alias("tickets"))
    both = c.join(t, "passenger_id", "full").select(
        "passenger_id",
        F.coalesce("checkins", F.lit(0)).cast("long").alias("checkins"),
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
    )
    rows = F.when((F.col("checkins") > 0) & (F.col("tickets") > 0), F.col("checkins") * F.col("tickets")).otherwise(
        F.col("checkins") + F.col("tickets")
    )
    return both.withColumn("reconciled_rows", rows.cast("long")).orderBy(
        F.desc("reconciled_rows"), F.asc("passenger_id")
    ).limit(top)
