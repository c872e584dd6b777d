"""Reconciling check-ins with tickets, and attaching weather.

Check-ins and tickets are matched on the passenger id text (a ticket's numeric id is
compared as its decimal text).  Every matching pair gives one row, so ``m`` check-ins
and ``n`` tickets of one id give ``m x n`` rows; unmatched rows of both sides stay as
rows of their own; a NULL id never matches, not even another NULL.  ``name``,
``flight_id`` and ``created_at`` each take the check-in value when it is not NULL,
else the ticket's, column by column; ``origin`` and ``destination`` come only from the
check-in and ``ticket_price`` only from the ticket.

The weather step pairs each reconciled row with every weather record whose
``flight_id`` equals the row's exactly (no time condition), or keeps it once with
NULL weather when none matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.functions.instants import parse_instant
from aerolake.operators.joins import full_outer_join, stored_keys

#: Weather records are broadcast up to this number (a few hundred MB of memory) and joined by a shuffle beyond it.
MOST_BROADCAST_REPORTS = 3_000_000

OUTPUT = ("passenger_id", "name", "flight_id", "origin", "destination", "ticket_price", "created_at")


def conform_checkins(bronze: DataFrame, *others: Column) -> DataFrame:
    """Check-in side of the reconciliation (names kept, so the scan and shuffle of
    the matched and unmatched parts are the same plan)."""
    return bronze.select(
        F.col("passenger_id").cast("string").alias("passenger_id"),
        "name",
        "flight_id",
        "origin",
        "destination",
        F.col("created_at").cast("timestamp").alias("created_at"),
        *others,
    )


def conform_tickets(bronze: DataFrame, *others: Column) -> DataFrame:
    """Ticket side: the id compared as its decimal text, the fare as a double."""
    return bronze.select(
        F.col("passenger_id").cast("string").alias("t_passenger_id"),
        F.col("name").alias("t_name"),
        F.col("flight_id").alias("t_flight_id"),
        F.col("ticket_price").cast("double").alias("t_ticket_price"),
        F.col("fecha_actualizacion").cast("timestamp").alias("t_created_at"),
        F.col("passenger_id").alias("t_raw_passenger_id"),
        *others,
    )


def conform_weather(bronze: DataFrame) -> DataFrame:
    """Weather records for enrichment: flight, conditions as sent, parsed instant."""
    return bronze.select(
        F.col("flight_id").cast("string").alias("flight_id"),
        F.col("weather_conditions"),
        parse_instant("updated_at").alias("updated_at"),
    )


def matched_rows(df: DataFrame, *others: Column) -> DataFrame:
    """Output columns of matched pairs, and any others."""
    return df.select(
        F.coalesce("passenger_id", "t_passenger_id").alias("passenger_id"),
        F.coalesce("name", "t_name").alias("name"),
        F.coalesce("flight_id", "t_flight_id").alias("flight_id"),
        "origin",
        "destination",
        F.col("t_ticket_price").alias("ticket_price"),
        F.coalesce("created_at", "t_created_at").alias("created_at"),
        *others,
    )


def lone_checkins(df: DataFrame, *others: Column) -> DataFrame:
    return df.select(
        "passenger_id",
        "name",
        "flight_id",
        "origin",
        "destination",
        F.lit(None).cast("double").alias("ticket_price"),
        "created_at",
        *others,
    )


def lone_tickets(df: DataFrame, *others: Column) -> DataFrame:
    return df.select(
        F.col("t_passenger_id").alias("passenger_id"),
        F.col("t_name").alias("name"),
        F.col("t_flight_id").alias("flight_id"),
        F.lit(None).cast("string").alias("origin"),
        F.lit(None).cast("string").alias("destination"),
        F.col("t_ticket_price").alias("ticket_price"),
        F.col("t_created_at").alias("created_at"),
        *others,
    )


def reconcile(checkins: DataFrame, tickets: DataFrame, on: Sequence[str] = ("passenger_id",)) -> DataFrame:
    """Reconciled passenger rows from bronze check-ins and bronze tickets.

    ``on`` names the matching key: ``("passenger_id",)`` as the daily job does, or
    ``("passenger_id", "flight_id")`` to keep fares on their own flight.  For a matched
    pair the precedence rules above hold either way.
    """
    c = conform_checkins(checkins)
    t = conform_tickets(tickets)
    raw = {"passenger_id": "t_raw_passenger_id"}
    return full_outer_join(
        c,
        t,
        list(on),
        [f"t_{k}" for k in on],
        matched_rows,
        lone_checkins,
        lone_tickets,
        right_null_keys=[raw.get(k, f"t_{k}") for k in on],
    ).select(*OUTPUT)


def attach_weather(reconciled: DataFrame, weather: DataFrame) -> DataFrame:
    """Silver rows: every row of a *stored* reconciled table with every weather record of
    its flight, safe for hot flights on both sides.

    Up to ``MOST_BROADCAST_REPORTS`` records are broadcast, and the reconciled rows are read
    once and stay where they are.  Beyond that, matched pairs come from an inner join (adaptive execution can split either side,
    so neither a flight with very many passengers nor one with very many reports
    lands in one task), rows whose flight has no report from an anti join against
    the stored distinct reported flights, and rows without a flight from a scan filter.
    ``reconciled`` should be a stored table: it is read by each part (the matched
    and unreported parts share one shuffle), not recomputed.
    """
    w = weather.filter(F.col("flight_id").isNotNull()).select(
        F.col("flight_id").alias("_w_flight"), "weather_conditions", "updated_at"
    ).checkpoint()
    if w.count() <= MOST_BROADCAST_REPORTS:
        same = F.col("flight_id") == F.col("_w_flight")
        return reconciled.join(F.broadcast(w), same, "left").select(*specs.SILVER.fieldNames())
    flights = stored_keys(w, ["_w_flight"])
    with_flight = reconciled.filter(F.col("flight_id").isNotNull())
    matched = with_flight.join(w, F.col("flight_id") == F.col("_w_flight"), "inner")
    unreported = with_flight.join(flights, F.col("flight_id") == F.col("_w_flight"), "left_anti")
    no_flight = reconciled.filter(F.col("flight_id").isNull())
    cols = ["flight_id", "passenger_id", "name", "origin", "destination", "ticket_price", "created_at"]
    empty = [F.lit(None).cast("string").alias("weather_conditions"), F.lit(None).cast("timestamp").alias("updated_at")]
    return (
        matched.select(*cols, "weather_conditions", "updated_at")
        .unionByName(unreported.select(*cols, *empty))
        .unionByName(no_flight.select(*cols, *empty))
    )


def flight_conflicts(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    """Matched pairs whose check-in flight overrides a different, non-NULL ticket flight."""
    c = conform_checkins(checkins)
    t = conform_tickets(tickets)
    pairs = c.join(t, F.col("passenger_id") == F.col("t_passenger_id"), "inner")
    return pairs.filter(
        F.col("flight_id").isNotNull()
        & F.col("t_flight_id").isNotNull()
        & (F.col("flight_id") != F.col("t_flight_id"))
    ).select(
        "passenger_id",
        F.col("flight_id").alias("checkin_flight_id"),
        F.col("t_flight_id").alias("ticket_flight_id"),
        F.col("t_ticket_price").alias("ticket_price"),
        F.col("t_created_at").alias("ticket_time"),
    )
