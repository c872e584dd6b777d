"""Bookings over time: periods in which a holder's booking did not change, and how flights fill up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.instants import utc_date

BOOKING = ("flight_id", "ticket_price", "name")


def booking_versions(tickets: DataFrame) -> DataFrame:
    """``passenger_id, at, booking`` from ticket rows.

    Id 0 stands for seats without a single holder, so it has no history.  Of a holder's versions of the same
    time, the one with the greatest flight, then fare, then name counts.
    """
    held = tickets.filter("passenger_id <> 0").groupBy("passenger_id", F.col("fecha_actualizacion").alias("at"))
    return held.agg(F.max(F.struct(*BOOKING)).alias("booking"))


def booking_periods(versions: DataFrame) -> DataFrame:
    """A row for each period without a change: the booking, ``valid_from``, ``valid_to`` (null while it lasts)
    and ``is_current``."""
    in_time = Window.partitionBy("passenger_id").orderBy("at")
    starts = versions.withColumn("before", F.lag("booking").over(in_time)).filter(~F.col("booking").eqNullSafe(F.col("before")))
    periods = starts.withColumn("valid_to", F.lead("at").over(in_time))
    return periods.select(
        "passenger_id", "booking.name", "booking.flight_id", "booking.ticket_price", F.col("at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def booking_curve(periods: DataFrame) -> DataFrame:
    """Seats held on each flight and their revenue, at the end of every date on which one was taken or given up."""
    seat = F.struct(utc_date("valid_from").alias("fecha"), F.lit(1).alias("seats"), F.coalesce("ticket_price", F.lit(0)).alias("revenue"))
    given_up = F.struct(utc_date("valid_to").alias("fecha"), F.lit(-1).alias("seats"), (-F.coalesce("ticket_price", F.lit(0))).alias("revenue"))
    changes = periods.filter("flight_id IS NOT NULL").select("flight_id", F.inline(F.array(seat, given_up))).filter("fecha IS NOT NULL")
    daily = changes.groupBy("flight_id", "fecha").agg(F.sum("seats").alias("seats"), F.sum("revenue").alias("revenue"))
    until = Window.partitionBy("flight_id").orderBy("fecha")
    return daily.select("flight_id", "fecha", F.sum("seats").over(until).alias("seats"), F.sum("revenue").over(until).cast("decimal(22,2)").alias("revenue"))
