"""As-of join: every row meets the latest row of the other side at or before its own time.

Both sides are merged by time and the last value is carried forward.  Most keys have a short time line, which is
handled whole.  The time line of a busy key is cut into bins of an hour, each handled on its own, so a key that
holds a large share of all rows is spread over many tasks.  What a bin needs from before it is a single value: the
latest of all earlier bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIN_MICROS = 3_600_000_000
#: A key with more rows than this on one side is busy.
BUSY_ROWS = 50_000
#: The bin that holds the whole time line of any other key.
_WHOLE = -(2**62)


def busy_keys(*keys: DataFrame) -> DataFrame:
    """The values that fill more than ``BUSY_ROWS`` rows of one of these single-column tables, as ``busy``."""
    counts = [k.toDF("busy").groupBy("busy").count().filter(F.col("busy").isNotNull() & (F.col("count") > BUSY_ROWS)).select("busy") for k in keys]
    return reduce(DataFrame.unionAll, counts).distinct().checkpoint()


def join_latest(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    at: tuple[str, str],
    ties: Sequence[str],
    others: Sequence[str] = (),
    name: str = "latest",
    busy: DataFrame | None = None,
) -> DataFrame:
    """``left`` with a struct column ``name``: the row of ``right`` with the same key and the latest time that is
    not after the left row's, or null.

    ``on`` and ``at`` name the key and the timestamp on both sides.  Of rows at the same time, the one with the
    greatest ``ties`` wins, nulls lowest.  The struct holds ``at`` (microseconds), the ``ties`` and the ``others``.
    Every left row stays, repeats included.  A null key or time finds nothing.  ``busy`` has the ``busy_keys`` if
    they are known; it changes how the work is spread, not the result.
    """
    busy = F.broadcast(busy_keys(left.select(on[0]), right.select(on[1])) if busy is None else busy)

    def binned(rows: DataFrame) -> DataFrame:
        bin = F.when(F.col("busy").isNull(), F.lit(_WHOLE)).otherwise(F.floor(F.col("at") / BIN_MICROS))
        return rows.join(busy, F.col("key") == F.col("busy"), "left").withColumn("bin", bin).drop("busy")

    value = F.struct(F.unix_micros(at[1]).alias("at"), *ties, *others)
    events = right.select(F.col(on[1]).alias("key"), F.unix_micros(at[1]).alias("at"), value.alias("value")).filter("key IS NOT NULL AND at IS NOT NULL")
    events = binned(events)
    rows = left.select(F.struct(*left.columns).alias("row"), F.col(on[0]).alias("key"), F.unix_micros(at[0]).alias("at"))
    lone = F.col("key").isNull() | F.col("at").isNull()
    asked = binned(rows.filter(~lone))

    # One row for each bin of a busy key: its own latest value, and whether someone asks there.
    cut = F.col("bin") != _WHOLE
    bins = events.filter(cut).groupBy("key", "bin").agg(F.max("value").alias("value"), F.lit(False).alias("asked"))
    bins = bins.unionByName(asked.filter(cut).select("key", "bin", F.lit(None).cast(events.schema["value"].dataType).alias("value"), F.lit(True).alias("asked")).distinct())
    earlier = Window.partitionBy("key").orderBy("bin").rangeBetween(Window.unboundedPreceding, -1)
    carried = bins.withColumn("value", F.max("value").over(earlier)).filter("asked AND value IS NOT NULL")

    none = F.lit(None).cast(rows.schema["row"].dataType).alias("row")
    merged = (
        asked.select("key", "bin", "at", F.lit(1).alias("asks"), "row", F.lit(None).cast(events.schema["value"].dataType).alias("value"))
        .unionByName(events.select("key", "bin", "at", F.lit(0).alias("asks"), none, "value"))
    )
    if not busy.isEmpty():
        merged = merged.unionByName(carried.select("key", "bin", (F.col("bin") * BIN_MICROS).alias("at"), F.lit(0).alias("asks"), none, "value"))
    so_far = Window.partitionBy("key", "bin").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("value", F.max("value").over(so_far)).filter("asks = 1").select("row.*", F.col("value").alias(name))
    return found.unionByName(rows.filter(lone).select("row.*", F.lit(None).cast(events.schema["value"].dataType).alias(name)))


def at_check_in(checkins: DataFrame, tickets: DataFrame, weather: DataFrame) -> DataFrame:
    """Bronze check-ins with the fare and the weather report in force at their time, one row each.

    ``weather`` needs the parsed ``instant`` of its records.  A check-in without a name or flight takes that of its ticket.
    """
    tickets = tickets.filter("passenger_id IS NOT NULL").withColumn("holder", F.col("passenger_id").cast("string"))
    booked = join_latest(checkins, tickets, ("passenger_id", "holder"), ("created_at", "fecha_actualizacion"), ("flight_id", "ticket_price", "name"), name="ticket")
    booked = booked.withColumns({c: F.coalesce(c, f"ticket.{c}") for c in ("name", "flight_id")})
    # A flight's check-ins and tickets tell that it is busy, without a first pass over the joined rows.
    busy = busy_keys(*(side.select("flight_id") for side in (checkins, tickets, weather)))
    known = join_latest(booked, weather, ("flight_id", "flight_id"), ("created_at", "instant"), ("response_id", "record_no"), ("weather_conditions",), name="report", busy=busy)
    return known.select(
        "file_name",
        "line_no",
        "flight_id",
        "passenger_id",
        "name",
        "origin",
        "destination",
        F.col("ticket.ticket_price").cast("double").alias("ticket_price"),
        "created_at",
        "report.weather_conditions",
        F.timestamp_micros("report.at").alias("updated_at"),
    )
