"""Flight statistics for the declared ``flight_stats`` table.

One row per distinct ``(flight_id, origin, destination)`` of silver with a non-NULL
flight (NULL origin or destination form their own group): the number of distinct
passenger ids and the mean reported delay of the flight, from every weather record
of the flight (repeats included), NULL when none reports a delay.

The exact distinct count is planned by Spark as a two-level aggregate (first on the
group keys plus the passenger id, then on the group keys), so one very large flight
is spread over many tasks.  The estimated variant uses HyperLogLog sketches, which are
combined map-side and shuffled once per group.  A sketch starts as a short list of ids, so
one of a small flight takes a few bytes and counts exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ("flight_id", "origin", "destination")

# A sketch of 2^14 registers has a relative standard deviation of about 0.7%, so an
# error of 5% is seven standard deviations away.
SKETCH_LOG2_REGISTERS = 14


def mean_delay_per_flight(weather_records: DataFrame) -> DataFrame:
    return (
        weather_records.filter(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.avg("delay_minutes").alias("average_delay_minutes"))
    )


def flight_stats(
    silver: DataFrame,
    weather_records: DataFrame,
    processed_at: dt.datetime,
    approximate: bool = False,
) -> DataFrame:
    passengers = F.countDistinct("passenger_id")
    if approximate:
        sketch = F.hll_sketch_agg("passenger_id", F.lit(SKETCH_LOG2_REGISTERS))
        passengers = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
    groups = (
        silver.filter(F.col("flight_id").isNotNull())
        .groupBy(*GROUP)
        .agg(passengers.cast("long").alias("num_passengers"))
    )
    delays = mean_delay_per_flight(weather_records)
    return groups.join(delays, "flight_id", "left").select(
        "flight_id",
        "origin",
        "destination",
        "average_delay_minutes",
        "num_passengers",
        F.lit(processed_at).cast("timestamp").alias("processed_at"),
    )
