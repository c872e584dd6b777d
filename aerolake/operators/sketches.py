"""Distinct passengers over any span of days, from one small sketch for each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sketches have 2 to this power registers of 4 bits: 8 kB and a standard error of about 0.8 percent.
SKETCH_BITS = 14


def daily_sketches(gold: DataFrame) -> DataFrame:
    """``fecha`` and a HyperLogLog sketch of its passengers."""
    return gold.filter("fecha IS NOT NULL").groupBy("fecha").agg(F.hll_sketch_agg("passenger_id", SKETCH_BITS).alias("passengers"))


def rolling_passengers(sketches: DataFrame) -> DataFrame:
    """Estimated distinct passengers of the last day, 7 days, 30 days and all time, for every date with a sketch.

    The table has one row for each date, so its windows need no partitioning.
    """

    def last(days: int | None) -> Column:
        span = Window.orderBy(F.unix_date("fecha")).rangeBetween(1 - days if days else Window.unboundedPreceding, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("passengers").over(span)).cast("double")

    return sketches.select(
        "fecha", last(1).alias("passengers_1d"), last(7).alias("passengers_7d"), last(30).alias("passengers_30d"), last(None).alias("passengers_total")
    )
