"""The dated history of every holder's booking, brought up to date by each ticket load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.operators.bookings import BOOKING, booking_periods, booking_versions
from aerolake.operators.joins import broadcast_if_bounded
from aerolake.plans.lake import Lake, current_mark, read_bronze
from aerolake.sinks.generations import MOST_BROADCAST_KEYS, GenerationTable, commit_generation, last_generation
from aerolake.sinks.layers import BATCH_COLUMN


def _history(lake: Lake) -> tuple[GenerationTable, str]:
    root = f"{lake.root}/silver/ticket_history"
    return GenerationTable(f"{root}/periods", specs.TICKET_HISTORY, ("passenger_id",)), f"{root}/log"


def read_ticket_history(spark: SparkSession, lake: Lake) -> DataFrame:
    table, log = _history(lake)
    return table.read(spark, last_generation(spark, log)[0])


def update_ticket_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """Merge the ticket batches loaded since the last update into the history and return it.

    Only holders with new versions are touched: the start of each of their periods stands for what is known,
    and the new versions, which are all later, close the current one or extend it.  A repeated update changes nothing.
    """
    table, log = _history(lake)
    (last, seen), mark = last_generation(spark, log), current_mark(spark, lake, specs.SOURCE_SQL)
    if last >= 0 and seen[specs.SOURCE_SQL] == mark:
        return table.read(spark, last)
    batches = read_bronze(spark, lake, specs.SOURCE_SQL, keep_batch=True)
    versions = booking_versions(batches.filter(F.col(BATCH_COLUMN) >= seen.get(specs.SOURCE_SQL, specs.EPOCH_MICROS)))
    if last < 0:
        table.write(0, booking_periods(versions))
    else:
        holders = broadcast_if_bounded(versions.select("passenger_id").distinct(), MOST_BROADCAST_KEYS)
        known = table.read(spark, last).join(holders, "passenger_id", "left_semi")
        known = known.select("passenger_id", F.col("valid_from").alias("at"), F.struct(*BOOKING).alias("booking"))
        table.write(last + 1, booking_periods(known.unionByName(versions)), {"passenger_id": holders})
    commit_generation(spark, log, last + 1, {specs.SOURCE_SQL: mark})
    return table.read(spark, last + 1)
