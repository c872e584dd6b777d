"""Silver kept up to date batch by batch.

``start_silver`` builds silver once.  Each ``refresh_silver`` then finds the passengers with new check-ins or
tickets and the flights with new weather records, and computes only their rows again, from the whole history of
those passengers and flights.  All other rows stay in the files they are in.  The result equals a full rebuild.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.operators.joins import broadcast_if_bounded
from aerolake.operators.reconcile import attach_weather, conform_weather, reconcile
from aerolake.plans.lake import Lake, current_marks, read_bronze
from aerolake.sinks.generations import GENERATION, GenerationTable, commit_generation, last_generation
from aerolake.sinks.layers import BATCH_COLUMN

#: Touched passengers and flights are broadcast up to this number and joined by a shuffle beyond it.
MOST_BROADCAST_KEYS = 500_000
#: Stored rows for each task that compares silver before and after a refresh.
ROWS_PER_TASK = 500_000


def _tables(lake: Lake) -> tuple[GenerationTable, GenerationTable, str]:
    """Reconciled rows, silver rows, and the log of both."""
    root = f"{lake.root}/silver/refreshed"
    return (
        GenerationTable(f"{root}/reconciled", specs.RECONCILED, ("passenger_id",)),
        GenerationTable(f"{root}/passengers", specs.SILVER, ("passenger_id", "flight_id")),
        f"{root}/log",
    )


def read_refreshed_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver as the last refresh left it."""
    _, silver, log = _tables(lake)
    return silver.read(spark, last_generation(spark, log)[0])


def start_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build silver from all of bronze as the state that refreshes start from."""
    reconciled, silver, log = _tables(lake)
    marks = current_marks(spark, lake)
    checkins, tickets, weather = (read_bronze(spark, lake, s, marks) for s in specs.SOURCES)
    reconciled.write(0, reconcile(checkins, tickets))
    silver.write(0, attach_weather(reconciled.read(spark, 0), conform_weather(weather)))
    commit_generation(spark, log, 0, marks)
    return silver.read(spark, 0)


def _only(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column``, as text, is among the ``keys``."""
    return rows.join(keys.select(F.col(keys.columns[0]).alias("_key")), F.col(column).cast("string") == F.col("_key"), "left_semi")


def _touched(column: str, *batches: DataFrame) -> DataFrame:
    values = [b.select(F.col(column).cast("string").alias(column)) for b in batches]
    return broadcast_if_bounded(reduce(DataFrame.unionAll, values).filter(F.col(column).isNotNull()).distinct(), MOST_BROADCAST_KEYS)


def refresh_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Take the batches committed since the last refresh into silver.

    Returns the rows that silver holds a different number of times than before, with ``copies_before`` and
    ``copies_after``.  A repeated refresh finds no new batch and changes nothing; one that stopped midway is done
    again from the same state.
    """
    reconciled, silver, log = _tables(lake)
    (last, seen), marks = last_generation(spark, log), current_marks(spark, lake)
    if last < 0:
        raise ValueError("silver was never started in this lake")
    copies = [F.lit(0).cast("long").alias(c) for c in ("copies_before", "copies_after")]
    if seen == marks:
        return silver.read(spark, last).limit(0).select("*", *copies)
    now = last + 1

    # A batch is named after the mark that it started from.
    history = {s: read_bronze(spark, lake, s, marks, keep_batch=True) for s in specs.SOURCES}
    new = {s: rows.filter(F.col(BATCH_COLUMN) >= seen[s]) for s, rows in history.items()}
    passengers = _touched("passenger_id", new[specs.SOURCE_CSV], new[specs.SOURCE_SQL])
    flights = _touched("flight_id", new[specs.SOURCE_API])

    # Rows without a passenger id match nothing, so only new ones are added.
    sides = [_only(history[s], "passenger_id", passengers).unionAll(new[s].filter("passenger_id IS NULL")) for s in (specs.SOURCE_CSV, specs.SOURCE_SQL)]
    reconciled.write(now, reconcile(*sides), {"passenger_id": passengers})

    rows = reconciled.read(spark, now, keep_generation=True)
    again = rows.filter(F.col(GENERATION) == now).unionAll(_only(rows.filter(F.col(GENERATION) < now), "flight_id", flights))
    work = lake.work("refreshed")
    again.drop(GENERATION).write.mode("overwrite").parquet(work)
    stored = spark.read.schema(specs.RECONCILED).parquet(work)
    silver.write(now, attach_weather(stored, conform_weather(history[specs.SOURCE_API])), {"passenger_id": passengers, "flight_id": flights})
    commit_generation(spark, log, now, marks)

    # Only rows of touched passengers and flights can differ.
    before = silver.read(spark, last)
    of_passengers, others = _only(before, "passenger_id", passengers), before.join(
        passengers.withColumnRenamed("passenger_id", "_key"), F.col("passenger_id") == F.col("_key"), "left_anti"
    )
    gone = of_passengers.unionAll(_only(others, "flight_id", flights)).select("*", F.lit(1).alias("_before"), F.lit(0).alias("_after"))
    came = silver.read(spark, now, keep_generation=True).filter(F.col(GENERATION) == now).drop(GENERATION)
    # Hardly any two rows are equal, so they are dealt out first instead of being counted in memory twice.  The number
    # of parts follows the table, so that a task's memory does not.
    parts = silver.stored_rows(spark) // ROWS_PER_TASK + 1
    both = gone.unionAll(came.select("*", F.lit(0), F.lit(1))).repartition(parts, *specs.SILVER.fieldNames())
    counted = both.groupBy(specs.SILVER.fieldNames())
    return counted.agg(F.sum("_before").alias("copies_before"), F.sum("_after").alias("copies_after")).filter("copies_before <> copies_after")
