"""Replaying the daily check-in load into a lake.

The rows each daily run loads come from one plan (``operators.replay``).  The lake is
then left exactly as the day-by-day runs would leave it: every run that loaded rows
has its batch folder ``batch=<mark it started from>`` in bronze (all written by one
partitioned write; a retry overwrites the same folders) and its commit in the control
log, appended after the bronze write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.operators.replay import replay_loaded, run_marks, with_run_date
from aerolake.plans.lake import Lake, commit_watermarks, read_bronze
from aerolake.sinks.layers import BATCH_COLUMN

RUN_COLUMNS = ("run_date", "file_name", "line_no", "passenger_id", "created_at")


def replay_checkin_loads(spark: SparkSession, rows: DataFrame, lake: Lake, first_run: dt.date) -> DataFrame:
    """Load ``rows`` (scanned check-ins with ``arrived_at``) as the daily runs from
    ``first_run`` on would, into ``lake``; return the loaded rows with their run date."""
    # one row per run day, stored once and broadcast to the row pass
    marks = run_marks(with_run_date(rows, first_run)).checkpoint(eager=True)
    loaded = replay_loaded(rows, first_run, marks).withColumn(BATCH_COLUMN, F.unix_micros("mark_at_arrival"))
    path = lake.bronze(specs.SOURCE_CSV)
    (
        loaded.select(*specs.BRONZE_CHECKINS.fieldNames(), BATCH_COLUMN)
        .hint("rebalance", BATCH_COLUMN)
        .write.partitionBy(BATCH_COLUMN)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )
    # the commits are read off what was written: one row per loading run
    written = spark.read.parquet(path)
    commits = written.groupBy(BATCH_COLUMN).agg(F.max(F.unix_micros("created_at")).alias("m")).collect()
    if commits:
        commit_watermarks(spark, lake, specs.SOURCE_CSV, [r["m"] for r in commits])
    # the rows of a batch come from the last run that started from its mark
    run_of_batch = marks.groupBy(F.unix_micros("mark_at_arrival").alias(BATCH_COLUMN)).agg(
        F.max("run_date").alias("run_date")
    )
    committed = read_bronze(spark, lake, specs.SOURCE_CSV, keep_batch=True)
    return committed.join(F.broadcast(run_of_batch), BATCH_COLUMN).select(*RUN_COLUMNS)
