"""Check-in loads that remember files instead of a time mark.

A mark loses rows that arrive late and lets rows of a resent file in again.  Here a log lists every file that
was taken: loaded, quarantined for its header, or a resend of an earlier one.  A run takes the files that the log lacks.

The log entry is the commit and comes last.  Rows go into bronze batches named after the run's date, which a
repeated run replaces, so it neither repeats nor skips a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.functions.instants import parse_instant
from aerolake.operators.joins import broadcast_if_bounded
from aerolake.operators.replay import first_run_day
from aerolake.plans.lake import Lake
from aerolake.sinks.layers import BATCH_COLUMN
from aerolake.sinks.paths import path_exists
from aerolake.sources.checkins import MAX_BROADCAST_FILES, scan_accepted_lines

LOADED, RESEND, QUARANTINED = "loaded", "resend", "quarantined"
_LOG = "file_name string, arrived_at timestamp, run_date date, status string, n_lines long, content string"


def read_file_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every file taken so far, with the run that took it and what became of it."""
    path = f"{lake.root}/files_taken"
    return spark.read.schema(_LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _LOG)


def _contents(lines: DataFrame) -> DataFrame:
    """Header, number of lines and checksum of each file, whatever order its lines are stored in."""
    sums = [F.lower(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")))) for seed in (1, 2)]
    header = F.max(F.when(F.col("line_no") == 1, F.col("line")))
    return lines.groupBy("file_name").agg(header.alias("header"), F.count("*").alias("n_lines"), F.concat_ws("-", *sums).alias("content"))


def take_new_files(spark: SparkSession, lines: DataFrame, files: DataFrame, lake: Lake, until: dt.date, first_run: dt.date) -> None:
    """Do every daily run after the last one, up to and including that of ``until``, in one go.

    The run of a date takes the files that arrived before its midnight (UTC).  Catching up on many days gives the
    same rows, log and batches as a run on each of them.  Dates whose run has taken files are not run again: a file
    that was listed too late for its run is taken by the next one.
    """
    log = read_file_log(spark, lake)
    last = log.agg(F.max("run_date")).first()[0]
    if last and last >= until:
        return
    first = max(first_run, last + dt.timedelta(days=1)) if last else first_run
    midnight = dt.datetime.combine(until, dt.time(), dt.timezone.utc)
    new = files.filter(F.col("arrived_at") < F.lit(midnight)).join(log, "file_name", "left_anti").select("file_name", "arrived_at")
    new = broadcast_if_bounded(new.withColumn("run_date", first_run_day(F.col("arrived_at"), first)), MAX_BROADCAST_FILES)

    same = Window.partitionBy("n_lines", "content")
    earliest = F.min(F.struct("arrived_at", "file_name")).over(same)["file_name"]
    found = new.join(_contents(lines.join(new, "file_name", "left_semi")), "file_name", "left").withColumn("earliest", earliest)
    before = log.select("n_lines", "content", F.lit(True).alias("known")).distinct()
    status = (
        F.when(F.col("known") | (F.col("earliest") != F.col("file_name")), RESEND)
        .when(F.col("header").eqNullSafe(F.lit(specs.CHECKIN_HEADER)), LOADED)
        .otherwise(QUARANTINED)
    )
    work = lake.work("new_files")
    judged = found.join(before, ["n_lines", "content"], "left").select("file_name", "arrived_at", "run_date", status.alias("status"), "n_lines", "content")
    judged.write.mode("overwrite").parquet(work)
    judged = spark.read.schema(_LOG).parquet(work)

    loaded = broadcast_if_bounded(judged.filter(F.col("status") == LOADED).select("file_name", "run_date"), MAX_BROADCAST_FILES, stored=True)
    rows = scan_accepted_lines(lines.join(loaded, "file_name")).withColumn("created_at", parse_instant("created_at"))
    rows = rows.filter(F.unix_micros("created_at") > specs.EPOCH_MICROS).withColumn(BATCH_COLUMN, -F.unix_date("run_date").cast("long"))
    (
        rows.select(*specs.BRONZE_CHECKINS.fieldNames(), BATCH_COLUMN)
        .hint("rebalance", BATCH_COLUMN)
        .write.partitionBy(BATCH_COLUMN)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(lake.bronze(specs.SOURCE_CSV))
    )
    judged.write.mode("append").parquet(f"{lake.root}/files_taken")


def rows_by_run(bronze: DataFrame) -> DataFrame:
    """Bronze check-ins that file runs loaded, with the date of their run.  ``bronze`` needs its batches."""
    run_date = F.date_from_unix_date(-F.col(BATCH_COLUMN).cast("int"))
    return bronze.select(run_date.alias("run_date"), *specs.BRONZE_CHECKINS.fieldNames())
