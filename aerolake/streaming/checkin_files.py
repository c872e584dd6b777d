"""Continuous check-in ingestion from a landing folder.

The folder is read as a stream of files: every new file name is taken exactly once
(the checkpoint records which files were taken), whole, as one row, and split into
numbered lines on the executors.  Files whose first line is not the expected header
give no rows.  No high-water mark filters the rows: a late file's rows are kept
however old they are, which is what the daily strict-mark load cannot do.  A resent
file has a new name and is taken again.

The sink is Spark's Parquet file sink, which commits each micro-batch through its
own log, so a restart from the checkpoint neither repeats nor skips a file.
``run_checkin_stream`` processes what is available and stops (``availableNow``), the
shape of a scheduled run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.instants import parse_instant
from aerolake.sources.checkins import folder_header_report, scan_checkin_texts

OUTPUT = (
    "file_name",
    "line_no",
    "passenger_id",
    "name",
    "flight_id",
    "origin",
    "destination",
    "created_at",
    "arrived_at",
)


def checkin_file_stream(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of check-in rows from the files landing in ``folder``.

    ``arrived_at`` comes from ``arrivals`` (``file_name, arrived_at``, an arrival log)
    when given, else from the file's modification time.
    """
    files = _landed_files(spark, folder, max_files_per_trigger)
    if arrivals is not None:
        files = files.drop("arrived_at").join(arrivals.select("file_name", "arrived_at"), "file_name", "left")
    rows = scan_checkin_texts(files)
    return rows.withColumn("created_at", parse_instant("created_at")).select(*OUTPUT)


def _landed_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    """Every landed file as ``file_name, value, arrived_at``.

    Files lie in the folder itself, or each in a folder ``file_name=<name>`` as Spark's own
    writer leaves them.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.schema("value string").load(folder)
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    return raw.select(name.alias("file_name"), "value", F.col("_metadata.file_modification_time").alias("arrived_at"))


def start_checkin_stream(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the stream to the bronze Parquet layer at ``target``."""
    stream = checkin_file_stream(spark, folder, arrivals, max_files_per_trigger)
    return (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_quarantine_stream(
    spark: SparkSession,
    folder: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start listing refused files (``file_name, header, n_lines``) at ``quarantine``."""
    report = folder_header_report(_landed_files(spark, folder, max_files_per_trigger))
    return (
        report.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_checkin_stream(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    quarantine: str | None = None,
) -> None:
    """Process every file available now, then stop.

    With ``quarantine``, a second query over the same folder (with its own
    checkpoint next to ``checkpoint``) lists the files refused for their header.
    """
    queries = [start_checkin_stream(spark, folder, target, checkpoint, arrivals, max_files_per_trigger)]
    if quarantine is not None:
        queries.append(
            start_quarantine_stream(spark, folder, quarantine, checkpoint.rstrip("/") + "_quarantine",
                                    max_files_per_trigger)
        )
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
