"""Incremental loads of the three feeds into bronze.

Every load follows the same protocol:

1. read the source's mark ``low`` from the control log (epoch when none);
2. select the rows strictly newer than ``low`` (bounded by a cut-off taken before
   the read where the source is live);
3. write them as bronze batch ``low``, observing row count and greatest change time
   on the rows as they are written;
4. when rows were written, append ``(source, greatest change time)`` to the control
   log -- the commit.  An empty batch writes nothing and commits nothing.

A failure between 3 and 4 leaves an uncommitted batch that readers ignore; the retry
reads the same ``low`` and overwrites it, so no row is ever stored twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.functions.instants import parse_instant
from aerolake.operators.watermarks import newer_than
from aerolake.plans.lake import Lake, commit_watermark, current_mark, read_bronze
from aerolake.sinks.layers import BATCH_COLUMN, WrittenBatch, append_batch
from aerolake.sources.checkins import header_report, recoverable_files, scan_checkin_lines, scan_reordered_lines
from aerolake.sources.tickets import TicketSource
from aerolake.sources.weather import judge_responses, page_rejects, parse_weather_pages


#: Batch of the rows recovered from quarantined files; marks start at the epoch, 0.
RECOVERED_BATCH = -1


class PagesNotRecovered(RuntimeError):
    """Some API page has no accepted response; the weather load must not commit."""


@dataclass(frozen=True)
class Batch:
    """Outcome of one incremental load."""

    source: str
    low_micros: int
    n_rows: int
    max_change_micros: int | None
    committed: bool


BeforeCommit = Callable[[WrittenBatch], None]


def _finish(
    spark: SparkSession,
    lake: Lake,
    source: str,
    low: int,
    written: WrittenBatch,
    before_commit: BeforeCommit | None,
) -> Batch:
    if written.n_rows == 0:
        return Batch(source, low, 0, None, False)
    if before_commit is not None:
        before_commit(written)
    commit_watermark(spark, lake, source, written.max_change_micros)
    return Batch(source, low, written.n_rows, written.max_change_micros, True)


def checkin_rows(lines: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Scanned check-in rows with ``created_at`` parsed under the time rule."""
    scan = scan_checkin_lines(lines, refused)
    return scan.select(
        "file_name",
        "line_no",
        "passenger_id",
        "name",
        "flight_id",
        "origin",
        "destination",
        parse_instant("created_at").alias("created_at"),
    )


def visible_lines(lines: DataFrame, files: DataFrame, as_of: dt.datetime, inclusive: bool = True) -> DataFrame:
    """Lines of the files that had arrived by ``as_of`` (the folder at run time)."""
    arrived = F.col("arrived_at") <= F.lit(as_of) if inclusive else F.col("arrived_at") < F.lit(as_of)
    return lines.join(files.filter(arrived).select("file_name"), "file_name", "left_semi")


def ingest_checkins(
    spark: SparkSession,
    lines: DataFrame,
    lake: Lake,
    before_commit: BeforeCommit | None = None,
) -> Batch:
    """Incremental check-in load from a DataFrame of CSV lines.

    Files whose header is not the expected one are written to the quarantine and
    contribute no row.
    """
    low = current_mark(spark, lake, specs.SOURCE_CSV)
    quarantine = lake.quarantine("checkin_headers")
    header_report(lines).write.mode("overwrite").parquet(quarantine)
    refused = spark.read.schema("file_name string, header string, n_lines long").parquet(quarantine)
    batch = newer_than(checkin_rows(lines, refused), "created_at", low)
    written = append_batch(batch, lake.bronze(specs.SOURCE_CSV), low, "created_at")
    return _finish(spark, lake, specs.SOURCE_CSV, low, written, before_commit)


def recover_checkins(spark: SparkSession, lines: DataFrame, lake: Lake) -> DataFrame:
    """Bring quarantined files with reordered columns into bronze and return their rows.

    They form a batch of their own below every mark, so the csv mark stays, the batch is visible
    at once, and a repeated recovery replaces it.
    """
    quarantine = lake.quarantine("checkin_headers")
    header_report(lines).write.mode("overwrite").parquet(quarantine)
    files = recoverable_files(spark.read.schema("file_name string, header string, n_lines long").parquet(quarantine))
    rows = scan_reordered_lines(lines, files).withColumn("created_at", parse_instant("created_at"))
    append_batch(newer_than(rows, "created_at", 0), lake.bronze(specs.SOURCE_CSV), RECOVERED_BATCH, "created_at")
    return read_bronze(spark, lake, specs.SOURCE_CSV, keep_batch=True).filter(F.col(BATCH_COLUMN) == RECOVERED_BATCH).drop(BATCH_COLUMN)


def ingest_tickets(
    spark: SparkSession,
    source: TicketSource,
    lake: Lake,
    before_commit: BeforeCommit | None = None,
) -> Batch:
    """Incremental ticket load from a ticket source (JDBC or table)."""
    low = current_mark(spark, lake, specs.SOURCE_SQL)
    high = source.cutoff_micros(spark)
    batch = source.read(spark, low, high)
    written = append_batch(batch, lake.bronze(specs.SOURCE_SQL), low, "fecha_actualizacion")
    return _finish(spark, lake, specs.SOURCE_SQL, low, written, before_commit)


def weather_rows(pages: DataFrame, judged: DataFrame, fetched_until: dt.datetime | None = None) -> DataFrame:
    """Records of the accepted responses with their parsed ``updated_at`` instant."""
    return parse_weather_pages(pages, judged, fetched_until).select(
        "response_id",
        "record_no",
        "flight_id",
        "weather_conditions",
        "updated_at",
        "delay_minutes",
        parse_instant("updated_at").alias("_instant"),
    )


def ingest_weather(
    spark: SparkSession,
    pages: DataFrame | Callable[[int, str], DataFrame],
    lake: Lake,
    fetched_until: dt.datetime | None = None,
    before_commit: BeforeCommit | None = None,
) -> Batch:
    """Incremental weather load.

    ``pages`` is a DataFrame of API responses, or a function that takes the mark (sent to
    the API as ``updated_after``) and a folder of the lake's landing area, and returns the
    responses it has stored there, so parsing and retries see one answer.
    Records are re-filtered by the mark after parsing, since the server's filter is
    not trusted.  If any requested page has no accepted response the load fails
    before anything is appended to bronze or the control log.
    """
    low = current_mark(spark, lake, specs.SOURCE_API)
    if callable(pages):
        # A live API answers differently every time it is asked: capture the
        # responses of this run once, then parse what was captured.
        responses = pages(low, lake.landing("weather_pages", low))
    else:
        responses = pages
    # Unusable responses go to the quarantine; a page none of whose attempts was
    # accepted (recovered is false) fails the load before anything is appended.
    work = lake.work("judged_responses")
    judge_responses(responses).write.mode("overwrite").parquet(work)
    judged = spark.read.parquet(work)
    rejects = page_rejects(judged)
    if fetched_until is not None:
        seen = judged.filter(F.col("fetched_at") <= F.lit(fetched_until)).select("response_id")
        rejects = rejects.join(seen, "response_id", "left_semi")
    quarantine = lake.quarantine("weather_pages")
    rejects.write.mode("overwrite").parquet(quarantine)
    missing = spark.read.parquet(quarantine).filter(~F.col("recovered")).select("request_url").limit(20).collect()
    if missing:
        raise PagesNotRecovered(
            f"weather page(s) without an accepted response, e.g. {missing[0]['request_url']}"
        )
    records = newer_than(weather_rows(responses, judged, fetched_until), "_instant", low)
    written = append_batch(
        records.drop("_instant"), lake.bronze(specs.SOURCE_API), low, parse_instant("updated_at")
    )
    return _finish(spark, lake, specs.SOURCE_API, low, written, before_commit)
