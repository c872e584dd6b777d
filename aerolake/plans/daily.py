"""The daily run: three incremental loads, then silver, then gold.

The loads are independent and run concurrently (Spark schedules jobs submitted from
several threads side by side); silver starts only when all three have finished, and
a failed load stops the run before silver, leaving its own mark unchanged.

``as_of`` replays a run at a past moment: the check-in folder holds only the files
that had arrived by then, the ticket read is cut off at that moment and only the API
pages answered by then are requested.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerolake import specs
from aerolake.plans.bronze import Batch, ingest_checkins, ingest_tickets, ingest_weather, visible_lines
from aerolake.plans.lake import Lake
from aerolake.plans.layers import build_silver, publish_gold
from aerolake.sources.tickets import TableTicketSource, TicketSource


@dataclass
class Feeds:
    """Where a daily run takes its inputs from."""

    checkin_lines: DataFrame
    tickets: TicketSource
    weather_pages: DataFrame
    checkin_files: DataFrame | None = None


@dataclass(frozen=True)
class DailyRun:
    batches: dict[str, Batch]
    gold: DataFrame


def load_all(
    spark: SparkSession,
    feeds: Feeds,
    lake: Lake,
    as_of: dt.datetime | None = None,
    sources: tuple[str, ...] = specs.SOURCES,
) -> dict[str, Batch]:
    """Run the incremental loads of ``sources`` in parallel; raise the first failure."""
    lines = feeds.checkin_lines
    tickets = feeds.tickets
    if as_of is not None:
        if feeds.checkin_files is None:
            raise ValueError("a run as of a past moment needs the file arrival manifest")
        lines = visible_lines(lines, feeds.checkin_files, as_of)
        if isinstance(tickets, TableTicketSource):
            tickets = TableTicketSource(tickets.table, as_of=as_of)
    jobs = {
        specs.SOURCE_CSV: lambda: ingest_checkins(spark, lines, lake),
        specs.SOURCE_SQL: lambda: ingest_tickets(spark, tickets, lake),
        specs.SOURCE_API: lambda: ingest_weather(spark, feeds.weather_pages, lake, fetched_until=as_of),
    }
    jobs = {src: fn for src, fn in jobs.items() if src in sources}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {src: pool.submit(fn) for src, fn in jobs.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {src: f.result() for src, f in futures.items()}


def daily_run(spark: SparkSession, feeds: Feeds, lake: Lake, as_of: dt.datetime | None = None) -> DailyRun:
    batches = load_all(spark, feeds, lake, as_of)
    build_silver(spark, lake)
    gold = publish_gold(spark, lake)
    return DailyRun(batches, gold)
