"""Ready-to-run jobs over a folder of raw feeds.

Each function takes a SparkSession and the folder holding the feed tables
(``checkin_lines``, ``checkin_files``, ``tickets``, ``weather_pages``,
``ingest_control`` as Parquet) and returns a DataFrame.  Jobs that maintain the lake
build a fresh one under the cluster's shared folder (``spark.checkpoint.dir``), run
the loads, layers and tables they describe there, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.operators.asof import at_check_in
from aerolake.operators.bookings import booking_curve
from aerolake.operators.joins import broadcast_if_bounded
from aerolake.functions.instants import parse_instant, utc_date
from aerolake.operators.reconcile import (
    conform_checkins,
    conform_tickets,
    conform_weather,
    flight_conflicts,
)
from aerolake.operators.replay import replay_lost
from aerolake.operators.sketches import rolling_passengers as passengers_over_time
from aerolake.operators.watermarks import latest_watermarks as marks_of_sources
from aerolake.operators.watermarks import watermark_micros
from aerolake.plans import daily
from aerolake.plans.bronze import (
    Batch,
    checkin_rows,
    ingest_checkins,
    ingest_tickets,
    ingest_weather,
    recover_checkins,
)
from aerolake.plans.bookings import update_ticket_history
from aerolake.plans.filelog import rows_by_run, take_new_files
from aerolake.plans.lake import Lake, read_bronze, read_control, seed_control
from aerolake.plans.layers import (
    build_silver,
    create_warehouse_tables,
    publish_declared_summary,
    publish_flight_stats,
    publish_gold,
    publish_gold_day,
    publish_gold_until,
    publish_named_tables,
    publish_passenger_sketches,
    read_gold_day,
    read_reconciled,
    reconciled_from_bronze,
)
from aerolake.plans.refresh import refresh_silver, start_silver
from aerolake.plans.replay import replay_checkin_loads
from aerolake.plans.reports import checkin_rejects as rejects_report
from aerolake.plans.reports import fare_overcount, future_dated, key_concentration, unmatched_weather, weather_delays
from aerolake.plans.reports import flight_revenue as revenue_report
from aerolake.sources import feeds
from aerolake.sources.checkins import header_report, scan_checkin_lines
from aerolake.sources.rest import RecordedWeatherApi, fetch_every_page
from aerolake.sources.tickets import TableTicketSource
from aerolake.sources.weather import judge_responses, page_rejects, parse_weather_pages as parse_pages, schema_drift

UTC = dt.timezone.utc
# Run parameters of the published reports.
STATS_PROCESSED_AT = dt.datetime(2024, 4, 1, tzinfo=UTC)
FUTURE_RUN_TIME = dt.datetime(2024, 4, 1, tzinfo=UTC)
GOLD_DAY = dt.date(2024, 2, 15)
GOLD_LAST_DAY = dt.date(2024, 3, 31)
REPLAY_FIRST_RUN = dt.date(2024, 1, 2)
TWO_RUNS_SPLIT = dt.datetime(2024, 2, 1, tzinfo=UTC)
MAX_BROADCAST_FILES = 250_000
TICKET_RANGES = 8


def _feeds(spark: SparkSession, folder: str) -> daily.Feeds:
    return daily.Feeds(
        checkin_lines=feeds.checkin_lines(spark, folder),
        tickets=TableTicketSource(feeds.tickets(spark, folder)),
        weather_pages=feeds.weather_pages(spark, folder),
        checkin_files=feeds.checkin_files(spark, folder),
    )


def _seeded_lake(spark: SparkSession, folder: str, name: str) -> Lake:
    """A fresh lake whose control log starts as the given ``ingest_control``."""
    lake = Lake.fresh(spark, name)
    seed_control(feeds.ingest_control(spark, folder), lake)
    return lake


def _first_loads(spark: SparkSession, folder: str, name: str, tickets: bool = True) -> Lake:
    """A fresh lake with the first (full) load of each feed, loaded in parallel."""
    lake = Lake.fresh(spark, name)
    sources = specs.SOURCES if tickets else (specs.SOURCE_CSV, specs.SOURCE_API)
    daily.load_all(spark, _feeds(spark, folder), lake, sources=sources)
    return lake


def _first_load_lake(spark: SparkSession, folder: str, name: str, *sources: str) -> Lake:
    """A fresh lake holding the first loads of some sources (check-ins and tickets by default)."""
    lake = Lake.fresh(spark, name)
    daily.load_all(spark, _feeds(spark, folder), lake, sources=sources or (specs.SOURCE_CSV, specs.SOURCE_SQL))
    return lake


def _reconciled(spark: SparkSession, folder: str, on=("passenger_id",)) -> DataFrame:
    """Reconciled rows of the first-load bronze layers (parsed once, read from Parquet)."""
    lake = _first_load_lake(spark, folder, "reconcile")
    return reconciled_from_bronze(spark, lake, on)


def _rows_with_arrival(spark: SparkSession, folder: str) -> DataFrame:
    rows = checkin_rows(feeds.checkin_lines(spark, folder))
    manifest = broadcast_if_bounded(
        feeds.checkin_files(spark, folder).select("file_name", "arrived_at"), MAX_BROADCAST_FILES, stored=True
    )
    return rows.join(manifest, "file_name", "inner")


# --- scans and sources -------------------------------------------------------


def scan_checkin_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of every accepted check-in file, values as text."""
    return scan_checkin_lines(feeds.checkin_lines(spark, folder))


def checkin_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Files quarantined for a header other than the expected six columns."""
    return header_report(feeds.checkin_lines(spark, folder))


def parse_weather_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Weather records of every page's accepted response."""
    return parse_pages(feeds.weather_pages(spark, folder))


def weather_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable API responses, written to the quarantine next to bronze weather."""
    lake = Lake.fresh(spark, "rejects")
    path = lake.quarantine("weather_pages")
    page_rejects(judge_responses(feeds.weather_pages(spark, folder))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Current mark of each source in the control log (epoch when none)."""
    return marks_of_sources(feeds.ingest_control(spark, folder))


# --- incremental loads -------------------------------------------------------


def first_load_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze check-ins after a first, full load into an empty lake."""
    f = _feeds(spark, folder)
    lake = Lake.fresh(spark, "first-checkins")
    ingest_checkins(spark, f.checkin_lines, lake)
    return read_bronze(spark, lake, specs.SOURCE_CSV)


def first_load_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze tickets after a first, full load into an empty lake."""
    f = _feeds(spark, folder)
    lake = Lake.fresh(spark, "first-tickets")
    ingest_tickets(spark, f.tickets, lake)
    return read_bronze(spark, lake, specs.SOURCE_SQL)


def ingest_checkins_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The check-in batch loaded under the given control log."""
    lake = _seeded_lake(spark, folder, "ingest-checkins")
    ingest_checkins(spark, feeds.checkin_lines(spark, folder), lake)
    return read_bronze(spark, lake, specs.SOURCE_CSV)


def recover_quarantined_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the files that were quarantined only for the order of their columns."""
    return recover_checkins(spark, feeds.checkin_lines(spark, folder), Lake.fresh(spark, "recover"))


def ingest_tickets_db(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket batch loaded under the given control log."""
    lake = _seeded_lake(spark, folder, "ingest-tickets")
    ingest_tickets(spark, TableTicketSource(feeds.tickets(spark, folder)), lake)
    return read_bronze(spark, lake, specs.SOURCE_SQL)


def ingest_tickets_partitioned_read(spark: SparkSession, folder: str) -> DataFrame:
    """The same ticket batch, read in ranges of the change time."""
    lake = _seeded_lake(spark, folder, "ingest-ticket-ranges")
    ingest_tickets(spark, TableTicketSource(feeds.tickets(spark, folder), num_ranges=TICKET_RANGES), lake)
    return read_bronze(spark, lake, specs.SOURCE_SQL)


def ingest_weather_api(spark: SparkSession, folder: str) -> DataFrame:
    """The weather batch loaded under the given control log."""
    lake = _seeded_lake(spark, folder, "ingest-weather")
    ingest_weather(spark, feeds.weather_pages(spark, folder), lake)
    return read_bronze(spark, lake, specs.SOURCE_API)


def weather_api_live_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """The weather batch of a load that requests every page of every endpoint itself."""
    lake = _seeded_lake(spark, folder, "live-weather")
    answers, fetched = feeds.weather_api(spark, folder), []
    endpoints = [r.endpoint for r in answers.select("endpoint").distinct().collect()]

    def fetch(mark: int, landing: str) -> DataFrame:
        fetched.append(fetch_every_page(spark, RecordedWeatherApi(answers), endpoints, mark, landing))
        return fetched[0]

    ingest_weather(spark, fetch, lake)
    loaded = read_bronze(spark, lake, specs.SOURCE_API)
    # Both sides grow with the API, so neither is broadcast.
    return loaded.join(fetched[0].select("response_id", "endpoint", "page").hint("merge"), "response_id").select(
        "endpoint", "page", "record_no", "flight_id", "weather_conditions", "updated_at", "delay_minutes"
    )


def _batch_rows(spark: SparkSession, batches: dict[str, Batch]) -> DataFrame:
    rows = [(b.source, b.low_micros, b.n_rows, b.max_change_micros) for b in batches.values()]
    df = spark.createDataFrame(rows, "fuente string, low long, n long, mx long")
    return df.select(
        "fuente",
        F.timestamp_micros("low").alias("low_mark"),
        F.col("n").alias("n_rows"),
        F.timestamp_micros("mx").alias("max_change"),
    )


def ingest_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and greatest change time of each source's batch in one run."""
    lake = _seeded_lake(spark, folder, "batch-stats")
    batches = daily.load_all(spark, _feeds(spark, folder), lake)
    return _batch_rows(spark, batches)


def commit_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """The control log after one run of the three loads."""
    lake = _seeded_lake(spark, folder, "commit")
    daily.load_all(spark, _feeds(spark, folder), lake)
    return read_control(spark, lake)


class InjectedFailure(RuntimeError):
    """Raised on purpose between a bronze write and its commit."""


def retry_after_failed_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Crash the check-in load after its bronze write, retry it, return bronze."""
    lake = _seeded_lake(spark, folder, "retry")
    lines = feeds.checkin_lines(spark, folder)

    def crash(_written):
        raise InjectedFailure("failure injected before the commit")

    try:
        ingest_checkins(spark, lines, lake, before_commit=crash)
    except InjectedFailure:
        pass
    ingest_checkins(spark, lines, lake)
    return read_bronze(spark, lake, specs.SOURCE_CSV)


# --- silver, gold and tables -------------------------------------------------


def reconcile_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """First-load check-ins reconciled with first-load tickets on passenger id."""
    return _reconciled(spark, folder)


def reconcile_on_passenger_and_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation that matches only on passenger id and flight together."""
    return _reconciled(spark, folder, on=("passenger_id", "flight_id"))


def build_silver_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rebuilt from the first loads of all three feeds."""
    lake = _first_loads(spark, folder, "silver")
    return build_silver(spark, lake)


def silver_without_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Silver in a lake whose ticket source never delivered a row."""
    lake = _first_loads(spark, folder, "silver-no-tickets", tickets=False)
    return build_silver(spark, lake)


def _gold_lake(spark: SparkSession, folder: str, name: str) -> Lake:
    lake = _first_loads(spark, folder, name)
    build_silver(spark, lake)
    publish_gold(spark, lake)
    return lake


def publish_gold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Gold passenger_summary: silver plus its UTC record date, partitioned by it."""
    lake = _first_loads(spark, folder, "gold")
    build_silver(spark, lake)
    return publish_gold(spark, lake)


def passenger_summary_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Gold as the declared passenger_summary table."""
    lake = _gold_lake(spark, folder, "declared")
    create_warehouse_tables(spark, lake)
    return publish_declared_summary(spark, lake)


def gold_append_second_day(spark: SparkSession, folder: str) -> DataFrame:
    """Gold with every day before the last one, after that day was published twice."""
    lake = _first_loads(spark, folder, "gold-second-day")
    build_silver(spark, lake)
    publish_gold_until(spark, lake, GOLD_LAST_DAY)
    publish_gold_day(spark, lake, GOLD_LAST_DAY)
    return publish_gold_day(spark, lake, GOLD_LAST_DAY)


def gold_one_day(spark: SparkSession, folder: str) -> DataFrame:
    """One date partition of gold."""
    lake = _gold_lake(spark, folder, "gold-day")
    return read_gold_day(spark, lake, GOLD_DAY)


def flight_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Declared flight_stats: distinct passengers and mean delay per flight and route."""
    lake = _first_loads(spark, folder, "flight-stats")
    build_silver(spark, lake)
    create_warehouse_tables(spark, lake)
    return publish_flight_stats(spark, lake, STATS_PROCESSED_AT)


def flight_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """flight_stats with an estimated distinct passenger count."""
    lake = _first_loads(spark, folder, "flight-stats-approx")
    build_silver(spark, lake)
    create_warehouse_tables(spark, lake)
    return publish_flight_stats(spark, lake, STATS_PROCESSED_AT, approximate=True)


def daily_run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """One daily run from the given control log: loads, silver, gold."""
    lake = _seeded_lake(spark, folder, "daily")
    return daily.daily_run(spark, _feeds(spark, folder), lake).gold


def incremental_two_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Two daily runs split at a past moment; gold after the second."""
    lake = Lake.fresh(spark, "two-runs")
    f = _feeds(spark, folder)
    daily.daily_run(spark, f, lake, as_of=TWO_RUNS_SPLIT)
    return daily.daily_run(spark, f, lake).gold


def refresh_silver_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """The silver rows that a second daily run changes, when it redoes only what its batches touch."""
    lake, f = Lake.fresh(spark, "refresh"), _feeds(spark, folder)
    daily.load_all(spark, f, lake, as_of=TWO_RUNS_SPLIT)
    start_silver(spark, lake)
    daily.load_all(spark, f, lake)
    return refresh_silver(spark, lake)


def point_in_time_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Every check-in with the fare and the weather report in force at its time."""
    lake = _first_loads(spark, folder, "point-in-time")
    weather = read_bronze(spark, lake, specs.SOURCE_API).withColumn("instant", parse_instant("updated_at"))
    return at_check_in(read_bronze(spark, lake, specs.SOURCE_CSV), read_bronze(spark, lake, specs.SOURCE_SQL), weather)


def ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    """The dated history of every holder's booking, after two ticket loads."""
    lake, tickets = Lake.fresh(spark, "ticket-history"), feeds.tickets(spark, folder)
    for source in (TableTicketSource(tickets, as_of=TWO_RUNS_SPLIT), TableTicketSource(tickets)):
        ingest_tickets(spark, source, lake)
        history = update_ticket_history(spark, lake)
    return history


def rolling_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers over the last day, week, month and all time, from stored daily sketches."""
    lake = _gold_lake(spark, folder, "rolling")
    return passengers_over_time(publish_passenger_sketches(spark, lake))


def ingest_checkins_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins loaded by daily runs that remember files instead of a time mark: one catches up on the runs until
    the split date and the next on all others."""
    lake, lines, files = Lake.fresh(spark, "by-file"), feeds.checkin_lines(spark, folder), feeds.checkin_files(spark, folder)
    last = files.agg(F.date_add(utc_date(F.max("arrived_at")), 1)).first()[0] or REPLAY_FIRST_RUN
    for until in sorted({min(last, TWO_RUNS_SPLIT.date()), last}):
        take_new_files(spark, lines, files, lake, until, REPLAY_FIRST_RUN)
    return rows_by_run(read_bronze(spark, lake, specs.SOURCE_CSV, keep_batch=True))


# --- reports -----------------------------------------------------------------


def flight_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Seats, check-ins and revenue per flight, every booking counted once."""
    lake = _first_load_lake(spark, folder, "revenue")
    return revenue_report(read_bronze(spark, lake, specs.SOURCE_CSV), read_bronze(spark, lake, specs.SOURCE_SQL))


def warehouse_weather_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How late flights ran under each weather condition, from the two warehouse tables."""
    lake = _gold_lake(spark, folder, "warehouse")
    return weather_delays(*publish_named_tables(spark, lake, STATS_PROCESSED_AT))


def flight_booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Seats and revenue of every flight at the end of each day on which a booking changed."""
    return booking_curve(ticket_history(spark, folder))


def weather_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """New, missing, null and retyped fields in the weather API's records."""
    return schema_drift(feeds.weather_pages(spark, folder))


def checkin_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned check-in rows the incremental load leaves out, with the reason."""
    mark = watermark_micros(feeds.ingest_control(spark, folder), specs.SOURCE_CSV)
    return rejects_report(scan_checkin_lines(feeds.checkin_lines(spark, folder)), mark)


def future_dated_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins dated after the run time."""
    return future_dated(checkin_rows(feeds.checkin_lines(spark, folder)), FUTURE_RUN_TIME)


def fare_flight_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs where the check-in flight overrides a different ticket flight."""
    lake = _first_load_lake(spark, folder, "conflicts")
    return flight_conflicts(read_bronze(spark, lake, specs.SOURCE_CSV), read_bronze(spark, lake, specs.SOURCE_SQL))


def unmatched_weather_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded weather records that no reconciled passenger row's flight matches."""
    lake = _first_loads(spark, folder, "unmatched")
    return unmatched_weather(read_bronze(spark, lake, specs.SOURCE_API), reconciled_from_bronze(spark, lake))


def gold_fare_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: how much summing fares over gold overstates them."""
    lake = _gold_lake(spark, folder, "overcount")
    gold = spark.read.parquet(lake.gold)
    return fare_overcount(gold, read_reconciled(spark, lake))


def replay_daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The daily strict-mark check-in load replayed over the whole span into a fresh
    lake: the rows each run loads, with the date of the run."""
    lake = Lake.fresh(spark, "replay")
    return replay_checkin_loads(spark, _rows_with_arrival(spark, folder), lake, REPLAY_FIRST_RUN)


def lost_late_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Late check-ins the daily strict-mark replay never loads."""
    lost = replay_lost(_rows_with_arrival(spark, folder), REPLAY_FIRST_RUN)
    return lost.select("file_name", "line_no", "created_at", "arrived_at", "mark_at_arrival")


# --- single steps ------------------------------------------------------------


def parsed_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Every scanned check-in row with created_at read under the time rule (NULL when
    unreadable), before any mark filter."""
    return checkin_rows(feeds.checkin_lines(spark, folder))


def conformed_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """The check-in side of the reconciliation, from first-load bronze."""
    lake = _first_load_lake(spark, folder, "conform-checkins", specs.SOURCE_CSV)
    return conform_checkins(read_bronze(spark, lake, specs.SOURCE_CSV))


def conformed_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket side of the reconciliation, from first-load bronze: id as text,
    name and flight kept apart, fare as a double, change time as created_at."""
    lake = _first_load_lake(spark, folder, "conform-tickets", specs.SOURCE_SQL)
    t = conform_tickets(read_bronze(spark, lake, specs.SOURCE_SQL))
    return t.select(
        F.col("t_passenger_id").alias("passenger_id"),
        F.col("t_name").alias("sql_name"),
        F.col("t_flight_id").alias("sql_flight_id"),
        F.col("t_ticket_price").alias("ticket_price"),
        F.col("t_created_at").alias("created_at"),
    )


def conformed_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather records as silver attaches them: flight, conditions, parsed instant."""
    lake = Lake.fresh(spark, "conform-weather")
    ingest_weather(spark, feeds.weather_pages(spark, folder), lake)
    return conform_weather(read_bronze(spark, lake, specs.SOURCE_API))


def passenger_key_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 passenger ids producing the most reconciled rows in the first loads."""
    lake = _first_load_lake(spark, folder, "key-concentration")
    return key_concentration(read_bronze(spark, lake, specs.SOURCE_CSV), read_bronze(spark, lake, specs.SOURCE_SQL))
