"""Every job with a reference statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from aerolake import jobs
from aerolake import reference_sql as ref
from tests.conftest import assert_same_rows, data_dir

CASES = {
    "scan_checkin_csv": (jobs.scan_checkin_csv, ref.SCAN_CHECKIN_CSV),
    "checkin_header_check": (jobs.checkin_header_check, ref.CHECKIN_HEADERS_NOT_EXPECTED),
    "first_load_checkins": (jobs.first_load_checkins, ref.FIRST_LOAD_CHECKINS),
    "first_load_tickets": (jobs.first_load_tickets, ref.FIRST_LOAD_TICKETS),
    "ingest_checkins_csv": (jobs.ingest_checkins_csv, ref.INGEST_CHECKINS_AFTER_MARK),
    "ingest_tickets_db": (jobs.ingest_tickets_db, ref.INGEST_TICKETS_AFTER_MARK),
    "parse_weather_pages": (jobs.parse_weather_pages, ref.WEATHER_RECORDS),
    "ingest_weather_api": (jobs.ingest_weather_api, ref.INGEST_WEATHER_AFTER_MARK),
    "weather_page_rejects": (jobs.weather_page_rejects, ref.WEATHER_PAGE_REJECTS),
    "latest_watermarks": (jobs.latest_watermarks, ref.LATEST_WATERMARKS),
    "checkin_rejects": (jobs.checkin_rejects, ref.CHECKIN_REJECTS),
    "future_dated_checkins": (jobs.future_dated_checkins, ref.FUTURE_DATED_CHECKINS),
    "reconcile_passengers": (jobs.reconcile_passengers, ref.RECONCILED_PASSENGERS),
    "reconcile_on_passenger_and_flight": (
        jobs.reconcile_on_passenger_and_flight,
        ref.RECONCILED_ON_PASSENGER_AND_FLIGHT,
    ),
    "fare_flight_conflicts": (jobs.fare_flight_conflicts, ref.FARE_FLIGHT_CONFLICTS),
    "build_silver_passengers": (jobs.build_silver_passengers, ref.SILVER_PASSENGERS),
    "silver_without_tickets": (jobs.silver_without_tickets, ref.SILVER_WITHOUT_TICKETS),
    "publish_gold_summary": (jobs.publish_gold_summary, ref.GOLD_PASSENGER_SUMMARY),
    "passenger_summary_declared": (jobs.passenger_summary_declared, ref.PASSENGER_SUMMARY_DECLARED),
    "gold_append_second_day": (jobs.gold_append_second_day, ref.GOLD_UNTIL_LAST_DAY),
    "ingest_tickets_partitioned_read": (jobs.ingest_tickets_partitioned_read, ref.INGEST_TICKETS_AFTER_MARK),
    "flight_revenue": (jobs.flight_revenue, ref.FLIGHT_REVENUE),
    "warehouse_weather_delays": (jobs.warehouse_weather_delays, ref.WAREHOUSE_WEATHER_DELAYS),
    "gold_one_day": (jobs.gold_one_day, ref.GOLD_ONE_DAY),
    "flight_stats": (jobs.flight_stats, ref.FLIGHT_STATS),
    "unmatched_weather_reports": (jobs.unmatched_weather_reports, ref.UNMATCHED_WEATHER_REPORTS),
    "gold_fare_overcount": (jobs.gold_fare_overcount, ref.GOLD_FARE_OVERCOUNT),
    "ingest_batch_stats": (jobs.ingest_batch_stats, ref.INGEST_BATCH_STATS),
    "commit_watermarks": (jobs.commit_watermarks, ref.CONTROL_AFTER_ONE_RUN),
    "daily_run_all_layers": (jobs.daily_run_all_layers, ref.DAILY_RUN_GOLD),
    "incremental_two_runs": (jobs.incremental_two_runs, ref.INCREMENTAL_TWO_RUNS),
    "refresh_silver_incrementally": (jobs.refresh_silver_incrementally, ref.SILVER_CHANGES_OF_SECOND_RUN),
    "point_in_time_silver": (jobs.point_in_time_silver, ref.POINT_IN_TIME_SILVER),
    "ticket_history": (jobs.ticket_history, ref.TICKET_HISTORY),
    "flight_booking_curve": (jobs.flight_booking_curve, ref.FLIGHT_BOOKING_CURVE),
    "ingest_checkins_by_file": (jobs.ingest_checkins_by_file, ref.CHECKINS_BY_FILE),
    "weather_schema_drift": (jobs.weather_schema_drift, ref.WEATHER_SCHEMA_DRIFT),
    "retry_after_failed_commit": (jobs.retry_after_failed_commit, ref.INGEST_CHECKINS_AFTER_MARK),
    "replay_daily_ingest": (jobs.replay_daily_ingest, ref.REPLAY_DAILY_INGEST),
    "lost_late_checkins": (jobs.lost_late_checkins, ref.LOST_LATE_CHECKINS),
    "parsed_checkins": (jobs.parsed_checkins, ref.PARSED_CHECKINS),
    "conformed_checkins": (jobs.conformed_checkins, ref.CONFORMED_CHECKINS),
    "conformed_tickets": (jobs.conformed_tickets, ref.CONFORMED_TICKETS),
    "conformed_weather": (jobs.conformed_weather, ref.CONFORMED_WEATHER),
    "passenger_key_concentration": (jobs.passenger_key_concentration, ref.PASSENGER_KEY_CONCENTRATION),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, name, dataset):
    job, sql = CASES[name]
    folder = data_dir(dataset)
    assert_same_rows(job(spark, folder), folder, sql)
