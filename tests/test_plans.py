"""Physical plans: filters and pruning reach the scans, and the full join stays
skew-safe with shared exchanges."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from aerolake import specs
from aerolake.operators.reconcile import reconcile
from aerolake.plans.bronze import ingest_checkins, ingest_tickets, ingest_weather
from aerolake.plans.lake import Lake, read_bronze
from aerolake.plans.layers import build_silver, publish_gold, read_gold_day
from aerolake.sources.checkins import header_report
from aerolake.sources.tickets import TableTicketSource, changed_between
from tests.lakefixtures import GOLDEN_CHECKINS, GOLDEN_TICKETS, GOLDEN_WEATHER, PAGE_URL, lines_df, pages_df, tickets_df


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def lake(spark):
    lk = Lake.fresh(spark, "plans")
    ingest_checkins(spark, lines_df(spark, {"g.csv": GOLDEN_CHECKINS}), lk)
    ingest_tickets(spark, TableTicketSource(tickets_df(spark, GOLDEN_TICKETS)), lk)
    ingest_weather(spark, pages_df(spark, [(1, PAGE_URL, "2024-01-02 01:00:00", 200, GOLDEN_WEATHER)]), lk)
    build_silver(spark, lk)
    publish_gold(spark, lk)
    return lk


def test_gold_day_prunes_partitions(spark, lake):
    df = read_gold_day(spark, lake, dt.date(2024, 1, 5))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(fecha" in plan and "2024-01-05" in plan
    assert sorted({r["fecha"] for r in df.collect()}) == [dt.date(2024, 1, 5)]


def test_bronze_reads_prune_uncommitted_batches(spark, lake):
    plan = plan_of(read_bronze(spark, lake, specs.SOURCE_CSV))
    assert "PartitionFilters" in plan and "batch" in plan


def test_ticket_mark_is_pushed_into_the_scan(spark, lake, tmp_path):
    path = str(tmp_path / "tickets")
    tickets_df(spark, GOLDEN_TICKETS).write.parquet(path)
    df = changed_between(spark.read.parquet(path), 0, 10**16)
    plan = plan_of(df)
    assert "GreaterThan(fecha_actualizacion" in plan
    assert "LessThanOrEqual(fecha_actualizacion" in plan


def test_reconcile_has_no_full_outer_join_and_reuses_exchanges(spark, lake):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = reconcile(read_bronze(spark, lake, specs.SOURCE_CSV), read_bronze(spark, lake, specs.SOURCE_SQL))
        plan = plan_of(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "FullOuter" not in plan
    # both inputs are shuffled once and shared by the matched and unmatched parts
    assert plan.count("ReusedExchange (") >= 2
    assert "LeftAnti" in plan and "Inner" in plan


def test_header_report_never_sorts_lines(spark):
    lines = lines_df(spark, {"g.csv": GOLDEN_CHECKINS, "bad.csv": ["a,b", "1,2"]})
    plan = plan_of(header_report(lines))
    assert "SortAggregate" not in plan
    assert plan.count("Scan ExistingRDD (") == 1
    assert [r["file_name"] for r in header_report(lines).collect()] == ["bad.csv"]


def test_silver_scan_reads_only_needed_columns(spark, lake):
    df = read_bronze(spark, lake, specs.SOURCE_SQL).select("passenger_id")
    plan = plan_of(df)
    assert "ReadSchema: struct<passenger_id:bigint>" in plan


def test_bronze_scan_pushes_the_null_split(spark, lake):
    plan = plan_of(reconcile(read_bronze(spark, lake, specs.SOURCE_CSV), read_bronze(spark, lake, specs.SOURCE_SQL)))
    assert "PushedFilters: [IsNull(passenger_id)]" in plan
