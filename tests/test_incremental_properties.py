"""Incremental loading properties over the real ticket and check-in feeds."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from aerolake import specs
from aerolake.plans.bronze import ingest_checkins, ingest_tickets
from aerolake.plans.lake import Lake, current_marks, read_bronze
from aerolake.sources import feeds
from aerolake.sources.tickets import TableTicketSource
from tests.conftest import data_dir

UTC = dt.timezone.utc
CUTS = [dt.datetime(2024, 1, 20, tzinfo=UTC), dt.datetime(2024, 2, 20, tzinfo=UTC), None]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_time_ordered_slices_equal_one_full_load(spark):
    tickets = feeds.tickets(spark, data_dir("sf0.001"))
    full = Lake.fresh(spark, "slices-full")
    ingest_tickets(spark, TableTicketSource(tickets), full)

    sliced = Lake.fresh(spark, "slices")
    marks = []
    for cut in CUTS:
        # the table as it stood at the cut: rows written up to then
        seen = tickets if cut is None else tickets.filter(F.col("fecha_actualizacion") <= F.lit(cut))
        ingest_tickets(spark, TableTicketSource(seen, as_of=cut), sliced)
        marks.append(current_marks(spark, sliced)["sql"])
    assert marks == sorted(marks)
    assert rows(read_bronze(spark, sliced, specs.SOURCE_SQL)) == rows(read_bronze(spark, full, specs.SOURCE_SQL))


def test_marks_never_decrease_and_reruns_add_nothing(spark):
    lines = feeds.checkin_lines(spark, data_dir("sf0.001"))
    lake = Lake.fresh(spark, "rerun")
    first = ingest_checkins(spark, lines, lake)
    mark = current_marks(spark, lake)["csv"]
    again = ingest_checkins(spark, lines, lake)
    assert first.n_rows > 0 and again.n_rows == 0
    assert current_marks(spark, lake)["csv"] == mark
    assert read_bronze(spark, lake, specs.SOURCE_CSV).count() == first.n_rows
