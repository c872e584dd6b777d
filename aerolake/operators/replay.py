"""Replaying the daily strict-mark check-in load over a span of days, in one plan.

A daily run at midnight ``d`` sees every file that arrived before ``d`` and loads the
rows of those files strictly newer than the mark its predecessor left; when it loads
anything, the mark becomes the greatest time it loaded.  By induction the mark after
the run at ``d`` is the greatest time among all rows visible at ``d`` (or the epoch),
because a visible row either lies at or below the mark already or is loaded and
raises it.  Hence a row is loaded exactly by the first run that sees its file, and
only if its time is strictly after the greatest time of the files that arrived
before that run.

So instead of running one job per day, the replay computes the greatest time per run
day (one row per day), a running maximum over the days, and compares each row with
the mark in force on its first day -- two aggregates and a join against a table whose
size is bounded by the number of days in the span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.functions.instants import utc_date


def first_run_day(arrived_at, first_run: dt.date):
    """The first midnight strictly after ``arrived_at``, not before ``first_run``."""
    nxt = F.date_add(utc_date(arrived_at), 1)
    return F.greatest(nxt, F.lit(first_run))


def with_run_date(rows: DataFrame, first_run: dt.date) -> DataFrame:
    """Rows with ``run_date``: the first run that sees their file."""
    return rows.withColumn("run_date", first_run_day(F.col("arrived_at"), first_run))


def run_marks(staged: DataFrame) -> DataFrame:
    """One row per run day: ``run_date, mark_at_arrival`` (the mark that run starts
    from).  Its size is bounded by the number of days in the span."""
    per_day = staged.filter(F.col("created_at").isNotNull()).groupBy("run_date").agg(
        F.max(F.unix_micros("created_at")).alias("day_max")
    )
    before = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    epoch = F.lit(specs.EPOCH_MICROS)
    return per_day.select(
        "run_date",
        F.timestamp_micros(F.greatest(F.coalesce(F.max("day_max").over(before), epoch), epoch)).alias(
            "mark_at_arrival"
        ),
    )


def replay_marks(rows: DataFrame, first_run: dt.date, marks: DataFrame | None = None) -> DataFrame:
    """Rows ``(…, created_at, arrived_at)`` with ``run_date`` (the first run seeing the
    file) and ``mark_at_arrival`` (the mark that run starts from)."""
    staged = with_run_date(rows, first_run)
    marks = run_marks(staged) if marks is None else marks
    return staged.join(F.broadcast(marks), "run_date", "inner")


def replay_loaded(rows: DataFrame, first_run: dt.date, marks: DataFrame | None = None) -> DataFrame:
    """Rows the day-by-day replay loads, with the ``run_date`` that loads them."""
    m = replay_marks(rows.filter(F.col("created_at").isNotNull()), first_run, marks)
    return m.filter(F.col("created_at") > F.col("mark_at_arrival"))


def replay_lost(rows: DataFrame, first_run: dt.date) -> DataFrame:
    """Rows with a time after the epoch that the replay never loads (late rows)."""
    valid = rows.filter(F.col("created_at") > F.timestamp_micros(F.lit(specs.EPOCH_MICROS)))
    m = replay_marks(valid, first_run)
    return m.filter(F.col("created_at") <= F.col("mark_at_arrival"))
