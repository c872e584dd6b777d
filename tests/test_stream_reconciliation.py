"""The live reconciliation equals the batch one, however rows arrive.  All passengers are invented."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from aerolake.operators.reconcile import reconcile
from aerolake.streaming.reconciliation import ARRIVING_CHECKINS, ARRIVING_TICKETS, reconciled_so_far, run_reconciliation
from tests.lakefixtures import ts


@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_appear_once_whichever_side_comes_first(spark, tmp_path, seed):
    rng = random.Random(seed)
    checkins, tickets, pairs, checkpoint = (str(tmp_path / name) for name in ("checkins", "tickets", "pairs", "checkpoint"))
    now = lambda h: ts(f"2024-01-01 0{h}:00:00")
    for hour in range(3):
        rows = [("f", k, rng.choice([None, "1", "2", "3", "x"]), "N", "F", "A", "B", rng.choice([now(1), ts("2999-01-01")]), now(hour)) for k in range(rng.randint(0, 6))]
        versions = [(rng.choice([None, 1, 2, 4]), "T", None, None, now(0), now(hour)) for _ in range(rng.randint(0, 6))]
        spark.createDataFrame(rows, ARRIVING_CHECKINS).write.mode("append").parquet(checkins)
        spark.createDataFrame(versions, ARRIVING_TICKETS).write.mode("append").parquet(tickets)
        for _ in range(2):  # a restart without new rows adds nothing
            run_reconciliation(spark, checkins, tickets, pairs, checkpoint)
        got = reconciled_so_far(spark, checkins, tickets, pairs)
        assert got.filter("complete_at IS NULL").count() == 0
        expected = reconcile(spark.read.parquet(checkins), spark.read.parquet(tickets))
        assert Counter(map(tuple, got.drop("complete_at").collect())) == Counter(map(tuple, expected.collect()))


def test_a_commit_stores_what_changed_in_the_state(spark, tmp_path):
    checkins, tickets, pairs, checkpoint = (str(tmp_path / name) for name in ("checkins", "tickets", "pairs", "checkpoint"))
    now = ts("2024-01-01 00:00:00")
    spark.createDataFrame([("f", 1, "1", "N", "F", "A", "B", now, now)], ARRIVING_CHECKINS).write.parquet(checkins)
    spark.createDataFrame([(1, "T", None, None, now, now)], ARRIVING_TICKETS).write.parquet(tickets)
    run_reconciliation(spark, checkins, tickets, pairs, checkpoint)
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
