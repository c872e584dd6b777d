"""The estimated passenger count stays within 5% (rounded up) of the exact count,
and every other column equals the exact job's."""

from __future__ import annotations

import math

import pytest

from aerolake import jobs
from tests.conftest import data_dir

KEY = ("flight_id", "origin", "destination")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_estimate_within_tolerance(spark, dataset):
    folder = data_dir(dataset)
    exact = {tuple(r[k] for k in KEY): r for r in jobs.flight_stats(spark, folder).collect()}
    approx = {tuple(r[k] for k in KEY): r for r in jobs.flight_stats_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert abs(a["num_passengers"] - e["num_passengers"]) <= math.ceil(0.05 * e["num_passengers"]), key
        if e["average_delay_minutes"] is None:
            assert a["average_delay_minutes"] is None
        else:
            assert a["average_delay_minutes"] == pytest.approx(e["average_delay_minutes"], rel=1e-9)
        assert a["processed_at"] == e["processed_at"]
