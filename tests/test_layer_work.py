"""How much work the loads and layers cause.  All rows are invented."""

from __future__ import annotations

from collections import Counter

from aerolake import specs
from aerolake.operators import reconcile
from aerolake.operators.watermarks import newer_than
from aerolake.plans.bronze import checkin_rows
from aerolake.sinks.layers import overwrite_layer
from tests.lakefixtures import GOLDEN_CHECKINS, lines_df, ts


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_weather_is_attached_in_one_pass(spark, tmp_path, monkeypatch):
    rows = [("1", "N", f, "A", "B", 1.0, ts("2024-01-01")) for f in ("F1", "F1", "F2", None)]
    spark.createDataFrame(rows, specs.RECONCILED).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    reports = [("F1", "fog", ts("2024-01-01")), ("F1", None, None), ("F3", "fog", None), (None, "fog", None)]
    weather = spark.createDataFrame(reports, "flight_id string, weather_conditions string, updated_at timestamp")
    once = reconcile.attach_weather(stored, weather)
    assert _plan(once).count("Relation [") == 1
    monkeypatch.setattr(reconcile, "MOST_BROADCAST_REPORTS", 0)
    shuffled = reconcile.attach_weather(stored, weather)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, shuffled.collect()))


def test_a_load_splits_every_line_once(spark):
    batch = newer_than(checkin_rows(lines_df(spark, {"a.csv": GOLDEN_CHECKINS})), "created_at", 0)
    assert _plan(batch).count("from_csv") == 1


def test_layers_are_stored_compactly(spark, tmp_path):
    overwrite_layer(spark.range(5), str(tmp_path / "layer"))
    assert list((tmp_path / "layer").glob("*.zstd.parquet"))
