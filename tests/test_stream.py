"""The check-in file stream: each file once, late rows kept, restart from checkpoint."""

from __future__ import annotations

import os

from aerolake.streaming.checkin_files import run_checkin_stream
from tests.lakefixtures import HEADER


def land(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def test_stream_takes_each_file_once_and_keeps_late_rows(spark, tmp_path):
    landing, target, checkpoint, quarantine = (
        str(tmp_path / d) for d in ("landing", "bronze", "checkpoint", "quarantine")
    )
    os.makedirs(landing)
    # invented check-ins
    land(landing, "day1.csv", [HEADER, "1,Ana,F1,MAD,LIM,2024-01-02 08:00:00", '2,"Soto, Ben",F1,MAD,LIM,bad'], 1_704_153_600)
    land(landing, "swapped.csv", ["passenger_id,name,flight_id,destination,origin,created_at", "3,X,F1,A,B,2024-01-02"], 1_704_153_700)
    run_checkin_stream(spark, landing, target, checkpoint, quarantine=quarantine)
    first = spark.read.parquet(target).collect()
    assert sorted((r["file_name"], r["line_no"]) for r in first) == [("day1.csv", 2), ("day1.csv", 3)]
    assert {r["name"] for r in first} == {"Ana", "Soto, Ben"}
    assert [r["created_at"] for r in first if r["line_no"] == 3] == [None]

    # a late file with an old row, and the same content resent under a new name
    land(landing, "late.csv", [HEADER, "4,Eva,F2,MAD,BOG,2023-12-30 10:00:00"], 1_704_240_000)
    land(landing, "day1_resend.csv", [HEADER, "1,Ana,F1,MAD,LIM,2024-01-02 08:00:00"], 1_704_240_100)
    run_checkin_stream(spark, landing, target, checkpoint, quarantine=quarantine)
    run_checkin_stream(spark, landing, target, checkpoint, quarantine=quarantine)
    rows = sorted((r["file_name"], r["line_no"]) for r in spark.read.parquet(target).collect())
    assert rows == [("day1.csv", 2), ("day1.csv", 3), ("day1_resend.csv", 2), ("late.csv", 2)]
    refused = spark.read.parquet(quarantine).collect()
    assert [(r["file_name"], r["n_lines"]) for r in refused] == [("swapped.csv", 2)]
