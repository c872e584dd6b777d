"""Batch loads straight from a landing folder of CSV files."""

from __future__ import annotations

from aerolake import specs
from aerolake.plans.bronze import checkin_rows, ingest_checkins
from aerolake.plans.lake import Lake, read_bronze
from aerolake.sources.checkins import header_report, read_checkin_csv, read_checkin_folder_lines
from aerolake.streaming.checkin_files import run_checkin_stream
from tests.lakefixtures import GOLDEN_CHECKINS


def write_folder(path):
    path.mkdir()
    (path / "golden.csv").write_text("".join(line + "\n" for line in GOLDEN_CHECKINS), encoding="utf-8")
    # an invented file whose columns come in another order
    (path / "swapped.csv").write_text("passenger_id,name,flight_id,destination,origin,created_at\n9,X,F1,A,B,2024-01-09\n")
    return str(path)


def test_folder_scan_and_load(spark, tmp_path):
    folder = write_folder(tmp_path / "landing")
    lines = read_checkin_folder_lines(spark, folder)
    assert lines.filter("file_name = 'golden.csv'").count() == len(GOLDEN_CHECKINS)
    scan = read_checkin_csv(spark, folder)
    assert sorted(r["line_no"] for r in scan.collect()) == [2, 3, 4, 5, 6, 7]
    lake = Lake.fresh(spark, "folder")
    batch = ingest_checkins(spark, lines, lake)
    assert batch.n_rows == 4
    assert {r["file_name"] for r in read_bronze(spark, lake, specs.SOURCE_CSV).collect()} == {"golden.csv"}



def test_carriage_returns_are_kept_and_refused_alike(spark, tmp_path):
    """A header that ends in a carriage return is another header for every way of loading."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "dos.csv").write_bytes(f"{GOLDEN_CHECKINS[0]}\r\n1,Ana,F1,MAD,LIM,2024-01-01 08:00:00\r\n".encode())
    (tmp_path / "in" / "mixed.csv").write_bytes(f"{GOLDEN_CHECKINS[0]}\n1,Ana,F1,MAD,LIM,2024-01-01\r\n".encode())
    lines = read_checkin_folder_lines(spark, str(tmp_path / "in"))
    assert [r.file_name for r in header_report(lines).collect()] == ["dos.csv"]
    run_checkin_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), quarantine=str(tmp_path / "refused"))
    assert [r.file_name for r in spark.read.parquet(str(tmp_path / "refused")).collect()] == ["dos.csv"]
    streamed = spark.read.parquet(str(tmp_path / "out")).select("file_name", "created_at").collect()
    assert streamed == checkin_rows(lines).select("file_name", "created_at").collect()
