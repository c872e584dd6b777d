"""Published dates and instants do not depend on the session time zone."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from aerolake import jobs
from tests.conftest import data_dir


def gold_rows(spark):
    gold = jobs.publish_gold_summary(spark, data_dir("sf0.001"))
    return Counter(
        (r["passenger_id"], r["u"], str(r["fecha"]))
        for r in gold.select("passenger_id", F.unix_micros("created_at").alias("u"), "fecha").collect()
    )


def test_gold_dates_are_utc_in_any_session(spark):
    utc = gold_rows(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = gold_rows(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tokyo == utc
