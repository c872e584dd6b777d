"""The skew-safe reconciliation equals a brute-force full outer join."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolake import specs
from aerolake.operators.reconcile import reconcile

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

ids = st.sampled_from([None, "1", "2", "3", " 3", "0"])
flights = st.sampled_from([None, "F1", "F2", "f1"])
names = st.sampled_from([None, "Ana", "Beto"])
checkin = st.tuples(ids, names, flights, st.sampled_from([None, "MAD"]), st.integers(0, 5))
ticket = st.tuples(st.sampled_from([None, 0, 1, 2, 3]), names, flights, st.sampled_from([None, 10, 20]), st.integers(0, 5))


def brute_force(checkins, tickets, on_flight):
    out = []
    matched_t = set()
    for c in checkins:
        hit = False
        for j, t in enumerate(tickets):
            tid = None if t[0] is None else str(t[0])
            ok = c[0] is not None and tid is not None and c[0] == tid
            if on_flight:
                ok = ok and c[2] is not None and t[2] is not None and c[2] == t[2]
            if ok:
                hit = True
                matched_t.add(j)
                out.append((c[0], c[1] if c[1] is not None else t[1], c[2] if c[2] is not None else t[2],
                            c[3], c[3], None if t[3] is None else float(t[3]), c[4]))
        if not hit:
            out.append((c[0], c[1], c[2], c[3], c[3], None, c[4]))
    for j, t in enumerate(tickets):
        if j not in matched_t:
            out.append((None if t[0] is None else str(t[0]), t[1], t[2], None, None,
                        None if t[3] is None else float(t[3]), 100 + t[4]))
    return Counter(out)


@settings(max_examples=20, deadline=None)
@given(st.lists(checkin, max_size=6), st.lists(ticket, max_size=6), st.booleans())
def test_reconcile_equals_brute_force(spark, checkins, tickets, on_flight):
    cdf = spark.createDataFrame(
        [(f"f{i}.csv", i + 2, c[0], c[1], c[2], c[3], c[3], T0 + dt.timedelta(hours=c[4])) for i, c in enumerate(checkins)],
        specs.BRONZE_CHECKINS,
    )
    tdf = spark.createDataFrame(
        [(t[0], t[1], t[2], None if t[3] is None else Decimal(t[3]),
          T0 + dt.timedelta(hours=100 + t[4])) for t in tickets],
        specs.TICKETS,
    )
    on = ("passenger_id", "flight_id") if on_flight else ("passenger_id",)
    result = reconcile(cdf, tdf, on).withColumn(
        "hours", ((F.unix_micros("created_at") - F.lit(int(T0.timestamp() * 1e6))) / F.lit(3_600_000_000)).cast("int")
    )
    got = Counter(
        (r["passenger_id"], r["name"], r["flight_id"], r["origin"], r["destination"], r["ticket_price"], r["hours"])
        for r in result.collect()
    )
    assert got == brute_force(checkins, tickets, on_flight)
