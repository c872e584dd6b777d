"""Mistyped passenger ids against brute force.  All ids are invented."""

from __future__ import annotations

import random

from aerolake.operators.idrepair import one_typo_apart, repair_passenger_ids

CHECKINS = "file_name string, line_no int, passenger_id string, flight_id string"


def typos(text: str) -> set[str]:
    digits = "0123456789 "
    cuts = [(text[:k], text[k:]) for k in range(len(text) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + d + b for a, b in cuts for d in digits} | {a + d + b[1:] for a, b in cuts if b for d in digits}
    return (out | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {text}


def test_one_typo(spark):
    rng = random.Random(1)
    ids = ["".join(rng.choices("012", k=rng.randint(1, 5))) for _ in range(60)]
    pairs = [(a, b) for a in ids for b in ids]
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", one_typo_apart("a", "b").alias("one")).collect()
    assert all(r.one == (r.b in typos(r.a)) for r in got)


def test_repair_matches_brute_force(spark):
    rng = random.Random(2)
    for _ in range(3):
        number = lambda: "".join(rng.choices("12345", k=4))
        flight = lambda: rng.choice(["F1", "F2", "F3", None])
        checkins = [("f", i, rng.choice([number(), number() + " ", " " + number(), None, "", "0"]), flight()) for i in range(150)]
        tickets = [(rng.choice([int(number()), int(number()), 0, None]), flight()) for _ in range(150)]
        got = repair_passenger_ids(spark.createDataFrame(checkins, CHECKINS), spark.createDataFrame(tickets, "passenger_id long, flight_id string")).collect()

        typed = {(p.strip(" "), f) for _, _, p, f in checkins if p and p.strip(" ")}
        held = {(str(p), f) for p, f in tickets if p}
        known, met = {p for p, _ in held}, {p for p, _ in typed}
        pairs = {(a, b) for a, f in typed for b, g in held if f and f == g and a not in known and b not in met and b in typos(a)}
        sure = {a: b for a, b in pairs if sum(a == x for x, _ in pairs) == sum(b == y for _, y in pairs) == 1}
        expected = []
        for name, line, p, _ in checkins:
            if p and (q := p.strip(" ")):
                holder = sure.get(q) or (q if q != p and q in known else None)
                if holder:
                    expected.append((name, line, p, int(holder)))
        assert sure and sorted(map(tuple, got)) == sorted(expected)
