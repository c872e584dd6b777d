"""Weather API responses -> weather records.

Responses that share a ``request_url`` are attempts at one page.  A page's accepted
response is an attempt with status 200 whose body is a JSON array; among several,
the latest ``fetched_at`` wins, then the highest ``response_id``.  Each element of the
accepted array that is a JSON object becomes one record, numbered by its 1-based
position.  Unusable responses (bad status, or a body that is not a JSON array) are
reported by ``page_rejects`` together with whether a retry recovered the page.

Whether a response is usable is decided once, by ``judge_responses``.  Its result has one
small row for each response and no body, so a load stores it and derives the rejects, the
missing pages and the accepted responses from there.  The choice of the accepted response
is an aggregate per URL (combined map-side, however often a URL is retried), and the
bodies are joined to the chosen ids, never grouped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.jsonpages import (
    NUMBER_FIELD,
    TEXT_FIELDS,
    allow_repeated_keys,
    is_json_array,
    is_json_object,
    json_array_elements,
    json_type,
    weather_record,
)
from aerolake.operators.joins import broadcast_if_bounded

# Chosen response ids are broadcast to the page scan up to this many pages.
MAX_BROADCAST_PAGES = 1_000_000


def judge_responses(pages: DataFrame) -> DataFrame:
    """``response_id, request_url, fetched_at, status, usable`` of every response: usable is a
    status 200 whose body is a JSON array."""
    allow_repeated_keys(pages.sparkSession)
    return pages.select(
        "response_id",
        "request_url",
        "fetched_at",
        "status",
        F.when(F.col("status") == 200, is_json_array("body")).otherwise(F.lit(False)).alias("usable"),
    )


def accepted_responses(judged: DataFrame) -> DataFrame:
    """One row per page that has an accepted response:
    ``request_url, response_id, fetched_at`` of that response."""
    pick = judged.filter("usable").groupBy("request_url").agg(F.max(F.struct("fetched_at", "response_id")).alias("pick"))
    return pick.select("request_url", "pick.response_id", "pick.fetched_at")


def parse_weather_pages(
    pages: DataFrame, judged: DataFrame | None = None, fetched_until: dt.datetime | None = None
) -> DataFrame:
    """Records of every page's accepted response.

    ``judged`` is the stored result of ``judge_responses``, if there is one.  With
    ``fetched_until``, only pages whose accepted response had arrived by then are read (a
    page answered later counts as not yet requested).
    """
    allow_repeated_keys(pages.sparkSession)
    elements = _json_objects(pages, judged, fetched_until)
    return elements.select(
        "response_id",
        "request_url",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        weather_record(F.col("element")).alias("r"),
    ).select(
        "response_id",
        "request_url",
        "record_no",
        "r.flight_id",
        "r.weather_conditions",
        "r.updated_at",
        "r.delay_minutes",
    )


def _json_objects(pages: DataFrame, judged: DataFrame | None, fetched_until: dt.datetime | None) -> DataFrame:
    """The JSON objects in every page's accepted response, with their position ``pos``."""
    chosen = accepted_responses(judge_responses(pages) if judged is None else judged)
    if fetched_until is not None:
        chosen = chosen.filter(F.col("fetched_at") <= F.lit(fetched_until))
    chosen = broadcast_if_bounded(chosen.select("response_id"), MAX_BROADCAST_PAGES)
    bodies = pages.join(chosen, "response_id", "left_semi")
    return bodies.select(
        "response_id",
        "request_url",
        "fetched_at",
        F.posexplode(json_array_elements("body")).alias("pos", "element"),
    ).filter(is_json_object(F.col("element")))


def schema_drift(pages: DataFrame) -> DataFrame:
    """How records depart from the declared fields: ``field, found, status, n_records, first_seen, last_seen``.

    ``found`` is the JSON type of a top-level value, or ``missing`` for a declared field that a record lacks.
    ``status`` is ``new`` for an undeclared field; a declared one is ``expected``, ``null``, ``missing`` or ``retyped``.
    """
    allow_repeated_keys(pages.sparkSession)
    declared = {f: "string" for f in TEXT_FIELDS} | {NUMBER_FIELD: "number"}
    records = _json_objects(pages, None, None).select("fetched_at", F.try_variant_get("element", "$", "map<string,variant>").alias("values"))
    present = records.select("fetched_at", F.explode("values").alias("field", "value")).select("fetched_at", "field", json_type(F.col("value")).alias("found"))
    lacking = F.array_except(F.array(*map(F.lit, declared)), F.map_keys("values"))
    missing = records.select("fetched_at", F.explode(lacking).alias("field"), F.lit("missing").alias("found"))
    expected = F.coalesce(*[F.when(F.col("field") == f, kind) for f, kind in declared.items()])
    status = (
        F.when(expected.isNull(), "new")
        .when(F.col("found") == expected, "expected")
        .when(F.col("found").isin("null", "missing"), F.col("found"))
        .otherwise("retyped")
    )
    counts = present.unionByName(missing).groupBy("field", "found").agg(
        F.count("*").alias("n_records"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    return counts.select("field", "found", status.alias("status"), "n_records", "first_seen", "last_seen")


def page_rejects(judged: DataFrame) -> DataFrame:
    """Unusable responses: ``response_id, request_url, status, reason, recovered``.

    ``reason`` is ``status`` for a status other than 200 and ``not_array`` for a 200
    whose body is not a JSON array; ``recovered`` tells whether the page has an
    accepted response among its attempts.
    """
    bad = judged.filter("NOT usable").select(
        "response_id",
        "request_url",
        "status",
        F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("not_array")).alias("reason"),
    )
    ok = accepted_responses(judged).select("request_url", F.lit(True).alias("recovered"))
    return bad.join(ok, "request_url", "left").select(
        "response_id",
        "request_url",
        "status",
        "reason",
        F.coalesce(F.col("recovered"), F.lit(False)).alias("recovered"),
    )
