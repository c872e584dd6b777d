"""The weather API: every page of every endpoint, requested on the executors.

The number of an endpoint's pages is not known beforehand; its last page is an empty array.
``fetch_every_page`` therefore asks for pages in blocks that double in size, all endpoints at
once, until each has answered with an empty page.  No response body passes through the driver.
A page whose response is not usable (a status other than 200, or a body that is not a JSON
array) is requested again.  Every attempt is kept as a row shaped like the ``weather_pages``
feed, so the same parsing, acceptance and reject reporting apply to live and recorded responses.

``HttpWeatherApi`` sends the requests.  ``RecordedWeatherApi`` answers them from a table.  The
HTTP requests go through a Python data source with one partition for each URL.  Its options:

* ``urls``: a JSON list of the complete page URLs to request;
* ``token``: bearer token (Spark redacts options named like ``token`` in plans);
* ``timeout`` (seconds, default 30), ``max_attempts`` (default 3),
  ``backoff`` (seconds between attempts, default 1);
* ``transport``: ``http`` (default) or ``files:<folder>``, which answers from JSON
  files instead of the network (one file per URL, named by the URL's SHA-1,
  holding the list of responses to return attempt by attempt).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from aerolake.functions.jsonpages import allow_repeated_keys, is_json_array, json_array_elements

SOURCE_NAME = "weather_api"
SCHEMA = (
    "response_id bigint, request_url string, fetched_at timestamp, status int, "
    "content_type string, body string"
)


def page_url(base: str, updated_after: str, page: int) -> str:
    query = urllib.parse.urlencode({"updated_after": updated_after, "page": page})
    sep = "&" if urllib.parse.urlparse(base).query else "?"
    return f"{base}{sep}{query}"


def url_key(url: str) -> str:
    return hashlib.sha1(url.encode("utf-8")).hexdigest()


def _usable(status: int, body: str | None) -> bool:
    if status != 200 or body is None:
        return False
    try:
        return isinstance(json.loads(body, parse_constant=_refuse), list)
    except ValueError:
        return False


def _refuse(constant: str) -> None:
    """``NaN`` and ``Infinity`` are no JSON, although Python reads them."""
    raise ValueError(constant)


class _HttpTransport:
    def __init__(self, token: str | None, timeout: float):
        self.token = token
        self.timeout = timeout

    def fetch(self, url: str, attempt: int) -> tuple[int, str | None, str]:
        req = urllib.request.Request(url, method="GET")
        if self.token:
            req.add_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp is not None else ""
            return err.code, err.headers.get("Content-Type") if err.headers else None, body
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return 599, "text/plain", f"transport error: {type(err).__name__}"


class _FileTransport:
    def __init__(self, folder: str):
        self.folder = folder

    def fetch(self, url: str, attempt: int) -> tuple[int, str | None, str]:
        path = os.path.join(self.folder, url_key(url) + ".json")
        if not os.path.exists(path):
            return 404, "text/plain", "not found"
        with open(path, encoding="utf-8") as fh:
            answers = json.load(fh)
        a = answers[min(attempt, len(answers) - 1)]
        return int(a["status"]), a.get("content_type"), a.get("body", "")


class WeatherApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [InputPartition(u) for u in json.loads(self.options["urls"])]

    def _transport(self):
        spec = self.options.get("transport", "http")
        if spec.startswith("files:"):
            return _FileTransport(spec[len("files:"):])
        return _HttpTransport(self.options.get("token"), float(self.options.get("timeout", "30")))

    def read(self, partition):
        url = partition.value
        transport = self._transport()
        attempts = int(self.options.get("max_attempts", "3"))
        backoff = float(self.options.get("backoff", "1"))
        for attempt in range(attempts):
            status, ctype, body = transport.fetch(url, attempt)
            fetched = dt.datetime.now(dt.timezone.utc)
            rid = uuid.uuid4().int & ((1 << 63) - 1)
            yield (rid, url, fetched, status, ctype, body)
            if _usable(status, body):
                return
            if attempt + 1 < attempts and backoff > 0:
                time.sleep(backoff * (attempt + 1))


class WeatherApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WeatherApiReader(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(WeatherApiSource)


class WeatherApi(Protocol):
    """What answers requests for ``(endpoint, page)``."""

    def ask(self, spark: SparkSession, requests: list[tuple[str, int]], updated_after: str) -> DataFrame:
        """Every attempt at every page: the columns of ``weather_pages``, ``endpoint`` and ``page``."""


def _requests(spark: SparkSession, requests: list[tuple[str, int]], updated_after: str) -> DataFrame:
    rows = [(endpoint, page, page_url(endpoint, updated_after, page)) for endpoint, page in requests]
    return spark.createDataFrame(rows, "endpoint string, page int, request_url string")


@dataclass
class HttpWeatherApi:
    """The live API.  ``options`` are those of the data source."""

    token: str | None = field(default=None, repr=False)
    options: dict[str, str] = field(default_factory=dict)

    def ask(self, spark: SparkSession, requests: list[tuple[str, int]], updated_after: str) -> DataFrame:
        register(spark)
        asked = _requests(spark, requests, updated_after)
        reader = spark.read.format(SOURCE_NAME).options(**self.options)
        reader = reader.option("urls", json.dumps([page_url(endpoint, updated_after, page) for endpoint, page in requests]))
        if self.token:
            reader = reader.option("token", self.token)
        return reader.load().join(F.broadcast(asked), "request_url")


@dataclass
class RecordedWeatherApi:
    """Answers from a table ``endpoint, page, attempt, status, body``: requests for a page get its
    rows in order of attempt, until one is usable; a page without rows is an empty array."""

    answers: DataFrame

    def ask(self, spark: SparkSession, requests: list[tuple[str, int]], updated_after: str) -> DataFrame:
        allow_repeated_keys(spark)
        asked = _requests(spark, requests, updated_after)
        # Only the requests are broadcast: an outer join would have to send the whole table of answers instead.
        answered = self.answers.join(F.broadcast(asked), ["endpoint", "page"])
        pages = answered.select("endpoint", "page").distinct()
        found = answered.unionByName(asked.join(pages, ["endpoint", "page"], "left_anti"), allowMissingColumns=True)
        usable = F.when((F.col("status") == 200) & is_json_array("body"), F.col("attempt"))
        first = F.min(usable).over(Window.partitionBy("endpoint", "page"))
        got = found.withColumn("first", first).filter("attempt IS NULL OR first IS NULL OR attempt <= first")
        return got.select(
            F.shiftrightunsigned(F.xxhash64("request_url", "attempt"), 1).alias("response_id"),
            "request_url",
            F.current_timestamp().alias("fetched_at"),
            F.coalesce("status", F.lit(200)).alias("status"),
            F.lit("application/json").alias("content_type"),
            F.when(F.col("attempt").isNull(), F.lit("[]")).otherwise(F.col("body")).alias("body"),
            "endpoint",
            "page",
        )


def fetch_every_page(
    spark: SparkSession, api: WeatherApi, endpoints: list[str], updated_after_micros: int, folder: str, block: int = 4
) -> DataFrame:
    """Store the responses of every page that counts below ``folder`` and return them.

    An endpoint's pages count from 1 to the first whose usable answer is an empty array.  Pages
    behind it that a block asked for in vain are left out, failed ones included.  A page that counts
    and has no usable answer ends the requests to its endpoint: the load that reads it has to fail.
    """
    allow_repeated_keys(spark)
    after = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=updated_after_micros)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    first, last_pages, blocks = 1, {}, []
    while still := [e for e in endpoints if e not in last_pages]:
        path = f"{folder}/first_page={first}"
        requests = [(e, page) for e in still for page in range(first, first + block)]
        api.ask(spark, requests, after).write.mode("overwrite").parquet(path)
        blocks.append(path)
        usable = (F.col("status") == 200) & is_json_array("body")
        records = F.max(F.when(usable, F.size(json_array_elements("body"))))
        pages = spark.read.parquet(path).groupBy("endpoint", "page").agg(F.coalesce(records, F.lit(0)).alias("records"))
        # Without records, a page is the last one or was not recovered.
        ends = pages.filter("records = 0").groupBy("endpoint").agg(F.min("page").alias("page"))
        last_pages |= {r.endpoint: r.page for r in ends.collect()}
        first, block = first + block, 2 * block
    if not blocks:
        return spark.createDataFrame([], f"{SCHEMA}, endpoint string, page int")
    last = spark.createDataFrame(list(last_pages.items()), "endpoint string, last_page int")
    stored = spark.read.parquet(*blocks)
    return stored.join(F.broadcast(last), "endpoint").filter("page <= last_page").drop("last_page")
