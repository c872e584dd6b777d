"""The lake: where each layer and the control log live, and how they are read.

Layout under a root folder::

    control/log=<source>/             control log, one folder per source
    control/log=given/                control log that the lake started from
    bronze/checkins/batch=<low>/      one folder per committed batch of a source,
    bronze/tickets/batch=<low>/       named after the mark the batch started from
    bronze/weather/batch=<low>/
    bronze/checkins_stream/           check-in rows that the file stream appended
    landing/weather_pages/batch=<low>/ API responses captured by a live load
    quarantine/checkin_headers/       files refused for their header
    quarantine/weather_pages/         API responses that carried no records
    work/reconciled/                  reconciled rows of the last silver run
    work/judged_responses/            which API responses the last weather load could use
    silver/passengers/                snapshot, replaced by every silver run
    gold/passenger_summary/           partitioned by fecha
    warehouse/<table>/                declared tables

Retry safety on plain Parquet: a load writes its batch into ``batch=<low>`` with
overwrite semantics and only then appends its new mark to the control log, which is
the commit.  Readers keep only batches whose id is below the source's current mark,
so an attempt that wrote its batch but failed before committing is invisible, and a
retry (which starts from the same mark) replaces that folder instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import specs
from aerolake.operators.watermarks import latest_watermarks, watermark_micros
from aerolake.sinks.layers import BATCH_COLUMN
from aerolake.sinks.paths import fresh_dir, path_exists

LAYER_OF_SOURCE = {specs.SOURCE_CSV: "checkins", specs.SOURCE_SQL: "tickets", specs.SOURCE_API: "weather"}
SCHEMA_OF_SOURCE = {
    specs.SOURCE_CSV: specs.BRONZE_CHECKINS,
    specs.SOURCE_SQL: specs.TICKETS,
    specs.SOURCE_API: specs.BRONZE_WEATHER,
}


@dataclass(frozen=True)
class Lake:
    root: str

    @staticmethod
    def fresh(spark: SparkSession, name: str = "lake") -> "Lake":
        """A new, empty lake under the cluster's shared folder."""
        return Lake(fresh_dir(spark, name))

    @property
    def control(self) -> str:
        return f"{self.root}/control"

    def bronze(self, source: str) -> str:
        return f"{self.root}/bronze/{LAYER_OF_SOURCE[source]}"

    @property
    def streamed_checkins(self) -> str:
        """Where the file stream appends; part of the check-in layer."""
        return f"{self.root}/bronze/checkins_stream"

    def landing(self, name: str, batch_id: int) -> str:
        return f"{self.root}/landing/{name}/batch={batch_id}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def work(self, name: str) -> str:
        """Intermediate tables a run stores and replaces (never read by other runs)."""
        return f"{self.root}/work/{name}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/passengers"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/passenger_summary"

    def warehouse(self, table: str) -> str:
        return f"{self.root}/warehouse/{table}"


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_control(spark: SparkSession, lake: Lake) -> DataFrame:
    """The control log; a lake that never committed has an empty one."""
    if not path_exists(spark, lake.control):
        return _empty(spark, specs.CONTROL)
    df = spark.read.schema("fuente string, ultima_fecha timestamp").parquet(lake.control)
    return df.select("fuente", "ultima_fecha")


def seed_control(control: DataFrame, lake: Lake) -> None:
    """Copy an existing control log into the lake, every row as it is."""
    control.select("fuente", "ultima_fecha").write.mode("append").parquet(f"{lake.control}/log=given")


def commit_watermark(spark: SparkSession, lake: Lake, source: str, mark_micros: int) -> None:
    """Append ``(source, mark)`` to the control log: the commit of a batch."""
    commit_watermarks(spark, lake, source, [mark_micros])


def current_mark(spark: SparkSession, lake: Lake, source: str) -> int:
    return watermark_micros(read_control(spark, lake), source)


def current_marks(spark: SparkSession, lake: Lake) -> dict[str, int]:
    """Marks of every known source from one read of the control log."""
    rows = latest_watermarks(read_control(spark, lake)).select(
        "fuente", F.unix_micros("watermark").alias("m")
    ).collect()
    return {r["fuente"]: int(r["m"]) for r in rows}


def read_bronze(
    spark: SparkSession,
    lake: Lake,
    source: str,
    marks: dict[str, int] | None = None,
    keep_batch: bool = False,
) -> DataFrame:
    """All committed batches of a source's bronze layer, and streamed check-ins, in full.

    A source that never delivered a row has no folder; it reads as an empty table
    of the layer's declared columns.
    """
    schema = SCHEMA_OF_SOURCE[source]
    path = lake.bronze(source)
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
    keep = schema.fieldNames() + ([BATCH_COLUMN] if keep_batch else [])
    parts = []
    if path_exists(spark, path):
        mark = marks[source] if marks is not None else current_mark(spark, lake, source)
        parts.append(spark.read.schema(full).parquet(path).filter(F.col(BATCH_COLUMN) < F.lit(mark)).select(*keep))
    if source == specs.SOURCE_CSV and path_exists(spark, lake.streamed_checkins):
        streamed = spark.read.schema(schema).parquet(lake.streamed_checkins)
        parts.append(streamed.withColumn(BATCH_COLUMN, F.lit(None).cast("long")).select(*keep))
    return reduce(DataFrame.unionAll, parts) if parts else _empty(spark, full).select(*keep)


def commit_watermarks(spark: SparkSession, lake: Lake, source: str, marks_micros: list[int]) -> None:
    """Append several commits of one source at once (one row per committed run)."""
    rows = spark.createDataFrame([(source, int(m)) for m in marks_micros], "fuente string, m long").select(
        "fuente", F.timestamp_micros("m").alias("ultima_fecha")
    )
    rows.coalesce(1).write.mode("append").parquet(f"{lake.control}/log={source}")


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(specs.SILVER).parquet(lake.silver)


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(specs.GOLD).parquet(lake.gold)
