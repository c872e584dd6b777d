"""Tables that are brought up to date without being rewritten.

Every update adds a *generation*: the rows that are new, and the keys whose older rows no longer hold.
Rows of all other keys stay in the files they are in.  ``read`` leaves out what a later generation has
replaced.  A generation is a folder that is overwritten when its update is repeated, and readers name the
last generation they want, so an update that stopped midway is never seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators.joins import broadcast_if_bounded
from aerolake.sinks.paths import path_exists

GENERATION = "generation"
#: Replaced keys are broadcast to the rows up to this number and joined by a shuffle beyond it.
MOST_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class GenerationTable:
    """A table at ``path``; ``keys`` are the columns by which rows can be replaced."""

    path: str
    schema: T.StructType
    keys: tuple[str, ...]

    def write(self, generation: int, rows: DataFrame, replaced: dict[str, DataFrame] | None = None) -> None:
        """Store a generation.  ``replaced`` has, for some key columns, the distinct values (in a column of that
        name) whose older rows it replaces; a null replaces nothing."""
        for column, values in (replaced or {}).items():
            values.select(column).write.mode("overwrite").parquet(f"{self.path}/replaced/{column}/{GENERATION}={generation}")
        rows.select(self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/rows/{GENERATION}={generation}")

    def read(self, spark: SparkSession, last: int, keep_generation: bool = False) -> DataFrame:
        """The rows that hold after generation ``last``."""
        rows = self._stored(spark, "rows", self.schema).filter(F.col(GENERATION) <= last)
        for column in self.keys:
            if last > 0 and path_exists(spark, f"{self.path}/replaced/{column}"):
                values = self._stored(spark, f"replaced/{column}", T.StructType([self.schema[column]])).filter(F.col(GENERATION) <= last)
                since = values.groupBy(F.col(column).alias("_key")).agg(F.max(GENERATION).alias("_since"))
                since = broadcast_if_bounded(since, MOST_BROADCAST_KEYS)
                rows = rows.join(since, F.col(column) == F.col("_key"), "left").filter(F.coalesce("_since", F.lit(0)) <= F.col(GENERATION)).drop("_key", "_since")
        return rows if keep_generation else rows.drop(GENERATION)

    def stored_rows(self, spark: SparkSession) -> int:
        """Number of rows in the files of all generations, replaced ones included."""
        return self._stored(spark, "rows", self.schema).count()

    def _stored(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(T.StructType([*schema.fields, T.StructField(GENERATION, T.IntegerType())])).parquet(f"{self.path}/{name}")


def commit_generation(spark: SparkSession, log: str, generation: int, marks: dict[str, int]) -> None:
    """Record that a generation is complete, and up to which marks it has taken its sources."""
    rows = [(generation, source, mark) for source, mark in marks.items()]
    spark.createDataFrame(rows, "generation int, source string, mark long").coalesce(1).write.mode("overwrite").parquet(f"{log}/commit={generation}")


def last_generation(spark: SparkSession, log: str) -> tuple[int, dict[str, int]]:
    """The last complete generation and its marks; ``-1`` and no marks if there is none."""
    if not path_exists(spark, log):
        return -1, {}
    rows = spark.read.schema("generation int, source string, mark long").parquet(log).collect()
    last = max((r["generation"] for r in rows), default=-1)
    return last, {r["source"]: r["mark"] for r in rows if r["generation"] == last}
