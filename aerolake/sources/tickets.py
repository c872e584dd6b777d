"""The booking database's ticket table (``passenger_data``).

A ticket load reads the rows written after the source's high-water mark ``low`` and
at or before a cut-off ``high`` taken *before* the read, so rows committed while a
partitioned read is running are left for the next run instead of being skipped by a
mark that moved past them.

Both sources can split the read into ranges of the change time that start at the oldest
row to load, so a first load from the epoch is split as evenly as a later one.
``JdbcTicketSource`` sends one query for each range to the database.  ``TableTicketSource``
serves the same contract from any DataFrame of the table, such as a Parquet export, with
the filter pushed into the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import specs

CHANGE_COLUMN = "fecha_actualizacion"


def _micros_lit(micros: int):
    return F.timestamp_micros(F.lit(int(micros)))


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in specs.TICKETS.fields])


def changed_between(df: DataFrame, low_micros: int, high_micros: int | None, ts_col: str = CHANGE_COLUMN) -> DataFrame:
    """Rows with ``low < ts <= high``; NULL times never qualify."""
    cond = F.col(ts_col) > _micros_lit(low_micros)
    if high_micros is not None:
        cond = cond & (F.col(ts_col) <= _micros_lit(high_micros))
    return df.filter(cond)


def change_ranges(low: int, oldest: int | None, high: int, parts: int) -> list[tuple[int, int]]:
    """At most ``parts`` ranges ``(after, until]`` of microseconds that cover every time after
    ``low`` up to ``high`` once.  ``oldest``, the first change after ``low``, is where rows begin."""
    first = max(low, high if oldest is None else oldest - 1)
    step = max(1, -(-(high - first) // parts))
    borders = [low, *range(first + step, high, step), high]
    return [(a, b) for a, b in zip(borders, borders[1:]) if a < b]


class TicketSource(Protocol):
    """What a ticket load needs from its source."""

    def cutoff_micros(self, spark: SparkSession) -> int | None:
        """Greatest change time present before the read (the read's upper bound)."""

    def read(self, spark: SparkSession, low_micros: int, high_micros: int | None) -> DataFrame:
        """Rows with ``low < fecha_actualizacion <= high`` in the declared columns."""


@dataclass
class TableTicketSource:
    """Tickets served from a DataFrame of the table."""

    table: DataFrame
    as_of: dt.datetime | None = None
    num_ranges: int = 1

    def cutoff_micros(self, spark: SparkSession) -> int | None:
        if self.as_of is not None:
            return int(self.as_of.replace(tzinfo=self.as_of.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
        row = self.table.agg(F.max(F.unix_micros(F.col(CHANGE_COLUMN))).alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def read(self, spark: SparkSession, low_micros: int, high_micros: int | None) -> DataFrame:
        if self.num_ranges == 1 or high_micros is None:
            return _conform(changed_between(self.table, low_micros, high_micros))
        changed = F.min(F.unix_micros(CHANGE_COLUMN)).alias("m")
        oldest = changed_between(self.table, low_micros, high_micros).agg(changed).first()["m"]
        ranges = change_ranges(low_micros, oldest, high_micros, self.num_ranges)
        parts = [_conform(changed_between(self.table, a, b)) for a, b in ranges]
        return reduce(DataFrame.unionAll, parts, _conform(self.table.limit(0)))


@dataclass
class JdbcTicketSource:
    """Tickets read over JDBC, filtered in the database, in range partitions."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    num_partitions: int = 8

    def cutoff_micros(self, spark: SparkSession) -> int | None:
        return self._micros(spark, f"(SELECT MAX({CHANGE_COLUMN}) AS m FROM {self.table}) cutoff")

    def read(self, spark: SparkSession, low_micros: int, high_micros: int | None) -> DataFrame:
        if high_micros is None:
            return _conform(spark.createDataFrame([], specs.TICKETS))
        newer = f"(SELECT MIN({CHANGE_COLUMN}) AS m FROM {self.table} WHERE {CHANGE_COLUMN} > {_sql_time(low_micros)}) oldest"
        oldest = self._micros(spark, newer)
        predicates = [
            f"{CHANGE_COLUMN} > {_sql_time(a)} AND {CHANGE_COLUMN} <= {_sql_time(b)}"
            for a, b in change_ranges(low_micros, oldest, high_micros, self.num_partitions)
        ]
        if not predicates:
            return _conform(spark.createDataFrame([], specs.TICKETS))
        df = spark.read.jdbc(self.url, self.table, predicates=predicates, properties=self.properties)
        return _conform(changed_between(df, low_micros, high_micros))

    def _micros(self, spark: SparkSession, query: str) -> int | None:
        """The single time ``m`` that a query gives."""
        found = spark.read.jdbc(self.url, query, properties=self.properties)
        return found.select(F.unix_micros(F.col("m").cast("timestamp")).alias("m")).first()["m"]


def _sql_time(micros: int) -> str:
    moment = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    return f"'{moment:%Y-%m-%d %H:%M:%S.%f}'"
