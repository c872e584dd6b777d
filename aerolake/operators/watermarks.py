"""High-water marks of the control log.

A source's mark is the greatest non-null ``ultima_fecha`` among the control rows whose
``fuente`` equals the source exactly (case and spaces matter): the greatest value,
not the last row.  A source that never committed falls back to the Unix epoch, so its
first run is a full load.  Rows are loaded when their change time is *strictly*
after the mark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake import specs


def newer_than(df: DataFrame, ts: Column | str, after_micros: int) -> DataFrame:
    """Rows whose change time is strictly after the mark; NULL times are dropped."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return df.filter(c > F.timestamp_micros(F.lit(int(after_micros))))


def latest_watermarks(
    control: DataFrame,
    sources: Sequence[str] = specs.SOURCES,
    default_micros: int = specs.EPOCH_MICROS,
) -> DataFrame:
    """One row per source: ``fuente, watermark, from_default``."""
    spark = control.sparkSession
    wanted = spark.createDataFrame([(s,) for s in sources], "fuente string")
    marks = (
        control.filter(F.col("fuente").isin(list(sources)) & F.col("ultima_fecha").isNotNull())
        .groupBy("fuente")
        .agg(F.max("ultima_fecha").alias("mark"))
    )
    return F.broadcast(wanted).join(marks, "fuente", "left").select(
        "fuente",
        F.coalesce(F.col("mark"), F.timestamp_micros(F.lit(default_micros))).alias("watermark"),
        F.col("mark").isNull().alias("from_default"),
    )


def watermark_micros(control: DataFrame, source: str, default_micros: int = specs.EPOCH_MICROS) -> int:
    """The current mark of one source as integer microseconds (an aggregate of one row).

    Marks travel through the driver as integers, never as Python datetimes, so the
    driver's local time zone cannot shift them.
    """
    row = (
        control.filter((F.col("fuente") == F.lit(source)) & F.col("ultima_fecha").isNotNull())
        .agg(F.max(F.unix_micros("ultima_fecha")).alias("m"))
        .first()
    )
    return default_micros if row is None or row["m"] is None else int(row["m"])
