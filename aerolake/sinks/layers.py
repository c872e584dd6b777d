"""Writing layers.

* ``append_batch`` writes one bronze batch into its own ``batch=<id>`` directory with
  overwrite semantics, so a retried attempt replaces its own files instead of
  duplicating them.  Row count and greatest change time are observed on the rows
  as they are written (one pass, no second read of the source).
* ``overwrite_layer`` replaces a whole snapshot (silver).
* ``publish`` writes a table partitioned by a column, replacing the whole table or
  appending to it.
* ``create_table`` / ``insert_into`` keep a declared, typed table at a path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.sinks.paths import remove_own_tree

BATCH_COLUMN = "batch"
#: Layers are written once and read often: this codec makes their files about a quarter smaller than Spark's default.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class WrittenBatch:
    """What a batch write observed: rows written and greatest change time (micros)."""

    path: str
    n_rows: int
    max_change_micros: int | None


def batch_path(layer_path: str, batch_id: int) -> str:
    return f"{layer_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def append_batch(df: DataFrame, layer_path: str, batch_id: int, change_time: Column | str) -> WrittenBatch:
    """Write ``df`` as batch ``batch_id`` of the layer and observe count and max change.

    The metrics come from the write job itself (``DataFrame.observe``): the final stage
    is the write, so each partition's metrics are merged once even when tasks retry.
    When nothing was written, the directory this call created is removed again.
    """
    ts = F.col(change_time) if isinstance(change_time, str) else change_time
    obs = Observation(f"batch_{abs(batch_id)}")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.unix_micros(ts)).alias("max_change"),
    )
    target = batch_path(layer_path, batch_id)
    observed.write.mode("overwrite").parquet(target, compression=COMPRESSION)
    stats = obs.get
    n = int(stats.get("n_rows") or 0)
    mx = stats.get("max_change")
    if n == 0:
        remove_own_tree(df.sparkSession, target)
        return WrittenBatch(target, 0, None)
    return WrittenBatch(target, n, int(mx) if mx is not None else None)


def overwrite_layer(df: DataFrame, path: str) -> None:
    """Replace the whole snapshot at ``path``."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def publish(
    df: DataFrame,
    path: str,
    partition_col: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    **options: str,
) -> None:
    """Write ``df`` partitioned by ``partition_col``.

    ``overwrite`` replaces the whole table (static partition overwrite: dates not in
    ``df`` disappear); ``replace`` replaces only the partitions that ``df`` has rows for;
    ``append`` adds files.  A rebalance on the partition column
    gives few files per partition while AQE still splits an oversized date.
    """
    if mode not in ("overwrite", "replace", "append"):
        raise ValueError(f"unsupported publish mode {mode!r}")
    writer = (
        df.hint("rebalance", partition_col)
        .write.format(fmt)
        .partitionBy(partition_col)
        .mode("append" if mode == "append" else "overwrite")
        .option("partitionOverwriteMode", "dynamic" if mode == "replace" else "static")
        .option("compression", COMPRESSION)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create or replace an empty table of ``schema`` at ``path``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def replace_named_table(df: DataFrame, name: str, schema: T.StructType, path: str) -> DataFrame:
    """Replace all rows of the catalog table ``name`` by those of ``df``, columns by name.

    The table is created at ``path`` with the declared columns if the catalog has none of that name.  One
    that lies elsewhere moves to ``path``; the files that it leaves behind stay as they are.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.insertInto(name, overwrite=True)
    return spark.table(name)


def insert_into(df: DataFrame, path: str, mode: str = "append") -> None:
    """Insert ``df`` into the typed table at ``path``: columns by name, in table order,
    cast to the declared types; a missing or extra column is an error."""
    spark = df.sparkSession
    schema = spark.read.parquet(path).schema
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if missing or extra:
        raise ValueError(f"columns do not match the table at {path}: missing {missing}, extra {extra}")
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    aligned.write.mode(mode).parquet(path)
