"""Check-ins reconciled with tickets while both keep arriving.

Two folders grow as rows arrive: bronze check-ins and bronze tickets, each with ``arrived_at``.  A stream-to-stream
join appends every matching pair as soon as its second side is there.  No watermark ends the wait, since a ticket can
be months older than the check-in; the join's state is kept in RocksDB, on the executors' disks and in the checkpoint.

Whether a row stays without a match is known only in the end.  ``reconciled_so_far`` therefore adds the rows
that stand alone when it is asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import specs
from aerolake.operators.joins import stored_keys
from aerolake.operators.reconcile import conform_checkins, conform_tickets, lone_checkins, lone_tickets, matched_rows

_ARRIVED = T.StructField("arrived_at", T.TimestampType())
ARRIVING_CHECKINS = T.StructType([*specs.BRONZE_CHECKINS.fields, _ARRIVED])
ARRIVING_TICKETS = T.StructType([*specs.TICKETS.fields, _ARRIVED])
PAIRS = T.StructType([*specs.RECONCILED.fields, T.StructField("complete_at", T.TimestampType())])
_STATE_STORE = "spark.sql.streaming.stateStore"
#: The state only grows, so a commit stores its changes and not the whole state, and no write looks up whether it adds a row.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _sides(checkins: DataFrame, tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides as the reconciliation compares them, with their arrival."""
    return (
        conform_checkins(checkins, F.col("arrived_at")),
        conform_tickets(tickets, F.col("arrived_at").alias("t_arrived_at")),
    )


def run_reconciliation(spark: SparkSession, checkins: str, tickets: str, pairs: str, checkpoint: str) -> None:
    """Append the pairs that all rows available now complete to the Parquet table ``pairs``, then stop.

    A restart goes on from the checkpoint: no pair is missed or written twice.
    """
    for setting, value in _STATE_SETTINGS.items():
        spark.conf.set(setting, value)
    left, right = _sides(
        spark.readStream.schema(ARRIVING_CHECKINS).parquet(checkins), spark.readStream.schema(ARRIVING_TICKETS).parquet(tickets)
    )
    met = left.filter("passenger_id IS NOT NULL").join(right.filter("t_passenger_id IS NOT NULL"), F.expr("passenger_id = t_passenger_id"))
    stream = matched_rows(met, F.greatest("arrived_at", "t_arrived_at").alias("complete_at")).writeStream.format("parquet")
    query = stream.option("path", pairs).option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()


def reconciled_so_far(spark: SparkSession, checkins: str, tickets: str, pairs: str) -> DataFrame:
    """The pairs found so far, and every row that has no match yet."""
    left, right = _sides(spark.read.schema(ARRIVING_CHECKINS).parquet(checkins), spark.read.schema(ARRIVING_TICKETS).parquet(tickets))
    holders = stored_keys(right.filter("t_passenger_id IS NOT NULL"), ["t_passenger_id"])
    seen = stored_keys(left.filter("passenger_id IS NOT NULL"), ["passenger_id"])
    known, booked = left.filter("passenger_id IS NOT NULL"), right.filter("t_passenger_id IS NOT NULL")
    same = F.expr("passenger_id = t_passenger_id")
    checkins_alone = known.join(holders, same, "left_anti").unionAll(left.filter("passenger_id IS NULL"))
    tickets_alone = booked.join(seen, same, "left_anti").unionAll(right.filter("t_passenger_id IS NULL"))
    return (
        spark.read.schema(PAIRS).parquet(pairs)
        .unionByName(lone_checkins(checkins_alone, F.col("arrived_at").alias("complete_at")))
        .unionByName(lone_tickets(tickets_alone, F.col("t_arrived_at").alias("complete_at")))
    )
