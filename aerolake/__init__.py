"""aerolake: incremental, layered batch analytics on Spark.

Raw airline feeds (check-in CSV files, the booking database's ticket table and the
weather API's JSON pages) are loaded incrementally into an append-only bronze layer
behind retry-safe high-water marks, reconciled and enriched into a silver table, and
published as a date-partitioned gold table.  Everything is expressed with the
DataFrame API so Catalyst and AQE plan the work.
"""

__version__ = "0.1.0"
