"""Writers: bronze batches, layer snapshots, partitioned publication and typed tables."""

from aerolake.sinks.layers import (
    append_batch,
    create_table,
    insert_into,
    overwrite_layer,
    publish,
)

__all__ = ["append_batch", "create_table", "insert_into", "overwrite_layer", "publish"]
