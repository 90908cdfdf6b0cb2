"""Streaming sinks that survive restarts and lost executors.

Every query keeps a checkpoint. File sinks are exactly-once through their
commit log. ``foreachBatch`` sinks write each micro-batch into its own
``batch_id=<n>`` partition with dynamic overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, available_now: bool = True, interval: str | None = None) -> DataStreamWriter:
    """``availableNow`` processes what is there, in as many batches as
    the rate limits allow, then stops; otherwise a processing-time trigger."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def await_finished(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a query to stop; raise its error if it failed. A query still
    running after ``timeout_seconds`` is stopped and reported, so a bounded
    run never passes off partial output as complete."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} still running after {timeout_seconds} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


def batch_partitions_writer(
    root: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch under
    ``root/<partition_by...>/batch_id=<n>``, replacing that batch's earlier
    output; with ``partition_by=["sink"]`` every sink is its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id").format(fmt).save(root))

    return write


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CHANGES_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk rather than on the
    executors' heap, unless the session already names a state store. Per-key
    state (one entry per listing or per distinct message) grows with the
    data, so it must not be bounded by executor memory.

    A micro-batch then saves what it changed in the state, and Spark saves
    whole stores now and then in the background, unless the session says
    otherwise. Saving every store after every batch can take longer than the
    batch's own work."""
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    if spark.conf.get(STATE_CHANGES_CONF, None) is None:
        spark.conf.set(STATE_CHANGES_CONF, "true")
