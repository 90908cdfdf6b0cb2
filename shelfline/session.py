"""Where jobs keep their outputs, checkpoints and staged tables.

Jobs that write files or keep streaming checkpoints place them under the
shared folder the cluster names in ``spark.checkpoint.dir``, never in a
machine-local temporary folder: every executor and a restarted driver must
see the same files. Each run takes a fresh sub-folder, so reruns never mix
their outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
JDBC_URL_CONF = "spark.shelfline.jdbc.url"
RUNS_CONF = "spark.shelfline.job.runs"
MOST_PARTITIONS = 50_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's checkpoint
    setting. Raises when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_root(spark)}/shelfline/{name}-{uuid.uuid4().hex[:12]}"


def jdbc_url(spark: SparkSession) -> str:
    """The JDBC URL of the listing database, from ``spark.shelfline.jdbc.url``."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    if not url:
        raise RuntimeError(f"set {JDBC_URL_CONF} to the JDBC URL of the listing database")
    return url


def job_runs(spark: SparkSession) -> int:
    """How many times in a row a restartable job runs: once, unless
    ``spark.shelfline.job.runs`` asks for more to prove that a restart
    neither loses nor repeats anything."""
    return int(spark.conf.get(RUNS_CONF, None) or 1)


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20, state_partitions: int = 2000) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Batch shuffles start with one partition per ``partition_bytes`` of
    input and adaptive execution coalesces them to that size after each
    stage; skewed partitions are split; scans read splits of the same size.
    Above ``MOST_PARTITIONS`` partitions they grow instead (2 GB each for a
    100 TB feed): the driver keeps a record of every map task's output for
    every partition, and tasks spill what does not fit in memory. Streams do not use adaptive execution: their shuffles,
    and the number of state stores, come from ``spark.sql.shuffle.partitions``
    when a stream first starts, set here to ``state_partitions``, with the
    state kept in RocksDB on disk.
    """
    partition_bytes = max(partition_bytes, -(-input_bytes // MOST_PARTITIONS))
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(state_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
