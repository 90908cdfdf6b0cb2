"""Message topics: publish rows as messages and read them back, in batch or
as a stream.

A topic is a Spark source format plus options. In production it is Kafka
(``format="kafka"``, the ``spark-sql-kafka`` package on the classpath). A
*file topic* keeps the same record shape (key, value, topic, partition,
offset, timestamp, timestampType) in Parquet files under one folder or
glob, read and written with Spark's own file source and sink. File topics
carry a bound on records per file, which turns a cap on messages per
micro-batch into a cap on files per micro-batch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.schema import MESSAGE_SCHEMA

KAFKA_SERVERS_CONF = "spark.shelfline.kafka.servers"
KAFKA_TOPIC_CONF = "spark.shelfline.kafka.topic"


@dataclass(frozen=True)
class Topic:
    """Where a topic lives and how to reach it.

    ``name`` is the topic name. For Kafka, ``options`` holds at least
    ``kafka.bootstrap.servers``. For a file topic, ``path`` is a folder (or
    a glob of Parquet files) of message records, possibly of several
    topics, and ``records_per_file`` bounds the records any one file holds.
    """

    name: str
    format: str = "kafka"
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    records_per_file: int | None = None
    partitions: int = 6

    @property
    def is_file(self) -> bool:
        return self.format != "kafka"


def file_topic(name: str, path: str, records_per_file: int | None = None, partitions: int = 6) -> Topic:
    """A topic held as Parquet message records under ``path``."""
    return Topic(name=name, format="parquet", path=path, records_per_file=records_per_file, partitions=partitions)


def kafka_topic(spark: SparkSession, name: str) -> Topic | None:
    """The Kafka topic that the session names: its brokers in
    ``spark.shelfline.kafka.servers`` and, unless it is ``name``, the topic in
    ``spark.shelfline.kafka.topic``. None without brokers."""
    servers = spark.conf.get(KAFKA_SERVERS_CONF, None)
    if not servers:
        return None
    return Topic(spark.conf.get(KAFKA_TOPIC_CONF, None) or name, options={"kafka.bootstrap.servers": servers})


def kafka_write_options(topic: Topic) -> dict[str, str]:
    """Options of Spark's Kafka sink for a topic."""
    return {**topic.options, "topic": topic.name}


def kafka_batch_options(topic: Topic, min_partitions: int | None = None) -> dict[str, str]:
    """Options that read a whole Kafka topic once."""
    options = {**topic.options, "subscribe": topic.name, "startingOffsets": "earliest", "endingOffsets": "latest"}
    return options | ({"minPartitions": str(min_partitions)} if min_partitions else {})


def kafka_stream_options(
    topic: Topic,
    max_messages_per_batch: int | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    min_partitions: int | None = None,
    include_headers: bool = False,
) -> dict[str, str]:
    """Options that subscribe to a Kafka topic as a stream."""
    options = {
        **topic.options,
        "subscribe": topic.name,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "includeHeaders": str(include_headers).lower(),
    }
    if max_messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(max_messages_per_batch)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def _as_binary(c: str) -> F.Column:
    return F.col(c).cast("binary")


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append ``key`` and ``value`` rows to the topic, one message per row.

    Publishing is at-least-once: a rerun appends the messages again.
    Write failures raise.
    """
    if not topic.is_file:
        (messages.select(_as_binary("key").alias("key"), _as_binary("value").alias("value"))
         .write.format("kafka").options(**kafka_write_options(topic)).save())
        return
    records = messages.select(
        _as_binary("key").alias("key"),
        _as_binary("value").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.pmod(F.xxhash64(F.col("key")), F.lit(topic.partitions)).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    append_records(records, topic)


def append_records(records: DataFrame, topic: Topic) -> None:
    """Append whole message records (all seven columns) to a file topic."""
    writer = records.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append")
    if topic.records_per_file:
        writer = writer.option("maxRecordsPerFile", topic.records_per_file)
    writer.parquet(topic.path)


def _file_reader_path(path: str) -> tuple[str, dict[str, str]]:
    # A path to one file is read as a glob over its folder so that the
    # streaming file source, which needs a folder, accepts it too.
    if any(ch in path for ch in "*?[") or not os.path.splitext(path)[1]:
        return path, {}
    folder, base = os.path.split(path)
    return os.path.join(folder, base[:-1] + "[" + base[-1] + "]"), {"basePath": folder}


def read_topic(
    spark: SparkSession, topic: Topic, min_partitions: int | None = None, starts: Mapping[int, int] | None = None
) -> DataFrame:
    """The topic's messages, read once as a batch: all of them, or from each
    partition those from its offset in ``starts`` on. On Kafka, ``min_partitions``
    splits offset ranges over at least that many tasks, with no shuffle, and
    ``starts`` must name all partitions."""
    if not topic.is_file:
        options = kafka_batch_options(topic, min_partitions)
        if starts:
            options["startingOffsets"] = json.dumps({topic.name: {str(p): o for p, o in starts.items()}})
        return spark.read.format("kafka").options(**options).load()
    path, opts = _file_reader_path(topic.path)
    df = spark.read.schema(MESSAGE_SCHEMA).options(**opts).parquet(path).where(F.col("topic") == F.lit(topic.name))
    if not starts:
        return df
    # A new partition starts at its lowest offset.
    wanted = ~F.col("partition").isin(list(starts))
    for partition, offset in starts.items():
        wanted = wanted | ((F.col("partition") == partition) & (F.col("offset") >= offset))
    return df.where(wanted)


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    max_messages_per_batch: int | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    min_partitions: int | None = None,
    include_headers: bool = False,
) -> DataFrame:
    """The topic as an unbounded stream of messages.

    Starts at the earliest offset by default, so a first run sees messages
    published before it subscribed. ``max_messages_per_batch`` caps the
    messages a micro-batch reads (``maxOffsetsPerTrigger`` on Kafka; whole
    files on a file topic, which needs ``records_per_file``).
    ``min_partitions`` spreads each micro-batch over at least that many
    tasks: Kafka splits offset ranges (no shuffle), a file topic is
    repartitioned round-robin. ``include_headers`` adds Kafka record headers.
    """
    if not topic.is_file:
        options = kafka_stream_options(topic, max_messages_per_batch, starting_offsets, fail_on_data_loss,
                                       min_partitions, include_headers)
        return spark.readStream.format("kafka").options(**options).load()
    path, opts = _file_reader_path(topic.path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**opts)
    if max_messages_per_batch:
        if not topic.records_per_file or topic.records_per_file > max_messages_per_batch:
            raise ValueError(
                "a file topic caps messages per batch only when each file holds at most that many records"
            )
        reader = reader.option("maxFilesPerTrigger", max(1, max_messages_per_batch // topic.records_per_file))
    stream = reader.parquet(path).where(F.col("topic") == F.lit(topic.name))
    return stream.repartition(min_partitions) if min_partitions else stream
