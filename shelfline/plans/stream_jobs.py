"""Runnable streaming jobs over the folder's tables, each taking (spark,
folder).

The session's Kafka topic or the folder's message table is read; every job
subscribes from the earliest offset, processes what is available and stops.
With ``spark.shelfline.job.runs`` above 1 it is then started again from its
checkpoint, which must find nothing left to do. What the sinks hold in the
end is returned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.operators.merge import ListingStore
from shelfline.plans.message_jobs import JSON_TOPIC, LINES_TOPIC, topic_of, topic_to_fill
from shelfline.schema import FEED_COLUMNS
from shelfline.session import job_runs, run_folder
from shelfline.sources.messages import as_text, json_messages, with_json_fields
from shelfline.sources.tables import read_feed, read_table
from shelfline.sources.topic import Topic, publish, read_topic_stream
from shelfline.streaming import jobs
from shelfline.streaming.sinks import await_finished


def run_and_restart(
    start: Callable[[], StreamingQuery | list[StreamingQuery]], runs: int | None = None,
    timeout_seconds: float | None = None
) -> None:
    """Run a stream to the end of its input ``runs`` times from the same
    checkpoint, by default as often as the session asks for; each run may be
    bounded by ``timeout_seconds``."""
    for _ in range(runs or job_runs(SparkSession.active())):
        started = start()
        for q in started if isinstance(started, list) else [started]:
            await_finished(q, timeout_seconds)


def decoded_stream(spark: SparkSession, topic: Topic, max_messages: int | None = None) -> DataFrame:
    """The feed columns of each streamed JSON message, with its timestamp, up
    to ``max_messages`` in a micro-batch; these are spread over the cores for
    decoding."""
    messages = read_topic_stream(spark, topic, max_messages, min_partitions=spark.sparkContext.defaultParallelism)
    texts = messages.select("timestamp", F.col("value").cast("string").alias("__value"))
    return with_json_fields(texts, "__value", FEED_COLUMNS, keep=["timestamp"])


def publish_and_land_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows published as keyed JSON messages to a new topic, then the
    topic streamed into checkpointed JSON files."""
    root = run_folder(spark, "publish-land")
    topic = topic_to_fill(spark, JSON_TOPIC, f"{root}/topic")
    publish(json_messages(read_feed(spark, folder)), topic)
    run_and_restart(lambda: jobs.land_json(read_topic_stream(spark, topic), f"{root}/landed", f"{root}/checkpoint"))
    return jobs.read_landed_json(spark, f"{root}/landed")


def topic_stream_land_json(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON topic streamed into checkpointed JSON-lines envelopes."""
    root = run_folder(spark, "land-json")
    topic = topic_of(spark, folder, JSON_TOPIC)
    run_and_restart(lambda: jobs.land_json(read_topic_stream(spark, topic), f"{root}/landed", f"{root}/checkpoint"))
    return jobs.read_landed_json(spark, f"{root}/landed")


def topic_stream_land_text(spark: SparkSession, folder: str) -> DataFrame:
    """The raw-line topic drained into text files, one value per record."""
    root = run_folder(spark, "land-text")
    topic = topic_of(spark, folder, LINES_TOPIC)
    run_and_restart(lambda: jobs.land_text(read_topic_stream(spark, topic), f"{root}/landed", f"{root}/checkpoint"))
    return jobs.read_landed_text(spark, f"{root}/landed")


def stream_fan_out_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """A landing query and a monitoring query side by side on one topic;
    the final contents of both sinks."""
    root = run_folder(spark, "fan-out")
    topic = topic_of(spark, folder, JSON_TOPIC)
    run_and_restart(lambda: jobs.fan_out(read_topic_stream(spark, topic), f"{root}/files", f"{root}/monitor",
                                         f"{root}/checkpoints"))
    files = jobs.read_landed_json(spark, f"{root}/files").select(F.lit("files").alias("sink"), "key", "value")
    monitor = spark.read.schema("key STRING, value STRING").parquet(f"{root}/monitor").select(
        F.lit("monitor").alias("sink"), "key", "value")
    return files.unionByName(monitor)


def stream_validate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed messages validated: clean rows and rejects with a reason in
    separate sinks, read back together."""
    root = run_folder(spark, "stream-quarantine")
    topic = topic_of(spark, folder, JSON_TOPIC)
    run_and_restart(lambda: jobs.validate_and_quarantine(decoded_stream(spark, topic), f"{root}/out",
                                                         f"{root}/checkpoint"))
    return jobs.read_quarantine(spark, f"{root}/out").select(*FEED_COLUMNS, "reason")


def stream_latest_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The current valid listing per key, maintained from the stream."""
    root = run_folder(spark, "stream-listing")
    topic = topic_of(spark, folder, JSON_TOPIC)
    run_and_restart(lambda: jobs.maintain_latest_listing(decoded_stream(spark, topic), f"{root}/changes",
                                                         f"{root}/checkpoint"))
    return jobs.read_latest_listing(spark, f"{root}/changes")


def stream_latest_listing_compacted(spark: SparkSession, topic: Topic, max_messages: int, compact_every: int = 3) -> DataFrame:
    """The current valid listing from a snapshot and the batches after it. The
    stream reads ``max_messages`` of ``topic`` at a time and writes a snapshot
    after every ``compact_every`` batches."""
    root = run_folder(spark, "stream-compacted")
    run_and_restart(lambda: jobs.maintain_latest_listing(
        decoded_stream(spark, topic, max_messages), f"{root}/changes", f"{root}/checkpoint", compact_every=compact_every))
    return jobs.read_latest_listing(spark, f"{root}/changes")


def listing_store_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored listing, from ``listing_snapshot`` on, kept current from the
    streamed topic."""
    root = run_folder(spark, "stream-store")
    topic = topic_of(spark, folder, JSON_TOPIC)
    store = ListingStore(f"{root}/store")
    store.create(read_table(spark, folder, "listing_snapshot", FEED_COLUMNS))
    run_and_restart(lambda: jobs.upsert_listing(decoded_stream(spark, topic), store, f"{root}/checkpoint"))
    return store.read(spark)


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (key, value) of the streamed topic landed once."""
    root = run_folder(spark, "stream-dedup")
    topic = topic_of(spark, folder, JSON_TOPIC)
    run_and_restart(lambda: jobs.dedup_messages(read_topic_stream(spark, topic), f"{root}/landed",
                                                f"{root}/checkpoint"))
    return as_text(spark.read.schema("key BINARY, value BINARY").parquet(f"{root}/landed"))


def stream_reject_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed messages counted per event-time hour and outcome."""
    root = run_folder(spark, "stream-counts")
    topic = topic_of(spark, folder, JSON_TOPIC)
    run_and_restart(lambda: jobs.count_outcomes_hourly(decoded_stream(spark, topic), f"{root}/counts",
                                                       f"{root}/checkpoint"))
    return jobs.read_outcome_counts(spark, f"{root}/counts")
