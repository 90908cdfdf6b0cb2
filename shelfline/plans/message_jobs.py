"""Runnable jobs over the topic, landing and raw-file tables, each taking
(spark, folder).

``folder`` holds ``topic_messages.parquet`` (records as a topic reader
delivers them, read here as a file topic), ``landed_lines.parquet`` (JSON
lines landed from the topic), ``feed_lines.parquet`` and
``people_lines.parquet`` (raw CSV text, one row per record).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.compare import except_distinct, multiset_diff
from shelfline.operators.inventory import field_inventory
from shelfline.operators.landing import compact_files, read_compacted, replayed_files
from shelfline.operators.merge import consolidate
from shelfline.operators.reports import rejects_by_file
from shelfline.operators.reports import topic_partition_coverage as _partition_coverage
from shelfline.operators.validate import require_rows_and_columns as _require
from shelfline.schema import FEED_COLUMNS
from shelfline.session import job_runs, run_folder
from shelfline.sources import messages as msg
from shelfline.sources.csv import decode_csv_records, decode_people_records
from shelfline.sources.tables import read_feed, read_table, spread
from shelfline.sources.topic import Topic, file_topic, kafka_topic, publish, read_topic

JSON_TOPIC = "retail_feed_json"
DELIMITED_TOPIC = "retail_feed_semicolon"
LINES_TOPIC = "retail_feed_lines"


def topic_of(spark: SparkSession, folder: str, name: str) -> Topic:
    """The session's Kafka topic, or without one topic ``name`` in the
    folder's message table."""
    return kafka_topic(spark, name) or file_topic(name, f"{folder.rstrip('/')}/topic_messages.parquet")


def topic_to_fill(spark: SparkSession, name: str, path: str) -> Topic:
    """Where a job publishes: the session's Kafka topic, to whose messages it
    adds, or without one a new file topic at ``path``."""
    return kafka_topic(spark, name) or file_topic(name, path)


def topic_records(spark: SparkSession, folder: str, name: str = JSON_TOPIC) -> DataFrame:
    """Every record of topic ``name``; Kafka splits its offset ranges over the
    cores for decoding."""
    cores = spark.sparkContext.defaultParallelism
    return spread(read_topic(spark, topic_of(spark, folder, name), min_partitions=cores))


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines."""
    return spread(read_table(spark, folder, "landed_lines", ["line"]))


def decoded_topic_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The eight feed columns of every JSON topic message."""
    return msg.decode_json_messages(topic_records(spark, folder)).select(*FEED_COLUMNS)


def decoded_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The eight feed columns of every non-empty landed line."""
    return msg.decode_envelope_lines(landed_lines(spark, folder)).select(*FEED_COLUMNS)


def topic_batch_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON topic message as its key text and eight feed columns."""
    return msg.decode_json_messages(topic_records(spark, folder))


def decode_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Named top-level fields of JSON topic bodies, read without a schema,
    including ``source_system`` from outside the feed schema."""
    return msg.decode_json_paths(topic_records(spark, folder), [*FEED_COLUMNS, "source_system"])


def decode_delimited_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Semicolon topic bodies split back into the eight feed columns."""
    return msg.decode_delimited_messages(read_topic(spark, topic_of(spark, folder, DELIMITED_TOPIC)))


def json_envelope_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed envelopes as their key and the eight feed columns."""
    return msg.decode_envelope_lines(landed_lines(spark, folder))


def csv_scan_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed CSV records named by position; header lines are rows."""
    return decode_csv_records(read_table(spark, folder, "feed_lines", ["line"]))


def people_csv_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Person records with an INT age, malformed lines dropped."""
    return decode_people_records(read_table(spark, folder, "people_lines", ["line_no", "line"]))


def people_age_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age over the kept person records."""
    return people_csv_typed(spark, folder).agg(F.avg("age").cast("double").alias("avg_age"))


def require_rows_and_columns(spark: SparkSession, folder: str, required: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Decoded JSON topic rows, or an error if a ``required`` column or every row is missing."""
    return _require(decoded_topic_rows(spark, folder), required)


def consolidated_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The current listing rebuilt from every copy of the feed: its table, the
    CSV files, the landed files and the three topics."""
    topic_lines = msg.as_text(topic_records(spark, folder, LINES_TOPIC))
    return consolidate([
        read_feed(spark, folder), csv_scan_positional(spark, folder), decoded_landed_rows(spark, folder),
        decoded_topic_rows(spark, folder), decode_delimited_messages(spark, folder), decode_csv_records(topic_lines, "value")])


def except_distinct_landed_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed rows that occur nowhere on the topic."""
    return except_distinct(decoded_landed_rows(spark, folder), decoded_topic_rows(spark, folder))


def table_diff_topic_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that differ, with multiplicity, between topic and landed files."""
    return multiset_diff(
        decoded_topic_rows(spark, folder), decoded_landed_rows(spark, folder), ("only_topic", "only_landed")
    )


def replayed_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files repeating another file's content whole."""
    return replayed_files(read_table(spark, folder, "landed_lines", ["file_name", "line_no", "line"]))


def topic_partition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets, gaps and late messages per topic partition."""
    return _partition_coverage(read_table(spark, folder, "topic_messages"))


def _published(spark: SparkSession, messages: DataFrame, name: str) -> DataFrame:
    # Publish to a fresh file topic and read the whole topic back as text.
    topic = topic_to_fill(spark, name, run_folder(spark, f"topic-{name}"))
    publish(messages, topic)
    return msg.as_text(read_topic(spark, topic).select("key", "value"))


def topic_publish_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows published as keyless semicolon messages, read back."""
    return _published(spark, msg.delimited_messages(read_feed(spark, folder)), DELIMITED_TOPIC)


def topic_publish_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines published unchanged under the key ``key``, read back."""
    return _published(spark, msg.line_messages(read_table(spark, folder, "feed_lines", ["line"])), LINES_TOPIC)


def publish_consume_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that do not survive publishing as JSON and decoding back;
    empty when the round trip is exact."""
    feed = read_feed(spark, folder)
    topic = topic_to_fill(spark, JSON_TOPIC, run_folder(spark, "roundtrip"))
    publish(msg.json_messages(feed), topic)
    consumed = msg.decode_json_messages(read_topic(spark, topic)).select(*FEED_COLUMNS)
    return multiset_diff(feed, consumed, ("only_source", "only_consumed"))


def reject_counts_by_landed_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: decoded rows, valid rows and rejects per rule, to
    find the producer runs that emit bad rows."""
    lines = spread(read_table(spark, folder, "landed_lines", ["file_name", "line"]))
    return rejects_by_file(msg.decode_envelope_lines(lines, keep=["file_name"]))


def landed_files_compaction(spark: SparkSession, folder: str, max_lines: int = 100_000) -> DataFrame:
    """The landed files rewritten as few large ones, read back; a further run
    finds nothing left to do."""
    lines, path = read_table(spark, folder, "landed_lines", ["file_name", "line_no", "line"]), run_folder(spark, "landed-compaction")
    for _ in range(job_runs(spark)):
        compact_files(lines, path, max_lines)
    return read_compacted(lines, path)


def message_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Which JSON fields the messages of the feed's and the suppliers' topic
    hold, of what type and since when, to notice producers that change format."""
    columns = ["topic", "timestamp", "value"]
    feed = topic_records(spark, folder).select(*columns)
    return field_inventory(feed.unionByName(spread(read_table(spark, folder, "catalog_messages", columns))))
