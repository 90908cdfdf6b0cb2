"""End-to-end jobs that write their tables and return what they wrote.

Each job writes into a fresh run folder under the shared checkpoint folder
(or to the database named by ``spark.shelfline.jdbc.url``) and returns the
rows read back, with a ``target`` column naming the table where a job has
several outputs. Jobs with an ``output`` argument can write to lasting tables
under that folder instead: a further run adds to the error and audit tables
and replaces all three channel tables, also one that gets no row.

Jobs with several outputs classify their input once and write all tables
in one pass, partitioned by target, so the source is scanned and validated
once however many tables come out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.rules import feed_rules, first_failed
from shelfline.operators.dedup import dedup_by_key, dedup_valid_keep_rejects, latest_per_key
from shelfline.operators.merge import ListingStore, listing_changes as _listing_changes
from shelfline.operators.repair import repair_rows
from shelfline.operators.transform import (
    add_update_date,
    cast_columns,
    channel_indicators,
    flag_to_boolean,
    flag_to_label,
    normalise_listing,
)
from shelfline.operators.validate import (
    annotate_errors,
    channel_target,
    classify,
    require_rows_and_columns,
    rule_target,
    valid_rows,
)
from shelfline.plans.message_jobs import csv_scan_positional, landed_lines, topic_records, topic_to_fill
from shelfline.schema import AUDIT_TABLE, CHANNEL_TABLES, ERROR_TABLE, FEED_COLUMNS, FEED_SCHEMA, VALID_TABLE
from shelfline.session import jdbc_url, job_runs, run_folder
from shelfline.sources import jdbc
from shelfline.sources.csv import decode_csv_records, default_names
from shelfline.sources.messages import decode_catalog_messages, decode_envelope_lines, decode_json_messages, json_messages
from shelfline.sources.sinks import read_targets, replace_tables, stage, write_table, write_targets
from shelfline.sources.tables import read_feed, read_table, spread
from shelfline.sources.topic import Topic, publish, read_topic

_ERROR_COLS = ["error_selling_channel", "error_retail_price", "error_product_id"]


def _schema_of(df: DataFrame, drop: str = "target") -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != drop])


def _write_and_read(spark: SparkSession, df: DataFrame, root: str, mode: str = "overwrite") -> DataFrame:
    write_targets(df, root, mode=mode)
    return read_targets(spark, root, _schema_of(df)).select(*df.columns)


def _route(spark: SparkSession, rows: DataFrame, name: str, output: str | None) -> DataFrame:
    # A fresh folder takes all tables in one pass. Named tables differ in what
    # a further run does to them, so the rows are staged and written twice.
    folder = run_folder(spark, name)
    if output is None:
        return _write_and_read(spark, rows, folder)
    rows = stage(rows, folder)
    routed = F.col("target").isin(list(CHANNEL_TABLES.values()))
    write_targets(rows.where(~routed), f"{output}/kept", mode="append")
    kept = read_targets(spark, f"{output}/kept", _schema_of(rows)).select(*rows.columns)
    return kept.unionByName(_replace_and_read(spark, rows.where(routed), f"{output}/channels"))


def _replace_and_read(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    replace_tables(df, root)
    return read_targets(spark, root, _schema_of(df)).select(*df.columns)


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}".upper()


def topic_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The feed rows of a whole JSON topic, read once."""
    return decode_json_messages(topic_records(spark, folder)).select(*FEED_COLUMNS)


# -- validation and routing ---------------------------------------------------


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Rejects only, each tagged with the error table of its first failed rule."""
    return (classify(feed).where(F.col("reason").isNotNull())
            .select(*FEED_COLUMNS, rule_target(F.col("reason")).alias("target")))


def quarantine_per_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects written to one untagged error table per rule, read back."""
    return _write_and_read(spark, quarantine_rows(read_feed(spark, folder)), run_folder(spark, "quarantine"))


def route_rows(feed: DataFrame, drop_channel: bool = False) -> DataFrame:
    """Valid rows, repeats kept, tagged with their channel's table; the
    channel column itself can be dropped, as the table names it."""
    routed = valid_rows(feed).withColumn("target", channel_target())
    return routed.drop("selling_channel") if drop_channel else routed


def route_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed rows written to one table per channel, read back."""
    return _write_and_read(spark, route_rows(read_feed(spark, folder)), run_folder(spark, "routes"))


def validate_route_rows(feed: DataFrame) -> DataFrame:
    """Rejects with their reason for the error table, plus one surviving
    valid row per key for its channel's table, from a single scan."""
    rows = dedup_valid_keep_rejects(classify(feed))
    target = F.when(F.col("reason").isNotNull(), F.lit(ERROR_TABLE)).otherwise(channel_target())
    return rows.withColumn("target", target)


def validate_route_channels(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine with reasons, dedup valid rows by key and route by
    channel; all four tables read back."""
    return _route(spark, validate_route_rows(read_feed(spark, folder)), "validate-route", output)


def repair_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects repaired where only case or white space was wrong: those that then
    pass join the valid rows, the others stay in the error table. All of them
    are returned, with their reason before and after the repair."""
    rows = repair_rows(classify(read_feed(spark, folder)))
    target = F.when(F.col("open_reason").isNull(), F.lit(VALID_TABLE)).otherwise(F.lit(ERROR_TABLE))
    tables = _write_and_read(spark, rows.withColumn("target", target), run_folder(spark, "repair"))
    return tables.where(F.col("reason").isNotNull()).drop("target")


def load_channel_tables(spark: SparkSession, records: DataFrame, topic: Topic, database: str) -> DataFrame:
    """Publish feed ``records`` to ``topic``, read it back and load its valid
    listings, the latest row per key, into one table of ``database`` for each
    channel. These tables are replaced, also by nothing; rejects are added to
    the error table with their reason. All four are returned."""
    publish(json_messages(records), topic)
    root = run_folder(spark, "channel-tables")
    rows = stage(classify(decode_json_messages(read_topic(spark, topic)).select(*FEED_COLUMNS)), f"{root}/classified")
    require_rows_and_columns(rows)
    latest = stage(latest_per_key(rows.where("reason IS NULL").select(*FEED_COLUMNS)), f"{root}/latest")
    rows.where("reason IS NOT NULL").write.mode("append").saveAsTable(f"{database}.{ERROR_TABLE}")
    tables = spark.table(f"{database}.{ERROR_TABLE}").withColumn("target", F.lit(ERROR_TABLE))
    for channel, name in CHANNEL_TABLES.items():
        latest.where(F.col("selling_channel") == channel).write.mode("overwrite").saveAsTable(f"{database}.{name}")
        tables = tables.unionByName(spark.table(f"{database}.{name}").withColumns(
            {"reason": F.lit(None).cast("string"), "target": F.lit(name)}))
    return tables


def csv_feed_to_channel_tables(spark: SparkSession, folder: str, topic: str = "feed_csv_load",
                               database: str | None = None) -> DataFrame:
    """Raw feed CSV records sent through the named topic into the tables of
    ``database``, by default a new one."""
    if database is None:
        database, place = _table_name("feed").lower(), run_folder(spark, "database")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{place}'")
    return load_channel_tables(spark, csv_scan_positional(spark, folder),
                               topic_to_fill(spark, topic, run_folder(spark, f"topic-{topic}")), database)


def jdbc_append_rejects(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Rejects with their reason appended to a new database error table by
    ``runs`` runs of the job; each run appends them again."""
    url = jdbc_url(spark)
    table = _table_name("ERRORS")
    rejects = classify(read_feed(spark, folder)).where(F.col("reason").isNotNull())
    for _ in range(runs):
        jdbc.append_table(rejects, url, table, sliced=True)
    return jdbc.read_table(spark, url, table, **jdbc.BY_SLICE).select(*FEED_COLUMNS, "reason")


def channel_partitioned_files(spark: SparkSession, folder: str, runs: int | None = None) -> DataFrame:
    """Valid rows, one per key, written to one folder partitioned by
    channel and replaced on every run; read back."""
    root = run_folder(spark, "channel-files")
    survivors = dedup_by_key(valid_rows(read_feed(spark, folder)))
    for _ in range(runs or job_runs(spark)):
        write_table(survivors, root, mode="overwrite", partition_by=["selling_channel"])
    return spark.read.schema(FEED_SCHEMA).option("basePath", root).parquet(root).select(*FEED_COLUMNS)


# -- databases ----------------------------------------------------------------


def jdbc_roundtrip(spark: SparkSession, folder: str, runs: int | None = None) -> DataFrame:
    """The listing table overwritten into the database ``runs`` times and
    read back whole."""
    url = jdbc_url(spark)
    table = _table_name("LISTING")
    listing = read_table(spark, folder, "listing_snapshot", FEED_COLUMNS)
    for _ in range(runs or job_runs(spark)):
        jdbc.overwrite_table(listing, url, table, sliced=True)
    return jdbc.read_table(spark, url, table, **jdbc.BY_SLICE).select(*FEED_COLUMNS)


def backfill_update_date(
    spark: SparkSession, url: str, source_table: str, target_table: str, **split
) -> DataFrame:
    """Copy a listing table into a new table with ``update_date`` added,
    then read the new table back. ``split`` is what ``jdbc.read_table`` takes
    to read the source in parallel: a partition column or ``predicates``."""
    listing = jdbc.read_table(spark, url, source_table, **split)
    jdbc.overwrite_table(add_update_date(listing.select(*FEED_COLUMNS)), url, target_table, sliced=True)
    return jdbc.read_table(spark, url, target_table, **jdbc.BY_SLICE).select(*FEED_COLUMNS, "update_date")


def csv_to_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed CSV records loaded into a database table under Spark's
    positional names, read back."""
    url = jdbc_url(spark)
    table = _table_name("RAW_FEED")
    records = decode_csv_records(read_table(spark, folder, "feed_lines", ["line"]), columns=default_names(8))
    jdbc.overwrite_table(records, url, table, sliced=True)
    return jdbc.read_table(spark, url, table, **jdbc.BY_SLICE).select(*default_names(8))


# -- topic snapshot jobs ----------------------------------------------------------


def dedup_then_validate_rows(snapshot: DataFrame, staging: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rejects with reason, normalised valid survivors with target) when
    dedup runs before validation. With ``staging``, the deduplicated and
    classified rows are written there once, so both outputs share one
    decode and one dedup shuffle."""
    classified = classify(dedup_by_key(require_rows_and_columns(snapshot)))
    if staging is not None:
        classified = stage(classified, staging)
    rejects = classified.where(F.col("reason").isNotNull())
    valid = normalise_listing(classified.where(F.col("reason").isNull()).select(*FEED_COLUMNS))
    return rejects, valid.withColumn("target", channel_target())


def dedup_then_validate_normalise(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Topic snapshot, dedup first, then validate, quarantine (appended to
    the error table), normalise and route (channel tables overwritten)."""
    root = run_folder(spark, "dedup-first")
    rejects, valid = dedup_then_validate_rows(topic_snapshot(spark, folder), f"{root}/deduplicated")
    write_table(rejects, f"{output or root}/{ERROR_TABLE}", mode="append")
    return _replace_and_read(spark, valid, f"{output or root}/channels")


def validate_flag_rows(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejects with reason, valid rows with a boolean flag and target),
    repeated keys kept."""
    classified = classify(require_rows_and_columns(snapshot))
    rejects = classified.where(F.col("reason").isNotNull())
    valid = flag_to_boolean(classified.where(F.col("reason").isNull()).select(*FEED_COLUMNS))
    return rejects, valid.withColumn("target", channel_target())


def validate_flag_route(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Topic snapshot validated, rejects quarantined, flag as boolean,
    valid rows routed by channel without dedup."""
    root = run_folder(spark, "flag-route")
    rejects, valid = validate_flag_rows(stage(topic_snapshot(spark, folder), f"{root}/snapshot"))
    write_table(rejects, f"{output or root}/{ERROR_TABLE}", mode="append")
    return _replace_and_read(spark, valid, f"{output or root}/channels")


def typed_wide_rows(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejects with reason, typed valid rows with channel indicators);
    the id rule is the DECIMAL(8,0) fit."""
    classified = classify(snapshot, rules=feed_rules(id_rule="decimal_fit"))
    rejects = classified.where(F.col("reason").isNotNull())
    typed = add_update_date(cast_columns(classified.where(F.col("reason").isNull()).select(*FEED_COLUMNS)))
    return rejects, channel_indicators(typed)


def typed_wide_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Topic snapshot validated and written as one typed table with date
    fields and channel indicators; read back."""
    root = run_folder(spark, "typed-wide")
    rejects, typed = typed_wide_rows(stage(topic_snapshot(spark, folder), f"{root}/snapshot"))
    write_table(rejects, f"{root}/{ERROR_TABLE}")
    write_table(typed, f"{root}/typed_listing")
    return spark.read.schema(typed.schema).parquet(f"{root}/typed_listing")


def audit_latest_rows(snapshot: DataFrame) -> DataFrame:
    """Every row for the audit table with its error columns, plus the
    latest valid row per key for its channel's table."""
    audit = annotate_errors(snapshot).withColumn("target", F.lit(AUDIT_TABLE))
    latest = latest_per_key(valid_rows(snapshot)).withColumns(
        {c: F.lit(None).cast("string") for c in _ERROR_COLS}
    ).withColumn("target", channel_target())
    return audit.unionByName(latest)


def audit_latest_route(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Audit of every consumed row, then the latest valid row per key
    routed by channel; all tables read back."""
    root = run_folder(spark, "audit")
    snapshot = stage(topic_snapshot(spark, folder), f"{root}/snapshot")
    return _route(spark, audit_latest_rows(snapshot), "audit-tables", output)


# -- landed files -------------------------------------------------------------------


def landed_clean_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejects tagged with their rule's table, clean table rows): valid
    rows deduplicated by key with the flag as yes/no."""
    classified = classify(landed.select(*FEED_COLUMNS))
    rejects = classified.where(F.col("reason").isNotNull()).select(
        *FEED_COLUMNS, rule_target(F.col("reason")).alias("target")
    )
    clean = flag_to_label(dedup_by_key(classified.where(F.col("reason").isNull()).select(*FEED_COLUMNS)))
    return rejects, clean


def landed_json_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Landed envelopes cleaned into one table: per-rule error tables,
    dedup by key, flag as yes/no; the clean table read back."""
    root = run_folder(spark, "landed-clean")
    landed = stage(decode_envelope_lines(landed_lines(spark, folder)), f"{root}/decoded")
    rejects, clean = landed_clean_rows(landed)
    write_targets(rejects, f"{root}/errors")
    write_table(clean, f"{root}/clean_listing", mode="overwrite")
    return spark.read.schema(FEED_SCHEMA).parquet(f"{root}/clean_listing")


# -- listing merges -------------------------------------------------------------------


def labelled_valid_feed(feed: DataFrame) -> DataFrame:
    """Valid feed rows with the flag as yes/no, ready to merge."""
    return flag_to_label(valid_rows(feed))


def upsert_listing_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The listing store after merging the valid feed into it by key: only
    touched buckets are written."""
    store = ListingStore(run_folder(spark, "listing"))
    store.create(read_table(spark, folder, "listing_snapshot", FEED_COLUMNS))
    store.upsert(spark, labelled_valid_feed(read_feed(spark, folder)))
    return store.read(spark)


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per key of the merged listing: insert, update or unchanged."""
    before = read_table(spark, folder, "listing_snapshot", FEED_COLUMNS)
    return _listing_changes(before, labelled_valid_feed(read_feed(spark, folder)))


def catalog_messages_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers' nested messages as validated feed rows, one per store, written
    to a table of valid rows and one of rejects. ``reason`` names the first rule
    a row fails, or ``message`` where a message gives no store."""
    messages = read_table(spark, folder, "catalog_messages", ["topic", "partition", "offset", "value"])
    reason = F.when(F.col("store_no") == 0, "message").otherwise(first_failed(feed_rules()))
    rows = decode_catalog_messages(spread(messages)).withColumn("reason", reason)
    target = F.when(F.col("reason").isNull(), VALID_TABLE).otherwise(ERROR_TABLE)
    return _write_and_read(spark, rows.withColumn("target", target), run_folder(spark, "catalog")).drop("target")
