"""Streaming jobs: their sinks against SQL stating their expected results or a brute-force
decoder, and restarts that must neither lose nor repeat input."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest

from shelfline.plans import feed_sql, stream_jobs, stream_sql
from shelfline.schema import FEED_COLUMNS, MESSAGE_SCHEMA
from shelfline.sources.messages import json_messages
from shelfline.sources.topic import file_topic, read_topic_stream
from shelfline.streaming.sinks import await_finished
from tests import brute
from tests.conftest import assert_same_rows, data_dir

FOLDER = "sf0.01"

SQL_CASES = [
    (stream_jobs.topic_stream_land_json, stream_sql.TOPIC_STREAM_LAND_JSON_SQL),
    (stream_jobs.topic_stream_land_text, stream_sql.TOPIC_STREAM_LAND_TEXT_SQL),
    (stream_jobs.stream_fan_out_monitor, stream_sql.STREAM_FAN_OUT_MONITOR_SQL),
    (stream_jobs.stream_dedup_messages, stream_sql.STREAM_DEDUP_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_stream_sinks_match_expected_sql(spark, job, sql):
    assert_same_rows(job(spark, data_dir(FOLDER)), sql, data_dir(FOLDER), ("topic_messages",))


def test_stream_validate_quarantine(spark):
    rows = brute.topic_rows(data_dir(FOLDER), with_key=False)
    assert_same_rows(stream_jobs.stream_validate_quarantine(spark, data_dir(FOLDER)),
                     feed_sql.QUARANTINE_WITH_REASON_SQL, data_dir(FOLDER), (), {"feed_rows": rows})


def test_stream_latest_listing(spark):
    rows = brute.topic_rows(data_dir(FOLDER), with_key=False)
    assert_same_rows(stream_jobs.stream_latest_listing(spark, data_dir(FOLDER)),
                     feed_sql.CURRENT_VALID_LISTING_SQL, data_dir(FOLDER), (), {"feed_rows": rows})


def test_stream_reject_counts_hourly(spark):
    import duckdb
    import pandas as pd

    records = [r for r in brute.table(data_dir(FOLDER), "topic_messages") if r["topic"] == "retail_feed_json"]
    rows = [brute.json_fields(brute.decode_bytes(r["value"])) for r in records]
    con = duckdb.connect()
    con.register("f", pd.DataFrame(rows, columns=FEED_COLUMNS, dtype="object"))
    reasons = [r[0] for r in con.execute(f"SELECT {feed_sql.REASON} FROM f").fetchall()]
    expected = Counter()
    for rec, reason in zip(records, reasons):
        ts = rec["timestamp"].astimezone(tz=None).replace(tzinfo=None) if rec["timestamp"].tzinfo else rec["timestamp"]
        hour = ts.replace(minute=0, second=0, microsecond=0)
        expected[(hour.isoformat(), reason or "valid")] += 1
    got = {(r["window_start"].isoformat(), r["outcome"]): r["message_count"]
           for r in stream_jobs.stream_reject_counts_hourly(spark, data_dir(FOLDER)).collect()}
    assert got == dict(expected)


def test_publish_and_land_stream_round_trips_rows(spark):
    feed = brute.table(data_dir(FOLDER), "feed_rows")
    expected = Counter(("[" + (r["product_id"] or "") + "]",
                        tuple(sorted((k, v) for k, v in r.items() if v is not None))) for r in feed)
    got = Counter((r["key"], tuple(sorted(json.loads(r["value"]).items())))
                  for r in stream_jobs.publish_and_land_stream(spark, data_dir(FOLDER)).collect())
    assert got == expected


def _records(spark, rows, start_offset, topic="retail_feed_json"):
    # Made-up feed rows published as topic records for the restart tests.
    t0 = datetime(2024, 7, 1)
    data = [(k.encode() if k is not None else None, v.encode(), topic, 0, start_offset + i,
             t0 + timedelta(minutes=start_offset + i), 0) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def _feed_row(pid, loc, date, price="10.00", channel="Store Only"):
    return json.dumps({"product_id": pid, "location_id": loc, "selling_channel": channel,
                       "prod_description": "made-up item", "retail_price": price, "onhand_quantity": "3.5",
                       "create_date": date, "promotion_eligibility": "1"})


def test_file_topic_refuses_a_cap_it_cannot_keep(spark, tmp_path):
    topic = file_topic("retail_feed_json", str(tmp_path / "topic"), records_per_file=10)
    with pytest.raises(ValueError):
        read_topic_stream(spark, topic, max_messages_per_batch=3)


def test_json_messages_leave_out_null_columns(spark):
    df = spark.createDataFrame([("1", None, "a\"b,\nc")], "product_id string, location_id string, prod_description string")
    row = json_messages(df).first()
    assert row["key"] == "[1]" and json.loads(row["value"]) == {"product_id": "1", "prod_description": "a\"b,\nc"}


def test_bounded_wait_reports_a_stream_still_running(spark, tmp_path):
    # A made-up rate stream that never ends on its own.
    stream = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    query = stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "cp")).start()
    with pytest.raises(TimeoutError):
        await_finished(query, timeout_seconds=2)
    assert not query.isActive
