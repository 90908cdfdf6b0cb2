"""Topic, landing and raw-file jobs against SQL stating their expected results or a brute-force
Python decoder, on a scale folder and on the odd-rows folder."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from shelfline.operators.validate import FeedCheckError
from shelfline.plans import message_jobs, message_sql
from tests import brute
from tests.conftest import assert_same_rows, data_dir, rows_of

FOLDERS = ["sf0.01", "odd"]

SQL_CASES = [
    (message_jobs.decode_delimited_messages, message_sql.DECODE_DELIMITED_MESSAGES_SQL, ("topic_messages",)),
    (message_jobs.topic_partition_coverage, message_sql.TOPIC_PARTITION_COVERAGE_SQL, ("topic_messages",)),
    (message_jobs.replayed_landing_files, message_sql.REPLAYED_LANDING_FILES_SQL, ("landed_lines",)),
    (message_jobs.topic_publish_delimited, message_sql.TOPIC_PUBLISH_DELIMITED_SQL, ("feed_rows",)),
    (message_jobs.topic_publish_lines, message_sql.TOPIC_PUBLISH_LINES_SQL, ("feed_lines",)),
    (message_jobs.publish_consume_roundtrip, message_sql.PUBLISH_CONSUME_ROUNDTRIP_SQL, ("feed_rows",)),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,tables", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_expected_sql(spark, job, sql, tables, folder):
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder), tables)


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_batch_decode(spark, folder):
    got = rows_of(message_jobs.topic_batch_decode(spark, data_dir(folder)))
    assert got == Counter(brute.topic_rows(data_dir(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_json_paths_keeps_number_literals(spark, folder):
    fields = [*brute.FEED, "source_system"]
    expected = Counter(
        brute.json_fields(brute.decode_bytes(r["value"]), fields)
        for r in brute.table(data_dir(folder), "topic_messages")
        if r["topic"] == "retail_feed_json"
    )
    assert rows_of(message_jobs.decode_json_paths(spark, data_dir(folder))) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_envelope_scan(spark, folder):
    got = rows_of(message_jobs.json_envelope_scan(spark, data_dir(folder)))
    assert got == Counter(brute.landed_rows(data_dir(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_scan_positional(spark, folder):
    expected = Counter(brute.csv_fields(r["line"]) for r in brute.table(data_dir(folder), "feed_lines") if r["line"])
    assert rows_of(message_jobs.csv_scan_positional(spark, data_dir(folder))) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_records_and_average(spark, folder):
    expected = brute.people(data_dir(folder))
    assert rows_of(message_jobs.people_csv_typed(spark, data_dir(folder))) == Counter(expected)
    ages = [p[3] for p in expected if p[3] is not None]
    avg = message_jobs.people_age_average(spark, data_dir(folder)).first()["avg_age"]
    assert avg == pytest.approx(sum(ages) / len(ages))


@pytest.mark.parametrize("folder", FOLDERS)
def test_except_and_diff_between_topic_and_landing(spark, folder):
    topic = Counter(brute.topic_rows(data_dir(folder), with_key=False))
    landed = Counter(brute.landed_rows(data_dir(folder), with_key=False))
    got = rows_of(message_jobs.except_distinct_landed_topic(spark, data_dir(folder)))
    assert got == Counter({r: 1 for r in landed if r not in topic})
    expected = Counter()
    for r in set(topic) | set(landed):
        d = topic[r] - landed[r]
        if d > 0:
            expected[r + ("only_topic",)] += d
        elif d < 0:
            expected[r + ("only_landed",)] += -d
    assert rows_of(message_jobs.table_diff_topic_landed(spark, data_dir(folder))) == expected


def test_require_rows_and_columns(spark):
    df = message_jobs.require_rows_and_columns(spark, data_dir("sf0.01"))
    assert df.count() == sum(1 for r in brute.table(data_dir("sf0.01"), "topic_messages")
                             if r["topic"] == "retail_feed_json")
    from shelfline.operators.validate import require_rows_and_columns

    with pytest.raises(FeedCheckError, match="no rows"):
        require_rows_and_columns(df.limit(0))
    with pytest.raises(FeedCheckError, match="retail_price"):
        require_rows_and_columns(df.drop("retail_price"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_counts_by_landed_file(spark, folder):
    import duckdb
    import pandas as pd

    from shelfline.plans.feed_sql import REASON

    lines = [r for r in brute.table(data_dir(folder), "landed_lines") if r["line"] != ""]
    rows = []
    for r in lines:
        try:
            env = json.loads(r["line"])
        except ValueError:
            env = None
        value = env.get("value") if isinstance(env, dict) else None
        rows.append((r["file_name"],) + brute.json_fields(value if isinstance(value, str) else None))
    con = duckdb.connect()
    con.register("d", pd.DataFrame(rows, columns=["file_name", *brute.FEED], dtype="object"))
    expected = {}
    for name, reason in con.execute(f"SELECT file_name, {REASON} FROM d").fetchall():
        e = expected.setdefault(name, [0, 0, 0, 0, 0])
        e[0] += 1
        e[{None: 1, "selling_channel": 2, "retail_price": 3, "product_id": 4}[reason]] += 1
    got = {r["file_name"]: list(r)[1:] for r in message_jobs.reject_counts_by_landed_file(spark, data_dir(folder)).collect()}
    assert got == expected
