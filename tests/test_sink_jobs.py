"""Jobs that write tables, files or database rows, checked on what they
read back against SQL stating their expected results."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfline.plans import sink_jobs, sink_sql
from shelfline.schema import FEED_COLUMNS
from shelfline.session import jdbc_url
from shelfline.sources.tables import read_table
from tests import brute
from tests.conftest import assert_same_rows, data_dir, rows_of

FOLDERS = ["sf0.01", "odd"]

TABLE_CASES = [
    (sink_jobs.quarantine_per_rule, sink_sql.QUARANTINE_PER_RULE_SQL, ("feed_rows",)),
    (sink_jobs.route_by_channel, sink_sql.ROUTE_BY_CHANNEL_SQL, ("feed_rows",)),
    (sink_jobs.validate_route_channels, sink_sql.VALIDATE_ROUTE_CHANNELS_SQL, ("feed_rows",)),
    (sink_jobs.jdbc_append_rejects, sink_sql.JDBC_APPEND_REJECTS_SQL, ("feed_rows",)),
    (sink_jobs.channel_partitioned_files, sink_sql.CHANNEL_PARTITIONED_FILES_SQL, ("feed_rows",)),
    (sink_jobs.jdbc_roundtrip, sink_sql.JDBC_ROUNDTRIP_SQL, ("listing_snapshot",)),
    (sink_jobs.upsert_listing_by_key, sink_sql.UPSERT_LISTING_BY_KEY_SQL, ("feed_rows", "listing_snapshot")),
    (sink_jobs.listing_changes, sink_sql.LISTING_CHANGES_SQL, ("feed_rows", "listing_snapshot")),
]

TOPIC_CASES = [
    (sink_jobs.dedup_then_validate_normalise, sink_sql.DEDUP_THEN_VALIDATE_NORMALISE_SQL),
    (sink_jobs.validate_flag_route, sink_sql.VALIDATE_FLAG_ROUTE_SQL),
    (sink_jobs.typed_wide_listing, sink_sql.TYPED_WIDE_LISTING_SQL),
    (sink_jobs.audit_latest_route, sink_sql.AUDIT_LATEST_ROUTE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,tables", TABLE_CASES, ids=[c[0].__name__ for c in TABLE_CASES])
def test_table_job_matches_expected_sql(spark, job, sql, tables, folder):
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder), tables)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", TOPIC_CASES, ids=[c[0].__name__ for c in TOPIC_CASES])
def test_topic_job_matches_expected_sql(spark, job, sql, folder):
    rows = brute.topic_rows(data_dir(folder), with_key=False)
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder), (), {"topic_feed_rows": rows})


@pytest.mark.parametrize("folder", FOLDERS)
def test_landed_json_to_table(spark, folder):
    rows = brute.landed_rows(data_dir(folder), with_key=False)
    assert_same_rows(sink_jobs.landed_json_to_table(spark, data_dir(folder)), sink_sql.LANDED_JSON_TO_TABLE_SQL,
                     data_dir(folder), (), {"landed_feed_rows": rows})


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_to_table_load(spark, folder):
    expected = Counter(brute.csv_fields(r["line"]) for r in brute.table(data_dir(folder), "feed_lines") if r["line"])
    out = sink_jobs.csv_to_table_load(spark, data_dir(folder))
    assert out.columns == [f"_c{i}" for i in range(8)]
    assert rows_of(out) == expected


@pytest.mark.parametrize("job", [sink_jobs.dedup_then_validate_normalise, sink_jobs.validate_flag_route,
                                 sink_jobs.audit_latest_route], ids=lambda job: job.__name__)
def test_lasting_tables(spark, tmp_path, job):
    import json

    from shelfline.sources.topic import file_topic, publish

    def row(product, channel):  # made up for the test
        return json.dumps(dict(zip(FEED_COLUMNS, [product, "61", channel, "stool", "31.5", "2", "2023-08-09-10", "0"],
                                   strict=True)))

    output = str(tmp_path / "tables")
    for name, rows in (("a", [("60718293", "Store Only"), ("60718294", "Online Only"), ("5", "Store Only")]),
                       ("b", [("60718295", "Online Only"), ("6", "Store Only")])):
        messages = spark.createDataFrame([(f"[{p}]", row(p, c)) for p, c in rows], "key string, value string")
        publish(messages, file_topic("retail_feed_json", str(tmp_path / name / "topic_messages.parquet")))
        held = job(spark, str(tmp_path / name), output=output)
    routed = held.where("target <> 'audit_table'").select("target", "product_id").collect()
    assert [tuple(r) for r in routed] == [("online_products", "60718295")]
    if job is sink_jobs.audit_latest_route:
        assert held.where("target = 'audit_table'").count() == 5
    else:
        assert {r["product_id"] for r in spark.read.parquet(f"{output}/error_table").collect()} == {"5", "6"}
