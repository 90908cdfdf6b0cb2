"""File readers and small whole-table operators, on files the tests write."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from shelfline.operators.tables import column_average, range_sum, row_count, synthetic_int_table
from shelfline.operators.transform import bind_record
from shelfline.operators.validate import FeedCheckError
from shelfline.schema import PERSON_SCHEMA
from shelfline.sources.csv import read_feed_csv, read_people_csv
from shelfline.sources.messages import read_landed_envelopes
from tests.conftest import rows_of


def test_feed_csv_files_read_by_position(spark, tmp_path):
    # Made-up feed lines: a header read as data, a quoted comma, a doubled
    # quote, a line break inside quotes, padding kept, a short and a long row.
    text = (
        "product_id,location_id,selling_channel,prod_description,retail_price,onhand_quantity,create_date,"
        "promotion_eligibility\n"
        '40718255,603,Store Only,"Kettle, blue",34.95,12.25,2024-02-09-17,0\n'
        '40718256, 615 ,Store Only,"say ""hi""\nthere",,1,2024-02-09-17,0\n'
        "4071,88\n"
        "1,2,3,4,5,6,7,8,9\n"
    )
    (tmp_path / "feed.csv").write_text(text)
    got = rows_of(read_feed_csv(spark, str(tmp_path / "feed.csv")))
    assert got == Counter([
        ("product_id", "location_id", "selling_channel", "prod_description", "retail_price", "onhand_quantity",
         "create_date", "promotion_eligibility"),
        ("40718255", "603", "Store Only", "Kettle, blue", "34.95", "12.25", "2024-02-09-17", "0"),
        ("40718256", " 615 ", "Store Only", 'say "hi"\nthere', None, "1", "2024-02-09-17", "0"),
        ("4071", "88", None, None, None, None, None, None),
        ("1", "2", "3", "4", "5", "6", "7", "8"),
    ])


def test_people_csv_files_typed_and_averaged(spark, tmp_path):
    # Made-up person records, one with a bad age and one too short.
    (tmp_path / "people.csv").write_text(
        'firstName,lastName,country,age\n"Ann","Lee","Peru",24\n"Bo","Kim","Chile",22\n'
        '"Cy","Wu","Oman",old\n"Di","Ng"\n'
    )
    people = read_people_csv(spark, str(tmp_path / "people.csv"))
    assert people.schema == PERSON_SCHEMA
    assert rows_of(people) == Counter([("Ann", "Lee", "Peru", 24), ("Bo", "Kim", "Chile", 22)])
    assert column_average(people, "age").first()[0] == pytest.approx(23.0)


def test_bind_record_requires_every_column(spark):
    df = spark.createDataFrame([("a", "b", "c")], "firstName string, lastName string, country string")
    with pytest.raises(FeedCheckError, match="age"):
        bind_record(df, PERSON_SCHEMA)


def test_landed_envelope_files(spark, tmp_path):
    value = '{"product_id": "40718255", "retail_price": 1.50}'  # a number literal kept as written
    lines = [json.dumps({"key": "[40718255]", "value": value}), "", '{"key": "[1]", "val', json.dumps({"key": "[]"})]
    (tmp_path / "part-0.json").write_text("\n".join(lines) + "\n")
    got = read_landed_envelopes(spark, str(tmp_path)).select("key", "product_id", "retail_price", "location_id")
    assert rows_of(got) == Counter([("[40718255]", "40718255", "1.50", None), (None, None, None, None),
                                    ("[]", None, None, None)])


def test_counts_sums_and_generated_tables(spark):
    assert range_sum(spark, 1, 101).first()["total"] == 5050
    table = synthetic_int_table(spark, 1000, 3, seed=7, partitions=4)
    assert table.columns == ["col1", "col2", "col3"]
    values = [v for r in table.collect() for v in r]
    assert min(values) >= 1 and max(values) <= 100
    assert rows_of(table) == rows_of(synthetic_int_table(spark, 1000, 3, seed=7, partitions=2))
    assert row_count(table).first()["row_count"] == 1000


def test_routing_can_drop_the_channel(spark):
    from shelfline.plans.sink_jobs import route_rows
    from shelfline.schema import FEED_SCHEMA

    # A made-up valid row.
    df = spark.createDataFrame([("40718255", "1", "Store Only", "d", "1.0", "2", "2024-02-09-17", "1")], FEED_SCHEMA)
    out = route_rows(df, drop_channel=True)
    assert "selling_channel" not in out.columns and out.first()["target"] == "store_products"


def test_keyless_line_messages(spark):
    from shelfline.sources.messages import line_messages

    df = spark.createDataFrame([("a,b",)], "line string")
    assert line_messages(df, key=None).first()["key"] is None
    assert line_messages(df).first()["key"] == "key"


def test_scale_settings_grow_with_the_input():
    from shelfline.session import scale_settings

    small, large = scale_settings(10 << 20), scale_settings(100 << 40)
    assert small["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "200"
    assert int(large["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]) == 50_000
    assert large["spark.sql.shuffle.partitions"] == "2000"


def test_command_line_runs_a_job(spark, tmp_path):
    import os

    from shelfline.__main__ import find_job, main

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["stage_row_counts", folder, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_command_line_reads_csv_files_and_keeps_lasting_tables(spark, tmp_path):
    from shelfline.__main__ import main
    from shelfline.sources.tables import FEED_CSV_CONF

    # Made-up feed lines.
    first = ['50817264,88,Store Only,"lamp, brass",14.5,3,2023-05-02-07,1', "50817265,88,Online Only,rug,80,1,2023-05-02-08,0",
             "77,88,Online Only,rug,80,1,2023-05-02-08,0"]
    second = ["50817266,90,Online Only,vase,9,1,2023-05-03-08,0", "78,88,Store Only,rug,80,1,2023-05-02-08,0"]
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    try:
        for name, lines in (("a", first), ("b", second)):
            (tmp_path / name).mkdir()
            (tmp_path / name / "feed.csv").write_text("\n".join(lines) + "\n")
            main(["validate_route_channels", "unused", out, "--feed-csv", str(tmp_path / name), "--tables", tables])
    finally:
        spark.conf.unset(FEED_CSV_CONF)
    rows = {(r["target"], r["product_id"]) for r in spark.read.parquet(out).collect()}
    assert rows == {("online_products", "50817266"), ("error_table", "77"), ("error_table", "78")}
    with pytest.raises(SystemExit):
        main(["stage_row_counts", "unused", out, "--tables", tables])


def test_kafka_options(spark):
    from shelfline.plans.message_jobs import topic_of, topic_to_fill
    from shelfline.sources import topic as topics

    assert topic_of(spark, "feed", "prices").is_file
    spark.conf.set(topics.KAFKA_SERVERS_CONF, "broker:9092")
    try:
        assert topic_of(spark, "feed", "prices").name == "prices"
        spark.conf.set(topics.KAFKA_TOPIC_CONF, "shop-prices")
        topic = topic_of(spark, "feed", "prices")
        assert topic == topic_to_fill(spark, "prices", "unused")
    finally:
        spark.conf.unset(topics.KAFKA_SERVERS_CONF)
        spark.conf.unset(topics.KAFKA_TOPIC_CONF)
    servers = {"kafka.bootstrap.servers": "broker:9092"}
    assert topics.kafka_write_options(topic) == servers | {"topic": "shop-prices"}
    assert topics.kafka_batch_options(topic, 12) == servers | {
        "subscribe": "shop-prices", "startingOffsets": "earliest", "endingOffsets": "latest", "minPartitions": "12"}
    assert topics.kafka_stream_options(topic, max_messages_per_batch=500, include_headers=True) == servers | {
        "subscribe": "shop-prices", "startingOffsets": "earliest", "failOnDataLoss": "true", "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500"}


def test_restartable_jobs_run_once_unless_asked(spark):
    from shelfline.session import RUNS_CONF, job_runs

    asked = spark.conf.get(RUNS_CONF)
    spark.conf.unset(RUNS_CONF)
    try:
        assert job_runs(spark) == 1
    finally:
        spark.conf.set(RUNS_CONF, asked)
    assert job_runs(spark) == int(asked)


def test_person_rows_do_not_depend_on_the_columns_read(spark, tmp_path):
    from pyspark.sql import functions as F

    # Made-up person lines: a bad age, a short line, a long line, an empty age.
    (tmp_path / "p.csv").write_text('firstName,lastName,country,age\n"A","B","C",20\n"D","E","F",old\n'
                                    '"G","H"\n"I","J","K",30,extra\n"L","M","N",\n')
    people = read_people_csv(spark, str(tmp_path / "p.csv"))
    assert len(people.collect()) == people.count() == people.select("firstName").count() == 2
    assert people.agg(F.avg("age")).first()[0] == 20.0


def test_every_person_file_needs_its_header(spark, tmp_path):
    from shelfline.operators.validate import FeedCheckError
    from shelfline.sources.csv import decode_people_records

    # Made-up files: the second has no column for the age.
    (tmp_path / "a.csv").write_text('"firstName","lastName",country,age\r\nA,B,C,1\n')
    assert read_people_csv(spark, str(tmp_path)).count() == 1
    (tmp_path / "b.csv").write_text("firstName,lastName,country\nD,E,F,2\n")
    with pytest.raises(FeedCheckError, match="b.csv"):
        read_people_csv(spark, str(tmp_path))
    lines = [(i, line) for name in ("a", "b") for i, line in enumerate((tmp_path / f"{name}.csv").read_text().splitlines(), 1)]
    with pytest.raises(Exception, match="not the header"):
        decode_people_records(spark.createDataFrame(lines, "line_no int, line string")).collect()
