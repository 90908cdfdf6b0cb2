"""Small cases of single rules and whole steps. Every row starts from one
listing and changes the fields named; all values are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline.operators.dedup import dedup_by_key, latest_per_key
from shelfline.operators.transform import cast_columns, date_prefix_with_update
from shelfline.operators.validate import FeedCheckError, annotate_errors, classify
from shelfline.plans.feed_jobs import sample_feed_rows
from shelfline.schema import FEED_COLUMNS, FEED_SCHEMA
from shelfline.session import jdbc_url
from shelfline.sources.csv import read_people_csv
from shelfline.sources.messages import decode_json_messages, decode_json_paths, json_messages
from tests.conftest import rows_of

LISTING = dict(zip(FEED_COLUMNS, ("40718255", "603", "Store Only", "blue kettle", "34.95", "12.25", "2024-02-09-17", "0"),
                   strict=True))


def listing(**changes) -> tuple:
    return tuple((LISTING | changes)[c] for c in FEED_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.mark.parametrize(("column", "good", "bad"), [
    ("selling_channel", ["Online Only", "Cross Over"], ["Catalogue", "store only", "Store Only ", None]),
    ("retail_price", ["0.01", "-3", "7e2"], ["0.000", "free", "NaN", None, " "]),
    ("product_id", ["00000001", "99999999"], ["4071825", "407182550", "4071825x", "+4071825", None]),
])
def test_one_rule_decides(spark, column, good, bad):
    rows = [listing(**{column: v}) for v in [*bad, *good]]
    assert [r.reason for r in classify(frame(spark, rows)).collect()] == [column] * len(bad) + [None] * len(good)


def test_the_first_failed_rule_is_the_reason(spark):
    rows = [listing(product_id="x", retail_price="0"), listing(product_id="x", selling_channel="y"), listing(product_id="x")]
    assert [r.reason for r in classify(frame(spark, rows)).collect()] == ["retail_price", "selling_channel", "product_id"]


def test_the_audit_names_each_failed_value(spark):
    found, clean = annotate_errors(frame(spark, [listing(selling_channel="Kiosk", product_id="12"), listing()])).collect()
    assert tuple(found)[8:] == ("Kiosk", "", "12") and tuple(clean)[8:] == ("", "", "")


def test_one_row_of_each_key_stays(spark):
    rows = [listing(create_date=f"2024-0{m}-01-00", location_id=loc) for m in (3, 5, 4) for loc in ("1", "2", None)]
    assert dedup_by_key(frame(spark, rows)).count() == 3
    assert {r.create_date for r in latest_per_key(frame(spark, rows)).collect()} == {"2024-05-01-00"}


def test_dates_that_do_and_do_not_exist(spark):
    rows = frame(spark, [listing(create_date=d) for d in ("2024-02-29-05", "2023-02-29-05", "soon")])
    assert [str(r.create_date) for r in cast_columns(rows).collect()] == ["2024-02-29", "None", "None"]
    assert [r.create_date for r in date_prefix_with_update(rows).collect()] == ["2024-02-29", "2023-02-29", "soon"]


def test_ages_of_any_length(spark, tmp_path):
    head, path = "firstName,lastName,country,age\n", tmp_path / "people.csv"
    path.write_text(head + '"Ida","Moe","Fiji",00000000061\n"Ole","Ruud","Chad",99999999999\n"Una","Py","Mali",+7\n')
    assert sorted(r.age for r in read_people_csv(spark, str(path)).collect()) == [7, 61]
    assert read_people_csv(spark, str(path)).agg(F.avg("age")).first()[0] == 34.0
    path.write_text("firstName,lastName,country\nIda,Moe,Fiji\n")
    with pytest.raises(FeedCheckError, match="age"):
        read_people_csv(spark, str(path))


def test_malformed_bodies_give_nulls(spark):
    good = ['{"product_id":"40718255"}', ' {"product_id":40718255} ', '{"product_id":"40718255","x":{"product_id":40718255.0}}']
    bad = ['{"product_id":"40718255"} etc', '{"product_id":"40718255"}{"product_id":"2"}', "{'product_id':'40718255'}",
           '{"product_id":NaN}', '{"product_id":"407\n18255"}', '{"product_id":"407', "", "[]"]
    messages = spark.createDataFrame([(None, v) for v in good + bad], "key string, value string").coalesce(1)
    expected = ["40718255"] * len(good) + [None] * len(bad)
    assert [r.product_id for r in decode_json_messages(messages).collect()] == expected
    assert [r.product_id for r in decode_json_paths(messages, ["product_id"]).collect()] == expected


def test_a_sample_does_not_depend_on_the_splits(spark, tmp_path):
    rows = frame(spark, [listing(location_id=str(i)) for i in range(4000)]).coalesce(1)
    rows.write.option("parquet.block.size", 4096).parquet(str(tmp_path / "feed_rows.parquet"))
    first = rows_of(sample_feed_rows(spark, str(tmp_path), 0.1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert rows_of(sample_feed_rows(spark, str(tmp_path), 0.1)) == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert 300 < sum(first.values()) < 500
