"""A business key holding a third of all rows: results stay exact. The
rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from shelfline.operators.dedup import dedup_by_key, latest_per_key
from shelfline.operators.reports import heavy_products, price_changes

ROWS = 90_000


def hot_feed(spark):
    ids = spark.range(ROWS, numPartitions=12)
    hot = F.col("id") % 3 == 0
    return ids.select(
        F.when(hot, F.lit("97310452")).otherwise(F.format_string("%08d", F.col("id") + 10_000_000)).alias("product_id"),
        F.when(hot, F.lit("1001")).otherwise(F.lit("2002")).alias("location_id"),
        F.lit("Store Only").alias("selling_channel"),
        F.lit("made-up item").alias("prod_description"),
        F.format_string("%d.00", F.col("id") % 500 + 1).alias("retail_price"),
        F.lit("3").alias("onhand_quantity"),
        F.format_string("2024-01-%02d-%02d", F.col("id") % 28 + 1, F.col("id") % 24).alias("create_date"),
        F.lit("1").alias("promotion_eligibility"),
    )


def hot_rows():
    # The hot key's rows, built in plain Python the same way.
    return [("Store Only", "made-up item", f"{i % 500 + 1}.00", "3", f"2024-01-{i % 28 + 1:02d}-{i % 24:02d}", "1")
            for i in range(0, ROWS, 3)]


def test_hot_key_dedup_and_latest_are_exact(spark):
    feed = hot_feed(spark)
    dedup = dedup_by_key(feed).where("product_id = '97310452'").collect()
    assert [tuple(r)[2:] for r in dedup] == [max(hot_rows())]
    latest = latest_per_key(feed).where("product_id = '97310452'").collect()
    by_date = max(hot_rows(), key=lambda r: (r[4], r))
    assert [tuple(r)[2:] for r in latest] == [by_date]
    assert dedup_by_key(feed).count() == 1 + ROWS - ROWS // 3


def test_hot_product_share(spark):
    got = {r["product_id"]: r["est_share"] for r in heavy_products(hot_feed(spark)).collect()}
    assert list(got) == ["97310452"] and abs(got["97310452"] - 1 / 3) < 1e-9


def test_hot_key_price_changes_are_exact(spark):
    got = price_changes(hot_feed(spark)).collect()
    history = sorted(set(hot_rows()), key=lambda r: (r[4], r))
    expected = {(b[4], a[2], b[2]) for a, b in zip(history, history[1:], strict=False) if a[2] != b[2]}
    assert {(r["create_date"], r["previous_price"], r["retail_price"]) for r in got} == expected
    assert len(got) == len(expected)
