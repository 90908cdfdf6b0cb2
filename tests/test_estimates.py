"""Estimating and sampling jobs checked against exact answers within their
stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from shelfline.plans import feed_jobs, feed_sql
from tests.conftest import data_dir, duck_rows, rows_of

FOLDERS = ["sf0.01", "odd"]


def _valid_rows(folder):
    _, rows = duck_rows(f"SELECT selling_channel, product_id, {feed_sql.num_sql('retail_price')} FROM feed_rows "
                        f"WHERE {feed_sql.VALID}", folder)
    return list(rows.elements())


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_products_within_ten_percent(spark, folder):
    exact = {}
    for channel, product, _ in _valid_rows(data_dir(folder)):
        exact.setdefault(channel, set()).add(product)
    got = {r["selling_channel"]: r["est_products"]
           for r in feed_jobs.approx_distinct_products_by_channel(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for channel, products in exact.items():
        assert abs(got[channel] - len(products)) <= 0.10 * len(products)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quartiles_within_one_percent_of_rank(spark, folder):
    prices = {}
    for channel, _, price in _valid_rows(data_dir(folder)):
        prices.setdefault(channel, []).append(price)
    got = feed_jobs.approx_price_quantiles_by_channel(spark, data_dir(folder)).collect()
    assert {r["selling_channel"] for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r["selling_channel"]])
        n = len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-6]
            assert ranks, f"{v} is not a price of the channel"
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_products_by_share(spark, folder):
    _, rows = duck_rows("SELECT product_id FROM feed_rows", data_dir(folder))
    ids = list(rows.elements())
    total = len(ids)
    counts = Counter(i[0] for i in ids if i[0] is not None)
    got = {r["product_id"]: r["est_share"] for r in feed_jobs.approx_heavy_products(spark, data_dir(folder)).collect()}
    for pid, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert pid in got
        if share < 0.005:
            assert pid not in got
        if pid in got:
            assert abs(got[pid] - share) <= 0.001


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_size_and_repeatability(spark, folder):
    feed = rows_of(spark.read.parquet(f"{data_dir(folder)}/feed_rows.parquet"))
    n, f = sum(feed.values()), 0.01
    sample = rows_of(feed_jobs.sample_feed_rows(spark, data_dir(folder), fraction=f, seed=7))
    assert abs(sum(sample.values()) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert not sample - feed
    assert rows_of(feed_jobs.sample_feed_rows(spark, data_dir(folder), fraction=f, seed=7)) == sample


@pytest.mark.parametrize("folder", FOLDERS)
def test_limit_rows_are_input_rows(spark, folder):
    feed = rows_of(spark.read.parquet(f"{data_dir(folder)}/feed_rows.parquet"))
    got = rows_of(feed_jobs.limit_rows(spark, data_dir(folder)))
    assert sum(got.values()) == min(5, sum(feed.values())) and not got - feed


def test_small_fractions_keep_their_share(spark):
    from pyspark.sql import functions as F

    ids = spark.range(2_000_000).select(F.xxhash64("id").alias("place"))
    for fraction in (0, 2e-5, 1):
        kept = ids.where(feed_jobs.sampled(F.col("place"), int(fraction * 2**64))).count()
        assert abs(kept - 2_000_000 * fraction) <= 4 * math.sqrt(2_000_000 * fraction * (1 - fraction))
