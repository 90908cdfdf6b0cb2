"""Suppliers' messages, field inventory, unusual prices and file compaction,
each against plain Python over the given tables and small rows made up here."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from shelfline.operators.inventory import field_inventory, places_in
from shelfline.operators.reports import price_outliers, usual_prices
from shelfline.plans import feed_jobs, message_jobs, sink_jobs
from shelfline.schema import CHANNELS, FEED_COLUMNS
from shelfline.sources.messages import decode_catalog_messages
from tests.brute import table
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def price_of(text):
    if text is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(" \t\r\n"), re.ASCII):
        return None
    return float(text)


def reason_of(row: dict) -> str | None:
    price = price_of(row["retail_price"])
    if row["selling_channel"] not in CHANNELS:
        return "selling_channel"
    if not price or math.isinf(price):
        return "retail_price"
    return None if re.fullmatch("[0-9]{8}", row["product_id"] or "") else "product_id"


def stores_of(body: bytes | None) -> list[dict]:
    """The feed rows of one supplier's message."""
    def text(x):
        return {True: "true", False: "false"}.get(x, x) if isinstance(x, bool) else x

    try:
        whole = json.loads((body or b"").decode(), parse_int=str, parse_float=str)
    except ValueError:
        return []
    stores = whole.get("stores") if isinstance(whole, dict) else None
    product = whole.get("product") if isinstance(whole, dict) else None
    product = product if isinstance(product, dict) else {}
    out = []
    for store in stores if isinstance(stores, list) else []:
        store = store if isinstance(store, dict) else {}
        row = {c: text(store.get(c)) for c in ("location_id", "selling_channel", "retail_price", "onhand_quantity")}
        row |= {c: text(whole.get(c)) for c in ("create_date", "promotion_eligibility")}
        out.append(row | {"product_id": text(product.get("id")), "prod_description": text(product.get("description"))})
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_supplier_messages_become_feed_rows(spark, name):
    expected = Counter()
    for m in table(data_dir(name), "catalog_messages"):
        place = (m["topic"], m["partition"], m["offset"])
        rows = stores_of(m["value"])
        expected.update((*place, n, *(r[c] for c in FEED_COLUMNS), reason_of(r)) for n, r in enumerate(rows, 1))
        if not rows:
            expected[(*place, 0, *[None] * 8, "message")] += 1
    got = sink_jobs.catalog_messages_to_feed(spark, data_dir(name))
    assert got.columns == ["topic", "partition", "offset", "store_no", *FEED_COLUMNS, "reason"]
    assert Counter(map(tuple, got.collect())) == expected


def test_numbers_of_supplier_messages_stay_as_written(spark):
    bodies = [  # made up for the test
        '{"product":{"id":10.50,"description":"5, \\"7"},"stores":[{"retail_price":-1.2E+02},null,7,{"retail_price":0.10}]} ',
        '{"product":"x","stores":[{"location_id":1e5,"previous":{"retail_price":3}}],"retail_price":9}',
        '{"stores":{"location_id":1}}', '{"stores":[{"location_id":1}]}]', '{"stores":[{"location_id":01}]}',
        '{1:2,"stores":[{"location_id":1}]}', '{"stores":[{"location_id":1}]} 5', "[]", "", "null", None,
        '{"tags":[' + '"a\\\\",' * 20_000 + '1.0],"stores":[{"location_id":2.0}]}']
    df = spark.createDataFrame([("t", 0, i, b) for i, b in enumerate(bodies)],
                               "topic string, partition int, offset long, value string")
    got = defaultdict(list)
    for r in decode_catalog_messages(df).orderBy("offset", "store_no").collect():
        got[r.offset].append((r.store_no, r.product_id, r.prod_description, r.location_id, r.retail_price))
    of_first = ("10.50", '5, "7', None)
    assert got[0] == [(1, *of_first, "-1.2E+02"), (2, *of_first, None), (3, *of_first, None), (4, *of_first, "0.10")]
    assert got[1] == [(1, None, None, "1e5", None)]
    assert got[11] == [(1, None, None, "2.0", None)]
    assert all(got[i] == [(0, None, None, None, None)] for i in range(2, 11))


def test_places_in_json_texts():
    assert places_in('{"a":[1,"x",{"b ":null}],"a":true}') == {
        ("$", "object"), ("$.a", "list"), ("$.a", "boolean"), ("$.a[]", "number"), ("$.a[]", "string"),
        ("$.a[]", "object"), ("$.a[].b ", "null")}
    assert places_in("9" * 10_000) == {("$", "number")}
    assert len(places_in("[" * 500 + "]" * 500)) == 500
    for bad in (None, "", " ", "NaN", "[1]]", "{} x", "{'a':1}", "﻿1", "01"):
        assert places_in(bad) == {("$", "malformed")}


@pytest.mark.parametrize("name", FOLDERS)
def test_field_inventory_counts_every_message(spark, name):
    folder = data_dir(name)
    records = [m for m in table(folder, "topic_messages") if m["topic"] == "retail_feed_json"] + table(folder, "catalog_messages")
    times = defaultdict(list)
    for m in records:
        for path, kind in places_in(None if m["value"] is None else m["value"].decode()):
            times[m["topic"], path, kind].append(m["timestamp"])
    got = message_jobs.message_field_inventory(spark, folder).withColumns(
        {c: F.unix_micros(c) for c in ("first_seen", "last_seen")}).collect()

    def micros(at):
        return at and round(at.timestamp() * 1_000_000)

    assert {tuple(r) for r in got} == {
        (*place, len(at), micros(min((t for t in at if t), default=None)), micros(max((t for t in at if t), default=None)))
        for place, at in times.items()}
    assert sum(r.messages for r in got if r.path == "$") == len(records)


def test_field_inventory_of_nothing_and_of_missing_times(spark):
    ddl = "topic string, timestamp timestamp, value binary"
    assert field_inventory(spark.createDataFrame([], ddl)).count() == 0
    rows = field_inventory(spark.createDataFrame([(None, None, b"1"), (None, None, b"2")], ddl)).collect()
    assert [tuple(r) for r in rows] == [(None, "$", "number", 2, None, None)]


@pytest.mark.parametrize("name", FOLDERS)
def test_price_outliers_match_plain_python(spark, name):
    rows = {tuple(r[c] for c in FEED_COLUMNS) for r in table(data_dir(name), "feed_rows")
            if reason_of(r) is None}
    prices = defaultdict(list)
    for r in rows:
        prices[r[0]].append(float(r[4]))
    usual = {key: median(p) for key, p in prices.items()}
    expected = {(*r, usual[r[0]]) for r in rows if not usual[r[0]] / 2 <= float(r[4]) <= usual[r[0]] * 2}
    got = [tuple(r) for r in feed_jobs.price_outliers(spark, data_dir(name)).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_usual_price_with_hot_products_and_odd_prices(spark):
    import random

    rng = random.Random(3)
    prices = {"hot": [round(rng.lognormvariate(2, 1), 2) for _ in range(5000)], "one": [-3.0], "two": [-8.0, 2.0],
              "zero": [0.0, 0.0, 5.0, -1.0], "huge": [1.7e308, 1.6e308], "below": [-1.0, -1.001, -70.0, -0.2, -1e-9]}
    df = spark.createDataFrame([(k, p) for k, ps in prices.items() for p in ps], "product_id string, price double").repartition(5)
    got = {r.product_id: r.usual_price for r in usual_prices(df).collect()}
    assert got == pytest.approx({k: 1.65e308 if k == "huge" else median(p) for k, p in prices.items()})
    assert price_outliers(spark.createDataFrame([], ", ".join(f"{c} string" for c in FEED_COLUMNS))).count() == 0


def test_usual_price_leaves_out_missing_products_and_keeps_missing_prices(spark):
    rows = [(None, 1.0), ("a", None), ("a", 2.0), ("b", None), ("b", 3.0), ("b", 4.0), ("c", 5.0), ("c", 5.0)]
    got = usual_prices(spark.createDataFrame(rows, "product_id string, price double")).collect()
    assert {tuple(r) for r in got} == {("a", None), ("b", 3.0), ("c", 5.0)}


def test_usual_price_sends_counts_to_their_band_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # shows which exchanges are shared
    plan = usual_prices(session.createDataFrame([("a", 2.0)], "product_id string, price double"))._jdf.queryExecution().executedPlan()
    exchanges = [line for line in plan.toString().splitlines() if "- Exchange hashpartitioning" in line]
    assert len(exchanges) == 5  # by price, by band, by product, the middle bands back, and the result


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("max_lines", [37, 100_000])
def test_compaction_keeps_every_line_in_few_files(spark, name, max_lines):
    files = defaultdict(list)
    for r in table(data_dir(name), "landed_lines"):
        files[r["file_name"]].append((r["line_no"], r["line"]))
    first = {}
    for file in sorted(files):
        first.setdefault(tuple(sorted(files[file], key=str)), file)
    expected = Counter(line for lines in first for _, line in lines if line)
    got = message_jobs.landed_files_compaction(spark, data_dir(name), max_lines).collect()
    assert Counter(r.line for r in got) == expected
    sizes = Counter(r.file_name for r in got)
    assert max(sizes.values()) <= max_lines and len(sizes) <= 2 * math.ceil(len(got) / max_lines)
    assert not sizes.keys() & files.keys()
