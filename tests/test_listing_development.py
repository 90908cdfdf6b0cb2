"""Histories, daily stock, consolidation, repairs and channel tables, each
against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from shelfline.operators.history import daily_stock, listing_versions
from shelfline.operators.validate import FeedCheckError
from shelfline.plans import feed_jobs, message_jobs, sink_jobs
from shelfline.schema import CHANNEL_TABLES, FEED_SCHEMA
from shelfline.sources.topic import file_topic
from tests import brute
from tests.conftest import data_dir, rows_of

FOLDERS = ["odd", "sf0.001"]


def by_key(rows) -> dict:
    keys = defaultdict(list)
    for row in rows:
        if brute.reason(row) is None:
            keys[row[:2]].append(row)
    return keys


def expected_versions(rows) -> Counter:
    out = []
    for key, own in by_key(rows).items():
        dated = {row[6]: row for row in sorted(own, key=brute.rank)}  # the greatest of each date stays
        starts = []
        for row in dated.values():
            if not starts or (*starts[-1][:6], starts[-1][7]) != (*row[:6], row[7]):
                starts.append(row)
        for i, row in enumerate(starts):
            later = starts[i + 1][6] if i + 1 < len(starts) else None
            out.append((*key, i + 1, *row[2:6], next(iter(dated)), row[7], row[6], later))
    return Counter(out)


def expected_stock(rows) -> Counter:
    def day(text):
        found = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})-([01][0-9]|2[0-3])", text or "", re.ASCII)
        try:
            return date(*map(int, found.groups()[:3])) if found else None
        except ValueError:
            return None

    def stock(text):
        value = brute.number(text)
        return int(value) if value is not None and -2**31 - 1 < value < 2**31 else 0

    keys = [sorted((r for r in own if day(r[6])), key=brute.rank) for own in by_key(rows).values()]
    out = {}
    for d in sorted({day(r[6]) for own in keys for r in own}):
        for c in brute.CHANNELS:
            out[d, c] = [0, 0]
        for own in keys:
            if until := [r for r in own if day(r[6]) <= d]:
                out[d, until[-1][2]][0] += 1
                out[d, until[-1][2]][1] += stock(until[-1][5])
    return Counter((d.isoformat(), c, *counts) for (d, c), counts in out.items())


def busy_listing() -> list[tuple]:
    """One listing with a third of the rows, which changes within and between
    days, back and forth, and has rows without a date."""
    rows = [("30000001", "5", brute.CHANNELS[i // 7 % 3], "rug", f"{i // 4 % 3 + 1}.0", str(i % 5 // 4), f"2023-0{i % 9 + 1}-{i % 4 + 10}-{i % 24:02}", None)
            for i in range(200)]
    rows += [(f"3000{i:04}", None, brute.CHANNELS[i % 3], None, "2", "1.9", f"2023-02-{i % 30 + 1:02}-07", "1") for i in range(200)]
    return rows + [("30000001", "5", "Store Only", "rug", "1.0", "x", None, None), ("30000001", "5", "Store Only", "rug", "1.0", "x", "", None)] + rows[:50]


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_and_daily_stock(spark, folder):
    rows = brute.feed_rows(data_dir(folder))
    assert rows_of(feed_jobs.listing_history(spark, data_dir(folder))) == expected_versions(rows)
    assert rows_of(feed_jobs.daily_channel_stock(spark, data_dir(folder))) == expected_stock(rows)


def test_history_of_a_busy_listing(spark):
    rows = busy_listing()
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    assert rows_of(listing_versions(feed)) == expected_versions(rows)
    assert rows_of(daily_stock(feed)) == expected_stock(rows)
    assert listing_versions(feed.limit(0)).count() == daily_stock(feed.limit(0)).count() == 0


def test_history_deals_out_rows_once_for_windows_and_join(spark):
    # Each branch: rows by date, then by day; the days go to their listing and back.
    plan = listing_versions(spark.createDataFrame(busy_listing(), FEED_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1
    assert plan.count("Exchange hashpartitioning") == 2 + 4


@pytest.mark.parametrize("name", FOLDERS)
def test_consolidated_listing(spark, name):
    folder = data_dir(name)
    messages = [(m["topic"], brute.decode_bytes(m["value"])) for m in brute.table(folder, "topic_messages")]

    def split(body):
        parts = [None if p in ("", "null") else p for p in body.split(";")]
        return tuple((parts + [None] * 8)[:8])

    sources = [
        brute.feed_rows(folder), [brute.csv_fields(r["line"]) for r in brute.table(folder, "feed_lines") if r["line"]],
        brute.landed_rows(folder, with_key=False), brute.topic_rows(folder, with_key=False),
        [split(body) for topic, body in messages if topic == "retail_feed_semicolon" and body is not None],
        [brute.csv_fields(body) for topic, body in messages if topic == "retail_feed_lines" and body]]
    best, seen = {}, defaultdict(set)
    for i, rows in enumerate(sources):
        for key, own in by_key(rows).items():
            best[key] = max([*own, *([best[key]] if key in best else [])], key=brute.rank)
            seen[key].add(i)
    expected = Counter((*row, len(seen[key])) for key, row in best.items())
    assert rows_of(message_jobs.consolidated_listing(spark, folder)) == expected


def repaired(row: tuple) -> tuple:
    def ends(text):
        return None if text is None else text.strip(" \t\n\r")

    spelled = re.sub("[ \t\n\r]+", " ", ends(row[2]) or "")
    fitting = [c for c in brute.CHANNELS if spelled.isascii() and spelled.lower() == c.lower()]
    return (ends(row[0]), row[1], *(fitting or [row[2]]), *row[3:])


@pytest.mark.parametrize("folder", FOLDERS)
def test_repairs_release_what_then_passes(spark, folder):
    expected = Counter()
    for row in brute.feed_rows(data_dir(folder)):
        if first := brute.reason(row):
            still = brute.reason(repaired(row))
            expected[(*(row if still else repaired(row)), first, still)] += 1
    assert any(row[-1] is None for row in expected)
    assert rows_of(sink_jobs.repair_rejects(spark, data_dir(folder))) == expected


def test_channel_tables_are_replaced_and_rejects_kept(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/shop'")
    row = ("50000001", "1", "Online Only", "vase", "3.5", None, "2024-02-02-02", "")
    older, other, bad = (*row[:6], "2024-02-01-02", "1"), ("50000002", None, "Cross Over", *row[3:]), ("5", *row[1:])

    def load(rows, name):
        return rows_of(sink_jobs.load_channel_tables(spark, spark.createDataFrame(rows, FEED_SCHEMA),
                                                     file_topic(name, str(tmp_path / name)), "shop"))

    reject = (*bad, "product_id", "error_table")
    assert load([row, older, other, bad, bad], "first") == Counter(
        [(*row, None, "online_products"), (*other, None, "crossover_products"), reject, reject])
    assert load([other, bad], "second") == Counter([(*other, None, "crossover_products"), reject, reject, reject])
    assert all(spark.catalog.tableExists(f"shop.{name}") for name in CHANNEL_TABLES.values())
    with pytest.raises(FeedCheckError):
        load([], "third")


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_feed_reaches_its_tables(spark, folder):
    rows = [brute.csv_fields(r["line"]) for r in brute.table(data_dir(folder), "feed_lines") if r["line"]]
    expected = Counter((*r, brute.reason(r), "error_table") for r in rows if brute.reason(r))
    for own in by_key(rows).values():
        best = max(own, key=brute.rank)
        expected[(*best, None, CHANNEL_TABLES[best[2]])] += 1
    assert rows_of(sink_jobs.csv_feed_to_channel_tables(spark, data_dir(folder))) == expected
