"""Laws of the operators on small made-up rows, including odd ones: every
row valid or rejected exactly once, routes disjoint and complete, dedup
idempotent and independent of partitioning, decoding undoes encoding, and
plan shapes (no shuffle in validation, one in dedup, no Python UDF)."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfline.operators.compare import except_distinct, multiset_diff
from shelfline.operators.dedup import dedup_by_key, latest_per_key
from shelfline.operators.validate import channel_target, classify, valid_rows
from shelfline.plans.feed_jobs import current_listing
from shelfline.schema import FEED_COLUMNS, FEED_SCHEMA
from shelfline.sources.messages import decode_json_messages, json_messages
from tests.conftest import rows_of

# Made-up field values: valid ones next to the odd ones the feed carries.
IDS = ["40718255", "00918273", "4071", "407182559", "-4071825", "4071.825", "KQZ", " 40718255", "40718255\n",
       "４０７１８２５５", "", None]
CHANNELS = ["Online Only", "Store Only", "Cross Over", "online only", "Cross  Over", " Store Only", "null", "", None]
PRICES = ["34.95", "-5.00", "0", "0.0", "", "n/a", "NaN", "Infinity", "1e3", "12,50", "$19.99", " 3.5 ", "1e400", None]
TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "b, \"q\"", "line\nbreak", "Ümit ø", "x;y"]))
ROWS = st.lists(
    st.tuples(
        st.sampled_from(IDS), st.sampled_from(["603", "615", "", None]), st.sampled_from(CHANNELS), TEXT,
        st.sampled_from(PRICES), st.sampled_from(["12.25", "-3.2", "abc", "1e10", "7.", None]),
        st.sampled_from(["2024-02-09-17", "2024-02-10-17", "2024-02-09-21", "11", None]),
        st.sampled_from(["1", "0", "2", "1.0", " 1", "yes", None]),
    ),
    min_size=0,
    max_size=25,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_every_row_is_valid_or_rejected_exactly_once(spark, rows):
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    classified = classify(df).collect()
    assert len(classified) == len(rows)
    valid = Counter(tuple(r)[:8] for r in classified if r["reason"] is None)
    rejected = Counter(tuple(r)[:8] for r in classified if r["reason"] is not None)
    assert valid + rejected == Counter(rows)
    assert valid == rows_of(valid_rows(df))


@SETTINGS
@given(rows=ROWS)
def test_routes_are_disjoint_and_complete(spark, rows):
    df = valid_rows(spark.createDataFrame(rows, FEED_SCHEMA)).withColumn("target", channel_target())
    out = df.collect()
    assert all(r["target"] is not None for r in out)
    assert Counter(tuple(r)[:8] for r in out) == rows_of(valid_rows(spark.createDataFrame(rows, FEED_SCHEMA)))


@SETTINGS
@given(rows=ROWS)
def test_dedup_is_idempotent_and_partition_free(spark, rows):
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    once = rows_of(dedup_by_key(df))
    assert rows_of(dedup_by_key(dedup_by_key(df))) == once
    assert rows_of(dedup_by_key(df.repartition(3))) == once
    assert rows_of(latest_per_key(df.repartition(5))) == rows_of(latest_per_key(df.coalesce(1)))
    keys = {(r[0], r[1]) for r in rows}
    assert len(once) == len(keys) and sum(once.values()) == len(keys)


@SETTINGS
@given(rows=ROWS)
def test_decoding_undoes_encoding(spark, rows):
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    decoded = decode_json_messages(json_messages(df)).select(*FEED_COLUMNS)
    assert rows_of(decoded) == Counter(rows)
    assert multiset_diff(df, decoded).count() == 0


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_except_and_diff_match_multiset_arithmetic(spark, left, right):
    a, b = spark.createDataFrame(left, FEED_SCHEMA), spark.createDataFrame(right, FEED_SCHEMA)
    assert rows_of(except_distinct(a, b)) == Counter(set(left) - set(right))
    ca, cb = Counter(left), Counter(right)
    expected = Counter()
    for row, n in (ca - cb).items():
        expected[row + ("only_a",)] = n
    for row, n in (cb - ca).items():
        expected[row + ("only_b",)] = n
    assert rows_of(multiset_diff(a, b)) == expected


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_plan_shapes(spark, tmp_path):
    rows = [("40718255", "603", "Cross Over", "a", "1.0", "2", "2024-02-09-17", "1")] * 3
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        validation = _plan(classify(feed))
        listing = _plan(current_listing(feed))
        pruned = _plan(valid_rows(feed).select("product_id"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Exchange" not in validation
    assert listing.count("Exchange") == 1
    # The survivor is chosen partly before the shuffle, so a hot key sends
    # one row per input partition.
    assert listing.index("partial_max") > listing.index("Exchange")
    for plan in (validation, listing):
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in pruned
    assert "onhand_quantity" not in pruned.split("ReadSchema")[1].split("\n")[0]


def test_spread_follows_its_setting(spark):
    from shelfline.sources.tables import DECODE_CONF, spread

    df = spark.range(100)
    assert spread(df) is df
    spark.conf.set(DECODE_CONF, "5")
    try:
        assert spread(df).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(DECODE_CONF)



@SETTINGS
@given(rows=ROWS)
def test_single_pass_routing_equals_two_branches(spark, rows):
    from shelfline.operators.dedup import dedup_valid_keep_rejects

    classified = classify(spark.createDataFrame(rows, FEED_SCHEMA))
    one_pass = rows_of(dedup_valid_keep_rejects(classified))
    rejects = rows_of(classified.where("reason IS NOT NULL"))
    survivors = rows_of(dedup_by_key(classified.where("reason IS NULL").drop("reason")))
    expected = rejects + Counter({r + (None,): n for r, n in survivors.items()})
    assert one_pass == expected
