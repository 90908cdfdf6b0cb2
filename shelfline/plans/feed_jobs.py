"""Runnable jobs over the feed table, each taking (spark, folder).

``folder`` holds the feed's Parquet tables by name (``feed_rows.parquet``
and so on). Each job returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.rules import channel_ok, decimal_fit_id_ok, fixed_digit_id_ok, price_ok
from shelfline.operators import reports
from shelfline.operators.dedup import dedup_by_key as _dedup_by_key
from shelfline.operators.dedup import latest_per_key as _latest_per_key
from shelfline.operators.history import daily_stock, listing_versions
from shelfline.operators.transform import (
    cast_columns,
    channel_indicators as _channel_indicators,
    date_prefix_with_update,
    flag_to_boolean as _flag_to_boolean,
    flag_to_label as _flag_to_label,
    normalise_listing,
    truncate_quantity,
)
from shelfline.operators.validate import annotate_errors as _annotate_errors
from shelfline.operators.validate import classify, sql_view_filter as _sql_view_filter
from shelfline.operators.validate import union_id_rejects as _union_id_rejects
from shelfline.operators.validate import valid_rows
from shelfline.schema import CHANNELS, FEED_COLUMNS
from shelfline.sources.tables import read_feed, read_table


def current_listing(feed: DataFrame) -> DataFrame:
    """The current valid listing of each product at each location.

    Validate, keep the latest valid row per (product_id, location_id) by the
    full create date text, then normalise types. One shuffle, on the key.
    """
    return normalise_listing(_latest_per_key(valid_rows(feed)))


def current_valid_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Current valid listing of the feed table in ``folder``."""
    return current_listing(read_feed(spark, folder))


def quarantine_with_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with the first rule it fails, NULL when valid."""
    return classify(read_feed(spark, folder))


def annotate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with one audit column per independently tested rule."""
    return _annotate_errors(read_feed(spark, folder))


def rule_allowed_channel(spark: SparkSession, folder: str, allowed: Sequence[str] = CHANNELS) -> DataFrame:
    """Every feed row with ``channel_ok``: the channel is an ``allowed`` value."""
    return read_feed(spark, folder).withColumn("channel_ok", channel_ok(allowed=allowed))


def rule_nonzero_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with ``price_ok``: a finite, non-zero price."""
    return read_feed(spark, folder).withColumn("price_ok", price_ok())


def rule_fixed_digit_id(spark: SparkSession, folder: str, width: int = 8) -> DataFrame:
    """Every feed row with ``id_ok``: the id is exactly ``width`` ASCII digits."""
    return read_feed(spark, folder).withColumn("id_ok", fixed_digit_id_ok(width=width))


def rule_decimal_fit_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with ``id_ok``: the id fits a DECIMAL(8,0)."""
    return read_feed(spark, folder).withColumn("id_ok", decimal_fit_id_ok())


def sql_view_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with a valid id, kept through SQL text over a view. The
    view name is unique to the call, so concurrent jobs never share one."""
    return _sql_view_filter(spark, read_feed(spark, folder), view=f"feed_rows_{uuid.uuid4().hex[:12]}")


def union_id_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Wrong-length and non-numeric id rejects, concatenated."""
    return _union_id_rejects(read_feed(spark, folder))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (product_id, location_id), chosen repeatably."""
    return _dedup_by_key(read_feed(spark, folder))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest row per (product_id, location_id) by create date text."""
    return _latest_per_key(read_feed(spark, folder))


def flag_to_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with the promotion flag as BOOLEAN."""
    return _flag_to_boolean(read_feed(spark, folder))


def flag_to_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with the promotion flag as ``yes`` or ``no``."""
    return _flag_to_label(read_feed(spark, folder))


def truncate_quantity_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with the quantity truncated to INT."""
    return truncate_quantity(read_feed(spark, folder))


def date_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with the date cut to its day, copied to update_date."""
    return date_prefix_with_update(read_feed(spark, folder))


def cast_columns_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row cast to the typed feed's types."""
    return cast_columns(read_feed(spark, folder))


def channel_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with one indicator column per channel."""
    return _channel_indicators(read_feed(spark, folder))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each validation and dedup stage of the feed."""
    return reports.stage_row_counts(read_feed(spark, folder))


def top_reject_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent offending values per rejection reason."""
    return reports.top_reject_values(read_feed(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys repeated among valid feed rows."""
    return reports.duplicate_key_report(valid_rows(read_feed(spark, folder)))


def top_products_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product ids with most feed rows."""
    return reports.top_products_by_rows(read_feed(spark, folder))


def channel_inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, stock, mean price and promotions per channel of the
    current valid listing."""
    return reports.channel_inventory_summary(current_listing(read_feed(spark, folder)))


def approx_distinct_products_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products per channel among valid rows."""
    return reports.approx_distinct_products(valid_rows(read_feed(spark, folder)))


def approx_price_quantiles_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated price quartiles per channel among valid rows."""
    return reports.approx_price_quantiles(valid_rows(read_feed(spark, folder)))


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products carrying at least one percent of all feed rows."""
    return reports.heavy_products(read_feed(spark, folder))


def sampled(place: Column, kept: int) -> Column:
    """True for ``kept`` of the 2**64 values of a hash."""
    return F.lit(kept > 0) & (place <= F.lit(max(kept, 1) - 1 - 2**63))


def sample_feed_rows(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded sample of feed rows: those whose file, place in it and seed
    hash into ``fraction`` of the range, however the files are split."""
    feed, kept = read_table(spark, folder, "feed_rows"), int(fraction * 2**64)
    return feed.where(sampled(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), kept)).select(*FEED_COLUMNS)


def limit_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any ``n`` feed rows, to publish or preview a stage."""
    return read_feed(spark, folder).limit(n)


def conflicting_channel_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys whose valid feed rows disagree on the selling channel."""
    return reports.conflicting_channel_keys(valid_rows(read_feed(spark, folder)))


def price_changes_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes of each listing over its valid feed rows."""
    return reports.price_changes(valid_rows(read_feed(spark, folder)))


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each valid listing, with the dates it held."""
    return listing_versions(valid_rows(read_feed(spark, folder)))


def daily_channel_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and stock on hand per channel, day by day."""
    return daily_stock(valid_rows(read_feed(spark, folder)))


def price_outliers(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Valid feed rows priced far from what the product usually costs, such as
    by a slipped decimal point."""
    return reports.price_outliers(valid_rows(read_feed(spark, folder)), factor)
