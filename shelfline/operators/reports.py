"""Data-quality and monitoring reports over the feed and its topic.

Every report aggregates with map-side combining before its shuffle, so a
hot product or key costs one partial row per input partition. Top-k lists
rank inside a window whose limit Spark applies before the shuffle as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.convert import number
from shelfline.functions.rules import feed_rules, first_failed
from shelfline.schema import FEED_COLUMNS, KEY_COLUMNS, RULE_COLUMNS


def stage_row_counts(feed: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows at each stage of validation and dedup, one row per stage.

    One shuffle: rows are counted per (key, reason) with map-side combining,
    then a global sum gives every stage at once; each (key, NULL reason)
    group is one distinct valid key.
    """
    keys = list(keys)
    per_key = (
        feed.select(*keys, first_failed(feed_rules()).alias("reason"))
        .groupBy(*keys, "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sums = {"loaded": F.sum("n")}
    for rule in RULE_COLUMNS:
        sums[f"rejected_{rule}"] = F.sum(F.when(F.col("reason") == F.lit(rule), F.col("n")).otherwise(F.lit(0)))
    sums["valid"] = F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(F.lit(0)))
    sums["deduplicated"] = F.count(F.when(F.col("reason").isNull(), F.lit(1)))
    totals = per_key.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(k) for k, e in sums.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in sums)
    return totals.select(F.expr(f"stack({len(sums)}, {stack}) AS (stage, row_count)"))


def top_reject_values(feed: DataFrame, k: int = 10) -> DataFrame:
    """Per rejection reason, the ``k`` most frequent offending values.

    Ranked by count descending, then value ascending by code point with
    NULL first. The value is the failed rule's column text.
    """
    reason = first_failed(feed_rules())
    bad = F.coalesce(*[F.when(reason == F.lit(r), F.col(r)) for r in RULE_COLUMNS])
    counts = (
        feed.select(reason.alias("reason"), bad.alias("bad_value"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason", "bad_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    w = Window.partitionBy("reason").orderBy(F.desc("row_count"), F.asc_nulls_first("bad_value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("reason", "rank", "bad_value", "row_count")
    )


def duplicate_key_report(valid: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys with two or more rows: row count, distinct rows (NULL equal to
    NULL) and the least and greatest create date text."""
    keys = list(keys)
    return (
        valid.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*FEED_COLUMNS)).alias("distinct_rows"),
            F.min("create_date").alias("min_create_date"),
            F.max("create_date").alias("max_create_date"),
        )
        .where(F.col("row_count") >= F.lit(2))
    )


def top_products_by_rows(feed: DataFrame, k: int = 10, column: str = "product_id") -> DataFrame:
    """The ``k`` ids with most rows, NULL ids left out; ties by id ascending."""
    order = [F.desc("row_count"), F.asc(column)]
    top = (
        feed.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(*order)
        .limit(k)
    )
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), column, "row_count")


def channel_inventory_summary(listing: DataFrame) -> DataFrame:
    """Per channel of the current listing: listings, stock on hand, mean
    price and promoted listings."""
    return listing.groupBy("selling_channel").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("onhand_quantity"), F.lit(0)).cast("long").alias("total_onhand"),
        F.avg(number("retail_price")).alias("avg_price"),
        F.count(F.when(F.col("promotion_eligibility"), F.lit(1))).alias("promo_listings"),
    )


def approx_distinct_products(valid: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct product ids per channel (HyperLogLog++)."""
    return valid.groupBy("selling_channel").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("est_products")
    )


def approx_price_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated price quartiles per channel; each value is a price of the
    channel whose rank is within ``n / accuracy`` of the exact rank."""
    q = F.percentile_approx(number("retail_price"), [0.25, 0.5, 0.75], accuracy)
    return valid.groupBy("selling_channel").agg(q.alias("q")).select(
        "selling_channel",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def heavy_products(feed: DataFrame, min_share: float = 0.01, column: str = "product_id") -> DataFrame:
    """Products whose share of all rows is at least ``min_share``.

    Counts are exact: a partial count per input partition, one shuffle of
    those partials, then a filter against the total row count. NULL ids
    count in the total but are not products.
    """
    total = feed.count()
    counts = feed.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.lit(float(max(total, 1)))
    return counts.where(share >= F.lit(min_share)).select(column, share.alias("est_share"))


def topic_partition_coverage(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Per (topic, partition): counts, offset range, missing offsets, late
    messages and first and last timestamps.

    A message is late when an earlier offset of its partition carries a
    later timestamp. The running maximum is a blocked prefix scan: offsets
    are cut into blocks of ``block``; a small table holds each block's
    greatest timestamp and the greatest of all blocks before it, and a
    window inside each block finishes the scan. No task ever holds more
    than one block, however long a partition grows.
    """
    tp = ["topic", "partition"]
    m = messages.select(*tp, "offset", "timestamp").withColumn(
        "__block", F.floor(F.col("offset") / F.lit(block))
    )
    blocks = m.groupBy(*tp, "__block").agg(F.max("timestamp").alias("__block_max"))
    prior = Window.partitionBy(*tp).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*tp, "__block", F.max("__block_max").over(prior).alias("__before"))
    inner = Window.partitionBy(*tp, "__block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (
        m.join(blocks, [*tp, "__block"], "left")
        .withColumn("__seen", F.greatest(F.max("timestamp").over(inner), F.col("__before")))
        .withColumn("__late", F.coalesce(F.col("timestamp") < F.col("__seen"), F.lit(False)))
    )
    return scanned.groupBy(*tp).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + F.lit(1) - F.count(F.lit(1))).alias("missing_offsets"),
        F.count(F.when(F.col("__late"), F.lit(1))).alias("late_messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def rejects_by_file(decoded: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per landed file: its decoded rows, the valid ones and the rejects
    per first failed rule. A file holding a large share of the rows costs
    one partial row per input partition."""
    reason = first_failed(feed_rules())
    counts = {
        "row_count": F.count(F.lit(1)),
        "valid_rows": F.count(F.when(reason.isNull(), F.lit(1))),
    }
    for rule in RULE_COLUMNS:
        counts[f"rejected_{rule}"] = F.count(F.when(reason == F.lit(rule), F.lit(1)))
    return decoded.groupBy(file_col).agg(*[e.alias(k) for k, e in counts.items()])


def conflicting_channel_keys(valid: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys whose valid rows name more than one selling channel, with the
    channels (sorted) and the row count. Before dedup such a key would be
    routed to several channel tables. A key gathers at most as many
    channel values as there are allowed channels."""
    keys = list(keys)
    return (
        valid.groupBy(*keys)
        .agg(F.array_sort(F.collect_set("selling_channel")).alias("channels"), F.count(F.lit(1)).alias("row_count"))
        .where(F.size("channels") > F.lit(1))
    )


def price_changes(valid: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Per key, each valid row whose price differs from the key's previous
    valid row, ordered by create date text and then the other columns, with
    the previous price and the change.

    Exact repeats never change a price and are dropped first. Each key's
    history is cut into days: one window compares rows within a day, another
    compares each day's first row with the last row of the day before. So a
    task holds one listing's day, or one row for each of its days, however
    many rows a listing has."""
    keys = list(keys)
    ranking = ["create_date", *[c for c in FEED_COLUMNS if c not in keys and c != "create_date"]]
    rows = valid.select(*keys, *ranking).distinct().withColumn("__day", F.substring("create_date", 1, 10))
    day = Window.partitionBy(*keys, "__day").orderBy(*[F.col(c).asc_nulls_first() for c in ranking])
    within = rows.select(*keys, "create_date", F.lag("retail_price").over(day).alias("previous_price"), "retail_price")
    # NULLs sort lowest in structs too, so both orders agree.
    days = rows.groupBy(*keys, "__day").agg(
        F.min(F.struct(*ranking)).alias("__first"), F.max(F.struct(*ranking)).alias("__last"))
    history = Window.partitionBy(*keys).orderBy(F.col("__day").asc_nulls_first())
    between = days.select(*keys, F.col("__first.create_date").alias("create_date"),
                          F.lag("__last.retail_price").over(history).alias("previous_price"),
                          F.col("__first.retail_price").alias("retail_price"))
    change = number("retail_price") - number("previous_price")
    return (within.unionByName(between).where(F.col("previous_price").isNotNull())
            .withColumn("price_change", change).where(F.col("price_change") != F.lit(0)))


def usual_prices(prices: DataFrame, key: str = "product_id", price: str = "price") -> DataFrame:
    """The exact median ``usual_price`` of the doubles in ``price`` per ``key``,
    the mean of the middle two if their number is even.

    Prices are counted and ordered within narrow bands, then the bands of a product
    are put in order, so no task sorts all prices of a product."""
    p = F.col(price)
    # Bands are about 1.6 % wide and numbered in the order of their prices, 0 for a price of 0 or none.
    level = F.floor(F.log(F.abs(p)) * 64 + 100_000)  # above 0 for every double
    band = F.coalesce(F.when(p < 0, -level).otherwise(level), F.lit(0))
    counts = prices.select(key, p.alias("price"), band.alias("band")).groupBy(key, "band", "price").agg(F.count("*").alias("n"))
    # The places of a band's prices give its sum too, so counts are dealt out by band once.
    ranked = counts.withColumn("place", F.sum("n").over(Window.partitionBy(key, "band").orderBy("price")))
    of_key = Window.partitionBy(key)
    upto = F.sum("n").over(of_key.orderBy("band"))
    middle = (ranked.groupBy(key, "band").agg(F.max("place").alias("n"))
              .select(key, "band", "n", upto.alias("upto"), F.sum("n").over(of_key).alias("total"))
              .select(key, "band", (F.col("upto") - F.col("n")).alias("before"), "upto",
                      F.expr("(total + 1) div 2").alias("low"), F.expr("total div 2 + 1").alias("high"))
              .where("upto >= low and before < high"))
    ranked = ranked.join(middle, [key, "band"]).withColumn("last", F.col("before") + F.col("place"))
    # Each middle place falls to one price; halves are added, as a sum could overflow.
    halves = [F.max(F.when(F.col(rank).between(F.col("last") - F.col("n") + 1, F.col("last")), F.col("price"))) / 2
              for rank in ("low", "high")]
    return ranked.groupBy(key).agg((halves[0] + halves[1]).alias("usual_price"))


def price_outliers(valid: DataFrame, factor: float = 2.0) -> DataFrame:
    """Distinct valid rows whose price is not within ``factor`` times or one
    ``factor``-th of the product's usual price, which they name."""
    rows = valid.select(*FEED_COLUMNS).distinct()
    price, usual = number("retail_price"), F.col("usual_price")
    return (rows.join(usual_prices(rows.select("product_id", price.alias("price"))), "product_id")
            .where(~price.between(usual / factor, usual * factor)).select(*FEED_COLUMNS, "usual_price"))
