"""Validation, quarantine and audit of feed rows.

All of these are narrow transformations: they add or test columns row by
row and never shuffle, so they run inside one whole-stage-codegen span
right after the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.rules import all_pass, feed_rules, first_failed
from shelfline.schema import CHANNEL_TABLES, CHANNELS, FEED_COLUMNS, RULE_TABLES


class FeedCheckError(ValueError):
    """Raised when an input fails a structural check (no rows, missing column)."""


def classify(
    df: DataFrame,
    reason_col: str = "reason",
    rules: Sequence[tuple[str, Column]] | None = None,
) -> DataFrame:
    """Every row with the name of the first rule it fails, NULL when valid.

    Rules run in the order channel, price, id unless given otherwise.
    Valid plus rejected rows equal the input as multisets.
    """
    rules = rules if rules is not None else feed_rules()
    return df.withColumn(reason_col, first_failed(rules))


def valid_rows(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows that pass every rule, repeats kept. The default rules are used
    in their bare form, so the channel test and the not-null tests reach
    the scan as pushed filters."""
    rules = rules if rules is not None else feed_rules(total=False)
    return df.where(all_pass(rules))


def annotate_errors(df: DataFrame, allowed: Sequence[str] = CHANNELS) -> DataFrame:
    """Every row plus one audit column per rule, each rule tested on its own.

    ``error_<column>`` holds ``''`` when the rule passes and the tested value
    when it fails (NULL if the value was NULL).
    """
    cols = {}
    for reason, predicate in feed_rules(allowed=allowed):
        cols[f"error_{reason}"] = F.when(predicate, F.lit("")).otherwise(F.col(reason))
    return df.withColumns(cols)


def rule_target(reason: Column) -> Column:
    """Error table of a reject: one table per failed rule."""
    expr = None
    for rule, table in RULE_TABLES.items():
        expr = (F.when(reason == F.lit(rule), F.lit(table)) if expr is None
                else expr.when(reason == F.lit(rule), F.lit(table)))
    return expr


def channel_target(channel: Column | None = None) -> Column:
    """Output table of a valid row, by its selling channel."""
    channel = channel if channel is not None else F.col("selling_channel")
    expr = None
    for value, table in CHANNEL_TABLES.items():
        expr = (F.when(channel == F.lit(value), F.lit(table)) if expr is None
                else expr.when(channel == F.lit(value), F.lit(table)))
    return expr


def union_id_rejects(df: DataFrame, column: str = "product_id", width: int = 8) -> DataFrame:
    """Wrong-length and non-numeric id rejects, concatenated with repeats.

    ``check`` is ``length`` for a non-NULL id that is not ``width``
    characters long and ``numeric`` for a NULL or empty id or one holding a
    character other than an ASCII digit. A row failing both appears twice.
    The input is scanned once: each row yields 0, 1 or 2 copies.
    """
    c = F.col(column)
    length_bad = c.isNotNull() & (F.length(c) != F.lit(width))
    numeric_bad = c.isNull() | (c == F.lit("")) | c.rlike("[^0-9]")
    checks = F.array(
        F.when(length_bad, F.lit("length")),
        F.when(numeric_bad, F.lit("numeric")),
    )
    return (
        df.withColumn("check", F.explode(checks))
        .where(F.col("check").isNotNull())
    )


def require_rows_and_columns(df: DataFrame, required: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise when it lacks a column or a row.

    The column test is free; the row test runs one short job that stops at
    the first row it finds.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise FeedCheckError(f"input lacks required column(s): {', '.join(missing)}")
    if df.isEmpty():
        raise FeedCheckError("input has no rows")
    return df


def sql_view_filter(
    spark: SparkSession, df: DataFrame, view: str = "feed", column: str = "product_id", width: int = 8
) -> DataFrame:
    """Register ``df`` as a temporary view and keep, through SQL text, the
    rows whose id is exactly ``width`` ASCII digits."""
    df.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT * FROM `{view}` WHERE coalesce(`{column}` RLIKE '\\\\A[0-9]{{{width}}}\\\\z', false)"
    )
