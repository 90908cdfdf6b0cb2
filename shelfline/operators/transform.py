"""Row-wise normalisation of feed columns: flags, quantities, dates, types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.convert import cast_by_name, date_prefix, flag_is_one, flag_label, truncate_to_int
from shelfline.operators.validate import FeedCheckError
from shelfline.schema import CHANNEL_INDICATORS, TYPED_FEED_TYPES


def flag_to_boolean(df: DataFrame, column: str = "promotion_eligibility") -> DataFrame:
    """The flag becomes true iff its number truncates to one, else false."""
    return df.withColumn(column, flag_is_one(column))


def flag_to_label(df: DataFrame, column: str = "promotion_eligibility") -> DataFrame:
    """The flag becomes ``yes`` iff its number truncates to one, else ``no``."""
    return df.withColumn(column, flag_label(column))


def truncate_quantity(df: DataFrame, column: str = "onhand_quantity") -> DataFrame:
    """The quantity becomes INT, truncated toward zero; NULL if unreadable."""
    return df.withColumn(column, truncate_to_int(column))


def add_update_date(df: DataFrame, source: str = "create_date", target: str = "update_date") -> DataFrame:
    """Adds ``update_date`` as a copy of ``create_date``."""
    return df.withColumn(target, F.col(source))


def date_prefix_with_update(df: DataFrame, column: str = "create_date") -> DataFrame:
    """Keeps the first 10 characters of the date text and copies the result
    into ``update_date``."""
    return add_update_date(df.withColumn(column, date_prefix(column)), column)


def normalise_listing(df: DataFrame) -> DataFrame:
    """Quantity as INT, flag as BOOLEAN, date cut to its day, plus
    ``update_date``: one projection, so Catalyst collapses it with its
    neighbours."""
    out = df.withColumns(
        {
            "onhand_quantity": truncate_to_int("onhand_quantity"),
            "promotion_eligibility": flag_is_one("promotion_eligibility"),
            "create_date": date_prefix("create_date"),
        }
    )
    return add_update_date(out)


def cast_columns(df: DataFrame, types: Mapping[str, str] = TYPED_FEED_TYPES) -> DataFrame:
    """Casts columns by a name-to-type map in one projection; a value that
    does not fit becomes NULL and never fails the job."""
    return df.withColumns({c: cast_by_name(c, t) for c, t in types.items() if c in df.columns})


def channel_indicators(df: DataFrame, column: str = "selling_channel") -> DataFrame:
    """Replaces the channel with ``ONLINE``, ``CROSSOVER`` and ``STORE``,
    each true for the row's channel and NULL otherwise, never false."""
    cols = {name: F.when(F.col(column) == F.lit(value), F.lit(True)) for name, value in CHANNEL_INDICATORS.items()}
    return df.withColumns(cols).drop(column)


def bind_record(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Binds a table to a record type by column name, in the record's order.

    A missing column is an error; columns are cast to the record's types
    with the same total conversions as ``cast_columns``.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise FeedCheckError(f"record column(s) missing: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = cast_by_name(c, f.dataType.simpleString()) if isinstance(
                df.schema[f.name].dataType, T.StringType) else c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
