"""Decoding of feed messages and landed envelopes into feed columns.

These work the same on batch and streaming DataFrames: every step is a
row-wise projection or filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.messages import (
    HAS_NUMBER_TOKEN,
    encode_delimited,
    encode_json,
    message_key,
    numbers_as_text,
    restore_number_literal,
    split_delimited,
    top_level,
)
from shelfline.schema import ENVELOPE_SCHEMA, FEED_COLUMNS

_END = "__end"
# A supplier's message: one product and the stores that sell it.
CATALOG_SCHEMA = (
    T.StructType().add("create_date", "string").add("promotion_eligibility", "string")
    .add("product", T.StructType().add("id", "string").add("description", "string"))
    .add("stores", T.ArrayType(T.StringType())))
STORE_SCHEMA = "location_id string, selling_channel string, retail_price string, onhand_quantity string"


def as_text(df: DataFrame, columns: Sequence[str] = ("key", "value")) -> DataFrame:
    """Binary message columns as UTF-8 text; NULL stays NULL."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def json_messages(feed: DataFrame, key_column: str = "product_id") -> DataFrame:
    """One keyed message per feed row: key ``[<id>]`` and the row as a JSON
    object of its non-null columns."""
    return feed.select(message_key(key_column).alias("key"), encode_json(feed.columns).alias("value"))


def delimited_messages(feed: DataFrame, sep: str = ";") -> DataFrame:
    """One keyless message per feed row: the fields joined by ``sep``,
    unquoted and unescaped, NULL written as ``null``."""
    return feed.select(F.lit(None).cast("string").alias("key"), encode_delimited(feed.columns, sep).alias("value"))


def line_messages(lines: DataFrame, line_column: str = "line", key: str | None = "key") -> DataFrame:
    """One message per text line, unchanged, under a constant key. A
    constant key sends every message to one topic partition; ``key=None``
    publishes keyless messages that spread over all partitions."""
    return lines.select(F.lit(key).cast("string").alias("key"), F.col(line_column).alias("value"))


def strict_json(body: Column, schema: T.StructType) -> Column:
    """``body`` parsed as the first item of a list with an end mark after it, so
    that whatever follows an object shows, a closing bracket included."""
    marked = T.StructType([*schema.fields, T.StructField(_END, T.StringType(), True)])
    return F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{_END}":"{_END}"}}]')), T.ArrayType(marked),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def only_item(items: str) -> Column:
    """The object of a column made by ``strict_json``; NULL unless the body was
    exactly one."""
    return F.when((F.size(items) == 2) & (F.get(items, F.lit(1))[_END] == _END), F.get(items, F.lit(0)))


def with_json_fields(
    df: DataFrame, value: str, fields: Sequence[str] = FEED_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Columns ``keep`` plus one text column per top-level JSON field of
    the text column ``value``.

    The body is parsed once: its object is exploded from the parsed list, so a
    filter on the fields tests the rows that come out instead of parsing the
    body again for each test. A number field
    comes back from the parser in canonical form (``10000000000.0`` as
    ``1.0E10``), so when the body holds an unquoted number the literal is
    taken from the source text instead. Absent fields, JSON nulls and
    empty, null or malformed bodies give NULL.
    """
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    body = F.col(value)
    has_number = body.rlike(HAS_NUMBER_TOKEN)
    staged = df.select(
        *keep,
        F.when(has_number, top_level(body)).alias("__flat"),
        strict_json(body, schema).alias("__json"),
        has_number.alias("__has_number"),
    )
    objects = staged.select(*keep, "__flat", "__has_number", F.explode_outer(F.array(only_item("__json"))).alias("__object"))
    return objects.select(
        *keep,
        *[restore_number_literal(F.col("__flat"), F.col("__object")[f], f, F.col("__has_number")).alias(f)
          for f in fields],
    )


def decode_json_messages(messages: DataFrame, fields: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Message key as text plus one text column per feed field of the
    JSON body; absent fields and empty, null or malformed bodies give NULL."""
    texts = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("__value"))
    return with_json_fields(texts, "__value", fields, keep=["key"])


def decode_json_paths(messages: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Named JSON fields of the body as text, also fields outside the feed's
    schema.

    Top-level names are read together in one parse; a dotted path such as
    ``meta.source`` is read with ``get_json_object``. Columns are named after
    the paths.
    """
    tops = list(dict.fromkeys(p.partition(".")[0] for p in paths))
    rows = with_json_fields(messages.select(F.col("value").cast("string").alias("__value")), "__value", tops, keep=["__value"])

    def field(path: str) -> Column:
        top, nested, _ = path.partition(".")
        return F.when(F.col(top).isNotNull(), F.get_json_object("__value", f"$.{path}")) if nested else F.col(top)

    return rows.select(*(field(p).alias(p) for p in paths))


def decode_catalog_messages(messages: DataFrame) -> DataFrame:
    """Suppliers' nested product messages as feed rows, one per store:
    ``topic``, ``partition``, ``offset``, ``store_no`` (from 1) and the eight
    feed columns as text, numbers as written.

    A message that is no JSON object or lists no store gives one row with
    ``store_no`` 0 and no feed values. An item of ``stores`` that is no object
    is a store without values."""
    place = ["topic", "partition", "offset"]
    parsed = messages.select(*place, strict_json(numbers_as_text(F.col("value").cast("string")), CATALOG_SCHEMA).alias("__m"))
    stores = parsed.select(*place, only_item("__m").alias("__m")).select(
        *place, "__m", F.posexplode_outer("__m.stores").alias("__at", "__text"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    rows = stores.select(*place, "__m", "__at", F.from_json("__text", STORE_SCHEMA, strict).alias("__s"))
    whole = {"product_id": "product.id", "prod_description": "product.description",
             "create_date": "create_date", "promotion_eligibility": "promotion_eligibility"}
    # Without a store the message's own values do not count either.
    return rows.select(*place, F.coalesce(F.col("__at") + 1, F.lit(0)).alias("store_no"), *(
        F.when(F.col("__at").isNotNull(), F.col(f"__m.{whole[c]}") if c in whole else F.col(f"__s.{c}")).alias(c)
        for c in FEED_COLUMNS))


def decode_delimited_messages(messages: DataFrame, sep: str = ";") -> DataFrame:
    """Feed columns of delimited bodies by position; NULL bodies are skipped."""
    value = F.col("value").cast("string")
    return messages.where(F.col("value").isNotNull()).select(*split_delimited(value, FEED_COLUMNS, sep))


def envelopes(lines: DataFrame, line_column: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Columns ``keep``, ``key`` and ``__value`` of each non-empty line that
    holds an envelope ``{key, value}``; NULLs for a malformed one."""
    staged = lines.where(F.col(line_column) != F.lit("")).select(
        *keep, strict_json(F.col(line_column), ENVELOPE_SCHEMA).alias("__e"))
    return staged.select(*keep, only_item("__e")["key"].alias("key"), only_item("__e")["value"].alias("__value"))


def decode_envelope_lines(lines: DataFrame, line_column: str = "line", keep: Sequence[str] = ("key",)) -> DataFrame:
    """Landed JSON-lines envelopes ``{key, value}`` into the key, or other
    columns to ``keep``, and the feed columns of the value's JSON text. Empty
    lines give nothing; a malformed line or a missing value gives NULLs."""
    return with_json_fields(envelopes(lines, line_column, [c for c in keep if c != "key"]), "__value", FEED_COLUMNS, keep=keep)


def read_landed_envelopes(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Landed JSON-lines files (a file, a folder or a glob, or a list of
    them) as the envelope key and the feed columns of its value."""
    return decode_envelope_lines(spark.read.text(paths if isinstance(paths, str) else list(paths)), "value")
