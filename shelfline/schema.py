"""Column names, schemas and fixed values of the retail product feed.

The feed is a flat table of eight nullable strings. Values stay text until
after validation so that a rejected row shows exactly what arrived.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight feed columns, in the order a positional CSV gives them.
FEED_COLUMNS: list[str] = [
    "product_id",
    "location_id",
    "selling_channel",
    "prod_description",
    "retail_price",
    "onhand_quantity",
    "create_date",
    "promotion_eligibility",
]

# Business key of a listing: one product at one store location.
KEY_COLUMNS: list[str] = ["product_id", "location_id"]

# Allowed selling channels, matched exactly (case and spaces count).
CHANNELS: list[str] = ["Online Only", "Store Only", "Cross Over"]

# Output table of each valid channel.
CHANNEL_TABLES: dict[str, str] = {
    "Online Only": "online_products",
    "Store Only": "store_products",
    "Cross Over": "crossover_products",
}

# Indicator column of each valid channel in the typed wide table.
CHANNEL_INDICATORS: dict[str, str] = {
    "ONLINE": "Online Only",
    "CROSSOVER": "Cross Over",
    "STORE": "Store Only",
}

# Reason names, in the order the rules are applied.
RULE_COLUMNS: list[str] = ["selling_channel", "retail_price", "product_id"]

# Error table of each rule when rejects go to one table per rule.
RULE_TABLES: dict[str, str] = {
    "selling_channel": "error_selling_channel",
    "retail_price": "error_retail_price",
    "product_id": "error_product_id",
}

ERROR_TABLE = "error_table"
AUDIT_TABLE = "audit_table"
VALID_TABLE = "valid_rows"

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])
FEED_DDL = ", ".join(f"{c} STRING" for c in FEED_COLUMNS)

# A landed message: the key and the JSON text of one feed row.
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType(), True), T.StructField("value", T.StringType(), True)]
)

# Records as a topic reader delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The person record of the people CSV.
PERSON_COLUMNS: list[str] = ["firstName", "lastName", "country", "age"]
PERSON_SCHEMA = T.StructType(
    [
        T.StructField("firstName", T.StringType(), True),
        T.StructField("lastName", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
    ]
)

# Default types of the typed feed: ids as INT, amounts as FLOAT, the date
# as DATE and the promotion flag as BOOLEAN.
TYPED_FEED_TYPES: dict[str, str] = {
    "product_id": "int",
    "location_id": "int",
    "retail_price": "float",
    "onhand_quantity": "float",
    "create_date": "date",
    "promotion_eligibility": "boolean",
}
