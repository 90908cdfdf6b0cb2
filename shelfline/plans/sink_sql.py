"""SQL stating the expected results of the jobs of ``sink_jobs``, in DuckDB's dialect.

Constants over the feed tables state what a job reads back from its sinks.
Jobs that consume the JSON topic or the landed files are stated over the
views ``topic_feed_rows`` and ``landed_feed_rows``: the eight feed columns
of each decoded message or landed line, which tests build with an
independent decoder.
"""

from __future__ import annotations

from shelfline.plans.feed_sql import (
    CHANNEL_OK,
    COLS,
    DECIMAL_ID_OK,
    DEDUP_ORDER,
    ID_OK,
    PRICE_OK,
    LATEST_ORDER,
    REASON,
    VALID,
    flag_sql,
    int_sql,
    num_sql,
)

_TARGET_BY_CHANNEL = ("CASE selling_channel WHEN 'Online Only' THEN 'online_products' "
                      "WHEN 'Store Only' THEN 'store_products' ELSE 'crossover_products' END")
_TARGET_BY_RULE = ("CASE reason WHEN 'selling_channel' THEN 'error_selling_channel' "
                   "WHEN 'retail_price' THEN 'error_retail_price' ELSE 'error_product_id' END")


def _rejects(source: str) -> str:
    return f"SELECT {COLS}, reason FROM (SELECT *, {REASON} AS reason FROM {source}) WHERE reason IS NOT NULL"


def _dedup(relation: str, order: str = DEDUP_ORDER) -> str:
    return (f"SELECT {COLS} FROM ({relation}) "
            f"QUALIFY row_number() OVER (PARTITION BY product_id, location_id ORDER BY {order}) = 1")


QUARANTINE_PER_RULE_SQL = f"""
SELECT {COLS}, {_TARGET_BY_RULE} AS target FROM ({_rejects('feed_rows')})
"""

ROUTE_BY_CHANNEL_SQL = f"SELECT {COLS}, {_TARGET_BY_CHANNEL} AS target FROM feed_rows WHERE {VALID}"

VALIDATE_ROUTE_CHANNELS_SQL = f"""
SELECT {COLS}, reason, 'error_table' AS target FROM ({_rejects('feed_rows')})
UNION ALL
SELECT {COLS}, CAST(NULL AS VARCHAR) AS reason, {_TARGET_BY_CHANNEL} AS target
FROM ({_dedup(f'SELECT * FROM feed_rows WHERE {VALID}')})
"""

JDBC_APPEND_REJECTS_SQL = f"""
{_rejects('feed_rows')}
UNION ALL
{_rejects('feed_rows')}
"""

CHANNEL_PARTITIONED_FILES_SQL = _dedup(f"SELECT * FROM feed_rows WHERE {VALID}")

JDBC_ROUNDTRIP_SQL = f"SELECT {COLS} FROM listing_snapshot"

LISTING_BACKFILL_UPDATE_DATE_SQL = f"SELECT {COLS}, create_date AS update_date FROM listing_snapshot"

_LABELLED_SOURCE = f"""
SELECT product_id, location_id, selling_channel, prod_description, retail_price, onhand_quantity, create_date,
       CASE WHEN {flag_sql('promotion_eligibility')} THEN 'yes' ELSE 'no' END AS promotion_eligibility
FROM feed_rows WHERE {VALID}
"""

UPSERT_LISTING_BY_KEY_SQL = _dedup(
    f"SELECT {COLS} FROM listing_snapshot UNION ALL {_LABELLED_SOURCE}", LATEST_ORDER
)

LISTING_CHANGES_SQL = f"""
WITH after AS ({UPSERT_LISTING_BY_KEY_SQL})
SELECT a.product_id, a.location_id,
       CASE WHEN b.present IS NULL THEN 'insert'
            WHEN a.selling_channel IS NOT DISTINCT FROM b.selling_channel
             AND a.prod_description IS NOT DISTINCT FROM b.prod_description
             AND a.retail_price IS NOT DISTINCT FROM b.retail_price
             AND a.onhand_quantity IS NOT DISTINCT FROM b.onhand_quantity
             AND a.create_date IS NOT DISTINCT FROM b.create_date
             AND a.promotion_eligibility IS NOT DISTINCT FROM b.promotion_eligibility THEN 'unchanged'
            ELSE 'update' END AS change,
       b.create_date AS old_create_date, a.create_date AS new_create_date
FROM after a
LEFT JOIN (SELECT *, true AS present FROM listing_snapshot) b
  ON a.product_id IS NOT DISTINCT FROM b.product_id AND a.location_id IS NOT DISTINCT FROM b.location_id
"""

DEDUP_THEN_VALIDATE_NORMALISE_SQL = f"""
SELECT product_id, location_id, selling_channel, prod_description, retail_price,
       {int_sql('onhand_quantity')} AS onhand_quantity, substr(create_date, 1, 10) AS create_date,
       {flag_sql('promotion_eligibility')} AS promotion_eligibility, substr(create_date, 1, 10) AS update_date,
       {_TARGET_BY_CHANNEL} AS target
FROM ({_dedup('SELECT * FROM topic_feed_rows')}) WHERE {VALID}
"""

VALIDATE_FLAG_ROUTE_SQL = f"""
SELECT product_id, location_id, selling_channel, prod_description, retail_price, onhand_quantity, create_date,
       {flag_sql('promotion_eligibility')} AS promotion_eligibility, {_TARGET_BY_CHANNEL} AS target
FROM topic_feed_rows WHERE {VALID}
"""

_TYPED_VALID = f"({CHANNEL_OK} AND {PRICE_OK} AND {DECIMAL_ID_OK})"


def _float(x: str) -> str:
    d = num_sql(x)
    return f"(CASE WHEN isfinite({d}) AND abs({d}) <= 3.4028234663852886e38 THEN CAST({d} AS FLOAT) END)"


TYPED_WIDE_LISTING_SQL = f"""
SELECT {int_sql('product_id')} AS product_id, {int_sql('location_id')} AS location_id, prod_description,
       {_float('retail_price')} AS retail_price, {_float('onhand_quantity')} AS onhand_quantity,
       TRY_CAST(TRY_STRPTIME(substr(create_date, 1, 10), '%Y-%m-%d') AS DATE) AS create_date,
       {flag_sql('promotion_eligibility')} AS promotion_eligibility,
       TRY_CAST(TRY_STRPTIME(substr(create_date, 1, 10), '%Y-%m-%d') AS DATE) AS update_date,
       CASE WHEN selling_channel = 'Online Only' THEN true END AS "ONLINE",
       CASE WHEN selling_channel = 'Cross Over' THEN true END AS "CROSSOVER",
       CASE WHEN selling_channel = 'Store Only' THEN true END AS "STORE"
FROM topic_feed_rows WHERE {_TYPED_VALID}
"""

AUDIT_LATEST_ROUTE_SQL = f"""
SELECT {COLS},
  CASE WHEN {CHANNEL_OK} THEN '' ELSE selling_channel END AS error_selling_channel,
  CASE WHEN {PRICE_OK} THEN '' ELSE retail_price END AS error_retail_price,
  CASE WHEN {ID_OK} THEN '' ELSE product_id END AS error_product_id,
  'audit_table' AS target
FROM topic_feed_rows
UNION ALL
SELECT {COLS}, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), {_TARGET_BY_CHANNEL}
FROM ({_dedup(f'SELECT * FROM topic_feed_rows WHERE {VALID}', LATEST_ORDER)})
"""

LANDED_JSON_TO_TABLE_SQL = f"""
SELECT product_id, location_id, selling_channel, prod_description, retail_price, onhand_quantity, create_date,
       CASE WHEN {flag_sql('promotion_eligibility')} THEN 'yes' ELSE 'no' END AS promotion_eligibility
FROM ({_dedup(f'SELECT * FROM landed_feed_rows WHERE {VALID}')})
"""
