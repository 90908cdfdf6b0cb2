"""SQL stating the expected results of the feed jobs, in DuckDB's dialect.

Each constant states in plain SQL what one job of ``feed_jobs`` returns,
over views named after the feed tables (``feed_rows``). Tests run both and
compare the results as multisets. The SQL is a statement of the result,
not how the Spark jobs compute it.
"""

from __future__ import annotations

from shelfline.functions.convert import NUMBER_BODY, PLAIN_DECIMAL_BODY

COLS = ("product_id, location_id, selling_channel, prod_description, retail_price, "
         "onhand_quantity, create_date, promotion_eligibility")


def num_sql(x: str) -> str:
    """A decimal text as DOUBLE, NULL unless plain or exponent form."""
    return (f"(CASE WHEN regexp_full_match({x}, '{NUMBER_BODY}') "
            f"THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)")


CHANNEL_OK = "coalesce(selling_channel IN ('Online Only', 'Store Only', 'Cross Over'), false)"
PRICE_OK = f"coalesce({num_sql('retail_price')} <> 0 AND isfinite({num_sql('retail_price')}), false)"
ID_OK = "coalesce(regexp_full_match(product_id, '[0-9]{8}'), false)"
DECIMAL_ID_OK = (f"coalesce(regexp_full_match(product_id, '{PLAIN_DECIMAL_BODY}') AND "
                  f"abs(round(TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) "
                  f"AS DECIMAL(38, 10)), 0)) < 100000000, false)")
VALID = f"({CHANNEL_OK} AND {PRICE_OK} AND {ID_OK})"
REASON = (f"(CASE WHEN NOT {CHANNEL_OK} THEN 'selling_channel' WHEN NOT {PRICE_OK} THEN 'retail_price' "
           f"WHEN NOT {ID_OK} THEN 'product_id' END)")


def int_sql(x: str) -> str:
    """A decimal text truncated to INTEGER, NULL if unreadable or out of range."""
    d = num_sql(x)
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def flag_sql(x: str) -> str:
    """True iff the text is a number that truncates to one."""
    d = num_sql(x)
    return f"coalesce({d} >= 1 AND {d} < 2, false)"


LATEST_ORDER = ("create_date DESC NULLS LAST, selling_channel DESC NULLS LAST, prod_description DESC NULLS LAST, "
                 "retail_price DESC NULLS LAST, onhand_quantity DESC NULLS LAST, "
                 "promotion_eligibility DESC NULLS LAST")
DEDUP_ORDER = ("selling_channel DESC NULLS LAST, prod_description DESC NULLS LAST, retail_price DESC NULLS LAST, "
                "onhand_quantity DESC NULLS LAST, create_date DESC NULLS LAST, "
                "promotion_eligibility DESC NULLS LAST")

CURRENT_VALID_LISTING_SQL = f"""
SELECT product_id, location_id, selling_channel, prod_description, retail_price,
       {int_sql('onhand_quantity')} AS onhand_quantity,
       substr(create_date, 1, 10) AS create_date,
       {flag_sql('promotion_eligibility')} AS promotion_eligibility,
       substr(create_date, 1, 10) AS update_date
FROM (
  SELECT * FROM feed_rows WHERE {VALID}
  QUALIFY row_number() OVER (PARTITION BY product_id, location_id ORDER BY {LATEST_ORDER}) = 1
)
"""

QUARANTINE_WITH_REASON_SQL = f"SELECT {COLS}, {REASON} AS reason FROM feed_rows"

ANNOTATE_ERRORS_SQL = f"""
SELECT {COLS},
  CASE WHEN {CHANNEL_OK} THEN '' ELSE selling_channel END AS error_selling_channel,
  CASE WHEN {PRICE_OK} THEN '' ELSE retail_price END AS error_retail_price,
  CASE WHEN {ID_OK} THEN '' ELSE product_id END AS error_product_id
FROM feed_rows
"""

RULE_ALLOWED_CHANNEL_SQL = f"SELECT {COLS}, {CHANNEL_OK} AS channel_ok FROM feed_rows"
RULE_NONZERO_PRICE_SQL = f"SELECT {COLS}, {PRICE_OK} AS price_ok FROM feed_rows"
RULE_FIXED_DIGIT_ID_SQL = f"SELECT {COLS}, {ID_OK} AS id_ok FROM feed_rows"
RULE_DECIMAL_FIT_ID_SQL = f"SELECT {COLS}, {DECIMAL_ID_OK} AS id_ok FROM feed_rows"
SQL_VIEW_FILTER_SQL = f"SELECT {COLS} FROM feed_rows WHERE {ID_OK}"

UNION_ID_REJECTS_SQL = f"""
SELECT {COLS}, 'length' AS "check" FROM feed_rows
WHERE product_id IS NOT NULL AND length(product_id) <> 8
UNION ALL
SELECT {COLS}, 'numeric' AS "check" FROM feed_rows
WHERE product_id IS NULL OR product_id = '' OR regexp_matches(product_id, '[^0-9]')
"""

DEDUP_BY_KEY_SQL = f"""
SELECT {COLS} FROM feed_rows
QUALIFY row_number() OVER (PARTITION BY product_id, location_id ORDER BY {DEDUP_ORDER}) = 1
"""

LATEST_PER_KEY_SQL = f"""
SELECT {COLS} FROM feed_rows
QUALIFY row_number() OVER (PARTITION BY product_id, location_id ORDER BY {LATEST_ORDER}) = 1
"""

FLAG_TO_BOOLEAN_SQL = f"""
SELECT product_id, location_id, selling_channel, prod_description, retail_price, onhand_quantity, create_date,
       {flag_sql('promotion_eligibility')} AS promotion_eligibility
FROM feed_rows
"""

FLAG_TO_LABEL_SQL = f"""
SELECT product_id, location_id, selling_channel, prod_description, retail_price, onhand_quantity, create_date,
       CASE WHEN {flag_sql('promotion_eligibility')} THEN 'yes' ELSE 'no' END AS promotion_eligibility
FROM feed_rows
"""

TRUNCATE_QUANTITY_TO_INT_SQL = f"""
SELECT product_id, location_id, selling_channel, prod_description, retail_price,
       {int_sql('onhand_quantity')} AS onhand_quantity, create_date, promotion_eligibility
FROM feed_rows
"""

DATE_PREFIX_SQL = """
SELECT product_id, location_id, selling_channel, prod_description, retail_price, onhand_quantity,
       substr(create_date, 1, 10) AS create_date, promotion_eligibility,
       substr(create_date, 1, 10) AS update_date
FROM feed_rows
"""

CHANNEL_INDICATORS_SQL = """
SELECT product_id, location_id, prod_description, retail_price, onhand_quantity, create_date,
       promotion_eligibility,
       CASE WHEN selling_channel = 'Online Only' THEN true END AS "ONLINE",
       CASE WHEN selling_channel = 'Cross Over' THEN true END AS "CROSSOVER",
       CASE WHEN selling_channel = 'Store Only' THEN true END AS "STORE"
FROM feed_rows
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH c AS (SELECT product_id, location_id, {REASON} AS reason FROM feed_rows)
SELECT 'loaded' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'rejected_selling_channel', CAST(count(*) AS BIGINT) FROM c WHERE reason = 'selling_channel'
UNION ALL SELECT 'rejected_retail_price', CAST(count(*) AS BIGINT) FROM c WHERE reason = 'retail_price'
UNION ALL SELECT 'rejected_product_id', CAST(count(*) AS BIGINT) FROM c WHERE reason = 'product_id'
UNION ALL SELECT 'valid', CAST(count(*) AS BIGINT) FROM c WHERE reason IS NULL
UNION ALL SELECT 'deduplicated', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT product_id, location_id FROM c WHERE reason IS NULL)
"""

TOP_REJECT_VALUES_SQL = f"""
WITH r AS (
  SELECT {REASON} AS reason, {COLS} FROM feed_rows
), v AS (
  SELECT reason, CASE reason WHEN 'selling_channel' THEN selling_channel WHEN 'retail_price' THEN retail_price
                  ELSE product_id END AS bad_value
  FROM r WHERE reason IS NOT NULL
), g AS (
  SELECT reason, bad_value, CAST(count(*) AS BIGINT) AS row_count FROM v GROUP BY reason, bad_value
)
SELECT reason, CAST(rank AS INTEGER) AS rank, bad_value, row_count FROM (
  SELECT *, row_number() OVER (PARTITION BY reason ORDER BY row_count DESC, bad_value ASC NULLS FIRST) AS rank
  FROM g
) WHERE rank <= 10
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT product_id, location_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT ({COLS})) AS BIGINT) AS distinct_rows,
       min(create_date) AS min_create_date, max(create_date) AS max_create_date
FROM feed_rows WHERE {VALID}
GROUP BY product_id, location_id
HAVING count(*) >= 2
"""

TOP_PRODUCTS_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, product_id ASC) AS INTEGER) AS rank, product_id, row_count
FROM (SELECT product_id, CAST(count(*) AS BIGINT) AS row_count FROM feed_rows
      WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY row_count DESC, product_id ASC
LIMIT 10
"""

CHANNEL_INVENTORY_SUMMARY_SQL = f"""
WITH listing AS ({CURRENT_VALID_LISTING_SQL})
SELECT l.selling_channel, CAST(count(*) AS BIGINT) AS listings,
       CAST(coalesce(sum(l.onhand_quantity), 0) AS BIGINT) AS total_onhand,
       avg({num_sql('l.retail_price')}) AS avg_price,
       CAST(count(*) FILTER (WHERE l.promotion_eligibility) AS BIGINT) AS promo_listings
FROM listing l GROUP BY l.selling_channel
"""

CAST_COLUMNS_TYPED_SQL = f"""
SELECT {int_sql('product_id')} AS product_id, {int_sql('location_id')} AS location_id, selling_channel,
       prod_description,
       CASE WHEN isfinite({num_sql('retail_price')}) AND abs({num_sql('retail_price')}) <= 3.4028234663852886e38
            THEN CAST({num_sql('retail_price')} AS FLOAT) END AS retail_price,
       CASE WHEN isfinite({num_sql('onhand_quantity')}) AND abs({num_sql('onhand_quantity')}) <= 3.4028234663852886e38
            THEN CAST({num_sql('onhand_quantity')} AS FLOAT) END AS onhand_quantity,
       TRY_CAST(TRY_STRPTIME(substr(create_date, 1, 10), '%Y-%m-%d') AS DATE) AS create_date,
       {flag_sql('promotion_eligibility')} AS promotion_eligibility
FROM feed_rows
"""

CONFLICTING_CHANNEL_KEYS_SQL = f"""
SELECT product_id, location_id, list_sort(list(DISTINCT selling_channel)) AS channels,
       CAST(count(*) AS BIGINT) AS row_count
FROM feed_rows WHERE {VALID}
GROUP BY product_id, location_id
HAVING count(DISTINCT selling_channel) > 1
"""

PRICE_CHANGES_BY_KEY_SQL = f"""
WITH h AS (
  SELECT product_id, location_id, create_date, retail_price,
         lag(retail_price) OVER (PARTITION BY product_id, location_id
           ORDER BY create_date ASC NULLS FIRST, selling_channel ASC NULLS FIRST, prod_description ASC NULLS FIRST,
                    retail_price ASC NULLS FIRST, onhand_quantity ASC NULLS FIRST,
                    promotion_eligibility ASC NULLS FIRST) AS previous_price
  FROM feed_rows WHERE {VALID}
)
SELECT product_id, location_id, create_date, previous_price, retail_price,
       {num_sql('retail_price')} - {num_sql('previous_price')} AS price_change
FROM h
WHERE previous_price IS NOT NULL AND {num_sql('retail_price')} <> {num_sql('previous_price')}
"""
