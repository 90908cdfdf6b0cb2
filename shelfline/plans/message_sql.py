"""SQL stating the expected results of the topic, landing and raw-file jobs, in DuckDB's
dialect, over views named after the tables. JSON decoding is checked
against a brute-force decoder in the tests instead, since SQL engines
re-format JSON numbers."""

from __future__ import annotations

_PARTS = ", ".join(
    f"CASE WHEN p[{i}] IN ('null', '') THEN NULL ELSE p[{i}] END AS {c}"
    for i, c in enumerate(
        ["product_id", "location_id", "selling_channel", "prod_description", "retail_price",
         "onhand_quantity", "create_date", "promotion_eligibility"],
        start=1,
    )
)

DECODE_DELIMITED_MESSAGES_SQL = f"""
SELECT {_PARTS}
FROM (SELECT string_split(decode(value), ';') AS p FROM topic_messages
      WHERE topic = 'retail_feed_semicolon' AND value IS NOT NULL)
"""

TOPIC_PARTITION_COVERAGE_SQL = """
WITH t AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM topic_messages
)
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS message_count,
       CAST(min("offset") AS BIGINT) AS min_offset, CAST(max("offset") AS BIGINT) AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing_offsets,
       CAST(count(*) FILTER (WHERE "timestamp" < seen) AS BIGINT) AS late_messages,
       CAST(min("timestamp") AS TIMESTAMP) AS first_ts, CAST(max("timestamp") AS TIMESTAMP) AS last_ts
FROM t GROUP BY topic, "partition"
"""

REPLAYED_LANDING_FILES_SQL = """
WITH f AS (
  SELECT file_name, list(line_no ORDER BY line_no) AS nos, list(line ORDER BY line_no) AS ls
  FROM landed_lines GROUP BY file_name
), g AS (
  SELECT nos, ls, min(file_name) AS same_as, count(*) AS copies FROM f GROUP BY nos, ls
)
SELECT f.file_name, g.same_as FROM f JOIN g ON f.nos = g.nos AND f.ls = g.ls
WHERE g.copies >= 2 AND f.file_name <> g.same_as
"""

TOPIC_PUBLISH_DELIMITED_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key,
       concat_ws(';', coalesce(product_id, 'null'), coalesce(location_id, 'null'),
                 coalesce(selling_channel, 'null'), coalesce(prod_description, 'null'),
                 coalesce(retail_price, 'null'), coalesce(onhand_quantity, 'null'),
                 coalesce(create_date, 'null'), coalesce(promotion_eligibility, 'null')) AS value
FROM feed_rows
"""

TOPIC_PUBLISH_LINES_SQL = "SELECT 'key' AS key, line AS value FROM feed_lines"

PUBLISH_CONSUME_ROUNDTRIP_SQL = """
SELECT product_id, location_id, selling_channel, prod_description, retail_price, onhand_quantity,
       create_date, promotion_eligibility, CAST(NULL AS VARCHAR) AS side
FROM feed_rows WHERE false
"""
