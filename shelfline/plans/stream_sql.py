"""SQL stating the expected results of the streaming jobs whose sinks hold message text, in
DuckDB's dialect over the ``topic_messages`` table."""

from __future__ import annotations

TOPIC_STREAM_LAND_JSON_SQL = """
SELECT decode(key) AS key, decode(value) AS value FROM topic_messages WHERE topic = 'retail_feed_json'
"""

TOPIC_STREAM_LAND_TEXT_SQL = """
SELECT decode(value) AS value FROM topic_messages WHERE topic = 'retail_feed_lines' AND value IS NOT NULL
"""

STREAM_FAN_OUT_MONITOR_SQL = """
SELECT s.sink, decode(key) AS key, decode(value) AS value
FROM topic_messages, (VALUES ('files'), ('monitor')) AS s(sink)
WHERE topic = 'retail_feed_json'
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT DISTINCT decode(key) AS key, decode(value) AS value FROM topic_messages WHERE topic = 'retail_feed_json'
"""
