"""Retail product-feed ingest on Spark.

Reads product listings from CSV, JSON files, message topics and databases,
validates them against declarative rules, quarantines rejects with a reason,
deduplicates by business key, normalises types and routes clean rows to one
table per selling channel, in batch and as streams.
"""

__version__ = "0.1.0"
