"""Operators for preparing text corpora: cleaning, dedup, scans, tokenising
and sharding. Nothing else in the library depends on this subpackage."""
