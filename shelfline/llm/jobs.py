"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and
applies one operator to the whole ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import (
    bpe,
    decontaminate,
    divergence,
    license_scan,
    near_dedup,
    ngram_join,
    quality,
    secret_scan,
    sharding,
    substring_dedup,
    token_files,
)
from shelfline.sources.tables import read_table


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, also inside encoded layers."""
    return secret_scan.secret_spans(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe.token_digests(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of earlier ones."""
    return substring_dedup.repeat_report(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in 40 shards of near equal bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and symbol measures of every document, with the verdict."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.license_report(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the ``benchmark`` table."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to binary token files and found again there."""
    return token_files.token_file_report(read_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words lie from its language and other sources."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with alike shingles that every document is in."""
    return ngram_join.alike_documents(read_table(spark, folder, "documents"))
