"""From raw documents to token ids: a corpus cleaned in five stages.

Poor and repetitive texts go, then near duplicates, then documents that hold
benchmark passages; secrets are blanked out; what is left is tokenised. Each
stage takes (spark, docs, folder) and works on all that the one before kept;
its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe, decontaminate, near_dedup, quality, secret_scan
from shelfline.llm.common import stage
from shelfline.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's ``benchmark`` table."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a marker in the place of each secret."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with token ids in the place of their texts."""
    return bpe.with_token_ids(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", no_benchmark_passages),
    ("secrets", no_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the ``documents`` table after all stages."""
    docs = read_table(spark, folder, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, folder), "corpus")
    return docs
