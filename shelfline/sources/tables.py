"""Tables of the feed, read by name from a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.schema import FEED_COLUMNS
from shelfline.sources.csv import read_feed_csv

DECODE_CONF = "spark.shelfline.decode.partitions"
FEED_CSV_CONF = "spark.shelfline.feed.csv"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Table ``name`` from ``folder/name.parquet``; selecting ``columns``
    prunes the scan to them."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns is not None else df


def read_feed(spark: SparkSession, folder: str, name: str = "feed_rows") -> DataFrame:
    """The feed as eight text columns: from the headerless CSV files, one
    record a line, that ``spark.shelfline.feed.csv`` names, else from the
    Parquet table in ``folder``."""
    if files := spark.conf.get(FEED_CSV_CONF, None):
        return read_feed_csv(spark, files, multi_line=False)
    return read_table(spark, folder, name, FEED_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt out over as many tasks as the session setting
    ``spark.shelfline.decode.partitions`` names, for small files whose rows
    take long to decode. Unset, ``df`` keeps its splits and nothing moves."""
    tasks = df.sparkSession.conf.get(DECODE_CONF, None)
    return df.repartition(int(tasks)) if tasks else df
