"""File-table sinks: several logical tables written in one pass.

A job with several outputs (an error table and one table per channel, say)
tags each row with its ``target`` table and writes once, partitioned by
that tag: every target becomes its own folder ``target=<name>``, the input
is classified and read once, and a reader of one table prunes the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_targets(df: DataFrame, root: str, target_col: str = "target", mode: str = "overwrite") -> None:
    """Write rows to the table named by their ``target_col``, one folder per
    table under ``root``. ``overwrite`` replaces only the tables present in
    this write; ``append`` adds rows to them."""
    writer = df.write.mode(mode).partitionBy(target_col)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(root)


def replace_tables(df: DataFrame, root: str, target_col: str = "target") -> None:
    """Replace all tables under ``root`` by the rows of ``df``: a table that
    gets no row is empty afterwards."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(target_col).parquet(root))


def read_targets(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    target_col: str = "target",
    targets: Sequence[str] | None = None,
) -> DataFrame:
    """The tables under ``root`` as one DataFrame with a ``target_col``
    column; ``targets`` keeps only the named tables (their folders alone
    are listed)."""
    full = T.StructType([*schema.fields, T.StructField(target_col, T.StringType(), True)])
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    if targets is not None:
        df = df.where(F.col(target_col).isin(list(targets)))
    return df


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write one Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``path`` and read it back.

    Jobs that branch one expensive input (decoded JSON, say) into several
    outputs stage it first: it is computed once, later stages scan a
    columnar table, and a lost executor costs a re-read of the staged files
    rather than a re-decode of the source.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
