"""Set and multiset comparison of two tables with the same columns.

NULL equals NULL and text compares exactly. A multiset difference is one
aggregation over the union of both sides: each distinct row gets its count
on either side in a single shuffle, with map-side combining, instead of two
``exceptAll`` plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows repeated more often than this are generated in chunks, so no single
# array holds an unbounded number of copies.
REPEAT_CHUNK = 1 << 16


def _side_counts(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Per distinct row, its count on each side: one aggregation over both
    # inputs, combined map-side, so a row repeated a billion times costs one
    # partial row per input partition.
    tagged = a.select(*columns, F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        b.select(*columns, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    return tagged.groupBy(*columns).agg(F.sum("__a").alias("__na"), F.sum("__b").alias("__nb"))


def except_distinct(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of ``left`` that occur nowhere in ``right`` (SQL
    ``EXCEPT DISTINCT``), as one aggregation instead of an anti join whose
    right side would reach the join unreduced."""
    columns = list(columns) if columns is not None else left.columns
    counts = _side_counts(left, right, columns)
    return counts.where((F.col("__na") > F.lit(0)) & (F.col("__nb") == F.lit(0))).select(*columns)


def repeat_rows(df: DataFrame, count: Column, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row repeated ``count`` times (zero or less drops it).

    Copies are made in two generator steps, chunks then rows, so memory per
    row stays bounded whatever the count.
    """
    n = count.cast("long")
    chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - F.lit(1)) / F.lit(chunk)).cast("long")))
    staged = df.where(n > F.lit(0)).withColumn("__n", n).withColumn("__chunk", chunks)
    size = F.least(F.lit(chunk).cast("long"), F.col("__n") - F.col("__chunk") * F.lit(chunk))
    return (
        staged.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
        .drop("__n", "__chunk", "__copy")
    )


def multiset_diff(
    a: DataFrame,
    b: DataFrame,
    sides: tuple[str, str] = ("only_a", "only_b"),
    columns: Sequence[str] | None = None,
    side_col: str = "side",
) -> DataFrame:
    """Rows that differ between ``a`` and ``b`` with multiplicity.

    A row occurring ``x`` times in ``a`` and ``y`` times in ``b`` appears
    ``max(x - y, 0)`` times tagged ``sides[0]`` and ``max(y - x, 0)`` times
    tagged ``sides[1]``. Empty output means the two agree as multisets.
    """
    columns = list(columns) if columns is not None else a.columns
    counts = _side_counts(a, b, columns)
    differ = counts.where(F.col("__na") != F.col("__nb")).select(
        *columns,
        F.when(F.col("__na") > F.col("__nb"), F.lit(sides[0])).otherwise(F.lit(sides[1])).alias(side_col),
        F.abs(F.col("__na") - F.col("__nb")).alias("__n"),
    )
    return repeat_rows(differ, F.col("__n")).drop("__n")
