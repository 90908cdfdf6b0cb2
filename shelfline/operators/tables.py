"""Small whole-table computations: counts, means and generated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def column_average(df: DataFrame, column: str) -> DataFrame:
    """One row holding the mean of a numeric column, NULLs ignored."""
    return df.agg(F.avg(column).cast("double").alias(f"avg_{column}"))


def range_sum(spark: SparkSession, start: int, end: int) -> DataFrame:
    """The sum of the integers in [start, end); 1..101 gives 5050."""
    return spark.range(start, end).agg(F.sum("id").cast("long").alias("total"))


def synthetic_int_table(spark: SparkSession, rows: int, cols: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """A table ``col1 .. colN`` of integers in 1..100, generated on the
    executors from a seeded hash of the row id, so it is repeatable."""
    ids = spark.range(0, rows, numPartitions=partitions)
    return ids.select(
        *[(F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(i)), F.lit(100)) + F.lit(1)).cast("int").alias(f"col{i}")
          for i in range(1, cols + 1)]
    )
