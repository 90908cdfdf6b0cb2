"""One surviving row per business key.

The survivor is chosen with an aggregate, ``max`` over a struct of the
ordering columns, rather than a window. The aggregate combines rows on the
map side before the shuffle, so a key that holds a large share of the feed
sends at most one row per input partition across the network, and the
choice does not depend on row order or partitioning. Struct ordering
compares fields left to right, strings by code point, with NULL lowest.

``dedup_valid_keep_rejects`` uses the same aggregation to give, from one
pass over classified rows, the deduplicated valid rows and every reject
with its repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.compare import repeat_rows
from shelfline.schema import KEY_COLUMNS

_BEST = "__best"


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is greatest by ``order`` and then by the
    remaining non-key columns in schema order. Keys compare as exact values,
    NULL equal to NULL. Columns keep their order and types."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ranking = list(order) + [c for c in others if c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*ranking)).alias(_BEST))
    return best.select(*[F.col(c) if c in keys else F.col(_BEST).getField(c).alias(c) for c in df.columns])


def dedup_by_key(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """One row per key: the greatest by the other columns in schema order."""
    return keep_greatest(df, keys, [])


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, date_col: str = "create_date"
) -> DataFrame:
    """One row per key: the greatest ``date_col`` text, hour part included;
    ties go to the greatest other columns in schema order."""
    return keep_greatest(df, keys, [date_col])


def dedup_valid_keep_rejects(classified: DataFrame, reason_col: str = "reason",
                             keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """From classified rows in one pass: every reject with its repeats, and
    one surviving valid row per key (the greatest by the other columns).

    Valid rows group by their key; each distinct reject groups by its whole
    content and is regenerated as often as it occurred. Both come out of
    one aggregation, so the input is scanned and validated once, and
    repeated rejects are combined before the shuffle like everything else.
    """
    keys = list(keys)
    cols = [c for c in classified.columns if c != reason_col]
    others = [c for c in cols if c not in keys]
    rejected = F.col(reason_col).isNotNull()
    grouping = [*[F.col(k) for k in keys], *[F.when(rejected, F.col(c)).alias(f"__g_{c}") for c in others],
                F.col(reason_col)]
    grouped = classified.groupBy(*grouping).agg(
        F.max(F.struct(*others)).alias(_BEST), F.count(F.lit(1)).alias("__copies")
    )
    rows = grouped.select(
        *[F.col(c) if c in keys else F.col(_BEST).getField(c).alias(c) for c in cols],
        F.col(reason_col),
        F.when(F.col(reason_col).isNull(), F.lit(1)).otherwise(F.col("__copies")).alias("__copies"),
    )
    return repeat_rows(rows, F.col("__copies")).drop("__copies")
