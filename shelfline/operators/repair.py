"""Repair of rejected feed rows that are wrong only in case or white space."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.rules import feed_rules, first_failed
from shelfline.schema import CHANNELS, FEED_COLUMNS

_WHITE = r"[ \t\n\r]+"


def trimmed(c: Column) -> Column:
    """``c`` without white space at its ends."""
    return F.regexp_replace(c, rf"\A{_WHITE}|{_WHITE}\z", "")


def repaired_channel(c: Column, allowed: Sequence[str] = CHANNELS) -> Column:
    """The allowed channel that ``c`` spells but for case and white space, else
    ``c`` itself. Only A-Z have a case here."""
    spelled = F.translate(F.regexp_replace(trimmed(c), _WHITE, " "), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(*(F.when(spelled == name.lower(), F.lit(name)) for name in allowed), c)


def repair_rows(classified: DataFrame) -> DataFrame:
    """Classified rows (eight columns and ``reason``) with ``open_reason``, the
    first rule they fail once product id and channel are repaired; NULL if they
    pass. Rows that pass come out repaired, others as they arrived."""
    repairs = {"product_id": trimmed(F.col("product_id")), "selling_channel": repaired_channel(F.col("selling_channel"))}
    tried = classified.select(F.struct(*FEED_COLUMNS).alias("__old"), "reason",
                              *(repairs.get(c, F.col(c)).alias(c) for c in FEED_COLUMNS))
    tried = tried.withColumn("open_reason", first_failed(feed_rules()))
    passed = F.col("open_reason").isNull()
    return tried.select(*(F.when(passed, F.col(c)).otherwise(F.col(f"__old.{c}")).alias(c) for c in FEED_COLUMNS),
                        "reason", "open_reason")
