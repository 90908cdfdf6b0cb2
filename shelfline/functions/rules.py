"""Validation rules of the feed as named Column predicates.

A rule never evaluates to NULL: a NULL input fails it. Every row is
therefore either valid or rejected, exactly once, and no row is lost
between the clean and the error outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.convert import PLAIN_DECIMAL_PATTERN, finite, is_number
from shelfline.schema import CHANNELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ok(predicate: Column, total: bool = True) -> Column:
    # A total predicate is never NULL. Inside a filter NULL already drops
    # the row, and the bare predicate can be pushed down to the scan.
    return F.coalesce(predicate, F.lit(False)) if total else predicate


def channel_ok(c: Column | str = "selling_channel", allowed: Sequence[str] = CHANNELS, total: bool = True) -> Column:
    """The channel equals one of ``allowed`` exactly: case and spaces count."""
    return _ok(_col(c).isin(list(allowed)), total)


def price_ok(c: Column | str = "retail_price", total: bool = True) -> Column:
    """The price reads as a finite, non-zero decimal number; negatives pass."""
    d = _col(c).try_cast("double")
    return _ok(is_number(c) & (d != F.lit(0.0)) & finite(d), total)


def fixed_digit_id_ok(c: Column | str = "product_id", width: int = 8, total: bool = True) -> Column:
    """The id is exactly ``width`` ASCII digits: no space, sign or point."""
    return _ok(_col(c).rlike(r"\A[0-9]{%d}\z" % width), total)


def decimal_fit_id_ok(c: Column | str = "product_id", digits: int = 8, total: bool = True) -> Column:
    """The id is a decimal number (optional sign and fraction, outer white
    space ignored) whose value, rounded half away from zero, has at most
    ``digits`` integer digits."""
    c = _col(c)
    fits = c.try_cast(f"decimal({digits},0)").isNotNull()
    return _ok(c.rlike(PLAIN_DECIMAL_PATTERN) & fits, total)


def feed_rules(
    allowed: Sequence[str] = CHANNELS, id_rule: str = "fixed_digit", total: bool = True
) -> list[tuple[str, Column]]:
    """The three feed rules, in the order they are applied, as
    (reason, predicate). ``id_rule`` is ``fixed_digit`` or ``decimal_fit``.
    ``total=False`` gives predicates that may be NULL, for filters only."""
    id_check = (fixed_digit_id_ok(total=total) if id_rule == "fixed_digit"
                else decimal_fit_id_ok(total=total))
    return [
        ("selling_channel", channel_ok(allowed=allowed, total=total)),
        ("retail_price", price_ok(total=total)),
        ("product_id", id_check),
    ]


def first_failed(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule a row fails, or NULL when it passes them all."""
    expr = None
    for reason, predicate in rules:
        expr = (F.when(~predicate, F.lit(reason)) if expr is None
                else expr.when(~predicate, F.lit(reason)))
    return expr


def all_pass(rules: Sequence[tuple[str, Column]]) -> Column:
    """True when a row passes every rule."""
    out = F.lit(True)
    for _, predicate in rules:
        out = out & predicate
    return out
