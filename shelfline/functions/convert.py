"""Column expressions that read feed text as numbers, flags and dates.

Every conversion is total: a value that cannot be read gives NULL (or
false for flags) and never fails the job, whatever the session's ANSI
setting. Numbers are accepted only in plain or exponent decimal form, so
text such as ``n/a``, ``12,50``, ``$19.99``, ``NaN``, ``Infinity``, hex
literals or a trailing type suffix never counts as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space is the ASCII set: space, tab, LF, VT, FF and CR.
WS = r"[ \t\n\x0B\f\r]"

# A decimal number in plain or exponent form, outer white space allowed.
NUMBER_BODY = WS + r"*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + WS + "*"
NUMBER_PATTERN = r"\A" + NUMBER_BODY + r"\z"

# A decimal number without exponent: optional sign, digits, optional fraction.
PLAIN_DECIMAL_BODY = WS + r"*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)" + WS + "*"
PLAIN_DECIMAL_PATTERN = r"\A" + PLAIN_DECIMAL_BODY + r"\z"

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text is a decimal number in plain or exponent form."""
    return _col(c).rlike(NUMBER_PATTERN)


def number(c: Column | str) -> Column:
    """The value of a decimal text as a double, or NULL if it is not one."""
    c = _col(c)
    return F.when(is_number(c), c.try_cast("double"))


def finite(d: Column) -> Column:
    """True when a double is neither NaN nor infinite (NULL stays NULL)."""
    return F.abs(d) < F.lit(float("inf"))


# Each conversion below tests the pattern once and then reads the text
# with try_cast, so the regular expression runs once per value.


def truncate_to_int(c: Column | str) -> Column:
    """The number truncated toward zero as INT; NULL if unreadable,
    not finite or outside the 32-bit range."""
    c = _col(c)
    d = c.try_cast("double")
    fits = is_number(c) & (d > F.lit(_INT_MIN - 1.0)) & (d < F.lit(_INT_MAX + 1.0))
    return F.when(fits, d.cast("int"))


def to_float(c: Column | str) -> Column:
    """The number as FLOAT; NULL if unreadable or beyond the float range."""
    c = _col(c)
    d = c.try_cast("double")
    fits = is_number(c) & (F.abs(d) <= F.lit(3.4028234663852886e38))
    return F.when(fits, d.cast("float"))


def flag_is_one(c: Column | str) -> Column:
    """True iff the value reads as a number that truncates toward zero to 1;
    false otherwise, NULL included."""
    c = _col(c)
    d = c.try_cast("double")
    return F.coalesce(is_number(c) & (d >= F.lit(1.0)) & (d < F.lit(2.0)), F.lit(False))


def flag_label(c: Column | str, yes: str = "yes", no: str = "no") -> Column:
    """``yes`` when the flag reads as one, else ``no``."""
    return F.when(flag_is_one(c), F.lit(yes)).otherwise(F.lit(no))


def date_prefix(c: Column | str, length: int = 10) -> Column:
    """The first ``length`` characters, unchecked; NULL stays NULL."""
    return F.substring(_col(c), 1, length)


def to_date_strict(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """DATE from the first 10 characters; NULL unless a real calendar date."""
    return F.try_to_date(date_prefix(c), pattern)


def cast_by_name(c: Column | str, type_name: str) -> Column:
    """Cast text to a named type, turning values that do not fit into NULL.

    ``int`` truncates toward zero, ``float`` and ``double`` accept decimal
    text only, ``date`` reads ``yyyy-MM-dd`` from the first 10 characters
    and ``boolean`` is true iff the number truncates to one.
    """
    t = type_name.lower()
    if t in ("int", "integer"):
        return truncate_to_int(c)
    if t == "float":
        return to_float(c)
    if t == "double":
        d = _col(c).try_cast("double")
        return F.when(is_number(c) & finite(d), d)
    if t == "date":
        return to_date_strict(c)
    if t in ("boolean", "bool"):
        return flag_is_one(c)
    if t in ("string", "str"):
        return _col(c).cast("string")
    return _col(c).try_cast(t)
