"""Column expressions that encode feed rows as messages and decode them back.

Encoding gives a message key ``[<product_id>]`` and a JSON object of the
row's non-null columns. Decoding reads JSON fields as text: a string
unquoted, any other value as its literal source text. Absent fields, JSON
nulls and empty, null or malformed bodies give NULL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.schema import FEED_COLUMNS

# Semicolon bodies write a NULL field as this text.
NULL_TEXT = "null"

# A body that may hold a number token outside a string: a colon, comma or
# bracket followed by an unquoted digit or minus sign.
HAS_NUMBER_TOKEN = r"[:\[,]\s*-?[0-9]"


_STRING = r'"(?:[^"\\]++|\\.)*+"'
NESTED_LEVELS = 12


def _nested(levels: int) -> str:
    # A JSON object or list that holds up to ``levels`` more inside each other.
    inner = "|" + _nested(levels - 1) if levels else ""
    return r'[{\[](?:[^"{}\[\]]++|' + _STRING + inner + r")*+[}\]]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_key(c: Column | str = "product_id") -> Column:
    """Message key ``[<id>]``; ``[]`` when the id is NULL."""
    return F.concat(F.lit("["), F.coalesce(_col(c), F.lit("")), F.lit("]"))


def encode_json(columns: Sequence[str] = FEED_COLUMNS) -> Column:
    """The row as a JSON object of strings, NULL columns left out."""
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))


def encode_delimited(columns: Sequence[str] = FEED_COLUMNS, sep: str = ";") -> Column:
    """Fields joined by ``sep``, unquoted and unescaped, NULL as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit(NULL_TEXT)) for c in columns])


def literal_pattern(field: str) -> str:
    """Regex whose group 1 is the unquoted number value of member ``field``."""
    # The field as an object member whose value is an unquoted number. The
    # member must follow '{' or ',' directly (white space aside), which an
    # escaped quote inside a JSON string never does.
    return r'[{,]\s*"' + re.escape(field) + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)(?=\s*[,}])'


def top_level(body: Column) -> Column:
    """A JSON object's text without the objects and lists inside it, as far as
    they nest no deeper than ``NESTED_LEVELS``. Strings stay whole."""
    inside = f"(?s)({_STRING})|(?<=.){_nested(NESTED_LEVELS)}"
    return F.when(body.rlike(r"(?s)\S.*[{\[]"), F.regexp_replace(F.ltrim(body), inside, "$1")).otherwise(body)


def restore_number_literal(flat: Column, parsed: Column, field: str, has_number: Column) -> Column:
    """``parsed`` (a field's text as a JSON parser gives it) with a number
    replaced by its literal source text from ``flat``, the body's top level.

    Of the literals written for members named ``field``, the last one equal in
    value to the parsed field is used, as the parser keeps the last of repeated
    members; otherwise the parser's text stays.
    """
    value = parsed.try_cast("double")
    candidates = F.filter(
        F.regexp_extract_all(flat, F.lit(literal_pattern(field)), 1),
        # The parser writes 1.0 for 1.00: a field that reads "1" is no such number.
        lambda lit: (lit == parsed) | ((lit.try_cast("double") == value) & (lit.try_cast("double").cast("string") == parsed)),
    )
    lit = F.try_element_at(candidates, F.lit(-1))
    restore = has_number & parsed.rlike(r"^-?[0-9]") & lit.isNotNull()
    return F.when(restore, lit).otherwise(parsed)


# From where the last match ended: whatever holds no number outside a string, then
# a number that is a value, not a member's name. Possessive, so long bodies need no stack.
_BARE_NUMBER = (r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9A-Za-z.+-]|\s*:)')


def numbers_as_text(body: Column) -> Column:
    """JSON text with every number value in quotes, so that a parser keeps it as
    written at any depth. What is not valid JSON stays invalid."""
    return F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')


def split_delimited(value: Column | str, fields: Sequence[str] = FEED_COLUMNS, sep: str = ";") -> list[Column]:
    """Fields of a delimited body by position; ``null``, empty and missing
    parts give NULL, extra parts are ignored."""
    parts = F.split(_col(value), re.escape(sep), -1)
    out = []
    for i, f in enumerate(fields, start=1):
        part = F.try_element_at(parts, F.lit(i))
        out.append(F.when((part == F.lit(NULL_TEXT)) | (part == F.lit("")), F.lit(None).cast("string"))
                   .otherwise(part).alias(f))
    return out


def csv_record_fields(
    line: Column | str, fields: Sequence[str] = FEED_COLUMNS, sep: str = ","
) -> list[Column]:
    """Fields of one CSV record held as text.

    Commas inside double quotes do not split, a doubled quote inside quotes
    is one quote, enclosing quotes are removed, white space is kept, one
    trailing carriage return is dropped and an empty field is NULL. Missing
    fields are NULL; extra fields are ignored.
    """
    text = F.regexp_replace(_col(line), r"\r\z", "")
    schema = ", ".join(f"`{f}` STRING" for f in fields)
    rec = F.from_csv(
        text,
        schema,
        {
            "sep": sep,
            "quote": '"',
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE",
        },
    )
    return [rec.getField(f).alias(f) for f in fields]
