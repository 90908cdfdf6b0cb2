"""CSV inputs: the headerless feed CSV and the person CSV.

Files are read with Spark's CSV source; CSV records already held one per
row (raw lines from a topic or a landing table) are parsed with
``from_csv`` under the same options, so both give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.messages import csv_record_fields
from shelfline.operators.transform import bind_record
from shelfline.operators.validate import FeedCheckError
from shelfline.schema import FEED_COLUMNS, FEED_SCHEMA, PERSON_COLUMNS, PERSON_SCHEMA

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def default_names(n: int) -> list[str]:
    """Spark's positional column names ``_c0 .. _c{n-1}``."""
    return [f"_c{i}" for i in range(n)]


def read_feed_csv(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = FEED_COLUMNS, multi_line: bool = True
) -> DataFrame:
    """Headerless CSV files as text columns named by position; a header
    line is an ordinary row.

    ``multi_line`` lets a quoted field span line breaks, at the price of
    reading each file in one task; files known to have one record per line
    can turn it off and be split across tasks.
    """
    schema = FEED_SCHEMA if list(columns) == FEED_COLUMNS else ", ".join(f"`{c}` STRING" for c in columns)
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(paths)


def decode_csv_records(lines: DataFrame, line_column: str = "line", columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """CSV records held one per row into text columns by position. Empty
    lines give nothing; missing fields are NULL and extra ones ignored."""
    return lines.where(F.col(line_column) != F.lit("")).select(*csv_record_fields(F.col(line_column), columns))


_INT_TEXT = r"\A[+-]?[0-9]+\z"


def _names_person_columns(line: Column) -> Column:
    # Quotes around names are allowed, other names or another order are not.
    return F.regexp_replace(line, r'["\r]', "") == F.lit(",".join(PERSON_COLUMNS))


def read_people_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Person CSV files, bound to the person record. Every file starts with a
    header that names the record's columns in order; else this fails.

    Each line is parsed whole with the same rules as ``decode_people_records``
    (a header line, recognised by its field names, is skipped), so the rows
    kept do not depend on which columns a later query reads. The CSV source's
    DROPMALFORMED mode does depend on them: with column pruning a count or a
    one-column aggregate would keep lines a full read drops.
    """
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    starts = lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    headers = starts.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    if wrong := headers.where(~_names_person_columns(F.col("header"))).first():
        raise FeedCheckError(f"{wrong.file_path} lacks the header {','.join(PERSON_COLUMNS)}: {wrong.header}")
    return _people_from_lines(lines, "value", skip_header_names=True)


def decode_people_records(
    lines: DataFrame, line_column: str = "line", line_no_column: str = "line_no"
) -> DataFrame:
    """Person records from raw CSV lines, one file's lines numbered from 1.

    Line 1 of each file is its header and is skipped, as are empty lines; the
    query fails if it does not name the record's columns in order. A record with
    other than four fields, or whose age is neither empty nor an integer, is
    dropped. Empty text fields and an empty age are NULL.
    """
    line = F.col(line_column)
    wrong = F.raise_error(F.concat(F.lit("not the header of person records: "), F.coalesce(line, F.lit("NULL")))).cast("boolean")
    is_record = F.when(F.col(line_no_column) > 1, True).when(_names_person_columns(line), False).otherwise(wrong)
    return _people_from_lines(lines.where(is_record), line_column)


def _people_from_lines(lines: DataFrame, line_column: str, skip_header_names: bool = False) -> DataFrame:
    # A sentinel field appended to the record lands right after its last
    # field, so a record has exactly four fields iff the sentinel is fifth.
    # Empty fields come back as NULL or empty text; both mean empty.
    probe = [*PERSON_COLUMNS, "__end", "__extra"]
    text = F.concat(F.regexp_replace(F.col(line_column), r"\r\z", ""), F.lit(",\u0001"))
    rec = F.from_csv(
        text,
        ", ".join(f"`{c}` STRING" for c in probe),
        {"sep": ",", "quote": '"', "escape": '"',
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    )
    staged = lines.where(F.col(line_column) != F.lit("")).select(rec.alias("r"))
    if skip_header_names:
        header = F.lit(True)
        for c in PERSON_COLUMNS:
            header = header & (F.col(f"r.{c}") == F.lit(c))
        staged = staged.where(~F.coalesce(header, F.lit(False)))
    age = F.col("r.age")
    age_int = F.when(age.rlike(_INT_TEXT), age.try_cast("long"))
    empty = age.isNull() | (age == F.lit(""))
    fits = empty | age_int.between(-2147483648, 2147483647)
    kept = staged.where((F.col("r.__end") == F.lit("\u0001")) & F.coalesce(fits, F.lit(False)))

    def text_or_null(c: str):
        return F.when(F.col(f"r.{c}") != F.lit(""), F.col(f"r.{c}"))

    people = kept.select(
        text_or_null("firstName").alias("firstName"),
        text_or_null("lastName").alias("lastName"),
        text_or_null("country").alias("country"),
        F.when(~empty, age_int.cast("int")).alias("age"),
    )
    return bind_record(people, PERSON_SCHEMA)
