"""Column expressions: rules, conversions and message codecs."""

from shelfline.functions.convert import (
    cast_by_name,
    date_prefix,
    flag_is_one,
    flag_label,
    is_number,
    number,
    to_date_strict,
    to_float,
    truncate_to_int,
)
from shelfline.functions.messages import (
    csv_record_fields,
    encode_delimited,
    encode_json,
    message_key,
    restore_number_literal,
    split_delimited,
)
from shelfline.functions.rules import (
    all_pass,
    channel_ok,
    decimal_fit_id_ok,
    feed_rules,
    first_failed,
    fixed_digit_id_ok,
    price_ok,
)

__all__ = [
    "all_pass",
    "cast_by_name",
    "channel_ok",
    "csv_record_fields",
    "date_prefix",
    "decimal_fit_id_ok",
    "encode_delimited",
    "encode_json",
    "feed_rules",
    "first_failed",
    "fixed_digit_id_ok",
    "flag_is_one",
    "flag_label",
    "is_number",
    "message_key",
    "number",
    "price_ok",
    "restore_number_literal",
    "split_delimited",
    "to_date_strict",
    "to_float",
    "truncate_to_int",
]
