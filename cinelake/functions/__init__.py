"""Column expressions shared by the ingest, analytics and feature code.

Every helper returns a ``Column`` built from built-in Spark SQL functions, so
it stays inside whole-stage code generation and behaves the same with ANSI
mode on or off.
"""

from cinelake.functions.text import (
    decode_latin1,
    decode_utf8,
    field,
    parsed_row,
    split_fields,
    strip_one_cr,
    strip_line_end,
)
from cinelake.functions.numbers import parse_whole_number, strict_integer
from cinelake.functions.genres import genre_list
from cinelake.functions.calendar import calendar_parts, epoch_day, utc_date, utc_date_of_timestamp
from cinelake.functions.tags import normalize_tag, tokenize_words

__all__ = [
    "calendar_parts",
    "decode_latin1",
    "decode_utf8",
    "epoch_day",
    "field",
    "genre_list",
    "normalize_tag",
    "parse_whole_number",
    "parsed_row",
    "split_fields",
    "strict_integer",
    "strip_line_end",
    "strip_one_cr",
    "tokenize_words",
    "utc_date",
    "utc_date_of_timestamp",
]
