"""Broker messages: decoding, parsing rating values, and publishing ratings.

The same functions serve batch tables and streaming DataFrames: each is a
row-wise projection, so a stream needs no state to parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import decode_utf8, field, parse_whole_number, parsed_row, split_fields

RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Binary key and value to UTF-8 text; the broker timestamp is unchanged."""
    return messages.select(
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        F.col("timestamp"),
    )


def rating_fields(value_text) -> list:
    """Columns ``user_id, movie_id, rating, timestamp`` parsed from a value."""
    parts = split_fields(value_text)
    return [
        parse_whole_number(field(parts, 0), "int").alias("user_id"),
        parse_whole_number(field(parts, 1), "int").alias("movie_id"),
        parse_whole_number(field(parts, 2), "int").alias("rating"),
        parse_whole_number(field(parts, 3), "long").alias("timestamp"),
    ]


def parse_rating_values(messages: DataFrame, *keep: Column) -> DataFrame:
    """One typed rating row per message row, malformed and repeated rows included.

    The value ``user_id::movie_id::rating::timestamp`` is split on ``::`` and
    each field follows the number rule; a NULL or empty value gives NULLs.
    ``keep`` names further columns to take from the message.
    """
    return messages.select(*keep, parsed_row(*rating_fields(decode_utf8("value"))))


def rating_messages_out(ratings: DataFrame) -> DataFrame:
    """Ratings to unkeyed text messages ``user_id::movie_id::rating::timestamp``.

    Each number is written in plain decimal and a NULL as empty text, so the
    fields never shift and :func:`parse_rating_values` reads the rows back.
    """
    text = F.concat_ws(
        "::",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RATING_COLUMNS],
    )
    return ratings.select(F.lit(None).cast("binary").alias("key"), text.cast("binary").alias("value"))
