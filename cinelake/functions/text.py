"""Decoding raw bytes and splitting ``::``-delimited records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD.

    ``decode(b, 'UTF-8')`` raises on malformed input in Spark 4, so the bytes
    are reinterpreted as a string and then repaired.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode_latin1(col: Column | str) -> Column:
    """Bytes to text as ISO-8859-1, where every byte is a valid character."""
    c = F.col(col) if isinstance(col, str) else col
    return F.decode(c, "ISO-8859-1")


def strip_one_cr(col: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return F.regexp_replace(col, r"\r\z", "")


def strip_line_end(col: Column) -> Column:
    """Remove one trailing LF, then one trailing CR (a message's line ending)."""
    return F.regexp_replace(F.regexp_replace(col, r"\n\z", ""), r"\r\z", "")


def split_fields(col: Column, separator: str = FIELD_SEPARATOR) -> Column:
    """Split on a literal separator, keeping empty trailing fields."""
    # split() takes a regular expression; quote the literal separator.
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.split(col, pattern, -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split record; missing or empty fields are NULL."""
    return F.nullif(F.get(fields, index), F.lit(""))


def parsed_row(*columns: Column) -> Column:
    """Emit parsed columns as exactly one generated row per input row.

    Filters that later joins infer (``user_id IS NOT NULL`` and the like)
    cannot be pushed below a generator, so they test the parsed values
    instead of inlining and re-running the whole parse a second time.  Use as
    the single generator of a ``select``.
    """
    return F.inline(F.array(F.struct(*columns)))
