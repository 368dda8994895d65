"""Tolerant and strict whole-number parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, digits, optional '.' and digits,
# optional white space.  Group 1 is the whole-number part.
_TOLERANT_NUMBER = r"^\s*([+-]?\d+)(?:\.\d+)?\s*$"
# Strictly an optional '-' followed by digits.
_STRICT_INTEGER = r"^-?\d+\z"


def parse_whole_number(col: Column, type_name: str = "int") -> Column:
    """The number rule used by every parser.

    A field that is optional white space, optional sign, digits, an optional
    fraction and optional white space yields its whole-number part; anything
    else, or a value that does not fit ``type_name``, yields NULL.  Built on
    ``regexp_extract`` and ``try_cast`` so it never raises under ANSI mode.
    """
    digits = F.regexp_extract(col, _TOLERANT_NUMBER, 1)
    return F.nullif(digits, F.lit("")).try_cast(type_name)


def strict_integer(col: Column, type_name: str = "int") -> Column:
    """True when the field is strictly ``-?digits`` and fits ``type_name``."""
    ok_shape = F.coalesce(col.rlike(_STRICT_INTEGER), F.lit(False))
    return ok_shape & col.try_cast(type_name).isNotNull()
