"""Normalising and tokenising free-text tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white space character, no-break space included.
_UNICODE_SPACE_RUN = r"(?U)\s+"
_EDGE_SPACE = r"^ | $"
# Runs of characters that are neither Unicode letters nor Unicode decimal digits.
_WORD_BREAK = r"[^\p{L}\p{Nd}]+"


def normalize_tag(tag: Column) -> Column:
    """Lower-case, trim Unicode white space, collapse inner runs to one space.

    NULL when nothing remains.
    """
    collapsed = F.regexp_replace(F.lower(tag), _UNICODE_SPACE_RUN, " ")
    trimmed = F.regexp_replace(collapsed, _EDGE_SPACE, "")
    return F.nullif(trimmed, F.lit(""))


def tokenize_words(text: Column) -> Column:
    """Split at runs of non-letter, non-digit characters; drop empty pieces."""
    return F.filter(F.split(text, _WORD_BREAK, -1), lambda t: t != F.lit(""))
