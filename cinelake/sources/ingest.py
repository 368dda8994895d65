"""Typing raw ``::``-delimited text lines into silver rows.

Parsing never cleans: every non-blank line gives exactly one row, repeated
lines and repeated ids included.  Bad numbers become NULL by the number rule
(:func:`cinelake.functions.parse_whole_number`), missing or empty fields are
NULL and surplus fields are ignored.  Only built-in expressions are used, so
a parse is a single narrow projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import (
    decode_latin1,
    decode_utf8,
    field,
    normalize_tag,
    parse_whole_number,
    parsed_row,
    split_fields,
    strip_one_cr,
)

MOVIE_COLUMNS = ["movie_id", "title", "genres"]
USER_COLUMNS = ["user_id", "gender", "age", "occupation", "zip_code"]
TAG_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "tag", "tag_norm", "timestamp"]

# Text encoding of each raw line source.
LINE_ENCODINGS = {"movies": "ISO-8859-1", "users": "UTF-8", "tags": "UTF-8"}


def decode_lines(lines: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Decode the ``line`` bytes and remove one trailing CR.

    Adds ``text`` and keeps ``file_name`` and ``line_no``; blank lines are kept
    so callers can count what they skip.
    """
    if encoding.upper() in ("ISO-8859-1", "LATIN-1", "LATIN1"):
        decoded = decode_latin1("line")
    elif encoding.upper() in ("UTF-8", "UTF8"):
        decoded = decode_utf8("line")
    else:
        decoded = F.decode(F.col("line"), encoding)
    return lines.select("file_name", "line_no", strip_one_cr(decoded).alias("text"))


def non_blank(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("text") != "")


def parse_movie_lines(lines: DataFrame, encoding: str = "ISO-8859-1", keep_source: bool = False) -> DataFrame:
    """Catalog lines ``movie_id::title::genres`` to typed movie rows."""
    parts = split_fields(F.col("text"))
    rows = non_blank(decode_lines(lines, encoding)).select(
        "file_name",
        "line_no",
        parsed_row(
            parse_whole_number(field(parts, 0), "int").alias("movie_id"),
            field(parts, 1).alias("title"),
            field(parts, 2).alias("genres"),
        ),
    )
    return rows if keep_source else rows.select(*MOVIE_COLUMNS)


def parse_member_lines(
    lines: DataFrame,
    encoding: str = "UTF-8",
    with_country: bool = False,
    keep_source: bool = False,
) -> DataFrame:
    """User lines ``user_id::gender::age::occupation::zip_code[::country]``.

    Gender and zip code stay text exactly as found (leading zeros and padding
    kept); values are not validated.  With ``with_country`` the sixth field of
    newer files is added as ``country`` (NULL for older five-field lines).
    """
    parts = split_fields(F.col("text"))
    cols = [
        parse_whole_number(field(parts, 0), "int").alias("user_id"),
        field(parts, 1).alias("gender"),
        parse_whole_number(field(parts, 2), "int").alias("age"),
        parse_whole_number(field(parts, 3), "int").alias("occupation"),
        field(parts, 4).alias("zip_code"),
    ]
    if with_country:
        cols.append(field(parts, 5).alias("country"))
    rows = non_blank(decode_lines(lines, encoding)).select("file_name", "line_no", parsed_row(*cols))
    if keep_source:
        return rows
    return rows.drop("file_name", "line_no")


def parse_tag_lines(lines: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Tag lines ``user_id::movie_id::tag::timestamp`` to typed rows.

    Fields are taken by position, so a tag containing ``::`` shifts the later
    fields.  ``tag_norm`` is the tag lower-cased with Unicode white space
    trimmed and collapsed.
    """
    parts = split_fields(F.col("text"))
    tag = field(parts, 2)
    return non_blank(decode_lines(lines, encoding)).select(
        "file_name",
        "line_no",
        parsed_row(
            parse_whole_number(field(parts, 0), "int").alias("user_id"),
            parse_whole_number(field(parts, 1), "int").alias("movie_id"),
            tag.alias("tag"),
            normalize_tag(tag).alias("tag_norm"),
            parse_whole_number(field(parts, 3), "long").alias("timestamp"),
        ),
    )


def bronze_lines(movie_lines: DataFrame, member_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """One bronze row per raw line: source, file_name, line_no and bytes.

    Nothing is decoded, trimmed or deduplicated.
    """
    def tagged(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "file_name", "line_no", "line")

    return (
        tagged(movie_lines, "movies")
        .unionByName(tagged(member_lines, "users"))
        .unionByName(tagged(tag_lines, "tags"))
    )
