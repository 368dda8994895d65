"""Text exports of relational tables: tab-separated fields with backslash escapes, one line per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from cinelake.functions import decode_utf8

NULL_FIELD = r"\N"
#: Letters after a backslash and the characters that they stand for.
ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}

ACCOUNT_SCHEMA = (
    "account_id long, user_id int, display_name string, monthly_fee decimal(12,2), active boolean, created_at timestamp"
)


def unescaped(field: Column) -> Column:
    r"""The text of an escaped field.

    Pieces between escaped backslashes hold no others, so their escapes can be replaced one kind after the other.
    """
    def plain(piece: Column) -> Column:
        for letter, character in ESCAPES.items():
            piece = F.replace(piece, F.lit("\\" + letter), F.lit(character))
        return piece

    return F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")


def typed(field: Column, name: str, kind: DataType) -> Column:
    """The field's value; the whole read fails if a field that isn't null doesn't fit its type."""
    if isinstance(kind, StringType):
        return unescaped(field)
    if isinstance(kind, BooleanType):
        value = F.when(field == "t", True).when(field == "f", False)
    else:
        value = field.try_cast(kind)
    problem = F.raise_error(F.concat(F.lit(f"no {kind.simpleString()} for {name}: "), field))
    return F.when(field.isNotNull() & value.isNull(), problem).otherwise(value)


def parse_export(lines: DataFrame, schema: str) -> DataFrame:
    r"""Rows of an export, whose ``line`` holds the fields of ``schema`` in order.

    A field ``\N`` is NULL, while the text ``\N`` arrives as ``\\N``.  Times carry their
    zone.  A line with too few or too many fields fails the read.
    """
    fields = StructType.fromDDL(schema).fields
    parts = F.split(decode_utf8("line"), "\t", -1)
    complete = F.when(F.size(parts) == len(fields), parts).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(fields)} fields, found "), F.size(parts).cast("string")))
    )
    rows = lines.select(complete.alias("parts"))
    return rows.select(
        *[typed(F.nullif(F.col("parts")[k], F.lit(NULL_FIELD)), f.name, f.dataType).alias(f.name) for k, f in enumerate(fields)]
    )
