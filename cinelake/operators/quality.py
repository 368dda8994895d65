"""Data-quality checks: quarantines, orphan counts and load reconciliation.

Quarantines are computed row-wise (narrow) and only the invalid rows are
shuffled when messages must be reduced to one row per broker message, so
the cost of a check stays proportional to the input scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import decode_utf8, parsed_row, split_fields, strict_integer, strip_line_end
from cinelake.sources.ingest import LINE_ENCODINGS, decode_lines

# Expected '::' field counts of each text source; newer user files add a country.
EXPECTED_FIELDS = {"movies": 3, "users": 5, "tags": 4}
NEWER_USER_FILE_SUFFIX = "_v2.dat"
EXPECTED_USER_FIELDS_NEWER = 6
# Zero-based integer fields that must be strict integers, with their type.
INTEGER_FIELDS = {
    "movies": [(0, "int")],
    "users": [(0, "int"), (2, "int"), (3, "int")],
    "tags": [(0, "int"), (1, "int"), (3, "long")],
}
RATING_MIN, RATING_MAX = 1, 5


def _line_reason(source: str) -> Column:
    parts = split_fields(F.col("text"))
    n_fields = F.size(parts)
    expected = F.lit(EXPECTED_FIELDS[source])
    if source == "users":
        expected = F.when(
            F.col("file_name").endswith(NEWER_USER_FILE_SUFFIX), F.lit(EXPECTED_USER_FIELDS_NEWER)
        ).otherwise(expected)
    numbers_ok = F.lit(True)
    for index, type_name in INTEGER_FIELDS[source]:
        numbers_ok = numbers_ok & strict_integer(F.get(parts, index), type_name)
    return F.when(n_fields != expected, F.lit("field_count")).when(~numbers_ok, F.lit("bad_number"))


def _text_reason_frame(lines: DataFrame, source: str) -> DataFrame:
    decoded = decode_lines(lines, LINE_ENCODINGS[source])
    return decoded.select(
        F.lit(source).alias("source"),
        "file_name",
        "line_no",
        F.col("text").alias("line"),
        (F.col("text") == "").alias("blank"),
        F.when(F.col("text") != "", _line_reason(source)).alias("reason"),
    )


def quarantine_text_lines(movie_lines: DataFrame, member_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Malformed movie, user and tag lines with a reason; blank lines are skipped."""
    frames = [
        _text_reason_frame(movie_lines, "movies"),
        _text_reason_frame(member_lines, "users"),
        _text_reason_frame(tag_lines, "tags"),
    ]
    checked = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return checked.where(F.col("reason").isNotNull()).select("source", "file_name", "line_no", "line", "reason")


def message_reason(value_text: Column, parts: Column) -> Column:
    """First reason a stripped message value (and its fields) is invalid, else NULL."""
    numbers_ok = (
        strict_integer(F.get(parts, 0), "int")
        & strict_integer(F.get(parts, 1), "int")
        & strict_integer(F.get(parts, 2), "int")
        & strict_integer(F.get(parts, 3), "long")
    )
    rating = F.get(parts, 2).try_cast("int")
    return (
        F.when(value_text.isNull() | (value_text == ""), F.lit("null_value"))
        .when(F.size(parts) != 4, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~rating.between(RATING_MIN, RATING_MAX), F.lit("rating_range"))
    )


def checked_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Messages with the stripped text ``value`` and the invalid ``reason``.

    The decoded value and its fields are each produced once by a one-row
    generator, so the reason (and any filter on it) never re-decodes them.
    """
    decoded = messages.select(*keep, parsed_row(strip_line_end(decode_utf8("value")).alias("value")))
    split = decoded.select(*keep, "value", parsed_row(split_fields(F.col("value")).alias("parts")))
    return split.select(*keep, "value", parsed_row(message_reason(F.col("value"), F.col("parts")).alias("reason")))


def quarantine_rating_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct invalid broker message with its reason.

    Validity is decided per row before any shuffle; replayed copies are
    identical, so only the (few) invalid rows are reduced to one per
    ``(topic, partition, offset)``.
    """
    checked = checked_messages(messages, "topic", "partition", "offset")
    invalid = checked.where(F.col("reason").isNotNull())
    return invalid.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", "value", "reason"
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Silver ratings that never reach the fact, counted by first reason.

    Dimension ids are reduced to distinct keys before the left joins, so a
    duplicated id cannot multiply the ratings being counted.
    """
    user_keys = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("known_user", F.lit(True))
    movie_keys = movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct().withColumn("known_movie", F.lit(True))
    flagged = ratings.join(user_keys, "user_id", "left").join(movie_keys, "movie_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("movie_id").isNull(), F.lit("null_movie"))
        .when(F.col("known_user").isNull(), F.lit("unknown_user"))
        .when(F.col("known_movie").isNull(), F.lit("unknown_movie"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
    )
    return (
        flagged.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def input_blocks(raw: DataFrame) -> DataFrame:
    """Counts of raw rows and of their distinct input keys (``origin``, ``place``), for up to 64 neighbouring places at once.

    Places are numbered without large gaps, so neighbours share a row, in which each has a bit.  That keeps the
    tables of keys in memory small; with gaps there are more rows, and the counts stay exact.
    """
    bit = F.expr("shiftleft(1L, CAST(coalesce(pmod(place, 64), 0) AS INT))")
    return raw.groupBy("origin", F.shiftright("place", 6).alias("block")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if("blank").alias("skipped_rows"),
        F.bit_count(F.bit_or(F.when(F.col("reason").isNotNull(), bit))).alias("quarantined_rows"),
        F.bit_count(F.bit_or(bit)).alias("distinct_inputs"),
    )


def _count_inputs(source: str, raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Raw rows and their input keys counted, beside the count of silver rows."""
    figures = ["input_rows", "skipped_rows", "silver_rows", "quarantined_rows", "distinct_inputs"]
    both = input_blocks(raw).drop("origin", "block").unionByName(silver.agg(F.count(F.lit(1)).alias("silver_rows")), allowMissingColumns=True)
    return both.agg(
        F.lit(source).alias("source"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in figures]
    )


def line_source_counts(lines: DataFrame, silver: DataFrame, source: str) -> DataFrame:
    """Input, skipped, silver, quarantined and distinct-input counts of a text source."""
    checked = _text_reason_frame(lines, source).withColumns({"origin": F.col("file_name"), "place": F.col("line_no")})
    return _count_inputs(source, checked, silver)


def message_source_counts(messages: DataFrame, parsed: DataFrame) -> DataFrame:
    """The same counts for the rating messages (nothing is skipped)."""
    checked = checked_messages(messages, "topic", "partition", "offset").select(
        F.struct("topic", "partition").alias("origin"),
        F.col("offset").alias("place"),
        F.lit(False).alias("blank"),
        "reason",
    )
    return _count_inputs("ratings", checked, parsed)


class ReconciliationError(RuntimeError):
    """Raised when a load lost or invented rows."""


def check_reconciliation(counts_rows: list) -> None:
    """Fail when ``input_rows != skipped_rows + silver_rows`` for any source."""
    bad = [r for r in counts_rows if r["input_rows"] != r["skipped_rows"] + r["silver_rows"]]
    if bad:
        detail = ", ".join(
            f"{r['source']}: input {r['input_rows']} != skipped {r['skipped_rows']} + silver {r['silver_rows']}"
            for r in bad
        )
        raise ReconciliationError(f"row counts do not reconcile: {detail}")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two versions of a table, and those without a counterpart in the other.

    Equal rows are matched one to one, NULL with NULL: their counts are compared, not their pairs.
    """
    both = before.withColumn("_side", F.lit(0)).unionByName(after.withColumn("_side", F.lit(1)))
    counts = both.groupBy(*before.columns).agg(
        F.count_if(F.col("_side") == 0).alias("_before"), F.count_if(F.col("_side") == 1).alias("_after")
    )
    gained = F.col("_after") - F.col("_before")
    figures = {
        "old_rows": F.col("_before"),
        "new_rows": F.col("_after"),
        "added_rows": F.greatest(gained, F.lit(0)),
        "removed_rows": F.greatest(-gained, F.lit(0)),
    }
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in figures.items()])
