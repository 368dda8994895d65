"""Parsing rules on small hand-built rows, including malformed ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.functions import calendar_parts, epoch_day, genre_list, normalize_tag, tokenize_words
from cinelake.operators import star
from cinelake.sources.ingest import parse_member_lines, parse_movie_lines, parse_tag_lines
from cinelake.sources.messages import decode_messages, parse_rating_values, rating_messages_out

MESSAGE_SCHEMA = "key binary, value binary, timestamp timestamp"


def lines_frame(spark, raw_lines, file_name="f.dat"):
    rows = [(file_name, i + 1, bytearray(b) if b is not None else None) for i, b in enumerate(raw_lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def messages_frame(spark, values):
    rows = [(None, bytearray(v) if v is not None else None, None) for v in values]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_rating_values_follow_the_number_rule(spark):
    values = [
        b"1::10::5::978300760\n",
        b"1::10::3.5::100",
        b"1::10",
        b"x::10:: 4 ::100::extra",
        b"99999999999::10::::100",
        b"",
        None,
        b"2::20::4::1700000000\r\n",
        b"-3::+7::1.::5",
        b'{"user_id": 1}',
    ]
    got = [tuple(r) for r in parse_rating_values(messages_frame(spark, values)).collect()]
    assert got == [
        (1, 10, 5, 978300760),
        (1, 10, 3, 100),
        (1, 10, None, None),
        (None, 10, 4, 100),
        (None, 10, None, 100),
        (None, None, None, None),
        (None, None, None, None),
        (2, 20, 4, 1700000000),
        (-3, 7, None, 5),
        (None, None, None, None),
    ]


def test_movie_lines_decode_latin1_and_keep_text(spark):
    raw = [
        "1::Café (1999)::Drama|Comedy".encode("latin-1"),
        b"2::A: B, The (2000)::Drama",
        b"x::Bad::Drama",
        b"4::Short",
        b"5::Long::Drama::extra",
        b"",
        b'6::"Q" t (2001)::Drama',
        b"7::Empty::",
        b"8::Cr line::War\r",
        b"\r",
    ]
    got = [tuple(r) for r in parse_movie_lines(lines_frame(spark, raw)).collect()]
    assert got == [
        (1, "Café (1999)", "Drama|Comedy"),
        (2, "A: B, The (2000)", "Drama"),
        (None, "Bad", "Drama"),
        (4, "Short", None),
        (5, "Long", "Drama"),
        (6, '"Q" t (2001)', "Drama"),
        (7, "Empty", None),
        (8, "Cr line", "War"),
    ]


def test_member_lines_keep_text_fields_and_optional_country(spark):
    raw = [b"1::F::1::10::48067", b"2:: m ::99::::01234-5678::DE", b"3::F::25", b""]
    plain = [tuple(r) for r in parse_member_lines(lines_frame(spark, raw)).collect()]
    assert plain == [
        (1, "F", 1, 10, "48067"),
        (2, " m ", 99, None, "01234-5678"),
        (3, "F", 25, None, None),
    ]
    with_country = parse_member_lines(lines_frame(spark, raw), with_country=True).select("user_id", "country").collect()
    assert [tuple(r) for r in with_country] == [(1, None), (2, "DE"), (3, None)]


def test_tag_lines_normalise_and_shift_on_separator(spark):
    # made-up tag lines for the test
    raw = [
        "7::3::  Funny  Movie ::100".encode(),
        b"7::3::a::b::200",
        b"7::3::   ::300",
        "8::4::CAFÉ \U0001F600 noir!::400".encode(),
    ]
    rows = parse_tag_lines(lines_frame(spark, raw, "tags_000.dat")).collect()
    assert [(r.tag, r.tag_norm, r.timestamp) for r in rows] == [
        ("  Funny  Movie ", "funny movie", 100),
        ("a", "a", None),
        ("   ", None, 300),
        ("CAFÉ \U0001F600 noir!", "café \U0001F600 noir!", 400),
    ]
    tokens = spark.createDataFrame([("café \U0001F600 noir!!  x2",)], "t string").select(tokenize_words(F.col("t")))
    assert tokens.first()[0] == ["café", "noir", "x2"]


def test_genre_list_strips_and_drops_empty_tokens(spark):
    df = spark.createDataFrame([(" Drama |  | Drama",), (None,), ("",), ("a\t|b\r\n|",)], "g string")
    got = [r[0] for r in df.select(genre_list(F.col("g"))).collect()]
    assert got == [["Drama", "Drama"], [], [], ["a", "b"]]


def test_calendar_parts_are_utc_and_null_out_of_range(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(978300760,), (-1,), (1704067519000,), (None,)], "ts bigint")
        parts = calendar_parts(F.col("ts"))
        got = [tuple(r) for r in df.select(parts["year"], parts["month"], parts["day"], parts["day_of_week"]).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(2000, 12, 31, 1), (1969, 12, 31, 4), (None, None, None, None), (None, None, None, None)]


def test_days_come_from_exact_whole_number_division(spark):
    seconds = [-(2**63), -86401, -86400, -86399, -1, 0, 86399, 86400, 2**63 - 1]
    times = spark.createDataFrame([(s,) for s in seconds], "timestamp bigint")
    assert [r[0] for r in times.select(epoch_day(F.col("timestamp"))).collect()] == [s // 86400 for s in seconds]
    # Decimals are slow, and the time dimension would compute them several times for each date part.
    assert "decimal" not in star.dim_time(times)._jdf.queryExecution().optimizedPlan().toString()


def test_decode_replaces_invalid_utf8(spark):
    df = messages_frame(spark, [b"ok\xff!", None])
    got = [r.value for r in decode_messages(df).collect()]
    assert got == ["ok�!", None]


def test_published_messages_parse_back_to_the_same_rows(spark):
    rows = [(1, 2, 3, 4), (None, 5, None, 6), (7, None, 1, None), (None, None, None, None)]
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating int, timestamp bigint")
    published = rating_messages_out(ratings)
    assert all(r.key is None for r in published.collect())
    back = parse_rating_values(published.withColumn("timestamp", F.current_timestamp()))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_normalize_tag_handles_null(spark):
    df = spark.createDataFrame([(None,), ("  A\tB  ",)], "t string")
    assert [r[0] for r in df.select(normalize_tag(F.col("t"))).collect()] == [None, "a b"]
