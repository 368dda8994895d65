"""Quarantines, reconciliation, keyed merges and tag text features."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from cinelake.operators import quality, tags
from cinelake.sources.ingest import parse_member_lines
from tests.conftest import assert_same_rows

LINES = "file_name string, line_no bigint, line binary"


def lines(spark, file_name, raw):
    return spark.createDataFrame([(file_name, i + 1, bytearray(b)) for i, b in enumerate(raw)], LINES)


def test_text_quarantine_reasons(spark):
    movies = lines(spark, "movies.dat", [b"1::A::Drama", b"x::B::Drama", b"2::C", b"", b"3::D::E::F"])
    users = lines(spark, "users_001_v2.dat", [b"1::F::25::1::00001::DE", b"2::F::25::1::00001", b"3::F:: 25::1::1::US"])
    tag_lines = lines(spark, "tags_000.dat", [b"1::2::nice::99999999999", b"1::2::a::b::5", b"1::2::ok::-7"])
    got = quality.quarantine_text_lines(movies, users, tag_lines).select("source", "line_no", "reason").collect()
    assert sorted(map(tuple, got)) == sorted([
        ("movies", 2, "bad_number"),
        ("movies", 3, "field_count"),
        ("movies", 5, "field_count"),
        ("users", 2, "field_count"),
        ("users", 3, "bad_number"),
        ("tags", 2, "field_count"),
    ])


def test_message_quarantine_reasons_and_replays(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"
    values = [
        (b"1::2::5::100\n", 0), (b"", 1), (None, 2), (b"1::2::5", 3), (b"1::2::3.5::100", 4),
        (b"1::2::6::100", 5), (b"1::2::6::100", 5), (b"1::2::5::1704067519000\r\n", 6), (b"99999999999::2::5::1", 7),
    ]
    rows = [(None, bytearray(v) if v is not None else None, "ratings", 0, o, None, 0) for v, o in values]
    got = quality.quarantine_rating_messages(spark.createDataFrame(rows, schema)).select("offset", "reason").collect()
    assert sorted(map(tuple, got)) == [
        (1, "null_value"), (2, "null_value"), (3, "field_count"), (4, "bad_number"), (5, "rating_range"), (7, "bad_number"),
    ]


def test_reconciliation_fails_on_lost_rows(spark):
    raw = lines(spark, "users_000.dat", [b"1::F::25::1::00001", b"", b"2::M::18::2::00002"])
    silver = parse_member_lines(raw)
    ok = quality.line_source_counts(raw, silver, "users").collect()
    quality.check_reconciliation([r.asDict() for r in ok])
    assert (ok[0].input_rows, ok[0].skipped_rows, ok[0].silver_rows) == (3, 1, 2)
    lossy = quality.line_source_counts(raw, silver.limit(1), "users").collect()
    with pytest.raises(quality.ReconciliationError):
        quality.check_reconciliation([r.asDict() for r in lossy])


def test_neighbouring_inputs_are_counted_in_one_row(spark):
    places = [*range(1000), 5, 5, 2**40, -1]
    rows = [("a", p, p == 7, "field_count" if p in (5, 63, -1) else None) for p in places]
    blocks = quality.input_blocks(spark.createDataFrame(rows, "origin string, place long, blank boolean, reason string")).collect()
    assert len(blocks) == 1000 // 64 + 3
    figures = ("input_rows", "skipped_rows", "quarantined_rows", "distinct_inputs")
    assert [sum(b[f] or 0 for b in blocks) for f in figures] == [1004, 1, 3, 1002]


def test_tfidf_matches_a_direct_computation(spark):
    rows = [("t", 1, ["good", "good", "film"]), ("t", 2, ["film"]), ("t", 3, []), ("t", 4, ["bad", "film"])]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, tokens array<string>")
    docs = [r for r in rows if r[2]]
    m = len(docs)
    dfreq = Counter(t for r in docs for t in set(r[2]))
    expected = []
    for _, line_no, toks in docs:
        for token, tf in Counter(toks).items():
            idf = math.log((m + 1) / (dfreq[token] + 1))
            expected.append(("t", line_no, token, tf, idf, tf * idf))
    assert_same_rows(tags.tag_tfidf(df).collect(), expected)
    counts = {r.token: (r.lines, r.occurrences) for r in tags.tag_token_counts(df).collect()}
    assert counts == {"good": (1, 2), "film": (3, 3), "bad": (1, 1)}
