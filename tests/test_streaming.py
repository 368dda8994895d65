"""Stream jobs: exactly-once across restarts, and equality with batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinelake.operators import star
from cinelake.plans.inputs import Inputs
from cinelake.sources.ingest import parse_member_lines, parse_movie_lines
from cinelake.sources.messages import parse_rating_values
from cinelake.streaming import jobs
from cinelake.streaming.aggregates import hourly_counts, hourly_partials
from cinelake.streaming.sources import StreamSource
from tests.conftest import as_multiset, assert_same_rows, scale_folder

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"
)
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def message(value, offset, partition=0, seconds=0):
    raw = bytearray(value) if value is not None else None
    return (None, raw, "ratings", partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def write_messages(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def message_source(folder):
    # each write below adds one sub-folder of message files; the glob covers them all
    return StreamSource(folder=os.path.join(folder, "*"), max_files_per_trigger=1)


def landing(tmp_path, name):
    folder = tmp_path / name
    (folder / "topic").mkdir(parents=True)
    return str(folder), str(folder / "topic")


def test_silver_stream_resumes_without_loss_or_duplicates(spark, tmp_path):
    folder, topic = landing(tmp_path, "silver")
    first = [message(b"1::10::5::100\n", 0), message(b"1::10::5::100\n", 0), message(b"bad", 1)]
    write_messages(spark, topic, "a", first)
    out = jobs.stream_ratings_to_silver(spark, folder, message_source(topic))
    assert out.count() == 3
    second = [message(b"2::20::3.5::200", 2), message(None, 3)]
    write_messages(spark, topic, "b", second)
    out = jobs.stream_ratings_to_silver(spark, folder, message_source(topic))
    again = jobs.stream_ratings_to_silver(spark, folder, message_source(topic))
    expected = parse_rating_values(spark.createDataFrame(first + second, MESSAGE_SCHEMA)).collect()
    assert_same_rows(out.collect(), expected)
    assert_same_rows(again.collect(), expected)


def test_dedup_stream_keeps_each_message_once(spark, tmp_path):
    folder, topic = landing(tmp_path, "dedup")
    write_messages(spark, topic, "a", [message(b"1::10::5::100", 0), message(b"1::10::5::100", 1)])
    jobs.stream_dedup_messages(spark, folder, message_source(topic))
    # a replay of offset 0 after a consumer restart, plus a new message
    write_messages(spark, topic, "b", [message(b"1::10::5::100", 0), message(b"3::30::4::300", 2)])
    out = jobs.stream_dedup_messages(spark, folder, message_source(topic))
    got = sorted((r.offset, r.user_id, r.event_time) for r in out.collect())
    assert got == [(0, 1, 100), (1, 1, 100), (2, 3, 300)]


def test_hourly_counts_stream_equals_batch(spark, tmp_path):
    folder, topic = landing(tmp_path, "hourly")
    source_rows = spark.read.parquet(os.path.join(scale_folder("sf0.001"), "rating_messages.parquet"))
    source_rows.repartition(3).write.mode("overwrite").parquet(os.path.join(topic, "all"))
    streamed = jobs.stream_hourly_rating_counts(spark, folder, message_source(topic))
    batch = hourly_counts(hourly_partials(parse_rating_values(source_rows)))
    assert_same_rows(streamed.collect(), batch.collect())


def test_running_movie_stats_stream_equals_batch(spark, tmp_path):
    folder, topic = landing(tmp_path, "movies")
    source_rows = spark.read.parquet(os.path.join(scale_folder("sf0.001"), "rating_messages.parquet"))
    source_rows.repartition(3).write.mode("overwrite").parquet(os.path.join(topic, "all"))
    streamed = jobs.stream_movie_running_stats(spark, folder, message_source(topic))
    parsed = parse_rating_values(source_rows).where(F.col("movie_id").isNotNull())
    batch = parsed.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("rating").alias("count"),
        F.avg("rating").alias("avg_rating"),
        F.max("timestamp").alias("last_event"),
    )
    assert_same_rows(streamed.collect(), batch.collect())


def _heavy_hitter_run(spark, tmp_path, name, **kwargs):
    folder, topic = landing(tmp_path, name)
    source_rows = spark.read.parquet(os.path.join(scale_folder("sf0.01"), "rating_messages.parquet"))
    source_rows.repartition(4).write.mode("overwrite").parquet(os.path.join(topic, "all"))
    found = {r.movie_id: r["count"] for r in jobs.approx_top_movies_stream(spark, folder, message_source(topic), **kwargs).collect()}
    exact_rows = parse_rating_values(source_rows).where(F.col("movie_id").isNotNull()).groupBy("movie_id").count().collect()
    exact = {r.movie_id: r["count"] for r in exact_rows}
    return found, exact, sum(exact.values())


def test_small_heavy_hitter_summary_keeps_every_heavy_movie(spark, tmp_path):
    k = 150  # far fewer counters than movies, so every batch prunes the summary
    found, exact, n = _heavy_hitter_run(spark, tmp_path, "heavy_small", k=k)
    for movie, count in exact.items():
        if count >= 0.01 * n:
            assert movie in found
    for movie, count in found.items():
        assert abs(count - exact[movie]) <= n / (k + 1)


def test_heavy_hitters_meet_the_share_bounds(spark, tmp_path):
    found, exact, n = _heavy_hitter_run(spark, tmp_path, "heavy_default")
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(found)
    for movie, count in found.items():
        assert exact[movie] >= 0.009 * n
        assert abs(count - exact[movie]) <= 0.001 * n


def test_incremental_fact_resolves_orphans_once(spark, tmp_path):
    folder, topic = landing(tmp_path, "fact")
    lines = "file_name string, line_no bigint, line binary"
    spark.createDataFrame([("movies.dat", 1, bytearray(b"10::A (2000)::Drama"))], lines).write.parquet(os.path.join(folder, "movie_lines.parquet"))
    spark.createDataFrame([("users_000.dat", 1, bytearray(b"1::F::25::1::00001"))], lines).write.parquet(os.path.join(folder, "member_lines.parquet"))
    write_messages(spark, topic, "a", [message(b"1::10::5::100", 0), message(b"1::11::4::200", 1), message(b"1::10::5::100", 0)])
    first = jobs.merge_new_ratings_into_fact(spark, folder, message_source(topic))
    assert as_multiset(first.collect()) == as_multiset([(1, 10, 5, 100), (1, 10, 5, 100)])
    rerun = jobs.merge_new_ratings_into_fact(spark, folder, message_source(topic))
    assert as_multiset(rerun.collect()) == as_multiset(first.collect())
    # movie 11 arrives in the catalog: its parked rating now reaches the fact, once
    spark.createDataFrame(
        [("movies.dat", 1, bytearray(b"10::A (2000)::Drama")), ("movies.dat", 2, bytearray(b"11::B (2001)::War"))], lines
    ).write.mode("overwrite").parquet(os.path.join(folder, "movie_lines.parquet"))
    write_messages(spark, topic, "b", [message(b"1::10::3::300", 2)])
    merged = jobs.merge_new_ratings_into_fact(spark, folder, message_source(topic))
    again = jobs.merge_new_ratings_into_fact(spark, folder, message_source(topic))
    movies = parse_movie_lines(spark.read.parquet(os.path.join(folder, "movie_lines.parquet")))
    users = parse_member_lines(spark.read.parquet(os.path.join(folder, "member_lines.parquet")))
    all_messages = spark.read.parquet(topic + "/*")
    expected = star.fact_ratings(parse_rating_values(all_messages), movies, users).collect()
    assert_same_rows(merged.collect(), expected)
    assert_same_rows(again.collect(), expected)


def test_running_movie_board_survives_restarts(spark, tmp_path):
    folder, topic = landing(tmp_path, "board")
    source_rows = spark.read.parquet(os.path.join(scale_folder("sf0.001"), "rating_messages.parquet"))
    first, second = source_rows.randomSplit([0.5, 0.5], seed=7)
    first.write.mode("overwrite").parquet(os.path.join(topic, "a"))
    jobs.stream_movie_running_stats(spark, folder, message_source(topic))
    second.write.mode("overwrite").parquet(os.path.join(topic, "b"))
    board = jobs.stream_movie_running_stats(spark, folder, message_source(topic))
    again = jobs.stream_movie_running_stats(spark, folder, message_source(topic))
    everything = spark.read.parquet(os.path.join(topic, "*"))
    parsed = parse_rating_values(everything).where(F.col("movie_id").isNotNull())
    batch = parsed.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("rating").alias("count"),
        F.avg("rating").alias("avg_rating"),
        F.max("timestamp").alias("last_event"),
    )
    assert_same_rows(board.collect(), batch.collect())
    assert_same_rows(again.collect(), batch.collect())


STREAMS = [
    jobs.stream_ratings_to_silver,
    jobs.archive_topic_stream,
    jobs.stream_dedup_messages,
    jobs.stream_hourly_rating_counts,
    jobs.stream_movie_running_stats,
    jobs.approx_top_movies_stream,
    jobs.merge_new_ratings_into_fact,
]
LINES = "file_name string, line_no bigint, line binary"


def raw_folder(spark, folder, messages, part_files):
    """A landing folder whose message table is a single file or a folder of part files."""
    lines = {"movie_lines": b"10::A (2000)::Drama", "member_lines": b"1::F::25::1::00001", "tag_lines": b"1::10::fun::100"}
    for name, line in lines.items():
        spark.createDataFrame([("users_000.dat", 1, bytearray(line))], LINES).write.parquet(os.path.join(folder, f"{name}.parquet"))
    table = spark.createDataFrame(messages, MESSAGE_SCHEMA)
    if part_files:
        table.repartition(2).write.parquet(os.path.join(folder, "rating_messages.parquet"))
    else:
        pq.write_table(table.toArrow(), os.path.join(folder, "rating_messages.parquet"))


@pytest.mark.parametrize("part_files", [True, False])
def test_streams_read_tables_in_one_file_or_many(spark, tmp_path, part_files):
    folder = str(tmp_path)
    raw_folder(spark, folder, [message(b"1::10::5::100", k) for k in range(6)], part_files)
    for job in STREAMS:
        assert job(spark, folder).count() > 0, job.__name__
    assert jobs.stream_ratings_to_silver(spark, folder).count() == 6
    assert jobs.stream_tags_to_silver(spark, folder).count() == 1


def test_streams_of_an_empty_topic_return_no_rows(spark, tmp_path):
    folder = str(tmp_path)
    raw_folder(spark, folder, [], True)
    for job in STREAMS:
        assert job(spark, folder).count() == 0, job.__name__


def test_streams_keep_the_rows_a_table_had(spark, tmp_path):
    folder = str(tmp_path)
    raw_folder(spark, folder, [message(b"1::10::5::100", 0)], True)
    lake = Inputs(spark, folder).lake
    spark.createDataFrame([(7, 7, 3, 7)], jobs.RATING_SCHEMA).write.parquet(lake.path("silver", "rating"))
    spark.createDataFrame([("k", "v", T0)], jobs.ARCHIVE_SCHEMA).write.parquet(lake.path("bronze", "topic_archive"))
    for _ in range(2):
        assert as_multiset(jobs.stream_ratings_to_silver(spark, folder).collect()) == as_multiset([(7, 7, 3, 7), (1, 10, 5, 100)])
        assert jobs.archive_topic_stream(spark, folder).count() == 2


def test_incremental_fact_follows_the_dimensions(spark, tmp_path):
    folder = str(tmp_path)
    ratings = [message(f"{k % 3}::{10 + k % 50}::4::{k}".encode(), k) for k in range(1500)]
    raw_folder(spark, folder, ratings, True)

    def replace_lines(name, lines):
        rows = [(f"{name}.dat", k, bytearray(line)) for k, line in enumerate(lines)]
        spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    def check():
        i = Inputs(spark, folder)
        assert_same_rows(jobs.merge_new_ratings_into_fact(spark, folder).collect(), i.built_fact().collect())

    check()
    movies = [f"{10 + k}::M{k} (2000)::Drama".encode() for k in range(50)]
    replace_lines("movie_lines", movies)  # over a thousand orphans find their movie
    replace_lines("member_lines", [b"0::F::25::1::00001", b"1::F::25::1::00001", b"2::M::18::1::00001"])
    check()
    replace_lines("member_lines", [b"0::F::25::1::00001", b"1::F::25::1::00001", b"1::F::35::1::00001", b"2::M::18::1::00001"])
    check()
    replace_lines("movie_lines", movies[1:])  # a movie leaves the catalog
    check()
    # Without news nothing is written; a new rating rewrites its month only.
    lake = Inputs(spark, folder).lake
    before, files = lake.versions("gold", "fact_incremental"), set(lake.read("gold", "fact_incremental").inputFiles())
    check()
    assert lake.versions("gold", "fact_incremental") == before
    new = spark.createDataFrame([message(b"1::20::4::1735732800", 9000)], MESSAGE_SCHEMA)
    new.write.mode("append").parquet(os.path.join(folder, "rating_messages.parquet"))
    check()
    added = set(lake.read("gold", "fact_incremental").inputFiles()) - files
    assert added and all("year=2025/month=1/" in f for f in added)
    # A run that broke off after publishing the fact leaves the old line counts behind.
    lake.overwrite(lake.read("gold", "fact_lines_per_movie_id").limit(5), "gold", "fact_lines_per_movie_id")
    check()
