"""User pages, stored lists, table versions, and streams that continue stored tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cinelake.operators import approx, past_lists, quality, users
from cinelake.plans import dashboard, lakejobs
from cinelake.plans.inputs import Inputs
from cinelake.streaming import jobs
from tests.conftest import as_multiset, assert_same_rows, scale_folder

LISTS = "list_id long, built_at timestamp, user_id int, movie_ids array<int>"
OLD, NEW = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"


def message(offset: int, text: str, time: dt.datetime = NEW):
    return None, bytearray(text.encode()), "ratings", 0, offset, time, 0


def land(spark, folder: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_pages_agree_with_the_tables_for_all_users(spark):
    folder = scale_folder("sf0.001")
    pages = dashboard.user_pages(spark, folder)
    asked = pages.select("user_id")
    flat = pages.select("user_id", F.posexplode("recent").alias("at", "r")).select("user_id", (F.col("at") + 1).alias("rank"), "r.*")
    assert_same_rows(flat.collect(), dashboard.recent_ratings(spark, folder).join(asked, "user_id", "left_semi").collect())
    flat = pages.select("user_id", F.inline("preferences"))
    assert_same_rows(flat.collect(), dashboard.genre_preferences(spark, folder).join(asked, "user_id", "left_semi").collect())
    rows = {r.user_id: r for r in pages.collect()}
    known = next(r for r in rows.values() if r.found and r.recent)
    assert dashboard.user_page(spark, folder, known.user_id).collect() == [known]
    assert [p["count"] for p in known.preferences] == sorted((p["count"] for p in known.preferences), reverse=True)


def test_one_page_reads_one_user(spark):
    folder = scale_folder("sf0.001")
    dashboard.user_pages(spark, folder)
    page = dashboard.user_page(spark, folder, -5)
    assert page.collect() == [(-5, False, None, None, None, [], [])]
    assert "EqualTo(user_id,-5)" in page._jdf.queryExecution().executedPlan().toString()


def test_outcomes_of_lists(spark):
    lists = [
        (1, OLD, 1, [10, 10, None, 11]),
        (2, OLD, 1, [12]),
        (3, OLD, 2, None),
        (4, NEW, 1, [10]),
    ]
    seconds = int(OLD.replace(tzinfo=dt.timezone.utc).timestamp())
    liked = [
        (1, 10, seconds, 1),  # at the build: already rated
        (1, 10, seconds + 1, 0),
        (1, 11, seconds + 30 * 86400, 1),  # the last second that counts
        (1, 12, seconds + 30 * 86400 + 1, 1),
        (2, 12, seconds + 5, 1),  # not recommended to this user
    ]
    result = past_lists.recommendation_outcomes(
        spark.createDataFrame(lists, LISTS), spark.createDataFrame(liked, "user_id int, movie_id int, timestamp long, liked int")
    )
    assert_same_rows(result.collect(), [(OLD, 1, 3, 1, 2, 1), (NEW, 1, 1, 1, 0, 0)])


def test_fresh_lists_are_compared_with_the_newest_build(spark):
    lists = [(1, OLD, 1, [7, 8]), (2, NEW, 1, [5, 5, None]), (3, NEW, 1, [6]), (4, NEW, 2, None)]
    current = spark.createDataFrame([(1, 2, 5), (1, 1, 7), (1, 3, 6), (2, 1, 5)], "user_id int, rank int, movie_id int")
    result = past_lists.recommendation_freshness(current, spark.createDataFrame(lists, LISTS))
    assert_same_rows(result.collect(), [(1, [7, 5, 6], 3, 2), (2, [5], 1, 0)])


def test_equal_rows_of_two_versions_are_matched_one_to_one(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "a")], "n int, text string")
    new = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "A")], "n int, text string")
    assert quality.row_changes(old, new).first() == (3, 4, 2, 1)
    assert quality.row_changes(old.limit(0), new.limit(0)).first() == (0, 0, 0, 0)


def test_an_earlier_gold_stays_readable_by_name(spark):
    folder = scale_folder("sf0.001")
    changes = lakejobs.gold_version_changes(spark, folder).collect()
    assert all(c.old_rows + c.added_rows - c.removed_rows == c.new_rows for c in changes)
    lakejobs.build_gold_star(spark, folder)
    other = spark.newSession()  # knows none of the first session's views
    lake = Inputs(other, folder).lake
    lake.register_views(f"gold_until_{lakejobs.GOLD_CUT}", lakejobs.GOLD_TABLES)
    for change in changes:
        assert other.table(change.table_name).count() == change.old_rows


def test_backfill_and_stream_fill_one_table(spark, tmp_path):
    folder = str(tmp_path / "landing")
    cut = int(NEW.replace(tzinfo=dt.timezone.utc).timestamp())
    land(spark, folder, "rating_messages", [message(0, "1::2::3::4", OLD), message(1, "1::2::4::5"), message(1, "1::2::4::5")], MESSAGES)
    expected = [(1, 2, 3, 4, "batch"), (1, 2, 4, 5, "stream"), (1, 2, 4, 5, "stream")]
    first = jobs.backfill_then_stream_ratings(spark, folder, cut=cut)
    assert_same_rows(first.collect(), expected)
    assert_same_rows(jobs.backfill_then_stream_ratings(spark, folder, cut=cut).collect(), expected)
    # a newer message resumes the stream, an older one begins a new version
    for row, loaded in [(message(2, "junk"), (None, None, None, None, "stream")), (message(3, "9::9::1::1", OLD), (9, 9, 1, 1, "batch"))]:
        land(spark, folder, "rating_messages", [row], MESSAGES)
        expected.append(loaded)
        assert_same_rows(jobs.backfill_then_stream_ratings(spark, folder, cut=cut).collect(), expected)


def test_rated_movies_leave_live_lists(spark, tmp_path):
    folder = str(tmp_path / "landing")
    lists = [(1, OLD, 1, [1]), (2, NEW, 1, [9]), (3, NEW, 1, [3, None, 2, 3, 1]), (4, NEW, 2, None), (5, NEW, 3, [7])]
    land(spark, folder, "stored_lists", lists, LISTS)
    land(spark, folder, "rating_messages", [message(0, "1::2::::"), message(0, "1::2::::"), message(1, "3::8::5::1")], MESSAGES)
    assert_same_rows(jobs.live_recommendation_lists(spark, folder).collect(), [(1, [3, 1], 1), (2, [], 0), (3, [7], 0)])
    land(spark, folder, "rating_messages", [message(2, "3::7::1::1"), message(3, "1::3::5::1")], MESSAGES)
    for _ in range(2):
        assert_same_rows(jobs.live_recommendation_lists(spark, folder).collect(), [(1, [1], 2), (2, [], 0), (3, [], 1)])


def test_live_lists_write_only_parts_with_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(past_lists, "LISTS_PER_PART", 5)
    folder = str(tmp_path / "landing")
    lists = [(k, NEW, k, [1, 2, 3]) for k in range(40)]
    land(spark, folder, "stored_lists", lists, LISTS)
    land(spark, folder, "rating_messages", [message(0, "99::1::5::1"), message(1, "7::99::5::1")], MESSAGES)
    jobs.live_recommendation_lists(spark, folder)
    lake = Inputs(spark, folder).lake
    (name,) = lake.files.names(lake.path("serving", "").rstrip("/"))

    def places():
        return lake._manifest("serving", name, lake.versions("serving", name)[-1])["parts"]

    before = places()
    assert len(before) > 3 and len(lake.versions("serving", name)) == 1
    land(spark, folder, "rating_messages", [message(2, "7::2::5::1"), message(3, "7::2::1::1")], MESSAGES)
    found = {r.user_id: (r.movie_ids, r.removed) for r in jobs.live_recommendation_lists(spark, folder).collect()}
    assert found == {k: ([1, 2, 3], 0) for k in range(40)} | {7: ([1, 3], 1)}
    assert sum(places()[part] != before[part] for part in before) == 1
    # Lists that land later count from the first rating on.
    land(spark, folder, "stored_lists", [(99, NEW, 99, [1, 5])], LISTS)
    late = {r.user_id: (r.movie_ids, r.removed) for r in jobs.live_recommendation_lists(spark, folder).collect()}
    assert late == found | {99: ([5], 1)}


def test_quantiles_and_distinct_counts_stay_within_their_bounds(spark):
    folder = scale_folder("sf0.01")
    i = Inputs(spark, folder)
    exact = {r[0]: r[1] for r in i.fact().groupBy("movie_id").agg(F.count_distinct("user_id")).collect()}
    for movie, raters in approx.approx_distinct_raters(i.fact()).collect():
        assert abs(raters - exact[movie]) <= max(1, 0.05 * exact[movie])
    ratings = i.history().where("rating IS NOT NULL").select("rating", F.explode(F.split("genres", "[|]")).alias("genre"))
    counts = as_multiset(ratings.select(F.trim("genre"), "rating").collect())
    for genre, *values in approx.rating_quantiles_by_genre(i.fact(), i.movies()).collect():
        mine = {rating: n for (g, rating), n in counts.items() if g == genre}
        for q, value in zip((0.1, 0.5, 0.9), values):
            assert sum(n for r, n in mine.items() if r < value) <= (q + 0.01) * sum(mine.values())
            assert sum(n for r, n in mine.items() if r > value) <= (1 - q + 0.01) * sum(mine.values())


def test_retention_skips_months_without_ratings(spark):
    january, february, april = 1706659200, 1706745600, 1711929600  # 31 January, 1 February, 1 April 2024
    rows = [(1, 5, 1, january), (1, 5, None, february), (2, 5, 1, january), (2, 5, 1, april), (3, 5, 1, april), (3, 5, 1, april)]
    fact = spark.createDataFrame(rows, "user_id int, movie_id int, rating int, timestamp long")
    expected = [(2024, 1, 0, 2, 2, 1.0), (2024, 1, 1, 1, 2, 0.5), (2024, 1, 3, 1, 2, 0.5), (2024, 4, 0, 1, 1, 1.0)]
    assert_same_rows(users.user_retention_cohorts(fact).collect(), expected)
