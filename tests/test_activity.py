"""Similar movies, active users, bursts, sessions and conversions against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.operators import activity, conversions
from cinelake.plans import dashboard
from cinelake.plans.inputs import Inputs
from cinelake.plans.sql import reference_sql
from cinelake.streaming import jobs
from cinelake.streaming.sources import StreamSource
from tests.conftest import assert_same_rows, duck_for, scale_folder
from tests.test_streaming import message, write_messages

DAY = 86400


def liked(spark, users: int, movies: int, degree: int):
    draw = random.Random(9)
    rows = [(u, m, 1) for u in range(users) for m in {int(movies * draw.random() ** 2) for _ in range(degree)}]
    return spark.createDataFrame(rows, "user_id int, movie_id int, liked int"), rows


def test_active_users_of_any_span(spark):
    folder = scale_folder("sf0.01")
    counts = duck_for(folder).execute(
        reference_sql("fact_ratings").rsplit("SELECT", 1)[0]
        + """, days AS (SELECT DISTINCT user_id, ('1970-01-01'::DATE + (floor("timestamp" / 86400.0))::INTEGER) AS date
                        FROM fact WHERE "timestamp" BETWEEN -60000000000 AND 250000000000)
        SELECT a.date, count(DISTINCT b.user_id) FILTER (b.date = a.date), count(DISTINCT b.user_id) FILTER (b.date > a.date - 7),
               count(DISTINCT b.user_id) FROM (SELECT DISTINCT date FROM days) a
        JOIN days b ON b.date BETWEEN a.date - 29 AND a.date GROUP BY a.date"""
    ).fetchall()
    found = {r.date: tuple(r)[1:] for r in dashboard.active_users_any_period(spark, folder).collect()}
    assert set(found) == {r[0] for r in counts} and len(found) > 300
    for date, *exact in counts:
        assert all(abs(a - b) <= max(2, 0.05 * b) for a, b in zip(found[date], exact, strict=True))

    lake = Inputs(spark, folder).lake
    before = set(lake.read("gold", "daily_user_sketches").inputFiles())
    first = dashboard.active_users_between(spark, folder, "2024-03-05", "2024-04-20")
    new = [(10**6 + k, 1, 5, 1710000000 + k) for k in range(50)]  # 2024-03-09
    for _ in range(2):  # ratings that are added twice don't count twice
        dashboard.add_active_users(spark, folder, spark.createDataFrame(new, jobs.RATING_SCHEMA))
        assert abs(dashboard.active_users_between(spark, folder, "2024-03-05", "2024-04-20") - first - 50) <= max(2, 0.05 * first)
    changed = before ^ set(lake.read("gold", "daily_user_sketches").inputFiles())
    assert changed and all("month=2024-03/" in f for f in changed)
    lake.forget_inputs("daily_user_sketches")


def bursts_plainly(rows, least):
    raters = defaultdict(lambda: defaultdict(set))
    for user, movie, _, time in rows:
        raters[movie][time // DAY].add(user)
    found = []
    for movie, days in raters.items():
        first, last = min(days), max(days)
        total = sum(map(len, days.values()))
        allowance = -(-2 * total // (last - first + 1))
        excess, run = 0, []
        for day in range(first, last + 2):
            n = len(days.get(day, ()))
            excess = max(0, excess + n - allowance) if day <= last else 0
            if excess:
                run.append((day, n, excess))
            elif run:
                peak = max(run, key=lambda r: (r[2], -r[0]))
                if peak[2] >= least:
                    found.append((movie, run[0][0], peak[0], sum(r[1] for r in run if r[0] <= peak[0]), peak[2]))
                run = []
    epoch = dt.date(1970, 1, 1)
    return [(m, epoch + dt.timedelta(a), epoch + dt.timedelta(b), n, e) for m, a, b, n, e in found]


def test_bursts_equal_a_plain_loop(spark):
    draw = random.Random(4)
    rows = []
    for movie in range(40):  # made-up movies with quiet and busy days
        for day in draw.sample(range(-20, 200), 30):
            busy = draw.random() < 0.2
            rows += [(draw.randrange(60), movie, 4, day * DAY + draw.randrange(DAY)) for _ in range(25 if busy else draw.randrange(1, 4))]
    fact = spark.createDataFrame(rows, jobs.RATING_SCHEMA)
    for least in (1, 10):
        wanted = bursts_plainly(rows, least)
        assert_same_rows(activity.rating_bursts(fact.union(fact), least).collect(), wanted)
        assert len(wanted) > 20


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_bursts_equal_a_plain_loop(spark, scale):
    rows = [r for r in Inputs(spark, scale_folder(scale)).built_fact().collect() if -62135596800 <= r.timestamp < 253402300800]
    rows = [r for r in rows if abs(r.timestamp) < 10**10]  # the plain loop visits every day
    fact = spark.createDataFrame(rows, jobs.RATING_SCHEMA)
    assert_same_rows(activity.rating_bursts(fact).collect(), bursts_plainly(rows, 10))


def test_late_rating_joins_two_sessions_across_restarts(spark, tmp_path):
    topic = str(tmp_path / "topic")
    source = StreamSource(folder=f"{topic}/*", max_files_per_trigger=1)

    def run(name, *values):
        write_messages(spark, topic, name, [message(v.encode(), k) for k, v in enumerate(values)])
        return sorted(map(tuple, jobs.rating_sessions(spark, str(tmp_path), source).collect()))

    assert run("a", "1::5::4::1000", "1::6::4::4000", "2::5::x::1000") == [(1, 1000, 1000, 1, 1), (1, 4000, 4000, 1, 1), (2, 1000, 1000, 1, 1)]
    assert run("b", "1::5::3::2800", "1::::3::5801")[:2] == [(1, 1000, 4000, 3, 2), (1, 5801, 5801, 1, 0)]
    assert run("c", "1::7::3::4001", "x", "::7::3::4001") == [(1, 1000, 5801, 5, 3), (2, 1000, 1000, 1, 1)]


def test_conversions_of_streams_in_any_order(spark, tmp_path):
    folder = scale_folder("sf0.01")
    requests = spark.read.parquet(os.path.join(folder, "rec_requests.parquet"))
    messages = spark.read.parquet(os.path.join(folder, "rating_messages.parquet"))
    asked, topic = str(tmp_path / "asked"), str(tmp_path / "topic")
    sources = [StreamSource(folder=f"{f}/*", max_files_per_trigger=1) for f in (topic, asked)]
    for part in range(3):  # requests come before, with and after their ratings
        messages.where(F.pmod(F.hash("offset"), F.lit(3)) == part).write.parquet(f"{topic}/{part}")
        requests.where(F.pmod(F.hash("request_id"), F.lit(3)) == part).write.parquet(f"{asked}/{part}")
        found = jobs.request_conversions(spark, str(tmp_path), *sources)
    wanted = duck_for(folder).execute(reference_sql("request_conversions")).fetchall()
    assert_same_rows(found.collect(), wanted)
    assert sum(r[3] > 0 for r in wanted) > 5


def test_ratings_pass_their_requests_without_being_gathered_or_sorted(spark):
    ratings = spark.createDataFrame([(1, 7, 100), (1, 7, 100), (1, 8, 90_000)], "user_id int, movie_id int, timestamp long")
    asked = spark.createDataFrame([(5, 1, dt.datetime(1970, 1, 1, 0, 1))], conversions.REQUEST_SCHEMA)
    rated = conversions.rated_times(ratings)
    assert rated.count() == 3
    found = conversions.following_ratings(asked, rated)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert [tuple(r) for r in found.collect()] == [(5, 7, 100)]
