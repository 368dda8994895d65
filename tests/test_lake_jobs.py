"""Lake write jobs: additive evolution, partition pruning, idempotent reruns."""

from __future__ import annotations

import glob
import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from cinelake.plans import lakejobs
from cinelake.plans.inputs import Inputs
from cinelake.sources.lake import Lake
from cinelake.sources.raw import input_fingerprint
from tests.conftest import as_multiset, scale_folder

LINES = "file_name string, line_no bigint, line binary"


def landing_with_users(spark, tmp_path):
    folder = str(tmp_path / "landing")
    for name in ["movie_lines", "rating_messages", "tag_lines"]:
        spark.read.parquet(os.path.join(scale_folder("sf0.001"), f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    rows = [
        ("users_000.dat", 1, bytearray(b"1::F::25::1::00001")),
        ("users_000.dat", 2, bytearray(b"2::M::18::2::00002")),
        ("users_000_v2.dat", 1, bytearray(b"1::F::35::3::00009::DE")),
        ("users_000_v2.dat", 2, bytearray(b"3::M::56::4::00003::")),
    ]
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(folder, "member_lines.parquet"))
    return folder


def files_of(table, file_name):
    return {f for f in table.inputFiles() if f"source_file={file_name}/" in f}


def add_line(spark, folder, file_name, line_no, line):
    row = [(file_name, line_no, bytearray(line))]
    spark.createDataFrame(row, LINES).write.mode("append").parquet(os.path.join(folder, "member_lines.parquet"))


def test_country_is_added_without_rewriting_older_files(spark, tmp_path):
    folder = landing_with_users(spark, tmp_path)
    plain = lakejobs.ingest_users(spark, folder).collect()
    lake = Inputs(spark, folder).lake
    before = files_of(lake.read("silver", "users"), "users_000.dat")
    evolved = lakejobs.ingest_users_with_country(spark, folder)
    assert files_of(lake.read("silver", "users"), "users_000.dat") == before != set()
    got = {(r.user_id, r.age, r.country) for r in evolved.collect()}
    assert got == {(1, 25, None), (2, 18, None), (1, 35, "DE"), (3, 56, None)}
    assert as_multiset(evolved.drop("country").collect()) == as_multiset(plain)
    # a five-field file that lands later is added too, and stays in further runs, which write nothing
    add_line(spark, folder, "users_001.dat", 1, b"4::M::25::5::00004")
    found = []
    for _ in range(2):
        got = {(r.user_id, r.age, r.country) for r in lakejobs.ingest_users_with_country(spark, folder).collect()}
        assert got == {(1, 25, None), (2, 18, None), (1, 35, "DE"), (3, 56, None), (4, 25, None)}
        found.append(lake.versions("silver", "users"))
    assert found[0] == found[1]
    # a line is added to a file that the table has
    add_line(spark, folder, "users_001.dat", 2, b"5::F::25::5::00005")
    assert {r.user_id for r in lakejobs.ingest_users_with_country(spark, folder).collect()} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("kept", ["users_000.dat", ""])
def test_users_without_newer_files_or_lines(spark, tmp_path, kept):
    folder = landing_with_users(spark, tmp_path)
    members = os.path.join(folder, "member_lines.parquet")
    rows = spark.read.parquet(members).where(F.col("file_name") == kept).collect()
    spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(members)
    for _ in range(2):
        assert lakejobs.ingest_users_with_country(spark, folder).count() == len(rows)
        assert lakejobs.ingest_users(spark, folder).count() == len(rows)
    assert lakejobs.build_gold_star(spark, folder).where("table_name = 'dim_users'").first()["rows"] == len(rows)
    written = lakejobs.write_fact_partitioned(spark, folder)
    assert written.columns[-2:] == ["year", "month"] and (kept or written.count() == 0)


def test_failed_write_leaves_the_version_before(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.overwrite(spark.range(3), "gold", "numbers")
    with pytest.raises(Exception, match="broken"):
        lake.overwrite(spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), "gold", "numbers")
    assert lake.read("gold", "numbers").count() == 3


def test_only_changed_partitions_are_stored_and_clean_up_spares_kept_versions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))

    def rows(*months):
        return spark.createDataFrame([(m, k) for m, n in months for k in range(n)], "month int, k int")

    def folders():
        return {f.rsplit("/", 1)[0] for f in lake.read("gold", "t").inputFiles()}

    found, builds = [], [rows((1, 3), (2, 4), (None, 2)), rows((2, 4), (1, 3), (3, 1), (None, 2)), rows((1, 3), (2, 5))]
    for build in builds:
        lake.overwrite_changes(build, "gold", "t", ["month"])
        found.append(folders())
    assert len(found[1] & found[0]) == 3 and len(found[1]) == 4 and len(found[2] & found[0]) == 1
    versions = lake.versions("gold", "t")
    lake.overwrite_changes(builds[2].orderBy(F.desc("k")), "gold", "t", ["month"])
    assert folders() == found[2]  # the same rows in another order are not stored again
    assert lake.expire("gold", "t", keep=3) == [] == lake.expire("gold", "t", keep=3)
    for version, build in zip(versions[1:], builds[1:]):
        assert as_multiset(lake.read("gold", "t", version).collect()) == as_multiset(build.collect())
    with pytest.raises(FileNotFoundError):
        lake.read("gold", "t", versions[0])
    lake.expire("gold", "t", keep=1)
    left = {os.path.dirname(f) for f in glob.glob(f"{tmp_path}/lake/gold/t/data/*/*/*.parquet")}
    assert left == {f.removeprefix("file://") for f in found[2]}


def test_old_gold_versions_expire(spark, monkeypatch):
    folder = scale_folder("sf0.001")
    parsed, parse = [], lakejobs.parse_rating_values
    monkeypatch.setattr(lakejobs, "parse_rating_values", lambda *args: parsed.append(parse(*args)) or parsed[-1])
    report = lakejobs.expire_gold_versions(spark, folder).collect()
    assert len(parsed) == 1  # three builds share the parsed messages
    assert len(report) == 12 and all(r.readable == (r.version > 1) for r in report)
    assert all(r["rows"] == (r.built_rows if r.readable else None) for r in report)
    facts = {r.version: r.built_rows for r in report if r.table_name == "fact_ratings"}
    assert 0 < facts[1] < facts[2] < facts[3] == Inputs(spark, folder).built_fact().count()
    lake = Inputs(spark, folder).lake
    stored = set(lake.read("gold_history", "fact_ratings").inputFiles())
    lakejobs.expire_gold_versions(spark, folder, cuts=())
    assert set(lake.read("gold_history", "fact_ratings").inputFiles()) == stored


def test_partitioned_fact_prunes_by_year_and_month(spark):
    written = lakejobs.write_fact_partitioned(spark, scale_folder("sf0.001"))
    month = written.where((F.col("year") == 2024) & (F.col("month") == 1))
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "(month#" in plan
    assert month.count() == written.where("year = 2024 and month = 1").count() > 0


def test_reruns_leave_the_same_tables(spark, tmp_path):
    folder = landing_with_users(spark, tmp_path)
    first_bronze = lakejobs.land_bronze_files(spark, folder).count()
    second_bronze = lakejobs.land_bronze_files(spark, folder).count()
    assert first_bronze == second_bronze
    first = {r.table_name: r.rows for r in lakejobs.build_gold_star(spark, folder).collect()}
    second = {r.table_name: r.rows for r in lakejobs.build_gold_star(spark, folder).collect()}
    assert first == second and set(first) == {"dim_movies", "dim_users", "dim_time", "fact_ratings"}


def test_lookup_reads_one_user_with_a_pushed_filter(spark, tmp_path):
    from cinelake.plans import ml

    folder = str(tmp_path / "serving_landing")
    lake = Inputs(spark, folder).lake
    # a made-up precomputed list table
    rows = [(u, r, 100 * u + r, f"t{r}", "Drama", 1.0 - r / 100) for u in (1, 2, 3) for r in (3, 1, 2)]
    lists = spark.createDataFrame(rows, "user_id int, rank int, movie_id int, title string, genres string, score double")
    lake.overwrite(lists.repartition("user_id").sortWithinPartitions("user_id", "rank"), "serving", "recommendations_top10")
    found = ml.lookup_recommendations(spark, folder, 2)
    assert [(r.user_id, r.rank) for r in found.collect()] == [(2, 1), (2, 2), (2, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(user_id,2)" in plan


def test_results_stay_readable_while_their_tables_are_replaced(spark, tmp_path):
    folder = landing_with_users(spark, tmp_path)
    movies, users = lakejobs.ingest_movies(spark, folder), lakejobs.ingest_users(spark, folder)
    before = as_multiset(movies.collect())
    lakejobs.ingest_movies(spark, folder)
    lakejobs.build_gold_star(spark, folder)
    assert as_multiset(movies.collect()) == before and users.count() == 4


def test_gold_can_be_queried_while_it_is_rebuilt(spark, tmp_path):
    folder = landing_with_users(spark, tmp_path)
    lakejobs.build_gold_star(spark, folder)
    rows = lakejobs.sql_over_gold(spark, folder)
    expected = as_multiset(rows.collect())
    with ThreadPoolExecutor(2) as pool:
        rebuilds = [pool.submit(lakejobs.build_gold_star, spark, folder) for _ in range(2)]
        while not all(r.done() for r in rebuilds):
            assert as_multiset(rows.collect()) == expected
        assert all(r.result() for r in rebuilds)


def test_reconciliation_notices_a_lost_row(spark, tmp_path):
    folder = landing_with_users(spark, tmp_path)
    lakejobs.reconcile_row_counts(spark, folder)
    lake = Inputs(spark, folder).lake
    lake.overwrite(lake.read("silver", "movies").orderBy("movie_id").offset(1), "silver", "movies")
    with pytest.raises(Exception, match="movies"):
        lakejobs.reconcile_row_counts(spark, folder)


def test_replaced_input_of_the_same_name_is_noticed(spark, tmp_path):
    folder = landing_with_users(spark, tmp_path)
    messages = os.path.join(folder, "rating_messages.parquet")
    single = str(tmp_path / "single")
    spark.read.parquet(messages).coalesce(1).write.parquet(single)
    part = next(f for f in os.listdir(single) if f.startswith("part-"))
    before = input_fingerprint(spark, folder, ["rating_messages"])
    for name in os.listdir(messages):
        if name.startswith("part-"):
            shutil.copy(os.path.join(single, part), os.path.join(messages, name))
    assert input_fingerprint(spark, folder, ["rating_messages"]) != before
