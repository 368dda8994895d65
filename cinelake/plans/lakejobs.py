"""Batch jobs that land, type, model and reconcile tables in the lake.

Each job reads the raw tables of a landing folder, writes its tables to the
folder's lake and returns what it wrote, read back.  A write makes a new
version of the table, so reruns are idempotent and readers are not disturbed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import split_fields
from cinelake.operators import adjusted, merge, quality, star
from cinelake.plans.inputs import STAR_MANIFEST, Inputs
from cinelake.sources.ingest import MOVIE_COLUMNS, USER_COLUMNS, TAG_COLUMNS, bronze_lines, decode_lines, parse_member_lines
from cinelake.sources.lake import Lake, row_digests
from cinelake.sources.messages import RATING_COLUMNS, parse_rating_values, rating_messages_out

GOLD_TABLES = ["dim_movies", "dim_users", "dim_time", "fact_ratings"]
USER_SOURCE_COLUMN = "source_file"
GOLD_CUT = 1751328000  # 2025-07-01 UTC
HISTORY_CUTS = (1735689600, 1751328000)  # 2025-01-01 and 2025-07-01 UTC


def land_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land raw movie, user and tag lines unparsed in one bronze table."""
    i = Inputs(spark, folder)
    lines = bronze_lines(i.raw.movie_lines(), i.raw.member_lines(), i.raw.tag_lines())
    return i.lake.overwrite(lines, "bronze", "lines")


def ingest_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the catalog into the silver movies table, replacing it."""
    i = Inputs(spark, folder)
    return i.lake.overwrite(i.movies(), "silver", "movies").select(*MOVIE_COLUMNS)


def _user_files(i: Inputs) -> tuple[dict[str, str], set[str]]:
    """A digest of the lines of each user file, and the files that have a line with a country field."""
    lines = i.raw.member_lines().select("file_name", "line_no", "line")
    digests = {part.removeprefix("file_name="): digest for part, digest in row_digests(lines, ["file_name"]).items()}
    wide = decode_lines(lines, "UTF-8").where(F.size(split_fields(F.col("text"))) >= 6).select("file_name").distinct()
    return digests, {row["file_name"] for row in wide.collect()}


def _user_rows(i: Inputs, with_country: bool = False) -> DataFrame:
    rows = i.users(keep_source=True, with_country=with_country)
    return rows.withColumnRenamed("file_name", USER_SOURCE_COLUMN).drop("line_no")


def _write_users(i: Inputs) -> DataFrame:
    written = i.lake.overwrite(_user_rows(i), "silver", "users", partition_by=[USER_SOURCE_COLUMN])
    i.lake.record_inputs("users", _user_files(i)[0])
    return written


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all user files into the silver users table (one partition per file)."""
    i = Inputs(spark, folder)
    return _write_users(i).select(*USER_COLUMNS)


def ingest_users_with_country(spark: SparkSession, folder: str) -> DataFrame:
    """Evolve the users table additively with the country of newer files.

    Only the partitions of files with a country field, of changed files and of new files are
    written, and only once.  All others stay as they are and read back with a NULL country.
    """
    i = Inputs(spark, folder)
    lake = i.lake
    if not lake.exists("silver", "users"):
        _write_users(i)
    digests, wide = _user_files(i)
    wanted = {name: f"{digest} with country" if name in wide else digest for name, digest in digests.items()}
    written = lake.recorded_inputs("users")
    due = [name for name in wanted | written if wanted.get(name) != written.get(name)]
    if due or "country" not in lake.read("silver", "users").columns:
        rows = _user_rows(i, with_country=True).where(F.col(USER_SOURCE_COLUMN).isin(due))
        gone = [f"{USER_SOURCE_COLUMN}={name}" for name in due]
        lake.replace_partitions(rows, "silver", "users", [USER_SOURCE_COLUMN], gone)
        lake.record_inputs("users", wanted)
    return lake.read("silver", "users").select(*USER_COLUMNS, "country")


def ingest_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Parse tag files into the silver tags table with a normalised tag."""
    i = Inputs(spark, folder)
    return i.lake.overwrite(i.tags(), "silver", "tags").select(*TAG_COLUMNS)


def _write_gold(lake: Lake, layer: str, ratings: DataFrame, movies: DataFrame, users: DataFrame) -> None:
    lake.overwrite(star.dim_movies(movies), layer, "dim_movies")
    lake.overwrite(star.dim_users(users), layer, "dim_users")
    lake.overwrite(star.dim_time(ratings), layer, "dim_time")
    lake.overwrite(star.fact_ratings(ratings, movies, users), layer, "fact_ratings")


def build_gold_star(spark: SparkSession, folder: str) -> DataFrame:
    """Type raw inputs into silver, then replace the four gold tables.

    Gold is built from the silver tables read back, never from the tables
    being written.  The raw file listing is fingerprinted before reading and
    recorded once every table is written (the old record is cleared first),
    so later jobs can tell whether these tables reflect the current inputs.
    Returns each gold table with its row count.
    """
    i = Inputs(spark, folder)
    lake = i.lake
    fingerprint = i.star_fingerprint()
    lake.forget_inputs(STAR_MANIFEST)
    movies = lake.overwrite(i.movies(), "silver", "movies")
    users = _write_users(i).select(*USER_COLUMNS)
    ratings = lake.overwrite(i.parsed_ratings(), "silver", "ratings")
    _write_gold(lake, "gold", ratings, movies, users)
    lake.record_inputs(STAR_MANIFEST, fingerprint)
    counts = [
        lake.read("gold", name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in GOLD_TABLES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def gold_tables(spark: SparkSession, folder: str) -> Lake:
    """The folder's lake, (re)building gold first unless it matches the raw files."""
    i = Inputs(spark, folder)
    if not i.star_is_current():
        build_gold_star(spark, folder)
    return i.lake


def sql_over_gold(spark: SparkSession, folder: str, query: str = "SELECT * FROM fact_ratings") -> DataFrame:
    """Ad-hoc SQL over the gold tables by unqualified name."""
    lake = gold_tables(spark, folder)
    lake.register_views("gold", GOLD_TABLES)
    return spark.sql(query)


def gold_as_of(spark: SparkSession, folder: str, until: int = GOLD_CUT) -> str:
    """Build gold from messages before ``until`` (epoch seconds) and first member files only; return its layer.

    The layer keeps its name and rows in every later session: ``Lake.read`` and
    ``Lake.register_views`` take it in place of ``gold``.
    """
    i = Inputs(spark, folder)
    layer = f"gold_until_{until}"
    messages = i.raw.rating_messages().where(F.col("timestamp") < F.timestamp_seconds(F.lit(until)))
    members = i.raw.member_lines().where(~F.col("file_name").endswith(quality.NEWER_USER_FILE_SUFFIX))
    ratings = i.lake.overwrite(parse_rating_values(messages), "silver", f"ratings_until_{until}")
    _write_gold(i.lake, layer, ratings, i.movies(), parse_member_lines(members))
    return layer


def gold_version_changes(spark: SparkSession, folder: str, until: int = GOLD_CUT) -> DataFrame:
    """Rows that each gold table gained and lost from an earlier build to the current one."""
    before = gold_as_of(spark, folder, until)
    lake = gold_tables(spark, folder)
    changes = [
        quality.row_changes(lake.read(before, name), lake.read("gold", name)).select(F.lit(name).alias("table_name"), "*")
        for name in GOLD_TABLES
    ]
    return reduce(DataFrame.unionByName, changes)


def expire_gold_versions(
    spark: SparkSession, folder: str, cuts: tuple[int, ...] = HISTORY_CUTS, keep: int = 2
) -> DataFrame:
    """Build gold from the messages before each of ``cuts`` (epoch seconds) and from all, then keep the newest versions.

    Every build is a version of its own and stores only what differs from the one before: whole dimensions, and
    months of the fact.  Removal frees what no kept version uses.  Returns each table's rows when built and, where
    it can still be read, now.
    """
    i = Inputs(spark, folder)
    lake, layer = i.lake, "gold_history"
    movies, users = i.movies(), i.users()
    # Every build reads its ratings twice, to compare and to store them, so the messages are parsed once for all.
    parsed = star.with_calendar_month(parse_rating_values(i.raw.rating_messages(), F.col("timestamp").alias("sent"))).persist()
    built = []
    for number, until in enumerate([*cuts, None], 1):
        known = parsed if until is None else parsed.where(F.col("sent") < F.timestamp_seconds(F.lit(until)))
        ratings = lake.overwrite_changes(known.drop("sent"), layer, "ratings", ["year", "month"])
        tables = {
            "dim_movies": (star.dim_movies(movies), []),
            "dim_users": (star.dim_users(users), []),
            "dim_time": (star.dim_time(ratings), []),
            "fact_ratings": (star.with_calendar_month(star.fact_ratings(ratings, movies, users)), ["year", "month"]),
        }
        for name, (rows, partition_by) in tables.items():
            count = lake.overwrite_changes(rows, layer, name, partition_by).count()
            built.append((name, number, count, lake.versions(layer, name)[-1]))
    parsed.unpersist()
    for name in [*GOLD_TABLES, "ratings"]:
        lake.expire(layer, name, keep)
    report = []
    for name, number, count, version in built:
        readable = version in lake.versions(layer, name)
        report.append((name, number, count, readable, lake.read(layer, name, version).count() if readable else None))
    return spark.createDataFrame(report, "table_name string, version int, built_rows long, readable boolean, rows long")


def write_fact_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The fact partitioned by UTC event year and month (NULL in its own partition)."""
    i = Inputs(spark, folder)
    rows = star.with_calendar_month(i.fact()).hint("rebalance", "year", "month")  # few files a month
    written = i.lake.overwrite(rows, "gold", "fact_by_month", partition_by=["year", "month"])
    return written.select(*RATING_COLUMNS, "year", "month")


def upsert_users_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all user files into a table holding the newest record per id."""
    i = Inputs(spark, folder)
    lake = i.lake
    incoming = merge.latest_user_records(i.users(keep_source=True, with_country=True))
    if lake.exists("silver", "users_latest"):
        merged = merge.merge_user_records(lake.read("silver", "users_latest"), incoming)
        table = lake.overwrite(merged, "silver", "users_latest")
    else:
        table = lake.overwrite(incoming, "silver", "users_latest")
    return table.select("user_id", *merge.USER_VALUES)


def latest_rating_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed ratings table with each pair's latest rating and rating count."""
    i = Inputs(spark, folder)
    lake = i.lake
    incoming = merge.latest_rating_per_pair(i.fact())
    if lake.exists("gold", "ratings_latest"):
        merged = merge.merge_latest_ratings(lake.read("gold", "ratings_latest"), incoming)
        return lake.overwrite(merged, "gold", "ratings_latest")
    return lake.overwrite(incoming, "gold", "ratings_latest")


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ratings that never reach the fact, by reason."""
    i = Inputs(spark, folder)
    return quality.orphan_ratings(i.ratings(), i.movies(), i.users())


def quarantine_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed movie, user and tag lines with a reason, written beside silver."""
    i = Inputs(spark, folder)
    bad = quality.quarantine_text_lines(i.raw.movie_lines(), i.raw.member_lines(), i.raw.tag_lines())
    return i.lake.overwrite(bad, "quarantine", "text_lines")


def quarantine_rating_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed rating messages, one per broker message, with a reason."""
    i = Inputs(spark, folder)
    bad = quality.quarantine_rating_messages(i.raw.rating_messages())
    return i.lake.overwrite(bad, "quarantine", "rating_messages")


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Input, skipped, silver and quarantined rows per source; fails on loss.

    Silver rows are counted in the stored tables; tables that the lake lacks are ingested first.
    """
    i = Inputs(spark, folder)
    raw, lake = i.raw, i.lake
    for name, ingest in (("movies", ingest_movies), ("users", ingest_users), ("tags", ingest_tags)):
        if not lake.exists("silver", name):
            ingest(spark, folder)
    if not lake.exists("silver", "ratings"):
        lake.overwrite(i.parsed_ratings(), "silver", "ratings")
    parts = [
        quality.line_source_counts(raw.movie_lines(), lake.read("silver", "movies"), "movies"),
        quality.line_source_counts(raw.member_lines(), lake.read("silver", "users"), "users"),
        quality.line_source_counts(raw.tag_lines(), lake.read("silver", "tags"), "tags"),
        quality.message_source_counts(raw.rating_messages(), lake.read("silver", "ratings")),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    table = i.lake.overwrite(counts, "quarantine", "reconciliation")
    quality.check_reconciliation([r.asDict() for r in table.collect()])
    return table


def publish_ratings_to_topic(spark: SparkSession, folder: str, sink: dict | None = None) -> DataFrame:
    """Backfill parsed ratings into the ratings topic as unkeyed text messages.

    ``sink`` selects a broker (``{"format": "kafka", "options": {...}}``,
    needs the Kafka connector on the classpath); by default the messages are
    written as files to the lake's message folder.  Offsets are the broker's to give, so
    these files have none.
    """
    i = Inputs(spark, folder)
    messages = rating_messages_out(i.ratings())
    if sink and sink.get("format") == "kafka":
        messages.write.format("kafka").options(**sink.get("options", {})).save()
        return messages
    return i.lake.overwrite(messages, "bronze", "ratings_topic")


def adjusted_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's rating corrected for generous and harsh users, from the stored latest ratings."""
    return adjusted.adjusted_movie_ratings(latest_rating_per_pair(spark, folder))
