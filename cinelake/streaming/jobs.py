"""Stream jobs over the ratings topic and tag files of a landing folder.

Each job streams one raw table of the folder (standing in for the broker
topic or the landing directory), writes to the folder's lake through an
exactly-once sink, and returns the resulting table read back.  Checkpoints
live in the lake under ``checkpoints/<job>`` and belong to that job alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import decode_utf8
from cinelake.operators import conversions, past_lists, sessions, star
from cinelake.plans.inputs import Inputs
from cinelake.sources.ingest import TAG_COLUMNS, parse_tag_lines
from cinelake.sources.lake import partition_name, row_digests
from cinelake.sources.messages import RATING_COLUMNS, decode_messages, parse_rating_values, rating_fields
from cinelake.functions import parsed_row
from cinelake.streaming import aggregates
from cinelake.streaming.sinks import append_to_files, per_batch_folders, read_appended, run_available
from cinelake.streaming.sources import StreamSource, raw_table_source, read_line_files, read_requests, read_topic

RATING_SCHEMA = "user_id int, movie_id int, rating int, timestamp bigint"
ARCHIVE_SCHEMA = "key string, value string, timestamp timestamp"
MESSAGE_KEY = ["topic", "partition", "offset"]
DEDUP_SCHEMA = (
    "topic string, partition int, offset bigint, broker_time timestamp, "
    "user_id int, movie_id int, rating int, event_time bigint"
)
BOARD_SCHEMA = "movie_id int, messages bigint, count bigint, rating_sum bigint, last_event bigint"
LOADED_SCHEMA = f"{RATING_SCHEMA}, loaded_by string"
BACKFILL_CUT = 1751328000  # 2025-07-01 UTC
PAIR_SCHEMA = "user_id int, movie_id int"
HEAVY_HITTER_COUNTERS = 2000
HEAVY_HITTER_SHARE = 0.01


def _topic(spark: SparkSession, folder: str, source: StreamSource | None) -> DataFrame:
    return read_topic(spark, source or raw_table_source(folder, "rating_messages"))


def stream_ratings_to_silver(spark: SparkSession, folder: str, source: StreamSource | None = None) -> DataFrame:
    """Parse each rating message and append it to the silver rating table."""
    lake = Inputs(spark, folder).lake
    table = lake.path("silver", "rating")
    parsed = parse_rating_values(_topic(spark, folder, source))
    run_available(append_to_files(parsed, table, lake.path("checkpoints", "rating_to_silver")))
    return read_appended(spark, table, RATING_SCHEMA)


def archive_topic_stream(spark: SparkSession, folder: str, source: StreamSource | None = None) -> DataFrame:
    """Archive a topic unparsed as key, value and broker time."""
    lake = Inputs(spark, folder).lake
    table = lake.path("bronze", "topic_archive")
    decoded = decode_messages(_topic(spark, folder, source))
    run_available(append_to_files(decoded, table, lake.path("checkpoints", "topic_archive")))
    return read_appended(spark, table, ARCHIVE_SCHEMA)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Broker coordinates and time beside the parsed rating fields."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        parsed_row(*rating_fields(decode_utf8("value"))),
    ).withColumnRenamed("timestamp", "event_time")


def stream_dedup_messages(spark: SparkSession, folder: str, source: StreamSource | None = None) -> DataFrame:
    """Keep each broker message once, however late a replay arrives.

    The written table is the memory: a micro-batch drops its own repeats and the messages that earlier
    batches wrote, of which it reads the range of its offsets only.  Producer retries have
    new offsets and stay.
    """
    lake = Inputs(spark, folder).lake
    table, batch = lake.path("silver", "rating_messages_once"), aggregates.BATCH_COLUMN

    def handle(messages: DataFrame, batch_id: int) -> None:
        once = messages.dropDuplicates(MESSAGE_KEY)
        first, last = messages.agg(F.min("offset"), F.max("offset")).first()
        written = aggregates.read_partials(spark, table, DEDUP_SCHEMA, keep_batch=True)
        seen = written.where((F.col(batch) < batch_id) & F.col("offset").between(first, last)).select(*MESSAGE_KEY)
        aggregates.write_partial(parsed_messages(once.join(seen, MESSAGE_KEY, "left_anti")), table, batch_id)

    run_available(per_batch_folders(_topic(spark, folder, source), lake.path("checkpoints", "messages_once"), handle))
    return aggregates.read_partials(spark, table, DEDUP_SCHEMA)


def stream_hourly_rating_counts(spark: SparkSession, folder: str, source: StreamSource | None = None) -> DataFrame:
    """Ratings per event-time hour, late rows counted in their own hour."""
    lake = Inputs(spark, folder).lake
    partials = lake.path("gold", "hourly_rating_partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        aggregates.write_partial(aggregates.hourly_partials(parse_rating_values(batch)), partials, batch_id)

    run_available(per_batch_folders(_topic(spark, folder, source), lake.path("checkpoints", "hourly_counts"), handle))
    return aggregates.hourly_counts(aggregates.read_partials(spark, partials, aggregates.HOURLY_PARTIAL_SCHEMA))


def stream_movie_running_stats(spark: SparkSession, folder: str, source: StreamSource | None = None) -> DataFrame:
    """Running message count, rating count, mean and last event per movie.

    A stateful streaming aggregation: per-movie sums live in the query's
    checkpointed state store (partially aggregated in each micro-batch, so
    the hot movie is combined before the shuffle), and every micro-batch
    replaces the board with the complete current result, which a replayed
    batch simply writes again.
    """
    lake = Inputs(spark, folder).lake
    parsed = parse_rating_values(_topic(spark, folder, source)).where(F.col("movie_id").isNotNull())
    running = parsed.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("rating").alias("count"),
        F.sum("rating").cast("long").alias("rating_sum"),
        F.max("timestamp").alias("last_event"),
    )

    def replace_board(batch: DataFrame, batch_id: int) -> None:
        lake.overwrite(batch, "gold", "movie_running_stats")

    writer = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", lake.path("checkpoints", "movie_running_stats"))
        .foreachBatch(replace_board)
    )
    run_available(writer)
    if lake.exists("gold", "movie_running_stats"):
        table = lake.read("gold", "movie_running_stats")
    else:  # no message has arrived yet
        table = spark.createDataFrame([], BOARD_SCHEMA)
    return table.select(
        "movie_id",
        "messages",
        "count",
        F.try_divide(F.col("rating_sum").cast("double"), F.col("count").cast("double")).alias("avg_rating"),
        "last_event",
    )


def approx_top_movies_stream(
    spark: SparkSession,
    folder: str,
    source: StreamSource | None = None,
    k: int = HEAVY_HITTER_COUNTERS,
    share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Movies holding at least ``share`` of rated messages, in bounded memory."""
    lake = Inputs(spark, folder).lake
    summary = aggregates.MisraGries(spark, lake.path("gold", "heavy_hitters"), k)

    def handle(batch: DataFrame, batch_id: int) -> None:
        movies = parse_rating_values(batch).where(F.col("movie_id").isNotNull()).persist()
        counts = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"))
        total = movies.agg(F.count(F.lit(1)).alias("total"))
        summary.add_batch(counts, total, batch_id)
        movies.unpersist()

    run_available(per_batch_folders(_topic(spark, folder, source), lake.path("checkpoints", "heavy_hitters"), handle))
    return summary.heavy_hitters(share)


def stream_tags_to_silver(spark: SparkSession, folder: str, source: StreamSource | None = None) -> DataFrame:
    """Parse tag lines as they land and append them to the silver tags table."""
    lake = Inputs(spark, folder).lake
    table = lake.path("silver", "tags_stream")
    lines = read_line_files(spark, source or raw_table_source(folder, "tag_lines"))
    run_available(append_to_files(parse_tag_lines(lines), table, lake.path("checkpoints", "tags_to_silver")))
    schema = "file_name string, line_no bigint, user_id int, movie_id int, tag string, tag_norm string, timestamp bigint"
    return read_appended(spark, table, schema).select(*TAG_COLUMNS)


def merge_new_ratings_into_fact(spark: SparkSession, folder: str, source: StreamSource | None = None) -> DataFrame:
    """Refresh the fact incrementally from new rating messages and changed dimensions.

    Every parsed rating is kept, orphans too, in a folder per micro-batch.  A run finds the months of new
    ratings, and of ratings whose user or movie has another number of dimension rows than before.  It joins
    those months again and replaces their partitions; without any, it writes nothing.  A run that broke off
    is simply done again.
    """
    i = Inputs(spark, folder)
    lake, name = i.lake, "fact_incremental"
    ratings_path, batch, month = lake.path("silver", "ratings_by_batch"), aggregates.BATCH_COLUMN, ["year", "month"]

    def handle(rows: DataFrame, batch_id: int) -> None:
        known = star.with_calendar_month(parse_rating_values(rows).where(F.col("timestamp").isNotNull()))
        aggregates.write_partial(known.sortWithinPartitions(*month), ratings_path, batch_id)

    run_available(per_batch_folders(_topic(spark, folder, source), lake.path("checkpoints", "fact_merge"), handle))
    ratings = aggregates.read_partials(spark, ratings_path, f"{RATING_SCHEMA}, year int, month int", keep_batch=True)
    merged = int(lake.recorded_inputs(name).get("batches", 0))
    batches = (ratings.agg(F.max(batch)).first()[0] or 0) + 1 if not ratings.isEmpty() else 0
    due = ratings.where(F.col(batch) >= merged).select(*month)
    changed_dimensions = {}
    for key, dimension in {"movie_id": i.movies(), "user_id": i.users()}.items():
        table = f"fact_lines_per_{key}"
        now = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("lines"))
        before = lake.read("gold", table) if lake.exists("gold", table) else now.limit(0)
        both = now.join(before.withColumnRenamed("lines", "before"), key, "full")
        changed = both.where(~F.col("lines").eqNullSafe(F.col("before"))).select(key)
        if not changed.isEmpty():
            changed_dimensions[table] = now
            due = due.unionByName(ratings.join(changed, key, "left_semi").select(*month))
    parts = [row[0] for row in due.select(partition_name(month)).distinct().collect()]  # one per month at most
    if parts or not lake.exists("gold", name):
        again = ratings.where(partition_name(month).isin(parts))
        fact = star.with_calendar_month(star.fact_ratings(again, i.movies(), i.users()))
        lake.replace_partitions(fact, "gold", name, month, gone=parts)
    for table, now in changed_dimensions.items():
        lake.overwrite(now, "gold", table)
    if batches != merged:
        lake.record_inputs(name, {"batches": str(batches)})
    return lake.read("gold", name).select(*RATING_COLUMNS)


def backfill_then_stream_ratings(
    spark: SparkSession, folder: str, source: StreamSource | None = None, cut: int = BACKFILL_CUT
) -> DataFrame:
    """Load ratings that the broker got before ``cut`` (epoch seconds) as a batch, then stream the others into the same table.

    The batch part is a new version of the table, which the stream and its checkpoint belong to.  A
    later run resumes them.  Only if older messages have landed since does it begin a new version.
    """
    i = Inputs(spark, folder)
    lake, name = i.lake, f"ratings_backfilled_{cut}"
    past = F.col("timestamp") < F.timestamp_seconds(F.lit(cut))
    messages = i.raw.rating_messages().where(past)
    table = lake.current_folder("silver", name)
    if not table or read_appended(spark, table, LOADED_SCHEMA).where("loaded_by = 'batch'").count() != messages.count():
        table = lake.new_folder("silver", name)
        parse_rating_values(messages).withColumn("loaded_by", F.lit("batch")).write.parquet(table)
        lake.publish_folder("silver", name, table)
    newer = parse_rating_values(_topic(spark, folder, source).where(~past)).withColumn("loaded_by", F.lit("stream"))
    checkpoint = lake.path("checkpoints", f"{name}/{table.rsplit('/', 1)[-1]}")
    run_available(append_to_files(newer, table, checkpoint))
    return read_appended(spark, table, LOADED_SCHEMA)


def live_recommendation_lists(spark: SparkSession, folder: str, source: StreamSource | None = None) -> DataFrame:
    """Take a movie off a user's newest stored list as soon as the user rates it.

    The current lists are a table in parts by user, and a micro-batch writes only the parts with users who rated a
    listed movie.  Another set of starting lists has a table and a stream of its own, which reads all ratings again.
    """
    i = Inputs(spark, folder)
    lake = i.lake
    start = lake.overwrite_changes(past_lists.starting_lists(i.raw.table("stored_lists")), "staging", "starting_lists")
    digest = row_digests(start, [])[""].replace(":", "_")
    name, part = f"live_lists_{digest}", past_lists.PART
    found = lake.path("staging", f"{name}_rated")
    if not lake.exists("serving", name):
        lists = past_lists.in_parts(start).repartition(part).sortWithinPartitions(part, "user_id")
        lake.overwrite(lists, "serving", name, [part])

    def handle(batch: DataFrame, batch_id: int) -> None:
        lists = lake.read("serving", name)
        listed = lists.select(part, "user_id", F.explode("movie_ids").alias("movie_id"))
        rated = parse_rating_values(batch).select("user_id", "movie_id")
        aggregates.write_partial(listed.join(rated, ["user_id", "movie_id"], "left_semi"), found, batch_id)
        gone = spark.read.schema(f"{PAIR_SCHEMA}, {part} int").parquet(aggregates.batch_folder(found, batch_id))
        parts = [row[0] for row in gone.select(part).distinct().collect()]
        if parts:
            changed = past_lists.without_rated(lists.where(F.col(part).isin(parts)), gone)
            lake.replace_partitions(changed.repartition(part).sortWithinPartitions(part, "user_id"), "serving", name, [part])

    run_available(per_batch_folders(_topic(spark, folder, source), lake.path("checkpoints", name), handle))
    return lake.read("serving", name).drop(part)


def rating_sessions(
    spark: SparkSession, folder: str, source: StreamSource | None = None, gap: int = sessions.GAP_SECONDS
) -> DataFrame:
    """Group the rating stream into sittings: runs of a user's ratings with pauses of at most ``gap`` seconds.

    Each micro-batch stores its ratings summed per user and slot of time.  The sessions are read from all
    slots, so a late rating counts in its own session, and may join two.
    """
    lake = Inputs(spark, folder).lake
    slots = lake.path("gold", f"session_slots_{gap}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        aggregates.write_partial(sessions.session_slots(parse_rating_values(batch), gap), slots, batch_id)

    run_available(per_batch_folders(_topic(spark, folder, source), lake.path("checkpoints", f"sessions_{gap}"), handle))
    return sessions.sessions_of_slots(aggregates.read_partials(spark, slots, sessions.SLOT_SCHEMA), gap)


def request_conversions(
    spark: SparkSession, folder: str, source: StreamSource | None = None, requests: StreamSource | None = None
) -> DataFrame:
    """Follow requests and ratings as streams; show which requests led their user to rate something within a day.

    One query reads both streams.  A micro-batch stores its requests and ratings, and the matches of its requests with
    all ratings so far and of its ratings with all earlier requests.  So a pair is found with the later of
    its two rows, however late that is.
    """
    lake = Inputs(spark, folder).lake
    kept = {name: lake.path("gold", f"conversion_{name}") for name in ("requests", "ratings", "followed")}
    batch = aggregates.BATCH_COLUMN
    asked = read_requests(spark, requests or raw_table_source(folder, "rec_requests"))
    rated = _topic(spark, folder, source).select(F.col("value"))
    both = asked.select("request_id", "user_id", "requested_at").unionByName(rated, allowMissingColumns=True)

    def handle(rows: DataFrame, batch_id: int) -> None:
        new_requests = rows.where("request_id IS NOT NULL").select("request_id", "user_id", "requested_at")
        new_ratings = conversions.rated_times(parse_rating_values(rows.where("request_id IS NULL")))
        aggregates.write_partial(new_requests, kept["requests"], batch_id)
        aggregates.write_partial(new_ratings, kept["ratings"], batch_id)
        requests_now = aggregates.read_partials(spark, kept["requests"], conversions.REQUEST_SCHEMA, keep_batch=True)
        ratings_now = aggregates.read_partials(spark, kept["ratings"], conversions.RATED_SCHEMA, keep_batch=True)
        ratings_now = ratings_now.where(F.col(batch) <= batch_id)
        added = conversions.following_ratings(requests_now.where(F.col(batch) == batch_id), ratings_now)
        late = conversions.following_ratings(
            requests_now.where(F.col(batch) < batch_id), ratings_now.where(F.col(batch) == batch_id)
        )
        aggregates.write_partial(added.unionByName(late), kept["followed"], batch_id)

    run_available(per_batch_folders(both, lake.path("checkpoints", "request_conversions"), handle))
    return conversions.request_conversions(
        aggregates.read_partials(spark, kept["requests"], conversions.REQUEST_SCHEMA),
        aggregates.read_partials(spark, kept["followed"], conversions.FOLLOWED_SCHEMA),
    )
