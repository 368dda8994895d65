"""Dashboard, catalog and per-user analytics jobs over one landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import activity, analytics, approx, messages, past_lists, similar, star, tags, taste, users
from cinelake.plans.inputs import Inputs
from cinelake.session import code_digest


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures: users, movies, ratings and mean rating."""
    i = Inputs(spark, folder)
    return analytics.dashboard_kpis(i.users(), i.movies(), i.fact())


def movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: number of non-NULL ratings and mean rating in the fact."""
    return analytics.movie_stats(Inputs(spark, folder).fact())


def popular_movies(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """The ``n`` most rated movies with mean rating, title and genres."""
    i = Inputs(spark, folder)
    return analytics.popular_movies(i.fact(), i.movies(), n)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per rating value."""
    return analytics.rating_distribution(Inputs(spark, folder).fact())


def genre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each genre token in the catalog."""
    return analytics.genre_distribution(Inputs(spark, folder).movies())


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted genre vocabulary of the catalog with 0-based positions."""
    return analytics.genre_vocabulary(Inputs(spark, folder).movies())


def movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog row with its clean list of genre tokens."""
    return Inputs(spark, folder).movie_genres()


def liked_flags(spark: SparkSession, folder: str, threshold: int = analytics.LIKE_THRESHOLD) -> DataFrame:
    """Fact rows flagged liked when the rating reaches the threshold."""
    return analytics.with_liked(Inputs(spark, folder).fact(), threshold)


def rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies each user has rated."""
    return analytics.rated_movies(Inputs(spark, folder).fact())


def table_preview(spark: SparkSession, folder: str, n: int = 5, tail: bool = False) -> DataFrame:
    """First (or last) rows of the fact in a stated order."""
    return analytics.table_preview(Inputs(spark, folder).fact(), n, tail)


def fact_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The rating fact: ratings with a known user, movie and time."""
    return Inputs(spark, folder).fact()


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every distinct rating event time, in UTC."""
    return star.dim_time(Inputs(spark, folder).ratings())


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One demographic profile per user id, from its first line."""
    return Inputs(spark, folder).profiles()


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's ratings with liked flag, title and genres."""
    return Inputs(spark, folder).history()


def recent_ratings(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Each user's ``n`` most recent ratings."""
    i = Inputs(spark, folder)
    return users.recent_ratings(i.fact(), i.movies(), n)


def genre_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and genre, how many ratings were liked."""
    i = Inputs(spark, folder)
    return users.genre_preferences(i.liked(), i.movies())


def user_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user rating volume, distinct movies, mean, like share, active period."""
    return users.user_activity_stats(Inputs(spark, folder).liked())


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per calendar month: volume, mean rating, active users."""
    return users.monthly_rating_trend(Inputs(spark, folder).fact())


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: ratings, rated, mean rating and like share."""
    i = Inputs(spark, folder)
    return users.genre_rating_stats(i.liked(), i.movies())


def genre_demographic_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Like rate per genre by gender and age group."""
    i = Inputs(spark, folder)
    return users.genre_demographic_heatmap(i.liked(), i.movies(), i.profiles())


def demographic_popular_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Most rated movies per gender and age group."""
    i = Inputs(spark, folder)
    return users.demographic_popular_movies(i.fact(), i.profiles(), n)


def release_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog size, ratings and mean rating per release year."""
    i = Inputs(spark, folder)
    return analytics.release_year_stats(i.movies(), i.fact())


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per movie from a fixed-size sketch."""
    return approx.approx_distinct_raters(Inputs(spark, folder).fact())


def approx_rating_quantiles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """10th, 50th and 90th percentile rating per genre."""
    i = Inputs(spark, folder)
    return approx.rating_quantiles_by_genre(i.fact(), i.movies())


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages with key and value as text."""
    return Inputs(spark, folder).messages()


def parse_rating_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating message parsed into user, movie, rating and event time."""
    return Inputs(spark, folder).parsed_ratings()


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late messages per UTC broker day."""
    return messages.late_arrival_report(Inputs(spark, folder).raw.rating_messages())


def retry_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Values that producers sent under more than one offset."""
    return messages.retry_duplicate_report(Inputs(spark, folder).raw.rating_messages())


def normalize_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of every normalised tag."""
    return tags.normalize_tags(Inputs(spark, folder).tags())


def tag_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag word: lines containing it and total occurrences."""
    return tags.tag_token_counts(tags.normalize_tags(Inputs(spark, folder).tags()))


def tag_tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight of each word in each tag line."""
    return tags.tag_tfidf(tags.normalize_tags(Inputs(spark, folder).tags()))


def tag_sentiment_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: labelled tag counts by sentiment and net sentiment."""
    i = Inputs(spark, folder)
    return tags.tag_sentiment_by_movie(i.tags(), i.raw.tag_labels())


def sentiment_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled tag sentiment per calendar month."""
    i = Inputs(spark, folder)
    return tags.sentiment_trend_monthly(i.tags(), i.raw.tag_labels())


def weekday_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, mean rating and active users per UTC day of week."""
    return users.weekday_rating_profile(Inputs(spark, folder).fact())


def genre_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and like share per genre and calendar month."""
    i = Inputs(spark, folder)
    return users.genre_monthly_trend(i.liked(), i.movies())


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users who began rating in a month, how many rate in each later month."""
    return users.user_retention_cohorts(Inputs(spark, folder).fact())


def recommendation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per past list build, how many recommended movies their users then rated and liked."""
    i = Inputs(spark, folder)
    return past_lists.recommendation_outcomes(i.raw.table("stored_lists"), i.liked())


def _stored_history(i: Inputs) -> tuple[DataFrame, DataFrame]:
    """Rating history and profiles, stored in the order of user ids; written again once their inputs change."""
    inputs = i.star_fingerprint() | {"history_code": code_digest(analytics, users)}
    if i.lake.built_from("user_pages", inputs):
        return i.lake.read("serving", "user_history"), i.lake.read("serving", "user_profiles")
    # The time spreads a very active user over several files.
    history = i.history().repartitionByRange("user_id", "timestamp").sortWithinPartitions("user_id", "timestamp")
    profiles = i.profiles().repartitionByRange("user_id").sortWithinPartitions("user_id")
    stored = i.lake.overwrite(history, "serving", "user_history"), i.lake.overwrite(profiles, "serving", "user_profiles")
    i.lake.record_inputs("user_pages", inputs)
    return stored


def user_pages(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Profile, newest ratings and genre preferences of every user in the recommendation requests."""
    i = Inputs(spark, folder)
    requested = i.raw.rec_requests().select("user_id").where("user_id IS NOT NULL").distinct()
    return users.user_pages(requested, *_stored_history(i), n)


def user_page(spark: SparkSession, folder: str, user_id: int, n: int = 20) -> DataFrame:
    """The page of one user; the scan skips the files and row groups of all others."""
    one = spark.createDataFrame([(user_id,)], "user_id int")
    history, profiles = [table.where(F.col("user_id") == user_id) for table in _stored_history(Inputs(spark, folder))]
    return users.user_pages(one, history, profiles, n)


def similar_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every movie, the ``n`` movies most liked by the same users."""
    return similar.similar_movies(Inputs(spark, folder).liked(), n)


def taste_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every liked movie ranked by how often shared tastes lead to it."""
    return taste.taste_rank(Inputs(spark, folder).liked())


def rating_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact rating with the recommendation list in force for its user, and the movie's rank in it."""
    i = Inputs(spark, folder)
    return past_lists.rating_attribution(i.fact(), i.raw.table("stored_lists"))


def rating_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a movie suddenly drew far more raters than usual."""
    return activity.rating_bursts(Inputs(spark, folder).fact())


def active_users_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users of each date, and of the 7 and 30 days that end with it."""
    return activity.active_users(_daily_sketches(Inputs(spark, folder)), {"day_users": 1, "week_users": 7, "month_users": 30})


def active_users_between(spark: SparkSession, folder: str, first: str, last: str) -> int:
    """Distinct users active from one date to another, read from the stored sketches alone."""
    sketches = Inputs(spark, folder).lake.read("gold", "daily_user_sketches")
    return activity.active_users_between(sketches, first, last)


def _daily_sketches(i: Inputs) -> DataFrame:
    """A stored sketch of each date's users, built again once the inputs change."""
    inputs = i.star_fingerprint() | {"sketch_code": code_digest(activity)}
    if not i.lake.built_from("daily_user_sketches", inputs):
        i.lake.overwrite(activity.daily_user_sketches(i.fact()), "gold", "daily_user_sketches", ["month"])
        i.lake.record_inputs("daily_user_sketches", inputs)
    return i.lake.read("gold", "daily_user_sketches")


def add_active_users(spark: SparkSession, folder: str, ratings: DataFrame) -> None:
    """Take new or late ratings into the stored sketches; months without any are neither read nor written."""
    lake = Inputs(spark, folder).lake
    new = activity.daily_user_sketches(ratings).persist()
    months = [row["month"] for row in new.select("month").distinct().collect()]
    stored = lake.read("gold", "daily_user_sketches").where(F.col("month").isin(months))
    lake.replace_partitions(activity.merged_sketches(stored.unionByName(new)), "gold", "daily_user_sketches", ["month"])
    new.unpersist()
