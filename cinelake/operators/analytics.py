"""Catalog and dashboard analytics over the star schema.

Aggregations rely on Spark's partial (map-side) aggregation, so a hot movie
is pre-combined in every task before the shuffle.  Top-n reports use
``orderBy().limit()``, planned as a distributed top-k, and never sort the
full table on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import genre_list

LIKE_THRESHOLD = 4


def with_liked(df: DataFrame, threshold: int = LIKE_THRESHOLD, name: str = "liked") -> DataFrame:
    """1 when ``rating >= threshold``, else 0; a NULL rating gives 0."""
    return df.withColumn(name, F.when(F.col("rating") >= F.lit(threshold), 1).otherwise(0))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Each movie row with ``genres_list``, its cleaned genre tokens."""
    return movies.select("movie_id", "title", "genres", genre_list(F.col("genres")).alias("genres_list"))


def explode_genres(df: DataFrame, genres_col: str = "genres", name: str = "genre") -> DataFrame:
    """One row per input row and non-empty stripped genre token."""
    return df.withColumn(name, F.explode(genre_list(F.col(genres_col))))


def _ranked(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order``, numbered 1..n; a distributed top-k."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def dashboard_kpis(users: DataFrame, movies: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct users and movies in the dimensions, fact rows, mean rating.

    Each input is folded to one row by itself, so that no fact row takes part in a distinct count.
    """
    columns = ["users", "movies", "ratings", "mean_rating"]
    folded = [
        users.agg(F.count_distinct("user_id").alias("users")),
        movies.agg(F.count_distinct("movie_id").alias("movies")),
        fact.agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")),
    ]
    rows = folded[0].unionByName(folded[1], allowMissingColumns=True).unionByName(folded[2], allowMissingColumns=True)
    return rows.agg(*[F.max(c).alias(c) for c in columns])


def movie_stats(fact: DataFrame) -> DataFrame:
    """Per rated movie: count of non-NULL ratings and their mean."""
    return fact.groupBy("movie_id").agg(
        F.count("rating").alias("count"),
        F.avg("rating").alias("avg_rating"),
    )


def popular_movies(fact: DataFrame, movies: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most rated movies with mean rating, title and genres."""
    stats = movie_stats(fact).join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
    order = [
        F.col("count").desc(),
        F.col("avg_rating").desc_nulls_last(),
        F.col("movie_id").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("genres").asc_nulls_last(),
    ]
    return _ranked(stats, order, n).select(
        F.col("rank").cast("int"), "movie_id", "count", "avg_rating", "title", "genres"
    )


def rating_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows per non-NULL rating value; absent values are not zero-filled."""
    return fact.where(F.col("rating").isNotNull()).groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


def catalog_genres(movies: DataFrame) -> DataFrame:
    """One ``(movie_id, genre)`` per catalog row and genre token, repeats included."""
    return explode_genres(movies.select("movie_id", "genres")).select("movie_id", "genre")


def genre_distribution(movies: DataFrame) -> DataFrame:
    """Token occurrences of each genre over every catalog row."""
    return explode_genres(movies.select("genres")).groupBy("genre").agg(F.count(F.lit(1)).alias("count"))


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Distinct case-sensitive genre tokens with their 0-based sorted position.

    Strings sort by UTF-8 bytes, which is Unicode code point order.  The
    vocabulary is a small set of distinct names, so numbering it in one
    ordered pass is cheap.
    """
    tokens = explode_genres(movies.select("genres")).select("genre").distinct()
    return tokens.select(
        "genre",
        (F.row_number().over(Window.orderBy("genre")) - 1).cast("int").alias("position"),
    )


def rated_movies(fact: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) pairs of the fact, whatever the rating."""
    return fact.select("user_id", "movie_id").distinct()


def table_preview(fact: DataFrame, n: int = 5, tail: bool = False) -> DataFrame:
    """First (or last) ``n`` fact rows by timestamp, user, movie, rating.

    The order is ascending with NULL last; the tail reverses it so position 1
    is the very last row.
    """
    keys = ["timestamp", "user_id", "movie_id", "rating"]
    order = [F.col(k).desc_nulls_first() if tail else F.col(k).asc_nulls_last() for k in keys]
    return _ranked(fact.select(*keys), order, n, name="position").select(
        F.col("position").cast("int"), "user_id", "movie_id", "rating", "timestamp"
    )


def release_year(title: Column) -> Column:
    """Four digits of a final ``(dddd)`` at the end of the title, else NULL."""
    year = F.regexp_extract(title, r"\((\d{4})\)\s*$", 1)
    return F.nullif(year, F.lit("")).cast("int")


def release_year_stats(movies: DataFrame, fact: DataFrame) -> DataFrame:
    """Catalog size, ratings and mean rating per release year (NULL is a group).

    Ratings are summed per movie before they meet the catalog.
    """
    movie_years = movies.select("movie_id", release_year(F.col("title")).alias("release_year"))
    per_movie = fact.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")
    )
    catalog = movie_years.groupBy("release_year").agg(F.count_distinct("movie_id").alias("movies"))
    rated = per_movie.join(movie_years, "movie_id").drop("movie_id")
    both = catalog.unionByName(rated, allowMissingColumns=True)
    return both.groupBy("release_year").agg(
        F.coalesce(F.sum("movies"), F.lit(0)).alias("movies"),
        F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
        F.try_divide(F.sum("rating_sum").cast("double"), F.sum("rated").cast("double")).alias("mean_rating"),
    )
