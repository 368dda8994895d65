"""Candidates, scoring and top-n recommendations for every user at once.

A like-model score depends only on a user's profile (gender, age,
occupation) and a movie's genre set.  The all-users recommender therefore
scores each distinct (profile, genre set) combination once.  Users of one
profile share one ranking, and each takes its first ``n`` movies that they
haven't rated.  The ranking is only as deep as the profile's most active user
needs.  So the work is the scoring grid plus the ratings, never
users x genre sets, users x catalog or profiles x catalog.

A per-movie bonus (sentiment boosting) only changes which movies of a genre
set come first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.features import genre_set
from cinelake.operators.model import age_splits, like_probability
from cinelake.functions import genre_list

PROFILE = ["gender", "age", "occupation"]
DEFAULT_TOP_N = 10
#: Users of one profile that one task takes at once, about.
USERS_AT_ONCE = 5000
TOP_LISTS = pa.schema({
    "user_id": pa.int32(), "rank": pa.int32(), "movie_id": pa.int32(), "score": pa.float64(), "rank_score": pa.float64()
})


def known_user_ids(users: DataFrame) -> DataFrame:
    return users.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def catalog_ids(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()


def first_catalog_lines(movies_with_source: DataFrame) -> DataFrame:
    """Title, genres and genre tokens of each movie id's first catalog line."""
    first = F.min_by(F.struct("title", "genres"), F.struct("file_name", "line_no"))
    return (
        movies_with_source.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(first.alias("m"))
        .select("movie_id", "m.title", "m.genres", genre_list(F.col("m.genres")).alias("genres_list"))
    )


def unrated_candidates(users: DataFrame, movies: DataFrame, fact: DataFrame) -> DataFrame:
    """Every (known user, catalog movie) pair without a fact row.

    The result is the user x catalog product minus rated pairs by
    definition, so its size is quadratic; it exists for inspection and
    small catalogs.  The recommenders (:func:`recommend_by_item_classes`)
    never materialise it.
    """
    pairs = known_user_ids(users).crossJoin(catalog_ids(movies))
    rated = fact.select("user_id", "movie_id").distinct()
    return pairs.join(rated, ["user_id", "movie_id"], "left_anti")


def candidate_features(candidates: DataFrame, profiles: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Attach the user's profile and the movie's first-line genre tokens."""
    return (
        candidates.join(profiles.select("user_id", *PROFILE), "user_id")
        .join(first_lines.select("movie_id", "genres_list"), "movie_id")
        .select("user_id", "movie_id", *PROFILE, "genres_list")
    )


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _age_class(age: Column, splits: list[int]) -> Column:
    """The greatest age that the trees treat like ``age``; one above all split points stands for the oldest."""
    above = F.filter(F.array(*[F.lit(s) for s in splits]).cast("array<int>"), lambda s: s >= age)
    return F.coalesce(F.array_min(above), F.lit(max(splits, default=0) + 1))


def encodable(model: PipelineModel, profiles: DataFrame, first_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profiles and movies with only the values that the model tells apart.

    Unknown genders and occupations become NULL, unknown genres go, and ages between the same two split points of the
    trees become one, which changes no score.  However dirty the input is, the distinct combinations to score
    stay as few as the model's categories.
    """
    genders, occupations = next(s for s in model.stages if isinstance(s, StringIndexerModel)).labelsArray
    genres = next(s for s in model.stages if isinstance(s, CountVectorizerModel)).vocabulary
    profiles = profiles.withColumns({
        "gender": F.when(F.col("gender").isin(list(genders)), F.col("gender")),
        "occupation": F.when(F.col("occupation").cast("string").isin(list(occupations)), F.col("occupation")),
        "age": F.when(F.col("age").isNotNull(), _age_class(F.col("age"), age_splits(model))),
    })
    known = F.array(*[F.lit(g) for g in genres]).cast("array<string>")
    return profiles, first_lines.withColumn("genres_list", F.array_intersect("genres_list", known))


def profile_genre_scores(model: PipelineModel, profiles: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Like-probability of every distinct profile for every distinct genre set.

    Both sides are deduplicated value combinations (a few hundred profiles,
    a few thousand genre sets) whose sizes do not grow with the number of
    users, ratings or catalog rows; their product is the scoring grid the
    model must see once.
    """
    profile_keys = profiles.select(*PROFILE).distinct()
    genre_keys = first_lines.select(genre_set(F.col("genres_list")).alias("genres_list")).distinct()
    # The key sets are tiny in bytes but scoring them is compute-heavy, so
    # the grid is spread over every core by profile with an explicit count
    # (adaptive execution would otherwise fold it into one task).  The
    # per-profile ranking later reuses this partitioning without a shuffle.
    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    grid = profile_keys.crossJoin(genre_keys).repartition(parallelism, *PROFILE)
    return like_probability(model, grid, "score").withColumnRenamed("genres_list", "genre_key")


def score_candidates(model: PipelineModel, features: DataFrame, profiles: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Score every candidate pair by joining it to the scoring grid."""
    grid = profile_genre_scores(model, profiles, first_lines)
    keyed = features.withColumn("genre_key", genre_set(F.col("genres_list")))
    joined = keyed.join(grid, _null_safe_on(keyed, grid, PROFILE + ["genre_key"]))
    return joined.select(keyed["user_id"], keyed["movie_id"], grid["score"])


def _profile_key(df: DataFrame) -> Column:
    # JSON omits NULL fields, so equal profiles (NULLs included) give equal keys.
    return F.to_json(F.struct(*[df[c] for c in PROFILE]))


def first_unrated(movies: DataFrame, rated: DataFrame, n: int) -> DataFrame:
    """Per user and set of movies (``set_id``), the first ``n`` that the user hasn't rated, where these aren't the set's first.

    ``movies`` has the place ``pos`` of each movie in its set.  The j-th unrated place is j plus the number of rated places that have fewer than j unrated ones before them, so counting
    replaces a list of places.
    """
    places = rated.join(movies.select("movie_id", "set_id", "pos"), "movie_id")
    rated_before = F.row_number().over(Window.partitionBy("user_id", "set_id").orderBy("pos"))
    skipped = places.withColumn("unrated_before", F.col("pos") - rated_before).where(F.col("unrated_before") < n)
    shifts = [F.count_if(F.col("unrated_before") < j) + j for j in range(1, n + 1)]
    wanted = skipped.groupBy("user_id", "set_id").agg(F.array(*shifts).alias("places"))
    wanted = wanted.select("user_id", "set_id", F.explode("places").alias("pos"))
    found = wanted.join(movies.select("set_id", "pos", "movie_id"), ["set_id", "pos"], "left")
    return found.groupBy("user_id", "set_id").agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))


def padded(lists: pa.ListArray, values: pa.Array, n: int, fill: float) -> np.ndarray:
    """One row of ``n`` values per list, filled up with ``fill``."""
    rows = np.full((len(lists), n), fill)
    rows[np.arange(n) < lists.value_lengths().to_numpy()[:, None]] = values.to_numpy()
    return rows


def for_each_profile(
    users: DataFrame, own: DataFrame, offers: DataFrame, choose: Callable[[pa.Table, pa.Table], pa.Table], columns: str
) -> DataFrame:
    """Call ``choose`` with the users of a profile and the profile's offers, several times if the users are many.

    ``users`` has ``user_id, profile``, and ``own`` a list of that name for each ``user_id``.
    """
    parts = users.groupBy("profile").agg(F.ceil(F.count("*") / USERS_AT_ONCE).alias("parts"))
    users = users.join(parts, "profile").select("user_id", "profile", F.pmod(F.xxhash64("user_id"), "parts").alias("part"))
    users = users.join(own, "user_id", "left")
    offers = offers.join(parts, "profile").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return users.groupBy("profile", "part").cogroup(offers.groupBy("profile", "part")).applyInArrow(choose, columns)


def best_offers(item_scores: DataFrame, items: DataFrame, depths: DataFrame) -> DataFrame:
    """For each profile, the movies that hold the first ``depth`` places of its ranking, and few others.

    Movies of one key stand in order of bonus and id.  Their places are taken in blocks of doubling size, or in one if
    there is no bonus.  The blocks whose least value is high give a bound that at least ``depth`` movies reach, and only blocks
    that reach it are opened.
    """
    with_bonus = "bonus" in items.columns
    in_order = Window.partitionBy("item_key").orderBy(F.desc("bonus"), "movie_id")
    movies = items.select("movie_id", "item_key", (F.col("bonus") if with_bonus else F.lit(0.0)).alias("bonus")).withColumns({
        "pos": F.row_number().over(in_order),
        "set_id": F.first("movie_id").over(in_order),
    })
    movies = movies.withColumn("block", F.floor(F.log2("pos")).cast("int") if with_bonus else F.lit(0))
    blocks = movies.groupBy("set_id", "block").agg(
        F.first("item_key").alias("item_key"), F.count("*").alias("size"), F.min("bonus").alias("low"), F.max("bonus").alias("high")
    )
    scored = item_scores.withColumnRenamed("profile_key", "profile").join(blocks, "item_key").join(depths, "profile")
    least = F.col("rank_score") + F.col("low")
    reached = F.sum("size").over(Window.partitionBy("profile").orderBy(F.desc("least")))
    bound = F.max(F.when(F.col("reached") >= F.col("depth"), F.col("least"))).over(Window.partitionBy("profile"))
    opened = scored.withColumn("least", least).withColumn("reached", reached).withColumn("bound", F.coalesce(bound, F.lit(float("-inf"))))
    opened = opened.where(F.col("rank_score") + F.col("high") >= F.col("bound"))
    value = F.col("rank_score") + F.col("bonus")
    return (
        opened.select("profile", "set_id", "block", "score", "rank_score", "depth", "bound")
        .join(movies.select("set_id", "block", "movie_id", "pos", "bonus"), ["set_id", "block"])
        .where((F.col("pos") <= F.col("depth")) & (value >= F.col("bound")))
        .select("profile", "movie_id", "score", value.alias("rank_score"))
    )


def unrated_places(ranked: np.ndarray, lists: pa.ListArray, n: int) -> np.ndarray:
    """For each list of rated movies, the first ``n`` places of ``ranked`` that it doesn't hold; places may exceed the end.

    The j-th such place is j plus the number of rated places with at most j others before them.
    """
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    rated, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), sizes)
    by_id = np.argsort(ranked)
    place = by_id[np.minimum(np.searchsorted(ranked, rated, sorter=by_id), len(ranked) - 1)]
    known = ranked[place] == rated
    owner, place = owner[known], place[known]
    in_order = np.lexsort((place, owner))
    owner, place = owner[in_order], place[in_order]
    others_before = place - (np.arange(len(owner)) - np.searchsorted(owner, owner))
    near = others_before < n
    skipped = np.zeros((len(lists), n), np.int64)
    np.add.at(skipped, (owner[near], others_before[near]), 1)
    return np.arange(n) + skipped.cumsum(axis=1)


def recommend_by_item_classes(
    item_scores: DataFrame,
    items: DataFrame,
    profiles: DataFrame,
    exclude_pairs: DataFrame,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Exact top ``n`` per user when a score depends on profile and item key, plus a ``bonus`` that movies may have.

    ``item_scores`` holds ``profile_key, item_key, score, rank_score`` and ``items`` maps each movie to one
    ``item_key``.  A user who excluded r movies finds the list among the first n + r of the profile's ranking.  So
    rankings have no more places in all than there are users x ``n`` and excluded pairs, and a user's work is to look
    up these pairs.
    """
    users = profiles.select("user_id", _profile_key(profiles).alias("profile"))
    own = exclude_pairs.where("movie_id IS NOT NULL").groupBy("user_id").agg(F.collect_set("movie_id").alias("own"))
    excluded = F.coalesce(F.size("own"), F.lit(0))
    depths = users.join(own, "user_id", "left").groupBy("profile").agg((F.max(F.greatest(excluded, F.lit(0))) + n).alias("depth"))

    def choose(users: pa.Table, offers: pa.Table) -> pa.Table:
        if not len(users) or not len(offers):
            return TOP_LISTS.empty_table()
        ids, scores, values = [offers[c].to_numpy() for c in ("movie_id", "score", "rank_score")]
        ranking = np.lexsort((ids, -values))
        places = unrated_places(ids[ranking], users["own"].combine_chunks(), n)
        user, place = np.nonzero(places < len(ranking))
        found = ranking[places[user, place]]
        return pa.table([users["user_id"].to_numpy()[user], place + 1, ids[found], scores[found], values[found]], TOP_LISTS)

    offers = best_offers(item_scores, items, depths)
    return for_each_profile(users, own, offers, choose, "user_id int, rank int, movie_id int, score double, rank_score double")


def _item_scores(grid: DataFrame) -> DataFrame:
    return grid.select(
        _profile_key(grid).alias("profile_key"), F.col("genre_key").alias("item_key"), "score", F.col("score").alias("rank_score")
    )


def recommend_by_genre_sets(
    grid: DataFrame,
    first_lines: DataFrame,
    profiles: DataFrame,
    exclude_pairs: DataFrame,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Top ``n`` per user by like-model score, the genre set being the item key."""
    items = first_lines.select("movie_id", genre_set(F.col("genres_list")).alias("item_key"))
    return recommend_by_item_classes(_item_scores(grid), items, profiles, exclude_pairs, n)


def recommend_with_movie_bonus(
    grid: DataFrame,
    first_lines: DataFrame,
    bonus: DataFrame,
    profiles: DataFrame,
    exclude_pairs: DataFrame,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Top ``n`` per user by like-model score plus a per-movie ``bonus``.

    The genre set is the item key, and its movies are ordered by their bonus, so the number of keys is that of the genre
    sets, however many different bonuses there are.
    """
    movies = first_lines.select("movie_id", genre_set(F.col("genres_list")).alias("item_key")).join(
        bonus.select("movie_id", "bonus"), "movie_id", "left"
    ).withColumn("bonus", F.coalesce(F.col("bonus"), F.lit(0.0)))
    return recommend_by_item_classes(_item_scores(grid), movies, profiles, exclude_pairs, n)


def recommend_all_users(
    model: PipelineModel,
    profiles: DataFrame,
    first_lines: DataFrame,
    exclude_pairs: DataFrame,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Top ``n`` unrated movies for every known user by like-model score."""
    profiles, first_lines = encodable(model, profiles, first_lines)
    grid = profile_genre_scores(model, profiles, first_lines)
    top = recommend_by_genre_sets(grid, first_lines, profiles, exclude_pairs, n)
    return top.join(first_lines.select("movie_id", "title", "genres"), "movie_id").select(
        "user_id", F.col("rank").cast("int"), "movie_id", "title", "genres", "score"
    )


def request_status(requests: DataFrame, users: DataFrame, movies: DataFrame, fact: DataFrame) -> DataFrame:
    """Status of each request: unknown user, no candidates left, or ok.

    A user has no candidates when they rated every distinct catalog movie:
    their distinct rated catalog movies equal the catalog size, a single
    number counted first.
    """
    catalog = catalog_ids(movies)
    catalog_size = catalog.count()
    asked = requests.select("user_id").distinct()
    rated = fact.select("user_id", "movie_id").join(asked, "user_id", "left_semi").distinct().join(catalog, "movie_id")
    rated_counts = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated"))
    known = known_user_ids(users).withColumn("known", F.lit(True))
    r = requests.select("request_id", "user_id", "top_n")
    joined = r.join(known, "user_id", "left").join(rated_counts, "user_id", "left")
    status = (
        F.when(F.col("user_id").isNull() | F.col("known").isNull(), F.lit("unknown_user"))
        .when(F.coalesce(F.col("rated"), F.lit(0)) >= F.lit(catalog_size), F.lit("no_candidates"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id",
        "user_id",
        F.coalesce(F.col("top_n"), F.lit(DEFAULT_TOP_N)).cast("int").alias("top_n"),
        status.alias("status"),
    )


def serve_requests(status: DataFrame, lists: DataFrame) -> DataFrame:
    """Answer requests from precomputed lists; failures give one status row.

    Stored lists are many times larger in memory than their files, from which Spark would choose to broadcast them, so
    they are always shuffled.
    """
    entries = lists.select(F.col("user_id").alias("listed_user"), "rank", "movie_id", "title", "score").hint("merge")
    answered = status.join(
        entries,
        (F.col("status") == "ok") & (F.col("user_id") == F.col("listed_user")) & (F.col("rank") <= F.col("top_n")),
        "left",
    )
    return answered.where((F.col("status") != "ok") | F.col("rank").isNotNull()).select(
        "request_id", "user_id", "status", "rank", "movie_id", "title", "score"
    )


def recommendation_coverage(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog reach and concentration of the recommendation lists.

    Per-movie list counts are aggregated first; the summary then folds them
    and the catalog ids into one tagged aggregation.
    """
    per_movie = lists.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
    users = lists.select("user_id").distinct()
    tagged = (
        per_movie.select(F.lit("m").alias("kind"), "movie_id", "rows", F.lit(None).cast("int").alias("user_id"))
        .unionByName(catalog_ids(movies).select(F.lit("c").alias("kind"), "movie_id", F.lit(None).cast("long").alias("rows"), F.lit(None).cast("int").alias("user_id")))
        .unionByName(users.select(F.lit("u").alias("kind"), F.lit(None).cast("int").alias("movie_id"), F.lit(None).cast("long").alias("rows"), "user_id"))
    )
    s = tagged.agg(
        F.count(F.when(F.col("kind") == "u", F.lit(1))).alias("users"),
        F.count(F.when(F.col("kind") == "m", F.lit(1))).alias("movies_recommended"),
        F.count(F.when(F.col("kind") == "c", F.lit(1))).alias("catalog"),
        F.max(F.when(F.col("kind") == "m", F.col("rows"))).alias("top_rows"),
        F.sum(F.when(F.col("kind") == "m", F.col("rows"))).alias("all_rows"),
    )
    return s.select(
        "users",
        "movies_recommended",
        "catalog",
        F.coalesce(F.try_divide(F.col("movies_recommended").cast("double"), F.col("catalog").cast("double")), F.lit(0.0)).alias("coverage"),
        F.coalesce(F.try_divide(F.col("top_rows").cast("double"), F.col("all_rows").cast("double")), F.lit(0.0)).alias("top_movie_share"),
    )


def ranking_metrics(lists: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """Mean precision, recall and NDCG at ``k`` over users with relevant movies.

    ``relevant`` holds (user_id, movie_id) pairs; users without a list score 0.
    """
    rel = relevant.select("user_id", "movie_id").distinct()
    rel_counts = rel.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))
    hits = lists.where(F.col("rank") <= k).select("user_id", "movie_id", "rank").join(rel, ["user_id", "movie_id"])
    gains = hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.lit(1.0) / F.log2(F.col("rank") + F.lit(1))).alias("dcg"),
    )
    per_user = rel_counts.join(gains, "user_id", "left")
    ideal = F.aggregate(
        F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_rel")).cast("int")),
        F.lit(0.0),
        lambda acc, i: acc + F.lit(1.0) / F.log2(i + F.lit(1)),
    )
    scored = per_user.select(
        (F.coalesce(F.col("hits"), F.lit(0)) / F.lit(float(k))).alias("precision"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.col("n_rel")).alias("recall"),
        (F.coalesce(F.col("dcg"), F.lit(0.0)) / ideal).alias("ndcg"),
    )
    return scored.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("precision").alias("precision_at_10"),
        F.avg("recall").alias("recall_at_10"),
        F.avg("ndcg").alias("ndcg_at_10"),
    )
