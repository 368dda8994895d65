"""Model jobs: features, the like-model, recommendations, ALS and tag sentiment.

The like-model is trained once per lake on the train side of the seeded
split and saved under ``models/like_model``; scoring and recommendation jobs
load it (training it first when absent).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import als, analytics, diverse, features, history_features, merge, model, past_lists, recommend, sentiment, star, tags
from cinelake.plans import lakejobs
from cinelake.plans.inputs import Inputs
from cinelake.session import code_digest
from cinelake.sources import ingest
from cinelake.sources.raw import input_fingerprint

LIKE_MODEL = "like_model"
SENTIMENT_MODEL = "tag_sentiment"
ALS_MODEL = "als"
SERVE_LIST_LENGTH = 20
BACKTEST_CUT = 1735689600  # 2025-01-01 UTC
TAG_INPUTS = ["tag_lines", "tag_labels"]
# Weight of a movie's net tag sentiment (-1..1) added to its like score.
SENTIMENT_WEIGHT = 0.1


def stored_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Inputs with the fact stored, for jobs that read it several times: the messages are parsed once, and not again until they change."""
    lakejobs.gold_tables(spark, folder)
    return Inputs(spark, folder)


# -- features ---------------------------------------------------------------

def vocabulary(i: Inputs) -> list[str]:
    """The catalog's sorted genre vocabulary (a short list of names)."""
    vocab = analytics.genre_vocabulary(i.movies())
    return [r["genre"] for r in vocab.orderBy("position").collect()]


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled training row per fact rating."""
    i = Inputs(spark, folder)
    return features.training_rows(i.fact(), i.users(), i.movie_genres())


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with a seeded, repeatable 80/20 ``is_test`` flag."""
    return features.holdout_split(training_rows(spark, folder))


def rating_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """For every rating, what was known about its user and movie just before it; written to ``gold``.

    The running totals read the fact several times, so it is stored first if it isn't up to date.
    """
    i = stored_inputs(spark, folder)
    rows = history_features.rating_history_features(i.liked(), i.movie_genres())
    return i.lake.overwrite(rows, "gold", "rating_history_features")


def genre_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-hot genre indicators per catalog row over the vocabulary."""
    i = Inputs(spark, folder)
    return features.genre_indicators(i.movie_genres(), analytics.genre_vocabulary(i.movies()))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled model features of every training row, as an array of numbers.

    One-hot gender and occupation, numeric age and genre indicators, aligned
    to the saved model's vocabulary; genres outside it are ignored.
    """
    i = stored_inputs(spark, folder)
    m = like_model(i)
    rows = features.holdout_split(features.training_rows(i.fact(), i.users(), i.movie_genres()))
    assembled = PipelineModel(stages=m.stages[:-1]).transform(rows)
    return assembled.select("user_id", "movie_id", "label", "is_test", vector_to_array("features").alias("features"))


# -- like-model ---------------------------------------------------------------

def model_inputs(i: Inputs) -> dict[str, str]:
    """What a saved like-model depends on: the star's inputs and the model code."""
    prints = dict(i.star_fingerprint())
    prints["model_code"] = code_digest(features, model)
    return prints


def _train_and_save(i: Inputs) -> PipelineModel:
    split = features.holdout_split(features.training_rows(i.fact(), i.users(), i.movie_genres()))
    fitted = model.fit_like_model(split.where(~F.col("is_test")), vocabulary(i))
    path = i.lake.new_folder("models", LIKE_MODEL)
    model.save_model(fitted, path)
    i.lake.publish_folder("models", LIKE_MODEL, path)
    i.lake.record_inputs(LIKE_MODEL, model_inputs(i))
    return fitted


def like_model(i: Inputs) -> PipelineModel:
    """Load the lake's saved like-model, training and saving it when absent
    or built from other inputs or code."""
    saved = i.lake.current_folder("models", LIKE_MODEL)
    if saved and i.lake.built_from(LIKE_MODEL, model_inputs(i)):
        return model.load_model(saved)
    return _train_and_save(i)


def train_like_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the like-model; return test-row predictions.

    The holdout classification report is written to ``gold/like_model_report``.
    """
    i = stored_inputs(spark, folder)
    fitted = _train_and_save(i)
    test = holdout_split(spark, folder).where(F.col("is_test"))
    scored = model.like_probability_once(fitted, test, "probability")
    preds = scored.select(
        "user_id",
        "movie_id",
        "label",
        (F.col("probability") > F.lit(0.5)).cast("int").alias("prediction"),
        "probability",
    )
    i.lake.forget_inputs("like_model_test_predictions")
    written = i.lake.overwrite(preds, "gold", "like_model_test_predictions")
    i.lake.overwrite(model.class_report(written), "gold", "like_model_report")
    i.lake.record_inputs("like_model_test_predictions", model_inputs(i))
    return written


def _test_predictions(i: Inputs) -> DataFrame:
    if i.lake.built_from("like_model_test_predictions", model_inputs(i)):
        return i.lake.read("gold", "like_model_test_predictions")
    return train_like_model(i.spark, i.folder)


def holdout_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the like-model on the test split."""
    return model.class_report(_test_predictions(Inputs(spark, folder)))


def predict_liked(spark: SparkSession, folder: str) -> DataFrame:
    """Hard liked predictions of the saved like-model for every training row."""
    i = stored_inputs(spark, folder)
    rows = features.training_rows(i.fact(), i.users(), i.movie_genres())
    return model.predict_liked(like_model(i), rows).select("user_id", "movie_id", "label", "prediction")


def like_model_backtest(spark: SparkSession, folder: str, until: int = BACKTEST_CUT) -> DataFrame:
    """How well a model of ratings before ``until`` (epoch seconds) predicts each later month.

    Genres, encoders and trees come from the past rows alone.  The model is saved, and used again while its
    inputs and code stay the same.
    """
    i = stored_inputs(spark, folder)
    rows = features.training_rows(i.fact(), i.users(), i.movie_genres(), keep=("timestamp",))
    name = f"{LIKE_MODEL}_until_{until}"
    saved = i.lake.current_folder("models", name)
    if saved and i.lake.built_from(name, model_inputs(i)):
        fitted = model.load_model(saved)
    else:
        past = rows.where(F.col("timestamp") < until)
        genres = past.select(F.explode("genres_list").alias("genre")).distinct().orderBy("genre").collect()
        fitted = model.fit_like_model(past, [r["genre"] for r in genres])
        path = i.lake.new_folder("models", name)
        model.save_model(fitted, path)
        i.lake.publish_folder("models", name, path)
        i.lake.record_inputs(name, model_inputs(i))
    later = star.with_calendar_month(rows.where(F.col("timestamp") >= until)).where(F.col("year").isNotNull())
    distinct = model.weighted_training_rows(later, "year", "month")
    return model.score_report(model.like_probability(fitted, distinct), "year", "month")


# -- candidates and recommendations -------------------------------------------

def unrated_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog movie each known user has not rated."""
    i = Inputs(spark, folder)
    return recommend.unrated_candidates(i.users(), i.movies(), i.fact())


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs with the user's profile and the movie's genre tokens."""
    i = Inputs(spark, folder)
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    return recommend.candidate_features(unrated_candidates(spark, folder), i.profiles(), first)


def score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Like-model probability for every candidate pair."""
    i = Inputs(spark, folder)
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    feats = recommend.candidate_features(recommend.unrated_candidates(i.users(), i.movies(), i.fact()), i.profiles(), first)
    return recommend.score_candidates(like_model(i), feats, i.profiles(), first)


def _recommendations(i: Inputs, n: int, exclude: DataFrame | None = None) -> DataFrame:
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    pairs = exclude if exclude is not None else i.fact().select("user_id", "movie_id")
    return recommend.recommend_all_users(like_model(i), i.profiles(), first, pairs, n)


def recommend_all_users(spark: SparkSession, folder: str, n: int = recommend.DEFAULT_TOP_N) -> DataFrame:
    """Top ``n`` unrated movies per known user, written for lookup by user id."""
    i = stored_inputs(spark, folder)
    name = f"recommendations_top{n}"
    recs = _recommendations(i, n).repartition("user_id").sortWithinPartitions("user_id", "rank")
    i.lake.forget_inputs(name)
    written = i.lake.overwrite(recs, "serving", name)
    i.lake.record_inputs(name, model_inputs(i))
    return written


def diverse_recommendations(spark: SparkSession, folder: str, n: int = recommend.DEFAULT_TOP_N) -> DataFrame:
    """Top ``n`` unrated movies per known user that don't repeat one mix of genres."""
    i = stored_inputs(spark, folder)
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    return diverse.diverse_recommendations(like_model(i), i.profiles(), first, i.fact().select("user_id", "movie_id"), n)


def current_lists(spark: SparkSession, folder: str, n: int) -> DataFrame:
    """The written top-``n`` lists, built first if their inputs or code have changed."""
    i = Inputs(spark, folder)
    name = f"recommendations_top{n}"
    if i.lake.built_from(name, model_inputs(i)):
        return i.lake.read("serving", name)
    return recommend_all_users(spark, folder, n)


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each recommendation request can be answered, and why not."""
    i = Inputs(spark, folder)
    return recommend.request_status(i.raw.rec_requests(), i.users(), i.movies(), i.fact())


def serve_recommendation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the request batch from precomputed top-20 lists."""
    lists = current_lists(spark, folder, SERVE_LIST_LENGTH)  # stores the fact, which the status then reads
    return recommend.serve_requests(request_status(spark, folder), lists)


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog coverage and concentration of the top-10 lists."""
    current = current_lists(spark, folder, recommend.DEFAULT_TOP_N)
    return recommend.recommendation_coverage(current, Inputs(spark, folder).movies())


def recommendation_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, how many of the current top-10 movies the newest stored build already held."""
    current = current_lists(spark, folder, recommend.DEFAULT_TOP_N)
    return past_lists.recommendation_freshness(current, Inputs(spark, folder).raw.table("stored_lists"))


def ranking_metrics_at_10(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and NDCG at 10 against held-out liked movies.

    Lists exclude only train-side ratings, so held-out movies can be found.
    """
    i = stored_inputs(spark, folder)
    split = features.holdout_split(features.training_rows(i.fact(), i.users(), i.movie_genres()))
    train_pairs = split.where(~F.col("is_test")).select("user_id", "movie_id")
    relevant = split.where(F.col("is_test") & (F.col("label") == 1)).select("user_id", "movie_id")
    lists = _recommendations(i, 10, exclude=train_pairs)
    return recommend.ranking_metrics(lists, relevant, 10)


# -- tag sentiment ---------------------------------------------------------------

def _tag_tokens(i: Inputs) -> DataFrame:
    return tags.normalize_tags(i.tags())


def sentiment_inputs(i: Inputs) -> dict[str, str]:
    """What the tag sentiment predictions depend on: tag files, labels, code."""
    prints = input_fingerprint(i.spark, i.folder, TAG_INPUTS)
    prints["code"] = code_digest(ingest, tags, sentiment, features)
    return prints


def tag_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the tag sentiment model on labelled tags and predict every tag.

    Held-out accuracy is written to ``gold/tag_sentiment_report``.
    """
    i = Inputs(spark, folder)
    tokens = _tag_tokens(i)
    labelled = tokens.join(i.raw.tag_labels().select("file_name", "line_no", "sentiment"), ["file_name", "line_no"], "left")
    split = features.holdout_split(labelled, keys=("file_name", "line_no"))
    fitted = sentiment.fit_sentiment(split.where(~F.col("is_test") & F.col("sentiment").isNotNull()))
    path = i.lake.new_folder("models", SENTIMENT_MODEL)
    fitted.write().save(path)
    i.lake.publish_folder("models", SENTIMENT_MODEL, path)
    predicted = sentiment.predict_sentiment(fitted, split.select("file_name", "line_no", "tokens", "sentiment", "is_test"))
    i.lake.forget_inputs("tag_sentiment_predictions")
    out = i.lake.overwrite(
        predicted.select("file_name", "line_no", F.col("sentiment").alias("label"), "predicted", "probability", "is_test"),
        "gold",
        "tag_sentiment_predictions",
    )
    held_out = out.where(F.col("is_test") & F.col("label").isNotNull())
    report = held_out.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
    )
    i.lake.overwrite(report, "gold", "tag_sentiment_report")
    i.lake.record_inputs("tag_sentiment_predictions", sentiment_inputs(i))
    return out.select("file_name", "line_no", "label", "predicted", "probability")


def _tag_sentiments(i: Inputs) -> DataFrame:
    if i.lake.built_from("tag_sentiment_predictions", sentiment_inputs(i)):
        return i.lake.read("gold", "tag_sentiment_predictions")
    return tag_sentiment_model(i.spark, i.folder)


def movie_net_sentiment(i: Inputs) -> DataFrame:
    """Per movie: (positive - negative) / tags over its tag lines.

    A line's sentiment is its hand label where one exists, else the text
    model's prediction; lines with neither (no label, no words) are left out.
    """
    predicted = _tag_sentiments(i).select("file_name", "line_no", "predicted")
    labels = i.raw.tag_labels().select("file_name", "line_no", "sentiment")
    rows = (
        i.tags().where(F.col("movie_id").isNotNull()).select("file_name", "line_no", "movie_id")
        .join(labels, ["file_name", "line_no"], "left")
        .join(predicted, ["file_name", "line_no"], "left")
        .select("movie_id", F.coalesce("sentiment", "predicted").alias("sentiment"))
        .where(F.col("sentiment").isNotNull())
    )
    return rows.groupBy("movie_id").agg(
        ((F.count(F.when(F.col("sentiment") == "positive", F.lit(1))) - F.count(F.when(F.col("sentiment") == "negative", F.lit(1))))
         / F.count(F.lit(1))).cast("double").alias("net_sentiment")
    )


def sentiment_boosted_recommendations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top ``n`` per user by score + SENTIMENT_WEIGHT x net tag sentiment."""
    i = stored_inputs(spark, folder)
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    net = movie_net_sentiment(i)
    bonus = net.select("movie_id", (F.col("net_sentiment") * F.lit(SENTIMENT_WEIGHT)).alias("bonus"))
    fitted = like_model(i)
    profiles, first = recommend.encodable(fitted, i.profiles(), first)
    grid = recommend.profile_genre_scores(fitted, profiles, first)
    top = recommend.recommend_with_movie_bonus(grid, first, bonus, profiles, i.fact().select("user_id", "movie_id"), n)
    return top.join(net, "movie_id", "left").select(
        "user_id",
        F.col("rank").cast("int"),
        "movie_id",
        "score",
        F.coalesce(F.col("net_sentiment"), F.lit(0.0)).alias("net_sentiment"),
        F.col("rank_score").alias("boosted_score"),
    )


# -- collaborative filtering -------------------------------------------------------

def als_recommendations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Matrix-factorisation recommendations of top unrated movies per user.

    Fits on the train side of the latest rating per pair, saves the factor
    model, writes test RMSE beside the train-mean baseline to
    ``gold/als_report``.
    """
    i = stored_inputs(spark, folder)
    latest = merge.latest_rating_per_pair(i.fact()).where(F.col("rating").isNotNull())
    split = features.holdout_split(latest)
    train = split.where(~F.col("is_test")).persist()
    test = split.where(F.col("is_test"))
    try:
        fitted = als.fit_als(train)
        path = i.lake.new_folder("models", ALS_MODEL)
        fitted.write().save(path)
        i.lake.publish_folder("models", ALS_MODEL, path)
        i.lake.overwrite(als.test_error(fitted, train, test), "gold", "als_report")
        recs = als.recommend_unrated(fitted, i.fact().select("user_id", "movie_id"), n)
        return i.lake.overwrite(recs, "serving", "als_recommendations")
    finally:
        train.unpersist()


def lookup_recommendations(spark: SparkSession, folder: str, user_id: int, n: int = recommend.DEFAULT_TOP_N) -> DataFrame:
    """One user's precomputed list, read from the recommendations table.

    The table is clustered by user id, so the equality filter is pushed to
    the Parquet scan and row groups of other users are skipped; serving a
    request is a lookup, not a model run.
    """
    lists = Inputs(spark, folder).lake.read("serving", f"recommendations_top{n}")
    return lists.where(F.col("user_id") == F.lit(user_id)).orderBy("rank")
