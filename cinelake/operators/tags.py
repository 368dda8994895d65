"""Free-text tags: tokens, token statistics, TF-IDF weights and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import calendar_parts, parsed_row, tokenize_words

SENTIMENTS = ("positive", "neutral", "negative")


def normalize_tags(tags: DataFrame) -> DataFrame:
    """Word tokens of each tag with a normalised text."""
    return tags.where(F.col("tag_norm").isNotNull()).select(
        "file_name", "line_no", "user_id", "movie_id", "tag_norm", tokenize_words(F.col("tag_norm")).alias("tokens")
    )


def tag_token_counts(tokens: DataFrame) -> DataFrame:
    """Per token: tag rows containing it and total occurrences."""
    return token_frequencies(tokens).groupBy("token").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tf").cast("long").alias("occurrences"),
    )


def token_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences ``tf`` of each distinct token in each tag row, counted inside the row.

    In the sorted tokens, a token's count is the distance from its first place to that of the next one.
    """
    filled = tokens.where(F.size("tokens") > 0)
    words = filled.select("file_name", "line_no", parsed_row(F.sort_array("tokens").alias("words")))
    places = F.sequence(F.lit(0), F.size("words") - 1)
    firsts = F.filter(places, lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    words = words.select("file_name", "line_no", "words", parsed_row(firsts.alias("firsts")))
    return words.select("file_name", "line_no", "words", "firsts", F.posexplode("firsts").alias("n", "first")).select(
        "file_name",
        "line_no",
        F.get("words", F.col("first")).alias("token"),
        (F.coalesce(F.get("firsts", F.col("n") + 1), F.size("words")) - F.col("first")).cast("long").alias("tf"),
    )


def tag_tfidf(tokens: DataFrame) -> DataFrame:
    """tf, idf = ln((m + 1) / (df + 1)) and tf x idf per (tag row, token).

    ``m`` is the number of rows with at least one token: a single number,
    counted first and used as a literal.  Document frequencies come from one
    aggregation joined back on the token.
    """
    docs = tokens.where(F.size("tokens") > 0)
    m = docs.count()
    tf = token_frequencies(docs)
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("token", F.log((F.lit(m + 1.0)) / (F.col("df") + F.lit(1.0))).alias("idf"))
    return tf.join(idf, "token").select(
        "file_name", "line_no", "token", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def sentiment_labelled_tags(tags: DataFrame, labels: DataFrame) -> DataFrame:
    """Tag rows joined to their hand label on (file_name, line_no)."""
    return tags.join(labels.select("file_name", "line_no", "sentiment"), ["file_name", "line_no"])


def tag_sentiment_by_movie(tags: DataFrame, labels: DataFrame) -> DataFrame:
    """Per movie: labelled tag counts by sentiment and net sentiment."""
    labelled = sentiment_labelled_tags(tags.where(F.col("movie_id").isNotNull()), labels)
    counts = labelled.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("tags"),
        *[F.count(F.when(F.col("sentiment") == s, F.lit(1))).alias(s) for s in SENTIMENTS],
    )
    return counts.withColumn(
        "net_sentiment", ((F.col("positive") - F.col("negative")) / F.col("tags")).cast("double")
    )


def sentiment_trend_monthly(tags: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled tags per (year, month, sentiment) and their share of the month."""
    parts = calendar_parts(F.col("timestamp"))
    labelled = sentiment_labelled_tags(tags, labels).select(
        parts["year"].alias("year"), parts["month"].alias("month"), "sentiment"
    ).where(F.col("year").isNotNull())
    counts = labelled.groupBy("year", "month", "sentiment").agg(F.count(F.lit(1)).alias("tags"))
    month_total = F.sum("tags").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", (F.col("tags") / month_total).cast("double"))
