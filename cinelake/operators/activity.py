"""Users over time: active users of any span of days, and sudden rushes to a movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import utc_date

#: Sketches of 2**14 registers: a standard error of 0.8 %, and exact numbers while they are small.
SKETCH_SIZE = 14
LEAST_BURST = 10


def daily_user_sketches(fact: DataFrame) -> DataFrame:
    """``month, date, users``: a distinct-count sketch of the users who rated on each UTC date.

    Sketches merge, and a user who is added twice counts once.
    """
    days = fact.select("user_id", utc_date(F.col("timestamp")).alias("date")).where("date IS NOT NULL")
    sketch = F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users")
    return days.groupBy("date").agg(sketch).select(F.date_format("date", "yyyy-MM").alias("month"), "date", "users")


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch for each date of several that share dates."""
    return sketches.groupBy("month", "date").agg(F.hll_union_agg("users").alias("users"))


def merged_users(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def active_users(sketches: DataFrame, spans: dict[str, int]) -> DataFrame:
    """For each date with an active user, the distinct users of the last so many days, by name of the span.

    A date's sketch joins those of the dates within the longest span after it.
    """
    longest = max(spans.values())
    days = sketches.select("date", "users", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("ago"))
    ending = days.select(F.date_add("date", F.col("ago")).alias("date"), "ago", "users")
    counts = [merged_users(F.when(F.col("ago") < span, F.col("users"))).alias(name) for name, span in spans.items()]
    return ending.join(sketches.select("date"), "date", "left_semi").groupBy("date").agg(*counts)


def active_users_between(sketches: DataFrame, first: str, last: str) -> int:
    """Distinct users active on any date from ``first`` to ``last``."""
    months = F.col("month").between(first[:7], last[:7])
    chosen = sketches.where(months & F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.agg(merged_users("users")).first()[0] or 0


def rating_bursts(fact: DataFrame, least: int = LEAST_BURST) -> DataFrame:
    """Runs of days on which a movie drew more raters than its allowance of twice the mean.

    Raters above the allowance add up from day to day, never below 0.  Such a sum is the running total less its
    lowest value so far.  Days without raters only lower it, so one row for each movie and day with raters is
    enough: the total of the day before stands for all days without any.
    """
    date = utc_date(F.col("timestamp"))
    raters = fact.select("movie_id", date.alias("date"), "user_id").where("date IS NOT NULL").distinct()
    days = raters.groupBy("movie_id", "date").agg(F.count("*").alias("n"))
    movie = Window.partitionBy("movie_id")
    so_far = movie.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    span = F.date_diff(F.max("date").over(movie), F.min("date").over(movie)) + 1
    days = days.withColumns({"span": span, "all": F.sum("n").over(movie), "age": F.date_diff("date", F.min("date").over(movie)) + 1})
    days = days.withColumn("allowance", F.expr("(2 * all + span - 1) div span"))
    days = days.withColumn("raters", F.sum("n").over(so_far)).withColumn("total", F.col("raters") - F.col("age") * F.col("allowance"))
    days = days.withColumn("day_before", F.col("total") - F.col("n") + F.col("allowance"))
    lowest_before = F.min(F.least("total", "day_before")).over(movie.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("lowest", F.least(F.col("day_before"), F.coalesce(lowest_before, F.lit(0)), F.lit(0)))
    days = days.withColumns({
        "excess": F.greatest(F.col("total") - F.col("lowest"), F.lit(0)),
        "begins": (F.col("day_before") == F.col("lowest")).cast("int"),
    })
    runs = days.withColumn("run", F.sum("begins").over(so_far)).where("excess > 0").groupBy("movie_id", "run")
    peak = F.max_by(F.struct("date", "raters"), F.struct("excess", -F.unix_date("date")))
    first = F.min_by(F.struct("date", (F.col("raters") - F.col("n")).alias("before")), "date")
    bursts = runs.agg(F.max("excess").alias("excess"), peak.alias("peak"), first.alias("first")).where(F.col("excess") >= least)
    return bursts.select(
        "movie_id",
        F.col("first.date").alias("first_day"),
        F.col("peak.date").alias("peak_day"),
        (F.col("peak.raters") - F.col("first.before")).alias("raters"),
        "excess",
    )
