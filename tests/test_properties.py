"""Property checks: the parser against a plain-Python statement of the rules,
partitioning independence, and the shape of the recommendation plan."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.operators import analytics, features, model, recommend, star
from cinelake.plans import ml
from cinelake.plans.inputs import Inputs
from cinelake.sources.messages import parse_rating_values
from tests.conftest import as_multiset, scale_folder

NUMBER = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)(?:\.[0-9]+)?[ \t\n\x0b\f\r]*$")
LIMITS = {"int": 2**31, "long": 2**63}


def python_number(field, kind):
    if field is None or field == "":
        return None
    m = NUMBER.match(field)
    if not m:
        return None
    value = int(m.group(1))
    return value if -LIMITS[kind] <= value < LIMITS[kind] else None


def python_parse(value):
    if value is None:
        return (None, None, None, None)
    parts = value.split("::")
    def get(i):
        return parts[i] if i < len(parts) else None

    return (
        python_number(get(0), "int"),
        python_number(get(1), "int"),
        python_number(get(2), "int"),
        python_number(get(3), "long"),
    )


pieces = st.sampled_from(["1", "42", "-7", "+3", "3.5", " ", "\t", "::", ":", ".", "x", "99999999999", "\r", "\n", "", "0", "12345678901234567890"])
values = st.one_of(st.none(), st.lists(pieces, max_size=12).map("".join))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=1, max_size=20))
def test_rating_parser_matches_the_stated_rules(spark, batch):
    schema = "key binary, value binary, timestamp timestamp"
    rows = [(None, bytearray(v.encode()) if v is not None else None, None) for v in batch]
    got = [tuple(r) for r in parse_rating_values(spark.createDataFrame(rows, schema)).collect()]
    assert got == [python_parse(v) for v in batch]


def test_repartitioning_changes_no_result(spark):
    i = Inputs(spark, scale_folder("sf0.001"))
    base = analytics.movie_stats(i.fact()).collect()
    shuffled = analytics.movie_stats(i.fact().repartition(13, "user_id")).collect()
    single = analytics.movie_stats(i.fact().coalesce(1)).collect()
    assert as_multiset(base) == as_multiset(shuffled) == as_multiset(single)


def test_recommendation_plan_has_no_python_and_one_small_product(spark):
    i = Inputs(spark, scale_folder("sf0.001"))
    split = features.holdout_split(features.training_rows(i.fact(), i.users(), i.movie_genres()))
    fitted = model.fit_like_model(split.where(~F.col("is_test")), ml.vocabulary(i), trees=3)
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    recs = recommend.recommend_all_users(fitted, i.profiles(), first, i.fact().select("user_id", "movie_id"), 10)
    plan = recs._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    products = plan.count("BroadcastNestedLoopJoin") + plan.count("CartesianProduct")
    assert products == 1
    fact_plan = star.fact_ratings(i.ratings(), i.movies(), i.users())._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in fact_plan and "Generate" in fact_plan
