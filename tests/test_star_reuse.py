"""Jobs read the built star only while it matches the raw files."""

from __future__ import annotations

import os

from cinelake.plans import dashboard, lakejobs
from cinelake.plans.inputs import Inputs
from tests.conftest import assert_same_rows, scale_folder

TABLES = ["movie_lines", "member_lines", "rating_messages", "tag_lines", "tag_labels", "rec_requests"]


def copy_landing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    for name in TABLES:
        spark.read.parquet(os.path.join(scale_folder("sf0.001"), f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def test_built_star_is_reused_until_inputs_change(spark, tmp_path):
    folder = copy_landing(spark, tmp_path)
    assert not Inputs(spark, folder).star_is_current()
    lakejobs.build_gold_star(spark, folder)
    current = Inputs(spark, folder)
    assert current.star_is_current()
    assert_same_rows(current.fact().collect(), current.built_fact().collect())
    assert_same_rows(current.ratings().collect(), current.parsed_ratings().collect())
    before = dashboard.popular_movies(spark, folder).collect()
    fact_rows = current.fact().count()

    # new messages land as a new file: the built tables are no longer current
    messages = os.path.join(folder, "rating_messages.parquet")
    spark.read.parquet(messages).limit(50).write.mode("append").parquet(messages)
    stale = Inputs(spark, folder)
    assert not stale.star_is_current()
    assert stale.fact().count() > fact_rows
    assert dashboard.movie_stats(spark, folder).count() > 0
    assert len(before) == 15
