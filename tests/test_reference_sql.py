"""Each job that has reference SQL returns exactly the reference rows."""

from __future__ import annotations

import pytest

from cinelake.plans import dashboard, lakejobs, ml
from cinelake.plans.sql import available, reference_sql
from cinelake.streaming import jobs as streams
from tests.conftest import assert_same_rows, duck_for, scale_folder

JOB_MODULES = (dashboard, lakejobs, ml, streams)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder_name):
    folder = scale_folder(folder_name)
    result = job(name)(spark, folder)
    duck = duck_for(folder)
    reference = duck.execute(reference_sql(name))
    ref_columns = [d[0] for d in reference.description]
    assert result.columns == ref_columns
    assert_same_rows(result.collect(), reference.fetchall(), result.columns)
