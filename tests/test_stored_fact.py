"""Jobs that read the fact several times parse the messages once."""

from __future__ import annotations

import pytest

from cinelake.plans import ml
from tests.conftest import scale_folder


class Stop(Exception):
    pass


JOBS = [ml.ranking_metrics_at_10, ml.als_recommendations]


def test_jobs_read_the_stored_fact(spark, monkeypatch, tmp_path):
    folder = tmp_path / "landing"  # a path of its own has a lake of its own
    folder.symlink_to(scale_folder("sf0.001"))
    read = []

    def stop(rows):
        read.append(rows.inputFiles())
        raise Stop

    monkeypatch.setattr(ml.features, "holdout_split", stop)
    for job in JOBS:
        with pytest.raises(Stop):
            job(spark, str(folder))
    assert len(read) == len(JOBS) and all(files and not any("rating_messages" in f for f in files) for files in read)
