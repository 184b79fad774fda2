"""Classifiers of many studies, fitted together."""

from __future__ import annotations

import pytest
from textcrate.plans import models
from textcrate.sources.tables import SCHEMAS


@pytest.fixture
def study_lines(spark, tmp_path):
    """Writes made-up lines of some studies, whose labels follow from one word."""
    def write(studies: int) -> str:
        rows = [(f"cast{s}_1000_masked_{split}.csv", k, str(k % 3), f"{'abc'[(k + s) % 3] * 4} word{'xyz'[k % 2]} said so")
                for s in range(studies) for split, n in (("train", 60), ("valid", 9), ("test", 9)) for k in range(n)]
        spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMAS["labelled_lines"]).coalesce(1).write.parquet(
            f"{tmp_path}/{studies}/labelled_lines.parquet")
        return f"{tmp_path}/{studies}"
    return write


def test_more_studies_take_no_more_jobs(spark, study_lines):
    jobs = []
    for studies in (1, 6):
        base, group = study_lines(studies), f"fit {studies} studies"
        spark.sparkContext.setJobGroup(group, "")
        found = models.fit_cast_classifier(spark, base, f"{base}/out").collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        assert len(found) == 9 * studies and all(r["prediction"] == r["label_id"] for r in found)
        assert spark.read.parquet(f"{base}/out/model").select("study").distinct().count() == studies
    assert 0 < jobs[1] < 1.5 * jobs[0]
