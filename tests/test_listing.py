"""Scans and streams of many small files."""

from __future__ import annotations

import pytest

from strata.sources.files import scan_csv

FILES = 80


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    for k in range(FILES):
        (tmp_path / "in" / f"{k}.csv").write_text(f"{k},x\n")
    return tmp_path


def most_tasks(spark, group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max((s.numTasks for s in stages if s), default=0)


def test_scan_lists_files_in_few_tasks(spark, folder):
    spark.sparkContext.setJobGroup("list-scan", "scan of many files")
    found = scan_csv(spark, [str(folder / "in" / f"{k}.csv") for k in range(FILES)], {"header": "false"}, columns=["key", "memo"])
    assert 0 < most_tasks(spark, "list-scan") < FILES
    assert {(r.key, r.file_name) for r in found.collect()} == {(str(k), f"{k}.csv") for k in range(FILES)}
