"""What loads record when there is nothing to read or a check fails, and what they leave alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.plans import silver
from strata.plans.common import read_table
from strata.plans.pipelines import ERROR_TABLE, HISTORY_TABLE, run_bronze
from strata.sinks.tables import Warehouse
from strata.sources.files import Landing

RUN = RunContext(job_id="J", run_id="R", correlation_id="C")


def test_only_empty_files_are_recorded(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("")
    wh = Warehouse.scratch(spark, "empty_files")
    spec = {"source": {"properties": {"source_path": "/in/", "format": "csv", "extension": ".csv"}}, "destination": {"table": "c.s.t"}}
    assert not run_bronze(spark, spec, RUN, wh, Landing(str(tmp_path / "in"), "/in")).wrote
    rows = wh.read(HISTORY_TABLE).collect()
    assert [(os.path.basename(r.source_name), r.records_total, r.load_status) for r in rows] == [("a.csv", 0, "Success")]


def test_a_failing_silver_check_is_recorded(spark, small_tables):
    wh, txn = Warehouse.scratch(spark, "failing"), read_table(spark, small_tables, "card_txn_raw")
    broken = txn.withColumn("memo", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        silver.refine_feeds(spark, broken, read_table(spark, small_tables, "quality_rules"), wh)
    assert [r.layer for r in wh.read(ERROR_TABLE).collect()] == ["silver"]


def test_merges_that_only_insert_leave_files_alone(spark):
    wh = Warehouse.scratch(spark, "insert_only")
    rows = lambda *r: spark.createDataFrame(r, "k int, v string")
    wh.append(rows((1, "a"), (2, "b")), "c.s.t")
    before = set(wh.read("c.s.t").inputFiles())
    wh.merge(rows((2, "new"), (3, "c")), "c.s.t", "tgt.k = src.k", update=None)
    assert before < set(wh.read("c.s.t").inputFiles())
    assert sorted(map(tuple, wh.read("c.s.t").collect())) == [(1, "a"), (2, "b"), (3, "c")]
