"""The run contract of the layer jobs on small frames built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.plans.pipelines import ERROR_TABLE, HISTORY_TABLE, run_bronze, run_gold, run_silver
from strata.sinks.tables import Warehouse
from strata.sources.files import Landing

CTX = RunContext(job_id="1001", run_id="2002", correlation_id="corr-1234", user="test@example.com")


def _silver_spec(rules=None, mode="append"):
    return {"transform": {"standardize": {"trim_strings": True}, "casts": [{"column": "col_b", "to_type": "int"}]},
            "data_quality": rules or [], "destination": {"table": "cat.silver.items", "mode": mode}}


def test_missing_destination_raises(spark, tmp_path):
    wh = Warehouse.scratch(spark, "contract")
    with pytest.raises(ValueError):
        run_bronze(spark, {"source": {"properties": {"source_path": str(tmp_path), "format": "csv"}}}, CTX, wh)


def test_bronze_lands_file_with_lineage(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "file1.csv").write_text("col_a,col_b\nx,1\ny,2\n")
    wh = Warehouse.scratch(spark, "contract")
    spec = {"source": {"properties": {"source_path": "/land/in/", "format": "csv", "extension": ".csv",
                                      "multi_split": False}},
            "transform": {"with_columns": [{"name": "source_system", "expr": "'TEST_SYSTEM'"}],
                          "standardize": {"case": "upper", "trim_strings": True}},
            "destination": {"table": "cat.bronze.items"}}
    result = run_bronze(spark, spec, CTX, wh, Landing(str(tmp_path), "/land"))
    rows = wh.read("cat.bronze.items").collect()
    assert result.wrote and len(rows) == 2
    assert {r.col_a for r in rows} == {"X", "Y"} and {r.file_name for r in rows} == {"file1.csv"}
    assert {r.run_id for r in rows} == {"2002"} and rows[0].file_path == "/land/in/file1.csv"
    assert wh.read("cat.bronze.items").columns[-1] == "row_hash"
    hist = wh.read(HISTORY_TABLE).collect()
    assert [(h.source_name, h.records_total, h.records_succeeded, h.load_status) for h in hist] == [
        ("/land/in/file1.csv", 2, 2, "Success")]


def test_silver_no_input_is_success_with_zeros(spark):
    wh = Warehouse.scratch(spark, "contract")
    empty = spark.createDataFrame([], "col_a string, col_b string")
    result = run_silver(spark, _silver_spec(), CTX, wh, source=empty)
    assert not result.wrote and not wh.exists("cat.silver.items")
    hist = wh.read(HISTORY_TABLE).collect()
    assert [(h.records_total, h.records_succeeded, h.load_status, h.load_stage_name) for h in hist] == [
        (0, 0, "Success", "BronzeToSilver")]


def test_silver_quarantine_and_failures(spark):
    wh = Warehouse.scratch(spark, "contract")
    df = spark.createDataFrame([(" a ", "1"), (None, "2"), ("c", "x")], "col_a string, col_b string")
    rules = [{"name": "a_present", "criticality": "error", "check": "not_null", "column": "col_a"}]
    spec = _silver_spec(rules)
    spec["quarantine"] = True
    run_silver(spark, spec, CTX, wh, source=df)
    rows = wh.read("cat.silver.items").collect()
    assert sorted((r.col_a, r.col_b) for r in rows) == [("a", 1), ("c", None)]
    assert wh.read("control.dq_exceptions").count() == 1
    hist = wh.read(HISTORY_TABLE).first()
    assert (hist.records_total, hist.records_succeeded, hist.records_rejected, hist.load_status) == (3, 2, 1, "Success")
    bad = _silver_spec([{"name": "r", "criticality": "error", "check": "not_null", "column": "no_such"}])
    with pytest.raises(ValueError):
        run_silver(spark, bad, CTX, wh, source=df)
    errors = wh.read(ERROR_TABLE).collect()
    assert len(errors) == 1 and errors[0].layer == "silver" and errors[0].error_type == "ValueError"


def test_gold_overwrite_and_unknown_mode(spark):
    wh = Warehouse.scratch(spark, "contract")
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "col_a string, col_b int")
    spec = {"transform": {"aggregations": {"group_by": ["col_a"], "metrics": [
        {"name": "total_col_b", "expr": "sum(col_b)"}, {"name": "skipped"}]}},
        "destination": {"table": "cat.gold.totals", "mode": "overwrite"}}
    run_gold(spark, spec, CTX, wh, source=df)
    run_gold(spark, spec, CTX, wh, source=df)
    assert sorted(tuple(r) for r in wh.read("cat.gold.totals").collect()) == [("a", 3), ("b", 5)]
    assert wh.read(HISTORY_TABLE).filter(F.col("load_status") == "Success").count() == 2
    spec["destination"]["mode"] = "upsert"
    with pytest.raises(ValueError):
        run_gold(spark, spec, CTX, wh, source=df)


def test_append_evolves_and_merge_creates(spark):
    wh = Warehouse.scratch(spark, "contract")
    wh.append(spark.createDataFrame([(1,)], "id int"), "cat.t.x")
    wh.append(spark.createDataFrame([(2, "n")], "id int, extra string"), "cat.t.x")
    assert sorted(tuple(r) for r in wh.read("cat.t.x").collect()) == [(1, None), (2, "n")]
    src = spark.createDataFrame([(1, "a")], "id int, v string")
    wh.write(src, "cat.t.y", "merge", merge_keys=["id"])
    wh.write(spark.createDataFrame([(1, "b"), (2, "c")], "id int, v string"), "cat.t.y", "merge", merge_keys=["id"])
    assert sorted(tuple(r) for r in wh.read("cat.t.y").collect()) == [(1, "b"), (2, "c")]
    wh.write_clustered("cat.t.y", ["v"], max_records_per_file=1)
    assert sorted(tuple(r) for r in wh.read("cat.t.y").collect()) == [(1, "b"), (2, "c")]


def test_update_only_merge_into_a_missing_table_adds_no_rows(spark):
    wh = Warehouse.scratch(spark, "contract")
    wh.merge(spark.createDataFrame([(1, "a")], "k int, v string"), "cat.silver.items", "tgt.k = src.k", insert=None)
    assert wh.read("cat.silver.items").columns == ["k", "v"] and wh.read("cat.silver.items").isEmpty()
