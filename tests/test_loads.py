"""Delimited deliveries, incremental loads and masking on small made-up files."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.operators import quality
from strata.operators.masking import CARD_NUMBER_MASK
from strata.plans.pipelines import EXCEPTION_TABLE, run_silver
from strata.plans.registry import pending
from strata.plans.transactions import latest_versions
from strata.sinks.tables import Warehouse
from strata.sources.files import Landing, manifest, scan_text
from strata.sources.split_csv import read_split_csv

DAY = dt.date(2024, 3, 31)
RUN = RunContext(job_id="J", run_id="R", correlation_id="C", run_time=dt.datetime(2024, 3, 31, 12))


def write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)
    return f"{folder}/{name}"


def test_header_longer_than_a_buffer(spark, tmp_path):
    names = [f"column_{i:05d}" for i in range(9_000)]
    path = write(tmp_path, "wide_1.csv", ",".join(names) + "\n" + ",".join("1" * len(names)) + "\n")
    df = read_split_csv(spark, [path])
    assert df.columns == [*names, "file_name", "file_path"] and df.count() == 1


def test_each_delivery_has_its_own_column_order(spark, tmp_path):
    paths = [write(tmp_path, n, t) for n, t in {
        "a_1.csv": "k,v\n1,one\n", "a_2.csv": "2,two\n", "b_1.csv": "v,k\nthree,3\n", "b_2.csv": "v,k\nfour,4\n", "b_3.csv": "five,5\n"}.items()]
    got = {(r.k, r.v) for r in read_split_csv(spark, paths).collect()}
    assert got == {("1", "one"), ("2", "two"), ("3", "three"), ("4", "four"), ("5", "five")}


@pytest.fixture
def feeds(spark, tmp_path):
    """Two feeds with pending files: a split delivery, and one whose format can't be read."""
    day = tmp_path / "2024/03/31"
    paths = [write(day, "txn_1.csv", "k,v\n1,a\n2,b\n"), write(day, "txn_2.csv", "3,c\n4,d\n"), write(day, "odd.bin", "x")]
    landing = Landing(str(tmp_path), "/mnt/raw")
    paths = [p.replace(str(tmp_path), "/mnt/raw") for p in paths]
    landed = spark.createDataFrame([(p, p.rpartition("/")[2], 9) for p in paths], "file_path string, file_name string, file_size bigint")
    feed = lambda name, pattern, fmt: ("prod", "lob", "cat", name, pattern, "/mnt/raw", fmt, ",", True, "c", "s", name, True)
    registry = spark.createDataFrame([feed("txn", "txn_*.csv", "delimited"), feed("odd", "*.bin", "unknown")],
                                     "env string, lob string, category string, subcategory string, file_pattern string, source_path string, file_format string, "
                                     "delimiter string, has_header boolean, dest_catalog string, dest_schema string, dest_table string, is_active boolean")
    return registry, landed, landing


def test_pending_dates(spark):
    routed = spark.createDataFrame([(f"/r/f{d}", dt.date(2024, 3, d)) for d in (1, 15, 31)], "file_path string, folder_date date")
    tracker = spark.createDataFrame([], "file_name string, source_path string, load_status string")
    found = lambda **how: sorted(r.folder_date.day for r in pending(routed, tracker, **how).collect())
    assert found() == [] and found(as_of=DAY) == [31]
    assert found(begin_date=dt.date(2024, 3, 10)) == [15, 31] and found(end_date=dt.date(2024, 3, 15)) == [1, 15]


def test_silver_holds_no_clear_card_number(spark):
    number = "4000123412341234"  # made up for the test
    df = spark.createDataFrame([("1", number), (None, number)], "txn_id string, card_number string")
    wh = Warehouse.scratch(spark, "masked")
    spec = {"data_quality": [{"name": "id", "criticality": "warn", "check": "not_null", "column": "txn_id"},
                             {"name": "card", "criticality": "error", "check": "regex", "column": "card_number", "arg": "[0-9]{16}"}],
            "security": {"masking": CARD_NUMBER_MASK}, "destination": {"table": "s.t"}}
    result = run_silver(spark, spec, RUN, wh, source=df)
    exceptions = wh.read(EXCEPTION_TABLE).select(F.to_json("exception_record").alias("card_number"))
    for table in (wh.read("s.t"), result.batch, exceptions):
        assert table.count() and not any(number in r.card_number for r in table.collect())
    assert wh.read("s.t").filter("dq_errors IS NOT NULL").isEmpty()


def test_a_missing_status_is_no_correction_and_ranks_by_amount(spark):
    cols = ("file_path", "txn_id", "amount", "status")
    txn = spark.createDataFrame([("/f", "t", "9", None), ("/f", "t", "1", "APPROVED")], ",".join(f"{c} string" for c in cols))
    files = spark.createDataFrame([("/f", dt.datetime(2024, 1, 1))], "file_path string, modified_ts timestamp")
    assert [r.amount for r in latest_versions(txn, files).collect()] == ["9"]


def test_regex_rule_sees_a_trailing_line_break(spark):
    df = spark.createDataFrame([("ab",), ("ab\n",)], "c string")
    rows = quality.dq_annotate(df, [{"name": "r", "criticality": "error", "check": "regex", "column": "c", "arg": "[a-z]+"}]).collect()
    assert {r.c: r.dq_errors is not None for r in rows} == {"ab": False, "ab\n": True}


def test_listing_holds_empty_files_and_lines_end_at_line_feeds(spark, tmp_path):
    write(tmp_path / "a b", "é 1%20.txt", "x\ry\nz\n")
    write(tmp_path / "a b", "none.txt", "")
    listed = manifest(spark, "/mnt/raw", Landing(str(tmp_path), "/mnt/raw")).collect()
    assert {(r.file_path, r.file_size) for r in listed} == {("/mnt/raw/a b/é 1%20.txt", 6), ("/mnt/raw/a b/none.txt", 0)}
    assert [r.value for r in scan_text(spark, [str(tmp_path / "a b")]).collect()] == ["x\ry", "z"]
