"""Edge cases of the operators on small frames built here."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.functions.parsing import amount_value, folder_date, glob_to_regex, txn_time
from strata.operators import aggregate, audit, masking, quality
from strata.operators.ebcdic import Field, decode_records
from strata.operators.merge import MergeCardinalityError, merge_frames, table_changes, upsert_by_keys
from strata.plans.registry import pending
from strata.sources import files as src
from strata.sources.split_csv import classify_parts, read_split_csv


def test_amount_value_shapes(spark):
    texts = ["12.5", " -3.25 ", "abc", "12..50", "1,250.00", "$40.00", "NaN", "", None, "12.345", "1e5"]
    df = spark.createDataFrame([(t,) for t in texts], "amount string")
    got = [r.v for r in df.select(amount_value("amount").alias("v")).collect()]
    assert got == [decimal.Decimal("12.50"), decimal.Decimal("-3.25")] + [None] * 9


def test_txn_time_layouts(spark):
    texts = ["2024-01-06 23:46:43", "01/06/2024 23:46:43", "2024-01-06T23:46:43.120Z", "2024-02-30 10:00:00",
             "00/00/0000 00:00:00", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "txn_ts string")
    got = [r.t for r in df.select(txn_time("txn_ts").alias("t")).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 6, 23, 46, 43), dt.datetime(2024, 1, 6, 23, 46, 43),
                       dt.datetime(2024, 1, 6, 23, 46, 43, 120000)]
    assert got[3:] == [None] * 5


def test_folder_date_padded_or_not(spark):
    paths = ["/mnt/raw/a/2024/1/5/x.csv", "/mnt/raw/a/2024/01/05/x.csv", "/mnt/raw/a/x.csv", "/mnt/raw/a/2024/02/30/x.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "file_path string")
    got = [r.d for r in df.select(folder_date("file_path").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None]


def test_mask_same_for_spaced_and_dashed(spark):
    # Card numbers made up for the test.
    df = spark.createDataFrame([("9000000001428821",), ("9000 0000 0142 8821",), ("9000-0000-0142-8821",), ("123",), (None,)],
                               "card_number string")
    got = [r.card_number for r in masking.mask_columns(df, masking.CARD_NUMBER_MASK).collect()]
    assert got == ["************8821"] * 3 + ["123", None]


def test_dedup_by_key_order_and_hot_key(spark):
    rows = [("k1", 1, "a")] * 1000 + [("k1", 3, "b"), ("k2", 2, "c"), ("k2", 2, "c")]
    df = spark.createDataFrame(rows, "k string, v int, s string")
    got = sorted(tuple(r) for r in aggregate.dedup_by_key(df, ["k"], [F.col("v")]).collect())
    assert got == [("k1", 3, "b"), ("k2", 2, "c")]
    low = sorted(tuple(r) for r in aggregate.dedup_by_key(df, ["k"], [F.col("v")], pick="min").collect())
    assert low == [("k1", 1, "a"), ("k2", 2, "c")]


def test_dedup_by_key_sends_keys_once(spark):
    df = spark.createDataFrame([(None, "x", 2), (None, "x", 1), ("k", None, 3)], "k string, l string, v int")
    best = aggregate.dedup_by_key(df, ["k", "l"], [F.col("v")], pick="min")
    assert best.columns == df.columns and sorted((tuple(r) for r in best.collect()), key=str) == [("k", None, 3), (None, "x", 1)]
    packed = best._jdf.queryExecution().analyzed().toString().partition("struct(")[2].partition(")")[0]
    assert packed.count("__r") == 1


def test_dedup_count_with_nulls(spark):
    df = spark.createDataFrame([("f", None), ("f", None), ("f", "x"), ("g", "y")], "g string, v string")
    got = {r.grp: (r.rows_before, r.rows_after, r.rows_removed) for r in aggregate.dedup_count(df, "g", "grp").collect()}
    assert got == {"f": (3, 2, 1), "g": (1, 1, 0)}


def test_group_aggregate_empty_spec_returns_input(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert aggregate.group_aggregate(df, [], [{"name": "n", "expr": "count(*)"}]) is df
    total = aggregate.group_aggregate(df, [], [{"name": "n", "expr": "count(*)"}], global_total=True)
    assert total.first().n == 1


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2)], "b string, a int")
    c = spark.createDataFrame([(3,)], "a int")
    got = sorted(tuple(r) for r in aggregate.union_by_name([a, b, c]).collect())
    assert got == [(1, "x"), (2, "y"), (3, None)]


def test_upsert_and_cardinality(spark):
    tgt = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    src_ = spark.createDataFrame([(2, "B"), (3, "C")], "id int, v string")
    got = sorted(tuple(r) for r in upsert_by_keys(tgt, src_, ["id"]).collect())
    assert got == [(1, "a"), (2, "B"), (3, "C")]
    dup = spark.createDataFrame([(2, "B"), (2, "BB")], "id int, v string")
    with pytest.raises(MergeCardinalityError):
        upsert_by_keys(tgt, dup, ["id"])


def test_theta_merge_checks_matches_by_row(spark):
    on = "tgt.id = src.id AND src.t > tgt.t"
    tgt = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (2, 9, "b")], "id int, t int, v string")
    once = spark.createDataFrame([(1, 6, "A"), (2, 1, "old"), (2, 2, "older")], "id int, t int, v string")
    got = sorted(tuple(r) for r in merge_frames(tgt, once, on, update="*", insert="*").collect())
    assert got == [(1, 6, "A"), (1, 6, "A"), (2, 1, "old"), (2, 2, "older"), (2, 9, "b")]
    twice = spark.createDataFrame([(1, 6, "A"), (1, 7, "B")], "id int, t int, v string")
    with pytest.raises(MergeCardinalityError):
        merge_frames(tgt, twice, on, update="*", insert="*")
    # A value that can't be grouped is no obstacle: the check leaves other columns alone.
    mapped = [f.withColumn("m", F.create_map(F.lit("k"), "v")) for f in (tgt, once)]
    assert merge_frames(*mapped, on, update="*", insert="*").count() == 5


def test_merge_null_keys_never_match(spark):
    tgt = spark.createDataFrame([(None, "a"), (1, "b")], "id int, v string")
    src_ = spark.createDataFrame([(None, "X"), (1, "Y")], "id int, v string")
    got = sorted((tuple(r) for r in merge_frames(tgt, src_, "tgt.id = src.id", update="*", insert="*").collect()),
                 key=str)
    assert sorted(got, key=str) == sorted([(None, "a"), (1, "Y"), (None, "X")], key=str)


def test_merge_insert_only_and_update_if(spark):
    tgt = spark.createDataFrame([(1, "a", "s")], "id int, v string, w string")
    src_ = spark.createDataFrame([(1, "b", "t"), (2, "c", "u")], "id int, v string, w string")
    ins = merge_frames(tgt, src_, "tgt.id = src.id", update=None, insert={"id": "src.id", "v": "src.v"})
    assert sorted(tuple(r) for r in ins.collect()) == [(1, "a", "s"), (2, "c", None)]
    upd = merge_frames(tgt, src_, "tgt.id = src.id", update={"v": "src.v"}, update_condition="src.w = 'zz'")
    assert [tuple(r) for r in upd.collect()] == [(1, "a", "s")]


def test_table_changes_kinds(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y"), (4, "w")], "k int, v string")
    got = {r.k: r.change_type for r in table_changes(a, b, ["k"]).collect()}
    assert got == {2: "update", 3: "delete", 4: "insert"}


def _rules():
    return [
        {"name": "id_present", "criticality": "error", "check": "not_null", "column": "id"},
        {"name": "code_known", "criticality": "warn", "check": "in_list", "column": "code", "arg": "A,B"},
    ]


def test_quality_split_law(spark):
    df = spark.createDataFrame([("1", "A"), ("2", "Z"), (None, "A"), (None, "Z")], "id string, code string")
    ann = quality.dq_annotate(df, _rules())
    passed, quarantined = quality.dq_split(ann)
    assert passed.count() == 2 and quarantined.count() == 3
    with pytest.raises(ValueError):
        quality.dq_annotate(df, [{"name": "bad", "criticality": "error", "check": "nope", "column": "id"}])
    assert quality.dq_annotate(df, []) is df


def test_quality_checks_each_kind(spark):
    df = spark.createDataFrame([("a", " ", "5", "x1"), ("a", None, "99", "1"), ("b", "v", "abc", None)],
                               "k string, t string, amt string, r string")
    rules = [
        {"name": "r1", "criticality": "error", "check": "not_blank", "column": "t"},
        {"name": "r2", "criticality": "warn", "check": "in_range", "column": "amt", "arg": "0,10"},
        {"name": "r3", "criticality": "warn", "check": "regex", "column": "r", "arg": "[0-9]+"},
        {"name": "r4", "criticality": "warn", "check": "unique", "column": "k"},
        {"name": "r5", "criticality": "error", "check": "sql", "column": "k", "arg": "k <> 'b'"},
    ]
    rows = quality.dq_annotate(df, rules).orderBy("amt").collect()
    names = {r.amt: ([i.name for i in r.dq_errors or []], [i.name for i in r.dq_warnings or []]) for r in rows}
    assert names["5"] == (["r1"], ["r3", "r4"])
    assert names["99"] == (["r1"], ["r2", "r4"])
    assert names["abc"] == (["r5"], [])


def test_repeats_within_a_scope_shuffle_only_rows_that_may_repeat(spark):
    rows = [("f", "a"), ("f", "a"), ("g", "a"), ("f", "b"), ("g", "c"), ("g", "c"), ("f", None), ("f", None)]
    df = spark.createDataFrame(rows, "s string, k string")
    flagged = quality.flag_repeats(df, "k", "again", ["s"])
    assert sorted(((r.s, r.k or "", r.again) for r in flagged.collect())) == [
        ("f", "", False), ("f", "", False), ("f", "a", True), ("f", "a", True), ("f", "b", False), ("g", "a", False), ("g", "c", True), ("g", "c", True)]
    only = quality.flag_repeats(df, "k", "again", ["s"], F.col("s") == "f").filter("s = 'f' AND again")
    assert [r.k for r in only.collect()] == ["a", "a"]
    # Rows without a repeated key reach the result through a broadcast join alone.
    plan = flagged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftAnti") == 1 and "LeftOuter" not in plan


def test_quality_summaries(spark):
    df = spark.createDataFrame([("1", "A"), ("2", "Z"), (None, "Z")], "id string, code string")
    ann = quality.dq_annotate(df, _rules())
    ctx = RunContext(job_id="J", run_id="R", correlation_id="C")
    err = {(r.name, r["count"]) for r in quality.dq_summarize(ann, "error", ctx).collect()}
    warn = {(r.name, r["count"]) for r in quality.dq_summarize(ann, "warn", ctx).collect()}
    assert err == {("id_present", 1)} and warn == {("code_known", 2)}
    rep = quality.dq_summary_report(ann, _rules(), ctx, "t").collect()
    assert sorted((r.quality_check_type, r.Name, r["count"]) for r in rep) == [("error", "id_present", 1),
                                                                              ("warn", "code_known", 2)]
    _, quarantined = quality.dq_split(ann)
    assert quality.dq_exceptions(quarantined, ctx, "t").count() == 2


def test_reconcile_files(spark):
    files = spark.createDataFrame([("/d/file1.csv",), ("/d/file2.csv",), ("/d/file3.csv",)], "file_path string")
    read = spark.createDataFrame([("/d/file1.csv", 50), ("/d/file2.csv", 30)], "file_path string, rows long")
    loaded = spark.createDataFrame([("/d/file1.csv", 50), ("/d/file2.csv", 29)], "file_path string, rows long")
    got = {r.file_path: (r.records_read, r.records_loaded, r.load_status)
           for r in audit.reconcile_files(files, read, loaded).collect()}
    assert got == {"/d/file1.csv": (50, 50, "Success"), "/d/file2.csv": (30, 29, "Failed"),
                   "/d/file3.csv": (0, 0, "Success")}
    hist = audit.history_rows(audit.reconcile_files(files, read, loaded), RunContext(user="alice"), "t", "append")
    assert {r.load_type_name for r in hist.collect()} == {"Manual"}
    assert len(hist.columns) == 18


def test_pending_counts_only_success(spark):
    routed = spark.createDataFrame(
        [(f"/r/2024/03/3{i}/f{i}.csv", "l", "c", "s", "t", dt.date(2024, 3, 30 + i % 2)) for i in range(3)],
        "file_path string, lob string, category string, subcategory string, dest_table string, folder_date date")
    tracker = spark.createDataFrame([("f0.csv", "/r/2024/03/30/", "SUCCESS"), ("f1.csv", "/r/2024/03/31/", "FAILED")],
                                    "file_name string, source_path string, load_status string")
    assert pending(routed, tracker, dt.date(2024, 3, 31)).count() == 2


def test_glob_pattern(spark):
    df = spark.createDataFrame([("credit_1.csv", "credit_*.csv"), ("credit_1.CSV", "credit_*.csv"),
                                ("acredit_1.csv", "credit_*.csv"), ("x.parquet", "*.parquet")], "n string, p string")
    got = [r.m for r in df.select(F.regexp_like("n", glob_to_regex(F.col("p"))).alias("m")).collect()]
    assert got == [True, False, False, True]


def test_ebcdic_fields(spark):
    rec = bytes.fromhex("C1C3D4C5" "F0F0F4F2" "0012345D" "FFFFFFFF" "F2F0F2F4F0F2F2F9")
    layout = [Field("name", 0, 4, "text"), Field("n", 4, 4, "zoned"), Field("amt", 8, 4, "packed", 2),
              Field("lim", 12, 4, "binary"), Field("d", 16, 8, "zoned_date")]
    df = spark.createDataFrame([(bytearray(rec),)], "record binary")
    r = decode_records(df, layout).first()
    assert (r.name, r.n, r.amt, r.lim, r.d) == ("ACME", 42, decimal.Decimal("-123.45"), -1, dt.date(2024, 2, 29))
    # Deliberately damaged fields, made up for the test: a blank in the zoned number, an FF
    # byte in the packed amount, an impossible date.
    bad = spark.createDataFrame([(bytearray(bytes.fromhex("C1C3D4C5" "F0400F42" "00FF345D" "00000001" "F2F0F2F3F0F2F3F0")),)],
                                "record binary")
    r = decode_records(bad, layout).first()
    assert (r.n, r.amt, r.lim, r.d) == (None, None, 1, None)


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_split_csv_modes(spark, tmp_path):
    _write(tmp_path / "f_1.csv", "id,name\n1,a\n")
    _write(tmp_path / "f_2.csv", "2,b\n3,c\n")
    paths = [str(tmp_path / "f_1.csv"), str(tmp_path / "f_2.csv")]
    one = read_split_csv(spark, paths, "one_header")
    assert sorted((r.id, r.name) for r in one.collect()) == [("1", "a"), ("2", "b"), ("3", "c")]
    with pytest.raises(ValueError):
        read_split_csv(spark, [str(tmp_path / "f_2.csv")], "one_header")
    _write(tmp_path / "f_3.csv", "id,name\n4,d\n")
    auto = read_split_csv(spark, paths + [str(tmp_path / "f_3.csv")], "auto")
    assert auto.count() == 4 and auto.columns[:2] == ["id", "name"]


def test_split_csv_auto_unsafe_header(spark, tmp_path):
    _write(tmp_path / "g_1.csv", "id,full name\n1,a\n")
    _write(tmp_path / "g_2.csv", "2,b\n")
    df = read_split_csv(spark, [str(tmp_path / "g_1.csv"), str(tmp_path / "g_2.csv")], "auto")
    assert df.columns[:2] == ["_c0", "_c1"] and df.count() == 3


def test_classify_parts_without_first_part():
    rows = {"a_2.csv": ["id", "name"], "a_3.csv": ["1", "x y"], "a_4.csv": None}
    with_h, without, ref = classify_parts(list(rows), rows)
    assert with_h == ["a_2.csv"] and sorted(without) == ["a_3.csv", "a_4.csv"] and ref == ["id", "name"]


def test_date_window_selection(spark):
    files = spark.createDataFrame(
        [(f"/b/{d}/x.csv", "x.csv") for d in ("2023/12/30", "2023/12/31", "2024/1/1", "2024/01/02")] + [("/b/y.csv", "y.csv")],
        "file_path string, file_name string")
    got = sorted(r.file_path for r in src.select_date_window(files, "/b", dt.date(2024, 1, 1), 2).collect())
    assert got == ["/b/2023/12/31/x.csv", "/b/2024/01/02/x.csv", "/b/2024/1/1/x.csv"]
    none = src.select_date_window(files, "/b", dt.date(2025, 1, 1), 1).collect()
    assert [r.file_path for r in none] == ["/b/y.csv"]


def test_csv_null_and_empty(spark, tmp_path):
    _write(tmp_path / "n_1.csv", '"a","b"\n"1",\n"","x ""q"" y"\n')
    rows = read_split_csv(spark, [str(tmp_path / "n_1.csv")], "all_header").orderBy("b").collect()
    assert [(r.a, r.b) for r in rows] == [("1", None), ("", 'x "q" y')]


def test_fixed_width_fields_and_scan_formats(spark, tmp_path):
    _write(tmp_path / "t.txt", "AB12345xyz\nCD67890\n")
    lines = src.scan_text(spark, [str(tmp_path / "t.txt")])
    got = sorted(tuple(r) for r in src.fixed_width(lines, [("code", 1, 2), ("num", 3, 5), ("rest", 8, 3)])
                 .select("code", "num", "rest", "file_name").collect())
    assert got == [("AB", "12345", "xyz", "t.txt"), ("CD", "67890", "", "t.txt")]
    assert src.scan_files(spark, [], "csv") is None
    with pytest.raises(ValueError):
        src.scan_files(spark, [str(tmp_path / "t.txt")], "avro")


def test_glob_pattern_escapes_regex_characters(spark):
    df = spark.createDataFrame([("a+b_1.csv",), ("aab_1.csv",), ("x(1).dat",), ("x1.dat",)], "n string")
    pats = {"a+b*.csv": ["a+b_1.csv"], "x(*).dat": ["x(1).dat"]}
    for pat, want in pats.items():
        got = [r.n for r in df.filter(F.regexp_like("n", glob_to_regex(F.lit(pat)))).collect()]
        assert got == want


def test_only_rows_that_may_repeat_are_compared(spark):
    df = spark.range(20_000).selectExpr("id % 19900 AS k", "id % 2 = 0 AS even")
    near, single = aggregate.part_repeats(df, [F.col("k")], F.col("even"))
    repeated = set(range(0, 100, 2))
    assert {r.k for r in near.collect()} == repeated and near.count() + single.count() == 20_000


def test_stored_rows_lose_their_copies(spark):
    rows = [(None, None, 0.0), (None, None, -0.0), ("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("", None, float("nan")), ("", None, float("nan"))]
    df = spark.createDataFrame(rows, "a string, b string, x double")
    key = lambda rows: sorted(repr((r.a, r.b, r.x + 0.0)) for r in rows)
    got = key(aggregate.dedup_stored_rows(df).collect())
    assert len(got) == 4 and got == key(aggregate.dedup_rows(df).collect())
