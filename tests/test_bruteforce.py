"""Jobs without reference SQL, checked against independent brute-force versions."""

from __future__ import annotations

import codecs
import collections
import datetime as dt
import decimal
import os
import unicodedata

import pyarrow.parquet as pq
import pytest

from strata.plans import control, mainframe, registry, silver, transactions
from strata.plans.common import TXN_COLUMNS
from tests.compare import multiset


def _table(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


# --- account master (code page 037) ---------------------------------------------------

def _zoned(b):
    return int("".join(chr(0x30 + (x & 0x0F)) for x in b)) if all(0xF0 <= x <= 0xF9 for x in b) else None


def _packed(b, scale):
    nib = "".join(f"{x:02X}" for x in b)
    digits, sign = nib[:-1], nib[-1]
    if not digits.isdigit() or sign not in "CDF":
        return None
    v = decimal.Decimal(int(digits)).scaleb(-scale)
    return -v if sign == "D" else v


def decode(rec: bytes):
    text = lambda b: codecs.decode(b, "cp037")
    d = _zoned(rec[53:61])
    try:
        date = dt.date(d // 10000, d // 100 % 100, d % 100) if d is not None else None
    except ValueError:
        date = None
    return (_zoned(rec[0:12]), text(rec[12:42]).rstrip(" "), text(rec[42:46]).rstrip(" "), _packed(rec[46:53], 2),
            date, text(rec[61:62]), int.from_bytes(rec[62:66], "big", signed=True))


def test_decode_matches_codec(spark, tables):
    want = multiset(decode(r["record"]) + (r["file_path"], r["record_no"]) for r in _table(tables, "mainframe_records"))
    got = multiset(mainframe.decode_account_master(spark.read.parquet(os.path.join(tables, "mainframe_records.parquet")))
                   .drop("file_name").collect())
    assert got == want


def _folder_date(path):
    import re

    m = re.search(r"/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$", path)
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None
    except ValueError:
        return None


def _snapshot(rows, up_to=None):
    best = {}
    for r in rows:
        fields = decode(r["record"])
        fd = _folder_date(r["file_path"])
        if fields[0] is None or (up_to and (fd is None or fd > up_to)):
            continue
        key = (fd or dt.date.min, r["record_no"])
        if fields[0] not in best or key > best[fields[0]][0]:
            best[fields[0]] = (key, fields)
    return {k: v[1] for k, v in best.items()}


def test_table_changes_brute_force(spark, tables):
    rows = _table(tables, "mainframe_records")
    a, b = _snapshot(rows, dt.date(2024, 2, 15)), _snapshot(rows)
    want = []
    for k in set(a) | set(b):
        x, y = a.get(k), b.get(k)
        kind = "insert" if x is None else "delete" if y is None else "update" if x != y else None
        if kind:
            want.append((k, kind, x and x[3], y and y[3], x and x[5], y and y[5]))
    assert multiset(mainframe.table_changes(spark, tables).collect()) == multiset(want)


def test_account_spend_brute_force(spark, tables, duck):
    master = _snapshot(_table(tables, "mainframe_records"))
    spend = duck.execute(
        "SELECT CAST(substr(trim(account_id, ' '), 3) AS BIGINT), sum(v), count(*) FROM ("
        f"SELECT account_id, {transactions.AMOUNT_VALUE_SQL} AS v, {transactions.TXN_TIME_SQL} AS t FROM card_txn_raw "
        f"WHERE {transactions.APPROVED_SQL} AND regexp_full_match(trim(account_id, ' '), 'AC[0-9]{{10}}')) "
        "WHERE v IS NOT NULL AND t >= TIMESTAMP '2024-03-01' AND t < TIMESTAMP '2024-04-01' GROUP BY 1").fetchall()
    want = [(k, master[k][1], master[k][5], master[k][3], s, n) for k, s, n in spend if k in master]
    assert multiset(mainframe.account_spend_vs_master(spark, tables).collect()) == multiset(want)


# --- names, approximations ------------------------------------------------------------

def test_merchant_name_variants_brute_force(spark, tables):
    per = collections.defaultdict(collections.Counter)
    for r in _table(tables, "card_txn_raw"):
        if r["merchant_id"] is not None and r["merchant_name"] is not None:
            per[r["merchant_id"]][r["merchant_name"]] += 1
    want = []
    for m, names in per.items():
        if len(names) > 1:
            norm = {" ".join(unicodedata.normalize("NFC", n).split()).casefold() for n in names}
            top = sorted(names.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0][0]
            want.append((m, len(names), len(norm), top))
    assert multiset(transactions.merchant_name_variants(spark, tables).collect()) == multiset(want)


def test_quantiles_within_tolerance(spark, tables, duck):
    exact = {}
    for mcc, vals in duck.execute(
            f"SELECT mcc, list({transactions.AMOUNT_VALUE_SQL}::DOUBLE ORDER BY {transactions.AMOUNT_VALUE_SQL}) FROM card_txn_raw "
            f"WHERE {transactions.APPROVED_SQL} AND {transactions.AMOUNT_VALUE_SQL} IS NOT NULL AND mcc IS NOT NULL GROUP BY mcc").fetchall():
        exact[mcc] = vals
    got = transactions.approx_amount_quantiles_by_mcc(spark, tables).collect()
    assert {r.mcc for r in got} == set(exact)
    for r in got:
        vals = exact[r.mcc]
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            import bisect
            import math

            k = max(1, math.ceil(q * n))
            true = vals[k - 1]
            lo, hi = bisect.bisect_left(vals, est), bisect.bisect_right(vals, est)
            rank_ok = lo <= k - 1 + 0.01 * n and hi >= k - 0.01 * n
            assert rank_ok or abs(est - true) <= 0.05 * abs(true)


# --- quality rules evaluated independently --------------------------------------------

def _rule_sql(r) -> str:
    c, arg, kind = r["column_name"], r["arg"], r["check_kind"]
    if kind == "not_null":
        return f"{c} IS NULL"
    if kind == "not_blank":
        return f"({c} IS NULL OR trim({c}, ' ') = '')"
    if kind == "in_list":
        return "coalesce(" + c + " NOT IN (" + ", ".join("'" + v.strip() + "'" for v in arg.split(",")) + "), false)"
    if kind == "in_range":
        lo, hi = arg.split(",")
        v = transactions.AMOUNT_VALUE_SQL.replace("amount", c)
        return f"coalesce({v} < {lo} OR {v} > {hi}, false)"
    if kind == "regex":
        return f"coalesce(NOT regexp_full_match({c}, '{arg}'), false)"
    if kind == "sql":
        return f"coalesce(NOT ({arg.replace('regexp_like', 'regexp_matches')}), false)"
    if kind == "unique":
        return f"coalesce({c} IN (SELECT {c} FROM s GROUP BY {c} HAVING count(*) > 1), false)"
    raise AssertionError(kind)


def _annotated_oracle(duck, tables):
    rules = [r for r in _table(tables, "quality_rules") if r["is_enabled"] and r["criticality"] in ("error", "warn")
             and (r["arg"] is not None or r["check_kind"] in ("not_null", "not_blank", "unique"))]
    out = []
    for feed in ("credit", "debit", "prepaid"):
        mine = sorted((r for r in rules if r["target_table"] == f"{feed}_txn_raw"), key=lambda r: r["rule_name"])
        texts = ", ".join(f"upper(trim({c}, ' ')) AS {c}" if c in ("currency", "channel", "status", "country")
                          else f"trim({c}, ' ') AS {c}" for c in TXN_COLUMNS)
        parts = [f"CASE WHEN {_rule_sql(r)} THEN {{'name': '{r['rule_name']}', 'message': '{r['check_kind']}', 'sev': '{r['criticality']}'}} END"
                 for r in mine]
        arr = "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)" if parts else "[]"
        sql = (f"WITH s AS (SELECT {texts} FROM card_txn_raw WHERE regexp_extract(file_path, '/txn/([^/]+)/', 1) = '{feed}') "
               f"SELECT txn_id, amount, {arr} FROM s")
        for txn_id, amount, issues in duck.execute(sql).fetchall():
            errs = tuple((i["name"], i["message"]) for i in issues if i["sev"] == "error") or None
            warns = tuple((i["name"], i["message"]) for i in issues if i["sev"] == "warn") or None
            out.append((txn_id, errs, warns))
    return out


def test_silver_annotations_match_independent_rules(spark, tables, duck):
    want = multiset(_annotated_oracle(duck, tables))
    got = multiset(r for r in silver.silver_refine_txn(spark, tables).select("txn_id", "dq_errors", "dq_warnings").collect())
    assert got == want


def test_dq_summarize_and_split_laws(spark, tables, duck):
    counts = collections.Counter()
    for _, errs, warns in _annotated_oracle(duck, tables):
        for sev, items in (("error", errs), ("warn", warns)):
            for name, msg in items or ():
                counts[(sev, name, msg)] += 1
    got = {(r.quality_check_type, r.name, r.message): r["count"] for r in silver.dq_summarize(spark, tables).collect()}
    assert got == dict(counts)
    rows = silver.dq_split(spark, tables).select("dq_errors", "dq_warnings", "in_passed", "in_quarantine").collect()
    assert all(r.in_passed or r.in_quarantine for r in rows)
    assert all(r.in_passed and r.in_quarantine for r in rows if r.dq_errors is None and r.dq_warnings is not None)


def test_dq_exceptions_one_per_quarantined_row(spark, tables):
    exc = silver.dq_exceptions(spark, tables)
    rows = silver.silver_refine_txn(spark, tables)
    expected = rows.filter("dq_errors IS NOT NULL OR dq_warnings IS NOT NULL").count()
    assert exc.count() == expected
    sample = exc.selectExpr("variant_get(exception_record, '$.txn_id', 'string') AS t", "job_id").limit(5).collect()
    assert all(r.job_id == "J1" for r in sample)


# --- laws of writes -------------------------------------------------------------------

def test_registry_upsert_is_idempotent(spark, tables):
    from strata.plans.common import read_table
    from strata.sinks.tables import Warehouse

    wh = Warehouse.scratch(spark, "registry_law")
    first = multiset(registry.registry_upsert(spark, tables, wh).collect())
    registry.upsert_registry(wh, read_table(spark, tables, "feed_config"))
    assert multiset(wh.read(registry.REGISTRY).collect()) == first


def test_silver_merge_repeat_changes_nothing(spark, tables):
    once = multiset(silver.silver_merge_txn(spark, tables).collect())
    twice = multiset(silver.silver_merge_txn(spark, tables, repeat_second=True).collect())
    assert once == twice


def test_run_history_rows(spark, tables):
    hist = control.run_history_rows(spark, tables).collect()
    recon = {r.file_path: r for r in control.reconcile_files(spark, tables).collect()}
    assert {r.source_name for r in hist} == set(recon)
    for r in hist:
        assert (r.records_total, r.records_succeeded, r.load_status) == (
            recon[r.source_name].records_read, recon[r.source_name].records_loaded, recon[r.source_name].load_status)
        assert (r.load_type_name, r.load_stage_name, r.records_rejected) == ("Pipeline", "RawToBronze", 0)


@pytest.mark.parametrize("name", ["tag_load", "cast_all_to_string"])
def test_row_preserving_jobs(spark, tables, name):
    df = getattr(transactions, name)(spark, tables)
    base = "clickstream_raw" if name == "cast_all_to_string" else "card_txn_raw"
    assert df.count() == spark.read.parquet(os.path.join(tables, f"{base}.parquet")).count()
    if name == "tag_load":
        assert df.select("__bronze_load_ts").distinct().count() == 1


def test_exception_records_by_rule_matches_annotations(spark, tables):
    rows = silver.silver_refine_txn(spark, tables).collect()
    want = collections.defaultdict(lambda: [0, set()])
    for r in rows:
        for sev, items in (("error", r.dq_errors), ("warn", r.dq_warnings)):
            for i in items or ():
                want[(i.name, sev)][0] += 1
                want[(i.name, sev)][1].add(r.file_path)
    got = {(r.rule_name, r.severity): (r.quarantined_rows, r.files) for r in silver.exception_records_by_rule(spark, tables).collect()}
    assert got == {k: (n, len(f)) for k, (n, f) in want.items()}


def test_distinct_counts_hold_only_ids_of_several_files(spark, small_tables):
    plan = transactions.duplicate_txn_across_files(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.partition("Expand")[2]  # rows are multiplied for the counts after most ids are gone
