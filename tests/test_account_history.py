"""Account history and rejected rows, against results worked out row by row in Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from strata.plans import mainframe, silver
from tests.compare import multiset


def _versions(states: dict) -> set:
    """Versions of ``{(account, day): fields}``, closed by the next one."""
    out, by_account = set(), {}
    for (account, day), fields in sorted(states.items()):
        opened = by_account.setdefault(account, [])
        if not opened or opened[-1][1] != fields:
            opened.append((day, fields))
    for account, opened in by_account.items():
        ends = [day for day, _ in opened[1:]] + [None]
        out |= {(account, *fields, day, end, end is None) for (day, fields), end in zip(opened, ends)}
    return out


def _expected_history(spark, tables) -> set:
    rows = mainframe.decode_account_master(spark.read.parquet(f"{tables}/mainframe_records.parquet")).collect()
    last = {}
    for r in sorted((r for r in rows if r.account_number is not None), key=lambda r: (r.record_no, r.file_path)):
        day = dt.date(*map(int, r.file_path.split("/")[-4:-1]))
        last[r.account_number, day] = tuple(r[c] for c in mainframe.TRACKED)
    return _versions(last)


def test_history_equals_row_by_row(spark, small_tables):
    got = mainframe.silver_account_history(spark, small_tables).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _expected_history(spark, small_tables)


def test_late_and_repeated_files_give_the_same_history(spark, small_tables):
    from pyspark.sql import functions as F

    from strata.functions.parsing import folder_date
    from strata.sinks.tables import Warehouse

    wh = Warehouse.scratch(spark, "late")
    records = spark.read.parquet(f"{small_tables}/mainframe_records.parquet")
    february = F.month(folder_date("file_path")) == 2
    for batch in (records.filter(~february), records.filter(february), records.filter(february)):
        mainframe.load_account_history(spark, batch, wh)
    assert {tuple(r) for r in wh.read(mainframe.ACCOUNTS_TABLE).collect()} == _expected_history(spark, small_tables)


def test_enriched_transactions(spark, small_tables):
    rows = mainframe.silver_enrich_txn(spark, small_tables).collect()
    raw = spark.read.parquet(f"{small_tables}/card_txn_raw.parquet")
    assert Counter(r.file_path for r in rows) == Counter(r.file_path for r in raw.select("file_path").collect())
    history = {}
    for v in _expected_history(spark, small_tables):
        history.setdefault(v[0], []).append(v)
    for r in rows:
        day = r.txn_time and r.txn_time.date()
        on = [v for v in history.get(r.account_number, []) if day and v[-3] <= day and (v[-2] is None or day < v[-2])]
        want = (on[0][2], on[0][5], on[0][6], on[0][-3]) if on else (None,) * 4
        assert (r.branch_code, r.account_status, r.credit_limit, r.state_since) == want
    assert any(r.state_since for r in rows)


def test_every_bronze_row_is_accounted_for(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/card_txn_raw.parquet").collect()
    by_feed = {}
    for r in rows:
        by_feed.setdefault(r.file_path.split("/txn/")[1].split("/")[0], []).append(tuple(r)[1:])
    history = {h.source_name.split(".")[-1].removesuffix("_txn_raw"): h
               for h in silver.silver_load_with_rejects(spark, small_tables).collect()}
    assert set(history) == set(by_feed)
    for feed, lines in by_feed.items():
        h = history[feed]
        assert h.load_status == "Success" and h.records_total == len(lines)
        assert h.records_duplicate == len(lines) - len(set(lines))
        assert h.records_succeeded + h.records_rejected == len(set(lines)) and h.records_rejected > 0


def test_repeated_refresh_changes_nothing(spark, small_tables):
    once = silver.gold_refresh_late_files(spark, small_tables)
    assert multiset(once.collect()) == multiset(
        silver.gold_refresh_late_files(spark, small_tables, repeat_second=True).collect())
