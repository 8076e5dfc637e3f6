"""Laws of releases from quarantine and of erasure, over whole tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.plans import erasure, release
from strata.plans.common import TXN_FEEDS, read_table
from strata.plans.pipelines import EXCEPTION_TABLE, HISTORY_TABLE
from strata.plans.silver import GOLD_TABLE, RUN, gold_spec, refine_feeds, run_gold, silver_table
from strata.sinks.tables import Warehouse


def rows_of(df) -> Counter:
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_release_equals_a_load_under_the_relaxed_rule(spark, request, folder):
    tables = request.getfixturevalue(folder)
    txn, rules = read_table(spark, tables, "card_txn_raw"), read_table(spark, tables, "quality_rules")
    softer = rules.withColumn("criticality", F.when(F.col("rule_name") == "amount_numeric", "warn").otherwise(F.col("criticality")))
    late, whole = Warehouse.scratch(spark, "late"), Warehouse.scratch(spark, "whole")
    refine_feeds(spark, txn, rules, late, quarantine=True)
    refine_feeds(spark, txn, softer, whole, quarantine=True)
    released = release.release_quarantined(spark, late, softer, RUN).count()
    assert released > 0 and release.release_quarantined(spark, late, softer, RUN).count() == 0
    for table in map(silver_table, TXN_FEEDS):
        assert late.exists(table) == whole.exists(table)
        assert not whole.exists(table) or rows_of(late.read(table)) == rows_of(whole.read(table))


def test_erased_accounts_are_in_no_layer(spark, odd_tables):
    tables = odd_tables
    wh = erasure.load_all_layers(spark, tables)
    txn, requests = read_table(spark, tables, "card_txn_raw"), read_table(spark, tables, "erasure_requests")
    requests = requests.unionByName(txn.select(F.lit("more").alias("request_id"), F.concat(F.lit(" "), "account_id").alias("account_id"),
                                               F.lit(None).cast("timestamp").alias("requested_ts")).limit(5))
    asked = {r.account_id.strip(" ") for r in requests.filter("account_id IS NOT NULL").collect()}
    gone = [r for r in txn.select(F.regexp_extract("file_path", "/txn/([^/]+)/", 1).alias("feed"), "account_id").collect() if (r.account_id or "").strip(" ") in asked]
    before = {f: wh.read(erasure.bronze_table(f)).count() for f in TXN_FEEDS}
    report = {(r.layer, r.feed): tuple(r)[2:] for r in erasure.erase_accounts(spark, wh, requests, RUN).collect()}
    assert gone and wh.read(HISTORY_TABLE).filter("operation_type = 'delete' AND records_deleted > 0").count() > 0
    for feed in TXN_FEEDS:
        n = sum(r.feed == feed for r in gone)
        assert report["bronze", feed] == report["silver", feed] == (before[feed], n, 0, before[feed] - n)
        for table in (erasure.bronze_table(feed), silver_table(feed)):
            assert not {(r[0] or "").strip(" ") for r in wh.read(table).select("account_id").collect()} & asked
    held = wh.read(EXCEPTION_TABLE).select(F.variant_get("exception_record", "$.account_id", "string")).collect()
    assert not {(r[0] or "").strip(" ") for r in held} & asked
    gold, anew = wh.read(GOLD_TABLE), Warehouse.scratch(spark, "anew")
    left = wh.read(silver_table("credit")).unionByName(wh.read(silver_table("debit"))).unionByName(wh.read(silver_table("prepaid")))
    run_gold(spark, gold_spec(), RUN, anew, source=left)
    assert rows_of(gold) == rows_of(anew.read(GOLD_TABLE))
    assert all(r.records_deleted == r.records_changed == 0 for r in erasure.erase_accounts(spark, wh, requests, RUN).collect())
