"""Erasure of account holders' transactions from every layer, on their request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import RunContext, materialize, side_by_side
from strata.functions.parsing import txn_feed
from strata.operators import audit
from strata.operators.aggregate import group_aggregate, union_by_name
from strata.operators.columns import filter_rows, with_columns
from strata.plans.common import TXN_FEEDS, read_table
from strata.plans.pipelines import EXCEPTION_TABLE, HISTORY_TABLE, run_gold
from strata.plans.silver import FEED_LOB, GOLD_TABLE, GROUP, RUN, gold_spec, refine_feeds, same_group, silver_table
from strata.sinks.tables import Warehouse

REPORT_SCHEMA = "layer string, feed string, records_total bigint, records_deleted bigint, records_changed bigint, records_left bigint"


def bronze_table(feed: str, catalog: str = "prod_cat") -> str:
    return f"{catalog}.{FEED_LOB.get(feed, 'card')}_bronze.{feed}_txn_raw"


def _erase(wh: Warehouse, table: str, account: Column, accounts: DataFrame, feed: Column) -> dict[str | None, tuple[int, int]]:
    """Rewrites ``table`` without the rows of ``accounts``; per feed, rows before and rows gone. A
    table that holds none of them is left alone."""
    rows = wh.read(table).withColumn("erased_", account)
    marked = rows.join(accounts.select(F.col("account_id").alias("erased_"), F.lit(True).alias("gone_")), "erased_", "left")
    counts = {r[0]: (r[1], r[2]) for r in marked.groupBy(feed.alias("feed")).agg(F.count("*"), F.count("gone_")).collect()}  # one row per feed
    if any(gone for _, gone in counts.values()):
        wh.replace(marked.filter("gone_ IS NULL").select(wh.read(table).columns), table)
    return counts


def _restate_gold(wh: Warehouse, lost: DataFrame, left: DataFrame) -> tuple[int, int, int]:
    """Restates the groups of the daily summary that ``lost`` rows belonged to, from the ``left``
    silver rows: groups before, groups gone, groups changed."""
    spec = gold_spec()["transform"]
    grouped = lambda rows: with_columns(filter_rows(rows, spec["filters"]), spec["with_columns"])
    touched = materialize(grouped(lost).select(*GROUP).distinct(), "touched-groups")
    gold, n = wh.read(GOLD_TABLE), touched.count()
    before = gold.count()
    if not n:
        return before, 0, 0
    rows = grouped(left).alias("s").join(touched.alias("t"), F.expr(same_group("s", "t")), "left_semi")
    anew = materialize(group_aggregate(rows, GROUP, spec["aggregations"]["metrics"]), "restated")
    others = gold.alias("g").join(touched.alias("t"), F.expr(same_group("g", "t")), "left_anti")
    wh.replace(others.unionByName(anew.select(gold.columns)), GOLD_TABLE)
    changed = anew.count()
    return before, n - changed, changed


def erase_accounts(spark: SparkSession, wh: Warehouse, requests: DataFrame, ctx: RunContext) -> DataFrame:
    """Erases the transactions of the accounts in ``requests (account_id)`` and reports the rows of
    each layer and feed before, gone, changed and left. Account ids are compared without outer spaces.

    The tables' files hold no erased row afterwards. Folders that the tables pointed at before
    still do, until the storage's own clean-up removes them.
    """
    accounts = materialize(requests.select(F.trim("account_id").alias("account_id")).filter("account_id IS NOT NULL").distinct(), "accounts")
    own, found = F.trim("account_id"), []
    silver = [silver_table(f) for f in TXN_FEEDS if wh.exists(silver_table(f))]
    all_silver = lambda: union_by_name([wh.read(t) for t in silver])
    lost = materialize(all_silver().join(accounts.withColumnRenamed("account_id", "of"), own == F.col("of"), "left_semi"), "erased")
    held = F.trim(F.variant_get("exception_record", "$.account_id", "string"))
    copies = [(layer, feed, name(feed)) for layer, name in (("bronze", bronze_table), ("silver", silver_table)) for feed in TXN_FEEDS if wh.exists(name(feed))]
    work = [(table, own, accounts, F.lit(feed)) for _, feed, table in copies]
    work += [(EXCEPTION_TABLE, held, accounts, F.col("source_table_path"))] if wh.exists(EXCEPTION_TABLE) else []
    counts = side_by_side(lambda args: _erase(wh, *args), work)
    for (layer, feed, table), by_feed in zip(copies, counts):
        found.append((layer, feed, table, *by_feed.get(feed, (0, 0)), 0))
    if len(counts) > len(copies):
        by_table = counts[-1]
        found += [("exceptions", f, EXCEPTION_TABLE, *by_table[silver_table(f)], 0) for f in TXN_FEEDS if silver_table(f) in by_table]
    found.append(("gold", None, GOLD_TABLE, *_restate_gold(wh, lost, all_silver())))
    for layer in ("bronze", "silver", "gold"):
        rows = [(target, n, n - gone, gone, "Success") for at, _, target, n, gone, _ in found if at == layer or (at, layer) == ("exceptions", "silver")]
        recon = spark.createDataFrame(rows, "target string, records_total long, records_succeeded long, gone long, load_status string")
        wh.append(audit.history_rows(recon, ctx.with_layer(layer), F.col("target"), "delete", source=F.lit("erasure requests"), deleted=F.col("gone")), HISTORY_TABLE)
    return spark.createDataFrame([(layer, feed, n, gone, changed, n - gone) for layer, feed, _, n, gone, changed in found], REPORT_SCHEMA)


def load_all_layers(spark: SparkSession, tables: str, name: str = "erasure") -> Warehouse:
    """Bronze, silver, exceptions and the daily summary of all transactions."""
    wh, txn = Warehouse.scratch(spark, name), read_table(spark, tables, "card_txn_raw")
    side_by_side(lambda feed: wh.append(txn.filter(txn_feed("file_path") == feed), bronze_table(feed)), TXN_FEEDS)
    refine_feeds(spark, union_by_name([wh.read(bronze_table(f)) for f in TXN_FEEDS]), read_table(spark, tables, "quality_rules"), wh)
    run_gold(spark, gold_spec(), RUN, wh, source=union_by_name([wh.read(silver_table(f)) for f in TXN_FEEDS if wh.exists(silver_table(f))]))
    return wh


def erase_requested_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """All layers of the transaction feeds, then without the accounts that asked for erasure."""
    return erase_accounts(spark, load_all_layers(spark, tables), read_table(spark, tables, "erasure_requests"), RUN)
