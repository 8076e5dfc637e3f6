"""Jobs over the account-master records of the ledger feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.context import RunContext, materialize
from strata.functions.parsing import amount_value, file_name, folder_date, txn_time
from strata.operators import audit
from strata.operators.aggregate import dedup_by_key
from strata.operators.ebcdic import ACCOUNT_MASTER_LAYOUT, decode_records
from strata.operators.merge import table_changes as diff_snapshots
from strata.plans.common import approved, read_table
from strata.plans.pipelines import HISTORY_TABLE, run_silver
from strata.sinks.tables import Warehouse

MASTER_FIELDS = [f.name for f in ACCOUNT_MASTER_LAYOUT]


def decode_account_master(records: DataFrame) -> DataFrame:
    """Decoded account-master rows with file lineage and record position."""
    return decode_records(records, ACCOUNT_MASTER_LAYOUT, keep=[
        file_name("file_path").alias("file_name"), F.col("file_path"), F.col("record_no")])


def master_snapshot(decoded: DataFrame, up_to: dt.date | None = None) -> DataFrame:
    """Latest state per account: the record of the latest folder date, then the highest
    record number. NULL account numbers are dropped."""
    d = decoded.filter(F.col("account_number").isNotNull()).withColumn("folder_date", folder_date("file_path"))
    if up_to is not None:
        d = d.filter(F.col("folder_date") <= F.lit(up_to))
    return dedup_by_key(d, ["account_number"], [F.col("folder_date"), F.col("record_no")])


def table_changes(spark, tables, split: dt.date = dt.date(2024, 2, 15)):
    """Inserts, deletes and updates between the account master as of ``split`` and now."""
    decoded = decode_account_master(read_table(spark, tables, "mainframe_records"))
    before = master_snapshot(decoded, split).select("account_number", *MASTER_FIELDS[1:])
    after = master_snapshot(decoded).select("account_number", *MASTER_FIELDS[1:])
    d = diff_snapshots(before, after, ["account_number"])
    return d.select("account_number", "change_type", "balance_before", "balance_after", "status_before", "status_after")


def account_spend_vs_master(spark, tables, month_start: dt.date = dt.date(2024, 3, 1)):
    """March approved spend per account joined to the account's latest master state. Spend
    is aggregated per account before the join."""
    month_end = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    txn = approved(read_table(spark, tables, "card_txn_raw"))
    acct = F.trim("account_id")
    t = txn_time("txn_ts")
    spend = (txn.filter(acct.rlike(r"\AAC[0-9]{10}\z") & (t >= F.lit(dt.datetime.combine(month_start, dt.time())))
                        & (t < F.lit(dt.datetime.combine(month_end, dt.time())))
                        & amount_value("amount").isNotNull())
             .groupBy(F.substring(acct, 3, 10).cast("long").alias("account_number"))
             .agg(F.sum(amount_value("amount")).alias("march_spend"), F.count(F.lit(1)).alias("txns")))
    master = master_snapshot(decode_account_master(read_table(spark, tables, "mainframe_records")))
    j = spend.join(master, "account_number")
    return j.select("account_number", "holder_name", F.col("status").alias("master_status"), "balance",
                    "march_spend", "txns")


# --- account history ------------------------------------------------------------------

STATES_TABLE = "prod_cat.ledger_silver.account_states"
ACCOUNTS_TABLE = "prod_cat.ledger_silver.account_history"
TRACKED = ["holder_name", "branch_code", "balance", "open_date", "status", "credit_limit"]
HISTORY_RUN = RunContext(job_id="J1", run_id="R1", correlation_id="C1", user="TR_ledger_svc", layer="silver")


def daily_states(decoded: DataFrame) -> DataFrame:
    """One state per account and folder date: the highest record number, then the greatest
    file path. Records without an account number or a dated folder have no place in a history."""
    d = (decoded.withColumn("folder_date", folder_date("file_path"))
         .filter(F.col("account_number").isNotNull() & F.col("folder_date").isNotNull())
         .select("account_number", "folder_date", "record_no", "file_path", *TRACKED))
    return dedup_by_key(d, ["account_number", "folder_date"], [F.col("record_no"), F.col("file_path")])


def account_versions(states: DataFrame) -> DataFrame:
    """Versions from daily states: one opens where a tracked field differs from the day
    before it in the account's order (NULL equals NULL) and lasts until the next opens."""
    in_order = Window.partitionBy("account_number").orderBy("folder_date")
    state = F.struct(*TRACKED)
    opened = (states.withColumn("__before", F.lag(state).over(in_order))
              .filter(F.col("__before").isNull() | ~F.col("__before").eqNullSafe(state)))
    valid_to = F.lead("folder_date").over(in_order)
    return opened.select("account_number", *TRACKED, F.col("folder_date").alias("valid_from"), valid_to.alias("valid_to"),
                         valid_to.isNull().alias("is_current"))


def load_account_history(spark: SparkSession, records: DataFrame, wh: Warehouse, ctx: RunContext = HISTORY_RUN) -> None:
    """Brings the history up to date with the records of some files.

    Daily states are kept beside the history, so the versions of the accounts in the batch
    are worked out anew from all their states: a file that comes late opens and closes
    versions where it belongs, and one that comes twice changes nothing.
    """
    new = materialize(daily_states(decode_account_master(records)), "account-states")
    held = wh.exists(STATES_TABLE)
    states = new
    if held:
        states = dedup_by_key(wh.read(STATES_TABLE).unionByName(new), ["account_number", "folder_date"],
                              [F.col("record_no"), F.col("file_path")])
    wh.replace(states, STATES_TABLE)
    touched = new.select("account_number").distinct()
    versions = materialize(account_versions(wh.read(STATES_TABLE).join(touched, "account_number", "left_semi")), "versions")
    others = wh.read(ACCOUNTS_TABLE).join(touched, "account_number", "left_anti") if held else versions.limit(0)
    wh.replace(others.unionByName(versions), ACCOUNTS_TABLE)
    written = wh.read(ACCOUNTS_TABLE).join(touched, "account_number", "left_semi").count()
    recon = audit.reconcile_table(spark, versions.count(), written)
    wh.append(audit.history_rows(recon, ctx, ACCOUNTS_TABLE, "merge", source=F.lit("account master")), HISTORY_TABLE)


def silver_account_history(spark, tables, split: dt.date = dt.date(2024, 2, 15)):
    """Every state of every account with the dates between which it was valid, after a load
    of the files dated before ``split`` and one of the others."""
    wh = Warehouse.scratch(spark, "account_history")
    records = read_table(spark, tables, "mainframe_records")
    early = F.coalesce(folder_date("file_path") < F.lit(split), F.lit(False))
    for batch in (records.filter(early), records.filter(~early)):
        load_account_history(spark, batch, wh)
    return wh.read(ACCOUNTS_TABLE)


def with_account_state(txn: DataFrame, history: DataFrame) -> DataFrame:
    """Transactions with the account version valid on their day; none is dropped or repeated,
    as an account's versions don't overlap."""
    account = F.trim("account_id")
    number = F.when(account.rlike(r"\AAC[0-9]{10}\z"), F.substring(account, 3, 10).cast("long"))
    # Rows that can't match get keys of their own below zero, so they don't meet in one task.
    nowhere = -1 - F.pmod(F.xxhash64("file_path", "txn_id", "txn_ts", "amount"), F.lit(1 << 40))
    t = txn.select("file_path", F.trim("txn_id").alias("txn_id"), txn_time("txn_ts").alias("txn_time"),
                   amount_value("amount").alias("amount"), number.alias("account_number"),
                   F.coalesce(F.when(txn_time("txn_ts").isNotNull(), number), nowhere).alias("__key"))
    h = history.select(F.col("account_number").alias("__account"), "branch_code", F.col("status").alias("account_status"),
                       "credit_limit", F.col("valid_from").alias("state_since"), "valid_to")
    day = F.to_date("txn_time")
    valid = (F.col("state_since") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return t.join(h, (F.col("__key") == F.col("__account")) & valid, "left").drop("__key", "__account", "valid_to")


def silver_enrich_txn(spark, tables):
    """Every transaction line with its account's state on that day, written by overwrite."""
    wh = Warehouse.scratch(spark, "enriched")
    history = account_versions(daily_states(decode_account_master(read_table(spark, tables, "mainframe_records"))))
    target = "prod_cat.card_silver.transactions_enriched"
    rows = with_account_state(read_table(spark, tables, "card_txn_raw"), history)
    run_silver(spark, {"destination": {"table": target, "mode": "overwrite"}}, HISTORY_RUN, wh, source=rows)
    return wh.read(target)
