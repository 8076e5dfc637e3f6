"""One table of totals per account that the transaction feeds keep up at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import materialize, work_dir
from strata.functions.parsing import amount_value, folder_date, txn_feed
from strata.plans.common import AMOUNT_VALUE_SQL, FEED_SQL, TXN_FEEDS, read_table
from strata.sinks.shared import SharedTable

SCHEMA = "account_id string, " + ", ".join(f"{f}_txns bigint, {f}_amount decimal(28,2)" for f in TXN_FEEDS)


def add_batch(table: DataFrame, batch: DataFrame, feed: str) -> DataFrame:
    """``table`` with a feed's ``batch (account_id, txns, amount)`` added to the feed's own columns;
    accounts that are new start with 0 in the others."""
    both = table.join(batch, "account_id", "full_outer")
    return both.select("account_id", *(
        (F.coalesce(c, F.lit(0)) + (F.coalesce(c.removeprefix(f"{feed}_"), F.lit(0)) if c.startswith(f"{feed}_") else F.lit(0)))
        .cast(table.schema[c].dataType).alias(c) for c in table.columns if c != "account_id"))


def merge_feed(table: SharedTable, rows: DataFrame, feed: str) -> int:
    """Merges a feed's rows month by month and returns how often other writers were in the way."""
    months = [r.month for r in rows.select("month").distinct().orderBy("month").collect()]
    retries = 0
    for number, month in enumerate(months):
        batch = materialize(rows.filter(F.col("month").eqNullSafe(F.lit(month))).groupBy("account_id").agg(
            F.count("*").alias("txns"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")), "totals")
        retries += max(table.merge(feed, number, lambda now: add_batch(now, batch, feed)) - 1, 0)
    return retries


def concurrent_feed_merges(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions and amounts per account and feed, merged by one writer per feed at a time."""
    account = F.trim("account_id")
    txn = materialize(read_table(spark, tables, "card_txn_raw").filter(F.coalesce(account, F.lit("")) != "").select(
        txn_feed("file_path").alias("feed"), F.date_format(folder_date("file_path"), "yyyy-MM").alias("month"), account.alias("account_id"),
        amount_value("amount").alias("amount")), "account_rows")
    table = SharedTable(spark, work_dir(spark, "account_totals"), SCHEMA)
    with ThreadPoolExecutor(len(TXN_FEEDS)) as writers:
        list(writers.map(lambda feed: merge_feed(table, txn.filter(F.col("feed") == feed), feed), TXN_FEEDS))
    return table.read()


CONCURRENT_FEED_MERGES_SQL = (
    "SELECT trim(account_id, ' ') AS account_id, " + ", ".join(
        f"count_if(feed = '{f}')::BIGINT AS {f}_txns, coalesce(sum(amount) FILTER (WHERE feed = '{f}'), 0)::DECIMAL(28,2) AS {f}_amount" for f in TXN_FEEDS)
    + f" FROM (SELECT account_id, {FEED_SQL} AS feed, {AMOUNT_VALUE_SQL} AS amount FROM card_txn_raw) "
    f"WHERE coalesce(trim(account_id, ' '), '') <> '' AND feed IN {TXN_FEEDS} GROUP BY 1"
)
