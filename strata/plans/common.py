"""Shared pieces of the jobs: table access, the transaction feed's silver values, and
SQL fragments (DuckDB dialect) that state the same rules, for the SQL the tests compare with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import amount_value, txn_time
from strata.operators.columns import standardize

TXN_DATA_COLUMNS = (
    "txn_id", "account_id", "card_number", "txn_ts", "amount", "currency", "merchant_id",
    "merchant_name", "mcc", "country", "channel", "status", "auth_code", "memo",
)
TXN_COLUMNS = ("file_path",) + TXN_DATA_COLUMNS
TXN_CODE_COLUMNS = ("currency", "channel", "status", "country")
TXN_FEEDS = ("credit", "debit", "prepaid")
CLICK_COLUMNS = (
    "event_id", "session_id", "user_id", "event_ts", "received_ts", "event_type", "page_url",
    "referrer", "device", "props",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def txn_texts(df: DataFrame) -> DataFrame:
    """Silver texts of the transaction feed: trimmed (spaces only), codes upper-cased."""
    return standardize(df, {"trim_strings": True, "uppercase": list(TXN_CODE_COLUMNS)})


def txn_typed(df: DataFrame) -> DataFrame:
    """Silver texts with ``amount`` as its decimal value and ``txn_ts`` parsed into
    ``txn_time`` in its place."""
    cols = []
    for c in df.columns:
        if c == "txn_ts":
            cols.append(txn_time("txn_ts").alias("txn_time"))
        elif c == "amount":
            cols.append(amount_value("amount").alias("amount"))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def approved(df: DataFrame) -> DataFrame:
    """Rows whose trimmed, upper-cased status is APPROVED."""
    return df.filter(F.upper(F.trim("status")) == "APPROVED")


# --- the same rules in DuckDB SQL -----------------------------------------------------

# Money value of ``amount``.
AMOUNT_VALUE_SQL = (
    r"(CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]{1,2})?') "
    r"THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END)"
)
# Transaction time of ``txn_ts`` in its three layouts.
TXN_TIME_SQL = (
    r"(CASE WHEN regexp_full_match(trim(txn_ts, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    r"THEN try_strptime(trim(txn_ts, ' '), '%Y-%m-%d %H:%M:%S') "
    r"WHEN regexp_full_match(trim(txn_ts, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    r"THEN try_strptime(trim(txn_ts, ' '), '%m/%d/%Y %H:%M:%S') "
    r"WHEN regexp_full_match(trim(txn_ts, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') "
    r"THEN try_strptime(trim(txn_ts, ' '), '%Y-%m-%dT%H:%M:%S.%gZ') END)"
)
# Date of the YYYY/M/D folders of ``file_path``.
FOLDER_DATE_SQL = (
    r"TRY_CAST(NULLIF(regexp_extract(file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 1), '') || '-' || "
    r"lpad(regexp_extract(file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 2), 2, '0') || '-' || "
    r"lpad(regexp_extract(file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 3), 2, '0') AS DATE)"
)
# Feed folder after /txn/.
FEED_SQL = r"regexp_extract(file_path, '/txn/([^/]+)/', 1)"
# Trimmed, upper-cased status is APPROVED.
APPROVED_SQL = "upper(trim(status, ' ')) = 'APPROVED'"
