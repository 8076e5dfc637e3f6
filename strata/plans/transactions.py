"""Jobs over the card transaction lines (``card_txn_raw``): cleaning operators applied to
the feed, duplicate and redelivery checks, source-quality counts and reports.

Every job takes ``(spark, tables)`` where ``tables`` is a folder of Parquet tables, and
returns a lazy DataFrame. ``*_SQL`` constants state the same result in DuckDB SQL over
the tables as views; the tests compare the two.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import RunContext, ship_library
from strata.functions.hashing import row_hash
from strata.functions.parsing import amount_value, file_name, folder_date, txn_feed, txn_time
from strata.operators import aggregate, columns, masking
from strata.plans.common import (
    AMOUNT_VALUE_SQL, APPROVED_SQL, FEED_SQL, FOLDER_DATE_SQL, TXN_COLUMNS, TXN_DATA_COLUMNS, TXN_FEEDS,
    TXN_TIME_SQL, approved, read_table,
)

_ALL = ", ".join(TXN_COLUMNS)


def _txn(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "card_txn_raw")


# --- library operators applied to the feed --------------------------------------------

def dedup_rows(spark, tables):
    """Exact duplicate lines removed; a re-delivered file differs by path and stays."""
    return aggregate.dedup_rows(_txn(spark, tables))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM card_txn_raw"


def version_order(df: DataFrame, file_ts: str = "file_ts"):
    """Sort keys of a transaction's versions, greatest first: latest file, then an
    ADJUSTED correction, then the greatest amount text."""
    return [F.col(file_ts), F.coalesce(F.col("status") == "ADJUSTED", F.lit(False)), F.col("amount")]


def latest_versions(txn: DataFrame, files: DataFrame) -> DataFrame:
    """One row per trimmed, non-empty txn_id: its latest version (see ``version_order``).
    The file time comes from the landing listing."""
    ts = files.select("file_path", F.col("modified_ts").alias("file_ts"))
    keyed = (txn.withColumn("__key", F.trim("txn_id")).filter(F.col("__key") != "")
             .join(ts, "file_path", "left"))
    best = aggregate.dedup_by_key(keyed, ["__key"], version_order(keyed))
    return best.select(*[F.col(c) for c in txn.columns])


def dedup_by_key(spark, tables):
    return latest_versions(_txn(spark, tables), read_table(spark, tables, "landed_files"))


_TIE_BREAK = ", ".join(f"c.{c} DESC NULLS LAST" for c in TXN_COLUMNS)
LATEST_VERSIONS_SQL_TEMPLATE = (
    "SELECT {cols} FROM (SELECT c.*, row_number() OVER (PARTITION BY trim(c.txn_id, ' ') "
    "ORDER BY l.modified_ts DESC NULLS LAST, coalesce(c.status = 'ADJUSTED', false) DESC, "
    "c.amount DESC NULLS LAST, " + _TIE_BREAK + ") AS rn "
    "FROM (SELECT * FROM card_txn_raw WHERE {where}) c LEFT JOIN landed_files l USING (file_path) "
    "WHERE trim(c.txn_id, ' ') <> '') WHERE rn = 1"
)
DEDUP_BY_KEY_SQL = LATEST_VERSIONS_SQL_TEMPLATE.format(cols=_ALL, where="TRUE")


def dedup_count(spark, tables):
    return aggregate.dedup_count(_txn(spark, tables), txn_feed("file_path"), "feed")


DEDUP_COUNT_SQL = (
    f"SELECT feed, count(*)::BIGINT AS rows_before, count(DISTINCT row_key)::BIGINT AS rows_after, "
    f"(count(*) - count(DISTINCT row_key))::BIGINT AS rows_removed FROM ("
    f"SELECT {FEED_SQL} AS feed, ({_ALL}) AS row_key FROM card_txn_raw) GROUP BY feed"
)


def union_by_name(spark, tables):
    """Three differently shaped feed tables unioned by column name."""
    df = _txn(spark, tables)
    feed = txn_feed("file_path")
    credit = df.filter(feed == "credit")
    debit = df.filter(feed == "debit").select(*reversed(df.columns))
    prepaid = df.filter(feed == "prepaid").drop("auth_code", "memo")
    return aggregate.union_by_name([credit, debit, prepaid])


UNION_BY_NAME_SQL = (
    f"SELECT * FROM card_txn_raw WHERE {FEED_SQL} IN ('credit', 'debit') UNION ALL "
    f"SELECT * REPLACE (NULL::VARCHAR AS auth_code, NULL::VARCHAR AS memo) FROM card_txn_raw WHERE {FEED_SQL} = 'prepaid'"
)


def replace_in_column_names(spark, tables):
    return columns.replace_in_column_names(_txn(spark, tables), "_id", "_key")


REPLACE_IN_COLUMN_NAMES_SQL = (
    "SELECT file_path, txn_id AS txn_key, account_id AS account_key, card_number, txn_ts, amount, currency, "
    "merchant_id AS merchant_key, merchant_name, mcc, country, channel, status, auth_code, memo FROM card_txn_raw"
)


def select_columns(spark, tables):
    return columns.select_columns(_txn(spark, tables), ["amount", "no_such_column", "txn_id", "merchant_id"])


SELECT_COLUMNS_SQL = "SELECT amount, txn_id, merchant_id FROM card_txn_raw"


def drop_columns(spark, tables):
    return columns.drop_columns(_txn(spark, tables), ["memo", "card_number", "no_such_column"])


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (memo, card_number) FROM card_txn_raw"

FILTER_PREDICATES = ("status = 'APPROVED'", "currency IN ('USD', 'EUR')", "channel <> 'ATM'")


def filter_rows(spark, tables):
    return columns.filter_rows(_txn(spark, tables), FILTER_PREDICATES)


FILTER_ROWS_SQL = "SELECT * FROM card_txn_raw WHERE " + " AND ".join(FILTER_PREDICATES)

CASTS = ({"column": "amount", "to_type": "decimal(18,2)"}, {"column": "mcc", "to_type": "int"},
         {"column": "no_such_column", "to_type": "int"})


def cast_columns(spark, tables, strict: bool = False):
    return columns.cast_columns(_txn(spark, tables), CASTS, strict=strict)


CAST_COLUMNS_SQL = (
    f"SELECT * REPLACE ({AMOUNT_VALUE_SQL} AS amount, "
    r"CASE WHEN regexp_full_match(trim(mcc, ' '), '-?[0-9]+') THEN TRY_CAST(trim(mcc, ' ') AS INTEGER) END AS mcc) "
    "FROM card_txn_raw"
)


def cast_all_to_string(spark, tables):
    """Every clickstream column, nested ones included, as text."""
    return columns.cast_all_to_string(read_table(spark, tables, "clickstream_raw"))


def _ts_text_sql(c: str) -> str:
    """Spark's text form of a timestamp: seconds, then the fraction without trailing zeros."""
    return (f"(strftime({c}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({c}) % 1000000 = 0 THEN '' "
            f"ELSE '.' || rtrim(lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0'), '0') END)")


def _struct_text_sql(c: str, fields) -> str:
    return ("CASE WHEN " + c + " IS NULL THEN NULL ELSE '{' || "
            + " || ', ' || ".join(f"coalesce({c}.{f}, 'null')" for f in fields) + " || '}' END")


def _array_text_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE '[' || array_to_string(list_transform({c}, lambda x: coalesce(x, 'null')), ', ') || ']' END"


def click_text_sql(prefix: str = "") -> str:
    """The clickstream columns as Spark's text forms, in table order, named ``prefix + name``."""
    forms = [
        ("event_id", "CAST(event_id AS VARCHAR)"), ("session_id", "session_id"), ("user_id", "CAST(user_id AS VARCHAR)"),
        ("event_ts", _ts_text_sql("event_ts")), ("received_ts", _ts_text_sql("received_ts")),
        ("event_type", "event_type"), ("page_url", "page_url"), ("referrer", "referrer"),
        ("device", _struct_text_sql("device", ("os", "browser", "app_version"))), ("props", _array_text_sql("props")),
    ]
    return ", ".join(f"{e} AS {prefix}{n}" for n, e in forms)


CAST_ALL_TO_STRING_SQL = f"SELECT {click_text_sql()}, file_path FROM clickstream_raw"

FILL_DEFAULTS = {"currency": "USD", "country": "ZZ", "memo": ""}


def fill_nulls(spark, tables):
    return columns.fill_nulls(_txn(spark, tables), FILL_DEFAULTS)


FILL_NULLS_SQL = (
    "SELECT * REPLACE (coalesce(currency, 'USD') AS currency, coalesce(country, 'ZZ') AS country, "
    "coalesce(memo, '') AS memo) FROM card_txn_raw"
)


def mask_columns(spark, tables):
    return masking.mask_columns(_txn(spark, tables), masking.CARD_NUMBER_MASK)


MASK_COLUMNS_SQL = (
    "SELECT * REPLACE (CASE WHEN length(regexp_replace(card_number, '[ -]', '', 'g')) > 4 THEN "
    "repeat('*', length(regexp_replace(card_number, '[ -]', '', 'g')) - 4) || "
    "right(regexp_replace(card_number, '[ -]', '', 'g'), 4) ELSE regexp_replace(card_number, '[ -]', '', 'g') END "
    "AS card_number) FROM card_txn_raw"
)


def tag_load(spark, tables, ctx: RunContext | None = None):
    return columns.tag_load(_txn(spark, tables), ctx or RunContext())


STANDARDIZE_SPEC = {
    "rename_map": {"merchant_name": "merchant", "merchant": "shop"},
    "case": "lower",
    "trim_strings": True,
    "strip_whitespace": ["memo"],
    "lowercase": ["shop"],
    "uppercase": ["currency", "status", "shop"],
}


def standardize_columns(spark, tables):
    return columns.standardize(_txn(spark, tables), STANDARDIZE_SPEC)


def _lower_trim(c: str) -> str:
    return f"trim(lower({c}), ' ')"


def _upper_trim(c: str) -> str:
    return f"upper(replace(trim(lower({c}), ' '), 'ß', 'ss'))"


STANDARDIZE_COLUMNS_SQL = "SELECT " + ", ".join(
    (_upper_trim(c) if c in ("currency", "status") else _upper_trim("merchant_name") if c == "merchant_name" else _lower_trim(c))
    + (" AS shop" if c == "merchant_name" else f" AS {c}")
    for c in TXN_COLUMNS
) + " FROM card_txn_raw"


def row_hash_null_safe(spark, tables):
    df = _txn(spark, tables)
    return df.select("file_path", "txn_id", row_hash(TXN_DATA_COLUMNS).alias("row_hash"),
                     row_hash(TXN_DATA_COLUMNS, null_safe=True).alias("row_hash_null_safe"))


ROW_HASH_NULL_SAFE_SQL = (
    "SELECT file_path, txn_id, sha256(concat_ws('||', " + ", ".join(TXN_DATA_COLUMNS) + ")) AS row_hash, "
    "sha256(concat_ws('||', " + ", ".join(f"coalesce({c}, '\\N')" for c in TXN_DATA_COLUMNS) + ")) AS row_hash_null_safe "
    "FROM card_txn_raw"
)

DERIVED_COLUMNS = (
    {"name": "amount_num", "expr": r"CASE WHEN trim(amount) RLIKE '^-?[0-9]+(\\.[0-9]{1,2})?$' THEN try_cast(trim(amount) AS decimal(18,2)) END"},
    {"name": "is_refund", "expr": "amount_num < 0"},
    {"name": "txn_day"},
    {"name": "txn_day", "expr": "substring(trim(txn_ts), 1, 10)"},
)


def with_columns(spark, tables):
    return columns.with_columns(_txn(spark, tables), DERIVED_COLUMNS)


WITH_COLUMNS_SQL = (
    f"SELECT *, {AMOUNT_VALUE_SQL} AS amount_num, {AMOUNT_VALUE_SQL} < 0 AS is_refund, "
    "substring(trim(txn_ts, ' '), 1, 10) AS txn_day FROM card_txn_raw"
)


# --- checks and reports ---------------------------------------------------------------

def late_transactions(spark, tables):
    """Lines whose transaction date is two or more days before their folder date."""
    df = _txn(spark, tables).select("file_path", "txn_id", txn_time("txn_ts").alias("txn_time"),
                                    folder_date("file_path").alias("folder_date"))
    late = df.filter(F.col("txn_time").isNotNull() & (F.to_date("txn_time") < F.date_sub("folder_date", 1)))
    return late.withColumn("days_late", F.datediff("folder_date", F.to_date("txn_time")).cast("int"))


LATE_TRANSACTIONS_SQL = (
    f"SELECT file_path, txn_id, txn_time, folder_date, (folder_date - txn_time::DATE)::INTEGER AS days_late FROM ("
    f"SELECT file_path, txn_id, {TXN_TIME_SQL} AS txn_time, {FOLDER_DATE_SQL} AS folder_date FROM card_txn_raw) "
    "WHERE txn_time IS NOT NULL AND txn_time::DATE < folder_date - 1"
)


def duplicate_txn_across_files(spark, tables):
    """Ids that came in two or more files. Most came in one: these are told by two numbers each,
    so that only the lines of the others are held for the distinct counts."""
    df = _txn(spark, tables).withColumn("txn_id", F.trim("txn_id")).filter(F.col("txn_id") != "")
    file = F.xxhash64("file_path")
    shared = df.groupBy("txn_id").agg(F.min(file).alias("lo"), F.max(file).alias("hi")).filter("lo < hi").select("txn_id")
    return (
        df.join(shared, "txn_id", "left_semi").groupBy("txn_id").agg(
            F.countDistinct("file_path").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct(F.struct("amount", "status")).alias("versions"),
        ).filter("files >= 2")
    )


DUPLICATE_TXN_ACROSS_FILES_SQL = (
    "SELECT txn_id, count(DISTINCT file_path)::BIGINT AS files, count(*)::BIGINT AS lines, "
    "count(DISTINCT {'a': amount, 's': status})::BIGINT AS versions FROM ("
    "SELECT trim(txn_id, ' ') AS txn_id, file_path, amount, status FROM card_txn_raw WHERE trim(txn_id, ' ') <> '') "
    "GROUP BY txn_id HAVING count(DISTINCT file_path) >= 2"
)


def redelivered_files(spark, tables):
    """File names delivered under two or more paths, and whether all copies hold the same
    multiset of lines. The comparison is by counting each distinct line per copy, so no
    file is ever gathered into one task."""
    df = _txn(spark, tables).withColumn("file_name", file_name("file_path"))
    paths = df.select("file_name", "file_path").distinct().withColumn("folder_date", folder_date("file_path"))
    names = (paths.groupBy("file_name").agg(F.count(F.lit(1)).alias("deliveries"),
                                             F.min("folder_date").alias("first_folder_date"),
                                             F.max("folder_date").alias("last_folder_date"))
             .filter("deliveries >= 2"))
    per_copy = df.join(names.select("file_name"), "file_name", "left_semi").groupBy(
        "file_name", "file_path", *TXN_DATA_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_line = per_copy.groupBy("file_name", *TXN_DATA_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("n").alias("lo"), F.max("n").alias("hi"))
    same = per_line.join(names.select("file_name", "deliveries"), "file_name").groupBy("file_name").agg(
        F.bool_and((F.col("copies") == F.col("deliveries")) & (F.col("lo") == F.col("hi"))).alias("identical"))
    return names.join(same, "file_name").select(
        "file_name", "deliveries", "first_folder_date", "last_folder_date", "identical")


REDELIVERED_FILES_SQL = (
    "WITH t AS (SELECT regexp_extract(file_path, '([^/]*)$', 1) AS file_name, * FROM card_txn_raw), "
    f"paths AS (SELECT DISTINCT file_name, file_path, {FOLDER_DATE_SQL} AS folder_date FROM t), "
    "names AS (SELECT file_name, count(*)::BIGINT AS deliveries, min(folder_date) AS first_folder_date, "
    "max(folder_date) AS last_folder_date FROM paths GROUP BY file_name HAVING count(*) >= 2), "
    "per_copy AS (SELECT file_name, file_path, (" + ", ".join(TXN_DATA_COLUMNS) + ") AS line, count(*) AS n "
    "FROM t WHERE file_name IN (SELECT file_name FROM names) GROUP BY ALL), "
    "per_line AS (SELECT file_name, line, count(*) AS copies, min(n) AS lo, max(n) AS hi FROM per_copy GROUP BY ALL) "
    "SELECT n.file_name, n.deliveries, n.first_folder_date, n.last_folder_date, "
    "bool_and(p.copies = n.deliveries AND p.lo = p.hi) AS identical FROM names n JOIN per_line p USING (file_name) "
    "GROUP BY ALL"
)


def txn_parse_failures_by_feed(spark, tables):
    df = _txn(spark, tables)
    amt, ts = amount_value("amount"), txn_time("txn_ts")
    return df.groupBy(txn_feed("file_path").alias("feed"), folder_date("file_path").alias("folder_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(F.trim("txn_id"), F.lit("")) == "").alias("missing_key"),
        F.count_if(F.col("amount").isNotNull() & amt.isNull()).alias("bad_amount"),
        F.count_if(F.col("txn_ts").isNotNull() & ts.isNull()).alias("bad_time"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
    )


TXN_PARSE_FAILURES_BY_FEED_SQL = (
    f"SELECT {FEED_SQL} AS feed, {FOLDER_DATE_SQL} AS folder_date, count(*)::BIGINT AS lines, "
    "count_if(coalesce(trim(txn_id, ' '), '') = '')::BIGINT AS missing_key, "
    f"count_if(amount IS NOT NULL AND {AMOUNT_VALUE_SQL} IS NULL)::BIGINT AS bad_amount, "
    f"count_if(txn_ts IS NOT NULL AND {TXN_TIME_SQL} IS NULL)::BIGINT AS bad_time, "
    "count_if(amount IS NULL)::BIGINT AS null_amount FROM card_txn_raw GROUP BY ALL"
)


def top_merchants_by_volume(spark, tables, k: int = 10):
    """The k merchants with the largest approved amount. The top-k is taken per partition
    and merged (no global sort of all merchants)."""
    df = approved(_txn(spark, tables)).withColumn("v", amount_value("amount"))
    per = df.filter(F.col("v").isNotNull() & F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.sum("v").cast("double").alias("total_amount"), F.count(F.lit(1)).alias("txn_count"))
    top = per.orderBy(F.desc("total_amount"), F.asc("merchant_id")).limit(k)
    w = Window.orderBy(F.desc("total_amount"), F.asc("merchant_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "merchant_id", "total_amount", "txn_count")


TOP_MERCHANTS_BY_VOLUME_SQL = (
    "SELECT row_number() OVER (ORDER BY total_amount DESC, merchant_id)::INTEGER AS rank, merchant_id, total_amount, txn_count "
    f"FROM (SELECT merchant_id, sum({AMOUNT_VALUE_SQL})::DOUBLE AS total_amount, count(*)::BIGINT AS txn_count "
    f"FROM card_txn_raw WHERE {APPROVED_SQL} AND {AMOUNT_VALUE_SQL} IS NOT NULL AND merchant_id IS NOT NULL "
    "GROUP BY merchant_id) ORDER BY total_amount DESC, merchant_id LIMIT 10"
)


def normalize_name(s: str | None) -> str | None:
    """NFC form, outer white space trimmed, inner runs collapsed, full case folding."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


@F.pandas_udf(T.StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)


def merchant_name_variants(spark, tables):
    """Spellings per merchant. The Python normaliser runs once per distinct
    (merchant, name), after a map-side-combined count."""
    ship_library(spark)
    df = _txn(spark, tables).filter(F.col("merchant_id").isNotNull() & F.col("merchant_name").isNotNull())
    names = df.groupBy("merchant_id", "merchant_name").agg(F.count(F.lit(1)).alias("n"))
    names = names.withColumn("norm", _normalize_names("merchant_name"))
    return names.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("raw_variants"),
        F.countDistinct("norm").alias("normalized_variants"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("merchant_name").alias("name")))["name"].alias("top_name"),
    ).filter("raw_variants > 1")


def feed_delivery_gaps(spark, tables, start: str = "2024-01-01", end: str = "2024-03-31", feeds=TXN_FEEDS):
    """Feed days without a delivered data file, against a calendar of the period."""
    covered = _txn(spark, tables).select(txn_feed("file_path").alias("feed"),
                                         folder_date("file_path").alias("missing_date")).distinct()
    calendar = spark.createDataFrame([(f,) for f in feeds], "feed string").select(
        "feed", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("missing_date"))
    return calendar.join(covered, ["feed", "missing_date"], "left_anti")


FEED_DELIVERY_GAPS_SQL = (
    "SELECT f.feed, d.missing_date::DATE AS missing_date FROM (VALUES ('credit'), ('debit'), ('prepaid')) f(feed), "
    "generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) d(missing_date) "
    f"WHERE NOT EXISTS (SELECT 1 FROM card_txn_raw WHERE {FEED_SQL} = f.feed AND {FOLDER_DATE_SQL} = d.missing_date::DATE)"
)


def file_volume_anomaly(spark, tables, days: int = 14, min_prior: int = 5, z_limit: float = 3.0):
    """Files whose line count is more than ``z_limit`` sample deviations from the mean of
    the same feed's files of the previous ``days`` folder days.

    Prior statistics come from exact per-day sums (count, sum, sum of squares) over a
    range window on the small per-feed-day table, so no file is paired with others.
    """
    files = (_txn(spark, tables).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
             .withColumns({"feed": txn_feed("file_path"), "folder_date": folder_date("file_path")}))
    daily = files.groupBy("feed", "folder_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rows").cast("decimal(38,0)").alias("s"),
        F.sum(F.col("rows") * F.col("rows")).cast("decimal(38,0)").alias("ss"))
    w = Window.partitionBy("feed").orderBy(F.unix_date("folder_date")).rangeBetween(-days, -1)
    prior = daily.select("feed", "folder_date", F.sum("n").over(w).alias("pn"), F.sum("s").over(w).alias("ps"),
                         F.sum("ss").over(w).alias("pss"))
    j = files.join(prior, ["feed", "folder_date"]).filter(F.col("pn") >= min_prior)
    n, s, ss = F.col("pn").cast("decimal(38,0)"), F.col("ps"), F.col("pss")
    var = ((n * ss - s * s).cast("double") / (n * (n - 1)).cast("double"))
    out = j.select("file_path", "rows", F.col("pn").cast("long").alias("prior_files"),
                   (s.cast("double") / n.cast("double")).alias("prior_mean"),
                   F.sqrt(F.greatest(var, F.lit(0.0))).alias("prior_sd"))
    out = out.withColumn("z", (F.col("rows") - F.col("prior_mean")) / F.col("prior_sd"))
    return out.filter((F.col("prior_sd") > 0) & (F.abs("z") > z_limit))


FILE_VOLUME_ANOMALY_SQL = (
    f"WITH f AS (SELECT file_path, count(*)::BIGINT AS rows, {FEED_SQL} AS feed, {FOLDER_DATE_SQL} AS folder_date "
    "FROM card_txn_raw GROUP BY file_path), "
    "p AS (SELECT a.file_path, a.rows, count(b.rows)::BIGINT AS prior_files, avg(b.rows) AS prior_mean, "
    "stddev_samp(b.rows) AS prior_sd FROM f a JOIN f b ON a.feed = b.feed "
    "AND b.folder_date BETWEEN a.folder_date - 14 AND a.folder_date - 1 GROUP BY a.file_path, a.rows) "
    "SELECT *, (rows - prior_mean) / prior_sd AS z FROM p WHERE prior_files >= 5 AND prior_sd > 0 "
    "AND abs((rows - prior_mean) / prior_sd) > 3"
)


def approx_amount_quantiles_by_mcc(spark, tables, accuracy: int = 10000):
    """Median, p95 and p99 of approved amounts per merchant category, from mergeable
    quantile sketches (relative rank error about 1/accuracy)."""
    df = approved(_txn(spark, tables)).withColumn("v", amount_value("amount").cast("double"))
    df = df.filter(F.col("v").isNotNull() & F.col("mcc").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.95, 0.99], accuracy)
    return df.groupBy("mcc").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "mcc", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
