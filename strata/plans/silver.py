"""Silver and gold jobs of the card transaction feeds.

Silver trims texts, upper-cases codes, checks the feed's quality rules against those
texts, then types ``amount`` and ``txn_ts``. Each feed (credit, debit, prepaid) is one
silver run with its own rules and table, ``<catalog>.<lob>_silver.<feed>``. Gold
aggregates approved silver rows per day, merchant and currency.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import RunContext, side_by_side
from strata.functions.parsing import folder_date, txn_feed, txn_time
from strata.operators import masking, quality
from strata.operators.aggregate import dedup_by_key, union_by_name
from strata.plans.common import (
    AMOUNT_VALUE_SQL, APPROVED_SQL, FOLDER_DATE_SQL, TXN_CODE_COLUMNS, TXN_COLUMNS, TXN_DATA_COLUMNS, TXN_FEEDS,
    TXN_TIME_SQL, read_table, txn_texts, txn_typed,
)
from strata.plans.pipelines import EXCEPTION_TABLE, HISTORY_TABLE, SUMMARY_TABLE, record_failure, run_gold, run_silver
from strata.sinks.tables import Warehouse

SILVER_COLUMNS = tuple("txn_time" if c == "txn_ts" else c for c in TXN_COLUMNS)
RUN = RunContext(job_id="J1", run_id="R1", correlation_id="C1", user="TR_refine_svc")
FEED_LOB = {"credit": "osprey", "debit": "osprey", "prepaid": "kestrel"}


def silver_table(feed: str, catalog: str = "prod_cat") -> str:
    return f"{catalog}.{FEED_LOB.get(feed, 'card')}_silver.{feed}"


def feed_rules(rules_table: DataFrame, feed: str) -> list[dict]:
    """Enabled rules of one feed's bronze table (``<feed>_txn_raw``)."""
    return quality.rules_from_table(rules_table.filter(F.col("target_table") == f"{feed}_txn_raw"))


def txn_silver_spec(feed: str, rules: Sequence[dict], mode: str = "append", quarantine: bool = False,
                    catalog: str = "prod_cat", mask: Sequence[dict] = ()) -> dict:
    return {
        "source": {"type": "table", "table": f"{catalog}.{FEED_LOB.get(feed, 'card')}_bronze.{feed}_txn_raw"},
        "transform": {
            "standardize": {"trim_strings": True, "uppercase": list(TXN_CODE_COLUMNS)},
            "casts": [{"column": "amount", "to_type": "decimal(18,2)"}],
            "derive": [{"name": "txn_time", "expr": txn_time("txn_ts")}],
            "select": list(SILVER_COLUMNS),
        },
        "data_quality": list(rules),
        "quarantine": quarantine,
        "security": {"masking": list(mask)},
        "destination": {"table": silver_table(feed, catalog), "mode": mode},
    }


def refine_feeds(spark: SparkSession, txn: DataFrame, rules_table: DataFrame, wh: Warehouse, ctx: RunContext = RUN,
                 quarantine: bool = False, feeds: Sequence[str] = TXN_FEEDS, mode: str = "append",
                 mask: Sequence[dict] = (), delivered: Mapping[str, int] | None = None):
    """One silver load per feed. All feeds are checked in one pass (each rule applies to
    its own feed, repeats are counted within a feed), masked and written once; each feed's
    load then starts from its slice. ``delivered`` are the rows of each feed before its repeats were
    removed; those that ``txn`` lacks are reported as duplicates.
    Returns (feed, spec, result) per feed."""
    from strata.context import materialize
    from strata.plans.pipelines import silver_transform

    rules = quality.rules_from_table(rules_table.filter(F.col("target_table").isin([f"{f}_txn_raw" for f in feeds])))
    specs = {f: txn_silver_spec(f, [r for r in rules if r["target"] == f"{f}_txn_raw"], mode, quarantine, mask=mask) for f in feeds}
    combined = txn_silver_spec("all", [r for f in feeds for r in specs[f]["data_quality"]], quarantine=quarantine)
    combined["rule_scope"] = "__rule_table"
    combined["transform"]["with_columns"] = [
        {"name": "__rule_table", "expr": F.concat(txn_feed("file_path"), F.lit("_txn_raw"))}]
    combined["transform"]["select"] = [*SILVER_COLUMNS, "__rule_table"]  # tells the slices apart
    try:
        annotated, _ = silver_transform(txn.filter(txn_feed("file_path").isin(list(feeds))), combined)
        annotated = materialize(masking.mask_columns(annotated, mask), "silver-feeds")
    except Exception as e:
        record_failure(spark, wh, combined, ctx.with_layer("silver"), e, None)
        raise
    left = {r[0]: r[1] for r in annotated.groupBy("__rule_table").count().collect()} if delivered else {}  # one row per feed

    def load(feed):
        batch = annotated.filter(F.col("__rule_table") == f"{feed}_txn_raw").drop("__rule_table")
        repeats = delivered[feed] - left.get(f"{feed}_txn_raw", 0) if delivered else 0
        return feed, specs[feed], run_silver(spark, specs[feed], ctx, wh, source=batch, checked=True, duplicates=repeats)

    return side_by_side(load, feeds)


def _refine(spark, tables, quarantine=False):
    wh = Warehouse.scratch(spark, "silver")
    txn = read_table(spark, tables, "card_txn_raw")
    return wh, refine_feeds(spark, txn, read_table(spark, tables, "quality_rules"), wh, quarantine=quarantine)


def silver_refine_txn(spark, tables):
    """The silver tables of the three feeds after one run each, unioned."""
    wh, results = _refine(spark, tables)
    return union_by_name([wh.read(spec["destination"]["table"]) for _, spec, _ in results])


def annotated_rows(spark, tables, quarantine=False):
    wh, results = _refine(spark, tables, quarantine)
    return wh, results, union_by_name([r.batch for _, _, r in results])


def dq_split(spark, tables):
    """Annotated rows with their set membership; the silver tables get passed rows only."""
    _, _, rows = annotated_rows(spark, tables, quarantine=True)
    return quality.dq_flags(rows)


def dq_exceptions(spark, tables):
    wh, _, _ = annotated_rows(spark, tables)
    return wh.read(EXCEPTION_TABLE)


def dq_summarize(spark, tables, ctx: RunContext = RUN):
    _, _, rows = annotated_rows(spark, tables)
    return quality.dq_summarize(rows, "error", ctx).unionByName(quality.dq_summarize(rows, "warn", ctx))


def dq_summary_report(spark, tables):
    wh, _, _ = annotated_rows(spark, tables)
    return wh.read(SUMMARY_TABLE)


def silver_load_with_rejects(spark, tables):
    """Run-history rows of one overwriting load per feed that accounts for every bronze row:
    loaded, rejected by a rule of severity error, or a repeat. Rows of a feed that are equal
    in all data columns are repeats, also across files; one of them stays. Silver tables and
    exception records hold masked card numbers."""
    wh = Warehouse.scratch(spark, "silver_rejects")
    txn = read_table(spark, tables, "card_txn_raw").withColumn("__feed", txn_feed("file_path"))
    once = dedup_by_key(txn, ["__feed", *TXN_DATA_COLUMNS], [F.col("file_path")], pick="min")
    rows = {r["__feed"]: r["count"] for r in txn.groupBy("__feed").count().collect()}  # one row per feed
    refine_feeds(spark, once.drop("__feed"), read_table(spark, tables, "quality_rules"), wh, quarantine=True,
                 feeds=[f for f in TXN_FEEDS if f in rows], mode="overwrite", mask=masking.CARD_NUMBER_MASK, delivered=rows)
    return wh.read(HISTORY_TABLE).select(
        "source_name", "target_name", "load_stage_name", "operation_type", "records_total", "records_succeeded",
        "records_rejected", "records_deleted", "records_duplicate", "load_status")


def reconcile_table(spark, tables, whole_table: bool = False, month: tuple[int, int] = (2024, 3)):
    """A March silver batch appended to a silver table already holding February's rows,
    reconciled against the rows this run wrote (or the whole table)."""
    wh = Warehouse.scratch(spark, "reconcile")
    txn = read_table(spark, tables, "card_txn_raw").withColumn("__d", folder_date("file_path"))
    rules = quality.rules_from_table(
        read_table(spark, tables, "quality_rules").filter(F.col("target_table").endswith("_txn_raw")))
    start = dt.date(*month, 1)
    prev_start = (start - dt.timedelta(days=1)).replace(day=1)
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    spec = txn_silver_spec("all", rules)
    spec["rule_scope"] = "__rule_table"
    spec["transform"]["with_columns"] = [
        {"name": "__rule_table", "expr": F.concat(txn_feed("file_path"), F.lit("_txn_raw"))}]
    spec["destination"]["table"] = "prod_cat.card_silver.transactions"
    feb = txn.filter((F.col("__d") >= F.lit(prev_start)) & (F.col("__d") < F.lit(start))).drop("__d")
    mar = txn.filter((F.col("__d") >= F.lit(start)) & (F.col("__d") < F.lit(end))).drop("__d")
    run_silver(spark, spec, RUN, wh, source=feb)
    result = run_silver(spark, spec, RUN, wh, source=mar, whole_table=whole_table)
    return result.history.select("records_total", "records_succeeded", "load_status")


RECONCILE_TABLE_SQL = (
    "SELECT count(*)::BIGINT AS records_total, count(*)::BIGINT AS records_succeeded, 'Success' AS load_status "
    "FROM card_txn_raw WHERE regexp_extract(file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 1) = '2024' "
    "AND TRY_CAST(regexp_extract(file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 2) AS INTEGER) = 3"
)


# --- gold -----------------------------------------------------------------------------

GOLD_TABLE = "prod_cat.card_gold.daily_merchant_summary"


def gold_spec(source_table: str = "silver", mode: str = "overwrite") -> dict:
    return {
        "source": {"type": "table", "table": source_table},
        "transform": {
            "filters": ["status = 'APPROVED'", "txn_time IS NOT NULL", "amount IS NOT NULL"],
            "with_columns": [{"name": "txn_date", "expr": "to_date(txn_time)"}],
            "aggregations": {
                "group_by": ["txn_date", "merchant_id", "currency"],
                "metrics": [
                    {"name": "txn_count", "expr": "count(*)"},
                    {"name": "total_amount", "expr": "cast(sum(amount) as double)"},
                    {"name": "accounts", "expr": "count(DISTINCT account_id)"},
                ],
            },
        },
        "destination": {"table": GOLD_TABLE, "mode": mode},
    }


def gold_daily_merchant_summary(spark, tables):
    """Approved transactions per day, merchant and currency, read from the raw lines as
    silver values, written by overwrite and read back."""
    wh = Warehouse.scratch(spark, "gold")
    silver = txn_typed(txn_texts(read_table(spark, tables, "card_txn_raw")))
    run_gold(spark, gold_spec(), RUN, wh, source=silver)
    return wh.read(GOLD_TABLE)


GOLD_DAILY_MERCHANT_SUMMARY_SQL_TEMPLATE = (
    "SELECT txn_time::DATE AS txn_date, merchant_id, currency, count(*)::BIGINT AS txn_count, "
    "sum(amount)::DOUBLE AS total_amount, count(DISTINCT account_id)::BIGINT AS accounts FROM ("
    f"SELECT {TXN_TIME_SQL} AS txn_time, {AMOUNT_VALUE_SQL} AS amount, trim(merchant_id, ' ') AS merchant_id, "
    "upper(trim(currency, ' ')) AS currency, upper(trim(status, ' ')) AS status, trim(account_id, ' ') AS account_id "
    "FROM card_txn_raw WHERE {where}) WHERE status = 'APPROVED' AND txn_time IS NOT NULL AND amount IS NOT NULL "
    "GROUP BY ALL"
)
GOLD_DAILY_MERCHANT_SUMMARY_SQL = GOLD_DAILY_MERCHANT_SUMMARY_SQL_TEMPLATE.replace("{where}", "TRUE")


GROUP = ("txn_date", "merchant_id", "currency")


def same_group(left: str, right: str) -> str:
    return " AND ".join(f"{left}.`{c}` <=> {right}.`{c}`" for c in GROUP)


def refresh_gold(spark: SparkSession, silver: DataFrame, late: DataFrame, wh: Warehouse, ctx: RunContext = RUN) -> DataFrame:
    """Restates the groups of the daily summary that ``late`` rows touch, from all rows of
    ``silver`` (late ones included), and merges them into the gold table. Returns the touched
    groups as they now stand; other groups keep their rows."""
    from strata.context import materialize
    from strata.operators.columns import filter_rows

    spec = gold_spec(mode="merge")
    spec["destination"]["merge_condition"] = same_group("tgt", "src")
    counted = filter_rows(late, spec["transform"]["filters"])
    touched = materialize(counted.select(F.to_date("txn_time").alias("txn_date"), *GROUP[1:]).distinct(), "touched-groups")
    dated = silver.withColumn("txn_date", F.to_date("txn_time"))
    run_gold(spark, spec, ctx, wh, source=dated.alias("s").join(touched.alias("t"), F.expr(same_group("s", "t")), "left_semi"))
    return wh.read(GOLD_TABLE).alias("g").join(touched.alias("t"), F.expr(same_group("g", "t")), "left_semi")


def gold_refresh_late_files(spark, tables, split: dt.date = dt.date(2024, 2, 15), repeat_second: bool = False):
    """The daily summary built from files dated before ``split``, then refreshed with the
    others: every touched group with its values before and after."""
    from strata.context import materialize

    wh = Warehouse.scratch(spark, "gold_refresh")
    silver = txn_typed(txn_texts(read_table(spark, tables, "card_txn_raw")))
    early = F.coalesce(folder_date("file_path") < F.lit(split), F.lit(False))
    run_gold(spark, gold_spec(), RUN, wh, source=silver.filter(early))
    before = materialize(wh.read(GOLD_TABLE), "published")
    after = refresh_gold(spark, silver, silver.filter(~early), wh)
    if repeat_second:
        after = refresh_gold(spark, silver, silver.filter(~early), wh)
    pairs = after.alias("a").join(before.alias("b"), F.expr(same_group("a", "b")), "left")
    values = [F.col(f"{side}.{c}").alias(c + end) for c in ("txn_count", "total_amount", "accounts")
              for side, end in (("b", "_before"), ("a", ""))]
    return pairs.select(*[F.col(f"a.{c}") for c in GROUP], *values)


# Groups with a counted row in a file of 2024-02-15 or later, before and after those files.
GOLD_REFRESH_LATE_FILES_SQL = (
    f"WITH t AS (SELECT {TXN_TIME_SQL}::DATE AS txn_date, trim(merchant_id, ' ') AS merchant_id, "
    f"upper(trim(currency, ' ')) AS currency, {AMOUNT_VALUE_SQL} AS amount, trim(account_id, ' ') AS account_id, "
    f"coalesce({FOLDER_DATE_SQL} < DATE '2024-02-15', false) AS early "
    f"FROM card_txn_raw WHERE {APPROVED_SQL} AND {TXN_TIME_SQL} IS NOT NULL AND {AMOUNT_VALUE_SQL} IS NOT NULL) "
    "SELECT txn_date, merchant_id, currency, nullif(count_if(early), 0)::BIGINT AS txn_count_before, "
    "count(*)::BIGINT AS txn_count, (sum(amount) FILTER (WHERE early))::DOUBLE AS total_amount_before, "
    "sum(amount)::DOUBLE AS total_amount, "
    "CASE WHEN bool_or(early) THEN count(DISTINCT account_id) FILTER (WHERE early) END::BIGINT AS accounts_before, "
    "count(DISTINCT account_id)::BIGINT AS accounts FROM t GROUP BY txn_date, merchant_id, currency HAVING bool_or(NOT early)"
)


# --- silver merge ---------------------------------------------------------------------

MERGE_TABLE = "prod_cat.card_silver.transactions_merged"


def silver_versions(txn: DataFrame, files: DataFrame) -> DataFrame:
    """Silver values, one row per trimmed key: the latest file's row, then ADJUSTED
    first, then the greatest amount text, then the greatest card number."""
    texts = txn_texts(txn).filter(F.coalesce(F.col("txn_id"), F.lit("")) != "")
    ts = files.select("file_path", F.col("modified_ts").alias("__file_ts"))
    keyed = texts.join(ts, "file_path", "left")
    best = dedup_by_key(keyed, ["txn_id"], [F.col("__file_ts"), F.coalesce(F.col("status") == "ADJUSTED", F.lit(False)),
                                            F.col("amount"), F.col("card_number")]).drop("__file_ts")
    return txn_typed(best)


def silver_merge_txn(spark, tables, split: dt.date = dt.date(2024, 2, 15), repeat_second: bool = False):
    """Run 1 writes silver from files dated before ``split``; run 2 merges the later files
    on txn_id (update-all, insert-all). Repeating run 2 changes nothing."""
    wh = Warehouse.scratch(spark, "silver_merge")
    txn = read_table(spark, tables, "card_txn_raw")
    files = read_table(spark, tables, "landed_files")
    d = folder_date("file_path")
    spec = {"destination": {"table": MERGE_TABLE, "mode": "merge", "merge_keys": ["txn_id"]}}
    run_silver(spark, spec, RUN, wh, source=silver_versions(txn.filter(d < F.lit(split)), files))
    second = silver_versions(txn.filter(d >= F.lit(split)), files)
    run_silver(spark, spec, RUN, wh, source=second)
    if repeat_second:
        run_silver(spark, spec, RUN, wh, source=second)
    return wh.read(MERGE_TABLE)


def _silver_texts_sql(where: str) -> str:
    cols = ", ".join(
        f"upper(trim({c}, ' ')) AS {c}" if c in TXN_CODE_COLUMNS else f"trim({c}, ' ') AS {c}" for c in TXN_COLUMNS)
    return f"SELECT {cols} FROM card_txn_raw WHERE {where}"


def _silver_versions_sql(where: str) -> str:
    tie = ", ".join(f"x.{c} DESC NULLS LAST" for c in TXN_COLUMNS)
    typed = ", ".join(
        f"{TXN_TIME_SQL} AS txn_time" if c == "txn_ts" else f"{AMOUNT_VALUE_SQL} AS amount" if c == "amount" else c
        for c in TXN_COLUMNS)
    return (
        f"SELECT {typed} FROM (SELECT x.*, row_number() OVER (PARTITION BY x.txn_id ORDER BY l.modified_ts DESC NULLS LAST, "
        "coalesce(x.status = 'ADJUSTED', false) DESC, x.amount DESC NULLS LAST, x.card_number DESC NULLS LAST, "
        f"{tie}) AS rn FROM ({_silver_texts_sql(where)}) x LEFT JOIN landed_files l USING (file_path) "
        "WHERE coalesce(x.txn_id, '') <> '') WHERE rn = 1"
    )


_SPLIT_DATE_SQL = (
    "TRY_CAST(regexp_extract(file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 1) || '-' || "
    "lpad(regexp_extract(file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 2), 2, '0') || '-' || "
    "lpad(regexp_extract(file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 3), 2, '0') AS DATE)"
)
SILVER_MERGE_TXN_SQL = (
    f"WITH t AS ({_silver_versions_sql(_SPLIT_DATE_SQL + ' < DATE ' + chr(39) + '2024-02-15' + chr(39))}), "
    f"s AS ({_silver_versions_sql(_SPLIT_DATE_SQL + ' >= DATE ' + chr(39) + '2024-02-15' + chr(39))}) "
    "SELECT * FROM s UNION ALL SELECT * FROM t WHERE txn_id NOT IN (SELECT txn_id FROM s)"
)


def quarantine_rate_by_feed(spark, tables):
    """Per feed and folder day: annotated silver rows, rows with an error, rows with only
    warnings, and the share of rows quarantined (any issue)."""
    _, _, rows = annotated_rows(spark, tables)
    has_err, has_warn = F.col("dq_errors").isNotNull(), F.col("dq_warnings").isNotNull()
    out = rows.groupBy(txn_feed("file_path").alias("feed"), folder_date("file_path").alias("folder_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_err).alias("error_rows"),
        F.count_if(~has_err & has_warn).alias("warning_only_rows"),
        F.count_if(has_err | has_warn).alias("quarantined_rows"))
    return out.withColumn("quarantine_share", F.col("quarantined_rows") / F.col("rows"))


def exception_records_by_rule(spark, tables):
    """Per rule and severity: quarantined rows and distinct files, read back from the
    exception table's semi-structured records."""
    wh, _, _ = annotated_rows(spark, tables)
    exc = wh.read(EXCEPTION_TABLE)
    issues = "array<struct<name: string, message: string>>"
    rec = F.col("exception_record")
    both = F.concat(
        F.transform(F.coalesce(F.try_variant_get(rec, "$.dq_errors", issues), F.array().cast(issues)),
                    lambda x: F.struct(F.lit("error").alias("severity"), x["name"].alias("rule"))),
        F.transform(F.coalesce(F.try_variant_get(rec, "$.dq_warnings", issues), F.array().cast(issues)),
                    lambda x: F.struct(F.lit("warn").alias("severity"), x["name"].alias("rule"))))
    flat = exc.select(F.try_variant_get(rec, "$.file_path", "string").alias("file_path"), F.explode(both).alias("i"))
    return flat.groupBy(F.col("i.rule").alias("rule_name"), F.col("i.severity").alias("severity")).agg(
        F.count(F.lit(1)).alias("quarantined_rows"), F.countDistinct("file_path").alias("files"))
