"""Release of quarantined transactions after quality rules were relaxed."""

from __future__ import annotations

from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import RunContext, materialize
from strata.operators import quality
from strata.plans.common import TXN_FEEDS, read_table
from strata.plans.pipelines import EXCEPTION_TABLE, run_silver
from strata.plans.silver import RUN, SILVER_COLUMNS, refine_feeds, silver_table
from strata.sinks.tables import Warehouse

RELEASE_TABLE = "control.dq_releases"
_TYPES = {"txn_time": "timestamp", "amount": "decimal(18,2)"}
_ISSUES = "array<struct<name:string,message:string>>"
RECORD = "struct<" + ",".join(f"{c}:{_TYPES.get(c, 'string')}" for c in SILVER_COLUMNS) + f",dq_errors:{_ISSUES},dq_warnings:{_ISSUES}>"


def releasable(exceptions: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of exception records that had an error and, by the criticality that ``rules`` now give
    their recorded failures, have none. All failures become warnings. A failure of a rule that no
    longer exists keeps its criticality."""
    # One entry per rule of a feed: configuration.
    levels = {f"{silver_table(feed)} {r['name']}": r["criticality"]
              for feed in TXN_FEEDS for r in quality.rules_from_table(rules.filter(F.col("target_table") == f"{feed}_txn_raw"))}
    now = F.create_map(*(F.lit(x) for x in chain(*levels.items()))) if levels else F.create_map(F.lit(""), F.lit(""))
    rows = exceptions.select("source_table_path", "run_id", F.sha2(F.to_json("exception_record"), 256).alias("record_hash"),
                             F.variant_get("exception_record", "$", RECORD).alias("r"))
    none = F.array().cast(_ISSUES)
    still = lambda issues, level: F.exists(
        F.coalesce(issues, none), lambda i: F.coalesce(F.try_element_at(now, F.concat_ws(" ", "source_table_path", i["name"])), F.lit(level)) == "error")
    free = F.col("r.dq_errors").isNotNull() & ~still(F.col("r.dq_errors"), "error") & ~still(F.col("r.dq_warnings"), "warn")
    both = F.array_sort(F.concat(F.col("r.dq_errors"), F.coalesce("r.dq_warnings", none)))
    return rows.filter(free).select("source_table_path", "run_id", "record_hash", *(F.col(f"r.{c}") for c in SILVER_COLUMNS),
                                    F.lit(None).cast(_ISSUES).alias("dq_errors"), both.alias("dq_warnings"))


def release_quarantined(spark: SparkSession, wh: Warehouse, rules: DataFrame, ctx: RunContext) -> DataFrame:
    """Adds the rows that are free now to their feeds' silver tables and returns them. Only
    exception records are read; released ones are remembered, so a second run adds nothing."""
    free = releasable(wh.read(EXCEPTION_TABLE), rules)
    known = ["source_table_path", "run_id", "record_hash"]
    if wh.exists(RELEASE_TABLE):
        free = free.join(wh.read(RELEASE_TABLE), known, "left_anti")
    free = materialize(free, "released")
    for feed in TXN_FEEDS:
        rows = free.filter(F.col("source_table_path") == silver_table(feed)).drop(*known)
        if not rows.isEmpty():
            spec = {"source": {"type": "table", "table": EXCEPTION_TABLE}, "destination": {"table": silver_table(feed), "mode": "append"}}
            run_silver(spark, spec, ctx, wh, source=rows)
    wh.append(free.select(*known).distinct().withColumn("released_by", F.lit(ctx.run_id)), RELEASE_TABLE)
    return free.drop(*known, "dq_errors")


def silver_release_quarantined(spark: SparkSession, tables: str, relaxed: str = "amount_numeric") -> DataFrame:
    """Loads silver with quarantine, makes one rule a warning and releases what it alone held back."""
    wh, rules = Warehouse.scratch(spark, "release"), read_table(spark, tables, "quality_rules")
    refine_feeds(spark, read_table(spark, tables, "card_txn_raw"), rules, wh, quarantine=True)
    softer = rules.withColumn("criticality", F.when(F.col("rule_name") == relaxed, "warn").otherwise(F.col("criticality")))
    released = release_quarantined(spark, wh, softer, replace(RUN, run_id="R2"))
    return released.drop("card_number")
