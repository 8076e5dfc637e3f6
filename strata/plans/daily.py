"""All three layers of the transaction feeds, run by run as files arrive.

A run lands the files that are due, takes only what it landed itself on to silver, and restates
only the gold groups that its rows touch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.operators.aggregate import union_by_name
from strata.plans.common import TXN_COLUMNS, TXN_DATA_COLUMNS, TXN_FEEDS
from strata.plans.incremental import incremental_load
from strata.plans.silver import GOLD_TABLE, refine_feeds, refresh_gold, silver_table
from strata.sinks.tables import Warehouse
from strata.sources.files import Landing

RUN_SCHEMA = ("run_date date, files_loaded bigint, bronze_rows bigint, silver_rows bigint, rejected_rows bigint, gold_txns bigint, "
              "gold_amount double")


def run_day(spark: SparkSession, wh: Warehouse, registry: DataFrame, landed: DataFrame, routed: DataFrame, rules: DataFrame,
            landing: Landing, ctx: RunContext, day: dt.date) -> DataFrame:
    """Loads what has arrived up to ``day`` and returns one row of ``RUN_SCHEMA``.

    ``routed`` names the feed of every file. A run that finds nothing new changes no table.
    """
    tracked = incremental_load(spark, wh, registry, landed, landing, ctx, {"begin_date": dt.date(1900, 1, 1), "end_date": day}, routed=routed,
                               data_columns=TXN_DATA_COLUMNS).filter("load_status = 'SUCCESS'").collect()  # a row per file of this run
    batches = {(r.dest_table, r.batch_id) for r in tracked if r.row_count}
    loaded, rejected = 0, 0
    if batches:
        landed_now = union_by_name([wh.read_parts(table, f"{batch}.").select(*TXN_COLUMNS) for table, batch in sorted(batches)])
        results = refine_feeds(spark, landed_now, rules, wh, ctx, quarantine=True)
        checked = union_by_name([r.batch for _, _, r in results])
        good = F.col("dq_errors").isNull() if "dq_errors" in checked.columns else F.lit(True)
        loaded, rejected = checked.agg(F.count_if(good), F.count_if(~good)).first()
        tables = [silver_table(f) for f in TXN_FEEDS if wh.exists(silver_table(f))]
        refresh_gold(spark, union_by_name([wh.read(t) for t in tables]), checked.filter(good), wh, ctx)
    totals = wh.read(GOLD_TABLE).agg(F.sum("txn_count"), F.sum("total_amount")).first() if wh.exists(GOLD_TABLE) else (0, 0.0)
    return spark.createDataFrame([(day, len(tracked), sum(r.row_count for r in tracked), loaded, rejected, totals[0] or 0, float(totals[1] or 0))], RUN_SCHEMA)


def run_daily(spark: SparkSession, wh: Warehouse, registry: DataFrame, landed: DataFrame, routed: DataFrame, rules: DataFrame,
              landing: Landing, ctx: RunContext) -> DataFrame:
    """One run per folder date that has files, oldest first."""
    days = sorted(r.folder_date for r in routed.select("folder_date").distinct().collect())
    runs = [run_day(spark, wh, registry, landed, routed, rules, landing, replace(ctx, run_id=f"{ctx.run_id}-{day:%Y%m%d}"), day) for day in days]
    return union_by_name(runs) if runs else spark.createDataFrame([], RUN_SCHEMA)
