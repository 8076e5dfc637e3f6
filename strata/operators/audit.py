"""Load reconciliation, run history and error records.

Reconciliation compares what a load read with what it wrote, per file (bronze) or per
table (silver and gold), and turns the comparison into 18-column run-history rows.
Counts are aggregates joined as DataFrames; only the final, small rows are written.
"""

from __future__ import annotations

import traceback

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import RunContext

STAGES = {"bronze": "RawToBronze", "silver": "BronzeToSilver", "gold": "SilverToGold"}

HISTORY_SCHEMA = (
    "job_id string, run_id string, correlation_id string, source_name string, target_name string, "
    "load_stage_name string, operation_type string, records_total bigint, records_succeeded bigint, "
    "records_rejected bigint, records_deleted bigint, records_duplicate bigint, load_status string, "
    "manual_intervention_reason string, start_dtm timestamp, end_dtm timestamp, load_type_name string, "
    "load_create_user_id string"
)
ERROR_SCHEMA = (
    "job_id string, run_id string, correlation_id string, layer string, entry_point string, "
    "error_type string, error_message string, stack_trace string, created_dtm timestamp"
)


def stage_name(layer: str) -> str:
    return STAGES.get(layer, "UnknownStage")


def status(read: Column, loaded: Column) -> Column:
    return F.when(read == loaded, "Success").otherwise("Failed")


def reconcile_files(files: DataFrame, read_counts: DataFrame, loaded_counts: DataFrame) -> DataFrame:
    """Per file of ``files`` (``file_path``): rows read against rows loaded; a file
    missing from either side counts 0. Equal is Success, else Failed."""
    j = (
        files.select("file_path").distinct()
        .join(read_counts.withColumnRenamed("rows", "records_read"), "file_path", "left")
        .join(loaded_counts.withColumnRenamed("rows", "records_loaded"), "file_path", "left")
    )
    read = F.coalesce("records_read", F.lit(0)).cast("long")
    loaded = F.coalesce("records_loaded", F.lit(0)).cast("long")
    return j.select("file_path", read.alias("records_read"), loaded.alias("records_loaded"),
                    status(read, loaded).alias("load_status"))


def count_by_file(df: DataFrame, column: str = "file_path") -> DataFrame:
    return df.groupBy(F.col(column).alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))


def reconcile_table(spark: SparkSession, records_total: int, records_succeeded: int, records_rejected: int = 0) -> DataFrame:
    """One row: batch rows against rows the run wrote (plus rows it rejected on purpose)."""
    ok = records_total == records_succeeded + records_rejected
    return spark.createDataFrame(
        [(records_total, records_succeeded, "Success" if ok else "Failed")],
        "records_total bigint, records_succeeded bigint, load_status string",
    )


def history_rows(
    recon: DataFrame,
    ctx: RunContext,
    target: Column | str,
    operation: str,
    end_time=None,
    source: Column | None = None,
    rejected: Column | None = None,
    duplicate: Column | None = None,
    deleted: Column | None = None,
) -> DataFrame:
    """Run-history rows from a reconciliation frame (``records_read``/``records_loaded``
    or ``records_total``/``records_succeeded``, ``load_status``, optional ``file_path``)."""
    cols = recon.columns
    total = F.col("records_read") if "records_read" in cols else F.col("records_total")
    ok = F.col("records_loaded") if "records_loaded" in cols else F.col("records_succeeded")
    src = source if source is not None else F.col("file_path")
    tgt = F.lit(target) if isinstance(target, str) else target
    end = F.lit(end_time).cast("timestamp") if end_time is not None else ctx.ts()
    zero = F.lit(0).cast("long")
    return recon.select(
        F.lit(ctx.job_id).alias("job_id"),
        F.lit(ctx.run_id).alias("run_id"),
        F.lit(ctx.correlation_id).alias("correlation_id"),
        src.cast("string").alias("source_name"),
        tgt.alias("target_name"),
        F.lit(stage_name(ctx.layer)).alias("load_stage_name"),
        F.lit(operation).alias("operation_type"),
        total.cast("long").alias("records_total"),
        ok.cast("long").alias("records_succeeded"),
        (rejected if rejected is not None else zero).cast("long").alias("records_rejected"),
        (deleted if deleted is not None else zero).cast("long").alias("records_deleted"),
        (duplicate if duplicate is not None else zero).cast("long").alias("records_duplicate"),
        F.col("load_status"),
        F.lit(ctx.intervention_reason).cast("string").alias("manual_intervention_reason"),
        ctx.ts().alias("start_dtm"),
        end.alias("end_dtm"),
        F.lit(ctx.load_type_name).alias("load_type_name"),
        F.lit(ctx.user).alias("load_create_user_id"),
    )


def failed_file_rows(files: DataFrame, ctx: RunContext, target: str, operation: str) -> DataFrame:
    """Every discovered file marked Failed with zero counts."""
    recon = files.select("file_path", F.lit(0).alias("records_read"), F.lit(0).alias("records_loaded"),
                         F.lit("Failed").alias("load_status"))
    return history_rows(recon, ctx, target, operation)


def error_row(spark: SparkSession, ctx: RunContext, error: BaseException, message: str | None = None) -> DataFrame:
    trace = "".join(traceback.format_exception(type(error), error, error.__traceback__))
    return spark.createDataFrame(
        [(ctx.job_id, ctx.run_id, ctx.correlation_id, ctx.layer, ctx.entry_point,
          type(error).__name__, message or str(error), trace, ctx.run_time)],
        ERROR_SCHEMA,
    )


def distinct_errors(errors: DataFrame) -> DataFrame:
    """Error records recorded more than once (identical rows) count once."""
    return errors.dropDuplicates()
