"""Jobs over the service's control tables: load tracker, landing listing, run history
and error log. Tracker rows match a landed file by folder (the path up to and including
the last '/') and file name, an equi-join on both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.functions.parsing import FOLDER_DATE_PATTERN, file_folder, folder_date
from strata.operators import audit
from strata.plans.common import read_table
from strata.plans.pipelines import HISTORY_TABLE
from strata.sinks.tables import Warehouse

RAW_TABLES = ("card_txn_raw", "clickstream_raw", "mainframe_records")


def tracked_files(landed: DataFrame, tracker: DataFrame) -> DataFrame:
    """Tracker rows joined to the landed file they belong to."""
    files = landed.withColumn("__folder", file_folder("file_path"))
    return files.join(tracker.withColumnRenamed("file_name", "__tname"),
                      (files["__folder"] == tracker["source_path"]) & (files["file_name"] == F.col("__tname")))


def rows_per_file(spark: SparkSession, tables: str, raw=RAW_TABLES) -> DataFrame:
    """Rows each landed file holds, from the raw line tables (aggregated before union)."""
    parts = [audit.count_by_file(read_table(spark, tables, t)) for t in raw]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("file_path").agg(F.sum("rows").cast("long").alias("rows"))


def scan_by_extension(spark, tables, base: str = "/mnt/raw/prod/osprey/txn/debit/", suffix: str | None = ".csv"):
    """Files of a feed folder tree whose names end with ``suffix`` (case-sensitive), from
    the landing listing."""
    from strata.sources.files import select_by_extension

    listing = read_table(spark, tables, "landed_files")
    return select_by_extension(listing, base, suffix).select("file_path", "file_name", "file_size", "modified_ts")


SCAN_BY_EXTENSION_SQL = (
    "SELECT file_path, file_name, file_size, modified_ts FROM landed_files "
    "WHERE starts_with(file_path, '/mnt/raw/prod/osprey/txn/debit/') AND ends_with(file_name, '.csv')"
)


def error_type_summary(spark, tables):
    errors = audit.distinct_errors(read_table(spark, tables, "error_log"))
    return errors.groupBy("layer", "error_type").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("run_id").alias("runs"),
        F.min("created_dtm").alias("first_seen"), F.max("created_dtm").alias("last_seen"),
        F.min("error_message").alias("sample_message"))


ERROR_TYPE_SUMMARY_SQL = (
    "SELECT layer, error_type, count(*)::BIGINT AS errors, count(DISTINCT run_id)::BIGINT AS runs, "
    "min(created_dtm) AS first_seen, max(created_dtm) AS last_seen, min(error_message) AS sample_message "
    "FROM (SELECT DISTINCT * FROM error_log) GROUP BY layer, error_type"
)


def run_failure_rate_by_stage(spark, tables):
    h = read_table(spark, tables, "run_history")
    secs = F.expr("timestampdiff(MICROSECOND, start_dtm, end_dtm)") / F.lit(1e6)
    return h.groupBy("load_stage_name", F.date_format("start_dtm", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("load_status") == "Failed").alias("failed"),
        (F.count_if(F.col("load_status") == "Failed") / F.count(F.lit(1))).alias("failure_rate"),
        F.avg(secs).alias("avg_duration_s"),
        F.count_if(F.col("load_type_name") == "Manual").alias("manual_runs"))


RUN_FAILURE_RATE_BY_STAGE_SQL = (
    "SELECT load_stage_name, strftime(start_dtm, '%Y-%m') AS month, count(*)::BIGINT AS runs, "
    "count_if(load_status = 'Failed')::BIGINT AS failed, count_if(load_status = 'Failed') / count(*) AS failure_rate, "
    "avg(date_diff('microsecond', start_dtm, end_dtm) / 1e6) AS avg_duration_s, "
    "count_if(load_type_name = 'Manual')::BIGINT AS manual_runs FROM run_history GROUP BY ALL"
)


def load_latency_by_feed(spark, tables, late_minutes: float = 240.0):
    j = tracked_files(read_table(spark, tables, "landed_files"), read_table(spark, tables, "load_tracker"))
    j = j.filter(F.col("load_status") == "SUCCESS").withColumn(
        "latency", F.expr("timestampdiff(MICROSECOND, modified_ts, load_timestamp)") / F.lit(60e6))
    return j.groupBy("lob", "category", "subcategory").agg(
        F.count(F.lit(1)).alias("loads"), F.avg("latency").alias("avg_latency_min"),
        F.max("latency").alias("max_latency_min"), F.count_if(F.col("latency") > late_minutes).alias("late_loads"))


_TRACKED_SQL = (
    "landed_files l JOIN load_tracker t ON t.source_path = regexp_extract(l.file_path, '^(.*/)', 1) "
    "AND t.file_name = l.file_name"
)
LOAD_LATENCY_BY_FEED_SQL = (
    "SELECT lob, category, subcategory, count(*)::BIGINT AS loads, avg(lat) AS avg_latency_min, "
    "max(lat) AS max_latency_min, count_if(lat > 240)::BIGINT AS late_loads FROM ("
    "SELECT t.lob, t.category, t.subcategory, date_diff('microsecond', l.modified_ts, t.load_timestamp) / 60e6 AS lat "
    f"FROM {_TRACKED_SQL} WHERE t.load_status = 'SUCCESS') GROUP BY ALL"
)


def data_files(landed: DataFrame) -> DataFrame:
    """Landed data files: non-empty, not a .tmp copy, not a _SUCCESS marker."""
    return landed.filter((F.col("file_size") > 0) & ~F.col("file_name").endswith(".tmp")
                         & ~F.col("file_name").startswith("_SUCCESS"))


def unloaded_backlog_by_day(spark, tables, env_root: str = "/mnt/raw/prod/"):
    landed = data_files(read_table(spark, tables, "landed_files"))
    tracker = read_table(spark, tables, "load_tracker").filter(F.col("load_status") == "SUCCESS")
    loaded = tracked_files(landed, tracker).select("file_path").distinct().withColumn("loaded", F.lit(True))
    feed_folder = F.regexp_extract(
        F.substring_index("file_path", env_root, -1), "^(.*)" + FOLDER_DATE_PATTERN, 1)
    f = (landed.filter(F.col("file_path").startswith(env_root)).join(loaded, "file_path", "left")
         .withColumns({"feed_folder": feed_folder, "folder_date": folder_date("file_path")}))
    unloaded = F.col("loaded").isNull()
    return f.groupBy("feed_folder", "folder_date").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(unloaded).alias("unloaded"),
        F.coalesce(F.sum(F.when(unloaded, F.col("file_size"))), F.lit(0)).cast("long").alias("unloaded_bytes"))


UNLOADED_BACKLOG_BY_DAY_SQL = (
    "WITH d AS (SELECT * FROM landed_files WHERE file_size > 0 AND NOT ends_with(file_name, '.tmp') "
    "AND NOT starts_with(file_name, '_SUCCESS') AND starts_with(file_path, '/mnt/raw/prod/')), "
    "ok AS (SELECT DISTINCT l.file_path FROM d l JOIN load_tracker t ON t.source_path = regexp_extract(l.file_path, '^(.*/)', 1) "
    "AND t.file_name = l.file_name AND t.load_status = 'SUCCESS') "
    "SELECT regexp_extract(substr(d.file_path, 15), '^(.*)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 1) AS feed_folder, "
    "TRY_CAST(regexp_extract(d.file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 1) || '-' || "
    "lpad(regexp_extract(d.file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 2), 2, '0') || '-' || "
    "lpad(regexp_extract(d.file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 3), 2, '0') AS DATE) AS folder_date, "
    "count(*)::BIGINT AS files, count_if(ok.file_path IS NULL)::BIGINT AS unloaded, "
    "coalesce(sum(CASE WHEN ok.file_path IS NULL THEN d.file_size END), 0)::BIGINT AS unloaded_bytes "
    "FROM d LEFT JOIN ok USING (file_path) GROUP BY ALL"
)


def retry_failed_loads(spark, tables):
    j = tracked_files(read_table(spark, tables, "landed_files"), read_table(spark, tables, "load_tracker"))
    return j.groupBy("file_path").agg(
        F.count_if(F.col("load_status") == "FAILED").alias("failed_attempts"),
        F.count_if(F.col("load_status") == "QUARANTINED").alias("quarantined_attempts"),
        F.max("load_timestamp").alias("last_attempt_ts"),
        F.count_if(F.col("load_status") == "SUCCESS").alias("__ok"),
    ).filter("__ok = 0").drop("__ok")


RETRY_FAILED_LOADS_SQL = (
    "SELECT l.file_path, count_if(t.load_status = 'FAILED')::BIGINT AS failed_attempts, "
    "count_if(t.load_status = 'QUARANTINED')::BIGINT AS quarantined_attempts, max(t.load_timestamp) AS last_attempt_ts "
    f"FROM {_TRACKED_SQL} GROUP BY l.file_path HAVING count_if(t.load_status = 'SUCCESS') = 0"
)


def reconcile_files(spark, tables):
    """Per tracked landed file: rows delivered against rows recorded as loaded."""
    j = tracked_files(read_table(spark, tables, "landed_files"), read_table(spark, tables, "load_tracker"))
    files = j.select("file_path").distinct()
    loaded = j.filter(F.col("load_status") == "SUCCESS").groupBy("file_path").agg(
        F.sum("row_count").alias("rows"))
    read = rows_per_file(spark, tables).join(files, "file_path", "left_semi")
    return audit.reconcile_files(files, read, loaded)


_ROWS_PER_FILE_SQL = (
    "(SELECT file_path, count(*) AS n FROM card_txn_raw GROUP BY 1 UNION ALL "
    "SELECT file_path, count(*) FROM clickstream_raw GROUP BY 1 UNION ALL "
    "SELECT file_path, count(*) FROM mainframe_records GROUP BY 1)"
)
RECONCILE_FILES_SQL = (
    f"WITH j AS (SELECT l.file_path, t.load_status, t.row_count FROM {_TRACKED_SQL}), "
    f"r AS (SELECT file_path, sum(n) AS n FROM {_ROWS_PER_FILE_SQL} GROUP BY 1), "
    "f AS (SELECT file_path, coalesce(sum(row_count) FILTER (WHERE load_status = 'SUCCESS'), 0)::BIGINT AS records_loaded "
    "FROM j GROUP BY 1) "
    "SELECT f.file_path, coalesce(r.n, 0)::BIGINT AS records_read, f.records_loaded, "
    "CASE WHEN coalesce(r.n, 0) = f.records_loaded THEN 'Success' ELSE 'Failed' END AS load_status "
    "FROM f LEFT JOIN r USING (file_path)"
)


def run_history_rows(spark, tables, ctx: RunContext | None = None):
    """Reconciled files as bronze run-history rows, target = the latest tracker row's
    destination, appended to the history table and read back."""
    ctx = ctx or RunContext(job_id="J1", run_id="R1", correlation_id="C1", user="TR_ingest_svc", layer="bronze")
    j = tracked_files(read_table(spark, tables, "landed_files"), read_table(spark, tables, "load_tracker"))
    latest = j.groupBy("file_path").agg(
        F.max(F.struct("load_timestamp", "tracker_id", "dest_table"))["dest_table"].alias("target"))
    recon = reconcile_files(spark, tables).join(latest, "file_path")
    wh = Warehouse.scratch(spark, "history")
    wh.append(audit.history_rows(recon, ctx, F.col("target"), "append"), HISTORY_TABLE)
    return wh.read(HISTORY_TABLE).filter(F.col("run_id") == ctx.run_id)


def history_count_check(spark, tables):
    """Successful bronze history rows whose succeeded count differs from the rows the
    source file holds."""
    h = read_table(spark, tables, "run_history").filter(
        (F.col("load_stage_name") == "RawToBronze") & (F.col("load_status") == "Success"))
    rows = rows_per_file(spark, tables)
    j = h.join(rows, h["source_name"] == rows["file_path"], "left")
    out = j.select("run_id", "source_name", "records_succeeded", F.coalesce("rows", F.lit(0)).cast("long").alias("file_rows"))
    return out.filter(F.col("records_succeeded") != F.col("file_rows"))


HISTORY_COUNT_CHECK_SQL = (
    f"WITH r AS (SELECT file_path, sum(n) AS n FROM {_ROWS_PER_FILE_SQL} GROUP BY 1) "
    "SELECT h.run_id, h.source_name, h.records_succeeded, coalesce(r.n, 0)::BIGINT AS file_rows "
    "FROM run_history h LEFT JOIN r ON r.file_path = h.source_name "
    "WHERE h.load_stage_name = 'RawToBronze' AND h.load_status = 'Success' AND h.records_succeeded <> coalesce(r.n, 0)"
)


def tracker_duplicate_loads(spark, tables):
    """Landed files recorded as loaded successfully more than once (a rerun that loaded a
    file again), with the rows each load recorded."""
    j = tracked_files(read_table(spark, tables, "landed_files"), read_table(spark, tables, "load_tracker"))
    ok = j.filter(F.col("load_status") == "SUCCESS")
    return ok.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("success_loads"),
        F.sum("row_count").cast("long").alias("rows_recorded"),
        F.min("load_timestamp").alias("first_load_ts"),
        F.max("load_timestamp").alias("last_load_ts"),
    ).filter("success_loads > 1")


TRACKER_DUPLICATE_LOADS_SQL = (
    "SELECT l.file_path, count(*)::BIGINT AS success_loads, sum(t.row_count)::BIGINT AS rows_recorded, "
    f"min(t.load_timestamp) AS first_load_ts, max(t.load_timestamp) AS last_load_ts FROM {_TRACKED_SQL} "
    "WHERE t.load_status = 'SUCCESS' GROUP BY l.file_path HAVING count(*) > 1"
)
