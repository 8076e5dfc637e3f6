"""Feed configuration: path checks, the feed registry, routing and pending files.

Feed definitions arrive as rows of per-environment config files. The registry holds one
row per (env, lob, category, subcategory); landed files are routed to feeds by an
equi-join on their folder prefix plus a glob match on the name, and a file is pending
until the load tracker holds a SUCCESS row for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import file_folder, folder_date, glob_to_regex, normalize_path, path_env
from strata.operators.aggregate import dedup_by_key
from strata.plans.common import read_table
from strata.sinks.tables import Warehouse

ENVS = ("dev", "staging", "prod")
REGISTRY_KEY = ("env", "lob", "category", "subcategory")
REGISTRY = "control.feed_registry"
DATED_FILE = r"^(.*/)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}/[^/]*$"


def _config(spark, tables):
    return read_table(spark, tables, "feed_config").withColumn("env", path_env("config_file"))


# --- path checks ----------------------------------------------------------------------

def normalize_paths(spark, tables):
    df = read_table(spark, tables, "feed_config")
    return df.select("config_file", "line_number", "source_path", normalize_path("source_path").alias("normalized_path"))


_NORM_SQL = r"rtrim(lower(replace(regexp_replace(source_path, '^\s+|\s+$', '', 'g'), '\', '/')), '/')"
NORMALIZE_PATHS_SQL = f"SELECT config_file, line_number, source_path, {_NORM_SQL} AS normalized_path FROM feed_config"


_ENV_SQL = "split_part(config_file, '/', 2)"
KEY_OVERLAP_SQL = (
    f"WITH k AS (SELECT DISTINCT {_ENV_SQL} AS env, {_NORM_SQL} AS path FROM feed_config WHERE {_NORM_SQL} <> '') "
    "SELECT a.env AS env_a, b.env AS env_b, a.path FROM k a JOIN k b ON a.path = b.path AND "
    "((a.env = 'dev' AND b.env IN ('staging', 'prod')) OR (a.env = 'staging' AND b.env = 'prod'))"
)


DUPLICATE_KEYS_SQL = (
    f"SELECT {_ENV_SQL} AS env, {_NORM_SQL} AS path, count(*)::BIGINT AS occurrences FROM feed_config "
    f"WHERE {_NORM_SQL} <> '' GROUP BY ALL HAVING count(*) > 1"
)


KEY_COMPLETENESS_SQL = (
    "SELECT e.env, count(f.config_file)::BIGINT AS rows, "
    "count_if(f.config_file IS NOT NULL AND coalesce(trim(f.source_path, ' '), '') = '')::BIGINT AS blank_paths, "
    "count(f.config_file) = 0 AS is_empty FROM (VALUES ('dev'), ('staging'), ('prod')) e(env) "
    f"LEFT JOIN feed_config f ON {_ENV_SQL.replace('config_file', 'f.config_file')} = e.env GROUP BY e.env"
)


# --- registry -------------------------------------------------------------------------

def _flag(c: str, null_value):
    t = F.lower(F.trim(c))
    parsed = F.when(t == "true", True).when(t == "false", False)
    return (F.when(F.col(c).isNull(), F.lit(null_value)).otherwise(parsed)).cast("boolean")


def registry_rows(config: DataFrame) -> DataFrame:
    """Config rows as registry rows: one per key, the latest ``updated_ts`` winning (NULL
    oldest, then the higher line number). ``config_id`` is derived from the key, so it is
    unique per key and every later upsert keeps it."""
    env = path_env("config_file")
    keyed = config.select(
        env.alias("env"),
        *[F.lower(F.trim(c)).alias(c) for c in ("lob", "category", "subcategory")],
        *[F.trim(c).alias(c) for c in ("file_pattern", "source_path", "file_format", "delimiter")],
        _flag("has_header", None).alias("has_header"),
        F.replace(F.trim("dest_catalog"), F.lit("${catalog}"), F.concat(env, F.lit("_cat"))).alias("dest_catalog"),
        *[F.trim(c).alias(c) for c in ("dest_schema", "dest_table")],
        _flag("is_active", True).alias("is_active"),
        "updated_ts", "line_number",
    )
    best = dedup_by_key(keyed, list(REGISTRY_KEY), [F.col("updated_ts"), F.col("line_number")])
    cid = F.substring(F.sha2(F.concat_ws("|", *REGISTRY_KEY), 256), 1, 32)
    return best.select(cid.alias("config_id"), *REGISTRY_KEY, "file_pattern", "source_path", "file_format",
                       "delimiter", "has_header", "dest_catalog", "dest_schema", "dest_table", "is_active", "updated_ts")


def upsert_registry(wh: Warehouse, config: DataFrame, name: str = REGISTRY) -> None:
    """Update-all (config_id kept) and insert-all on the registry key; creates it."""
    rows = registry_rows(config)
    cond = " AND ".join(f"tgt.{k} <=> src.{k}" for k in REGISTRY_KEY)
    update = {c: f"src.{c}" for c in rows.columns if c != "config_id"}
    wh.merge(rows, name, cond, update=update, insert="*", keys=None)


def registry_upsert(spark, tables, wh: Warehouse | None = None):
    wh = wh or Warehouse.scratch(spark, "registry")
    upsert_registry(wh, read_table(spark, tables, "feed_config"))
    return wh.read(REGISTRY)


_BOOL_SQL = "CASE WHEN lower(trim({c}, ' ')) = 'true' THEN true WHEN lower(trim({c}, ' ')) = 'false' THEN false END"
REGISTRY_UPSERT_SQL = (
    "WITH k AS (SELECT split_part(config_file, '/', 2) AS env, lower(trim(lob, ' ')) AS lob, "
    "lower(trim(category, ' ')) AS category, lower(trim(subcategory, ' ')) AS subcategory, "
    "trim(file_pattern, ' ') AS file_pattern, trim(source_path, ' ') AS source_path, trim(file_format, ' ') AS file_format, "
    "trim(delimiter, ' ') AS delimiter, " + _BOOL_SQL.format(c="has_header") + " AS has_header, "
    "replace(trim(dest_catalog, ' '), '${catalog}', split_part(config_file, '/', 2) || '_cat') AS dest_catalog, "
    "trim(dest_schema, ' ') AS dest_schema, trim(dest_table, ' ') AS dest_table, "
    "CASE WHEN is_active IS NULL THEN true ELSE " + _BOOL_SQL.format(c="is_active") + " END AS is_active, "
    "updated_ts, line_number FROM feed_config), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY env, lob, category, subcategory "
    "ORDER BY updated_ts DESC NULLS LAST, line_number DESC) AS rn FROM k) "
    "SELECT substr(sha256(concat_ws('|', env, lob, category, subcategory)), 1, 32) AS config_id, env, lob, category, "
    "subcategory, file_pattern, source_path, file_format, delimiter, has_header, dest_catalog, dest_schema, dest_table, "
    "is_active, updated_ts FROM r WHERE rn = 1"
)


# --- routing --------------------------------------------------------------------------


ROUTE_FILES_SQL = (
    f"WITH reg AS ({REGISTRY_UPSERT_SQL}), "
    "feeds AS (SELECT lob, category, subcategory, file_pattern, "
    "CASE WHEN ends_with(source_path, '/') THEN source_path ELSE source_path || '/' END AS prefix, "
    "concat_ws('.', dest_catalog, dest_schema, dest_table) AS dest_table FROM reg WHERE env = 'prod' AND is_active) "
    "SELECT l.file_path, f.lob, f.category, f.subcategory, f.dest_table, "
    "TRY_CAST(regexp_extract(l.file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 1) || '-' || "
    "lpad(regexp_extract(l.file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 2), 2, '0') || '-' || "
    "lpad(regexp_extract(l.file_path, '/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$', 3), 2, '0') AS DATE) AS folder_date "
    "FROM landed_files l JOIN feeds f ON regexp_extract(l.file_path, '^(.*/)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}/[^/]*$', 1) = f.prefix "
    "AND l.file_name LIKE replace(replace(replace(replace(f.file_pattern, '\\', '\\\\'), '%', '\\%'), '_', '\\_'), '*', '%') ESCAPE '\\'"
)


def unloaded(routed: DataFrame, tracker: DataFrame) -> DataFrame:
    """Routed files without a SUCCESS tracker row for their folder and name."""
    ok = tracker.filter(F.col("load_status") == "SUCCESS").select(
        F.col("source_path").alias("__folder"), F.col("file_name").alias("__name")).distinct()
    r = routed.withColumns({"__folder": file_folder("file_path"), "__name": F.regexp_extract("file_path", r"([^/]*)$", 1)})
    return r.join(ok, ["__folder", "__name"], "left_anti").drop("__folder", "__name")


def pending(
    routed: DataFrame,
    tracker: DataFrame,
    as_of: dt.date | None = None,
    window_days: int = 7,
    file_name: str | None = None,
    begin_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Routed, unloaded files: by exact ``file_name``, else from ``begin_date`` and up to
    ``end_date`` (either may be left out), else in the last ``window_days`` folder days up
    to ``as_of``, which is today if not given."""
    out = unloaded(routed, tracker)
    if file_name is not None:
        return out.filter(F.regexp_extract("file_path", r"([^/]*)$", 1) == file_name)
    if begin_date is None and end_date is None:
        end_date = as_of or dt.date.today()
        begin_date = end_date - dt.timedelta(days=window_days - 1)
    if begin_date is not None:
        out = out.filter(F.col("folder_date") >= F.lit(begin_date))
    return out.filter(F.col("folder_date") <= F.lit(end_date)) if end_date is not None else out


PENDING_FILES_SQL = (
    f"SELECT r.file_path, r.lob, r.category, r.subcategory, r.folder_date FROM ({ROUTE_FILES_SQL}) r "
    "WHERE r.folder_date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31' AND NOT EXISTS ("
    "SELECT 1 FROM load_tracker t WHERE t.load_status = 'SUCCESS' AND t.source_path = regexp_extract(r.file_path, '^(.*/)', 1) "
    "AND t.file_name = regexp_extract(r.file_path, '([^/]*)$', 1))"
)
