"""Layer jobs: bronze (files to table), silver (clean, type, check), gold (aggregate).

Each job takes a spec dict, a ``RunContext`` and a ``Warehouse``:

``source``       ``{type: file, properties: {source_path, format, extension, options,
                 discover: {type: date_hierarchy, last_n_days, end_date}, multi_split,
                 columns, large_files, layout, record_length, copybooks, schema, holds}}`` or ``{type: table, table}``
``transform``    silver: ``with_columns``, ``standardize``, quality checks, ``casts``,
                 ``derive``, ``filters``, ``select``, ``steps`` (in that order); gold: ``filters``,
                 ``with_columns``, ``aggregations: {group_by, metrics, global}``
``data_quality`` rule list (see ``strata.operators.quality``); ``quarantine`` flag
``security``     ``{masking: [...]}``, applied before any write
``destination``  ``{table, mode: append|overwrite|merge, merge_condition | merge_keys}``

``large_files`` has delimited files with given ``columns`` read by several tasks each.
``pipeline``/``target``/``merge_keys`` spellings are accepted too. Every run appends
run-history rows; a failure also appends one error record and is re-raised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import RunContext, materialize
from strata.functions.hashing import row_hash
from strata.operators import audit, columns, masking, quality
from strata.operators.aggregate import dedup_rows, dedup_stored_rows, group_aggregate, union_by_name
from strata.operators.ebcdic import ACCOUNT_MASTER_LAYOUT, ACCOUNT_MASTER_RECORD_LENGTH, Field, decode_copybook, decode_records
from strata.sources import files as src
from strata.sources.large_csv import scan_large_csv
from strata.sources.records import read_bytes, read_records, read_varying_records
from strata.sources.split_csv import header_mode, read_split_csv
from strata.sinks.tables import Warehouse

HISTORY_TABLE = "control.run_history"
ERROR_TABLE = "control.error_log"
EXCEPTION_TABLE = "control.dq_exceptions"
SUMMARY_TABLE = "control.dq_summary"


@dataclass
class LoadResult:
    target: str
    wrote: bool
    history: DataFrame | None = None
    batch: DataFrame | None = None


def _dest(spec: Mapping) -> Mapping:
    dest = dict(spec.get("destination") or spec.get("target") or {})
    if not dest.get("table"):
        raise ValueError("the spec names no destination table")
    if "merge_keys" not in dest and spec.get("merge_keys"):
        dest["merge_keys"] = spec["merge_keys"]
    return dest


def _source_table(spec: Mapping) -> str:
    source = spec.get("source") or {}
    return (source.get("properties") or {}).get("table") or source.get("table") or "dataframe"


def _append_history(wh: Warehouse, rows: DataFrame, spec: Mapping) -> None:
    wh.append(rows, spec.get("audit", {}).get("history_table", HISTORY_TABLE))


def record_failure(spark, wh, spec, ctx, error, failed_rows: DataFrame | None) -> None:
    if failed_rows is not None:
        _append_history(wh, failed_rows, spec)
    wh.append(audit.error_row(spark, ctx, error), spec.get("audit", {}).get("error_table", ERROR_TABLE))


def write_batch(wh: Warehouse, df: DataFrame, dest: Mapping) -> int:
    """Writes by the destination's mode and returns the rows written (for a merge, the
    source rows merged), counted by an observation of the write itself, so the batch is
    evaluated once."""
    mode = dest.get("mode", "append")
    obs = Observation()
    wh.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), dest["table"], mode,
             dest.get("merge_condition"), dest.get("merge_keys"))
    return int(obs.get.get("rows", 0))


# --- bronze ---------------------------------------------------------------------------

def discover(spark: SparkSession, props: Mapping, landing: src.Landing, as_of: dt.date) -> DataFrame:
    """The files a bronze run reads: suffix filter, then the date window if configured."""
    base = props["source_path"]
    files = src.select_by_extension(src.manifest(spark, base, landing), base, props.get("extension"))
    disc = props.get("discover") or {}
    if disc.get("type") == "date_hierarchy":
        end = disc.get("end_date")
        files = src.select_date_window(files, base, as_of, int(disc.get("last_n_days", 1)),
                                       dt.date.fromisoformat(end) if isinstance(end, str) else end)
    return files.select("file_path", "file_name", "file_size", "modified_ts")


def read_by_copybook(files: DataFrame, copybooks: DataFrame, schema: str, holds: Mapping[str, str] | None,
                     landing: src.Landing) -> DataFrame:
    """Files with records of varying length, each decoded by the copybook delivered for it.

    ``copybooks (file_path, copybook)`` names each file's copybook by path. Fields reach the
    columns of ``schema`` by name, wherever a copybook puts them. See ``decode_copybook`` for ``holds``.
    """
    listed = files.join(copybooks, "file_path", "left").select("file_path", "file_size", "copybook")
    wanted = T.StructType.fromDDL(f"{schema}, file_name string, file_path string, record_no bigint")
    parts = []
    for (book,) in listed.select("copybook").distinct().collect():  # few layouts, whatever the number of files
        if book is None:
            raise ValueError("some files have no copybook")
        records = read_varying_records(listed.filter(F.col("copybook") == book), landing)
        keep = [F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"), "file_path", "record_no"]
        parts.append(decode_copybook(records, read_bytes(landing.to_physical(book)).decode(), holds, keep=keep).to(wanted))
    return union_by_name(parts)


def read_source_files(spark: SparkSession, props: Mapping, paths: Sequence[str], landing: src.Landing) -> DataFrame:
    fmt = props["format"].lower()
    options = dict(props.get("options") or {})
    columns_ = props.get("columns")
    if fmt in ("csv", "delimited"):
        split = props.get("multi_split", (props.get("discover") or {}).get("multi_split", True))
        enabled = split.get("enabled", True) if isinstance(split, Mapping) else bool(split)
        if props.get("large_files") and columns_ is not None:
            return columns.sanitize_column_names(scan_large_csv(
                props["_manifest"], columns_, str(options.get("header", "")).lower() == "true", options.get("sep", ","), landing))
        if columns_ is not None or str(options.get("header", "")).lower() == "false":
            df = src.scan_csv(spark, paths, {**options, "header": "false"}, landing=landing, columns=columns_)
        elif enabled:
            df = read_split_csv(spark, paths, header_mode(split), options, landing)
        else:
            df = src.scan_csv(spark, paths, {"header": "true", **options}, landing=landing)
        return columns.sanitize_column_names(df)
    if fmt == "parquet":
        return src.scan_parquet(spark, paths, bool(options.get("mergeSchema", False)), landing)
    if fmt == "json":
        return src.scan_json(spark, paths, props.get("schema"), options, landing)
    if fmt in ("text", "txt"):
        return src.scan_text(spark, paths, options, landing)
    if fmt == "ebcdic" and props.get("copybooks") is not None:
        return read_by_copybook(props["_manifest"], props["copybooks"], props["schema"], props.get("holds"), landing)
    if fmt == "ebcdic":
        layout = [Field(*f) if not isinstance(f, Field) else f for f in props.get("layout", ACCOUNT_MASTER_LAYOUT)]
        length = int(props.get("record_length", ACCOUNT_MASTER_RECORD_LENGTH))
        sized = props["_manifest"]
        recs = read_records(sized, length, landing)
        return decode_records(recs, layout, keep=[
            F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"), "file_path", "record_no"])
    return src.scan_files(spark, paths, fmt, options, props.get("schema"), landing)


def bronze_transform(df: DataFrame, spec: Mapping, ctx: RunContext) -> DataFrame:
    """Hash of the source columns, derived columns, lineage, standardising (lineage and
    hash exempt), hash moved last, masking."""
    t = spec.get("transform") or {}
    lineage_cols = {"file_name", "file_path", "record_no"}
    source_cols = [c for c in df.columns if c not in lineage_cols]
    out = df.withColumn("row_hash", row_hash(source_cols))
    out = columns.with_columns(out, t.get("with_columns") or [])
    out = columns.add_lineage(out, ctx)
    out = columns.standardize(out, t.get("standardize") or {}, exempt=columns.LINEAGE_COLUMNS + ("record_no",))
    out = columns.move_columns_to_end(out, "row_hash")
    return masking.mask_columns(out, (spec.get("security") or {}).get("masking") or [])


def run_bronze(
    spark: SparkSession,
    spec: Mapping,
    ctx: RunContext,
    wh: Warehouse,
    landing: src.Landing = src.IDENTITY,
    as_of: dt.date | None = None,
    audit_wh: Warehouse | None = None,
) -> LoadResult:
    """Lands the discovered files in the bronze table and reconciles each file.

    No files: nothing is written and no history row is added. Files without content are recorded
    with zero counts, also where there are no others. On failure every
    discovered file is recorded as Failed with zero counts, one error record is
    appended, and the error is re-raised. Control tables go to ``audit_wh`` when given
    (for example a separate control catalog), else next to the target.
    """
    audit_wh = audit_wh or wh
    ctx = ctx.with_layer("bronze")
    props = (spec.get("source") or {}).get("properties") or spec.get("source") or {}
    dest = _dest(spec)
    target, mode = dest["table"], dest.get("mode", "append")
    files = discover(spark, props, landing, as_of or ctx.run_time.date()).cache()
    full = files.filter("file_size > 0")  # an empty file is recorded, with no rows, but not read
    paths = src.paths_of(full, landing)
    if not paths:
        none = files.select("file_path", F.lit(0).alias("rows")).limit(0)
        history = audit.history_rows(audit.reconcile_files(files, none, none), ctx, target, mode)
        if not history.isEmpty():
            _append_history(audit_wh, history, spec)
        return LoadResult(target, wrote=False, history=history)
    try:
        raw = read_source_files(spark, {**props, "_manifest": full}, paths, landing)
        batch = bronze_transform(raw, spec, ctx)
        write_batch(wh, batch, dest)
        read_counts = audit.count_by_file(raw)
        loaded_counts = audit.count_by_file(wh.read(target).filter(F.col("run_id") == ctx.run_id))
        recon = audit.reconcile_files(files, read_counts, loaded_counts)
        history = audit.history_rows(recon, ctx, target, mode)
        _append_history(audit_wh, history, spec)
        return LoadResult(target, True, history, batch)
    except Exception as e:
        record_failure(spark, audit_wh, spec, ctx, e, audit.failed_file_rows(files, ctx, target, mode))
        raise
    finally:
        files.unpersist()


# --- silver ---------------------------------------------------------------------------

STEPS = {
    "filter": columns.filter_rows,
    "drop": columns.drop_columns,
    "select": columns.select_columns,
    "rename": columns.rename_columns,
    "with_columns": columns.with_columns,
    "fill_nulls": columns.fill_nulls,
    "cast": columns.cast_columns,
    "standardize": columns.standardize,
    "replace_in_names": lambda df, names: columns.replace_in_column_names(df, *names),
    "distinct": lambda df, wanted: dedup_rows(df) if wanted else df,
}


def apply_steps(df: DataFrame, steps: Sequence[Mapping], stored: bool = False) -> DataFrame:
    """Applies transforms in the order in which a spec lists them, each ``{name: argument}``
    with a name of ``STEPS``, or ``{cast_all: string}``. ``stored`` rows come straight from tables or
    files: they can be read again, which saves shuffling them all for ``distinct``."""
    for step in steps:
        for name, argument in step.items():
            if name == "cast_all" and argument == "string":
                df = columns.cast_all_to_string(df)
            elif name == "distinct" and argument and stored:
                df = dedup_stored_rows(df)
            elif name in STEPS:
                df = STEPS[name](df, argument)
            else:
                raise ValueError(f"unknown transform {name!r}: {argument!r}")
    return df


def silver_transform(df: DataFrame, spec: Mapping) -> tuple[DataFrame, list]:
    """Derived columns, standardising, quality annotation, casts, post-check derived
    columns and the final column list. Rules see the standardised texts."""
    t = spec.get("transform") or {}
    rules = list(spec.get("data_quality") or [])
    out = columns.with_columns(df, t.get("with_columns") or [])
    out = columns.standardize(out, t.get("standardize") or {})
    if rules:
        scope = F.col(spec["rule_scope"]) if spec.get("rule_scope") else None
        out = quality.dq_annotate(out, rules, scope)
    out = columns.cast_columns(out, t.get("casts") or [], strict=bool(t.get("strict_casts")))
    out = columns.with_columns(out, t.get("derive") or [])
    out = columns.filter_rows(out, t.get("filters") or [])
    if t.get("select"):
        out = columns.select_columns(out, list(t["select"]) + (["dq_errors", "dq_warnings"] if rules else []))
    return apply_steps(out, t.get("steps") or []), rules


def run_silver(
    spark: SparkSession,
    spec: Mapping,
    ctx: RunContext,
    wh: Warehouse,
    source: DataFrame | None = None,
    whole_table: bool = False,
    checked: bool = False,
    duplicates: int = 0,
) -> LoadResult:
    """Cleans, types and checks a bronze batch, reports failures and loads silver.

    ``duplicates`` are repeats that were removed from the batch before; the run history
    counts them among the rows read. Loaded rows are counted in the target table.

    ``checked`` marks a ``source`` that already went through ``silver_transform`` and was
    written once (for example one slice of a batch checked for several feeds together);
    its rows are loaded and reported as they are.

    The annotated batch is written once to the shared checkpoint folder, so the write,
    the exception records, the summary and the counts do not re-evaluate it. With
    ``quarantine`` only passed rows are loaded. No input records Success with zeros.
    """
    ctx = ctx.with_layer("silver")
    dest = _dest(spec)
    target, mode = dest["table"], dest.get("mode", "append")
    src_name = _source_table(spec)
    try:
        df = source if source is not None else wh.read(src_name)
        if checked:
            annotated, rules = df, list(spec.get("data_quality") or [])
        else:
            annotated, rules = silver_transform(df, spec)
        # The rules have seen the clear values; nothing that is written or staged does.
        annotated = masking.mask_columns(annotated, (spec.get("security") or {}).get("masking") or [])
        flagged = (F.col("dq_errors").isNotNull() | F.col("dq_warnings").isNotNull()) if rules else F.lit(False)
        if checked:
            m = annotated.agg(F.count(F.lit(1)).alias("rows"), F.count_if(flagged).alias("flagged")).first()
            total, n_flagged = int(m["rows"]), int(m["flagged"] or 0)
        else:
            obs = Observation()
            annotated = materialize(annotated.observe(obs, F.count(F.lit(1)).alias("rows"),
                                                      F.count_if(flagged).alias("flagged")), "silver-batch")
            metrics = obs.get
            total, n_flagged = int(metrics.get("rows", 0)), int(metrics.get("flagged", 0))
        if total == 0:
            recon = audit.reconcile_table(spark, 0, 0)
            history = audit.history_rows(recon, ctx, target, mode, source=F.lit(src_name))
            _append_history(wh, history, spec)
            return LoadResult(target, False, history, annotated)
        passed, quarantined = (quality.dq_split(annotated) if rules else (annotated, annotated.limit(0)))
        load = passed if spec.get("quarantine") else annotated
        before = wh.read(target).count() if mode == "append" and not whole_table and wh.exists(target) else 0
        written = write_batch(wh, load, dest)
        if rules and n_flagged:
            exc = quality.dq_exceptions(quarantined, ctx, target)
            wh.append(exc, spec.get("audit", {}).get("exception_table", EXCEPTION_TABLE))
            summary = quality.dq_summary_report(annotated, rules, ctx, target)
            wh.append(summary, spec.get("audit", {}).get("summary_table", SUMMARY_TABLE))
        succeeded = written if mode == "merge" and not whole_table else wh.read(target).count() - before
        rejected = total - written if spec.get("quarantine") else 0
        recon = audit.reconcile_table(spark, total + duplicates, succeeded, duplicates + (0 if whole_table else rejected))
        history = audit.history_rows(recon, ctx, target, mode, source=F.lit(src_name), rejected=F.lit(rejected),
                                     duplicate=F.lit(duplicates))
        _append_history(wh, history, spec)
        return LoadResult(target, True, history, annotated)
    except Exception as e:
        record_failure(spark, wh, spec, ctx, e, None)
        raise


# --- gold -----------------------------------------------------------------------------

def run_gold(
    spark: SparkSession,
    spec: Mapping,
    ctx: RunContext,
    wh: Warehouse,
    source: DataFrame | None = None,
) -> LoadResult:
    """Filters, derives and aggregates the silver table into the gold table."""
    ctx = ctx.with_layer("gold")
    dest = _dest(spec)
    target, mode = dest["table"], dest.get("mode", "overwrite")
    src_name = _source_table(spec)
    try:
        df = source if source is not None else wh.read(src_name)
        t = spec.get("transform") or {}
        df = columns.filter_rows(df, t.get("filters") or [])
        df = columns.with_columns(df, t.get("with_columns") or [])
        agg = t.get("aggregations") or {}
        out = group_aggregate(df, agg.get("group_by"), agg.get("metrics"), bool(agg.get("global")))
        out = masking.mask_columns(out, (spec.get("security") or {}).get("masking") or [])
        written = write_batch(wh, out, {**dest, "mode": mode})
        in_target = wh.read(target).count() if mode == "overwrite" else written
        recon = audit.reconcile_table(spark, written, in_target)
        history = audit.history_rows(recon, ctx, target, mode, source=F.lit(src_name))
        _append_history(wh, history, spec)
        return LoadResult(target, True, history, out)
    except Exception as e:
        record_failure(spark, wh, spec, ctx, e, None)
        raise
