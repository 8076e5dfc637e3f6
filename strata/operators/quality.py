"""Data-quality rules: annotate, split, exception records and failure summaries.

A rule is ``{name, criticality, check, column, arg, target}``:

- ``criticality`` is ``error`` (blocks the row) or ``warn`` (only flags it);
- ``check`` is ``not_null``, ``not_blank``, ``in_list`` (comma list), ``in_range``
  (``lo,hi`` on the numeric value), ``regex`` (whole text must match), ``sql`` (a boolean
  expression that must not be false) or ``unique`` (the value may occur only once);
- ``target``, when given, limits the rule to rows whose scope column equals it.

NULL fails only ``not_null`` and ``not_blank``. Each failure is ``{name, message}`` with
the check kind as message, so summaries stay small. Annotation is one projection plus,
for ``unique`` rules, one aggregate of the keys (see ``flag_repeats``).
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import RunContext
from strata.functions.parsing import amount_value
from strata.operators.aggregate import part_repeats
from strata.operators.columns import q

logger = logging.getLogger(__name__)

CHECKS = ("not_null", "not_blank", "in_list", "in_range", "regex", "sql", "unique")
ISSUE = T.StructType([T.StructField("name", T.StringType()), T.StructField("message", T.StringType())])
ISSUES = T.ArrayType(ISSUE)


def rules_from_table(df: DataFrame, drop_invalid: bool = True) -> list[dict]:
    """Enabled rules of a ``quality_rules`` table as rule dicts (a small config table).

    Rules that cannot be evaluated (unknown check or severity, missing argument) are left
    out with a warning that names them, so one broken configuration row does not stop a
    load; with ``drop_invalid=False`` they are kept and ``dq_annotate`` rejects them.
    """
    rows = df.filter(F.col("is_enabled")).collect()
    rules = [
        {"name": r.rule_name, "criticality": r.criticality, "check": r.check_kind,
         "column": r.column_name, "arg": r.arg, "target": r.target_table}
        for r in rows
    ]
    if not drop_invalid:
        return rules
    invalid = [r for r in rules if not is_valid(r)]
    if invalid:
        logger.warning("quality rules that cannot be evaluated: %s", sorted(f"{r['target']}: {r['name']}" for r in invalid))
    return [r for r in rules if r not in invalid]


def is_valid(rule: Mapping) -> bool:
    try:
        validate_rules([rule])
    except ValueError:
        return False
    return True


def validate_rules(rules: Sequence[Mapping]) -> None:
    for r in rules:
        if r.get("check") not in CHECKS:
            raise ValueError(f"rule {r.get('name')!r}: unknown check {r.get('check')!r}")
        if r.get("criticality") not in ("error", "warn"):
            raise ValueError(f"rule {r.get('name')!r}: criticality must be error or warn")
        if not r.get("name"):
            raise ValueError("every rule needs a name")
        if r["check"] != "sql" and not r.get("column"):
            raise ValueError(f"rule {r['name']!r}: needs a column")
        if r["check"] in ("in_list", "in_range", "regex", "sql") and r.get("arg") is None:
            raise ValueError(f"rule {r['name']!r}: needs an arg")


def _numeric(c: Column, dtype: T.DataType) -> Column:
    return amount_value(c, "decimal(38,2)") if isinstance(dtype, T.StringType) else c


def failed(rule: Mapping, df: DataFrame, dup_flag: Column | None = None) -> Column:
    """True where the row fails the rule; NULL only ever fails not_null and not_blank."""
    check, arg = rule["check"], rule.get("arg")
    c = q(rule["column"]) if rule.get("column") in df.columns else None
    if check == "sql":
        return F.coalesce(~F.expr(arg), F.lit(False))
    if c is None:
        raise ValueError(f"rule {rule['name']!r}: no column {rule.get('column')!r}")
    dtype = df.schema[rule["column"]].dataType
    if check == "not_null":
        return c.isNull()
    if check == "not_blank":
        return c.isNull() | (F.trim(c.cast("string")) == "")
    if check == "in_list":
        values = [v.strip() for v in arg.split(",")]
        return F.coalesce(~c.cast("string").isin(values), F.lit(False))
    if check == "in_range":
        lo, hi = (float(v) for v in arg.split(","))
        v = _numeric(c, dtype)
        return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))
    if check == "regex":
        return F.coalesce(~c.cast("string").rlike(rf"\A(?:{arg})\z"), F.lit(False))
    if check == "unique":
        return F.coalesce(dup_flag, F.lit(False))
    raise ValueError(f"unknown check {check!r}")


def flag_repeats(df: DataFrame, column: str, flag: str, scope: Sequence[str] = (), within: Column | None = None) -> DataFrame:
    """Adds ``flag``, true where the value of ``column`` occurs again in a row with equal ``scope``
    columns; NULL is no value. ``within`` limits the rows for which the flag is needed.

    Rows that may hold a repeated value are compared; the others, most of them as a rule, are not
    shuffled (see ``part_repeats``).
    """
    c = q(column)
    near, single = part_repeats(df, [*map(q, scope), c], c.isNotNull() if within is None else c.isNotNull() & within)
    again = F.count(F.lit(1)).over(Window.partitionBy(*scope, c)) > 1
    return near.withColumn(flag, again).unionByName(single.withColumn(flag, F.lit(False)))


def dq_annotate(df: DataFrame, rules: Sequence[Mapping], scope: Column | None = None) -> DataFrame:
    """Adds ``dq_errors`` and ``dq_warnings``: failed rules ordered by name, NULL if none.

    No rules returns the input unchanged; invalid rules raise ``ValueError``.
    """
    if not rules:
        return df
    validate_rules(rules)
    rules = sorted(rules, key=lambda r: (r["name"], r["check"], r.get("column") or ""))
    base, flags = (df.withColumn("__scope", scope) if scope is not None else df), {}
    scoped = scope is not None
    for i, col in enumerate(sorted({r["column"] for r in rules if r["check"] == "unique"})):
        # Repeats are counted within a scope (a feed), where the rule applies.
        targets = {r.get("target") for r in rules if r["check"] == "unique" and r["column"] == col}
        within = F.col("__scope").isin(sorted(targets)) if scoped and all(targets) else F.lit(True)
        base = flag_repeats(base, col, f"__dup{i}", ["__scope"] if scoped else [], within)
        flags[col] = F.col(f"__dup{i}")

    def issues(criticality: str) -> Column:
        items, fails = [], []
        for r in rules:
            if r["criticality"] != criticality:
                continue
            cond = failed(r, base, flags.get(r.get("column")))
            if scope is not None and r.get("target"):
                cond = cond & (F.col("__scope") == F.lit(r["target"]))
            fails.append(cond)
            items.append(F.when(cond, F.struct(F.lit(r["name"]).alias("name"), F.lit(r["check"]).alias("message"))))
        if not items:
            return F.lit(None).cast(ISSUES)
        # The list is built only for rows that fail: Spark evaluates its items without compiled code.
        return F.when(reduce(or_, fails), F.array_compact(F.array(*items))).cast(ISSUES)

    out = base.withColumns({"dq_errors": issues("error"), "dq_warnings": issues("warn")})
    return out.drop(*[f"__dup{i}" for i in range(len(flags))], *(["__scope"] if scoped else []))


def dq_split(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, quarantined): passed rows have no error; quarantined rows have any issue,
    so warning-only rows are in both."""
    passed = annotated.filter(F.col("dq_errors").isNull())
    quarantined = annotated.filter(F.col("dq_errors").isNotNull() | F.col("dq_warnings").isNotNull())
    return passed, quarantined


def dq_flags(annotated: DataFrame) -> DataFrame:
    return annotated.withColumns({
        "in_passed": F.col("dq_errors").isNull(),
        "in_quarantine": F.col("dq_errors").isNotNull() | F.col("dq_warnings").isNotNull(),
    })


def dq_exceptions(quarantined: DataFrame, ctx: RunContext, source_table: Column | str) -> DataFrame:
    """One record per quarantined row, the row (issues included, correlation_id excluded)
    packed into a variant."""
    table = F.lit(source_table) if isinstance(source_table, str) else source_table
    packed = [q(c) for c in quarantined.columns if c != "correlation_id"]
    return quarantined.select(
        table.alias("source_table_path"),
        F.lit(ctx.correlation_id).alias("correlation_id"),
        F.lit(ctx.job_id).alias("job_id"),
        F.lit(ctx.run_id).alias("run_id"),
        ctx.ts().alias("processed_time"),
        F.to_variant_object(F.struct(*packed)).alias("exception_record"),
    )


def _corr(df: DataFrame, ctx: RunContext) -> Column:
    return q("correlation_id") if "correlation_id" in df.columns else F.lit(ctx.correlation_id)


def dq_summarize(annotated: DataFrame, severity: str, ctx: RunContext, extra: Sequence[Column] = ()) -> DataFrame:
    """Failures of one severity counted by correlation id, rule name and message."""
    arr = "dq_errors" if severity == "error" else "dq_warnings"
    exploded = annotated.select(*extra, _corr(annotated, ctx).alias("correlation_id"), F.explode(arr).alias("i"))
    keys = exploded.columns[: len(extra)]
    return (
        exploded.groupBy(*keys, "correlation_id", F.col("i.name").alias("name"), F.col("i.message").alias("message"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*keys, "correlation_id", F.lit(severity).alias("quality_check_type"), "name", "message", "count")
    )


def rules_variant(rules: Sequence[Mapping]) -> Column:
    """The rule set as a variant array of {name, criticality, check, column, arg}."""
    body = [
        {"name": r["name"], "criticality": r["criticality"], "check": r["check"],
         "column": r.get("column"), "arg": r.get("arg")}
        for r in sorted(rules, key=lambda r: (r["name"], r["check"]))
    ]
    return F.parse_json(F.lit(json.dumps(body)))


def dq_summary_report(annotated: DataFrame, rules: Sequence[Mapping], ctx: RunContext, source_table: str) -> DataFrame:
    """Both severities in one pass, with run ids, the rule set and the run time."""
    both = F.concat(
        F.transform(F.coalesce("dq_errors", F.array().cast(ISSUES)), lambda x: F.struct(F.lit("error").alias("t"), x.alias("i"))),
        F.transform(F.coalesce("dq_warnings", F.array().cast(ISSUES)), lambda x: F.struct(F.lit("warn").alias("t"), x.alias("i"))),
    )
    counts = (
        annotated.select(_corr(annotated, ctx).alias("correlation_id"), F.explode(both).alias("e"))
        .groupBy("correlation_id", F.col("e.t").alias("quality_check_type"),
                 F.col("e.i.name").alias("Name"), F.col("e.i.message").alias("Message"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(
        "correlation_id", "quality_check_type", "Name", "Message", "count",
        F.lit(source_table).alias("source_table_path"),
        F.lit(ctx.job_id).alias("job_id"),
        F.lit(ctx.run_id).alias("run_id"),
        rules_variant(rules).alias("checks_yml"),
        ctx.ts().alias("processed_time"),
    )
