"""Merge and change computation as DataFrame plans.

``merge_frames`` computes the table that a ``MERGE INTO`` would leave, from a target and
a source DataFrame and a SQL condition over the aliases ``tgt`` and ``src``. It is one
full outer join with presence flags, so keys may be NULL (NULL never matches under ``=``)
and a condition with an equality conjunct plus further predicates still plans as a
sort-merge join on the equality. Writing the result is the sink's job
(``strata.sinks.tables.Warehouse.replace``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.columns import q

ALL = "*"


class MergeCardinalityError(ValueError):
    """Two source rows would update the same target row."""


def _expr_map(m: Mapping[str, str] | str | None, columns: Sequence[str], src_columns: Sequence[str]) -> dict[str, Column]:
    if m is None:
        return {}
    if m == ALL:
        return {c: F.col(f"src.`{c}`") for c in columns if c in src_columns}
    return {c: F.expr(e) for c, e in m.items()}


def key_condition(keys: Sequence[str]) -> str:
    return " AND ".join(f"tgt.`{k}` = src.`{k}`" for k in keys)


def check_single_match_by_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Fails when a key has two or more source rows and at least one target row."""
    dup = source.groupBy(*[q(k) for k in keys]).count().filter("count > 1").drop("count")
    hit = dup.join(target.select(*[q(k) for k in keys]), list(keys), "left_semi")
    if not hit.isEmpty():
        raise MergeCardinalityError(f"several source rows match one target row on {list(keys)}")


def check_single_match(target: DataFrame, source: DataFrame, condition: str) -> None:
    """General form: fails when a target row has two or more matches. Only a row number and the
    columns of the condition are shuffled for it."""
    numbered = target.withColumn("__n", F.monotonically_increasing_id()).alias("tgt")
    matches = numbered.join(source.alias("src"), F.expr(condition)).groupBy("tgt.__n").count()
    if not matches.filter("count > 1").isEmpty():
        raise MergeCardinalityError("several source rows match one target row")


def inserted_rows(target: DataFrame, source: DataFrame, condition: str, insert: Mapping[str, str] | str) -> DataFrame:
    """The rows that a merge adds for source rows without a match."""
    ins = _expr_map(insert, target.columns, source.columns)
    unmatched = source.alias("src").join(target.alias("tgt"), F.expr(condition), "left_anti")
    return unmatched.select(*[ins.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in target.schema.fields])


def merge_frames(
    target: DataFrame,
    source: DataFrame,
    condition: str,
    update: Mapping[str, str] | str | None = None,
    insert: Mapping[str, str] | str | None = None,
    update_condition: str | None = None,
    keys: Sequence[str] | None = None,
    check: bool = True,
) -> DataFrame:
    """The target after ``MERGE INTO tgt USING src ON condition``.

    ``update`` maps target columns to expressions for matched rows (``"*"``: all source
    columns), only where ``update_condition`` holds if given. ``insert`` maps columns of
    new rows for unmatched source rows (``"*"``: all), unlisted columns NULL. Unmatched
    target rows stay. There is no delete clause. With ``keys`` the condition's equality
    keys are known and the cardinality check is one aggregate of the source.
    """
    cols = list(target.columns)
    types = {f.name: f.dataType for f in target.schema.fields}
    ins = _expr_map(insert, cols, source.columns)
    if not update:
        if not insert:
            return target
        return target.unionByName(inserted_rows(target, source, condition, insert))
    t = target.withColumn("__t", F.lit(True)).alias("tgt")
    s = source.withColumn("__s", F.lit(True)).alias("src")
    joined = t.join(s, F.expr(condition), "full_outer")
    has_t, has_s = F.col("tgt.__t").isNotNull(), F.col("src.__s").isNotNull()
    matched = has_t & has_s
    if check:
        if keys:
            check_single_match_by_keys(target, source, keys)
        else:
            check_single_match(target, source, condition)
    upd = _expr_map(update, cols, source.columns)
    do_update = (matched & F.coalesce(F.expr(update_condition), F.lit(False))) if update_condition else matched
    out = []
    for c in cols:
        keep = F.col(f"tgt.`{c}`")
        changed = F.when(do_update, upd[c].cast(types[c])).otherwise(keep) if c in upd else keep
        new = ins.get(c, F.lit(None)).cast(types[c])
        out.append(F.when(has_t, changed).otherwise(new).alias(c))
    return joined.filter(has_t | (F.lit(bool(insert)) & has_s)).select(*out)


def upsert_by_keys(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update-all and insert-all on equal keys; a missing target is the source."""
    if target is None:
        return source
    return merge_frames(target, source, key_condition(keys), update=ALL, insert=ALL, keys=keys)


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], compare: Sequence[str] | None = None) -> DataFrame:
    """Keyed diff of two snapshots: insert (only after), delete (only before) and update
    (both, some compared column differs, NULL equal to NULL). Carries ``<c>_before`` and
    ``<c>_after`` for every compared column."""
    compare = list(compare) if compare is not None else [c for c in before.columns if c not in keys]
    b = before.select(*[q(k) for k in keys], *[q(c).alias(f"{c}_before") for c in compare], F.lit(True).alias("__b"))
    a = after.select(*[q(k) for k in keys], *[q(c).alias(f"{c}_after") for c in compare], F.lit(True).alias("__a"))
    j = b.join(a, list(keys), "full_outer")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    kind = (
        F.when(F.col("__b").isNull(), "insert")
        .when(F.col("__a").isNull(), "delete")
        .when(differs, "update")
    )
    return j.withColumn("change_type", kind).filter(F.col("change_type").isNotNull()).drop("__b", "__a")
