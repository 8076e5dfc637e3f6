"""Aggregation, deduplication and union.

Deduplication by key picks the winning row with a ``max`` over a struct of sort keys and
the row, a hash aggregate with map-side partial aggregation. A hot key is therefore
combined inside every task before the shuffle instead of being sorted in one task, as a
``row_number`` window would do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.columns import q

#: Words of the bitmap of repeated keys; a broadcast table of them has no more rows than this.
KEY_WORDS = 1 << 22


def group_aggregate(
    df: DataFrame,
    group_by: Sequence[str] | None,
    metrics: Sequence[Mapping[str, str]] | None,
    global_total: bool = False,
) -> DataFrame:
    """Named SQL aggregates per group (any Spark aggregate, DISTINCT and FILTER included).

    Metrics without a name or expression are skipped. With no groups or no metrics the
    input is returned unaggregated, unless ``global_total`` asks for a grand total.
    """
    aggs = [F.expr(m["expr"]).alias(m["name"]) for m in metrics or [] if m.get("name") and m.get("expr")]
    keys = [q(c) for c in group_by or []]
    if not aggs or (not keys and not global_total):
        return df
    return df.groupBy(*keys).agg(*aggs)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Removes exact duplicate rows (NULL equals NULL)."""
    return df.dropDuplicates()


def part_repeats(df: DataFrame, keys: Sequence[Column], within: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``keys`` may occur again in ``df``, rows whose keys surely don't), both unshuffled.

    Only hashes of keys are counted over all rows. Those that repeat set a bit each in a bitmap of
    fixed size, which tells the rows apart. Rows outside ``within`` are neither counted nor sought.
    ``df`` is read three times, so its rows must be the same each time.
    """
    code = F.xxhash64(*keys) if within is None else F.when(within, F.xxhash64(*keys))
    word, bit = F.pmod(code, F.lit(KEY_WORDS)), F.shiftrightunsigned(code, 58).cast("int")
    repeated = df.select(code.alias("__code")).filter("__code IS NOT NULL").groupBy("__code").count().filter("count > 1")
    bits = F.broadcast(repeated.selectExpr(f"pmod(__code, {KEY_WORDS}) AS __word", "shiftleft(1L, int(shiftrightunsigned(__code, 58))) AS __bits")
                       .groupBy("__word").agg(F.bit_or("__bits").alias("__bits")))
    held = (word == bits["__word"]) & (F.getbit(bits["__bits"], bit) == 1)
    return df.join(bits, held, "left_semi"), df.join(bits, held, "left_anti")


def dedup_stored_rows(df: DataFrame) -> DataFrame:
    """``dedup_rows`` for rows read from tables or files: only those that may have a copy are shuffled."""
    near, single = part_repeats(df, [q(c) for c in df.columns])
    return near.dropDuplicates().unionByName(single)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None,
                 pick: str = "max") -> DataFrame:
    """One row per key.

    Without ``order_by`` an arbitrary row is kept. With it, the row whose sort keys are
    greatest (``pick="max"``) or least (``pick="min"``) wins, comparing field by field
    with NULL lowest; remaining ties fall to the greatest (least) whole row.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    rest = [c for c in df.columns if c not in keys]  # equal in all rows of a group, the keys travel once
    sort_fields = [o.alias(f"__o{i}") for i, o in enumerate(order_by)]
    packed = F.struct(*sort_fields, *[q(c).alias(f"__r{i}") for i, c in enumerate(rest)])
    agg = F.max if pick == "max" else F.min
    best = df.groupBy(*[q(k) for k in keys]).agg(agg(packed).alias("__best"))
    kept = {c: F.col(f"__best.__r{i}").alias(c) for i, c in enumerate(rest)}
    return best.select(*[kept.get(c, q(c)) for c in df.columns])


def dedup_count(df: DataFrame, group: Column | str | None = None, name: str = "group") -> DataFrame:
    """Rows before and after exact deduplication and those removed, optionally per group.

    Counting distinct rows is a two-level aggregate: distinct rows with their count, then
    totals, both combined map-side.
    """
    g = [q(group).alias(name) if isinstance(group, str) else group.alias(name)] if group is not None else []
    distinct = df.select(*g, *[q(c) for c in df.columns]).groupBy(*([name] if g else []), *[q(c) for c in df.columns]).count()
    keys = [name] if g else []
    return distinct.groupBy(*keys).agg(
        F.sum("count").cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def union_by_name(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Bag union matched on column name; columns a side lacks are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)
