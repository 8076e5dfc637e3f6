"""Masking of sensitive columns, applied before any write.

A rule is ``{column, rule, ...}`` with rule one of ``keep_last`` (strip spaces and
dashes, then star all but the last ``n`` characters), ``hash`` (SHA-256 hex),
``nullify`` and ``chars`` (Spark's ``mask``: letters and digits to placeholders).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.columns import q


def keep_last(c: Column, n: int = 4, strip: str = r"[ \-]") -> Column:
    s = F.regexp_replace(c, strip, "") if strip else c
    return F.when(F.length(s) > n, F.concat(F.repeat(F.lit("*"), F.length(s) - n), F.substring(s, -n, n))).otherwise(s)


def mask_expr(c: Column, rule: Mapping) -> Column:
    kind = rule.get("rule", "keep_last")
    if kind == "keep_last":
        return keep_last(c, int(rule.get("n", 4)))
    if kind == "hash":
        return F.sha2(c.cast("string"), 256)
    if kind == "nullify":
        return F.lit(None).cast("string")
    if kind == "chars":
        return F.mask(c.cast("string"))
    raise ValueError(f"unknown masking rule {kind!r}")


def mask_columns(df: DataFrame, rules: Sequence[Mapping]) -> DataFrame:
    """Masks each rule's column where present; other columns pass unchanged."""
    by_col = {r["column"]: r for r in rules or [] if r.get("column") in df.columns}
    if not by_col:
        return df
    return df.select(*[
        (mask_expr(q(c), by_col[c]) if c in by_col else q(c)).alias(c) for c in df.columns
    ])


# The rule the card feeds use: only the last four characters of a card number stay.
CARD_NUMBER_MASK = [{"column": "card_number", "rule": "keep_last", "n": 4}]
