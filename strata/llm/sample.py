"""Bounded samples of labelled rows for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


#: Rows that each label of a sample gets before the rest is dealt out evenly.
LEAST_ROWS = 50


def some_rows_of_each(rows: DataFrame, key: str, label: str, n: int) -> DataFrame:
    """At most ``n`` rows as in ``some_rows``, with every value of ``label``: a rare one gives
    up to ``LEAST_ROWS``, or fewer where there are very many labels."""
    counts = rows.groupBy(label).count().collect()  # one row per label
    least = min(LEAST_ROWS, 0.95 * n / 2 / max(len(counts), 1))
    even = (0.95 * n - least * len(counts)) / max(sum(r[1] for r in counts), 1)
    shares = rows.sparkSession.createDataFrame([(r[0], min(1.0, even + least / r[1])) for r in counts], f"`{label}` string, share double")
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000))
    return rows.join(F.broadcast(shares), label).filter(place < F.col("share") * 1_000_000).drop("share").limit(n)


def some_rows(rows: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows, spread evenly over the values of ``key``: the same ones each time
    unless single keys repeat very often."""
    share = min(1.0, 0.95 * n / max(rows.count(), 1))
    return rows.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)).limit(n)
