"""Text columns inside tasks: bounded slices of a batch and their flat UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import ship_library

#: Bytes of text that one step inside a task works on; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def map_texts(docs: DataFrame, keep: list[str], schema: str, start: Callable, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``keep`` columns of every row plus columns computed from its whole ``text``.

    ``start()`` runs once per task and returns a function from an Arrow array of texts (a
    null text is empty) to a list of arrays, one per field of ``schema``. Rows keep their
    order and number, so repeated rows stay repeated.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(*keep, "text")
    out = T.StructType(rows.schema.fields[:-1] + T._parse_datatype_string(schema).fields)
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = pc.fill_null(batch.column(len(keep)), "").cast(pa.large_string())
            for first, n in slices(texts, slice_bytes):
                kept = [batch.column(i).slice(first, n) for i in range(len(keep))]
                made = [a if isinstance(a, pa.Array) else pa.array(a) for a in work(texts.slice(first, n))]
                yield pa.RecordBatch.from_arrays(kept + made, names)
        batch = texts = kept = made = None
        pa.default_memory_pool().release_unused()  # Spark keeps the process for later tasks

    return rows.mapInArrow(run, out)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


#: Slots of keys; a broadcast table of them has no more rows than this.
KEY_SLOTS = 1 << 20


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have one of ``keys``, and those that have none for certain.

    Keys are told apart by slots, of which there is a fixed number, so this needs no shuffle of
    the rows however many keys there are. Only the first part has to be joined with ``keys``.
    """
    slot = lambda: F.pmod(F.col(key), F.lit(KEY_SLOTS))
    name = unused_name(rows, "key_slot")
    taken = F.broadcast(keys.select(slot().alias(name)).distinct())
    return tuple(rows.join(taken, slot() == taken[name], how) for how in ("left_semi", "left_anti"))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """``(first row, number of rows)`` of runs of texts that hold about ``limit`` bytes."""
    _, starts = utf8(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(starts, starts[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last - first
        first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a ``large_string`` array without nulls, and where each text starts (one
    more entry marks the end)."""
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[starts[0] : starts[-1]], starts - starts[0]
