"""Turns documents into fill-in-the-middle training examples, and back.

A text is cut at two random places into prefix, middle and suffix, and the middle is moved
to the end, behind markers. Cuts fall between units: a word of ASCII letters, or any other
single character. A skip list over the units leads from a cut's rank to its place in the
text: each link of a lane carries how many units and how many characters it passes, so a
descent through the lanes adds up both and looks at a few links per lane, however long the
text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import ship_library
from strata.llm.texts import slices, utf8
from strata.plans.common import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the lane above passes.
SPAN = 16
#: Of 100 documents, those that stay as they are; of 100 others, those whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


class SkipList:
    """Units in text order, with express lanes for finding one by its rank."""

    def __init__(self, characters: np.ndarray):
        units = np.ones(len(characters), np.int64)
        self.lanes = [(units, characters)]
        while len(units) > SPAN:
            first = np.arange(0, len(units), SPAN)
            units, characters = np.add.reduceat(units, first), np.add.reduceat(characters, first)
            self.lanes.append((units, characters))

    def characters_before(self, rank: int) -> int:
        """Characters of the first ``rank`` units."""
        passed = link = 0
        for units, characters in reversed(self.lanes):
            link *= SPAN
            while link < len(units) and units[link] <= rank:
                rank -= int(units[link])
                passed += int(characters[link])
                link += 1
        return passed


def unit_widths(texts: pa.Array) -> list[np.ndarray]:
    """The characters of each unit, for every text."""
    data, starts = utf8(texts)
    leads = (data & 0xC0) != 0x80
    lower = data[leads] | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z")) & (data[leads] < 0x80)
    first = np.append(0, np.cumsum(leads))[starts]
    begins = np.ones(len(letter) + 1, bool)
    begins[1:-1] = ~(letter[1:] & letter[:-1])
    begins[first] = True  # a word ends with its text
    at = np.flatnonzero(begins)
    cuts = np.searchsorted(at, first)
    widths = np.diff(at)
    return [widths[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def rearrange(text: str, widths: np.ndarray, draws: tuple[int, int, int, int]) -> tuple[str, int | None, int | None, str]:
    """``form, characters of the prefix, characters of the middle, output`` of one text."""
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - PLAIN_PERCENT:
        return "plain", None, None, text
    units = SkipList(widths)
    a, b = sorted(units.characters_before(draw % (len(widths) + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < SUFFIX_FIRST_PERCENT:
        return "spm", a, b - a, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return "psm", a, b - a, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row of ``docs (doc_id, text)``.

    ``n`` counts the units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain``: empty and null texts, texts that hold a marker and a share of the others are
    left as they are, without cuts. The draws follow from ``seed`` and ``doc_id``, so equal ids
    are cut at equal ranks and a repeated task gives equal rows; a null id draws as an empty one.
    """
    ship_library(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    rows = docs.select("doc_id", *draws, "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(5), "").cast(pa.large_string())
            for first, n in slices(texts):
                part = texts.slice(first, n)
                widths = unit_widths(part)
                drawn = zip(*(batch.column(k).slice(first, n).to_pylist() for k in range(1, 5)))
                made = list(zip(*map(rearrange, part.to_pylist(), widths, drawn)))
                columns = [pa.array(list(c), t) for c, t in zip(made, (pa.string(), pa.int64(), pa.int64(), pa.string()))]
                units = pa.array([len(w) for w in widths], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), units, *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    part = F.split(output, "<[PSM]>")  # before the first marker, and behind each of the three
    return (F.when(form == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2))))
            .when(form == "spm", F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1))))
            .otherwise(output))


def document_examples(spark: SparkSession, tables: str) -> DataFrame:
    """The form and cuts of every document, with digests of the example and of the text
    restored from it."""
    made = fill_in_middle(read_table(spark, tables, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
