"""Benchmark questions in documents, re-worded with other numbers, names or units included.

Both sides are brought to templates: numbers, names (capitalised words inside a sentence)
and units become placeholders of their type. Windows of template words are joined by hash.
A document repeats an item if it holds enough of the item's windows in the same order and
near each other, with few words put in or left out between them.
Windows with other values count if the slots are consistent: wherever the item repeats a
value, the document repeats the value that it has in its place. Windows with the item's own
values always count. Windows that are mostly slots, and items shorter than a window, say too
little as templates: they are found word for word, by the hash of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import materialize
from strata.llm.shingles import runs
from strata.llm.texts import map_texts, split_by_keys, unused_name, utf8
from strata.plans.common import read_table

WINDOW = 5
#: A document holds an item if it has this share of its windows, or a passage of this many words.
LEAST_SHARE = 0.5
PASSAGE_WORDS = 13
#: Words that may be put in or left out at one place of an item.
GAP_WORDS = 25
#: Text that is cut into windows at once: each byte takes about a hundred while it is.
SLICE_BYTES = 1 << 20
#: Slots of a filter that tells most document windows from the items' ones.
FILTER_BITS = 24

UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg lb lbs oz ml l mph kmh s sec secs second seconds min mins minute minutes h hr hrs hour "
    "hours day days week weeks month months year years meter meters metre metres kilometer kilometers kilometre kilometres "
    "mile miles foot feet inch inches gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres "
    "dollar dollars cent cents euro euros percent degrees".split())
_NUMBER, _UNIT, _NAME = np.array([1, 2, 3], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_CAPITAL = (_BYTES >= 65) & (_BYTES < 91)
_LETTER = _CAPITAL | (_BYTES >= 97) & (_BYTES < 123) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".!?\n"))
_LOWER = np.where(_CAPITAL, _BYTES + 32, _BYTES).astype(np.uint64)


def _word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the lower-case bytes of each word: differences of one running polynomial,
    shifted back to the word's start."""
    if not len(data):
        return np.zeros(0, np.uint64)
    powers = lambda x: np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) - 1, x, np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LOWER[data] * powers(_BASE))])
    found = (sums[ends] - sums[begins]) * powers(_INVERSE)[begins]
    found ^= found >> np.uint64(32)
    return found * np.uint64(_BASE) | np.uint64(7)


def _hashes_of(words: list[str]) -> np.ndarray:
    text = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.flatnonzero(np.append(text, 32) == 32)
    return _word_hashes(text, np.append(0, ends[:-1] + 1), ends)


_UNIT_HASHES = np.sort(_hashes_of(sorted(UNITS)))


def template_windows(data: np.ndarray, starts: np.ndarray, known: np.ndarray | None = None, short: list[int] | None = None, size: int = WINDOW):
    """``text, at, hash, slots`` of every window of ``size`` words in texts given as flat UTF-8
    bytes: the text's number, the window's first word, its hash and the values in its slots
    (0 for a plain word). Then, for each text, its words and the windows to expect in a copy.

    A window with slots comes by its template, unless it is mostly slots, and by its own
    words, without slots. So do runs of the lengths in ``short``; if that is None, each text
    under ``size`` words as a whole. ``known`` tells which hashes are wanted.

    Words are runs of ASCII digits or letters and of all non-ASCII bytes.
    """
    running = lambda table: np.concatenate([[0], np.cumsum(table[data])])
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = edge[0] = edge[-1] = True
    for kind in (_DIGIT, _LETTER):
        inside = np.concatenate([[False], kind[data], [False]])
        edge |= inside[1:] != inside[:-1]
    cuts = np.flatnonzero(edge)
    begins, ends = cuts[:-1], cuts[1:]
    words = (_DIGIT | _LETTER)[data[begins]]
    begins, ends = begins[words], ends[words]
    text = np.searchsorted(starts, begins, "right") - 1
    code = _word_hashes(data, begins, ends)
    # A capital after a full stop, or at a text's start, tells nothing: the word is a plain one.
    stops = running(_STOP)[begins]
    goes_on = np.zeros(len(begins), bool)
    goes_on[1:] = (stops[1:] == stops[:-1]) & (text[1:] == text[:-1])
    first = data[begins]
    place = np.searchsorted(_UNIT_HASHES, code) % len(_UNIT_HASHES)
    template = code.copy()
    template[_CAPITAL[first] & goes_on] = _NAME
    template[_UNIT_HASHES[place] == code] = _UNIT
    template[_DIGIT[first]] = _NUMBER
    values = np.where(template == code, np.uint64(0), code)
    filled = np.concatenate([[0], np.cumsum(values != 0)])
    filled = filled[size:] - filled[:-size]
    n_words = np.bincount(text, minlength=len(starts) - 1)
    inside = lambda n: text[n - 1 :] == text[: max(len(text) - n + 1, 0)]
    by_template = inside(size) & (filled * 2 <= size)
    templates = np.bincount(text[np.flatnonzero(by_template)], minlength=len(starts) - 1)
    kinds = [(template, size, by_template), (code, size, inside(size) & (filled > 0))]
    for n in range(1, size) if short is None else short:
        use = inside(n)
        kinds.append((code, n, use & (n_words[text[: len(use)]] == n) if short is None else use))
    places, hashes, slots = [], [], []
    for codes, n, use in kinds:
        at = np.flatnonzero(use)
        found = runs(codes, n)[at]
        if known is not None:
            wanted = known[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
            at, found = at[wanted], found[wanted]
        places.append(at)
        hashes.append(found)
        slots.append(np.stack([values[at + k] for k in range(size)], axis=1) if codes is template else np.zeros((len(at), size), np.uint64))
    at = np.concatenate(places)
    order = np.argsort(at, kind="stable")
    at = at[order]
    expected = np.where(templates > 0, templates, np.maximum(n_words - size + 1, 1))
    return text[at], at, np.concatenate(hashes)[order], np.concatenate(slots)[order], n_words, expected


_WINDOW_SCHEMA = "windows array<struct<at: bigint, hash: bigint, slots: array<bigint>>>, n_words long, n_windows long"


def _windows(rows: DataFrame, keep: list[str], wanted=None, short: list[int] | None = None) -> DataFrame:
    """One row per window, only those whose hash ``wanted`` (a broadcast filter) knows."""

    def start():
        known = None if wanted is None else np.unpackbits(np.frombuffer(wanted.value, np.uint8)).view(bool)

        def cut(texts: pa.Array) -> list:
            text, at, hashes, slots, n_words, expected = template_windows(*utf8(texts), known, short)
            lists = lambda flat, n: pa.ListArray.from_arrays(pa.array(n, pa.int32()), flat)
            slots = lists(pa.array(slots.ravel().view(np.int64)), np.arange(len(at) + 1) * WINDOW)
            window = pa.StructArray.from_arrays([pa.array(at), pa.array(hashes.view(np.int64)), slots], ["at", "hash", "slots"])
            return [lists(window, np.searchsorted(text, np.arange(len(texts) + 1))), pa.array(n_words, pa.int64()), pa.array(expected, pa.int64())]

        return cut

    found = map_texts(rows, keep, _WINDOW_SCHEMA, start, SLICE_BYTES)
    return found.select(*keep, "n_words", "n_windows", F.inline("windows"))


def longest_chain(places: list) -> tuple[int, bool]:
    """How many of an item's windows a document holds in order, and whether all have the
    item's own values. ``places`` are ``(begins, found, same)``: the word at which the item
    would begin, the windows found there and whether their values are the item's."""
    if len(places) == 1:
        return len(places[0][1]), places[0][2]
    best, chains = (0, True), {}  # by beginning: (word, longest chain up to that word)
    for word, begins, same in sorted((begins + at, begins, same) for begins, found, same in places for at in found):
        longest = (0, True)
        for near in range(begins - GAP_WORDS, begins + GAP_WORDS + 1):
            # Earlier in the document and in the item.
            before = word - max(begins - near, 0)
            longest = max(longest, next((chain for at, chain in reversed(chains.get(near, ())) if at < before), longest))
        here = chains.setdefault(begins, [])
        here.append((word, max((longest[0] + 1, longest[1] and same), here[-1][1] if here else (0, True))))
        best = max(best, here[-1][1])
    return best


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, row_key, item_id, share, passage_words, changed, n_words`` for each document that holds
    an item of ``items (item_id, text)``.

    ``row_key`` is ``xxhash64(doc_id, text)``. ``changed`` tells that some number, name or
    unit differs, ``n_words`` is the item's length. Null and empty texts hold nothing; an item under five words is found
    word for word.
    """
    spark = docs.sparkSession
    wanted = materialize(_windows(items.filter("text IS NOT NULL"), ["item_id"]), "benchmark_windows")
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bits[[r[0] for r in wanted.select(slot).distinct().toLocalIterator()]] = 1  # a fixed number of slots, whatever the items
    known = spark.sparkContext.broadcast(np.packbits(bits).tobytes())
    short = [r[0] for r in wanted.filter(F.col("n_words") < WINDOW).select("n_words").distinct().collect()]
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    ours = _windows(keyed, ["doc_id", "row_key"], known, short).drop("n_words", "n_windows")
    theirs = wanted.select("item_id", "n_words", "n_windows", "hash", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    pairs = F.filter(F.zip_with("item_slots", "slots", lambda a, b: F.struct(a.alias("theirs"), b.alias("ours"))), lambda p: p["theirs"] != 0)
    place = ["doc_id", "row_key", "item_id"]
    in_place = ours.join(theirs, "hash").groupBy(*place, (F.col("at") - F.col("item_at")).alias("begins")).agg(
        F.first("n_words").alias("n_words"), F.first("n_windows").alias("n_windows"), F.collect_set("item_at").alias("found"),
        F.collect_set(F.when(F.forall(pairs, lambda p: p["theirs"] == p["ours"]), F.col("item_at"))).alias("as_is"), F.array_distinct(F.flatten(F.collect_list(pairs))).alias("slots"))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda p: p["theirs"])))
    counted = in_place.withColumn("found", F.when(consistent, F.col("found")).otherwise(F.col("as_is"))).filter(F.size("found") > 0)
    same = ~F.exists("slots", lambda p: p["theirs"] != p["ours"])
    held = counted.groupBy(*place).agg(
        F.first("n_words").alias("n_words"), F.first("n_windows").alias("n_windows"),
        F.least(F.max(F.size("found")) + WINDOW - 1, F.first("n_words")).alias("passage_words"),
        F.collect_list(F.struct("begins", "found", same.alias("same"))).alias("places"))
    # A single common window is a common phrase, unless it is the whole item.
    enough = lambda n: (n / F.col("n_windows") >= LEAST_SHARE) & ((n > 1) | (F.col("n_words") <= WINDOW)) | (F.col("passage_words") >= PASSAGE_WORDS)
    likely = held.filter(enough(F.size(F.array_distinct(F.flatten("places.found")))))
    chained = likely.withColumn("chain", F.udf(lambda found: longest_chain(found), "n int, same boolean")("places")).filter(enough(F.col("chain.n")))
    return chained.select(*place, F.least(F.lit(1.0), F.col("chain.n") / F.col("n_windows")).alias("share"), "passage_words", (~F.col("chain.same")).alias("changed"), "n_words")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged. An item of one word says nothing
    about where a document comes from: no document is dropped for it."""
    key = unused_name(docs, "row_key")
    found = materialize(contaminated(docs, items).filter("n_words > 1").select(F.col("row_key").alias(key)).distinct(), "found")
    near, clean = split_by_keys(docs.withColumn(key, F.xxhash64("doc_id", "text")), key, found)
    return clean.select(*docs.columns).unionByName(near.join(found, key, "left_anti").select(*docs.columns))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    found = contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "item_id", "share", "passage_words", "changed")
