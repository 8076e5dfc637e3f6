"""Secrets in text, found through a trigram index.

Each rule's regular expression gives a Boolean query over trigrams (three bytes, lower
case) that every match must contain: all clauses hold, and a clause holds if all trigrams
of one of its alternatives are there. A task indexes its texts slice by slice, intersects
the posting lists a rule asks for, and runs the expression on the remaining candidates. A
rule without mandatory trigrams, such as a run of hex digits, scans every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import map_texts, unused_name, utf8
from strata.plans.common import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``least`` is the length its match, or its ``group``, must reach."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[set[frozenset[bytes]]]:
    """Clauses of alternatives of trigrams that any match of ``pattern`` contains; empty if
    the pattern has no mandatory trigram."""
    return _clauses(_parser.parse(pattern))[1]


def _clauses(items) -> tuple[set[str] | None, list[set[frozenset[bytes]]]]:
    """All strings that ``items`` match, or None if there are too many; and their clauses."""
    exact, clauses, whole = {""}, [], True

    def end_run() -> None:
        nonlocal exact, whole
        grams = {frozenset(b[i : i + 3] for i in range(len(b) - 2)) for b in (s.lower().encode() for s in exact)}
        if frozenset() not in grams:
            clauses.append({g for g in grams if not any(h < g for h in grams)})
        exact, whole = {""}, False

    for op, arg in items:
        more, goes_on = _strings(op, arg, clauses)
        if more is None:
            end_run()
            continue
        exact = {a + b for a, b in product(exact, more)}
        if not goes_on or len(exact) > _MOST_STRINGS:
            end_run()
    strings = exact if whole else None
    if exact != {""}:
        end_run()
    return strings, clauses


def _strings(op, arg, clauses: list) -> tuple[set[str] | None, bool]:
    """Strings that one parsed item can match (None: unknown), and whether what follows the
    item stands right after them."""
    name = str(op)
    if name == "LITERAL":
        return {chr(arg)}, True
    if name == "AT":
        return {""}, True
    if name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
        return {chr(c) for _, c in arg}, True
    if name == "SUBPATTERN":
        strings, own = _clauses(arg[3])
        if strings is None:
            clauses += own
        return strings, True
    if name == "BRANCH":
        found = [_clauses(a) for a in arg[1]]
        if all(s is not None for s, _ in found):
            return set().union(*(s for s, _ in found)), True
        if all(own for _, own in found):
            clauses.append(set().union(*(own[0] for _, own in found)))
        return None, False
    if name == "MAX_REPEAT":
        least, most, inner = arg
        strings, own = _clauses(inner)
        if strings is None:
            if least:
                clauses += own
            return None, False
        if most == 1:
            return strings | {""}, True
        return (strings, False) if least else (None, False)
    return None, False


class TrigramIndex:
    """Posting lists of the trigrams that some rule asks for."""

    def __init__(self, rules):
        self.queries = [trigram_query(r.pattern) for r in rules]
        self.grams = sorted({t for q in self.queries for clause in q for alternative in clause for t in alternative})
        self.number = np.zeros(1 << 24, np.uint8 if len(self.grams) < 255 else np.uint16)
        for i, g in enumerate(self.grams, 1):
            self.number[int.from_bytes(g, "big")] = i
        self.lower = np.arange(256, dtype=np.int32)
        self.lower[65:91] += 32

    def candidates(self, texts: pa.Array) -> list[np.ndarray]:
        """For each rule, the texts that satisfy its query."""
        data, starts = utf8(texts)
        low, everything = self.lower[data], np.arange(len(texts))
        if len(data) < 3:
            return [everything[:0] if q else everything for q in self.queries]
        found = self.number[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
        at = np.flatnonzero(found)
        text = np.searchsorted(starts, at, "right") - 1
        inside = at + 2 < starts[text + 1]
        gram, text = found[at[inside]], text[inside]
        postings = {g: np.unique(text[gram == i]) for i, g in enumerate(self.grams, 1)}
        out = []
        for query in self.queries:
            left = everything
            for clause in query:
                either = [everything[:0]]
                for alternative in clause:
                    both = left
                    for g in alternative:
                        both = np.intersect1d(both, postings[g], assume_unique=True)
                    either.append(both)
                left = np.unique(np.concatenate(either))
            out.append(left)
        return out


def finder(rules=RULES) -> Callable[[pa.Array], list[list[tuple[int, int, int]]]]:
    """A function from texts to each text's spans ``(start, rule number, end)``, sorted."""
    index, compiled = TrigramIndex(rules), [re.compile(r.pattern, r.flags) for r in rules]

    def find(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        plain = texts.to_pylist()
        spans: list[list[tuple[int, int, int]]] = [[] for _ in plain]
        for k, (rule, pattern, rows) in enumerate(zip(rules, compiled, index.candidates(texts))):
            for i in rows:
                spans[i] += [(m.start(), k, m.end()) for m in pattern.finditer(plain[i]) if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [sorted(s) for s in spans]

    return find


def secret_spans(docs: DataFrame, rules=RULES) -> DataFrame:
    """``doc_id`` and ``found``, an array of ``(kind, begins, ends)``, for every row of ``docs``.

    Positions are code points, the end exclusive; matches of one kind don't overlap. Null
    and empty texts have no secrets.
    """

    def start():
        find = finder(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("begins", pa.int64()), ("ends", pa.int64())]))
        return lambda texts: [pa.array([[{"kind": rules[k].kind, "begins": a, "ends": b} for a, k, b in s] for s in find(texts)], kind)]

    return map_texts(docs, ["doc_id"], "found array<struct<kind: string, begins: bigint, ends: bigint>>", start)


def redact_secrets(docs: DataFrame, mark: str = "[secret]", rules=RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``mark`` and ``n_chars``, if there, brought up
    to date. All rows stay; a text without secrets, or a null one, stays as it is."""

    def hide(text: str, spans: list) -> str:
        if not spans:
            return text
        parts, done = [], 0
        for a, _, b in spans:
            if b > done:
                parts += [text[done:a], mark] if a >= done else []
                done = b
        return "".join([*parts, text[done:]])

    def start():
        find = finder(rules)

        def redact(texts: pa.Array) -> list:
            found = find(texts)
            return [pa.array([hide(t, s) for t, s in zip(texts.to_pylist(), found)], pa.string()), pa.array([bool(s) for s in found])]

        return redact

    # Tasks hold each text once: two flags tell which were null, and which have changed.
    kept, null, changed = [c for c in docs.columns if c != "text"], unused_name(docs, "was_null"), unused_name(docs, "redacted")
    flagged = docs.select(*kept, F.col("text").isNull().alias(null), "text")
    out = map_texts(flagged, [*kept, null], f"text string, {changed} boolean", start).withColumn("text", F.when(~F.col(null), F.col("text")))
    if "n_chars" in kept:
        out = out.withColumn("n_chars", F.when(F.col(changed), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts per base kind, a digest of the base spans and all spans, for every document."""

    def start():
        find = finder()

        def report(texts: pa.Array) -> list:
            rows = []
            for spans in find(texts):
                base = [k for _, k, _ in spans if k < len(BASE_KINDS)]
                listed = [(f"{RULES[k].kind}:{a}:{b}", k) for a, k, b in spans]
                digest = hashlib.sha256(",".join(s for s, k in listed if k < len(BASE_KINDS)).encode()).hexdigest()
                rows.append([*(base.count(i) for i in range(len(BASE_KINDS))), digest, ",".join(s for s, _ in listed)])
            return [list(c) for c in zip(*rows)]

        return report

    return map_texts(read_table(spark, tables, "documents"), ["doc_id"], "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", start)
