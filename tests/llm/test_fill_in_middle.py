"""Fill-in-the-middle examples against a plain version, on made-up rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa

from strata.llm import fill_in_middle as fim

TEXTS = [(1, "Two words, then 3 numbers."), (2, None), (3, ""), (4, "é" * 40 + " naïve😀 text"), (5, "holds <S> already"), (6, "a<" * 30),
         (6, "a<" * 30), (7, "oneword"), (None, "no id here, though"), (8, "long text. " * 30_000)] + [(k, f"row {k} of some more\nrows") for k in range(20, 120)]


def expected(doc_id, text):
    text, key = text or "", "1:" + ("" if doc_id is None else str(doc_id))
    draws = [int(hashlib.sha256(key.encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_version_and_can_be_restored(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS], "doc_id long, text string, output string, draw_0 int")
    made = fim.fill_in_middle(docs)
    rows = made.withColumn("text", fim.restored(made["output"], made["form"])).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted((expected(*t) for t in TEXTS), key=str)
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted(((i, t or "") for i, t in TEXTS), key=str)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_skip_list_finds_every_rank():
    for n in (0, 1, 16, 17, 5_000):
        widths = np.random.default_rng(n).integers(1, 9, n)
        units, sums = fim.SkipList(widths), np.append(0, np.cumsum(widths))
        assert [units.characters_before(r) for r in range(n + 1)] == sums.tolist()


def test_units_end_with_their_text():
    texts = pa.array(["ab", "", "cd é", "ef"], pa.large_string())
    assert [w.tolist() for w in fim.unit_widths(texts)] == [[2], [], [2, 1, 1], [2]]
