"""Text operators on empty tables and tables whose columns bear the names that they use inside,
and near duplicates against brute force. All texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from strata.llm import decontaminate, jaccard_join, language, packing, quality, secret_scan, token_count

CLASHING = ["row_key", "kept", "text_before", "whole_text", "quality_score", "found", "near", "Row_Key_"]


@pytest.fixture(scope="module")
def clashing(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join("x" + "".join("abcdefghij"[int(d)] for d in str(k)) for k in rng.integers(0, 500, 60)) for _ in range(6)]
    rows = [(i, t, *range(len(CLASHING))) for i, t in enumerate([*texts, texts[0], None, "Yes it is"])] + [(6, texts[0], *range(len(CLASHING)))]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{c}` int" for c in CLASHING))


def test_stages_keep_clashing_columns(spark, clashing):
    items = spark.createDataFrame([(1, "Yes"), (2, clashing.filter("doc_id = 3").first().text), (3, None)], "item_id long, text string")
    network = quality.train(["a", "b"], np.array([1.0, 1.0]))
    stages = {
        "quality": (lambda d: quality.keep_good(d, network), 10), "near duplicates": (jaccard_join.keep_one, 8),
        "decontamination": (lambda d: decontaminate.remove_contaminated(d, items), 9), "secrets": (secret_scan.redact_secrets, 10)}
    for name, (stage, n) in stages.items():
        out = stage(clashing)
        assert out.columns == clashing.columns, name
        rows = out.collect()
        assert len(rows) == n and {tuple(r)[2:] for r in rows} == {tuple(range(len(CLASHING)))}, name
        assert stage(clashing.limit(0)).count() == 0, name


def test_languages_of_and_from_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    for train in (docs, docs.limit(0)):
        model = language.fit(train)
        assert {(r.lang_pred, r.score) for r in language.languages(docs, model).collect()} == {("und", 0.0)}
    assert language.languages(docs.limit(0), model).count() == 0


def test_counts_and_packing_of_an_empty_table(clashing):
    assert token_count.token_counts(clashing.limit(0)).count() == 0 and packing.pack(clashing.limit(0)).count() == 0


def test_near_duplicates_against_brute_force(spark):
    rng = np.random.default_rng(5)
    word = lambda: f"v{rng.integers(3_000)}"
    texts = []
    for _ in range(40):
        base = [word() for _ in range(int(rng.integers(20, 150)))]
        for _ in range(int(rng.integers(1, 9))):
            copy = list(base)
            for at in rng.integers(0, len(base), int(rng.integers(0, 4))):
                copy[at] = word()
            texts.append(" ".join(copy))
    core = [word() for _ in range(200)]  # one large group of near copies, each of its own
    texts += [" ".join([*core[:k], word(), *core[k:]]) for k in range(0, 200, 2)]
    grams = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (re.findall(r"\w+", t) for t in texts)]
    close = np.array([[len(a & b) / len(a | b) >= 0.8 for b in grams] for a in grams])
    group = np.arange(len(texts))
    while True:
        least = np.where(close, group[None, :], len(texts)).min(axis=1)
        if (least == group).all():
            break
        group = least
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_documents(docs).collect()}
    want = {i: (int(group[i]), int(close[i].sum()) - 1) for i in range(len(texts))}
    found, due = sum(got[i][1] for i in got), sum(want[i][1] for i in want)
    assert due > 9_000 and 0.99 * due <= found <= due
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)
