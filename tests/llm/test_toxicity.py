"""Toxicity scores on made-up texts; the insults are invented words."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import toxicity

PLAIN = ["river", "stone", "garden", "window", "letter", "morning", "table", "silver", "market", "candle", "harbour", "meadow"]


def text(rng, *insults):
    words = list(rng.choice(PLAIN, 40)) + [str(rng.integers(1e9))]
    for insult in insults:
        words.insert(int(rng.integers(40)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def lexicon():
    rng = np.random.default_rng(1)
    toxic = [text(rng, *rng.choice(["grubblewit", "snortface", "zilkian" + str(rng.integers(99))], 2)) for _ in range(60)]
    return toxicity.learn(toxic + [text(rng) for _ in range(400)], np.array([1] * 60 + [0] * 400))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distances():
    terms = ["trundle\0", "tram\0", "sprocket\0", "windowsill\0", "stone"]
    automaton, rng = toxicity.Automaton(terms), np.random.default_rng(2)
    for _ in range(3_000):
        word = list(str(rng.choice(["trundle", "tram", "sprocket", "windowsill", "stones", "storm"])))
        for _ in range(rng.integers(4)):
            at = int(rng.integers(len(word) + 1))
            word[at : at + int(rng.integers(2))] = list("etxw"[: rng.integers(2)])
        word = "".join(word)
        want = {}
        for k, term in enumerate(terms):
            whole = term.endswith("\0")
            n = min(edits(word[:end], term.rstrip("\0")) for end in ([len(word)] if whole else range(len(word) + 1)))
            if n <= toxicity.edits_allowed(term):
                want[k] = n
        assert automaton.terms_in(word) == want, word


def test_learned_terms_misspellings_and_quotations(lexicon):
    terms = {t.rstrip("\0") for t in lexicon.terms}
    assert {"grubblewit", "snortface", "zilkian"} <= terms
    automaton = toxicity.Automaton(lexicon.terms)
    score = lambda t: lexicon.score(automaton, t)
    assert score("You grubblewit!") > 0.9 and score("you Grublewit, garden stone") >= toxicity.THRESHOLD
    assert score("She wrote \"you grubblewit\" and left") < toxicity.THRESHOLD < score("\"grubblewit\", he shouted at the river")
    assert score("garden stone river") < 0.05 and score("") < 0.05


def test_scores_of_odd_rows(spark, lexicon):
    rows = [(1, None), (2, ""), (3, "snortface " + "river " * 200_000), (4, "snortface"), (4, "snortface"), (None, "river")]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in rows], "doc_id long, text string, score double")
    got = {(r.doc_id, r.score >= toxicity.THRESHOLD) for r in toxicity.toxicity_scores(docs, lexicon).collect()}
    assert got == {(1, False), (2, False), (3, True), (4, True), (None, False)}
    assert toxicity.toxicity_scores(docs.limit(0), lexicon).count() == 0


def test_held_out_documents_and_empty_tables(spark):
    rng = np.random.default_rng(4)
    rows = [(k, text(rng, "snortface") if k % 5 == 0 else text(rng), int(k % 5 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    held_out = docs.filter(toxicity.fold("doc_id", toxicity.FOLDS) == toxicity.HELD_OUT)
    scored = toxicity.toxicity_scores(held_out, lexicon).join(docs, "doc_id").collect()
    assert len(scored) > 100 and all((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)
    none = toxicity.fit(docs.drop("toxic").limit(0), docs.select("doc_id", "toxic").limit(0))
    assert toxicity.toxicity_scores(docs, none).agg({"score": "max"}).first()[0] < toxicity.THRESHOLD
