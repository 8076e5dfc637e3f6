"""Toxicity of documents from a learned lexicon, misspelled terms included.

1. Terms are learned from labelled documents: word beginnings and whole words that stand in
   many toxic documents and in hardly any other.
2. The terms form a trie. It is intersected with the Levenshtein automaton of each word: one
   walk over a word follows all terms at once, with the edits spent so far. The states met on
   the way are numbered and kept, so that a word costs a table look-up per letter.
3. Each hit is weighed by the words around it. An insult that somebody reports, between
   quotation marks, counts less than one that addresses the reader.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sample import fold, some_rows
from strata.llm.shingles import shingle_set
from strata.llm.texts import map_texts
from strata.plans.common import read_table

FOLDS, HELD_OUT = 4, 2
#: Labelled documents that training looks at, at most.
TRAINING_ROWS = 4_000
THRESHOLD = 0.3
END = "\0"
SHORTEST, LONGEST = 4, 12
#: Clean documents that may hold a term, for each toxic one that does.
IMPURE = 0.15
#: Words and automaton states that a task remembers; beyond it, memory is emptied.
MEMORY = 400_000

_WORD = re.compile(r"\w+")
WINDOW_CHARS = 80
_OPENED = re.compile("[\"“„«][^\"”»]*$")
_CLOSED = re.compile("^[^\"“„«]*[\"”“»]")
#: Words that report what others say, and words that address somebody, in the languages
#: English, German, French and Spanish.
_REPORT = re.compile(
    r"\b(said|says|wrote|called|calls|quoted?|word|sagte|schrieb|nannte|wort|dit|écrit|appelé|mot|dijo|escribió|llamó|palabra)\b", re.I)
_ADDRESS = re.compile(r"\b(you|your|you're|du|dein|ihr|tu|vous|votre|tú|eres|usted)\b", re.I)


def edits_allowed(term: str) -> int:
    """Short terms must be met exactly: too many words are an edit away from them."""
    letters = len(term.rstrip(END))
    return 0 if letters < 5 else 1 if letters < 9 else 2


class Automaton:
    """All words that begin with a term after few edits; a term that ends in ``END`` is a whole
    word. A state maps trie nodes to the least edits with which they are reached."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed, self.term_at = [0], {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                self.allowed[node] = max(self.allowed[node], edits_allowed(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][letter]
            self.allowed[node] = max(self.allowed[node], edits_allowed(term))
            self.term_at[node] = (number, edits_allowed(term))
        self.forget()

    def forget(self) -> None:
        self.states: list[tuple[tuple[int, int], ...]] = []
        self.number: dict[tuple, int] = {}
        self.reached: list[dict[int, int]] = []
        self.moves: dict[tuple[int, str], int] = {}
        self.words: dict[str, dict[int, int]] = {}
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a state, after adding the nodes that are reached by leaving letters out."""
        queue = list(nodes)
        while queue:
            node = queue.pop()
            for letter, child in self.children[node].items():
                spent = nodes[node] + 1
                if letter != END and spent <= self.allowed[child] and spent < nodes.get(child, 99):
                    nodes[child] = spent
                    queue.append(child)
        key = tuple(sorted(nodes.items()))
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
            self.reached.append({self.term_at[n][0]: e for n, e in key if n in self.term_at and e <= self.term_at[n][1]})
        return self.number[key]

    def _move(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, spent in self.states[state]:
            options = [(child, spent + (own != letter)) for own, child in self.children[node].items() if END not in (own, letter) or own == letter]
            if letter != END:
                options.append((node, spent + 1))
            for to, edits in options:
                if edits <= self.allowed[to] and edits < nodes.get(to, 99):
                    nodes[to] = edits
        return self._state(nodes)

    def terms_in(self, word: str) -> dict[int, int]:
        """The terms that ``word`` begins with, and the least edits of each."""
        known = self.words.get(word)
        if known is None:
            if len(self.words) > MEMORY or len(self.moves) > MEMORY:
                self.forget()
            known, state = {}, self.start
            for letter in word + END:
                step = (state, letter)
                if step not in self.moves:
                    self.moves[step] = self._move(state, letter)
                state = self.moves[step]
                for term, edits in self.reached[state].items():
                    known[term] = min(edits, known.get(term, 99))
                if not self.states[state]:
                    break
            self.words[word] = known
        return known


def abuse(text: str, start: int, end: int) -> float:
    """How much a hit at ``text[start:end]`` counts, from the window around it: 1 for plain
    use, less for a quotation, least for one that is reported as somebody's words."""
    before, after = text[max(0, start - WINDOW_CHARS) : start], text[end : end + WINDOW_CHARS]
    quoted = bool(_OPENED.search(before) and _CLOSED.search(after))
    if not quoted:
        return 1.0
    if _REPORT.search(before) or _REPORT.search(after):
        return 0.25
    return 0.9 if _ADDRESS.search(before) or _ADDRESS.search(after) else 0.6


#: Columns of the chances of a term: met once, twice and more often, or only misspelled.
ONCE, TWICE, OFTEN, MISSPELLED = range(4)


@dataclass
class Lexicon:
    """Terms, and the chance that a text is toxic given how a term is met in it."""

    terms: list[str] = field(default_factory=list)
    chances: np.ndarray = field(default_factory=lambda: np.zeros((0, 4)))
    base: float = 0.0

    def score(self, automaton: Automaton, text: str) -> float:
        """The chance that at least one term is abuse; ``base`` for a text without terms."""
        clean = 1 - self.base
        if any(map(automaton.terms_in, set(_WORD.findall(text.lower())))):
            exact: Counter = Counter()
            weight: dict[int, float] = {}
            for found in _WORD.finditer(text):
                for word in _WORD.findall(found[0].lower()):
                    for term, edits in automaton.terms_in(word).items():
                        exact[term] += not edits
                        if weight.get(term, 0) < 1:
                            weight[term] = max(weight.get(term, 0), abuse(text, *found.span()))
            for term, most in weight.items():
                clean *= 1 - most * self.chances[term, min(exact[term] - 1, OFTEN)]  # -1 is MISSPELLED
        return float(1 - clean)


def _one_of_each(texts: list[str]) -> list[int]:
    """Texts without near copies of earlier ones: those that share a least five-word number."""
    rng, seen, kept = np.random.default_rng(3), set(), []
    factors = rng.integers(1, 1 << 63, 3, np.uint64) | np.uint64(1)
    for i, text in enumerate(texts):
        grams = shingle_set(text, 5)
        keys = {(k, int((grams * f).min())) for k, f in enumerate(factors)} if len(grams) else {text}
        if not keys & seen:
            kept.append(i)
        seen |= keys
    return kept


class _Beginnings(dict):
    """The beginnings of each word that may be terms, and the whole word."""

    def __init__(self, among: set[str] | None = None):
        self.among = among

    def __missing__(self, word: str) -> list[str]:
        found = [(word + END)[:n] for n in range(SHORTEST, min(len(word) + 1, LONGEST) + 1)]
        self[word] = found = [b for b in found if self.among is None or b in self.among]
        return found

    def met(self, words: Counter) -> set[tuple[str, int]]:
        """Every beginning with 1, and with 2 if it is met more than once."""
        times: Counter = Counter()
        for word, n in words.items():
            for b in self[word]:
                times[b] += n
        return {(b, least) for b, n in times.items() for least in (1, 2)[:n]}


def learn_terms(words: list[Counter], toxic: np.ndarray) -> list[str]:
    """Word beginnings and whole words that mark toxic documents, met once or repeatedly.

    A term must be met in so many toxic documents that chance doesn't explain it, and hardly in
    others. Toxic documents without any such term then may bring terms of a few documents.
    """
    own = _Beginnings()
    bad = [own.met(w) for w, t in zip(words, toxic) if t]
    counts = Counter(b for d in bad for b in d)
    counts = Counter({b: n for b, n in counts.items() if n >= 3})
    clean: Counter = Counter()
    for n, held in enumerate(w for w, t in zip(words, toxic) if not t):
        if n in (0, 50, 200, 800):  # what is common in clean documents needn't be counted to the end
            own = _Beginnings({b for (b, least), many in counts.items() if clean[b, least] <= IMPURE * many})
        clean.update(own.met(held))
    share = min(max(len(bad), 1) / max(len(words), 1), 0.5)
    sure = max(3, math.ceil(math.log(10 * (len(counts) + 1)) / -math.log(share)))
    terms: list[str] = []
    for b in sorted(counts, key=lambda b: ((2 * clean[b] - counts[b]) * len(b[0]), b)):
        if counts[b] >= sure and clean[b] <= IMPURE * counts[b] and not any(b[0].startswith(t) or t.startswith(b[0]) for t in terms):
            terms.append(b[0])
    left = [d for d in bad if not any((t, 1) in d for t in terms)]
    while left:
        rest = Counter(b for d in left for b in d if b in counts and not clean[b])
        best = max(rest, key=lambda b: (rest[b] * len(b[0]), b), default=None)
        if best is None or rest[best] < 3:
            break
        terms.append(best[0])
        left = [d for d in left if (best[0], 1) not in d]
    return terms


def learn(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """A lexicon from labelled texts; without toxic ones it has no terms and all scores are low."""
    kept = _one_of_each(texts)
    toxic = np.asarray(toxic, bool)[kept]
    words = [Counter(_WORD.findall(texts[i].lower())) for i in kept]
    terms = learn_terms(words, toxic)
    automaton, seen, none = Automaton(terms), np.zeros((len(terms), 4, 2)), np.zeros(2)
    for held, label in zip(words, toxic.astype(int)):
        exact: Counter = Counter()
        for word, n in held.items():
            for term, edits in automaton.terms_in(word).items():
                exact[term] += 0 if edits else n
        plain = any(exact.values())
        for term, n in exact.items():
            if n or not plain:  # a misspelling is judged where nothing else speaks
                seen[term, min(n - 1, OFTEN), label] += 1
        none[label] += not exact
    return Lexicon(terms, (seen[..., 1] + 0.5) / (seen.sum(axis=2) + 1), float((none[1] + 0.1) / (none.sum() + 10)))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Lexicon:
    """A lexicon from the texts of at most ``rows`` labelled documents outside the held-out fold.
    Nulls among ids and labels are left out; of labels that repeat, one counts."""
    known = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & (fold("doc_id", FOLDS) != HELD_OUT))
    chosen = some_rows(known, "doc_id", rows).dropDuplicates(["doc_id"])
    data = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").limit(rows).toPandas()
    return learn(data["text"].fillna("").tolist(), data["toxic"].to_numpy())


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` of every row; null, empty and very long texts are scored like others."""
    model = docs.sparkSession.sparkContext.broadcast(lexicon)

    def start():
        automaton = Automaton(model.value.terms)
        return lambda texts: [pa.array([model.value.score(automaton, t) for t in texts.to_pylist()], pa.float64())]

    return map_texts(docs, ["doc_id"], "score double", start)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, with a mark on those held out from training."""
    docs = read_table(spark, tables, "documents")
    scored = toxicity_scores(docs, fit(docs, read_table(spark, tables, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
