"""Tokenising with a published vocabulary, one distinct piece of text at a time.

White space between words always separates tokens, so a text may be cut before any white
space that follows another character: no rule of the tokenizers used here joins such a
pair, and none looks back across it. Corpora repeat their words, so every worker encodes
each distinct piece once and remembers the outcome.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable
from pathlib import Path

#: Characters that Python calls white space and Unicode (and the tokenizers) don't.
_CONTROL_SPACES = re.compile("[\x1c-\x1f]")
_PIECES = re.compile(r"\s*\S+|\s+")
#: Remembered pieces per worker; beyond it, those that were met only once are forgotten.
MEMORY = 400_000
_LONG_PIECE = 64
#: Letters whose lower case depends on the program or the context.
_ODD_CASE = re.compile("[\u0130\u03a3]")
#: Special strings begin so; they only count in their own case.
_SPECIAL = "<|"


def tokenizer_json(name: str, path: str | None = None) -> str:
    """Content of the tokenizer file ``path``, or of ``name`` in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


def load(json: str):
    """A tokenizer that works in the calling thread alone: Spark already runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(json)


class LetterWords(dict):
    """Ids of words that normalising and splitting wouldn't change, from the vocabulary's merges
    alone: no other step of the tokenizer runs. As a dict, it holds how each letter is spelt there."""

    def __init__(self, tokenizer):
        self.merged, self.spell = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, letter: int) -> str:
        found = self[letter] = "".join(part for part, _ in self.spell(chr(letter)))
        return found

    def ids(self, word: str) -> list[int]:
        return [t.id for t in self.merged(word if word.isascii() else word.translate(self))]


def _only_letters(word: str) -> bool:
    return word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word)


def with_spaces(text: str) -> list[str]:
    """Words with the white space before them, which byte-level vocabularies encode."""
    return _PIECES.findall(text)


def lower_words(text: str) -> list[str]:
    """Lower-case words, for vocabularies that drop case and white space."""
    return (text if _SPECIAL in text or _ODD_CASE.search(text) else text.lower()).split()


def _ends_in_letter(word: str) -> bool:
    """Whether a word's last character is still a letter once it is normalised: some letters
    become a letter and a mark, and a mark joins the full stop or comma after it."""
    last = word[-1:]
    return last.isalpha() and (last.isascii() or unicodedata.normalize("NFC", last.lower())[-1:].isalpha())


class PieceMemory:
    """``value(ids)`` of whole texts, with every distinct piece encoded once.

    ``cut`` splits a text into pieces and ``total`` joins the values of its pieces. Two
    values join with ``+``: a full stop or comma after a letter is a token boundary too, so
    a word is encoded once, whatever follows it. ``letters``, if given, encodes words of
    lower-case letters alone.

    Most pieces of a corpus occur once. When memory is full, only those stay that other texts
    held too since it was last full.
    """

    def __init__(self, tokenizer, value: Callable, total: Callable, cut: Callable[[str], list[str]], letters: LetterWords | None = None):
        self.letters, self.again = letters, set()
        self.tokenizer, self.value, self.total, self.cut, self.known = tokenizer, value, total, cut, {}

    def of(self, texts: list[str]) -> list:
        cut = [[t] if _CONTROL_SPACES.search(t) else self.cut(t) for t in texts]
        pieces = set().union(*cut)
        self.again.update(pieces.intersection(self.known))
        if len(self.known) > MEMORY:
            self.known, self.again = {p: self.known[p] for p in self.again}, set()
        known, new = self.known, pieces.difference(self.known)
        self._learn(new)
        out = [self.total(map(known.__getitem__, own)) for own in cut]
        for piece in [p for p in new if len(p) > _LONG_PIECE]:
            del known[piece]
        return out

    def _learn(self, new: set[str]) -> None:
        marked = [p for p in new if p.endswith((".", ",")) and _ends_in_letter(p[:-1])]
        plain = new.difference(marked)
        plain.update([p[:-1] for p in marked], [p[-1] for p in marked])
        plain.difference_update(self.known)
        if self.letters is not None:
            simple = [p for p in plain if _only_letters(p)]
            self.known.update(zip(simple, map(self.value, map(self.letters.ids, simple))))
            plain.difference_update(simple)
        pieces = list(plain)
        for first in range(0, len(pieces), 10_000):
            some = pieces[first : first + 10_000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, [self.value(e.ids) for e in found]))
        for piece in marked:
            self.known[piece] = self.known[piece[:-1]] + self.known[piece[-1]]


_LOADED: dict = {}


def remembered(key: str, json: str, *how: Callable, letters: bool = False) -> PieceMemory:
    """This worker's memory for ``key``; it lasts from task to task. ``letters`` is for
    vocabularies that drop case and white space."""
    found = _LOADED.get(key)
    if found is None or found[0] != json:
        tokenizer = load(json)
        found = _LOADED[key] = (json, PieceMemory(tokenizer, *how, LetterWords(tokenizer) if letters else None))
    return found[1]
