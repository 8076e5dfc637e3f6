"""Token counts of whole documents.

Documents of ordinary length are counted piece by piece (``tokens.PieceMemory``). A huge
document is encoded in overlapping chunks, with the offset of every token. Two
neighbouring chunks are spliced at a position inside their overlap where both put a token
boundary and where white space follows another character, which is a boundary in any
context. If an overlap has no such position, it is widened until one is found or the
chunk reaches the end of the text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import map_texts
from strata.llm.tokens import remembered, tokenizer_json, with_spaces
from strata.plans.common import read_table

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
_CONTROL = "\x1c\x1d\x1e\x1f"


def _stable(text: str, at: int) -> bool:
    return text[at].isspace() and not text[at - 1].isspace() and text[at] not in _CONTROL and text[at - 1] not in _CONTROL


def count_in_chunks(starts: Callable[[str], np.ndarray], text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``; ``starts`` gives the first character of each token of a chunk."""
    total, begin, end = 0, 0, min(chunk, len(text))
    here = starts(text[:end])
    while end < len(text):
        shared, cut = overlap, None
        while cut is None:
            if shared >= end - begin:  # the overlap would swallow the chunk: lengthen the chunk instead
                end = min(2 * end - begin, len(text))
                here = begin + starts(text[begin:end])
                if end == len(text):
                    return total + len(here)
                shared = overlap
            after = min(end - shared + chunk + shared, len(text))
            ahead = end - shared + starts(text[end - shared : after])
            common = np.intersect1d(here[here > end - shared], ahead)
            cut = next((int(p) for p in common[::-1] if _stable(text, int(p))), None)
            shared *= 4
        total += int((here < cut).sum())
        here, begin, end = ahead[ahead >= cut], cut, after
    return total + len(here)


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 512, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs (doc_id, text)``.

    A null text counts as empty: no bytes, no tokens. Special strings in a text count as the
    tokenizer library counts them by default. Rows that repeat are counted each.
    """
    json = docs.sparkSession.sparkContext.broadcast(tokenizer_json("byte_bpe_50k.json", tokenizer))

    def start():
        memory = remembered("count", json.value, len, sum, with_spaces)

        def starts(text: str) -> np.ndarray:
            return np.fromiter((a for a, _ in memory.tokenizer.encode(text, add_special_tokens=False).offsets), np.int64)

        def count(texts: pa.Array) -> list:
            plain = texts.to_pylist()
            counts = memory.of([t if len(t) <= chunk else "" for t in plain])
            for i, t in enumerate(plain):
                if len(t) > chunk:
                    counts[i] = count_in_chunks(starts, t, chunk)
            return [pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())]

        return count

    counted = map_texts(docs, ["doc_id"], "n_bytes long, n_tokens long", start)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document."""
    return token_counts(read_table(spark, tables, "documents"))
