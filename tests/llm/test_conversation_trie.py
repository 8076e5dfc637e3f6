"""The conversation trie against one built in plain Python, on made-up chat turns."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import conversation_trie


def plain_trie(turns, ids=()):
    held = defaultdict(list, {c: [] for c in ids})
    for c, *turn in turns:
        if c is not None:
            held[c].append(turn)
    paths = {c: [(r or "", t or "") for _, r, t in sorted(v, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or ""))] for c, v in held.items()}
    members, children = defaultdict(list), defaultdict(int)
    for c in sorted(paths):
        for depth in range(len(paths[c]) + 1):
            members[tuple(paths[c][:depth])].append(c)
    for node in members:
        children[node[:-1]] += bool(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(paths[c]) == len(node)).encode()).hexdigest()
    return sorted(((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], ends(n)) for n, m in members.items()), key=str)


@pytest.mark.parametrize("batch", [10_000, 7])
def test_trie_equals_a_plain_one(spark, batch):
    rng = np.random.default_rng(1)
    turns = [(c, t, ["user", "bot"][t % 2], "ab"[rng.integers(2)] * int(rng.integers(1, 3))) for c in range(40) for t in range(int(rng.integers(7)))]
    turns += [(100 + c, t, "user", f"é{t % 9}") for c in range(3) for t in range(120 + 40 * (c > 1))]  # long ones, two of them equal
    turns += [(200, None, None, None), (200, None, None, None), (200, 1, "user", None), (-5, 0, "user", ""), (None, 0, "user", "a"), (20_000, 0, "user", "a"), (9, 0, "bot", "b")]
    ids = [*range(45), 300]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = conversation_trie.prefix_trie(
            spark.createDataFrame([(*t, 1, 2) for t in turns], "conv_id long, turn long, role string, text string, a int, run int"),
            spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in got), key=str) == plain_trie(turns, ids)


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_slots_are_minimal_and_hold_one_digest_each():
    rng = np.random.default_rng(3)
    for n in (0, 1, 5_000):
        digests = rng.integers(0, 60, (n, 2)).astype(np.uint64)  # many repeat, and many share a half
        slot, size = conversation_trie.slots(digests)
        held = {(s, *d) for s, d in zip(slot.tolist(), digests.tolist())}
        assert len(held) == size == len({h[0] for h in held}) == len({h[1:] for h in held}) and set(slot) == set(range(size))
