"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Its digest adds up the digests of its turns,
each times a power of a constant for its place, so the digests of all prefixes of a
conversation are one running sum, and a very long conversation can be cut into runs that
different tasks work on.

Each task builds a node table for the runs it is given: a minimal perfect hash gives every
distinct digest a slot of its own, verified against the digest that holds it. Counts are
scattered into flat arrays by slot and accumulated towards the root through an array of
parent slots, deepest nodes first. The tables of all tasks are then added up by digest, so a
beginning that very many conversations share is a few rows per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.context import materialize, ship_library

FACTOR = 0x9E3779B97F4A7C15
#: Turns that one node table takes in, about.
TABLE_TURNS = 500_000
#: A power of two: conversation ids that one block of a node's list of ids spans.
ID_BITS = 13
#: Nodes with more than this share of all nodes as children; there are fewer than its inverse.
BUSY_SHARE = 0.001
KEY = ["a", "b", "depth"]


def slots(digests: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for every row of ``digests`` (two numbers each) and the number of slots. Equal rows
    share a slot, different ones never do, and no slot stays empty."""
    slot, used, left, level = np.empty(len(digests), np.int64), 0, np.arange(len(digests)), 0
    while len(left):
        a, b = digests[left, 0], digests[left, 1]
        mixed = (a ^ (b >> np.uint64(29)) ^ np.uint64(level * 0x5851F42D4C957F2D & 0xFFFFFFFFFFFFFFFF)) * np.uint64(FACTOR)
        at = ((mixed ^ (mixed >> np.uint64(32))) + b * np.uint64(level)) % np.uint64(2 * len(left))
        holder = np.full(2 * len(left), -1)
        holder[at] = left
        placed = (digests[holder[at]] == digests[left]).all(axis=1)  # the others met a stranger: next level
        rank = np.cumsum(holder >= 0) - 1
        slot[left[placed]] = used + rank[at[placed].astype(np.int64)]
        used += int(rank[-1]) + 1
        left, level = left[~placed], level + 1
    return slot, used


class NodeTable:
    """Flat arrays over the nodes that some runs of turns pass.

    A run starts at the node above its first turn: the root, or the end of the run before it.
    What counts for all nodes above a run's end is scattered there, and taken off again at the
    node where a later run starts, since the earlier run counts it for the nodes above.
    """

    def __init__(self, rows: pa.RecordBatch):
        column = {name: rows.column(i) for i, name in enumerate(rows.schema.names)}
        self.n = np.diff(column["turn_a"].offsets.to_numpy())
        first, chars_before = (column[c].to_numpy() for c in ("first", "chars_before"))
        self.run = np.repeat(np.arange(len(self.n)), self.n)
        place = np.arange(len(self.run)) - np.repeat(np.cumsum(self.n) - self.n, self.n)
        powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(int(self.n.max(initial=0)), FACTOR, np.uint64)))
        factor = np.array([pow(FACTOR, int(f), 1 << 64) for f in first], np.uint64)
        starts = np.stack([column[f"before_{w}"].to_numpy().view(np.uint64) for w in "ab"], axis=1)
        turns = np.stack([column[f"turn_{w}"].flatten().to_numpy().view(np.uint64) for w in "ab"], axis=1)
        digests = starts[self.run] + factor[self.run, None] * self._along(turns * powers[place, None])
        self.chars = column["chars"].flatten().to_numpy().astype(np.int64)
        self.chars_before = chars_before[self.run] + self._along(self.chars[:, None])[:, 0] - self.chars
        slot, self.size = slots(np.concatenate([digests, starts]))
        self.at, self.top = slot[: len(digests)], slot[len(digests) :]
        above = np.where(place > 0, np.roll(self.at, 1), self.top[self.run])
        self.digest = np.zeros((self.size, 2), np.uint64)
        self.digest[self.at], self.digest[self.top] = digests, starts
        self.depth, self.parent = np.zeros(self.size, np.int64), np.full(self.size, -1)
        self.depth[self.top], self.depth[self.at] = first, first[self.run] + place + 1
        self.parent[self.at] = above
        self.end = self.top.copy()
        self.end[self.n > 0] = self.at[np.cumsum(self.n)[self.n > 0] - 1]
        self.later = column["later"].to_numpy() > 0
        self.passed = np.zeros(self.size, bool)  # a node that a later run only starts at is counted elsewhere
        self.passed[self.at] = True
        self.passed[self.top[~self.later]] = True

    def _along(self, values: np.ndarray) -> np.ndarray:
        """Running sums within each run."""
        sums = np.concatenate([np.zeros((1, values.shape[1]), values.dtype), np.cumsum(values, axis=0, dtype=values.dtype)])
        return sums[1:] - sums[(np.cumsum(self.n) - self.n)[self.run]]

    def below(self, at_end: np.ndarray, at_turn: np.ndarray | int = 0) -> np.ndarray:
        """Sums over each node and all below it of ``at_turn``, a value per turn, and
        ``at_end``, one per run for what lies at its end and beyond."""
        total = np.zeros(self.size, np.int64)
        np.add.at(total, self.at, at_turn)
        np.add.at(total, self.end, at_end)
        whole = at_end + (np.bincount(self.run, at_turn, len(self.n)).astype(np.int64) if np.ndim(at_turn) else 0)
        np.subtract.at(total, self.top[self.later], whole[self.later])
        order = np.argsort(-self.depth, kind="stable")
        order = order[self.parent[order] >= 0]
        for level in np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1):
            np.add.at(total, self.parent[level], total[level])
        return total


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, NodeTable]]:
    for batch in batches:
        offsets, first = batch.column("turn_a").offsets.to_numpy(), 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + TABLE_TURNS, "right")) - 1)
            rows = pa.record_batch([pa.concat_arrays([c.slice(first, last - first)]) for c in batch.columns], batch.schema.names)
            rows = rows.take(pa.array(range(len(rows))))  # offsets start at 0
            yield rows, NodeTable(rows)
            first = last


def _runs(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns in order, as arrays of consecutive turns of one conversation: one row for most
    conversations, more for those that lie in several batches."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("real"), "turn", role.alias("role"),
                        F.substring(text, 1, 64).alias("start"), F.xxhash64(role, text).alias("a"),
                        F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("real")), allowMissingColumns=True)
    order = ["conv_id", "real", "turn", "role", "start", "a", "b"]
    rows = rows.filter("conv_id IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not len(batch):
                continue
            conv, real = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            first = np.append(0, np.flatnonzero(np.diff(conv)) + 1)
            offsets = pa.array(np.append(0, np.cumsum(real))[np.append(first, len(conv))].astype(np.int32))
            held = [pa.ListArray.from_arrays(offsets, batch.column(i).filter(batch.column(1))) for i in (2, 3, 4)]
            yield pa.RecordBatch.from_arrays([pa.array(number + np.arange(len(first))), pa.array(conv[first]), *held],
                                             ["run", "conv_id", "turn_a", "turn_b", "chars"])
            number += len(first)

    schema = "run long, conv_id long, turn_a array<bigint>, turn_b array<bigint>, chars array<int>"
    return rows.select("conv_id", "real", "a", "b", "chars").mapInArrow(cut, schema)


def _placed(runs: DataFrame) -> DataFrame:
    """Runs with the turns, characters and digest before them, and whether they are a later run of
    their conversation, and its last."""
    add = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda s, x: s + x)
    several = runs.groupBy("conv_id").count().filter("count > 1").select("conv_id")
    parts = (runs.join(several, "conv_id", "left_semi").select("conv_id", "run", "turn_a", "turn_b", add(F.col("chars")).alias("size")))

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = None
        for batch in batches:
            out = []  # run, later, first, chars_before, before_a, before_b
            for i, (at, run, size) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 1, 4)))):
                later = int(at == conv)
                if not later:
                    conv, before = at, (0, 0, 0, 0)
                turns = [batch.column(k)[i].values.to_numpy().view(np.uint64) for k in (2, 3)]
                out.append((run, later, *(int(np.uint64(v).astype(np.int64)) for v in before)))
                powers = np.multiply.accumulate(np.append(np.uint64(pow(FACTOR, before[0], 1 << 64)), np.full(len(turns[0]), FACTOR, np.uint64)))[:-1]
                before = (before[0] + len(turns[0]), before[1] + size,
                          *((b + int((t * powers).sum(dtype=np.uint64))) % (1 << 64) for b, t in zip(before[2:], turns)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 6,
                                             ["run", "later", "first", "chars_before", "before_a", "before_b"])

    before = (parts.repartition("conv_id").sortWithinPartitions("conv_id", "run")
              .mapInArrow(carry, "run long, later long, first long, chars_before long, before_a long, before_b long"))
    last = runs.groupBy("conv_id").agg(F.max("run").alias("run")).select("run", F.lit(True).alias("last"))
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("later", "first", "chars_before", "before_a", "before_b")]
    return runs.join(before, "run", "left").join(last, "run", "left").select(
        "conv_id", "turn_a", "turn_b", "chars", *zero, F.coalesce("last", F.lit(False)).alias("last"))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each task knows of its nodes, and one row per conversation that ends at a node."""
    for rows, table in _tables(batches):
        conv, last = rows.column("conv_id").to_numpy(), rows.column("last").to_numpy(zero_copy_only=False)
        least = np.full(table.size, np.iinfo(np.int64).max)
        np.minimum.at(least, table.at, conv[table.run])
        np.minimum.at(least, table.top, conv)
        members = table.below(np.ones(len(conv), np.int64))
        chars_before, chars = np.zeros((2, table.size), np.int64)
        chars_before[table.at], chars[table.at] = table.chars_before, table.chars
        some = np.flatnonzero(table.passed)
        up = np.where(table.parent[some] >= 0, table.parent[some], some)
        digest, above = table.digest.view(np.int64)[some], table.digest.view(np.int64)[up]
        ends = table.digest.view(np.int64)[table.end[last]]
        none = np.zeros(len(ends), np.int64)
        columns = [(digest[:, 0], ends[:, 0]), (digest[:, 1], ends[:, 1]), (table.depth[some], table.depth[table.end[last]]), (above[:, 0], none),
                   (above[:, 1], none), (chars_before[some], none), (members[some], none), (least[some], conv[last])]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(np.concatenate(c)) for c in columns), pa.array(np.arange(len(some) + len(ends)) >= len(some))],
            [*KEY, "up_a", "up_b", "chars_before", "n_convs", "conv_id", "ends"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, table in _tables(batches):
        leaf, shared = (rows.column(c).to_numpy() for c in ("leaf", "shared"))
        end = rows.column("chars_before").to_numpy() + np.bincount(table.run, table.chars, len(leaf)).astype(np.int64)
        saved = table.below(np.maximum(shared - end, 0), np.clip(shared[table.run] - table.chars_before, 0, table.chars))
        leaves, some = table.below(leaf), np.flatnonzero(table.passed)
        digest = table.digest.view(np.int64)[some]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (digest[:, 0], digest[:, 1], table.depth[some], leaves[some], saved[some])],
                                         [*KEY, "n_leaves", "saved_tokens"])


def _id_lists(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids of the conversations that end at each node. Ids are joined in blocks
    of bounded size, and a node's blocks pass through one task, one after the other."""
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")))
    blocks = ends.groupBy(*KEY, F.shiftright("conv_id", ID_BITS).alias("block")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), [pa.int64()] * 3 + [pa.string()])], [*KEY, "ends_sha256"])

        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (a, b, depth):
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b, depth), hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    ordered = blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block").select(*KEY, "ids")
    return ordered.mapInArrow(digest, "a long, b long, depth long, ends_sha256 string")


def _parents(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Nodes with the smallest conversation of the node above, as ``parent_conv_id``."""
    up = [(F.col("up_a") == F.col("of_a")) & (F.col("up_b") == F.col("of_b")) & (F.col("depth") == F.col("of_depth") + 1)]
    known = nodes.select(*(F.col(k).alias(f"of_{k}") for k in KEY), F.col("conv_id").alias("parent_conv_id"))
    # Few nodes can have a large share of all nodes as children, so these few are broadcast and
    # the join by parent only sees keys with few rows.
    many = children.filter(F.col("n_children") > BUSY_SHARE * nodes.count()).select(*(F.col(k).alias(f"of_{k}") for k in KEY))
    busy = F.broadcast(materialize(known.join(many, ["of_a", "of_b", "of_depth"]), "busy"))
    gone = ["of_a", "of_b", "of_depth"]
    return nodes.join(busy, up, "inner").drop(*gone).unionByName(nodes.join(busy, up, "left_anti").join(known, up, "left").drop(*gone))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    - ``conv_id``: the smallest conversation that begins so, ``parent_conv_id`` that of the node
      above (null for the root), ``depth`` the number of turns;
    - ``n_convs`` conversations begin so, ``n_children`` nodes follow directly, ``n_leaves`` nodes
      without children are at or below the node;
    - ``saved_tokens``: characters that needn't be stored or read again at and below the node if
      each node's last text is kept once instead of once per conversation;
    - ``ends_sha256``: digest of the ascending, comma-joined ids of the conversations that end here.

    Turns stand in order of ``turn``, null first, then of role and text. A null role or text is
    empty, a repeated row is a turn of its own, and rows without ``conv_id`` take no part.
    ``conversations (conv_id)`` may name conversations that have no turns: they end at the root.
    Without any conversation there are no nodes.
    """
    ship_library(turns.sparkSession)
    paths = materialize(_placed(materialize(_runs(turns, conversations), "runs")), "paths")
    found = materialize(paths.mapInArrow(_nodes, "a long, b long, depth long, up_a long, up_b long, chars_before long, n_convs long, conv_id long, ends boolean"), "found")
    nodes = materialize(found.filter("NOT ends").groupBy(*KEY).agg(
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("chars_before").alias("chars_before"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = materialize(_parents(nodes, materialize(children, "children")).join(children, KEY, "left").fillna(0, ["n_children"]), "nodes")
    # A node's last text is first stored for its smallest conversation. Those nodes are the end of
    # that conversation's path, so a conversation repeats others up to one place: ``shared`` characters.
    own = nodes.groupBy("conv_id").agg(F.min("chars_before").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    sizes = paths.groupBy("conv_id").agg(F.sum(F.aggregate("chars", F.lit(0).cast("long"), lambda s, x: s + x)).alias("size"))
    known = sizes.join(own, "conv_id", "left").select("conv_id", F.coalesce("shared", "size").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = (paths.join(known, "conv_id").mapInArrow(_sums, "a long, b long, depth long, n_leaves long, saved_tokens long")
            .groupBy(*KEY).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    lists = _id_lists(found.filter("ends"))
    return nodes.join(sums, KEY).join(lists, KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
