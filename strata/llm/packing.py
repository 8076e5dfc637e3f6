"""Packing documents into sequences of a fixed number of tokens.

Fitting pieces into few sequences only depends on how many pieces there are of each
length, and there are at most as many lengths as a sequence has places. So the plan is
made from that histogram alone, however large the corpus, by a linear grouping scheme:

1. large lengths fall into groups of equal size and are rounded up to their group's longest;
2. the best mix of configurations of these few sizes is a linear program, solved by
   generating configurations one at a time;
3. the real lengths take the places of the rounded ones, and a configuration that then
   leaves more than a few tokens free is given up;
4. everything else is placed best fit first, longest first, into the room that is left.

The plan says where the first, second, ... piece of each length goes. Pieces are numbered
where they are made, and a join with the plan gives each its place.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.context import materialize
from strata.llm.texts import map_texts
from strata.llm.tokens import lower_words, remembered, tokenizer_json
from strata.plans.common import read_table

CAPACITY = 2048
GROUPS = 40
#: Tokens that a configuration may leave free once it holds real lengths.
SLACK = 8
PLAN_SCHEMA = "length int, first long, n long, first_sequence long, per_sequence long, base long"


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits (a knapsack over the capacity)."""
    best = np.zeros(capacity + 1)
    picks = []
    for _ in range(capacity // int(sizes.min())):
        options = np.stack([np.concatenate([np.full(s, -1.0), best[: capacity + 1 - s] + w]) for s, w in zip(sizes, worth)])
        pick = options.argmax(axis=0)
        value = options[pick, np.arange(capacity + 1)]
        pick[value <= best + 1e-12] = -1
        best = np.maximum(best, value)
        picks.append(pick)
    uses, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            uses[pick[room]] += 1
            room -= sizes[pick[room]]
    return float(worth @ uses), uses


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of ``sizes`` and how many sequences use each, rounded down: the linear
    program's optimum, found by column generation from one-size configurations."""
    n = len(sizes)
    basis, cost = np.diag(capacity // sizes).astype(float), np.ones(n)
    amount = np.linalg.solve(basis, demand.astype(float))
    for _ in range(60 * n):
        worth = np.linalg.solve(basis.T, cost)
        if worth.min() < -1e-9:  # more places of this size than pieces are welcome
            enters, price = -np.eye(n)[worth.argmin()], 0.0
        else:
            value, enters = _best_configuration(sizes, worth, capacity)
            price = 1.0
            if value <= 1 + 1e-7:
                break
        change = np.linalg.solve(basis, enters)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        if not np.isfinite(ratio[leaves]):
            break
        amount = np.maximum(amount - ratio[leaves] * change, 0)
        amount[leaves], cost[leaves] = ratio[leaves], price
        basis[:, leaves] = enters
    return [(basis[:, k].astype(int), int(amount[k] + 1e-6)) for k in range(n) if cost[k] and amount[k] + 1e-6 >= 1]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS, slack: int = SLACK) -> list[tuple[int, ...]]:
    """Places for ``counts[length]`` pieces of every length up to ``capacity``.

    Rows are ``(length, first, n, first_sequence, per_sequence, base)``: piece number
    ``first + k`` of a length, ``k < n``, goes to sequence ``first_sequence + k //
    per_sequence``, ``base + (k % per_sequence) * length`` tokens from its start.
    """
    left, taken = counts.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64)
    plan: list[tuple[int, ...]] = []
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by tokens left: (first sequence, sequences)
    sequences = 0

    def place(length: int, n: int, sequence: int, each: int, base: int) -> None:
        plan.append((length, int(taken[length]), n, sequence, each, base))
        taken[length] += n
        left[length] -= n

    large = [s for s in range(capacity - 1, capacity // 8, -1) if left[s]]
    if large:
        each = max(1, -(-int(left[large].sum()) // groups))
        number, members = (np.cumsum(left[large]) - left[large]) // each, {}
        for length, g in zip(large, number):
            members.setdefault(int(g), []).append(length)
        lists = list(members.values())
        sizes, demand = np.array([m[0] for m in lists]), np.array([left[m].sum() for m in lists])
        free = left.copy()
        for uses, n in configurations(sizes, demand, capacity):
            runs: list[tuple[int, tuple[int, ...]]] = [(n, ())]
            for g in np.repeat(np.arange(len(lists)), uses):
                filled = []
                for many, held in runs:
                    while many and lists[g]:
                        length = lists[g][0]
                        some = int(min(many, free[length]))
                        if some:
                            filled.append((some, (*held, length)))
                        free[length] -= some
                        many -= some
                        if not free[length]:
                            lists[g].pop(0)
                    if many:
                        filled.append((many, held))
                runs = filled
            for many, held in runs:
                if capacity - sum(held) > slack:
                    continue
                for k, length in enumerate(held):
                    place(length, many, sequences, 1, sum(held[:k]))
                rooms[capacity - sum(held)].append((sequences, many))
                sequences += many
    for length in range(capacity, 0, -1):
        while left[length]:
            room = next((r for r in range(length, capacity + 1) if rooms[r]), None)
            if room is None:
                room, n = capacity, int(-(-left[length] // (capacity // length)))
                rooms[room].append((sequences, n))
                sequences += n
            first, many = rooms[room].pop()
            each = room // length
            full = int(min(many, left[length] // each))
            if not full:
                full, each = 1, int(left[length])
            place(length, full * each, first, each, capacity - room)
            rooms[room - each * length].append((first, full))
            if many > full:
                rooms[room].append((first + full, many - full))
    return plan


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and ``task, slot``, the
    piece's number among those of its length that the same task made.

    A document is its token ids and a closing 0, so an empty or null text is one piece of
    one token. Only documents of over ``capacity`` tokens are cut.
    """
    json = docs.sparkSession.sparkContext.broadcast(tokenizer_json("word_bpe_49k.json", tokenizer))

    def start():
        memory = remembered("ids", json.value, lambda ids: struct.pack(f"<{len(ids)}I", *ids), b"".join, lower_words, letters=True)
        made, task = [0] * (capacity + 1), TaskContext.get().partitionId()

        def cut(texts: pa.Array) -> list:
            out = []
            for ids in memory.of(texts.to_pylist()):
                ids, pieces = ids + b"\0\0\0\0", []
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    pieces.append({"length": len(part) // 4, "ids_crc32": zlib.crc32(part), "task": task, "slot": made[len(part) // 4]})
                    made[len(part) // 4] += 1
                out.append(pieces)
            return [pa.array(out, pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64()), ("task", pa.int32()), ("slot", pa.int64())])))]

        return cut

    cut = map_texts(docs, ["doc_id"], "pieces array<struct<length: bigint, ids_crc32: bigint, task: int, slot: bigint>>", start)
    return cut.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "p.*")


def pack(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """A place for every piece of every document (see ``token_pieces``): ``sequence_id`` and
    ``offset``. Sequences are filled without gaps from 0 and hold ``capacity`` tokens at most."""
    spark = docs.sparkSession
    # Written once: the numbers that a task gave must stay as they are for the joins below.
    pieces = materialize(token_pieces(docs, capacity, tokenizer), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA)
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("before") + F.col("slot"))
    k = F.col("number") - F.col("first")
    # The plan has a few rows per length, so its size has a bound.
    return numbered.join(F.broadcast(plan.withColumnRenamed("length", "of_length")), (F.col("length") == F.col("of_length")) & (k >= 0) & (k < F.col("n"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(k / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("base") + k % F.col("per_sequence") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, tables, "documents"))
