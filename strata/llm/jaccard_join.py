"""Joins documents whose word n-grams have a Jaccard similarity of at least a threshold.

1. Documents with equal n-gram sets form a class; one member stands for it from here on.
2. A MinHash LSH forest proposes candidates. Each tree is a prefix trie over its signatures,
   held as sorted paths below a bucket. The longest prefixes are matched first. Classes that
   share one become one group, which goes on to the next shorter prefix as a single row per
   trie node, until the prefix is so short that the trees together find a pair at the
   threshold with the target recall. A large group of near copies thus soon is a few rows.
3. The classes of a group are verified in blocks of bounded size: a task computes all exact
   similarities of two blocks at once and only returns, for each class, how many documents
   it is linked to and the group it falls into.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import materialize, ship_library
from strata.llm.shingles import shingle_set
from strata.llm.texts import map_texts, split_by_keys, unused_name
from strata.plans.common import read_table

WORDS, THRESHOLD = 5, 0.8
TREES, DEPTH, RECALL = 24, 8, 0.9999
#: Classes, and n-grams, that one block of the verification holds, about.
BLOCK_ROWS, BLOCK_GRAMS = 1_024, 2_000_000
_COLUMNS = 4_096


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The length down to which prefixes are shortened: the longest with which ``trees`` tries find a pair of similarity ``threshold``
    with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


class Forest:
    """MinHash signatures of n-gram sets, as a place in the trie of each tree.

    The first ``length`` hashes of a tree name a bucket, which is the shortest prefix ever matched.
    The others are a path below it: ``bits`` bits for each, the first one on top, so that paths
    sort like the signatures and a shift shortens them.
    """

    def __init__(self, threshold: float):
        rng = np.random.default_rng(11)
        self.length = prefix_length(threshold)
        self.below = DEPTH - self.length
        self.bits = 62 // max(self.below, 1)
        n = TREES * DEPTH
        self.factor = rng.integers(1, 1 << 63, n, np.uint64) | np.uint64(1)
        self.shift = rng.integers(0, 1 << 63, n, np.uint64)
        self.weight = rng.integers(1, 1 << 63, (TREES, self.length), np.uint64) | np.uint64(1)

    def places(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bucket and the path in every tree."""
        least = np.full(len(self.factor), np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(grams), 1_024):
            least = np.minimum(least, (grams[i : i + 1_024, None] * self.factor + self.shift).min(axis=0))
        mixed = (least ^ (least >> np.uint64(31))).reshape(TREES, DEPTH)
        bucket = (mixed[:, : self.length] * self.weight).sum(axis=1, dtype=np.uint64)
        bucket ^= (bucket >> np.uint64(32)) ^ np.arange(TREES, dtype=np.uint64)
        path = np.zeros(TREES, np.uint64)
        for k in range(self.length, DEPTH):
            path = (path << np.uint64(self.bits)) | ((mixed[:, k] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits))
        return bucket.view(np.int64), path.view(np.int64)


def _class_of(grams: np.ndarray) -> int:
    """A 64-bit number of a set of n-grams."""
    from hashlib import blake2b

    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "big", signed=True)


def signatures(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """``doc_id, row_key, class, grams, buckets, paths`` for every row. A text without words is a
    class of its own, with no place in the forest."""

    def start():
        forest = Forest(threshold)

        def sign(texts: pa.Array) -> list:
            classes, sizes, buckets, paths, last = [], [], [], [], {}
            for text in texts.to_pylist():
                if text not in last:
                    grams = shingle_set(text, words)
                    last[text] = _class_of(grams), len(grams), *(forest.places(grams) if len(grams) else ([], []))
                for column, value in zip((classes, sizes, buckets, paths), last[text]):
                    column.append(value)
            return [pa.array(c, t) for c, t in zip((classes, sizes, buckets, paths), [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2)]

        return sign

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    signed = map_texts(keyed, ["doc_id", "row_key"], "class long, grams long, buckets array<bigint>, paths array<bigint>", start)
    return signed.withColumn("class", F.when(F.col("grams") > 0, F.col("class")).otherwise(F.col("row_key")))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of the graph with the edges ``a, b``: the smallest node that can be
    reached. Labels move along edges and then jump to their label's label, so that the
    number of rounds grows with the logarithm of a component's width."""
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = (edges.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("at")).agg(F.min("component").alias("near")))
        best = labels.join(near, F.col("node") == F.col("at")).select("node", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = materialize(best.join(jump, "next", "left").select("node", F.least("next", F.coalesce("far", "next")).alias("component"), F.col("component").alias("before")), "labels")
        labels = moved.select("node", "component")
        if moved.filter("component < before").isEmpty():
            return labels


def _roots(ties: DataFrame) -> DataFrame:
    """``node, root`` for ties ``node, near`` of every node to a smaller one: where they lead to."""
    while True:
        far = ties.select(F.col("node").alias("near"), F.col("near").alias("far"))
        moved = materialize(ties.join(far, "near", "left").select("node", F.coalesce("far", "near").alias("near"), F.col("far").isNotNull().alias("moved")), "roots")
        ties = moved.select("node", "near")
        if moved.filter("moved").isEmpty():
            return ties.withColumnRenamed("near", "root")


def grouped_classes(classes: DataFrame, threshold: float) -> DataFrame:
    """``class, component``: the smallest class that is reached over shared prefixes, for every
    class that shares a bucket.

    In each round a group ties itself to the smallest group that it meets at any trie node: one
    tie per group, however many groups meet there. Longer prefixes get one round each; at the
    shortest one, rounds go on until no node holds two groups.
    """
    forest = Forest(threshold)
    places = classes.select(F.col("class").alias("node"), F.explode(F.arrays_zip("buckets", "paths")).alias("p")).select("node", "p.buckets", "p.paths")
    shared = places.groupBy("buckets").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most").select("buckets")
    places = materialize(places.join(shared, "buckets"), "places")
    groups = materialize(places.select(F.col("node").alias("class"), F.col("node").alias("component")).distinct(), "groups")
    left = forest.below
    while True:
        trie_node = ["buckets", "paths"]
        least = places.groupBy(*trie_node).agg(F.min("node").alias("near"), F.max("node").alias("most")).filter("near < most").drop("most")
        ties = materialize(places.join(least, trie_node).filter("node != near").groupBy("node").agg(F.min("near").alias("near")), "ties")
        if not ties.isEmpty():
            roots = _roots(ties)
            places = places.join(roots, "node", "left").select(F.coalesce("root", "node").alias("node"), *trie_node)
            groups = materialize(groups.join(roots.withColumnRenamed("node", "component"), "component", "left")
                                 .select("class", F.coalesce("root", "component").alias("component")), "groups")
        elif not left:
            return groups
        if left:
            left -= 1
            places = places.withColumn("paths", F.shiftright("paths", forest.bits))
        places = materialize(places.distinct(), "places")


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have the least similarity, as a matrix."""
    sizes = np.array([len(g) for g in left + right])
    _, gram, n = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    use = n[gram] > 1
    new = np.cumsum(n > 1) - 1
    gram, row = new[gram[use]], row[use]
    order = np.argsort(gram, kind="stable")
    gram, row = gram[order], row[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, _COLUMNS):
        a, b = np.searchsorted(gram, [first, first + _COLUMNS])
        held = np.zeros((len(sizes), min(_COLUMNS, int(gram[-1]) + 1 - first)), np.float32)
        held[row[a:b], gram[a:b] - first] = 1
        both += held[: len(left)] @ held[len(left) :].T
    either = sizes[: len(left), None] + sizes[None, len(left) :] - both.astype(np.float64)
    return both / either >= threshold


def _verify_blocks(own: np.ndarray, classes: np.ndarray, copies: np.ndarray, grams: list[np.ndarray], pair: tuple[int, int], threshold: float):
    """``class, linked documents, smallest class of its group`` for two blocks of classes."""
    a, b = (np.flatnonzero(own == k) for k in pair)
    if not len(a) or not len(b):
        return classes[:0], copies[:0], classes[:0]
    links = similar([grams[i] for i in a], [grams[i] for i in b], threshold)
    if pair[0] == pair[1]:
        np.fill_diagonal(links, False)
        linked, group = links @ copies[a], classes[a].copy()
        while True:
            best = np.minimum(group, np.where(links, group[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (best == group).all():
                return classes[a], linked, group
            group = best
    left, right = classes[a].copy(), classes[b].copy()
    while True:
        new_right = np.minimum(right, np.where(links, left[:, None], np.iinfo(np.int64).max).min(axis=0))
        new_left = np.minimum(left, np.where(links, new_right[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return np.concatenate([classes[a], classes[b]]), np.concatenate([links @ copies[b], links.T @ copies[a]]), np.concatenate([left, right])
        left, right = new_left, new_right


def verified(docs: DataFrame, candidates: DataFrame, words: int, threshold: float) -> DataFrame:
    """``class, linked, near``: exact links inside each component of ``candidates``."""
    size = candidates.groupBy("component").agg(F.greatest(F.ceil(F.sum("grams") / BLOCK_GRAMS), F.ceil(F.count("*") / BLOCK_ROWS)).cast("int").alias("blocks"))
    dealt = candidates.join(size, "component").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    dealt = materialize(dealt.drop("grams"), "dealt")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    texts = split_by_keys(keyed, "row_key", dealt)[0].join(dealt, "row_key")

    def start():
        return lambda column: [pa.array([shingle_set(t, words).tobytes() for t in column.to_pylist()], pa.binary())]

    sets = map_texts(texts, ["component", "block", "blocks", "class", "copies"], "grams binary", start)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (sets.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("component", "low", "high", "block", "class", "copies", "grams"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: list) -> pa.RecordBatch:
            rows = list({r[4]: r for r in rows}.values())  # a repeated row brings its class again
            own, classes, copies = (np.array([r[k] for r in rows], np.int64) for k in (3, 4, 5))
            found = _verify_blocks(own, classes, copies, [np.frombuffer(r[6], np.uint64) for r in rows], rows[0][1:3], threshold)
            return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], ["class", "linked", "near"])

        rows: list = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and row[:3] != rows[0][:3]:
                    yield finish(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield finish(rows)

    ship_library(docs.sparkSession)
    keys = ["component", "low", "high"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, "class long, linked long, near long")


def similar_documents(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, row_key, group_key, class_id, n_links`` for every row of ``docs (doc_id, text)``.

    ``class_id`` is the smallest ``doc_id`` that is reached over links, ``n_links`` the number
    of other documents with the least similarity, copies included. A text of fewer words
    than an n-gram is one n-gram. Null texts and texts without words have no links: their
    class is their own id. ``row_key`` is ``xxhash64(doc_id, text)``; ``group_key`` tells
    classes apart even where ids are null.
    """
    signed = materialize(signatures(docs, words, threshold), "signatures")
    classes = materialize(signed.groupBy("class").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.max("grams").alias("grams"),
        F.first("buckets").alias("buckets"), F.first("paths").alias("paths")), "classes")
    candidates = classes.select("class", "copies", "row_key", "grams").join(grouped_classes(classes, threshold), "class")
    links = materialize(verified(docs, candidates, words, threshold), "links")
    near = components(links.filter("near != class").select(F.col("class").alias("a"), F.col("near").alias("b")))
    linked = links.groupBy("class").agg(F.sum("linked").alias("linked"))
    whole = (classes.select("class", "copies", "first_id", "grams").join(linked, "class", "left")
             .join(near.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class")))
    names = whole.groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = whole.join(names, "component").select(
        "class", F.col("component").alias("group_key"), "class_id", F.when(F.col("grams") > 0, F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"))
    return signed.select("doc_id", "row_key", "class").join(known, "class").drop("class")


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of similar documents, the one with the smallest id;
    texts without words all stay, and one of rows that repeat as a whole."""
    found = similar_documents(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = found.groupBy("group_key").agg(first).select(F.col("first.row_key").alias("row_key"), F.lit(True).alias("kept"))
    rows = found.groupBy("row_key").agg(F.count("*").alias("n")).join(kept, "row_key", "left")
    # Most documents stay as they are: only the keys of the others are joined, and only rows that
    # repeat as a whole are compared.
    others = materialize(rows.filter("kept IS NULL OR n > 1").select("row_key", F.coalesce("kept", F.lit(False)).alias("kept")), "others")
    key = unused_name(docs, "row_key")
    others = others.withColumnRenamed("row_key", key)
    near, single = split_by_keys(docs.withColumn(key, F.xxhash64("doc_id", "text")), key, others)
    repeated = near.join(others.filter("kept").select(key), key, "left_semi").dropDuplicates([key])
    parts = [single, near.join(others.select(key), key, "left_anti"), repeated]
    return reduce(DataFrame.unionByName, [part.select(*docs.columns) for part in parts])


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The class of similar documents and the number of links of every document."""
    return similar_documents(read_table(spark, tables, "documents")).drop("row_key", "group_key")
