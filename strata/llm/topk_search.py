"""Exact top-k search by inner product, with vectors grouped by length.

For a query ``q`` only vectors ``v`` with ``|v| >= t / |q|`` can reach a score of ``t``. A
lower bound ``t`` of each query's k-th best score comes from a bounded number of the longest
vectors. Vectors are then dealt into buckets of similar length and meet the queries in
blocks. Inside a bucket, the query's bound and the bucket's longest vector give a least
cosine; it is above 1 if the bucket can be skipped. Otherwise the query is pruned by
length, or, if the least cosine is high, by the vectors' value on its largest coordinate.
What is left is verified with the full product, and the bounds rise as results come in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.context import materialize, ship_library
from strata.plans.common import read_table

#: Longest vectors that give the first bounds, and vectors that one step multiplies.
SEEDS = 1_024
STEP = 512
#: Vectors and queries that meet in one task, at most about.
BUCKET, QUERIES = 4_096, 4_096
#: Least cosine from which a coordinate prunes better than the length.
COORDINATE_COSINE = 0.9


def quantised(vectors: DataFrame, key: str, values: str, scale: int = 64) -> DataFrame:
    """``id, v, size, copies``: components ``floor(scale * x)`` and their Euclidean length.

    Vectors that are null or hold null or non-finite components are left out. Rows that
    repeat become one with their number, ``copies``.
    """
    x = F.col(values)
    usable = x.isNotNull() & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    v = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double"))
    return (vectors.filter(usable).select(F.col(key).alias("id"), v.alias("v")).groupBy("id", "v").agg(F.count("*").alias("copies"))
            .withColumn("size", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c))))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = min(a.shape[1], b.shape[1])
    return a[:, :n], b[:, :n]


class Best:
    """The k best scores so far of each query, ties going to the smaller id."""

    def __init__(self, bound: np.ndarray, k: int):
        self.bound, self.k = bound.copy(), k
        self.rows = [np.zeros(0, np.int64)] * 3  # query, score, id

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        q, s, i = (np.concatenate([a, b]) for a, b in zip(self.rows, (query, score.astype(np.int64), ids)))
        order = np.lexsort((i, -s, q))
        q, s, i = q[order], s[order], i[order]
        begins = np.flatnonzero(np.concatenate([[True], q[1:] != q[:-1]])) if len(q) else q
        rank = np.arange(len(q)) - np.repeat(begins, np.diff(np.append(begins, len(q))))
        last = rank == self.k - 1
        self.bound[q[last]] = np.maximum(self.bound[q[last]], s[last])
        self.rows = [a[rank < self.k] for a in (q, s, i)]


def search(queries: dict, bucket: dict, k: int) -> Best:
    """The best vectors of one bucket for each query of a block. Both are dictionaries of
    ``id``, ``v`` (a matrix) and ``size``; queries have a ``bound``, vectors their ``copies``."""
    best = Best(queries["bound"], k)
    order = np.argsort(-bucket["size"], kind="stable")
    ids, size, copies = (bucket[c][order] for c in ("id", "size", "copies"))
    q, v = _aligned(queries["v"], bucket["v"][order])
    q_size = np.maximum(queries["size"], 1e-12)
    focus = np.abs(q).argmax(axis=1) if q.shape[1] else np.zeros(len(q), int)
    for first in range(0, len(ids), STEP):
        part = slice(first, first + STEP)
        longest = max(size[first], 1e-12)
        least = best.bound / (q_size * longest)  # every score to beat, as a cosine
        open_ = np.flatnonzero(least <= 1 + 1e-9)
        narrow = least[open_] >= COORDINATE_COSINE
        groups = [(open_[~narrow], None)] + [(open_[narrow & (focus[open_] == f)], f) for f in np.unique(focus[open_[narrow]])]
        for rows, f in groups:
            if not len(rows):
                continue
            use = size[part] >= (best.bound[rows] / q_size[rows]).min() - 1e-9
            if f is not None:
                # cos(q, v) <= cos of the angle between their directions' coordinates.
                own = np.arccos(np.clip(q[rows, f] / q_size[rows], -1, 1))
                theirs = np.arccos(np.clip(v[part][:, f] / np.maximum(size[part], 1e-12), -1, 1))
                wide = np.arccos(np.clip(least[rows], -1, 1))
                use &= (theirs >= (own - wide).min() - 1e-9) & (theirs <= (own + wide).max() + 1e-9)
            chosen = np.flatnonzero(use) + first
            score = q[rows] @ v[chosen].T
            a, b = np.nonzero(score >= best.bound[rows][:, None])
            n = copies[chosen[b]] - ((ids[chosen[b]] == queries["id"][rows[a]]) & (v[chosen[b]] == q[rows[a]]).all(axis=1))
            n = np.minimum(n, k)  # a query isn't its own neighbour, but a copy of its row is
            best.add(np.repeat(rows[a], n), np.repeat(score[a, b], n), np.repeat(ids[chosen[b]], n))
    return best


_COLUMNS = ("id", "v", "size")


def _frame(table: pa.Table, extra: str) -> dict:
    out = {c: table[c].combine_chunks() for c in (*_COLUMNS, extra)}
    return {c: matrix(a) if c == "v" else a.to_numpy(zero_copy_only=False) for c, a in out.items()}


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products, all if
    there are fewer, ties to the smaller id. Both inputs are as ``quantised`` gives them; a
    vector's own row isn't its neighbour, and a repeated query has one list."""
    spark = vectors.sparkSession
    ship_library(spark)
    # Equal vectors have equal scores, so only the k smallest ids among them can be listed, and
    # one more where the query itself is one of them.
    among_equals = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    vectors = vectors.withColumn("place", among_equals).filter(F.col("place") <= k + 1).drop("place")
    vectors, queries = materialize(vectors, "vectors"), queries.drop("copies")
    seeds = spark.sparkContext.broadcast(vectors.orderBy(F.desc("size"), "id").limit(SEEDS).toArrow())

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = _frame(seeds.value, "copies")
        for batch in batches:
            if not batch.num_rows:
                continue
            block = {"id": batch["id"].to_numpy(zero_copy_only=False), "v": matrix(batch["v"]), "size": batch["size"].to_numpy(), "bound": np.full(batch.num_rows, -np.inf)}
            yield batch.append_column("bound", pa.array(search(block, first, k).bound))

    queries = materialize(queries.mapInArrow(bounded, queries.schema.simpleString()[7:-1] + ", bound double"), "queries")
    n_queries, n_vectors = queries.count(), vectors.count()
    blocks, buckets = -(-n_queries // QUERIES) or 1, -(-n_vectors // BUCKET) or 1
    # Ranges of length, then id: many vectors of one length share no single bucket.
    dealt = materialize(vectors.repartitionByRange(buckets, "size", "id").withColumn("bucket", F.spark_partition_id()), "buckets")
    longest = dealt.groupBy("bucket").agg(F.max("size").alias("longest"))
    # A block of queries only meets the buckets that one of its queries can't skip.
    need = F.when(F.col("bound") > 0, F.col("bound") / F.greatest("size", F.lit(1e-12))).otherwise(0.0)
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")).withColumn("need", need)
    reach = {r.bucket: r.longest for r in longest.collect()}  # one number per bucket
    open_buckets = F.filter(F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(x).alias("longest")) for b, x in sorted(reach.items())]) if reach else F.expr("cast(array() as array<struct<bucket: int, longest: double>>)"), lambda b: b["longest"] >= F.col("need") - 1e-9)
    left = asked.select("block", F.explode(F.transform(open_buckets, lambda b: b["bucket"])).alias("bucket"), *_COLUMNS, "bound")
    right = dealt.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "bucket", *_COLUMNS, "copies")

    def meet(some: pa.Table, found: pa.Table) -> pa.Table:
        names = ("query_id", "score", "vec_id")
        if not some.num_rows or not found.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in names})
        block = _frame(some, "bound")
        q, score, ids = search(block, _frame(found, "copies"), k).rows
        return pa.table(dict(zip(names, (block["id"][q], score, ids))))

    met = left.groupBy("block", "bucket").cogroup(right.groupBy("block", "bucket")).applyInArrow(meet, "query_id long, score long, vec_id long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = quantised(read_table(spark, tables, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.filter(F.col("id") % 20 == 0))
