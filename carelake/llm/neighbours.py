"""Approximate nearest neighbours from a kd-tree over a few stable projections.

Gaussian projections keep distances in distribution: a squared distance, projected
to ``PROJECTIONS`` dimensions, is the squared distance times a chi-square
variable.  A kd-tree over the projected vectors hands out candidates by rising
projected distance, leaf by leaf, and each is verified on its original vector.
The search stops when the chi-square test says that a vector nearer than the
worst one kept would have turned up by now with probability ``CONFIDENCE``.

The largest inner product is turned into the smallest distance by one more
dimension that lifts all vectors to the same length.  Vectors are indexed in
blocks, so neither an index nor a search ever needs the whole table in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources.sinks import store_work_table

#: Even, so that the chi-square distribution has a closed form.
PROJECTIONS = 8
CONFIDENCE = 0.95
#: Vectors in an index block, in a leaf of its tree, and queries searched for at a time.
BLOCK, LEAF, QUERIES = 8192, 64, 1024
#: Leaves verified between two stopping tests.
STEP = 8


def chi_square_quantile(p: float, dimensions: int) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if 1 - tail < p else (low, x)
    return high


def projection(dimensions: int) -> np.ndarray:
    return np.random.default_rng(12).standard_normal((dimensions + 1, PROJECTIONS))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors over the longest length, with one more component that makes them unit vectors."""
    scaled = vectors / longest
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))])


def tree_order(points: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Rows of ``points`` in the order of a kd-tree's leaves, and where each leaf starts.

    Nodes split at the median of their widest dimension; equal points keep their order.
    """
    leaves: list[np.ndarray] = []
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        waiting += [rows[len(rows) // 2:], rows[:len(rows) // 2]]
    return np.concatenate(leaves), np.cumsum([0] + [len(x) for x in leaves[:-1]]).tolist()


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products found in one block for every query: query id, vector id, score.

    ``ids`` ascend, so that of equal vectors those with the smallest ids come first.
    """
    project = projection(vectors.shape[1])
    points = lifted(vectors, longest) @ project
    order, starts = tree_order(points)
    ids, vectors, points = ids[order], vectors[order], points[order]
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    ends = np.array(starts[1:] + [len(ids)])
    lengths = np.linalg.norm(queries, axis=1)
    aims = (queries / lengths[:, None]) @ project[:-1]
    enough = chi_square_quantile(CONFIDENCE, PROJECTIONS)
    found = []
    for query_id, query, length, aim in zip(query_ids, queries, lengths, aims):
        outside = np.maximum(0, np.maximum(low - aim, aim - high))
        nearest = (outside ** 2).sum(axis=1)
        leaves = np.argsort(nearest, kind="stable")
        best_scores, best_ids = np.empty(0), np.empty(0, np.int64)
        for at in range(0, len(leaves), STEP):
            if len(best_ids) == k:
                # Squared distance of the worst one kept, both sides lifted to unit length.
                worst = max(0.0, 2 - 2 * best_scores[-1] / (length * longest))
                if nearest[leaves[at]] > enough * worst:
                    break
            rows = np.concatenate([np.arange(starts[x], ends[x]) for x in leaves[at:at + STEP]])
            scores = np.einsum("ij,j->i", vectors[rows], query)
            keep = ids[rows] != query_id
            if len(best_ids) == k:
                keep &= scores >= best_scores[-1]
            scores, names = np.append(best_scores, scores[keep]), np.append(best_ids, ids[rows[keep]])
            first = np.lexsort((names, -scores))[:k]
            best_scores, best_ids = scores[first], names[first]
        found.append((np.full(len(best_ids), query_id), best_ids, best_scores))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, *, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products found for every row where ``is_query`` holds, among all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.  Vectors that are NULL, zero, or hold a NULL or non-finite
    component take no part, and neither do those whose number of components is
    not the most frequent one.  Rows without an id take no part either.
    """
    spark = vectors.sparkSession
    parts = F.col(vector_col).cast("array<double>")
    usable = (F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(parts, lambda x: x != 0) & F.col(id_col).isNotNull())
    clean = store_work_table(vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), parts.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")),
        "neighbour-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    shape = (clean.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.sqrt(F.max(squares)).alias("longest"))
             .orderBy(F.desc("n"), "width").first())
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("vector") == shape.width)
    blocks = -(-shape.n // BLOCK)
    asking = clean.where("asks")
    chunks = max(1, -(-asking.count() // QUERIES))

    def packed(rows: DataFrame, group: Column, name: str, prefix: str) -> DataFrame:
        pairs = F.sort_array(F.collect_list(F.struct("id", "vector")))
        return rows.groupBy(group.alias(name)).agg(pairs.alias("pairs")).select(
            name, F.col("pairs.id").alias(f"{prefix}_ids"), F.flatten("pairs.vector").alias(f"{prefix}_vectors"))

    indexed = packed(clean, F.pmod(F.xxhash64("id"), F.lit(blocks)), "block", "block")
    asked = (packed(asking, F.pmod(F.xxhash64("id", F.lit("query")), F.lit(chunks)), "chunk", "query")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    longest, width = shape.longest, shape.width

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, flat, query_ids, query_flat = (c[row].values.to_numpy() for c in batch.columns)
                found = search_block(ids, flat.reshape(-1, width), query_ids, query_flat.reshape(-1, width), longest, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = (indexed.join(asked, "block").select("block_ids", "block_vectors", "query_ids", "query_vectors")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
