"""Exact top-k search by inner product, longest vectors first.

No inner product exceeds the product of both lengths.  Vectors are therefore
laid out by descending length, and a query stops where even a vector in its own
direction could not reach the worst score it keeps.  Before that, most vectors
are ruled out by part of their components: a singular-value rotation moves most
of all lengths into the leading components, the inner product over those is
added up, and the Cauchy-Schwarz inequality bounds what the rest can add.  Only
vectors whose bound reaches the worst kept score are multiplied in full.

Components are whole numbers, so scores are exact.  The search takes two
rounds: the longest vectors give every query a score to beat, then the queries
visit all bands of vectors that can still beat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources.sinks import store_work_table

#: Vectors in a block, queries in a chunk, vectors bounded at once, and chunks that visit a band in one task.
BLOCK, QUERIES, STEP, LANE = 8192, 1024, 2048, 32
#: Most bands of vectors; their greatest lengths are known to every task.
BANDS = 1000
#: Share of all squared lengths that the leading components hold.
LEADING = 0.75
#: Bounds are computed in floating point; this much of the greatest possible product covers the rounding.
SLACK = 1e-9
LONG = np.iinfo(np.int64)


def whole(flat: np.ndarray, sizes: np.ndarray, width: int, scale: float) -> np.ndarray:
    """Vectors laid end to end as rows of whole numbers, ``floor(scale * x)``, filled up with zeros."""
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = np.nan_to_num(np.floor(scale * flat))
    return rows


def exact_scores(vectors: np.ndarray, query: np.ndarray, safe: bool) -> np.ndarray:
    """Inner products as whole numbers; those outside the range of a long take its nearest value."""
    if safe:
        return (vectors @ query).astype(np.int64)
    other = [int(x) for x in query]
    return np.array([min(LONG.max, max(LONG.min, sum(int(x) * y for x, y in zip(v, other)))) for v in vectors], np.int64)


def floor_of(score: np.ndarray | int) -> np.ndarray | float:
    """A score as a floating-point number that is not above it."""
    score = np.asarray(score, float)
    return np.where(np.abs(score) < 2.0 ** 53, score, score - np.abs(score) * SLACK)


class Search:
    """The best ``k`` found so far for a chunk of queries; ``floors`` are scores that a result must reach."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, rotation: np.ndarray, lead: int,
                 k: int) -> None:
        self.ids, self.queries, self.floors, self.k = ids, queries, floors.copy(), k
        self.rotation, self.lead = rotation, lead
        self.lengths, self.head, self.rest = self.turn(queries)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)

    def turn(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lengths, leading rotated components, and the length of the rest."""
        turned = vectors @ self.rotation
        return np.linalg.norm(vectors, axis=1), turned[:, :self.lead], np.linalg.norm(turned[:, self.lead:], axis=1)

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> int:
        """Search one block; returns how many inner products were computed in full."""
        lengths, head, rest = self.turn(vectors)
        order = np.lexsort((ids, -lengths))
        ids, vectors, lengths, head, rest = ids[order], vectors[order], lengths[order], head[order], rest[order]
        safe, full = self.lengths.max() * lengths[0] < 2.0 ** 53, 0
        for at in range(0, len(ids), STEP):
            possible = self.lengths * lengths[at] * (1 + SLACK)
            live = np.flatnonzero(~(possible < self.floors))  # a product too large for floating point stays in
            if not len(live):
                break
            part = slice(at, at + STEP)
            bound = self.head[live] @ head[part].T + np.outer(self.rest[live], rest[part])
            near = ~(bound < (self.floors[live] - SLACK * possible[live])[:, None])
            for q, row in zip(live[near.any(axis=1)], near[near.any(axis=1)]):
                rows = at + np.flatnonzero(row)
                rows = rows[ids[rows] != self.ids[q]]
                full += len(rows)
                scores = exact_scores(vectors[rows], self.queries[q], safe)
                good = scores >= self.floors[q]
                if good.any():
                    self.keep(q, ids[rows[good]], scores[good])
        return full

    def keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.best[q][0], ids), np.append(self.best[q][1], scores)
        first = np.lexsort((ids, ~scores))[:self.k]  # ~x falls as x rises and never overflows
        self.best[q] = ids[first], scores[first]
        if len(first) == self.k:
            self.floors[q] = max(self.floors[q], floor_of(scores[first[-1]]))

    def found(self) -> pa.RecordBatch:
        """All results as rows of query id, vector id and score."""
        counts = [len(ids) for ids, _ in self.best]
        ids, scores = (np.concatenate([x[i] for x in self.best]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, counts)), pa.array(ids), pa.array(scores)],
                                          ["query_id", "vec_id", "score"])


def rotation_of(vectors: DataFrame, width: int, scale: float) -> tuple[np.ndarray, int]:
    """The singular-value rotation of all vectors, and how many components lead.

    Tasks add up products of components; only ``width`` squared sums reach the driver.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            lists = batch.column(0)
            rows = whole(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), width, scale)
            rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)  # a few long vectors do not decide alone
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "total"])

    total = np.zeros(width * width)
    for row in vectors.select("vector").mapInArrow(products, "cell long, total double").groupBy("cell").sum("total").collect():
        total[row[0]] = row[1]
    energy, rotation = np.linalg.eigh(total.reshape(width, width))
    held = np.cumsum(energy[::-1]) / max(energy.sum(), 1e-300)
    return np.ascontiguousarray(rotation[:, ::-1]), min(width, int(np.searchsorted(held, LEADING)) + 1)


def length_blocks(vectors: DataFrame, bands: int) -> DataFrame:
    """Vectors by descending length in ``bands`` of about equal size, each cut into blocks of at most ``BLOCK``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, part, waiting = TaskContext.get().partitionId(), 0, []

        def block(rows: pa.Table) -> pa.RecordBatch:
            lists = rows.column("vector").combine_chunks()
            return pa.RecordBatch.from_pydict({
                "band": [band], "part": [part], "length": [rows.column("length")[0].as_py()],
                "ids": [rows.column("id").to_numpy()], "flat": [lists.flatten().to_numpy()],
                "sizes": [lists.value_lengths().to_numpy()]})

        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= BLOCK:
                rows = pa.Table.from_batches(waiting)
                yield block(rows[:BLOCK])
                part, waiting = part + 1, rows[BLOCK:].to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    ordered = vectors.repartitionByRange(bands, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    return ordered.select("id", "vector", "length").mapInArrow(
        cut, "band long, part long, length double, ids array<long>, flat array<double>, sizes array<int>")


def exact_neighbours(vectors: DataFrame, is_query: Column, k: int, *, scale: float = 1024, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of every row where ``is_query`` holds with all other rows.

    Components count as the whole numbers ``floor(scale * x)``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and fewer rows than ``k`` give fewer results.  Vectors that are
    NULL or hold a NULL or non-finite component take no part, nor do rows
    without an id.  A shorter vector counts as if zeros followed.  Rows that
    repeat an id are candidates each, but never of that id; as a query the
    smallest of their vectors counts.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    parts = F.col(vector_col).cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.col(id_col).isNotNull()
    clean = vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), parts.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.sqrt(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x * x)).alias("length"))
    shape = clean.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max(F.size("vector")).alias("width")).first()
    if not shape.asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(1, shape.width)
    rotation, lead = rotation_of(clean, width, scale)
    blocks = store_work_table(length_blocks(clean, min(BANDS, -(-shape.n // BLOCK))), "search-blocks")
    bands = blocks.groupBy("band").agg(F.max("length").alias("length")).orderBy("band").collect()
    chunks = -(-shape.asking // QUERIES)
    lanes = -(-chunks // LANE)

    def packed(queries: DataFrame) -> DataFrame:
        """Queries in chunks, each with the bands it has to visit at most."""
        # Rounding down moves a vector by less than the root of its width.
        longest = F.array(*[F.lit(b.length * scale + width ** 0.5) for b in bands])
        own = F.col("length") * scale + F.lit(width ** 0.5)
        reach = F.size(F.filter(longest, lambda x: x * own * (1 + SLACK) >= F.col("floor")))
        rows = F.sort_array(F.collect_list(F.struct("id", "vector", "floor")))
        return (queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"))
                .agg(F.max(reach).alias("reach"), rows.alias("rows"))
                .select("chunk", "reach", F.col("rows.id").alias("query_ids"), F.flatten("rows.vector").alias("query_flat"),
                        F.transform("rows.vector", F.size).alias("query_sizes"), F.col("rows.floor").alias("floors")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, state = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, query_flat, query_sizes, floors, ids, flat, sizes = (
                    c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
                if batch.column(0)[row] != chunk:
                    if state:
                        yield state.found()
                    chunk = batch.column(0)[row]
                    state = Search(query_ids, whole(query_flat, query_sizes, width, scale), floors, rotation, lead, k)
                state.visit(ids, whole(flat, sizes, width, scale))
        if state:
            yield state.found()

    def visited(pairs: DataFrame) -> DataFrame:
        return pairs.select("chunk", "query_ids", "query_flat", "query_sizes", "floors", "ids", "flat", "sizes").mapInArrow(
            search, "query_id long, vec_id long, score long")

    queries = (clean.where("asks").groupBy("id").agg(F.min(F.struct("vector", "length")).alias("row"))
               .select("id", "row.*", F.lit(float("-inf")).alias("floor")))
    longest = (F.col("band") == bands[0].band) & (F.col("part") == 0)
    # One block, so its size is bounded.
    first = store_work_table(visited(packed(queries).withColumn("band", F.lit(bands[0].band).cast("long"))
                                     .join(F.broadcast(blocks.where(longest)), "band")), "search-first")
    beaten = (first.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("worst"))
              .where(F.col("n") == k).select("id", (F.col("worst") - F.abs("worst") * SLACK).alias("beaten")))
    again = packed(queries.join(beaten, "id", "left").withColumn("floor", F.coalesce("beaten", "floor")))
    band = F.element_at(F.array(*[F.lit(b.band) for b in bands]), F.col("place"))
    visits = (again.where("reach > 0").withColumn("place", F.explode(F.sequence(F.lit(1), F.col("reach"))))
              .withColumn("band", band).withColumn("lane", F.pmod("chunk", F.lit(lanes))))
    others = blocks.where(~longest).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    rest = visited(visits.join(others, ["band", "lane"]))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_exact_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 largest inner products of every hundredth embedding with all others, exactly."""
    return exact_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0, 10)
