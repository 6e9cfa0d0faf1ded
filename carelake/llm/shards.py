"""Sharding by best-fit-decreasing bin packing.

Documents with equal texts form groups that must not be split.  Groups sorted by
falling size enter the bin in which they leave the least room, found in a
balanced tree of the bins' remaining capacities.

Best fit treats groups of equal size alike, so the packing needs only how many
groups have each size: it puts as many as fit into the tightest bin at once.
There are few sizes however large the corpus, because n different sizes take at
least n * n / 2 bytes.  The groups themselves never leave the executors; they are
numbered among those of their size, and the number tells the bin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.ordering import place_rows, running_totals
from carelake.sources.sinks import store_work_table

#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Documents that are numbered together, on average.
NUMBERED_TOGETHER = 10_000

#: So many groups of one size in one bin: size, bin, number of groups.
Run = tuple[int, int, int]
#: A tree node: (remaining capacity, bin), priority, smaller and larger nodes.
Node = tuple[tuple[int, int], int, "Node | None", "Node | None"] | None


def _merge(a: Node, b: Node) -> Node:
    if a is None or b is None:
        return a or b
    if a[1] > b[1]:
        return a[0], a[1], a[2], _merge(a[3], b)
    return b[0], b[1], _merge(a, b[2]), b[3]


def _split(node: Node, key: tuple[int, int]) -> tuple[Node, Node]:
    """Nodes below ``key`` and the others."""
    if node is None:
        return None, None
    if node[0] < key:
        below, above = _split(node[3], key)
        return (node[0], node[1], node[2], below), above
    below, above = _split(node[2], key)
    return below, (node[0], node[1], above, node[3])


def _insert(tree: Node, room: int, bin_: int) -> Node:
    below, above = _split(tree, (room, bin_))
    # Priorities must only look random for the tree to stay balanced; this keeps runs alike.
    return _merge(_merge(below, ((room, bin_), hash((room, bin_, 7)), None, None)), above)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack ``counts[size]`` groups of every size into as few bins of ``capacity`` as best fit finds.

    Sizes are positive.  A group larger than the capacity gets a bin of its own.
    """
    runs, tree, opened = [], None, 0
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            tight, fitting = _split(tree, (size, -1))
            if fitting is None:
                room, bin_ = capacity, opened
                opened += 1
            else:
                first = fitting
                while first[2] is not None:
                    first = first[2]
                room, bin_ = first[0]
                _, fitting = _split(fitting, (room, bin_ + 1))
            # The bin stays the tightest one for further groups of this size.
            n = min(left, max(1, room // size))
            runs.append((size, bin_, n))
            left -= n
            tree = _merge(tight, fitting)
            if room > size * n:
                tree = _insert(tree, room - size * n, bin_)
    return runs


def pack_evenly(counts: Mapping[int, int], n_bins: int) -> list[Run]:
    """Pack ``counts[size]`` groups of every size into ``n_bins`` bins of the smallest capacity found that best fit meets.

    A group above the mean of what is left gets a bin of its own first, as no capacity could even it out.
    """
    counts, alone = dict(counts), []
    left = sum(size * n for size, n in counts.items())
    for size in sorted(counts, reverse=True):
        while counts[size] and len(alone) < n_bins - 1 and size * (n_bins - len(alone)) > left:
            alone.append((size, len(alone), 1))
            counts[size] -= 1
            left -= size
        if counts[size]:
            break
    free = n_bins - len(alone)

    def attempt(capacity: int) -> list[Run] | None:
        runs = best_fit_decreasing(counts, capacity)
        fits = all(bin_ < free and size <= capacity for size, bin_, _ in runs)
        return runs if fits else None

    capacity = -(-left // free)
    failed, step = capacity - 1, 1
    while (packed := attempt(capacity)) is None:
        failed, capacity, step = capacity, capacity + step, step * 2
    while capacity - failed > 1:
        middle = (failed + capacity) // 2
        if (tried := attempt(middle)) is None:
            failed = middle
        else:
            capacity, packed = middle, tried
    return alone + [(size, len(alone) + bin_, n) for size, bin_, n in packed]


def bin_of(spark: SparkSession, runs: Sequence[Run], size: Column, number: Column) -> Column:
    """The bin of the group that is the ``number``-th of its ``size``, from 1, by the packing ``runs``."""
    ordered = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)
    ends = np.cumsum(ordered[:, 2])
    sizes, first = np.unique(ordered[:, 0], return_index=True)
    # One entry per run, and so few per size.
    packing = spark.sparkContext.broadcast((sizes, (ends - ordered[:, 2])[first], ends, ordered[:, 1]))

    @F.arrow_udf("int")
    def find(size: pa.Array, number: pa.Array) -> pa.Array:
        sizes, earlier, ends, bins = packing.value
        place = earlier[np.searchsorted(sizes, size.to_numpy())] + number.to_numpy()
        return pa.array(bins[np.searchsorted(ends, place)], pa.int32())

    return find(size, number)


def shard_documents(docs: DataFrame, n_shards: int | None = None, *, capacity: int | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every document to a shard: one of ``n_shards`` of nearly equal bytes, or of as few as hold ``capacity`` bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text plus ``OVERHEAD``),
    ``text_crc32``, ``shard`` and ``slot``, the document's place in its shard,
    from 0 without gaps.  Equal texts share a shard, which is theirs alone if
    they exceed the capacity; NULL counts as empty.
    Repeated rows are documents of their own.
    """
    if (n_shards is None) == (capacity is None):
        raise ValueError("give either n_shards or capacity")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    items = store_work_table(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("crc"), F.unhex(F.md5(text)).alias("digest")), "shard-items")
    groups = items.groupBy("digest", "crc").agg(F.sum("size").alias("total"), F.count("*").alias("copies"))
    placed = place_rows(groups, ["total"], [F.col("digest"), F.col("crc")])
    sizes = placed.groupBy("total").agg(F.count("*").alias("n"), F.sum("copies").alias("copies")).collect()
    counts = {r.total: r.n for r in sizes}
    runs = pack_evenly(counts, n_shards) if capacity is None else best_fit_decreasing(counts, capacity)
    homes = running_totals(placed, ["total"], {"number": F.lit(1)}).select(
        "digest", "crc", bin_of(docs.sparkSession, runs, F.col("total"), F.col("number")).alias("shard"))

    filled = len({bin_ for _, bin_, _ in runs})
    together = max(1, -(-sum(r.copies for r in sizes) // (max(filled, 1) * NUMBERED_TOGETHER)))
    placed_items = items.join(homes, ["digest", "crc"]).select(
        "id", "size", "crc", "shard", F.pmod(F.xxhash64("id", "crc"), F.lit(together)).alias("part"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed_items.groupBy("shard", "part").agg(F.count("*").alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "part").orderBy("id", "crc")
    return (placed_items.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "part"])
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("offset") + F.col("place") - 1).alias("slot")))


def run_sharding(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; the shards do not grow (``grown_shard`` is NULL)."""
    sharded = shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), 40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
