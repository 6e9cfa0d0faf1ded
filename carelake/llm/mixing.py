"""Mixing sources to target weights by min-cost flow.

Documents may belong to several sources.  They are summed up by membership
pattern, the set of sources a document belongs to, and a flow routes each
pattern's words to its sources' quotas.  Using a pattern again costs more each
time, so words are repeated only where a quota cannot be met otherwise, and
evenly.  The flow network has one node per pattern and source; documents never
reach the driver.

Within a pattern all documents are taken equally often, and a seeded part of
them once more.  That part is cut off a hashed order of buckets by running sums;
only the bucket at the cut is looked at document by document.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.sinks import store_work_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be used, and the rising price of each use.
USE_COSTS = (0, 1, 3)
#: Documents in a bucket of the seeded order, on average.
BUCKET_DOCUMENTS = 1000
SEED = "mix"

Source = str | None
Pattern = tuple[Source, ...]


def source_quotas(sizes: dict[Source, int], weights: Sequence[float] = WEIGHTS,
                  most: int = len(USE_COSTS)) -> dict[Source, float]:
    """Share the sum of all sizes among the sources by weight, none above ``most`` times its size.

    What a source cannot take is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    quotas: dict[Source, float] = {}
    left, still = float(sum(sizes.values())), list(order)
    while still:
        unit = left / sum(weight[s] for s in still)
        full = [s for s in still if weight[s] * unit > most * sizes[s]]
        if not full:
            return quotas | {s: weight[s] * unit for s in still}
        for s in full:
            quotas[s] = float(most * sizes[s])
            left -= quotas[s]
        still = [s for s in still if s not in quotas]
    return quotas


def route_words(sizes: dict[Pattern, int], quotas: dict[Source, float],
                costs: Sequence[int] = USE_COSTS) -> dict[Pattern, float]:
    """Words to take from every pattern: the cheapest flow among those that fill the quotas best.

    Successive cheapest paths, for each group of sources that patterns connect.
    """
    group = {s: s for s in quotas}

    def top(s: Source) -> Source:
        while group[s] != s:
            s = group[s]
        return s

    for pattern in sizes:
        for s in pattern[1:]:
            group[top(s)] = top(pattern[0])
    members: dict[Source, list[Pattern]] = defaultdict(list)
    for pattern in sizes:
        members[top(pattern[0])].append(pattern)

    taken: dict[Pattern, float] = {}
    for patterns in members.values():
        # Arcs as [to, capacity, cost]; an arc and its reverse are neighbours in the list.
        arcs: list[list] = []
        leaving: dict[object, list[int]] = defaultdict(list)

        def link(a: object, b: object, capacity: float, cost: int) -> None:
            for x, y, room, price in ((a, b, capacity, cost), (b, a, 0.0, -cost)):
                leaving[x].append(len(arcs))
                arcs.append([y, room, price])

        for pattern in patterns:
            for cost in costs:
                link("start", (pattern,), float(sizes[pattern]), cost)
            for s in pattern:
                link((pattern,), ("source", s), float("inf"), 0)
        for s in {s for pattern in patterns for s in pattern}:
            link(("source", s), "end", quotas[s], 0)
        while True:
            price, via, queue = {"start": 0}, {}, deque(["start"])
            while queue:
                node = queue.popleft()
                for k in leaving[node]:
                    to, room, cost = arcs[k]
                    if room > 1e-6 and price[node] + cost < price.get(to, float("inf")):
                        price[to], via[to] = price[node] + cost, k
                        queue.append(to)
            if "end" not in via:
                break
            path, node = [], "end"
            while node != "start":
                path.append(via[node])
                node = arcs[via[node] ^ 1][0]
            flow = min(arcs[k][1] for k in path)
            for k in path:
                arcs[k][1] -= flow
                arcs[k ^ 1][1] += flow
        for pattern in patterns:
            taken[pattern] = sum(arcs[k ^ 1][1] for k in leaving["start"] if arcs[k][0] == (pattern,))
    return taken


def fill_up(docs: pd.DataFrame) -> pd.DataFrame:
    """Give one more use to documents of the bucket at the cut, so that their words come nearest to ``room``.

    Documents are added in seeded order while they fit; then single documents
    are added, removed or exchanged as long as that brings the sum nearer.
    """
    docs = docs.sort_values(["rank", "id", "size"], kind="stable", ignore_index=True)
    sizes = np.append(docs["size"].to_numpy(float), 0.0)  # the last one stands for no document
    more, room = np.zeros(len(sizes), bool), docs["room"].iloc[0]
    for k, size in enumerate(sizes[:-1].tolist()):
        if size <= room:
            more[k], room = True, room - size
    while True:
        out, into = np.append(np.flatnonzero(more[:-1]), len(docs)), np.append(np.flatnonzero(~more[:-1]), len(docs))
        gaps = np.abs(room - (sizes[into][None, :] - sizes[out][:, None]))
        i, j = np.unravel_index(gaps.argmin(), gaps.shape)
        if gaps[i, j] > abs(room) - 0.5:
            break
        room -= sizes[into[j]] - sizes[out[i]]
        more[out[i]], more[into[j]] = False, True
    docs["uses"] += more[:-1]
    return docs.drop(columns=["rank", "room"])


@F.arrow_udf(T.LongType())
def word_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words of a text, split at ASCII white space (NULL: none)."""
    for texts in batches:
        yield pa.array([len((t.as_py() or "").encode("utf-8", "replace").split()) for t in texts], pa.int64())


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, *, id_col: str = "doc_id",
                  text_col: str = "text", sources_col: str = "sources", seed: str = SEED) -> DataFrame:
    """How often the mix uses each document: id, ``sources``, ``size`` in words and ``uses`` (0 to 3).

    ``sources_col`` is an array of the sources a document belongs to; a NULL or
    empty array counts as the one source NULL.  The result also carries
    ``source_size`` and ``target`` of the first source.  Texts without words
    have size 0 and are used like the others of their pattern.  The same input
    and seed give the same mix.
    """
    spark = docs.sparkSession
    sources = F.sort_array(F.array_distinct(F.coalesce(sources_col, F.array(F.lit(None).cast("string")))), asc=False)
    sources = F.when(F.size(sources) == 0, F.array(F.lit(None).cast("string"))).otherwise(F.reverse(sources))
    sized = store_work_table(docs.select(F.col(id_col).alias("id"), sources.alias("pattern"),
                                         word_count(text_col).alias("size")), "mix-sizes")
    found = sized.groupBy("pattern").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    patterns = {tuple(r.pattern): r for r in found}
    source_sizes: dict[Source, int] = defaultdict(int)
    for pattern, r in patterns.items():
        for s in pattern:
            source_sizes[s] += r["size"]
    # Quotas share all words once, also those that belong to several sources.
    scale = sum(r["size"] for r in found) / max(sum(source_sizes.values()), 1)
    quotas = {s: q * scale for s, q in source_quotas(source_sizes, weights, len(USE_COSTS)).items()}
    taken = route_words({p: r["size"] for p, r in patterns.items()}, quotas)

    rows = []
    for pattern, r in patterns.items():
        uses = min(int(taken[pattern] // r["size"]), len(USE_COSTS)) if r["size"] else 1
        rows.append((list(pattern), source_sizes[pattern[0]], quotas[pattern[0]], uses,
                     taken[pattern] - uses * r["size"], -(-r["n"] // BUCKET_DOCUMENTS)))
    plan = spark.createDataFrame(rows, T.StructType([
        T.StructField("pattern", T.ArrayType(T.StringType())), T.StructField("source_size", T.LongType()),
        T.StructField("target", T.DoubleType()), T.StructField("uses", T.IntegerType()),
        T.StructField("extra", T.DoubleType()), T.StructField("buckets", T.LongType())]))
    # One row per pattern, as collected above.  Arrays compare NULL members as equal.
    planned = sized.join(F.broadcast(plan), "pattern").withColumn("rank", F.xxhash64("id", F.lit(seed)))
    planned = planned.withColumn("bucket", F.pmod("rank", "buckets"))
    before = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (planned.groupBy("pattern", "bucket", "extra").agg(F.sum("size").alias("size"))
            .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .where("before <= extra").groupBy("pattern")
            .agg(F.max("bucket").alias("cut"), F.max_by(F.col("extra") - F.col("before"), "bucket").alias("room")))
    # Again one row per pattern.
    marked = planned.join(F.broadcast(cuts), "pattern", "left")
    columns = ["id", "pattern", "size", "source_size", "target", "uses"]
    clear = marked.where("cut is null or bucket != cut").withColumn(
        "uses", F.col("uses") + F.coalesce(F.col("bucket") < F.col("cut"), F.lit(False)).cast("int"))
    at_cut = marked.where("bucket = cut").select(*columns, "rank", "room")
    schema = T.StructType([f for f in marked.select(*columns).schema])
    chosen = at_cut.groupBy("pattern").applyInPandas(fill_up, schema)
    return clear.select(*columns).union(chosen.select(*columns)).select(
        F.col("id").alias(id_col), F.col("pattern").alias("sources"), "size", "source_size", "target",
        F.least("uses", F.lit(len(USE_COSTS))).alias("uses"))


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents, each belonging to its one source, with the words it takes from every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").withColumn("sources", F.array("source"))
    return mix_documents(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("uses")).alias("taken"))
