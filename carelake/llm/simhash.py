"""Near-duplicate groups by SimHash fingerprints, compared exactly tile by tile.

A 64-bit fingerprint takes the majority of the bits of a text's shingle
hashes.  Two fingerprints link when they differ in at most ``radius`` bits,
and linked documents form groups, however long the chain between them.

The distinct fingerprints are packed into tiles of equal bit count.  Numbers
of set bits that differ by more than the radius rule a link out, so only tiles
of nearby bit counts meet; for those, numpy compares every fingerprint of one
with every fingerprint of the other.  A tile pair reports a spanning forest
of its links instead of the links themselves, so a group of many thousand
copies costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import words
from carelake.operators.components import component_labels
from carelake.sources.sinks import store_work_table

#: Fingerprints in a tile (256 KB), and the block of a tile pair compared at once (fits a core's cache).
TILE = 1 << 15
BLOCK_ROWS, BLOCK_COLS = 32, 4096
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``, repeats included; 0 for a text without words.

    A text of fewer words than ``shingle`` counts as one shingle.
    """
    parts = words(text)
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    first = min(shingle, len(parts)) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(parts) - first].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[first:].tolist())),
                         ">u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def spanning_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, hub) that connect the fingerprints of ``a`` and ``b`` as all their near pairs do.

    ``a`` and ``b`` may be the same array; otherwise only pairs across the two count.
    """
    nodes, offset = (a, 0) if a is b else (np.concatenate([a, b]), len(a))
    label = np.arange(len(nodes))
    for i in range(0, len(a), BLOCK_ROWS):
        for j in range(i // BLOCK_COLS * BLOCK_COLS if a is b else 0, len(b), BLOCK_COLS):
            near = np.bitwise_count(a[i:i + BLOCK_ROWS, None] ^ b[None, j:j + BLOCK_COLS]) <= radius
            if not near.any():
                continue
            rows, cols = np.nonzero(near)
            pairs = np.stack([label[rows + i], label[cols + j + offset]], axis=1)
            pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
            if len(pairs):
                root: dict[int, int] = {}

                def top(x: int) -> int:
                    while x in root:
                        x = root[x]
                    return x

                for x, y in pairs.tolist():
                    x, y = top(x), top(y)
                    if x != y:
                        root[max(x, y)] = min(x, y)
                renamed = np.arange(len(nodes))
                for x in sorted(root):  # a root is smaller than what it stands for, so it is final by now
                    renamed[x] = renamed[root[x]]
                label = renamed[label]
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Spanning links (``fp``, ``hub``) between distinct fingerprints within ``radius`` bits.

    ``fingerprints`` has one column ``fp`` of distinct long values.
    """
    ones = F.bit_count("fp")
    counts = {r.ones: r.n for r in fingerprints.groupBy(ones.alias("ones")).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return fingerprints.select("fp", F.col("fp").alias("hub"))
    spread = max(-(-n // TILE) for n in counts.values())
    tiles_of = F.create_map(*[F.lit(int(x)) for k, n in counts.items() for x in (k, -(-n // TILE))])
    tiles = store_work_table(
        fingerprints.select("fp", ones.alias("ones"))
        .withColumn("tile", F.pmod(F.xxhash64("fp"), tiles_of[F.col("ones")]))
        .groupBy("ones", "tile").agg(F.sort_array(F.collect_list("fp")).alias("fps")), "simhash-tiles")
    # A tile goes to the bit counts from its own upwards, once each; the tiles there are repeated
    # over the lanes, so that the pairs of a frequent bit count spread over many tasks.
    near = F.explode(F.sequence(F.col("ones"), F.col("ones") + radius))
    left = tiles.select(near.alias("meet"), F.pmod("tile", F.lit(spread)).alias("lane"),
                        F.struct("ones", "tile").alias("key_a"), F.col("fps").alias("a"))
    right = tiles.select(F.col("ones").alias("meet"), F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("lane"),
                         F.struct("ones", "tile").alias("key_b"), F.col("fps").alias("b"))
    met = left.join(right, ["meet", "lane"]).where("key_a <= key_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (batch.column(c)[row].values.to_numpy().view(np.uint64) for c in (0, 1))
                fp, hub = spanning_links(a, a if batch.column(2)[row].as_py() else b, radius)
                yield pa.RecordBatch.from_arrays([pa.array(fp.view(np.int64)), pa.array(hub.view(np.int64))],
                                                 ["fp", "hub"])

    return (met.select("a", "b", (F.col("key_a") == F.col("key_b")).alias("same"))
            .mapInArrow(compare, "fp long, hub long"))


def near_duplicates(docs: DataFrame, *, shingle: int = 4, radius: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents that can be reached
    over links, the document itself included.  Texts that are NULL or have no
    words have fingerprint zero and link like any other.  Repeated rows give
    repeated results; an empty table gives no rows.  Other columns are not read.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fp"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    printed = store_work_table(
        source.mapInArrow(prints, f"id {source.schema['id'].dataType.simpleString()}, fp long"), "simhash-prints")
    firsts = printed.groupBy("fp").agg(F.min("id").alias("first"))
    links = store_work_table(fingerprint_links(firsts.select("fp"), radius), "simhash-links")
    labels = component_labels(links.union(links.select("hub", "hub")), "fp", "hub")
    grouped = firsts.join(labels, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    return (printed.join(grouped.join(smallest, "component").select("fp", "smallest"), "fp")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.col("smallest").alias("component_id")))


def run_near_duplicates(spark, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
