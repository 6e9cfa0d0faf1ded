"""The prefix trie of conversations, and what sharing its prefixes saves.

Conversations that open with the same turns share a node for each of them.
Totals over every subtree come from parallel tree contraction, so a chain of
a million turns costs a few dozen rounds of joins instead of a million:

* rake: all leaves add their totals to their parents and go;
* compress: of the nodes with a single child, those go that come before both
  neighbours in a fixed order; what they hold passes to their parent, and their
  child moves up;
* when only the root was left, the rounds are undone from the last to the
  first: a compressed node's total is its own share and its child's total.

Rounds are written to the shared folder, so a lost executor repeats at most one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.ordering import place_rows, running_totals
from carelake.sources.sinks import store_work_table

#: Bits of a conversation id that vary within one stored piece of a node's list of ends.
PIECE_BITS = 16
_NODE = "struct<depth: long, a: long, b: long>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, the ``node`` its conversation has reached, its ``parent`` and ``chars``.

    A node is known by its depth and a 128-bit digest of all turns so far.  The
    digest adds up hashes of each turn and its position, so that a long
    conversation can be summed in many tasks.
    """
    clean = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    hashed = clean.withColumns({"h0": F.xxhash64("role", "text"), "h1": F.xxhash64("text", "role"), "chars": F.char_length("text")})
    placed = place_rows(hashed, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")],
                        drop=["turn", "role", "text"])
    numbered = running_totals(placed, ["conv_id"], {"depth": F.lit(1)})
    mixed = [F.xxhash64("depth", "h0", "h1"), F.xxhash64("h1", "h0", "depth")]
    # Halves of 32 bits can be added two billion times before they overflow.
    halves = [half for h in mixed for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    own = numbered.withColumns({f"own{i}": half for i, half in enumerate(halves)})
    summed = running_totals(own, ["conv_id"], {f"sum{i}": F.col(f"own{i}") for i in range(4)})

    def node(depth: Column, sums: list[Column]) -> Column:
        digest = F.struct(depth.alias("depth"), F.xxhash64(*sums).alias("a"), F.xxhash64(*reversed(sums)).alias("b"))
        return F.when(depth > 0, digest).otherwise(root())

    sums = [F.col(f"sum{i}") for i in range(4)]
    return summed.select("conv_id", node(F.col("depth"), sums).alias("node"),
                         node(F.col("depth") - 1, [s - F.col(f"own{i}") for i, s in enumerate(sums)]).alias("parent"),
                         F.col("chars").cast("long").alias("chars"))


def root() -> Column:
    return F.struct(*[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids (``node``, ``conv_id``), ascending and joined by commas.

    Ids are joined in pieces of nearby ids first, and the pieces of a node
    stream through the digest, so a node where very many end fits in memory.
    """
    piece = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("node", F.shiftright("conv_id", PIECE_BITS).alias("part")).agg(piece.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done: list[tuple[dict, str]] = []
            for key, ids in zip(batch.column(0), batch.column(1)):
                if key == node:
                    sha.update(b",")
                else:
                    if sha:
                        done.append((node.as_py(), sha.hexdigest()))
                    node, sha = key, hashlib.sha256()
                sha.update(ids.as_buffer())
            yield rows(done)
        if sha:
            yield rows([(node.as_py(), sha.hexdigest())])

    kind = pa.struct([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])

    def rows(done: list[tuple[dict, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], kind), pa.array([s for _, s in done], pa.string())],
                                          ["node", "ends_sha256"])

    return (pieces.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(digest, f"node {_NODE}, ends_sha256 string"))


def precedence(node: str) -> Column:
    """Order in which chains are compressed: along a chain of neighbouring depths every other node comes first."""
    return F.reverse(F.lpad(F.bin(f"{node}.depth"), 63, "0"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over every node's subtree, the node included, and count its childless nodes as ``n_leaves``.

    ``tree`` has ``node`` and ``parent`` (NULL at the root), both with a field
    ``depth`` that grows from parent to child.
    """
    totals = ["n_leaves", *values]
    live = tree.join(tree.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids")),
                     "node", "left")
    live = live.select("node", "parent", F.coalesce("kids", F.lit(0)).alias("kids"), F.isnull("kids").cast("long").alias("n_leaves"), *values)
    live = store_work_table(live, "trie-round")
    rounds = []
    while not live.isEmpty():
        # Leaves report to their parents, which also learn how many other children stay, and which.
        leaf = F.col("kids") == 0
        news = live.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~leaf).alias("_kids"), F.min(F.when(~leaf, F.col("node"))).alias("child"),
            *[F.sum(F.when(leaf, F.col(t)).otherwise(0)).alias(f"_{t}") for t in totals])
        raked = live.join(news, "node", "left").select(
            "node", "parent", F.coalesce("_kids", F.lit(0)).alias("kids"), "child",
            *[(F.col(t) + F.coalesce(f"_{t}", F.lit(0))).alias(t) for t in totals], leaf.alias("raked"))
        first = precedence("node")
        goes = (~F.col("raked") & (F.col("kids") == 1) & F.col("parent").isNotNull()
                & (first > precedence("parent")) & (first > precedence("child")))
        state = store_work_table(raked.withColumn("goes", F.coalesce(goes, F.lit(False))), "trie-round")
        rounds.append(state)
        gone = state.where("goes")
        # What a compressed node holds passes to its parent, and its child gets that parent.
        moves = gone.select(F.col("parent").alias("node"), *totals, F.lit(None).cast(_NODE).alias("above")).union(
            gone.select("child", *[F.lit(0).cast("long") for _ in totals], "parent"))
        moves = moves.groupBy("node").agg(F.max("above").alias("above"), *[F.sum(t).alias(f"_{t}") for t in totals])
        live = state.where("not raked and not goes").join(moves, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "kids",
            *[(F.col(t) + F.coalesce(f"_{t}", F.lit(0))).alias(t) for t in totals])
    done: list[DataFrame] = [] if rounds else [live.select("node", *totals)]
    for state in reversed(rounds):
        final = state.where("raked").select("node", *totals)
        if done:
            below = reduce(DataFrame.union, done).select(F.col("node").alias("child"), *[F.col(t).alias(f"_{t}") for t in totals])
            final = final.union(state.where("goes").join(below, "child").select(
                "node", *[(F.col(t) + F.col(f"_{t}")).alias(t) for t in totals]))
        done.append(store_work_table(final, "trie-totals"))
    return reduce(DataFrame.union, done)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns follow ``turn``, NULL first, ties by role and text.
    A NULL role or text counts as empty, repeated rows are turns of their own,
    and rows without a ``conv_id`` and other columns are not read.
    ``conversations`` may list ids (``conv_id``) that have no turns; they belong
    to the root alone.  Without any conversation there are no rows.

    Returns ``conv_id`` (the smallest conversation that starts with the node's
    turns), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``; NULL at the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (over the subtree, the characters of each node's
    turn times the conversations that need not repeat it) and ``ends_sha256`` (of the ids
    of the conversations that end there, ascending and joined by commas).
    """
    steps = store_work_table(turn_prefixes(turns), "trie-steps")
    listed = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        listed = listed.union(conversations.select(F.col("conv_id").cast("long")))
    convs = listed.where(F.col("conv_id").isNotNull()).distinct().select(
        "conv_id", root().alias("node"), F.lit(None).cast(_NODE).alias("parent"), F.lit(0).cast("long").alias("chars"))
    reached = steps.union(convs)
    nodes = store_work_table(reached.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("parent").alias("parent"),
        F.max("chars").alias("chars")), "trie-nodes")
    totals = subtree_totals(nodes.select("node", "parent", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")),
                            ["saved_tokens"])
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = end_digests(reached.groupBy("conv_id").agg(F.max("node").alias("node")))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(children, "node", "left").join(ends, "node", "left").join(above, "parent", "left")
            .select("conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
