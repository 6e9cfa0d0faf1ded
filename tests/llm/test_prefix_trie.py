import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from carelake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain(rows, turnless=()):
    """The trie as a dictionary of prefixes."""
    convs = defaultdict(list, {c: [] for c in turnless})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if paths[c] == p).encode()).hexdigest())
                  for p, m in members.items())


def _found(trie):
    return sorted(tuple(-1 if x is None else x for x in r) for r in trie.collect())


def test_random_conversations(spark):
    rng = random.Random(3)
    # Turns made up for the test: few different texts, so that prefixes are shared; NULLs, repeats and ties.
    rows = [(c, rng.choice([None, t, t, t]), rng.choice(["user", "user", None]), rng.choice(["a", "bb", "", None, "é😀"]))
            for c in range(150) for t in range(rng.choice([1, 2, 5]))]
    rows += rows[:40] + [(None, 1, "user", "a")] + [(c, t, "user", "copy") for c in range(200, 260) for t in range(4)]
    rows += [(1000, t, "user", f"turn {t}") for t in range(70)] + [(1001, t, "user", f"turn {t}") for t in range(45)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("x"))
    more = spark.createDataFrame([(5000,), (-3,), (None,)], "conv_id long")
    assert _found(prefix_trie.conversation_trie(df.repartition(5), more)) == _plain(rows, [5000, -3])


def test_every_node_ends_a_conversation(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", 3)
    rows = [(c, t, "user", "hm") for c in range(40) for t in range(40 - c)]
    assert _found(prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))) == _plain(rows)


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
