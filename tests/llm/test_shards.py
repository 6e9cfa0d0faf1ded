import random
import zlib
from collections import Counter

from carelake.llm import shards


def test_best_fit_matches_a_plain_scan():
    rnd = random.Random(9)
    for _ in range(40):
        sizes = [rnd.randrange(1, 60) for _ in range(rnd.randrange(1, 80))]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fits = [k for k, room in enumerate(rooms) if room >= size]
            if fits:
                rooms[min(fits, key=lambda k: (rooms[k], k))] -= size
            else:
                rooms.append(60 - size)
        load = Counter()
        runs = shards.best_fit_decreasing(Counter(sizes), 60)
        assert sum((Counter({size: n}) for size, _, n in runs), Counter()) == Counter(sizes)
        for size, bin_, n in runs:
            load[bin_] += size * n
        assert sorted(load.values()) == sorted(60 - room for room in rooms)


def test_one_huge_item_leaves_the_others_even():
    sizes = [100_000] + [100] * 900
    load = Counter()
    for size, bin_, n in shards.pack_evenly(Counter(sizes), 10):
        load[bin_] += size * n
    assert sorted(load.values()) == [10_000] * 9 + [100_000]
    assert shards.pack_evenly({}, 4) == [] and {bin_ for _, bin_, _ in shards.pack_evenly({5: 2}, 4)} == {0, 1}


def test_documents_are_sharded_whole_and_even(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-2, ""), (None, "x")], docs.schema))
    got = shards.shard_documents(docs, 8).collect()
    texts = docs.collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts)
    load, slots, home = Counter(), {}, {}
    for r in got:
        load[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        assert home.setdefault((r.text_crc32, r["size"]), r.shard) == r.shard
    assert set(load) == set(range(8)) and max(load.values()) < 1.02 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shard_documents(docs.limit(0), 8).collect() == []


def test_many_small_groups_fill_fixed_shards_like_a_plain_scan(spark):
    rnd = random.Random(4)
    texts = [f"{k:05d}" + "x" * rnd.randrange(0, 60) for k in range(3000)] + ["copy"] * 40 + ["long" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, body string").repartition(7)
    got = shards.shard_documents(docs, capacity=1000, id_col="id", text_col="body").collect()
    total = Counter()
    for text in texts:
        total[text] += len(text) + 16
    rooms = []
    for size in sorted(total.values(), reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= size]
        if fits:
            rooms[min(fits, key=lambda k: (rooms[k], k))] -= size
        else:
            rooms.append(1000 - size)
    load, home = Counter(), {}
    for r in got:
        load[r.shard] += r["size"]
        assert home.setdefault(texts[r.id], r.shard) == r.shard
    assert len(got) == len(texts) and sorted(load.values()) == sorted(1000 - room for room in rooms)


def test_clashing_columns_and_very_long_texts(spark):
    row = "doc_id long, text string, digest string, size string, shard string, total string, _range string, part string"
    docs = spark.createDataFrame([(k, t, *"abcdef") for k, t in enumerate(["w " * 1_000_000, "a", "b", None])], row)
    got = shards.shard_documents(docs, 3).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == [(0, 2_000_016), (1, 17), (2, 17), (3, 16)]
    assert len({r.shard for r in got}) == 3
