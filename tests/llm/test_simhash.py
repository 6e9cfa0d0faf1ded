import random

import numpy as np

from carelake.llm.simhash import fingerprint, near_duplicates, spanning_links


def _groups(prints, radius):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_counts_bits_over_half():
    import xxhash
    text = "The a  b\tthe a b\nthe a b c é"
    w = "the a b the a b the a b c é".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]), 42) for i in range(len(w) - 3)]
    want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 4) % 2**64 == want
    assert fingerprint("One two", 4) % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_spanning_links_connect_like_all_pairs():
    rnd = random.Random(5)
    base = [rnd.getrandbits(64) for _ in range(30)]
    a = np.array([b ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for b in base for _ in range(6)], np.uint64)
    member, hub = spanning_links(a, a, 4)
    label = _groups([int(x) for x in a], 4)
    groups = len(set(label))
    assert len(member) == len(a) - groups
    where = {int(x): g for x, g in zip(a, label)}
    assert all(where[int(m)] == where[int(h)] for m, h in zip(member, hub))


def test_groups_match_brute_force(spark):
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for g in range(25):
        base = [rnd.choice(vocabulary) for _ in range(150)]
        for _ in range(rnd.randrange(1, 7)):
            copy = list(base)
            copy[rnd.randrange(150)] = "edited"
            rows.append((len(rows) * 3, " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "Same text"), (903, "same  TEXT"), (903, "same  TEXT")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(df).collect())
    prints = [fingerprint(t, 4) for _, t in rows]
    want = sorted((i, f"{p % 2**64:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, _groups(prints, 4)))
    assert got == want
    assert near_duplicates(df.limit(0)).collect() == []
