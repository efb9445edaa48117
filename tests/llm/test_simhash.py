"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from trackhop.llm import simhash
from trackhop.operators.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "STRAßE", "a b"]
    texts = {1000: None, 1001: "", 1002: " \t\n", 1003: "One", 1004: "one", 1005: "one two"}
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.choice([3, 60, 300]))
        texts[i * 10] = " ".join(words)
        for j in range(1, rng.randint(1, 5)):
            words[rng.randrange(len(words))] = "changed"
            texts[i * 10 + j] = "\n".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    root = slow_components(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {i: (prints[i], root[i]) for i in texts}
    assert len(set(root.values())) < len(root)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(root.values())


def test_blocks_find_every_pair_within_the_distance(spark):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    prints = [base] + [base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)]
    signed = [p - 2**64 if p >> 63 else p for p in dict.fromkeys(prints)]
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "fingerprint long, node long")
    got = {(r.a, r.b) for r in simhash.close_fingerprints(rows).collect()}
    n = len(signed)
    near = lambda a, b: ((signed[a] ^ signed[b]) % 2**64).bit_count() <= 2
    assert got == {(a, b) for a in range(n) for b in range(a + 1, n) if near(a, b)}


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)] + [(7, 520), (7, 7)]
    edges = spark.createDataFrame(chain + star, "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(500, 540)}


def test_empty_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "x"), (3, "x"), (3, "x")], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert sorted(r.component_id or 0 for r in simhash.near_duplicate_groups(docs).collect()) == [0, 3, 3, 3]
    assert simhash.drop_near_duplicates(docs).count() == 4
