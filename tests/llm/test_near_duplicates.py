import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from plantlens.llm import near_duplicates
from plantlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string"


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Smallest doc_id reachable over links of 2 or fewer bits."""
    component = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2 and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def invented_texts():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \n\t", "one", "One", "one two", "same same same same"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(5, 400))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_brute_force(spark):
    rows = [(10 + 3 * i, t, "an unrelated column") for i, t in enumerate(invented_texts())]
    docs = spark.createDataFrame(rows, SCHEMA)
    want_prints = [(d, brute_fingerprint(t)) for d, t, _ in rows]
    want = brute_components(want_prints)
    assert len(set(want.values())) < len(rows) - 10
    for limit in (20_000, 2):  # with the second, shared buckets are taken by their centres
        got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(spark, docs, bucket_limit=limit).collect()}
        assert {d: r.fingerprint % 2 ** 64 for d, r in got.items()} == dict(want_prints)
        assert {d: r.component_id for d, r in got.items()} == want


def test_bit_planes_find_the_pairs_of_large_buckets():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2 ** 63, 6, dtype=np.uint64)
    prints = np.unique(np.concatenate([centre[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (6, 60), dtype=np.uint64)),
                                       rng.integers(0, 2 ** 63, (6, 60), dtype=np.uint64)]))
    rng.shuffle(prints)
    sizes = np.array([1, 200, len(prints) - 201])
    got = near_duplicates.linked_roots(prints, sizes, 2)
    for start, size in zip(np.cumsum(sizes) - sizes, sizes):
        want = brute_components([(int(start + i), int(p)) for i, p in enumerate(prints[start:start + size])])
        assert [want[start + i] for i in range(size)] == got[start:start + size].tolist()


def test_no_documents_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(spark, empty).collect() == []
    rows = [(None, "a b c d", ""), (4, "a b c d", ""), (4, "a b c d", ""), (None, "x", "")]
    got = near_duplicates.near_duplicate_groups(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    got = connected_components(spark, chain.union(spark.createDataFrame([(901, 900)], "u long, v long")))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 0) for i in range(300)} | {(900, 900), (901, 900)}
