import random

from plantlens.llm import shingle_join

SCHEMA = "doc_id long, text string, n long"


def plain_groups(rows):
    """All pairs of documents compared by their sets of words themselves."""
    sets = {}
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and 100 * len(x & y) >= 80 * len(x | y)]
    group, changed = {d: d for d in sets}, True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = least
    return {d: (len(s), group[d]) for d, s in sets.items()}


def invented_texts():
    """Made-up texts with near copies; a passage stands in many, and some are little else."""
    rng = random.Random(1)
    words = [f"w{i}é" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " ", "a", "A", "a b c d", "a b c d e f g h i", "a b c d e f g h", "x y z " * 8]
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([3, 9, 12, 30, 100, 300]))
        if rng.random() < .4:
            base[3:3] = passage
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = [(5 + 3 * i, t) for i, t in enumerate(invented_texts())]
    docs = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)
    want = plain_groups(rows)
    assert 50 < len({g for _, g in want.values()}) < len(rows) - 50
    for frequent, compared in ((64, 2_000), (3, 2)):  # with the second, most keys are pairs and sets are copied for many comparisons
        monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
        monkeypatch.setattr(shingle_join, "COMPARED", compared)
        got = shingle_join.similar_documents(spark, docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_missing_ids_repeated_rows_and_no_documents(spark):
    assert shingle_join.similar_documents(spark, spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", 1), (4, "a b c d e f", 1), (4, "a b c d e f", 1), (None, "z", 1), (None, None, 1), (9, "", 1)]
    got = shingle_join.similar_documents(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == [
        ("4", 2, "4"), ("4", 2, "4"), ("9", 0, "9"), ("None", 0, "None"), ("None", 1, "None"), ("None", 2, "4")]
