import random
from collections import Counter

from plantlens.llm import spelling

SCHEMA = "doc_id long, text string, word string"


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] for w, v in near.items() if v and counts[v[0]] >= 5 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def invented_words():
    """Made-up words and misspellings of them, some several edits long, with their counts."""
    rng, counts = random.Random(5), Counter()
    letters = "abcdeéñÉ"
    for _ in range(40):
        word = "".join(rng.choices(letters, k=rng.randint(6, 12)))
        n = rng.choice([5, 30, 200, 1000])
        for _ in range(4):
            counts[word] += n
            n = max(n // rng.choice([2, 5, 6]), 5)
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1:]])
    counts |= {"aaaaaa": 50, "aaaaaaa": 10, "aaaaaaaa": 2000, "x" * 3000: 5, "x" * 3001: 25}
    return {w: n for w, n in counts.items() if len(w) >= 6}


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    counts = invented_words()
    tokens = [w for w, n in counts.items() for _ in range(n)] + ["once", "seldomx"] * 4
    random.Random(2).shuffle(tokens)
    tokens = [w.replace("a", "A") if i % 3 else w for i, w in enumerate(tokens)]
    texts = [None, "", "  12 "] + [", ".join(tokens[i::50]) + "." for i in range(50)]
    docs = spark.createDataFrame([(None if i % 7 else i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    want = plain_variants(counts)
    assert sum(v[0] is not None for v in want.values()) > 20 and sum(v[1] not in (w, v[0]) for w, v in want.items()) > 0
    for words, searches in ((20_000, 100_000), (3, 7)):  # with the second, a branch is dealt over several tasks
        monkeypatch.setattr(spelling, "TRIE_WORDS", words)
        monkeypatch.setattr(spelling, "SEARCHES", searches)
        got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark, docs).collect()}
        assert got == want


def test_no_documents_have_no_words(spark):
    assert spelling.spelling_variants(spark, spark.createDataFrame([], SCHEMA)).collect() == []
    rare = spark.createDataFrame([(1, "several different unusual words", "")], SCHEMA)
    assert spelling.spelling_variants(spark, rare).collect() == []
