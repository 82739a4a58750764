import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plantlens.llm import language_model
from plantlens.llm.wordarrays import text_slices

SCHEMA = "text string, doc_id int, score int"


def brute_model(texts):
    """The same smoothing written out over dictionaries; gives a function of (before, word)."""
    tokens = [[*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None] for t in texts]
    words, pairs = Counter(w for t in tokens for w in t), Counter((a, b) for t in tokens for a, b in zip(["<", *t], t))

    def discount(counts):
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        if not all(n):
            return lambda c: 0.5 if c else 0
        y = n[0] / (n[0] + 2 * n[1])
        d = [0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
        d = [0, *(min(max(x, 0.05), k - 0.05) for k, x in enumerate(d) if k)]
        return lambda c: d[min(c, 3)]

    ways = Counter(b for _, b in pairs)
    d, e = discount(pairs.values()), discount(ways.values())
    spare = sum(map(e, ways.values())) / len(pairs)
    total, left = Counter(), Counter()
    for (a, _), c in pairs.items():
        total[a] += c
        left[a] += d(c)

    def chance(a, b):
        lower = (ways[b] - e(ways[b])) / len(pairs) + spare / (len(words) + 1)
        return (pairs[a, b] - d(pairs[a, b])) / total[a] + left[a] / total[a] * lower if total[a] else lower

    return words, tokens, chance


@pytest.mark.parametrize("n_texts", [1, 3, 60])
def test_scores_equal_a_written_out_model(spark, n_texts):
    rng = np.random.default_rng(2)
    texts = [None, "", "A b é"] + [" ".join(f"W{int(x)}" for x in rng.zipf(1.4, n) % 200) for n in rng.integers(1, 60, 60)]
    texts, others = texts[:n_texts], [None, "never seen words w1", "w1 w2 w3"]
    docs = spark.createDataFrame([(t, i, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    model = language_model.train(spark, docs)
    asked = texts + others
    got = language_model.score_texts(spark.createDataFrame([(t, i, 0) for i, t in enumerate(asked)], SCHEMA), model).orderBy("doc_id").collect()
    words, _, chance = brute_model(texts)
    n, v = sum(words.values()), len(words)
    assert (model.tokens, model.words) == (n, v)
    for row, tokens in zip(got, brute_model(asked)[1], strict=True):
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in words for w in tokens))
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in tokens))
        assert row.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["<", *tokens], tokens)), rel=1e-5)
    assert sum(chance("w1", w) for w in words) + chance("w1", "unseen") == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    model = language_model.train(spark, spark.createDataFrame([], SCHEMA))
    part = next(text_slices(pa.array(["a b", None])))
    n_tokens, n_known, base, score = model.score(part)
    assert n_tokens.tolist() == [3, 1] and n_known.sum() == 0 and (base == 0).all() and np.isfinite(score).all()
