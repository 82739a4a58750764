"""Benchmark search, language, quality and toxicity on small texts that are made up here."""

import itertools
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa

from plantlens.llm import benchmark_overlap, language_id, quality_network, quality_rules, toxicity
from plantlens.llm.wordarrays import text_slices

SCHEMA = "doc_id long, text string, label int, score string"


def invented(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_items_are_found_whole_and_nearly_whole(spark):
    rng = random.Random(1)
    items = [(i, invented(rng, "abcdefghij", n)) for i, n in enumerate((3, 20, 50, 60))] + [(9, None), (10, "")]
    changed = items[3][1].split()
    changed[30] = "zzz"
    texts = [f"x y {items[1][1].upper()} z", items[2][1], f"a {' '.join(changed)} b", f"q {items[0][1]}\nr",
             " ".join(items[2][1].split()[:20]), None, "", invented(rng, "klmno", 300)]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    for per_pass in (20_000, 2):
        got = benchmark_overlap.find_items(docs, benchmark, items_per_pass=per_pass).collect()
        assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(0, 1, 2), (1, 2, 0), (2, 3, 1), (3, 0, 1)}
    assert benchmark_overlap.find_items(docs, benchmark.limit(0)).count() == benchmark_overlap.find_items(docs.limit(0), benchmark).count() == 0


def test_languages(spark):
    rng = random.Random(2)
    rows = [(i, invented(rng, ("abcde", "defgh", "ЖЗИЙ")[i % 3], 30), i % 3, "") for i in range(60)]
    docs = spark.createDataFrame(rows + [(90, None, None, ""), (91, "123 !?", 0, ""), (92, "", 1, "")], SCHEMA)
    learn = docs.where("doc_id < 30").selectExpr("doc_id", "text", "concat('l', label) as lang")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, language_id.fit_profiles(learn)).collect()}
    assert got == {i: f"l{i % 3}" for i in range(60)} | {90: "und", 91: "und", 92: "und"}
    nothing = language_id.fit_profiles(learn.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(docs, nothing).collect()} == {"und"}


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a\n\na\n b", "x " * 30] + ["".join(rng.choices("ab |\n\té", k=rng.randint(1, 300))) for _ in range(200)]
    rows = quality_rules.text_statistics(spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    for row in rows:
        text = row.text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), len("".join(words)), text.count("|"), len(lines) - len(set(lines)), len(covered))


def test_models_tell_held_out_texts_apart(spark):
    rng = random.Random(4)
    clean = [invented(rng, "abcdefghij", 80) for _ in range(240)]
    loud = [t if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(clean)]
    rude = [t if i % 2 else f"{t} vexo{rng.choice('abcd')} {t[:40]} vexo{rng.choice('abcd')}" for i, t in enumerate(clean)]
    for texts, label in ((loud, lambda i: i % 2), (rude, lambda i: 1 - i % 2)):
        docs = spark.createDataFrame([(i, t, label(i), "") for i, t in enumerate(texts)] + [(900, None, None, ""), (901, "", None, "")], SCHEMA)
        labels = docs.where("doc_id < 160").select("doc_id", "label")
        if texts is loud:
            rules = quality_rules.fit_rules(docs, labels)
            kept = quality_rules.text_statistics(docs).withColumn("kept", quality_rules.accepted(rules)).where("doc_id between 160 and 239")
            assert all(r.kept == bool(r.label) for r in kept.collect())
        fit = quality_network.fit_network if texts is loud else toxicity.fit_toxicity
        scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, fit(docs, labels)).collect()}
        assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
        assert sum((scores[i] > 0.5) == bool(label(i)) for i in range(160, 240)) >= 76
        assert toxicity.score_texts(docs.limit(0), fit(docs, labels.limit(0))).count() == 0


def test_toxic_words_of_ordinary_syllables_are_found():
    rng = random.Random(5)
    syllables = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(8)]
    words = rng.sample(["".join(x) for x in itertools.product(syllables, repeat=3)], 512)
    rude, common = words[:30], words[30:]  # invented words, all of the same syllables

    def text(label):
        said = rng.choices(common, k=60) + rng.sample(rude, 3 if label else 0)
        return " ".join(rng.sample(said, len(said)))

    labels = [int(i % 5 == 0) for i in range(1200)]
    texts = pd.DataFrame({"text": [text(x) for x in labels], "label": labels})
    model = toxicity.ToxicityModel(texts[:900])
    scores = np.concatenate([model.score(part) for part in text_slices(pa.array(texts.text[900:], pa.string()))])
    toxic = texts.label[900:].to_numpy() == 1
    assert (scores[toxic] > 0.7).mean() > 0.9 and (scores[~toxic] > 0.7).mean() < 0.02
