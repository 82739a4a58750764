"""Spelling variants: frequent words one letter apart, each led to its commonest spelling.

Every word is described by how often letters of each group occur in it.  One inserted,
deleted or replaced letter changes these counts by one surplus and one deficit at most, so
the words lie in a trie whose levels are the counts of successive groups, and a search goes
down every branch that these two allowances still reach.  The top levels, counts of a few
coarse groups, are the key by which Spark deals the words out; the finer levels are searched
inside the tasks, and the words found there are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.tokens import spread
from plantlens.llm.wordarrays import LOWER, span_hashes, text_slices
from plantlens.sources.sinks import workspace_path

COARSE, FINE = 4, 32
#: Words of one top branch that a task holds as its trie, and searches it answers at once.
TRIE_WORDS, SEARCHES = 20_000, 100_000
NODES_AT_ONCE = 500_000


def _runs(data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all maximal runs of the letters a-z and U+00C0 to U+00FF."""
    wide = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >> 6 == 2))
    letter = np.zeros(len(data) + 1, bool)
    letter[:-1] = data - np.uint8(ord("a")) < 26
    letter[wide] = letter[wide + 1] = True
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    inside = row_starts[letter[row_starts]]
    first[inside] = True
    last = letter[:-1] & ~letter[1:]
    last[inside[inside > 0] - 1] = letter[inside[inside > 0] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: runs of letters in ``docs (text)``, A-Z in lower case, of at least
    ``min_letters`` letters that occur at least ``min_count`` times in all; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                data = LOWER[part.data]
                starts, ends = _runs(data, part.offsets)
                long = ends - starts >= min_letters
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                offsets = np.concatenate(([0], np.cumsum((ends - starts)[first]))).astype(np.int32)
                text = data[spread(starts[first], (ends - starts)[first])]
                words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(text))
                yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the words back to back, and where each word begins (with the end)."""
    text = "".join(words.to_pylist())
    ends = np.cumsum(pa.compute.utf8_length(words).to_numpy(zero_copy_only=False))
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), np.concatenate(([0], ends)).astype(np.int64)


def _group_counts(letters: np.ndarray, starts: np.ndarray, groups: int) -> np.ndarray:
    word = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return np.bincount(word * groups + letters % groups, minlength=(len(starts) - 1) * groups).reshape(-1, groups).astype(np.int32)


#: Changes of the coarse counts that one edit can make, one of each opposite pair, none first.
_ONE = np.eye(COARSE, dtype=np.int64)
STEPS = np.array([0 * _ONE[0], *_ONE, *(_ONE[i] - _ONE[j] for i in range(COARSE) for j in range(i))])
#: The fine groups in the order of the trie's levels, those of one coarse group together.
LEVELS = np.argsort(np.arange(FINE) % COARSE, kind="stable")
_CHANGE = STEPS[:, LEVELS % COARSE]
#: Whether a search that took a step may still find a surplus, or a deficit, on each level.
MORE, LESS = (_CHANGE > 0) | ~STEPS.any(1)[:, None], (_CHANGE < 0) | ~STEPS.any(1)[:, None]


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word at its own top branch (step 0), and as a search at every other one an edit may lead to."""
    for batch in batches:
        counts = _group_counts(*_letters(batch.column(0)), COARSE)
        branch = (counts[:, None] + STEPS).reshape(-1, COARSE)
        real = (branch >= 0).all(1)
        word, step = np.divmod(np.flatnonzero(real), len(STEPS))
        key = (branch[real] << 16 * np.arange(COARSE)).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(step.astype(np.int8)), *(c.take(pa.array(word)) for c in batch.columns)],
                                         ["branch", "step", "word", "n"])


def _search(trie: np.ndarray, wanted: np.ndarray, step: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(search, word)`` whose letter counts differ by one surplus and one deficit at most.

    ``trie`` holds the words' counts in lexical order, so a node is a range of its rows.  Many
    searches go down at once, depth first; ``over`` and ``under`` are what each has spent.
    """
    rows, levels = trie.shape
    changed = trie[1:] != trie[:-1]
    parting = np.concatenate(([-1], np.where(changed.any(1), changed.argmax(1), levels)))
    nodes = [np.flatnonzero(parting < level) for level in range(levels + 1)]
    below = [np.searchsorted(b, np.append(a, rows)) for a, b in zip(nodes, [*nodes[1:], np.arange(rows)])]
    nothing = np.zeros(len(wanted), np.int8)
    stack = [(0, np.arange(len(wanted)), np.zeros(len(wanted), np.int64), nothing, nothing)]
    while stack:
        level, *state = stack.pop()
        if len(state[0]) > NODES_AT_ONCE:
            half = len(state[0]) // 2
            stack += (level, *(x[:half] for x in state)), (level, *(x[half:] for x in state))
            continue
        who, node, over, under = state
        count = below[level][node + 1] - below[level][node]
        node, at = spread(below[level][node], count), np.repeat(np.arange(len(who)), count)
        who = who[at]
        if level == levels:
            yield who, node
            continue
        change = trie[nodes[level + 1][node], level] - wanted[who, level]
        over, under = over[at] + (change > 0), under[at] + (change < 0)
        open_ = np.flatnonzero((np.abs(change) <= 1) & (over <= 1) & (under <= 1)
                               & ((change <= 0) | MORE[step[who], level]) & ((change >= 0) | LESS[step[who], level]))
        stack.append((level + 1, who[open_], node[open_], over[open_], under[open_]))


def _shared(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters agree from positions ``a`` and ``b`` on, in the direction of ``step``."""
    same, at, i = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 0
    while len(at):
        at = at[letters[a[at] + i * step] == letters[b[at] + i * step]]
        i += 1
        same[at] = i
        at = at[most[at] > i]
    return same


def one_edit_apart(letters: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether different words ``a`` and ``b`` differ by one inserted, deleted or replaced letter."""
    size = np.diff(starts)
    least, most = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
    front = _shared(letters, starts[a], starts[b], least, 1)
    return front + _shared(letters, starts[a + 1] - 1, starts[b + 1] - 1, least, -1) >= most - 1


def _near_words(group: pa.Table) -> pa.Table:
    """For the words of one top branch and the searches that came there: how many words each
    is near to, and the commonest of these."""
    group = group.combine_chunks()
    stored, step, n = (group.column(c).to_numpy() for c in ("stored", "step", "n"))
    words = group.column("word").combine_chunks()
    letters, starts = _letters(words)
    counts = _group_counts(letters, starts, FINE)[:, LEVELS]
    kept, asked = np.flatnonzero(stored), np.flatnonzero(~stored)
    kept = kept[np.lexsort(counts[kept].T[::-1])]
    text = words.to_pylist()
    rank = np.empty(len(text), np.int64)
    rank[sorted(range(len(text)), key=text.__getitem__)] = np.arange(len(text))
    pairs = [(asked[q], kept[w]) for q, w in _search(counts[kept], counts[asked], step[asked])]
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    once = (step[a] > 0) | (rank[a] < rank[b])  # in their own branch, two words search each other
    a, b = a[once], b[once]
    near = one_edit_apart(letters, starts, a, b)
    word, other = np.append(a[near], b[near]), np.append(b[near], a[near])
    order = np.lexsort((rank[other], -n[other], word))
    word, other = word[order], other[order]
    heads = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    return pa.table({"word": words.take(pa.array(word[heads])), "n_near": np.diff(np.append(heads, len(word))),
                     "near": words.take(pa.array(other[heads])), "near_n": n[other[heads]]})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for every word of ``words (word, n)`` with others one
    edit away: how many there are, and the commonest (ties: the first by code points).

    A top branch with very many words or searches is dealt over several tasks, in blocks of
    its words by blocks of its searches.
    """
    rows = words.select("word", "n").mapInArrow(_branches, "branch long, step byte, word string, n long")
    blocks = rows.groupBy("branch").agg(F.ceil(F.count_if(F.col("step") == 0) / TRIE_WORDS).cast("int").alias("tries"),
                                        F.ceil(F.count("*") / SEARCHES).cast("int").alias("parts")).where("tries > 0")
    rows = rows.join(blocks, "branch").withColumn("h", F.abs(F.xxhash64("word") % 1_000_003).cast("int"))
    each = lambda last: F.explode(F.sequence(F.lit(0), F.col(last) - 1))
    kept = rows.where("step = 0").select("branch", F.expr("h % tries").alias("trie"), each("parts").alias("part"), F.lit(True).alias("stored"), "step", "word", "n")
    asked = rows.select("branch", each("tries").alias("trie"), F.expr("h % parts").alias("part"), F.lit(False).alias("stored"), "step", "word", "n")
    found = kept.union(asked).groupBy("branch", "trie", "part").applyInArrow(_near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def _last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms (word, form)``: each round doubles how far a word looks ahead."""
    steps, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        path = workspace_path(spark, "spellings")
        steps.write.parquet(path)
        steps = spark.read.parquet(path)
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = bool(steps.join(further, "root", "left_semi").take(1))
        last, steps = steps, steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return last


def spelling_variants(spark: SparkSession, docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the frequent words of ``docs (text)``.

    ``form`` is the commonest word one edit away if it is at least ``ratio`` times as common,
    else null; ``root`` is where following the forms ends, the word itself if it has none.
    ``n_near`` counts all words one edit away.  Null and empty texts have no words, repeated
    rows count each time, other columns are ignored, and no documents give no rows.
    """
    path = workspace_path(spark, "words")
    word_counts(docs, min_letters, min_count).write.parquet(path)
    words = spark.read.parquet(path)
    path = workspace_path(spark, "near_words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")).write.parquet(path)
    named = spark.read.parquet(path)
    roots = _last_forms(spark, named.where("form is not null").select("word", "form"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
