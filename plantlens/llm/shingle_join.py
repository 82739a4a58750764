"""Similar documents: an exact join of their shingle sets by Jaccard similarity.

Two similar sets miss few of each other's shingles, so a short prefix of each, in an order
all documents share, already has some in common.  Rare shingles come first and are indexed
one by one.  Where a document has too few of them, its prefix goes on through the frequent
ones, which fall into classes: it is extended until two shingles of one class must be shared,
and pairs of one class are indexed, which far fewer documents have in common than either
shingle.  What meets in the index is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.benchmark_overlap import shingles
from plantlens.llm.components import connected_components
from plantlens.llm.wordarrays import LOWER, mix, span_hashes, text_slices, word_bounds
from plantlens.sources.sinks import workspace_path

#: Shingles of so many documents are frequent; of these at most ``MOST_FREQUENT`` are sent to
#: the tasks (8 bytes each), and the least frequent of them count as rare if there are more.
FREQUENT, MOST_FREQUENT = 32, 1_000_000
#: Frequent shingles are sought in so many times the length of a prefix, as they make it longer.
SOUGHT = 1.5
#: Sizes of similar sets lie in the same or in neighbouring bands, each 1.3 times the last.
BAND = 1.3
#: Within a key, sets are compared with those of sizes they can be similar to; sizes of one step are 2 % apart.
SIZE_STEP = 1.02
ANY_SIZE = 2 ** 31 - 1
#: Sets of other groups that each set is compared with at a time, while groups still grow.
TRIED = 8
CLASS_SHINGLES = 4
#: Comparisons with one set that a task makes.
COMPARED = 2_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, A-Z in lower case; fewer words than a shingle are one."""
    for part in text_slices(texts):
        data = LOWER[part.data]
        starts, ends, before = word_bounds(part)
        words = span_hashes(data, starts, ends)
        every = shingles(words, size)
        for a, b in zip(before[:-1], before[1:]):
            yield np.unique(every[a:b - size + 1]) if b - a >= size else shingles(words[a:b], b - a) + np.uint64(b - a) if b > a else every[:0]


def prefix(tokens: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of a set, of which it shares one with every set as similar as ``percent``; whether
    they are in the first part, which is enough for sets that are no smaller; and how many are
    single shingles, which come first.

    All rare shingles are among them wherever there are pairs, too.  So sets that meet in pairs
    only share no rare ones.
    """
    n = len(tokens)
    missed, fewer = n - -(-n * percent // 100), n - -(-2 * n * percent // (100 + percent))
    if n * 100 // percent == n:  # only an equal set is similar
        return tokens[:0], common[:0], 0
    rare = tokens[~common]
    if len(rare) > missed:
        return rare[:missed + 1], np.arange(missed + 1) <= fewer, missed + 1
    keys, first, rest, band = [rare], [np.arange(len(rare)) <= fewer], tokens[common], int(log(n) / log(BAND))
    for scheme in (band, band + 1):
        classes = rest % np.uint64(max(1, int(BAND ** scheme) // CLASS_SHINGLES))
        order = np.lexsort((rest, classes))
        classes, ranked = classes[order], rest[order]
        # Each shingle but the first of its class takes one off what may be missed.
        spent = len(rare) + np.cumsum(np.append(False, classes[1:] == classes[:-1]))
        end = int(np.searchsorted(spent, missed + 1)) + 1
        early = int(np.searchsorted(spent, fewer + 1)) + 1 if len(rare) <= fewer else 0
        classes, ranked = classes[:end], ranked[:end]
        step = 1
        while (same := np.flatnonzero(classes[step:] == classes[:-step])).size:
            keys.append(mix(ranked[same] * np.uint64(3) + mix(ranked[same + step] + np.uint64(scheme))))
            first.append(same + step < early)
            step += 1
    return np.concatenate(keys), np.concatenate(first), len(rare)


def _signed(values: np.ndarray) -> pa.Array:
    """Keys of 48 bits; two that fall together only add a comparison."""
    return pa.array((values >> np.uint64(16)).view(np.int64))


def _set_key(tokens: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(tokens.tobytes()) - 2 ** 63


def _frequent(docs: DataFrame, size: int, percent: int) -> np.ndarray:
    """The frequent ones of the shingles that prefixes begin with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                sets = shingle_sets(batch.column(0).slice(first, 1000), size)
                found = [s[:int(SOUGHT * (len(s) - -(-len(s) * percent // 100) + 1))] for s in sets]
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(found))], ["key"])

    counts = docs.select("text").mapInArrow(run, "key long").groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= FREQUENT).persist()
    left, least = MOST_FREQUENT, FREQUENT
    for power, number in sorted(counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*")).collect(), reverse=True):
        left -= number
        if left < 0:
            least = 2 ** (power + 1)
            break
    found = counts.where(F.col("n") >= least).select("key").toArrow().column(0).to_numpy()
    counts.unpersist()
    return np.sort(found)


def _keys(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``(key, owner, n, first, place, reach)``: the prefix keys of every document's set, and whether
    they are in its first part.  ``place`` is a key's rank in a set that has single shingles only,
    else null.  ``reach`` is the size of the largest set that the key can show to be similar: those
    that share a pair, but no rare shingle, have no more in common than the frequent ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 1000):
                sets = list(shingle_sets(batch.column(0).slice(row, 1000), size))
                every = (np.concatenate(sets) >> np.uint64(16)).view(np.int64)
                at = np.minimum(np.searchsorted(frequent, every), max(len(frequent) - 1, 0))
                common = np.split(frequent[at] == every if len(frequent) else np.zeros(len(every), bool), np.cumsum([len(s) for s in sets])[:-1])
                found = [prefix(*both, percent) for both in zip(sets, common)]
                count = [len(keys) for keys, *_ in found]
                place = np.concatenate([np.arange(1, n + 1) if single == n else np.zeros(n, int) for n, (*_, single) in zip(count, found)])
                reach = np.concatenate([np.where(np.arange(n) < single, ANY_SIZE, (100 + percent) * np.count_nonzero(of) // percent - len(of))
                                        for n, (*_, single), of in zip(count, found, common)])
                owner, n = (np.repeat(np.array(list(map(of, sets)), np.int64), count) for of in (_set_key, len))
                yield pa.RecordBatch.from_arrays([
                    _signed(np.concatenate([keys for keys, *_ in found])), pa.array(owner), pa.array(n.astype(np.int32)),
                    pa.array(np.concatenate([first for _, first, _ in found])), pa.array(place.astype(np.int32), mask=place == 0),
                    pa.array(reach.astype(np.int32))], ["key", "owner", "n", "first", "place", "reach"])

    return docs.select("text").mapInArrow(run, "key long, owner long, n int, first boolean, place int, reach int")


def _similar(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs (u, v)`` whose sets are similar enough.

    The sets ``v`` go to the set ``u`` they are compared with; if many do, to several copies of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = None, None
        for batch in batches:
            linked = []
            for u, v, tokens in zip(*(c.to_pylist() for c in batch.select(["u", "v", "tokens"]).columns)):
                tokens = np.frombuffer(tokens, np.uint64)
                if v is None:
                    held, own = u, tokens
                elif held == u:
                    shared = len(np.intersect1d(own, tokens, assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(tokens) - shared):
                        linked.append((u, v))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)], ["u", "v"])

    parts = pairs.groupBy("u").agg(F.ceil(F.count("*") / COMPARED).cast("int").alias("parts"))
    asked = (pairs.join(parts, "u").join(sets.withColumnRenamed("owner", "v"), "v")
             .select("u", F.expr("cast(pmod(xxhash64(v), parts) as int)").alias("part"), "v", "tokens"))
    held = parts.join(sets.withColumnRenamed("owner", "u"), "u").select(
        "u", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("long").alias("v"), "tokens")
    rows = held.union(asked).repartition("u", "part").sortWithinPartitions("u", "part", F.col("v").asc_nulls_first())
    return rows.mapInArrow(run, "u long, v long")


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = workspace_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _near_size(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets have sizes that a key of theirs can show to be similar."""
    return (F.greatest(a["n"], b["n"]) * percent <= F.least(a["n"], b["n"]) * 100) & (a["n"] <= b["reach"]) & (b["n"] <= a["reach"])


def _smaller(a: Column, b: Column) -> Column:
    return (a["n"] < b["n"]) | (a["n"] == b["n"]) & (a["owner"] < b["owner"])


def _early(a: Column, b: Column) -> Column:
    """Whether a key of two sets ``(owner, n, first)`` is in the first part of the smaller one."""
    return F.when(_smaller(a, b), a["first"]).otherwise(b["first"])


def _size_step(n: Column) -> Column:
    return F.floor(F.log(n) / log(SIZE_STEP)).cast("int")


def _close_pairs(met: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(u, v)`` of sets that share enough keys to be similar.

    Of two sets with single shingles only, one's prefix ends first.  Up to there all shared
    shingles are known; beyond, there are no more than either set has left.
    """
    a, b = F.col("a"), F.col("b")
    pairs = (met.select("members", F.explode("members").alias("a"))
             .select("a", F.explode(F.filter("members", lambda b: (b["owner"] > F.col("a.owner")) & _near_size(F.col("a"), b, percent))).alias("b")))
    pairs = pairs.groupBy(a["owner"].alias("u"), b["owner"].alias("v"), a["n"].alias("n"), b["n"].alias("m")).agg(
        F.count("*").alias("shared"), F.max(_early(a, b)).alias("early"), F.max(a["place"]).alias("i"), F.max(b["place"]).alias("j"))
    rest = lambda n: F.ceil(n * percent / 100) - 1
    n, m = F.col("n"), F.col("m")
    most = F.col("shared") + F.greatest(F.least(rest(n), m - F.col("j")), F.least(rest(m), n - F.col("i")))
    return pairs.where("early").where(F.col("i").isNull() | F.col("j").isNull() | (most * (100 + percent) >= (n + m) * percent)).select("u", "v")


def _links_by_groups(spark: SparkSession, sets: DataFrame, links: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Adds links that connect all similar sets among those that share keys in ``met (key, own)``.

    First each set is compared with a few others only, which its keys choose, and linked sets form
    groups; this repeats until few pairs of different groups share keys, or hardly fewer than
    before.  Then those pairs are compared.
    """
    turn, rows, before, a, b = 0, met.count(), float("inf"), F.col("own"), F.col("other")
    while True:
        turn += 1
        groups = connected_components(spark, links)
        grouped = met.join(groups, F.col("own.owner") == F.col("node"), "left").select("key", "own", F.coalesce("component", "own.owner").alias("group"))
        sizes = grouped.groupBy("key", "group").count().groupBy("key").agg(((F.sum("count") * F.sum("count") - F.sum(F.col("count") ** 2)) / 2).alias("open"))
        grouped = _stored(spark, grouped.join(sizes.where("open > 0"), "key"), "open_keys")
        left = grouped.groupBy("key").agg(F.first("open").alias("open")).agg(F.sum("open")).first()[0] or 0
        if left <= rows or left > 0.9 * before:
            break
        before = left
        chosen = grouped.groupBy("key").agg(F.min(F.struct(F.xxhash64("group", "key", F.lit(turn)).alias("draw"), F.col("own").alias("other"),
                                                           F.col("group").alias("other_group"))).alias("c")).select("key", "c.other", "c.other_group")
        pairs = (grouped.join(chosen, "key").where((F.col("group") != F.col("other_group")) & _near_size(a, b, percent) & _early(a, b))
                 .groupBy(a["owner"].alias("v"), b["owner"].alias("u")).count())
        tried = F.slice(F.sort_array(F.collect_list(F.struct("count", F.xxhash64("u", "v"), "u")), False), 1, TRIED)
        pairs = pairs.groupBy("v").agg(tried.alias("tried")).select("v", F.explode("tried.u").alias("u"))
        links = links.union(_stored(spark, _similar(sets, pairs, percent), "similar_sets"))
    # The smaller set looks for the larger ones by the steps of size that it can be similar to.
    largest = F.least(a["reach"], F.floor(a["n"] * 100 / percent))
    # Between sets of single shingles any key counts: where they share rarer ones, too, those were judged without this one.
    small = grouped.where((a["first"] | a["place"].isNotNull()) & (largest >= a["n"])).withColumn("size", F.explode(F.sequence(_size_step(a["n"]), _size_step(largest))))
    large = grouped.select("key", F.col("own").alias("other"), F.col("group").alias("other_group"), _size_step(a["n"]).alias("size"))
    pairs = (small.join(large, ["key", "size"]).where((F.col("group") != F.col("other_group")) & _smaller(a, b) & _near_size(a, b, percent))
             .select(a["owner"].alias("u"), b["owner"].alias("v")).distinct())
    return links.union(_stored(spark, _similar(sets, pairs, percent), "similar_sets"))


def similar_documents(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    Rows are linked when their sets of word shingles share ``percent`` of all shingles in
    either; ``component_id`` is the smallest ``doc_id`` that links reach.  A text of fewer
    words than a shingle is one shingle.  Null texts and texts without words have no shingles
    and are linked with nothing.  A row without ``doc_id`` is linked by its text, and its
    component is null only if no row of the component has an id.  Repeated rows each get a row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_key(s)) for s in shingle_sets(batch.column(1), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array([s[i] for s in sets], pa.int64()) for i in (0, 1))],
                                             ["doc_id", "text_key", "n_shingles", "owner"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                sets = [s.tobytes() for s in shingle_sets(batch.column(1).slice(first, 1000), shingle_words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, 1000), pa.array(sets, pa.binary())], ["owner", "tokens"])

    rows = _stored(spark, docs.mapInArrow(describe, "doc_id long, text_key long, n_shingles long, owner long"), "set_keys")
    keys = _keys(docs, shingle_words, percent, _frequent(docs, shingle_words, percent))
    repeated = keys.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    # A key that very many sets have is stored in several rows.
    part = F.expr("pmod(xxhash64(owner), ceil(times / 1000))").alias("part")
    met = (keys.join(repeated, "key").groupBy("key", "times", part).agg(F.collect_set(F.struct("owner", "n", "first", "place", "reach")).alias("members"))
           .where((F.size("members") > 1) | (F.col("times") > FREQUENT)).drop("part"))
    met = _stored(spark, met, "shared_keys")
    few, many = met.where(F.col("times") <= FREQUENT), met.where(F.col("times") > FREQUENT).select("key", F.explode("members").alias("own"))
    pairs = _stored(spark, _close_pairs(few, percent), "close_pairs")
    compared = pairs.select(F.col("u").alias("owner")).union(pairs.select("v")).union(many.select("own.owner")).distinct()
    texts = rows.join(compared, "owner").groupBy("owner").agg(F.min("text_key").alias("text_key"))
    sets = docs.join(texts, "text_key").dropDuplicates(["owner"]).select("owner", "text").mapInArrow(whole, "owner long, tokens binary")
    sets = _stored(spark, sets, "shingle_sets")
    links = _links_by_groups(spark, sets, _stored(spark, _similar(sets, pairs, percent), "similar_sets"), many, percent)
    groups = connected_components(spark, links).withColumnRenamed("node", "owner")
    rows = rows.join(groups, "owner", "left").withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "owner")))
    least = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "group", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
