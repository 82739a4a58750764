"""Near-duplicate documents: SimHash fingerprints that differ in few bits.

A document's fingerprint is the bitwise majority of the hashes of its word shingles.
Fingerprints within the radius agree on some blocks of their bits (there are more blocks
than bits may differ), so only fingerprints that share blocks are compared.  There, bit
planes of 64 fingerprints are held as machine words; a few bitwise operations per plane
add one bit of a query's distance to all 64 at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.components import connected_components
from plantlens.sources.sinks import workspace_path

BLOCKS = 4
BUCKET_LIMIT = 20_000
_ALL = np.uint64(2 ** 64 - 1)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, A-Z in lower case.

    Repeated shingles count each time.  A text of fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, k = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip([0, *(e + 1 for e in ends)], ends[k - 1:])),
                         np.uint64, len(words) - k + 1)
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of whole groups of 64 fingerprints: word ``p`` holds bit ``p`` of each."""
    bits = np.unpackbits(prints.view(np.uint8), bitorder="little").reshape(-1, 64, 64)
    planes = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)[:, :, 0]


def _within(queries: np.ndarray, planes: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query and the group beside it, the lanes within ``radius``, as bits of one
    word; queries without any are left out.  Counters start so high that they overflow
    just beyond the radius."""
    at = np.arange(len(queries))
    size = radius.bit_length()
    counters = [np.full(len(at), _ALL if (2 ** size - radius - 1) >> k & 1 else 0, np.uint64) for k in range(size)]
    beyond = np.zeros(len(at), np.uint64)
    for p in range(64):
        carry = planes[groups, p] ^ (np.uint64(0) - (queries >> np.uint64(p) & np.uint64(1)))
        for k, c in enumerate(counters):
            counters[k], carry = c ^ carry, c & carry
        beyond |= carry
        if p % 8 == 7:
            open_ = beyond != _ALL
            if not open_.all():
                at, queries, groups, beyond = at[open_], queries[open_], groups[open_], beyond[open_]
                counters = [c[open_] for c in counters]
    return at, ~beyond


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unites the trees of ``a[i]`` and ``b[i]``; each tree hangs from its smallest member."""
    while len(a):
        while (root[root] != root).any():
            root[:] = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(root, a, b)


def linked_roots(prints: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of the first one that links reach in its bucket.

    ``prints`` holds the buckets back to back, ``sizes`` their lengths.
    """
    starts = np.cumsum(sizes) - sizes
    n_groups = -(-sizes // 64)
    first_group = np.cumsum(n_groups) - n_groups
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(prints)) - starts[bucket]
    lanes = np.zeros(int(n_groups.sum()) * 64, np.uint64)
    slot = first_group[bucket] * 64 + place
    lanes[slot] = prints
    member = np.full(len(lanes), -1)
    member[slot] = np.arange(len(prints))
    planes = _planes(lanes)
    root = np.arange(len(prints))
    reach = n_groups[bucket] - place // 64  # each query meets its own group and the later ones
    for part in np.array_split(np.arange(len(prints)), max(1, int(reach.sum()) >> 18)):
        query = np.repeat(part, reach[part])
        step = np.arange(len(query)) - np.repeat(np.cumsum(reach[part]) - reach[part], reach[part])
        groups = slot[query] // 64 + step
        at, near = _within(prints[query], planes, groups, radius)
        k, lane = np.nonzero(np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64))
        a, b = query[at[k]], member[groups[at[k]] * 64 + lane]
        _join_roots(root, a[b > a], b[b > a])
    while (root[root] != root).any():
        root = root[root]
    return root


def _bucket_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy())
            while row < len(sizes):  # about as many groups at a time as fill a few megabytes
                end = max(row + 1, int(np.searchsorted(np.cumsum(sizes[row:] // 64 + 1), 1024)) + row)
                items = lists.slice(row, end - row).flatten()
                nodes = items.field("node").to_numpy()
                root = linked_roots(items.field("fingerprint").to_numpy().view(np.uint64), sizes[row:end], radius)
                other = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(nodes[root[other]])], ["u", "v"])
                row = end
    return run


def links(prints: DataFrame, radius: int = 2, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct fingerprints ``(fingerprint, node)`` within
    ``radius`` bits, one at most for each fingerprint and bucket.

    With ``BLOCKS`` blocks, two fingerprints within the radius agree on at least
    ``BLOCKS - radius`` of them; every such choice of blocks is a key.  A bucket of more
    than ``bucket_limit`` fingerprints isn't gathered: its members meet at the
    fingerprints half-way between them instead, where few can meet.
    """
    blocks = max(BLOCKS, radius + 1)
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum((1 << int(edges[i + 1])) - (1 << int(edges[i])) for i in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - 2 ** 64 if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                               for i, m in enumerate(signed)])).alias("key")
    keyed = prints.select("fingerprint", "node", keys).select("fingerprint", "node", "key.choice", "key.bits")
    shared = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(shared, ["choice", "bits"])
    near = (keyed.where(F.col("n") <= bucket_limit).groupBy("choice", "bits")
            .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members")).select("members")
            .mapInArrow(_bucket_links(radius), "u long, v long"))
    return near.union(_links_by_centre(keyed.where(F.col("n") > bucket_limit).select("fingerprint", "node").distinct(), radius))


def _links_by_centre(prints: DataFrame, radius: int) -> DataFrame:
    """Links through all values within half the radius of a fingerprint.  For an odd radius
    one side goes a bit further, which the exact distance then checks."""
    flips = [sum(1 << b for b in c) for r in range((radius + 1) // 2 + 1) for c in combinations(range(64), r)]
    signed = [m - 2 ** 64 if m >> 63 else m for m in flips]
    centres = prints.select("fingerprint", "node", F.explode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("flip")).select(
        "fingerprint", "node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
    met = centres.groupBy("centre").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members")).where(F.size("members") > 1)
    return met.select("members").mapInArrow(_bucket_links(radius), "u long, v long")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, radius: int = 2,
                          bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document of ``docs (doc_id, text)``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach.  Null texts count as
    empty.  A row without ``doc_id`` is linked by its text like any other, and its
    component is null only if no row of the component has a ``doc_id``.  Repeated rows
    each get a row.
    """
    path = workspace_path(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(spark, links(distinct.where("node is not null"), radius, bucket_limit))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
