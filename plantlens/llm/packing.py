"""Packs documents into training sequences with little padding.

The plan is made from the number of pieces of each length alone, so it costs the same for
any corpus.  It follows the linear grouping scheme of Fernandez de la Vega and Lueker:
large lengths are put into groups of equal cardinality and rounded up within their group,
fillings for the few rounded sizes are optimised, actual documents take the places of the
rounded ones, and best fit puts the small pieces into what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.tokens import encoder
from plantlens.sources.sinks import workspace_path

GROUPS = 128
RANKED_TOGETHER = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass
class Plan:
    """Where pieces go: pieces of one length are numbered from 0, and those of a run (from
    number ``rank`` on, up to the next run) go to ``sequence``, ``sequence + 1``, ... at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        span = int(max(self.rank.max(), rank.max())) + 1
        run = np.searchsorted(self.length * span + self.rank, length * span + rank, "right") - 1
        return self.sequence[run] + rank - self.rank[run], self.offset[run]


def fillings(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which filling, a count of each size, so that nearly all demand is
    met by few sequences.

    Column generation after Gilmore and Gomory: the prices of the present fillings show
    whether another filling would save sequences.  Fractions are rounded down.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    fits, room = room >= 0, np.maximum(room, 0)
    for _ in range(40 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        best, picks = np.zeros(capacity + 1), []
        for _ in range(capacity // int(sizes.min())):
            worth = np.where(fits, best[room] + price[:, None], 0)
            pick = worth.argmax(0)
            pick[worth.max(0) <= best + 1e-12] = -1
            best = np.maximum(best, worth.max(0))
            picks.append(pick)
        if best[-1] <= 1 + 1e-7:
            break
        filling, left = np.zeros(n), capacity
        for pick in reversed(picks):
            if (i := pick[left]) >= 0:
                filling[i] += 1
                left -= sizes[i]
        amount, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, filling)
        ratio = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        basis[:, ratio.argmin()] = filling
    used = np.floor(np.linalg.solve(basis, demand) + 1e-9).astype(int)
    return [(basis[:, i].astype(int), int(k)) for i, k in enumerate(used) if k > 0]


def plan_packing(counts: np.ndarray, capacity: int, groups: int = GROUPS, small: int | None = None) -> Plan:
    """Plans the sequences for ``counts[l]`` pieces of each length ``l`` up to ``capacity``."""
    small = capacity // 4 if small is None else small
    runs, taken, next_sequence = [], np.zeros(capacity + 1, np.int64), 0
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def put(length: int, number: int, sequence: int, room: int) -> None:
        runs.append((length, taken[length], sequence, capacity - room))
        taken[length] += number

    def fill(bins: list[tuple[int, int, int]], supply: list[list[int]]) -> list[tuple[int, int, int]]:
        """Adds one piece to each of the bins ``(sequence, number, room)``."""
        filled = []
        for sequence, number, room in bins:
            while number and supply:
                length, have = supply[-1]
                now = min(number, have)
                put(length, now, sequence, room)
                filled.append((sequence, now, room - length))
                sequence, number = sequence + now, number - now
                supply[-1][1] -= now
                if not supply[-1][1]:
                    supply.pop()
            if number:
                filled.append((sequence, number, room))
        return filled

    lengths = np.arange(capacity, small, -1)
    lengths = lengths[counts[lengths] > 0]
    total = int(counts[lengths].sum())
    if total:
        borders = np.unique(np.linspace(0, total, min(groups, total) + 1).astype(np.int64))
        upto = np.cumsum(counts[lengths])
        supplies, sizes = [], []
        for a, b in zip(borders[:-1], borders[1:]):
            part = np.minimum(upto, b) - np.maximum(upto - counts[lengths], a)
            supplies.append([[int(l), int(k)] for l, k in zip(lengths[::-1], part[::-1]) if k > 0])
            sizes.append(supplies[-1][-1][0])
        for filling, number in fillings(np.array(sizes), np.diff(borders).astype(float), capacity):
            bins = [(next_sequence, number, capacity)]
            next_sequence += number
            for group in np.flatnonzero(filling):
                for _ in range(filling[group]):
                    bins = fill(bins, supplies[group])
            for sequence, n, room in bins:
                free[room].append((sequence, n))
    open_ = np.array([bool(b) for b in free])
    for length in range(capacity, 0, -1):
        left = int(counts[length] - taken[length])
        while left:
            room = length + int(open_[length:].argmax())
            if not open_[room]:
                room, number = capacity, -(-left // (capacity // length))
                free[room].append((next_sequence, number))
                next_sequence += number
            sequence, number = free[room].pop()
            now = min(left, number)
            put(length, now, sequence, room)
            left -= now
            if now < number:
                free[room].append((sequence + now, number - now))
            free[room - length].append((sequence, now))
            open_[room], open_[room - length] = bool(free[room]), True
    runs.sort()
    return Plan(*np.array(runs, np.int64).reshape(-1, 4).T)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The pieces of every document's ids with ``end_id`` behind them: one, or for a longer
    document full ones after a first one that may be shorter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            for first, ids, starts in encode.encode_column(batch.column(1)):
                rows, out = [], []
                for row, (a, b) in enumerate(zip(starts, starts[1:]), first):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own), capacity), len(own)]
                    for piece, (c, d) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        out.append((piece, c, d - c, zlib.crc32(own[c:d])))
                piece, start, length, crc = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Numbers the pieces of each length from 0.

    Each length is dealt out to as many parts as keep a part small, and a part's numbers go
    on from those of the parts before it, so a very common length isn't sorted in one task.
    """
    parts = pieces.count() // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = (pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32"))
    return pieces.withColumn("own", own).join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("own") - 1)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Where each piece of each document of ``docs (doc_id, text)`` goes: ``(doc_id, piece,
    start, length, ids_crc32, sequence_id, offset)``.

    Only documents of more than ``capacity`` ids are cut.  A null or empty text is its end
    id alone; repeated rows are packed as often as they occur.
    """
    path = workspace_path(spark, "pieces")
    token_pieces(docs, tokenizer_file, capacity, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = plan_packing(counts, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sequence, offset = plan.place(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                                 [*batch.schema.names[:5], "sequence_id", "offset"])

    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    return _ranked(pieces).select(*columns, F.col("rank").cast("long")).mapInArrow(run, f"{PIECES}, sequence_id long, offset long")
