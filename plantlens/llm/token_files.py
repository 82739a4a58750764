"""Token ids in compact binary files, in ascending order of the documents.

A file holds a run of documents.  Its ids are cut into blocks of ``BLOCK``; a block stores
its least id, and for each id the difference to it in a width that holds all but the
largest few ("patched frame of reference").  The upper bits of those few stand in an
exception list.  Each block's place is indexed, so a loader can map a file and decode any
range of ids.

Layout, little-endian, each section padded to 8 bytes: ``MAGIC``; the element counts of
the sections (int64); then the ``SECTIONS`` in order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.shared_files import mounted_folder, write_whole
from plantlens.llm.tokens import encoder
from plantlens.sources.sinks import workspace_path

MAGIC = b"IDBLOCKS"
BLOCK = 256
LANES = 8
#: Share of a block's ids that its width must hold.
HELD = 0.9
SECTIONS = {"doc_id": "<i8", "has_id": "u1", "doc_end": "<i8", "least": "<u4", "width": "u1", "word_start": "<i8",
            "patch_start": "<i8", "patch_place": "u1", "patch_bits": "<u4", "words": "<u4"}


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values of ``width`` bits as rows of ``BLOCK * width / 32`` words."""
    lanes = values.reshape(len(values), -1, LANES)
    words = np.zeros((len(values), width, LANES), np.uint32)
    for i in range(BLOCK // LANES):
        word, shift = divmod(i * width, 32)
        words[:, word] |= lanes[:, i] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= lanes[:, i] >> np.uint32(32 - shift)
    return words.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(len(words), width, LANES)
    values = np.zeros((len(words), BLOCK // LANES, LANES), np.uint32)
    for i in range(BLOCK // LANES):
        word, shift = divmod(i * width, 32)
        values[:, i] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            values[:, i] |= words[:, word + 1] << np.uint32(32 - shift)
    return values.reshape(len(words), -1) & np.uint32(2 ** width - 1)


def encode_ids(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The sections that hold the ids."""
    blocks = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1] if len(ids) else 0, np.uint32)).astype(np.uint32).reshape(-1, BLOCK)
    least = blocks.min(axis=1, initial=2 ** 32 - 1)
    blocks = blocks - least[:, None]
    held = int(HELD * BLOCK) - 1
    width = np.frexp(np.partition(blocks, held, axis=1)[:, held].astype(float))[1].astype(np.uint8)
    size = width.astype(np.int64) * (BLOCK // 32)
    start = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint32)
    upper = (blocks.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        words[start[rows][:, None] + np.arange(size[rows[0]])] = _pack(blocks[rows] & np.uint32(2 ** int(w) - 1), int(w))
    block, place = np.nonzero(upper)
    return {"least": least, "width": width, "word_start": start, "patch_start": np.searchsorted(block, np.arange(len(blocks) + 1)),
            "patch_place": place, "patch_bits": upper[block, place], "words": words}


def decode_ids(parts: dict[str, np.ndarray], first: int, end: int) -> np.ndarray:
    """The ids at positions ``first`` to ``end`` of a file."""
    a, b = first // BLOCK, -(-end // BLOCK)
    width, start = parts["width"][a:b], parts["word_start"][a:b]
    blocks = np.zeros((b - a, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        blocks[rows] = _unpack(parts["words"][start[rows][:, None] + np.arange(int(w) * (BLOCK // 32))], int(w))
    p, q = parts["patch_start"][[a, b]] if b > a else (0, 0)
    rows = np.repeat(np.arange(b - a), np.diff(parts["patch_start"][a:b + 1]))
    blocks[rows, parts["patch_place"][p:q]] |= parts["patch_bits"][p:q] << width[rows].astype(np.uint32)
    return (blocks + parts["least"][a:b, None]).reshape(-1)[first - a * BLOCK:end - a * BLOCK]


def write_file(path: str, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> None:
    """Writes the ids of consecutive documents as one file."""
    parts = encode_ids(ids) | {"doc_id": np.array([d or 0 for d in doc_ids], np.int64), "doc_end": np.cumsum(lengths),
                               "has_id": np.array([d is not None for d in doc_ids])}
    parts = [np.ascontiguousarray(parts[name], kind) for name, kind in SECTIONS.items()]
    write_whole(path, MAGIC, np.array([len(p) for p in parts], "<i8").tobytes(),
                *(p.tobytes() + bytes(-p.nbytes % 8) for p in parts))


def open_file(path: str) -> dict[str, np.ndarray]:
    """Maps a file; its sections are read as they are used."""
    data = np.memmap(path, np.uint8, "r")
    if data[:8].tobytes() != MAGIC:
        raise ValueError(f"{path} is not a file of token ids")
    sizes, at, parts = data[8:8 + 8 * len(SECTIONS)].view("<i8"), 8 + 8 * len(SECTIONS), {}
    for (name, kind), n in zip(SECTIONS.items(), sizes):
        size = int(n) * np.dtype(kind).itemsize
        parts[name] = data[at:at + size].view(kind)
        at += size + -size % 8
    return parts


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes the ids of ``docs (doc_id, text)``, each document closed by ``end_id``, and
    returns the files: ``(path, documents, ids, start)``, with the number of ids in all
    files before.  Null texts are empty; rows without ``doc_id`` come first."""
    folder = mounted_folder(spark, "token_files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_file), TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            found, sizes = [], []
            for _, ids, starts in encode.encode_column(batch.column(1)):
                found.append(np.insert(ids, starts[1:], np.uint32(end_id)))
                sizes.append(np.diff(starts) + 1)
            if found:
                path, ids = f"{folder}/{part:07d}-{number:07d}.ids", np.concatenate(found)
                write_file(path, batch.column(0).to_pylist(), np.concatenate(sizes), ids)
                yield pa.RecordBatch.from_pylist([{"path": path, "documents": len(batch), "ids": len(ids)}])

    written = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(run, "path string, documents long, ids long"))
    path = workspace_path(spark, "token_file_list")
    written.write.parquet(path)
    return spark.read.parquet(path).withColumn("start", F.sum("ids").over(Window.orderBy("path")) - F.col("ids"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, decoded from its file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = open_file(row["path"])
                ends = parts["doc_end"]
                starts = np.append(0, ends[:-1])
                ids = decode_ids(parts, 0, int(ends[-1]))
                sums = np.fromiter((zlib.crc32(ids[a:b].astype("<u4", copy=False)) for a, b in zip(starts, ends)), np.int64, len(ends))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts["doc_id"], mask=parts["has_id"] == 0), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
