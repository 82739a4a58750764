"""Aligns the tokens of two tokenizers: which byte-level tokens stand where which pieces do.

Both tokenizers cut the same bytes, so each token is an interval.  All intervals are sorted
by where they start; wherever a start reaches the furthest end so far, both tokenizations
end a token, and a new group begins.  Inside a group every two overlapping tokens are
linked.  How many documents link two ids is counted over the whole corpus and kept as sorted
arrays in the shared folder, which workers map to tell how usual each link of a document is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from plantlens.llm.shared_files import mounted_folder, write_whole
from plantlens.llm.tokens import encoder, spread
from plantlens.llm.wordarrays import TextSlice, count_keys, span_hashes, sum_by_key, text_slices
from plantlens.sources.sinks import workspace_path

SLICE = 1 << 19
TOKENS_AT_ONCE = 200_000
#: Link counts lie in this many files, by the first tokenizer's id.
PARTS = 64
#: Ids of the second tokenizer fit into this many bits of a link's key.
ID_BITS = 31
KEPT_SEGMENTS, KEPT_LINKS = 500_000, 2_000_000
FOUND = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spells(self, part: TextSlice, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether each row's tokens (``at`` holds their positions) join to the row's bytes."""
        ends = np.concatenate(([0], np.cumsum(self.size[ids])))[at]
        right = np.diff(ends) == np.diff(part.offsets)
        ids = ids[np.repeat(right, np.diff(at))]
        wrong = self.data[spread(self.start[ids], self.size[ids])] != part.data[np.repeat(right, np.diff(part.offsets))]
        if wrong.any():
            sizes = np.diff(part.offsets)[right]
            right[np.flatnonzero(right)[np.searchsorted(np.cumsum(sizes), np.flatnonzero(wrong), "right")]] = False
        return right


def byte_level_vocabulary(tokenizer) -> Vocabulary:
    """Token bytes of a byte-level tokenizer, which writes printable bytes as themselves and
    the others as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    names = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return Vocabulary([bytes(byte[c] for c in name) if name and all(c in byte for c in name) else b"" for name in names])


class PieceEncoder:
    """Encodes text with a sentencepiece model whose pieces hold spaces in front only.

    Stretches from a space to the next word's space are then encoded on their own, each
    distinct one once; up to ``KEPT_SEGMENTS`` are remembered.
    """

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        count = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(count)]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{model_file}: a piece spans several words")
        self.vocabulary = Vocabulary([bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                                      for i, piece in enumerate(pieces)])
        self.space = self.model.piece_to_id("▁")
        self.opens = np.array([piece.startswith("▁") for piece in pieces])
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the stretches, one after another, and how many each has.

        Words after one space are encoded as one text, where pieces with a space begin them;
        other stretches, or all if the text has such pieces elsewhere, one by one.
        """
        spaces = np.concatenate(([0], np.cumsum(data == 0x20)))
        plain = (spaces[ends] - spaces[starts] == 1) & (ends - starts > 1)
        text = data[spread(starts[plain], (ends - starts)[plain])].tobytes().decode()
        joined = np.array(self.model.encode(text[1:], num_threads=1), np.int32)
        heads = np.flatnonzero(self.opens[joined])
        if len(heads) != plain.sum():
            plain[:], joined, heads = False, joined[:0], heads[:0]
        size = np.zeros(len(starts), np.int64)
        size[plain] = np.diff(np.append(heads, len(joined)))
        odd = np.flatnonzero(~plain)
        texts = [data[starts[i] + 1:ends[i]].tobytes().decode() for i in odd]
        others = [ids if text else [self.space] for text, ids in zip(texts, self.model.encode(texts, num_threads=1))]
        size[odd] = [len(ids) for ids in others]
        ids = np.empty(int(size.sum()), np.int32)
        from_joined = np.repeat(plain, size)
        ids[from_joined], ids[~from_joined] = joined, [i for one in others for i in one]
        return ids, size

    def encode_slice(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows, which begin with the space the model would add, and where each row's begin."""
        if not len(part.data):
            return np.zeros(0, np.int32), np.zeros(len(part.offsets), np.int64)
        space = part.data == 0x20
        head = np.append(True, space[1:] & ~space[:-1])
        head[part.offsets[:-1][np.diff(part.offsets) > 0]] = True
        starts = np.flatnonzero(head)
        ends = np.append(starts[1:], len(part.data))
        keys, first, which = np.unique(span_hashes(part.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_SEGMENTS:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            ids, size = self._encode(part.data, starts[first[new]], ends[first[new]])
            place = np.searchsorted(self.keys, keys[new])
            self.at = np.insert(self.at, place, len(self.pool) + np.cumsum(size) - size)
            self.keys, self.size = np.insert(self.keys, place, keys[new]), np.insert(self.size, place, size)
            self.pool = np.append(self.pool, ids)
        place = np.searchsorted(self.keys, keys)[which]
        before = np.concatenate(([0], np.cumsum(self.size[place])))
        return self.pool[spread(self.at[place], self.size[place])], before[np.searchsorted(starts, part.offsets)]


@dataclass
class Aligned:
    """The tokens of consecutive rows, their groups and their links.

    ``a`` and ``b`` hold the ids, ``a_at`` and ``b_at`` where each row's begin; ``links`` are
    keys of linked ids, ``link_at`` where each row's begin; ``a_group`` and ``b_group`` number
    the groups through, and ``group_at`` is each row's first.
    """

    a: np.ndarray
    b: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    group_at: np.ndarray
    links: np.ndarray
    link_at: np.ndarray


def align(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> Aligned:
    """Groups and links of two tokenizations of the same rows; ``*_size`` are the tokens' bytes."""
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    a_start, b_start = a_end - a_size, b_end - b_size
    start, end = np.append(a_start, b_start), np.append(a_end, b_end)
    order = np.lexsort((start,))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.append(False, start[order][1:] >= reach[:-1]))
    # The pieces that overlap a token follow each other.
    first = np.searchsorted(b_end, a_start, "right")
    count = np.searchsorted(b_start, a_end) - first
    links = np.repeat(a.astype(np.int64) << ID_BITS, count) | b[spread(first, count)]
    groups = np.append(group[:len(a)], group[len(a):].max(initial=-1) + 1)
    return Aligned(a, b, a_at, b_at, group[:len(a)], group[len(a):], groups[a_at], links, np.concatenate(([0], np.cumsum(count)))[a_at])


class Aligner:
    """Encodes text by a byte-level tokenizer file and a sentencepiece model file, and aligns the tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        self.bytes, self.pieces = encoder(byte_file), PieceEncoder(piece_file)
        self.vocabulary = byte_level_vocabulary(self.bytes.tokenizer)
        count = max(len(self.vocabulary.size), len(self.pieces.vocabulary.size))
        self.digits = Vocabulary([b"%d," % i for i in range(count)])
        self.kind = np.uint16 if count <= 1 << 16 else np.uint32

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, list[pa.Array]]]:
        """``(first row, ids of both kinds)`` of runs of rows, the ids as bytes; a text that the
        pieces don't spell byte by byte has none."""
        texts = texts.cast(pa.string()).fill_null("")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " "))
        for part in text_slices(texts, SLICE):
            coded = self.bytes.encode_slice(part), self.pieces.encode_slice(part)
            same = self.vocabulary.spells(part, *coded[0]) & self.pieces.vocabulary.spells(part, *coded[1])
            cells = []
            for ids, at in coded:
                data, ends = ids.astype(self.kind).tobytes(), at * np.dtype(self.kind).itemsize
                cells.append(pa.array([data[i:j] if right else b"" for i, j, right in zip(ends[:-1], ends[1:], same)], pa.binary()))
            yield part.first, cells

    def align(self, a: pa.Array, b: pa.Array) -> Iterator[tuple[int, Aligned]]:
        """``(first row, alignment)`` of runs of rows of encoded texts."""
        size = np.dtype(self.kind).itemsize
        at = [np.concatenate(([0], np.cumsum(pc.binary_length(x).to_numpy(zero_copy_only=False)))).astype(np.int64) // size for x in (a, b)]
        row = 0
        while row < len(a):
            end = max(row + 1, int(np.searchsorted(at[0], at[0][row] + TOKENS_AT_ONCE, "right")) - 1)
            ids = [np.frombuffer(b"".join(x.slice(row, end - row).to_pylist()), self.kind).astype(np.int64) for x in (a, b)]
            yield row, align(*ids, self.vocabulary.size[ids[0]], self.pieces.vocabulary.size[ids[1]], *(x[row:end + 1] - x[row] for x in at))
            row = end

    def groups_as_text(self, found: Aligned) -> list[str]:
        """Each row's groups, such as ``5,6|7;8|9,10``: ids of both kinds, ``;`` between groups."""
        n_a, n_b = len(found.a), len(found.b)
        groups = int(found.a_group[-1]) + 1 if n_a else 0
        a_count, b_count = np.bincount(found.a_group, minlength=groups), np.bincount(found.b_group, minlength=groups)
        b_before, a_through = np.cumsum(b_count) - b_count, np.cumsum(a_count)
        ids = np.empty(n_a + n_b, np.int64)
        ids[np.arange(n_a) + b_before[found.a_group]] = found.a
        ids[np.arange(n_b) + a_through[found.b_group]] = found.b
        size = self.digits.size[ids]
        text = self.digits.data[spread(self.digits.start[ids], size)]
        ends = np.concatenate(([0], np.cumsum(size)))
        text[ends[a_through + b_before] - 1] = ord("|")
        text[ends[np.cumsum(a_count + b_count)] - 1] = ord(";")
        cuts = ends[found.a_at + found.b_at]
        return [text[i:max(i, j - 1)].tobytes().decode() for i, j in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """This process's aligner for the two files."""
    return Aligner(byte_file, piece_file)


class LinkCounts:
    """How many documents link two ids, as sorted arrays in the shared folder."""

    def __init__(self, folder: str):
        self.folder = folder
        self.open: dict = {}

    def file(self, name: str, part: int) -> np.ndarray:
        if (name, part) not in self.open:
            path = f"{self.folder}/{name}-{part}"
            self.open[name, part] = np.memmap(path, np.int64, "r") if os.path.exists(path) else np.zeros(0, np.int64)
        return self.open[name, part]

    def write(self, part: int, links: np.ndarray, counts: np.ndarray) -> None:
        """Writes a part's counts; those that are the highest of their first id are negative."""
        first = links >> ID_BITS
        heads = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        best = np.repeat(np.maximum.reduceat(counts, heads), np.diff(np.append(heads, len(links))))
        write_whole(f"{self.folder}/links-{part}", links.tobytes())
        write_whole(f"{self.folder}/counts-{part}", np.where(counts == best, -counts, counts).tobytes())

    def look_up(self, links: np.ndarray) -> np.ndarray:
        """The stored counts of links that all occur in the corpus."""
        links, which = np.unique(links, return_inverse=True)
        counts = np.zeros(len(links), np.int64)
        part = (links >> ID_BITS) % PARTS
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            counts[own] = self.file("counts", p)[np.searchsorted(self.file("links", p), links[own])]
        return counts[which]


def encode_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``(doc_id, a, b)``: the ids of both tokenizers for ``docs (doc_id, text)``, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, cells in aligner(byte_file, piece_file).encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(cells[0])), *cells], ["doc_id", "a", "b"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, a binary, b binary")


def count_links(spark: SparkSession, coded: DataFrame, byte_file: str, piece_file: str) -> LinkCounts:
    """Counts for every two ids how many rows of ``coded (a, b)`` link them.

    Tasks hold the counts of up to ``KEPT_LINKS`` links; the number of links in all is bounded
    by the vocabularies, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def flush() -> pa.RecordBatch:
            part = (links >> ID_BITS) % PARTS
            cells = [[x[part == p].tobytes() for p in range(PARTS)] for x in (links, counts)]
            return pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), *(pa.array(c, pa.binary()) for c in cells)], ["part", "links", "counts"])

        for batch in batches:
            for _, found in aligner(byte_file, piece_file).align(*batch.columns):
                once = [np.unique(found.links[i:j]) for i, j in zip(found.link_at[:-1], found.link_at[1:])]
                new, n = count_keys(np.concatenate(once))
                links, counts = sum_by_key(np.append(links, new), np.append(counts, n))
                if len(links) > KEPT_LINKS:
                    yield flush()
                    links, counts = links[:0], counts[:0]
        if len(links):
            yield flush()

    stored = LinkCounts(mounted_folder(spark, "links"))

    def write(group: pa.Table) -> pa.Table:
        links, counts = (np.frombuffer(b"".join(group.column(c).to_pylist()), np.int64) for c in ("links", "counts"))
        links, counts = sum_by_key(links, counts)
        if len(links):
            stored.write(group.column("part")[0].as_py(), links, counts)
        return pa.table({"links": [len(links)]})

    counted = coded.select("a", "b").mapInArrow(count, "part int, links binary, counts binary")
    counted.groupBy("part").applyInArrow(write, "links long").collect()  # one number for each part
    return stored


def align_documents(spark: SparkSession, docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """For every row of ``docs (doc_id, text)`` its tokens ``n_a`` and ``n_b``, the groups they
    form (also as text, ``5,6|7;8|9,10``), and its links: ``n_links``, ``n_best`` (links counted
    in as many documents as any of their first id) and ``count_sum`` over them.

    The byte-level tokenizer reads the text after a space, as the other does of itself.  Special
    tokens in a text are ordinary text.  Null and empty texts, and texts that the pieces don't
    spell byte by byte, have no tokens: zeros and an empty ``groups``.  Repeated rows count
    each time, a null ``doc_id`` stays null, and other columns are left out.
    """
    path = workspace_path(spark, "tokens")
    encode_documents(docs, byte_file, piece_file).write.option("compression", "zstd").parquet(path)
    coded = spark.read.parquet(path)
    counts = count_links(spark, coded, byte_file, piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_file, piece_file)
        for batch in batches:
            for first, found in own.align(*batch.columns[1:]):
                n = counts.look_up(found.links)
                sums = [np.concatenate(([0], np.cumsum(x)))[found.link_at] for x in (n < 0, np.abs(n))]
                numbers = [np.diff(x) for x in (found.a_at, found.b_at, found.group_at, found.link_at, *sums)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(numbers[0])), *(pa.array(x.astype(np.int64)) for x in numbers),
                     pa.array(own.groups_as_text(found), pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return coded.select("doc_id", "a", "b").mapInArrow(run, FOUND)
