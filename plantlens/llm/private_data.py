"""Personal data in texts, and the terms that give it away.

Addresses and numbers are found by their form.  A document can still disclose a hidden
address through the words around it, so the corpus tells how much each word reveals: the
information it gives about an address (their pointwise mutual information over documents),
as a share of all the information that would identify it (Sanchez and Batet, "C-sanitized:
a privacy model for document redaction and sanitization").  Words beyond a threshold are
hidden too.  Most addresses are too rare to show such a word, so addresses of one kind, and
e-mail addresses of one domain, also count together, as if they were one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.wordarrays import LOWER, TextSlice, span_hashes, text_slices, word_bounds
from plantlens.sources.sinks import workspace_path

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Words on either side of an address that tell one passage from another.
NEAR_WORDS = 5
#: Different passages around an address that a word's documents must show before it counts as evidence.
PASSAGES = 3
DISCLOSURE = 0.9
FILTER_BITS = 1 << 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Whole runs of digits only: a match can't begin inside one, and long ones stay cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[str, int, int]
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back to where its name begins, which no earlier match reaches."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
            last = match.end()
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def find_addresses(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers: kind, start and end in characters, by kind
    and then by start.  Matches of one kind don't overlap."""
    found = [("email", *s) for s in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def _word_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of one text's words in lower case, and their starts and ends in characters."""
    starts, ends, _ = word_bounds(part)
    characters = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
    return span_hashes(LOWER[part.data], starts, ends).view(np.int64), characters[starts], characters[ends]


def _names(kind: str, address: str) -> list[str]:
    """What an address counts as: itself, its domain and its kind."""
    if kind == "email":
        return [f"email:{address.lower()}", f"email:{address.lower()[address.index('@'):]}", kind]
    return [f"{kind}:{re.sub('[^0-9.]', '', address)}", kind]


def _exposed(text: str, spans: list[Span]) -> tuple[dict[int, int], np.ndarray]:
    """Hashes of the names of a text's addresses, each with one of the passages around them, and of
    the text's other words."""
    part = next(text_slices(pa.array([text])))
    words, starts, ends = _word_spans(part)
    hidden = np.zeros(len(words), bool)
    names = {}
    for kind, a, b in spans:
        first, last = np.searchsorted(ends, a, "right"), np.searchsorted(starts, b)
        hidden[first:last] = True
        names |= dict.fromkeys(_names(kind, text[a:b]), (first, last))
    passages = {}
    for name, (first, last) in names.items():
        near = np.r_[max(0, first - NEAR_WORDS):first, last:min(len(words), last + NEAR_WORDS)]
        near = near[~hidden[near]]
        data = np.frombuffer(name.encode(), np.uint8)
        address = span_hashes(data, np.array([0]), np.array([len(data)])).view(np.int64)[0]
        passages[int(address)] = int(np.bitwise_xor.reduce(words[near] * np.arange(1, 2 * len(near), 2), initial=0))
    return passages, np.unique(words[~hidden])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    names_type = pa.list_(pa.struct([("address", pa.int64()), ("passage", pa.int64())]))
    for batch in batches:
        spans, names, words = [], [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = find_addresses(text)
            passages, others = _exposed(text, found) if found else ({}, [])
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            names.append([dict(zip(("address", "passage"), x)) for x in passages.items()])
            words.append(others)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type), pa.array(names, names_type), pa.array(words, pa.list_(pa.int64()))],
                                         ["doc_id", "spans", "names", "words"])


def _filter(words: DataFrame) -> np.ndarray:
    """A bit for each hash of ``words (word)``, packed; its size is fixed, whatever their number."""
    bit = F.pmod("word", F.lit(FILTER_BITS)) + 1
    rows = (words.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("place"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")).collect())
    wanted = np.zeros(FILTER_BITS, bool)
    for row in rows:
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        wanted[(row.bucket - 1) * len(bits):row.bucket * len(bits)] = bits
    return np.packbits(wanted)


def _document_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``(word, with_word)``: the number of documents that hold each of ``words (word)``.

    Each task adds up its own documents; the few other words that pass the filter drop out
    in the join.
    """
    packed = _filter(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).view(bool)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                starts, ends, before = word_bounds(part)
                words = span_hashes(LOWER[part.data], starts, ends).view(np.int64)
                hit = np.flatnonzero(wanted[words % FILTER_BITS])
                kinds, which = np.unique(words[hit], return_inverse=True)
                once = np.unique((np.searchsorted(before, hit, "right") - 1) * max(1, len(kinds)) + which)
                counts = np.bincount(once % max(1, len(kinds)), minlength=len(kinds))
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(counts.astype(np.int64))], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("with_word"))
    return counts.join(words, "word", "left_semi")


def _occurrences(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``(doc_id, start, end)`` of all words of ``docs`` that are in ``words (word)``."""
    packed = _filter(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).view(bool)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                starts, ends, before = word_bounds(part)
                words = span_hashes(LOWER[part.data], starts, ends).view(np.int64)
                hit = np.flatnonzero(wanted[words % FILTER_BITS])
                if len(hit):
                    row = np.searchsorted(before, hit, "right") - 1
                    characters = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
                    place = [(characters[x[hit]] - characters[part.offsets[row]]).astype(np.int32) for x in (starts, ends)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + part.first)), pa.array(words[hit]), *map(pa.array, place)],
                                                     ["doc_id", "word", "start", "end"])

    found = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, word long, start int, end int")
    return found.join(words, "word", "left_semi").select("doc_id", "start", "end")


def revealing_terms(spark: SparkSession, docs: DataFrame, exposed: DataFrame, passages: int = PASSAGES,
                    disclosure: float = DISCLOSURE) -> DataFrame:
    """``(doc_id, start, end)`` of the words that disclose an address at least to the share
    ``disclosure``, wherever they stand.

    ``exposed (row, names, words)`` holds the documents with addresses: the ``address`` and
    ``passage`` of each name, and the other words.  A word needs ``passages`` different
    surroundings, so copies of one text prove nothing, and more of them where an address is
    so common that some of all words would meet it by chance.
    """
    words = exposed.select("row", F.explode("words").alias("word"))
    met = words.groupBy("word").agg(F.count("*").alias("met")).where(F.col("met") >= passages)
    n_words = met.count()
    if not n_words:
        return spark.createDataFrame([], "doc_id long, start int, end int")
    n_docs = float(max(2, docs.count()))
    # No word that meets all addresses together more seldom can disclose one of them.
    with_word = (_document_counts(docs, met.select("word")).join(met, "word")
                 .where(F.col("met") >= F.col("with_word") * (passages / n_docs) ** (1 - disclosure) * (1 - 1e-9)).select("word", "with_word"))
    path = workspace_path(spark, "exposed_words")
    with_word.write.parquet(path)
    with_word = spark.read.parquet(path)
    names = exposed.select("row", F.inline("names"))
    pairs = (words.join(with_word, "word").join(names, "row").groupBy("address", "word")
             .agg(F.count("*").alias("together"), F.count_distinct("passage").alias("passages"), F.first("with_word").alias("with_word"))
             .where(F.col("passages") >= passages))
    with_address = names.groupBy("address").agg(F.count("*").alias("with_address"))
    shared = F.log(F.col("together") * n_docs / (F.col("with_word") * F.col("with_address")))
    terms = (pairs.join(with_address, "address").where(F.col("with_address") < n_docs)
             .where(shared >= disclosure * F.log(n_docs / F.col("with_address")))
             .where(F.col("passages") * shared >= float(np.log(n_words))).select("word").distinct())
    path = workspace_path(spark, "revealing_terms")
    terms.write.parquet(path)
    terms = spark.read.parquet(path)
    return spark.createDataFrame([], "doc_id long, start int, end int") if terms.isEmpty() else _occurrences(docs, terms)


def find_private_data(spark: SparkSession, docs: DataFrame, passages: int = PASSAGES, disclosure: float = DISCLOSURE) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs (doc_id, text)``: the addresses by kind, then
    revealing words that touch none of them, as kind, start and end in characters.

    A null or empty text has no spans.  Rows without ``doc_id`` have their addresses only.
    """
    path = workspace_path(spark, "addresses")
    (docs.selectExpr("cast(doc_id as long) doc_id", "text")
     .mapInArrow(_scan, f"doc_id long, spans {SPANS}, names array<struct<address:long,passage:long>>, words array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    found = spark.read.parquet(path)
    terms = revealing_terms(spark, docs, found.where("size(names) > 0"), passages, disclosure)
    terms = terms.distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("terms"))
    return found.select("doc_id", "spans").join(terms, "doc_id", "left").select("doc_id", F.expr(f"""
        concat(spans, filter(coalesce(terms, cast(array() as {SPANS})),
                             t -> not exists(spans, s -> s.start < t.end and t.start < s.end)))""").alias("spans"))


def hide(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span of ``spans (doc_id, spans)`` in its text replaced by its kind in
    brackets (``[EMAIL]``); overlapping ones become one.  Other columns stay as they are.

    Spans are matched by ``doc_id``, so each row needs one of its own."""
    def run(texts, found):
        import pandas as pd
        return pd.Series([_hidden(t, s) for t, s in zip(texts, found)], dtype=object)

    replaced = F.pandas_udf(run, "string")
    spans = spans.where("size(spans) > 0 and doc_id is not null").dropDuplicates(["doc_id"]).withColumnRenamed("spans", "_found")
    joined = docs.join(spans, "doc_id", "left")
    text = F.when(F.col("_found").isNull(), F.col("text")).otherwise(replaced("text", "_found"))
    return joined.withColumn("text", text).select(docs.columns)


def _hidden(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    out, last = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= last:
            out += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join((*out, text[last:]))
