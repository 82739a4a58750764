import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantlens.llm import alignment, jobs

TEXTS = [None, "", " ", "  a  b  ", "a ▁b", "▁", "<s> x </s><|endoftext|>", "é  ü\n\n\tz　y ", "\u0000 q", "naïve 😀😀 co-operation",
         "the the the", "the the the", "x" * 5000, "Unbelievably long-winded sentences, again and again. " * 400]


def spans(tokens):
    end = 0
    for token in tokens:
        yield end, end + len(token)
        end += len(token)


def plain_alignment(texts):
    """Every overlap looked for one by one."""
    byte = Tokenizer.from_file(jobs.byte_tokenizer())
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_tokenizer())
    names = alignment.byte_level_vocabulary(byte)
    found = []
    for text in texts:
        a, b = (byte.encode(" " + text, add_special_tokens=False).ids, piece.encode(text)) if text else ([], [])
        a_bytes = [names.data[names.start[i]:names.start[i] + names.size[i]].tobytes() for i in a]
        b_bytes = [bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], [], [], []))
            continue
        a_spans, b_spans, groups, links, start, last = list(spans(a_bytes)), list(spans(b_bytes)), [], [], 0, 0
        for cut in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            i = next(k for k in range(start, len(a)) if a_spans[k][1] == cut) + 1
            j = next(k for k in range(last, len(b)) if b_spans[k][1] == cut) + 1
            groups.append(",".join(map(str, a[start:i])) + "|" + ",".join(map(str, b[last:j])))
            links += [(a[x], b[y]) for x in range(start, i) for y in range(last, j) if a_spans[x][0] < b_spans[y][1] and b_spans[y][0] < a_spans[x][1]]
            start, last = i, j
        found.append((a, b, groups, links))
    counts = Counter(link for *_, links in found for link in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), ";".join(groups))
            for a, b, groups, links in found]


def test_alignment_equals_a_search_of_all_overlaps(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, a int").repartition(3)
    want = dict(enumerate(plain_alignment(TEXTS)))
    assert want[4][0] == 0 < want[7][0] and want[9][5] > 0
    got = alignment.align_documents(spark, docs, jobs.byte_tokenizer(), jobs.piece_tokenizer())
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


def test_job_returns_digests(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, "one two"), (2, "one two"), (None, "one")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.token_alignment(spark, str(tmp_path)).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 2] and got[1].groups_sha256 == "" and got[2] == got[3]
    assert len(got[2].groups_sha256) == 64 and os.path.exists(jobs.piece_tokenizer())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(spark, docs, jobs.byte_tokenizer(), jobs.piece_tokenizer()).collect() == []
