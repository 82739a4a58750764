import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from plantlens.llm import packing
from plantlens.llm.tokens import TextEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_tokenizers_own():
    import pyarrow as pa
    rng = np.random.default_rng(5)
    signs = list(" \n\t  \x1cabé's.1😀,")
    texts = [None, "", " ", "a  b", " a  b ", "don't  we've\n\n\nso\t\tq ", "<|endoftext|> a", "　 z", "x" * 5000]
    texts += ["".join(rng.choice(signs, n)) for n in rng.integers(1, 80, 2000)]
    got = []
    for _, ids, starts in TextEncoder(TOKENIZER).encode_column(pa.array(texts)):
        got += [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
    assert got == plain_ids(texts)


@pytest.mark.parametrize("lengths", [
    np.random.default_rng(0).integers(1, 101, 3000), np.array([100] * 7), np.array([1]), np.array([34] * 10 + [33] * 9),
    np.minimum(np.random.default_rng(1).lognormal(3, 1, 4000).astype(int) + 1, 100)])
def test_plan_gives_every_piece_its_own_place(lengths):
    plan = packing.plan_packing(np.bincount(lengths, minlength=101), 100)
    lengths = np.sort(lengths)
    rank = np.arange(len(lengths)) - np.searchsorted(lengths, lengths)
    sequence, offset = plan.place(lengths, rank)
    taken = set()
    for s, o, n in zip(sequence.tolist(), offset.tolist(), lengths.tolist()):
        places = {(s, o + i) for i in range(n)}
        assert o + n <= 100 and not places & taken
        taken |= places
    count = len(set(sequence.tolist()))
    assert len(taken) == lengths.sum() and all((s, 0) in taken for s in set(sequence.tolist()))
    assert count <= 1.05 * -(-lengths.sum() // 100) + 1


def test_documents_come_back_whole(spark):
    texts = {1: None, 2: "", 3: "some words here", 4: "one two three " * 40, 5: "b c " * 16, 6: "some words here"}
    docs = spark.createDataFrame([(7, k, v, 0) for k, v in texts.items()] + [(7, 3, texts[3], 0)],
                                 "length int, doc_id int, text string, rank int")
    got = packing.pack_documents(spark, docs, TOKENIZER, capacity=32).toPandas()
    assert len(got[got.doc_id == 3]) == 2
    for doc_id, ids in zip(texts, plain_ids(texts.values())):
        own = got[got.doc_id == doc_id].drop_duplicates(["piece"]).sort_values("piece")
        ids = np.array([*ids, 0], "<u4")
        assert own.start.tolist() == [0, *own.length.cumsum()][:-1] and own.length.sum() == len(ids)
        assert (own.length[1:] == 32).all() and (len(ids) > 32 or len(own) == 1)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + n]) for s, n in zip(own.start, own.length)]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()][:-1] and sequence.length.sum() <= 32
    assert packing.pack_documents(spark, docs.limit(0), TOKENIZER).count() == 0
