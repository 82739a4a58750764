import os
import zlib

import numpy as np
import pytest

from plantlens.llm import token_files
from tests.llm.test_packing import TOKENIZER, plain_ids


@pytest.mark.parametrize("ids", [
    np.zeros(0), np.array([7]), np.full(600, 50256), np.random.default_rng(0).integers(0, 50257, 5000),
    np.where(np.arange(3000) % 40 == 0, 2 ** 32 - 1, np.arange(3000) % 5), np.arange(256)])
def test_blocks_round_trip(tmp_path, ids):
    ids = ids.astype(np.uint32)
    path = os.path.join(tmp_path, "a.ids")
    token_files.write_file(path, [3, None], np.array([1, len(ids) - 1]), ids)
    parts = token_files.open_file(path)
    assert (token_files.decode_ids(parts, 0, len(ids)) == ids).all()
    for a, b in ((0, 1), (255, 257), (300, 512), (599, 600)):
        if b <= len(ids):
            assert (token_files.decode_ids(parts, a, b) == ids[a:b]).all()
    assert parts["doc_id"].tolist() == [3, 0] and parts["has_id"].tolist() == [1, 0]


def test_rare_large_ids_do_not_widen_a_block():
    ids = np.where(np.arange(2560) % 100 == 0, 60_000, np.arange(2560) % 16).astype(np.uint32)
    assert set(token_files.encode_ids(ids)["width"].tolist()) == {4}


def test_files_hold_all_documents_in_order(spark):
    texts = {5: "some words", 2: None, 9: "", 4: "é z " * 300, 1: "some words", 3: "x"}
    docs = spark.createDataFrame([(v, k, 1) for k, v in texts.items()], "text string, doc_id int, ids int").repartition(4)
    got = token_files.read_token_files(token_files.write_token_files(spark, docs, TOKENIZER, 2)).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted(texts.items()), strict=True):
        ids = np.array([*plain_ids([text])[0], 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(spark, docs.limit(0), TOKENIZER, 2)).count() == 0
