"""Stages of the corpus pipeline on small tables; all texts and addresses are made up here."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_of_copies_is_kept(spark):
    copies = [(7, "the same words again")] * 3 + [(3, "the same words again"), (None, "the same words again")]
    docs = documents(spark, copies + [(None, "no id but two copies")] * 2 + [(5, "one other text"), (5, "a text of its own")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [
        ("3", "the same words again"), ("5", "a text of its own"), ("5", "one other text"), ("None", "no id but two copies")]


def test_rows_without_an_id_of_their_own_are_cleaned(spark, tmp_path):
    docs = documents(spark, [(None, "write to ann@example.org today"), (4, "bob@example.org wrote"), (4, "a text without any address")])
    hidden = corpus_pipeline.hide_private_data(spark, docs, "")
    assert sorted((str(r.doc_id), r.text, r.n_chars) for r in hidden.collect()) == [
        ("4", "[EMAIL] wrote", 13), ("4", "a text without any address", 26), ("None", "write to [EMAIL] today", 22)]
    item = "which of these seven invented words is the longest one"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(None, f"so {item} then"), (None, "nothing of the kind"), (4, item), (4, "also another text")])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == ["also another text", "nothing of the kind"]


def test_texts_stay_when_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "слова", None), (3, "12 %", None), (4, None, None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None)]
