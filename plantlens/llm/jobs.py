"""Jobs over the ``documents`` table of a tables folder, one result row per document
unless a job says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm import (alignment, benchmark_overlap, language_id, language_model, near_duplicates, packing, private_data, quality_network,
                           quality_rules, shingle_join, token_files, toxicity)
from plantlens.llm.samples import id_remainder


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def byte_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_tokenizer() -> str:
    """The sentencepiece model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the documents' tokens of two tokenizers lie over each other, and how usual their links are."""
    found = alignment.align_documents(spark, table(spark, base, "documents"), byte_tokenizer(), piece_tokenizer())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Packs the documents into training sequences of at most 2048 tokens; one row per piece."""
    return packing.pack_documents(spark, table(spark, base, "documents"), byte_tokenizer(), capacity=2048, end_id=0)


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Writes the documents' token ids as binary files and tells what they hold."""
    files = token_files.write_token_files(spark, table(spark, base, "documents"), byte_tokenizer(), end_id=2)
    return token_files.read_token_files(files)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates.near_duplicate_groups(spark, table(spark, base, "documents"), shingle_words=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return shingle_join.similar_documents(spark, table(spark, base, "documents"), shingle_words=5, percent=80)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, from profiles of three quarters of the documents."""
    docs = table(spark, base, "documents").withColumn("held_out", id_remainder(4) == 2)
    profiles = language_id.fit_profiles(docs.where("not held_out"))
    return language_id.identify_language(docs, profiles).withColumn("held_out", id_remainder(4) == 2)


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of each document and whether it passes the fixed and the learned quality rules."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, table(spark, base, "labels").selectExpr("doc_id", "quality as label"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (quality_rules.text_statistics(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & quality_rules.accepted(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is under a word model of six sevenths of the documents."""
    docs = table(spark, base, "documents")
    model = language_model.train(spark, docs.where(F.coalesce(id_remainder(7) != 2, F.lit(True))))
    return (language_model.score_texts(docs, model)
            .withColumns({"held_out": id_remainder(7) == 2, "train_tokens": F.lit(model.tokens).cast("long")}))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return benchmark_overlap.find_items(table(spark, base, "documents"), table(spark, base, "benchmark"))


def document_private_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of each document: how much of each kind, and where."""
    found = private_data.find_private_data(spark, table(spark, base, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS),
        F.sha2(text(F.filter("spans", lambda s: s["kind"] != private_data.TERM)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def _scored(spark: SparkSession, base: str, fit, label: str, held_out, threshold: float) -> DataFrame:
    """Scores all documents by a model fitted on the labelled ones that aren't held out."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    labels = table(spark, base, "labels").where(~held_out).selectExpr("doc_id", f"{label} as label")
    return toxicity.score_texts(docs, fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labelled ones."""
    return _scored(spark, base, quality_network.fit_network, "quality", id_remainder(5) == 0, 0.3)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of each document, learned from two thirds of the labelled ones."""
    return _scored(spark, base, toxicity.fit_toxicity, "toxic", id_remainder(3) == 1, 0.7)
