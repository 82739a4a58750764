"""Prepares a text corpus for training: each stage works on all that the one before kept.

``run`` applies the stages to the ``documents`` table of a folder.  The result of each is
written to the shared working folder and read back, so a lost executor costs one stage at
most and no stage's plan grows with those before it.  All stages but the last return the
columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm import benchmark_overlap, jobs, language_id, near_duplicates, packing, private_data
from plantlens.sources.sinks import workspace_path


#: Documents sent to Python at once.  Spark's default of 10,000 takes much memory with long texts.
DOCUMENTS_PER_BATCH = 1000


def _in_small_batches(stage: Callable) -> Callable:
    """The stage with the session's Arrow batches set to ``DOCUMENTS_PER_BATCH`` rows; the setting
    stays, since Spark runs a stage after its function has returned."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_PER_BATCH))
        return stage(spark, docs, base)

    return run_stage


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row as ``doc_id`` and the row's own id as ``_own_id``, since
    that may be missing or repeat.  It is stored, so a row keeps its number."""
    path = workspace_path(spark, "numbered")
    docs.withColumn("_own_id", F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _with_own_ids(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` of ``_numbered`` with the columns that ``docs`` has."""
    return rows.withColumn("doc_id", F.col("_own_id")).select(docs.columns)


@_in_small_batches
def drop_unknown_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops texts without a letter, and labels the others that have no language.  These stay
    without one if no row has a language to learn from."""
    profiles = language_id.fit_profiles(docs)
    tagged = docs.withColumn("_lang", language_id.language_of("text", profiles))
    told = F.when(F.col("_lang") != language_id.UNKNOWN, F.col("_lang"))
    return tagged.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", told)).select(docs.columns)


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, one with the smallest ``doc_id`` there."""
    rows = _numbered(spark, docs)
    groups = near_duplicates.near_duplicate_groups(spark, rows, shingle_words=3, radius=2)
    first = F.min(F.struct(F.col("_own_id").isNull(), "_own_id", "doc_id"))
    kept = rows.select("doc_id", "_own_id").join(groups, "doc_id").groupBy("component_id").agg(first.alias("first")).select("first.doc_id")
    return _with_own_ids(rows.join(kept, "doc_id", "left_semi"), docs)


@_in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    rows = _numbered(spark, docs)
    found = benchmark_overlap.find_items(rows, jobs.table(spark, base, "benchmark"))
    return _with_own_ids(rows.join(found.select("doc_id").distinct(), "doc_id", "left_anti"), docs)


@_in_small_batches
def hide_private_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Puts placeholders for personal data and for words that disclose it."""
    rows = _numbered(spark, docs)
    hidden = private_data.hide(rows, private_data.find_private_data(spark, rows))
    return _with_own_ids(hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs)


@_in_small_batches
def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Assigns the documents' tokens to training sequences; one row per piece of a document."""
    return packing.pack_documents(spark, docs, jobs.byte_tokenizer(), capacity=2048, end_id=0)


STAGES = [
    ("languages", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("private_data", hide_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = jobs.table(spark, base, "documents")
    for name, stage in STAGES:
        path = workspace_path(spark, f"pipeline_{name}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
