"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def id_remainder(divisor: int):
    """``crc32`` of the document's id as text, modulo ``divisor``; a fixed way to hold rows out."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``per_label`` documents of each label, chosen by a
    hash of the id.

    ``labels (doc_id, label)`` may be of any size; only ids are ranked, and texts are read
    for the chosen ones alone.  Null labels and ids are left out, and a repeated id counts once.
    """
    labels = (labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
              .withColumn("draw", F.xxhash64("doc_id")))
    # Only ids with a draw low enough to be chosen are ranked: half as many again as wanted.
    sizes = labels.groupBy("label").agg(F.count("*").alias("n"))
    share = (F.col("draw") / 2.0 ** 64 + 0.5) * F.col("n")
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    chosen = (labels.join(sizes, "label").where(share <= 1.5 * per_label + 100).withColumn("place", place)
              .where(F.col("place") <= per_label).select("doc_id", "label"))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
