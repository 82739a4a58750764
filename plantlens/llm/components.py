"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.sources.sinks import workspace_path


def _written(spark: SparkSession, edges: DataFrame) -> tuple[DataFrame, tuple]:
    path = workspace_path(spark, "components")
    edges.write.parquet(path)
    edges = spark.read.parquet(path)
    seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return edges, tuple(seen)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (u, v)``; a component is named
    after its smallest node.

    Alternates the two star operations of Kiveris et al. ("Connected Components in
    MapReduce and Beyond"): every node sends its larger, then its smaller, neighbours to
    the smallest node it knows.  A few rounds suffice even for long chains, no round
    gathers a node's neighbours, and each round is written to the shared folder, so that
    a lost executor costs one round at most.
    """
    edges, seen = _written(spark, edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while seen[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct())
        edges, now = _written(spark, small)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
