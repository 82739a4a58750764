"""Explanations of the per-plant linear nowcasts: feature contributions on test days.

For a linear model the exact additive contribution of a feature on a row is
``coef * (value - training mean)``, and the base value is the mean training
prediction, so base value plus contributions equals the prediction.  Contributions are
computed in long form, one row per test day and feature, joined to the plant's
coefficients on (plant, feature).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.operators import linear
from plantlens.plans.inputs import scaled_nowcast
from plantlens.plans.linear_models import FEATURES

KEYS = ["plant_id"]
TOP = 8


def contributions(spark: SparkSession, base: str) -> DataFrame:
    """Per test day and feature: value, contribution, prediction and base value."""
    framed = scaled_nowcast(spark, base).where(F.col("role").isin("train", "test"))
    models = linear.fit_least_squares(framed.where(F.col("role") == "train"), FEATURES)
    g = Window.partitionBy(*KEYS)
    means = {f"_m_{f}": F.avg(F.when(F.col("role") == "train", F.col(f))).over(g) for f in FEATURES}
    test = framed.withColumns(means).where(F.col("role") == "test")
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"),
                               F.col(f"_m_{f}").alias("train_mean")) for f in FEATURES])
    long = test.select(*KEYS, "obs_date", "label", F.col("y_lag1").alias("previous"), F.inline(items))
    coefs = models.where(F.col("feature") != linear.INTERCEPT).select(*KEYS, "feature", "coef")
    intercept = models.where(F.col("feature") == linear.INTERCEPT).select(*KEYS, F.col("coef").alias("_b0"))
    c = long.join(coefs, [*KEYS, "feature"]).withColumn(
        "contribution", F.col("coef") * (F.col("value") - F.col("train_mean")))
    day = Window.partitionBy(*KEYS, "obs_date")
    c = c.join(intercept, KEYS).withColumns({
        "base_value": F.col("_b0") + F.sum(F.col("coef") * F.col("train_mean")).over(day)})
    return c.withColumn("prediction", F.col("base_value") + F.sum("contribution").over(day)).drop("_b0")


def attribution_summary(spark: SparkSession, base: str) -> DataFrame:
    """Features ranked by mean absolute contribution, and whether each raises the score."""
    c = contributions(spark, base)
    a = c.groupBy(*KEYS, "feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"),
                                        F.covar_pop("value", "contribution").alias("_cov"))
    a = a.withColumn("direction", F.when(F.col("_cov") > 0, F.lit("raises")).otherwise(F.lit("lowers")))
    w = Window.partitionBy(*KEYS).orderBy(F.col("mean_abs").desc(), "feature")
    r = a.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= TOP)
    return r.select(*KEYS, "rank", "feature", "mean_abs", "direction")


def explain_rows(spark: SparkSession, base: str) -> DataFrame:
    """The highest-predicted test day per plant with its largest contributions."""
    c = contributions(spark, base)
    days = Window.partitionBy(*KEYS).orderBy(F.col("prediction").desc(), "obs_date")
    chosen = c.withColumn("_d", F.dense_rank().over(days)).where(F.col("_d") == 1)
    w = Window.partitionBy(*KEYS).orderBy(F.abs("contribution").desc(), "feature")
    top = chosen.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= TOP)
    return top.select(*KEYS, "rank", "obs_date", "label", "previous", "prediction", "base_value",
                      "feature", "value", "contribution")
