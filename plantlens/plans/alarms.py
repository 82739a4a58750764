"""Alarm evaluation jobs on the same-day breach frame's test period.

The score evaluated here is the prior breach rate of each row, a trivial alarm whose
metrics anchor every learned breach classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.operators import bootstrap, evaluation
from plantlens.operators.splits import with_role
from plantlens.plans.inputs import breach_limit, exceedance, main_split
from plantlens.sources.tables import load_bounds

KEYS = ["plant_id"]


def test_rows(spark: SparkSession, base: str) -> DataFrame:
    """Test rows of the breach frame under the main split."""
    framed = with_role(exceedance(spark, base), main_split(spark, base))
    return framed.where(F.col("role") == "test").drop("role")


def scored(spark: SparkSession, base: str, score: str = "breach_rate") -> DataFrame:
    return test_rows(spark, base).select("plant_id", "obs_date", "label", F.col(score).alias("score"))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC of the prior breach rate per plant."""
    return evaluation.roc_auc(scored(spark, base), KEYS)


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of the prior breach rate per plant."""
    return evaluation.roc_curve(scored(spark, base), KEYS)


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Average precision of the prior breach rate per plant."""
    return evaluation.average_precision(scored(spark, base), KEYS)


def confusion_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of alarms at a prior breach rate above 0.5."""
    return evaluation.confusion_at(scored(spark, base), KEYS, 0.5)


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Operating points of the prior breach rate over thresholds 0.05 to 0.60."""
    return evaluation.threshold_sweep(scored(spark, base), KEYS)


def threshold_at_recall(spark: SparkSession, base: str) -> DataFrame:
    """The threshold missing about a third of breaches and its operating point."""
    return evaluation.threshold_at_recall(scored(spark, base), KEYS)


def baseline_alarm_scores(spark: SparkSession, base: str) -> DataFrame:
    """AUC of the trivial alarms per plant."""
    limit = breach_limit(load_bounds(spark, base))
    t = test_rows(spark, base).withColumn("closeness", F.col("y_lag1") - F.lit(limit))
    scores = {"last_flag": "flag_lag1", "breach_rate": "breach_rate", "rolling": "y_roll10",
              "closeness": "closeness"}
    long = evaluation.long_scores(t, KEYS, scores)
    return evaluation.roc_auc(long, [*KEYS, "baseline"]).select(*KEYS, "baseline", "auc")


def bootstrap_auc(spark: SparkSession, base: str) -> DataFrame:
    """Bootstrap interval of the prior breach rate's AUC per plant."""
    return bootstrap.bootstrap_auc(scored(spark, base), KEYS)


def bootstrap_auc_gain(spark: SparkSession, base: str) -> DataFrame:
    """Paired bootstrap of AUC(prior breach rate) - AUC(last breach flag)."""
    return bootstrap.bootstrap_auc_gain(test_rows(spark, base), "breach_rate", "flag_lag1", KEYS)
