"""Forecast and alarm evaluation as grouped aggregates.

Ranking metrics (AUC, ROC, average precision, threshold choices) need only the number
of positive and negative rows per distinct score, so every metric first collapses the
rows of a group to one count row per distinct score (a partial aggregate before the
shuffle) and then walks the sorted distinct scores with running sums.  No group's raw
rows are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def regression_scores(df: DataFrame, group_keys, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """n, R² (SST about the mean label of the scored rows), RMSE and MAPE per group,
    over the rows with a non-null prediction."""
    rows = df.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    err = F.col(label) - F.col(prediction)
    a = rows.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.try_divide(F.abs(err), F.abs(F.col(label)))).alias("mape"))
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return a.select(*group_keys, "n", r2.alias("r2"), F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
                    "mape")


def score_counts(df: DataFrame, group_keys, label: str = "label", score: str = "score",
                 weight: Column | None = None) -> DataFrame:
    """Positive and negative row counts (or weights) per group and distinct score."""
    w = F.lit(1) if weight is None else weight
    pos = F.sum(F.when(F.col(label) == 1, w).otherwise(F.lit(0)))
    neg = F.sum(F.when(F.col(label) == 0, w).otherwise(F.lit(0)))
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return rows.groupBy(*group_keys, F.col(score).alias("score")).agg(
        pos.cast("double").alias("pos"), neg.cast("double").alias("neg"))


def auc_from_counts(counts: DataFrame, group_keys) -> DataFrame:
    """AUC with ties counting one half, per group with both classes."""
    w = Window.partitionBy(*group_keys).orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    below = F.sum("neg").over(w) - F.col("neg")
    c = counts.withColumn("_win", F.col("pos") * (below + F.lit(0.5) * F.col("neg")))
    a = c.groupBy(*group_keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                   F.sum("_win").alias("_win"))
    a = a.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    return a.select(*group_keys, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                    (F.col("_win") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def roc_auc(df: DataFrame, group_keys, label: str = "label", score: str = "score") -> DataFrame:
    return auc_from_counts(score_counts(df, group_keys, label, score), group_keys)


def _descending(counts: DataFrame, group_keys) -> DataFrame:
    """Adds cumulative true and false positives of alarms at score >= each distinct score."""
    w = Window.partitionBy(*group_keys).orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    g = Window.partitionBy(*group_keys)
    return counts.select(
        *group_keys, "score", "pos", "neg", F.sum("pos").over(w).alias("tp"),
        F.sum("neg").over(w).alias("fp"), F.sum("pos").over(g).alias("n_pos"),
        F.sum("neg").over(g).alias("n_neg"), F.row_number().over(w.rowsBetween(
            Window.unboundedPreceding, Window.currentRow)).alias("point_no"))


def roc_curve(df: DataFrame, group_keys, label: str = "label", score: str = "score") -> DataFrame:
    """A (0, 0) point with a null threshold, then one point per distinct score, descending."""
    d = _descending(score_counts(df, group_keys, label, score), group_keys)
    d = d.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    points = d.select(*group_keys, F.col("point_no").cast("int"), F.col("score").alias("threshold"),
                      (F.col("fp") / F.col("n_neg")).alias("fpr"), (F.col("tp") / F.col("n_pos")).alias("tpr"))
    origin = d.where(F.col("point_no") == 1).select(
        *group_keys, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def average_precision(df: DataFrame, group_keys, label: str = "label", score: str = "score") -> DataFrame:
    """Sum over distinct thresholds of precision times the recall increase."""
    d = _descending(score_counts(df, group_keys, label, score), group_keys)
    d = d.where(F.col("n_pos") > 0)
    term = F.col("tp") / (F.col("tp") + F.col("fp")) * F.col("pos") / F.col("n_pos")
    return d.groupBy(*group_keys).agg(F.sum(term).alias("ap"))


def confusion_at(df: DataFrame, group_keys, threshold: float = 0.5, label: str = "label",
                 score: str = "score") -> DataFrame:
    """Counts of alarms at score strictly above the threshold, precision, recall, event rate."""
    alarm = F.col(score) > F.lit(float(threshold))
    pos = F.col(label) == 1
    a = df.groupBy(*group_keys).agg(
        F.count_if(alarm & pos).alias("tp"), F.count_if(alarm & ~pos).alias("fp"),
        F.count_if(~alarm & pos).alias("fn"), F.count_if(~alarm & ~pos).alias("tn"))
    ratio = lambda num, den: F.when(den > 0, num / den).otherwise(F.lit(0.0))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return a.select(*group_keys, "tp", "fp", "fn", "tn",
                    ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
                    ((F.col("tp") + F.col("fn")) / n).alias("event_rate"))


def threshold_grid(start: float = 0.05, stop: float = 0.60, step: float = 0.01) -> list[float]:
    n = int(round((stop - start) / step)) + 1
    return [round(start + i * step, 2) for i in range(n)]


def _operating_point(alarms, tp, n_pos, rows):
    return {
        "recall": F.when(n_pos > 0, tp / n_pos).otherwise(F.lit(0.0)),
        "precision": F.when(alarms > 0, tp / alarms),
        "alarms_per_100": F.lit(100.0) * alarms / rows,
    }


def threshold_sweep(df: DataFrame, group_keys, thresholds=None, label: str = "label",
                    score: str = "score") -> DataFrame:
    """Alarms at score >= t, recall, precision and alarms per 100 rows for each t.

    The grid is crossed with the distinct-score counts, not with the rows.
    """
    thresholds = thresholds or threshold_grid()
    counts = score_counts(df, group_keys, label, score)
    grid = counts.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    on = F.col("score") >= F.col("threshold")
    a = grid.groupBy(*group_keys, "threshold").agg(
        F.sum(F.when(on, F.col("pos") + F.col("neg")).otherwise(0.0)).alias("_alarms"),
        F.sum(F.when(on, F.col("pos")).otherwise(0.0)).alias("_tp"),
        F.sum("pos").alias("_n_pos"), F.sum(F.col("pos") + F.col("neg")).alias("_rows"))
    p = _operating_point(F.col("_alarms"), F.col("_tp"), F.col("_n_pos"), F.col("_rows"))
    return a.select(*group_keys, "threshold", F.col("_alarms").cast("long").alias("alarms"),
                    p["recall"].alias("recall"), p["precision"].alias("precision"),
                    p["alarms_per_100"].alias("alarms_per_100"))


def threshold_at_recall(df: DataFrame, group_keys, miss_share: float = 0.33, label: str = "label",
                        score: str = "score") -> DataFrame:
    """Threshold = the positive score at zero-based position floor(share*n_pos) in
    ascending order, and the operating point of alarms at score >= it."""
    counts = score_counts(df, group_keys, label, score)
    w = Window.partitionBy(*group_keys).orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    g = Window.partitionBy(*group_keys)
    c = counts.select(*group_keys, "score", "pos", "neg", F.sum("pos").over(w).alias("_cum_pos"),
                      F.sum("pos").over(g).alias("_n_pos"))
    target = F.floor(F.lit(miss_share) * F.col("_n_pos"))
    reached = F.when((F.col("_n_pos") > 0) & (F.col("_cum_pos") > target), F.col("score"))
    j = c.withColumn("threshold", F.min(reached).over(g)).where(F.col("threshold").isNotNull())
    on = F.col("score") >= F.col("threshold")
    a = j.groupBy(*group_keys, "threshold").agg(
        F.sum(F.when(on, F.col("pos") + F.col("neg")).otherwise(0.0)).alias("_alarms"),
        F.sum(F.when(on, F.col("pos")).otherwise(0.0)).alias("_tp"),
        F.sum("pos").alias("_n_pos"), F.sum(F.col("pos") + F.col("neg")).alias("_rows"))
    p = _operating_point(F.col("_alarms"), F.col("_tp"), F.col("_n_pos"), F.col("_rows"))
    return a.select(*group_keys, "threshold", *[v.alias(k) for k, v in p.items()])


def long_scores(df: DataFrame, keys, scores: dict, name: str = "baseline") -> DataFrame:
    """One row per input row and named score column (``score``)."""
    items = F.array(*[F.struct(F.lit(k).alias(name), F.col(v).cast("double").alias("score"))
                      for k, v in scores.items()])
    return df.select(*keys, "label", F.inline(items))


def seed_ensemble(pred: DataFrame, group_keys, seed: str = "seed", row_key: str = "obs_date",
                  label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Skill of a model trained with several random seeds: R² of the mean prediction over
    the seeds, and the mean and sample SD of the per-seed R², mean RMSE and mean MAPE.

    Two grouped aggregates: per seed, and per row for the mean prediction.
    """
    keys = list(group_keys)
    per_seed = regression_scores(pred, [*keys, seed], label, prediction)
    seeds = per_seed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_seeds"), F.avg("r2").alias("r2_mean"),
        F.stddev_samp("r2").alias("r2_sd"), F.avg("rmse").alias("rmse_mean"),
        F.avg("mape").alias("mape_mean"))
    mean_pred = pred.groupBy(*keys, row_key).agg(F.first(label).alias(label),
                                                 F.avg(prediction).alias(prediction))
    ensemble = regression_scores(mean_pred, keys, label, prediction).select(
        *keys, "n", F.col("r2").alias("r2_ensemble"))
    return ensemble.join(seeds, keys).select(*keys, "n", "n_seeds", "r2_ensemble", "r2_mean", "r2_sd",
                                             "rmse_mean", "mape_mean")
