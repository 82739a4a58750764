"""Date-only forecast of effluent N: piecewise-linear trend plus yearly and weekly waves.

The model is linear in its features, so it is fitted per plant by the same grouped
least squares as the nowcast models: time since the plant's first day (years), hinge
terms at evenly spaced changepoints over the fitted range, and Fourier terms of the day
of year and of the weekday.  A small ridge penalty keeps the changepoint slopes stable.
Each plant is fitted on the first 80% of its days and scored on the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.operators import linear
from plantlens.operators.evaluation import regression_scores
from plantlens.plans.inputs import clean_daily

KEYS = ["plant_id"]
CHANGEPOINTS = 10
YEARLY_ORDER = 3
WEEKLY_ORDER = 2
FIT_SHARE = 0.8
RIDGE = 1.0


def trend_seasonal_features(clean: DataFrame, target: str = "n_out", keys=KEYS) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("obs_date")
    g = Window.partitionBy(*keys)
    pos = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(g)
    first = F.min("obs_date").over(g)
    d = clean.select(*keys, "obs_date", F.col(target).alias("label"), pos.alias("_pos"), n.alias("_n"),
                     (F.datediff("obs_date", first) / F.lit(365.25)).alias("t"))
    fit = F.col("_pos") < F.floor(F.lit(FIT_SHARE) * F.col("_n"))
    d = d.withColumn("role", F.when(fit, F.lit("train")).otherwise(F.lit("test")))
    t_end = F.max(F.when(F.col("role") == "train", F.col("t"))).over(g)
    cols = {}
    for k in range(1, CHANGEPOINTS + 1):
        at = t_end * F.lit(FIT_SHARE * k / (CHANGEPOINTS + 1))
        cols[f"hinge{k}"] = F.greatest(F.col("t") - at, F.lit(0.0))
    doy = F.dayofyear("obs_date").cast("double")
    dow = F.weekday("obs_date").cast("double")
    for k in range(1, YEARLY_ORDER + 1):
        cols[f"year_sin{k}"] = F.sin(F.lit(2 * math.pi * k / 365.25) * doy)
        cols[f"year_cos{k}"] = F.cos(F.lit(2 * math.pi * k / 365.25) * doy)
    for k in range(1, WEEKLY_ORDER + 1):
        cols[f"week_sin{k}"] = F.sin(F.lit(2 * math.pi * k / 7.0) * dow)
        cols[f"week_cos{k}"] = F.cos(F.lit(2 * math.pi * k / 7.0) * dow)
    return d.withColumns(cols).drop("_pos", "_n")


def feature_names():
    return (["t"] + [f"hinge{k}" for k in range(1, CHANGEPOINTS + 1)]
            + [f"year_{f}{k}" for k in range(1, YEARLY_ORDER + 1) for f in ("sin", "cos")]
            + [f"week_{f}{k}" for k in range(1, WEEKLY_ORDER + 1) for f in ("sin", "cos")])


def trend_seasonal_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Test-day forecasts per plant and their R², RMSE and MAPE against the measurements."""
    framed = trend_seasonal_features(clean_daily(spark, base))
    scored = linear.fit_predict(framed, feature_names(), KEYS, min_train=30, ridge=RIDGE)
    scores = regression_scores(scored, KEYS)
    return scored.select(*KEYS, "obs_date", "label", "prediction").join(scores, KEYS)
