"""Frame jobs: supervised frames, breach states, splits, baselines and their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.operators import frames, splits
from plantlens.operators.evaluation import regression_scores
from plantlens.operators.gaps import gap_fill
from plantlens.plans.inputs import (breach_limit, clean_daily, exceedance, main_split, nowcast)
from plantlens.settings import INFLUENTS
from plantlens.sources.tables import load_bounds, load_splits


def nowcast_frame(spark: SparkSession, base: str) -> DataFrame:
    """Current influents and ten previous effluent and influent N values per plant-day."""
    return nowcast(spark, base)


def horizon_frame(spark: SparkSession, base: str) -> DataFrame:
    """Lags 0-9, harmonics and the label h measurements ahead, for each horizon."""
    return frames.horizon_frame(clean_daily(spark, base))


def exceedance_frame(spark: SparkSession, base: str) -> DataFrame:
    """Nowcast features, flow and ten lagged breach flags, labelled by the N limit."""
    return exceedance(spark, base)


def onset_frame(spark: SparkSession, base: str, horizon: int = 5) -> DataFrame:
    """Breach label h measurements ahead with history, trend and headroom."""
    limit = breach_limit(load_bounds(spark, base))
    return frames.onset_frame(clean_daily(spark, base), horizon, limit)


def sparse_lag_frame(spark: SparkSession, base: str) -> DataFrame:
    """Influents and effluent N lags 1, 2, 3, 5, 7, 10 with breach flags."""
    limit = breach_limit(load_bounds(spark, base))
    return frames.sparse_lag_frame(clean_daily(spark, base), limit=limit)


def breach_states(spark: SparkSession, base: str) -> DataFrame:
    """Compliant, onset or ongoing breach of the N limit for every cleaned day."""
    limit = breach_limit(load_bounds(spark, base))
    return frames.breach_states(clean_daily(spark, base), limit)


def sequence_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Effluent and influent N lags packed as a newest-first sequence per row."""
    return frames.sequence_arrays(nowcast(spark, base))


def gap_filled_frame(spark: SparkSession, base: str) -> DataFrame:
    """Nowcast frame on the gap-filled daily series, tagged measured or reconstructed."""
    series = gap_fill(clean_daily(spark, base), list(INFLUENTS) + ["n_out"])
    return frames.gap_filled_frame(series)


def assign_splits(spark: SparkSession, base: str) -> DataFrame:
    """Role of every nowcast row under each split of the split plan."""
    roles = splits.assign_roles(nowcast(spark, base), load_splits(spark, base))
    return roles.select("plant_id", "obs_date", "split_name", "role")


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, span and breach rate per plant, split and role."""
    limit = breach_limit(load_bounds(spark, base))
    roles = splits.assign_roles(nowcast(spark, base), load_splits(spark, base))
    return splits.split_summary(roles, limit)


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Fit, skip and validate parts of each plant's training rows by position."""
    s = main_split(spark, base)
    train = splits.with_role(nowcast(spark, base), s).where(F.col("role") == "train")
    return splits.holdout_parts(train).select("plant_id", "obs_date", "part")


def eligible_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which plant and split experiments have enough rows and events to run."""
    roles = splits.assign_roles(exceedance(spark, base), load_splits(spark, base))
    return splits.eligible_groups(roles)


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Influents z-scored per plant with training statistics, train and test rows."""
    framed = splits.with_role(nowcast(spark, base), main_split(spark, base))
    z = splits.standardize_by_train(framed, INFLUENTS)
    return z.where(F.col("role").isin("train", "test")).select(
        "plant_id", "obs_date", "role", *[f"z_{c}" for c in INFLUENTS])


def baseline_frame(spark: SparkSession, base: str) -> DataFrame:
    """Test rows with persistence, rolling-mean and training-mean forecasts."""
    from pyspark.sql import Window
    framed = splits.with_role(nowcast(spark, base), main_split(spark, base))
    train_mean = F.avg(F.when(F.col("role") == "train", F.col("label"))).over(Window.partitionBy("plant_id"))
    return framed.withColumn("train_mean", train_mean).where(F.col("role") == "test").select(
        "plant_id", "obs_date", "label", F.col("y_lag1").alias("persistence"),
        F.col("y_roll10").alias("rolling"), "train_mean")


def baseline_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Last value, ten-measurement mean and training mean of effluent N per test day."""
    return baseline_frame(spark, base)


BASELINES = ("persistence", "rolling", "train_mean")


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """R², RMSE and MAPE of each trivial forecast per plant on the test period."""
    b = baseline_frame(spark, base)
    items = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction")) for m in BASELINES])
    long = b.select("plant_id", "label", F.inline(items))
    return regression_scores(long, ["plant_id", "model"])
