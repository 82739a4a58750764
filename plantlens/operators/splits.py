"""Chronological splits: roles of rows, per-plant summaries, hold-out tails, eligibility.

Splits come from the fixed ``split_plan`` table as literals, so a role is a plain
expression over ``obs_date`` and assigning every split is one projection plus an
``inline`` of one struct per split: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.settings import Split

ROLES = ("train", "embargo", "test", "unused")


def role_of(split: Split, date_col: str = "obs_date") -> Column:
    """train before train_end, embargo until test_start, test inside the closed test range."""
    d = F.col(date_col)
    return (F.when(d < F.lit(split.train_end), F.lit("train"))
            .when(d < F.lit(split.test_start), F.lit("embargo"))
            .when(d <= F.lit(split.test_end), F.lit("test"))
            .otherwise(F.lit("unused")))


def assign_roles(df: DataFrame, splits, date_col: str = "obs_date") -> DataFrame:
    """One row per input row and split with ``split_name`` and ``role``."""
    roles = F.array(*[F.struct(F.lit(s.name).alias("split_name"), role_of(s, date_col).alias("role"))
                      for s in splits])
    return df.select("*", F.inline(roles))


def with_role(df: DataFrame, split: Split, date_col: str = "obs_date") -> DataFrame:
    return df.withColumn("role", role_of(split, date_col))


def split_summary(roles: DataFrame, limit: float, keys=("plant_id",)) -> DataFrame:
    """Rows, date span and breach rate of the label per plant, split and role."""
    return roles.groupBy(*keys, "split_name", "role").agg(
        F.count(F.lit(1)).alias("n"), F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.avg((F.col("label") > F.lit(float(limit))).cast("double")).alias("breach_rate"))


def holdout_parts(train: DataFrame, fit_share: float = 0.8, gap: int = 10,
                  keys=("plant_id",)) -> DataFrame:
    """``fit`` for the first floor(share*n) rows of each plant, then ``gap`` rows
    ``skip``, the rest ``validate``."""
    w = Window.partitionBy(*keys).orderBy("obs_date")
    pos = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(F.lit(fit_share) * n)
    part = F.when(pos < cut, F.lit("fit")).when(pos < cut + gap, F.lit("skip")).otherwise(F.lit("validate"))
    return train.withColumn("part", part)


def eligible_groups(roles: DataFrame, min_test: int = 30, min_train: int = 100,
                    min_events: int = 10, keys=("plant_id",)) -> DataFrame:
    """Whether each plant and split has enough train rows, test rows and breach events."""
    a = roles.groupBy(*keys, "split_name").agg(
        F.count_if(F.col("role") == "train").alias("n_train"),
        F.count_if(F.col("role") == "test").alias("n_test"),
        F.count_if((F.col("role") == "train") & (F.col("label") == 1)).alias("n_train_events"),
        F.count_distinct(F.when(F.col("role") == "test", F.col("label"))).cast("int").alias("test_classes"))
    ok = ((F.col("n_test") >= min_test) & (F.col("n_train") >= min_train)
          & (F.col("n_train_events") >= min_events) & (F.col("test_classes") == 2))
    return a.withColumn("eligible", ok)


def standardize_by_train(df: DataFrame, cols, keys=("plant_id",), prefix: str = "z_",
                         role: str = "train") -> DataFrame:
    """Z-scores per plant with the mean and population SD of the rows whose role is
    ``role`` (``train`` by default) only; an SD of 0 divides by 1.

    The statistics are window aggregates over the plant partition the frame already has,
    so scaling adds no shuffle and no join.
    """
    g = Window.partitionBy(*keys)
    is_train = F.col("role") == role
    out = {}
    for c in cols:
        v = F.when(is_train, F.col(c))
        sd = F.stddev_pop(v).over(g)
        out[f"{prefix}{c}"] = (F.col(c) - F.avg(v).over(g)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return df.withColumns(out)
