"""Model comparison jobs: robustness over splits and horizons, ablation, gap filling,
the per-plant regression report and the stacked comparison table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.functions.labels import feature_label
from plantlens.operators import frames, linear, splits
from plantlens.operators.evaluation import regression_scores
from plantlens.operators.gaps import gap_fill
from plantlens.plans import frames as frame_jobs
from plantlens.plans import linear_models
from plantlens.plans.inputs import clean_daily, main_split, nowcast
from plantlens.settings import INFLUENTS
from plantlens.sources.sinks import workspace_path, write_json_lines
from plantlens.sources.tables import load_splits, read_table

KEYS = ["plant_id"]


def feature_labels(spark: SparkSession, base: str) -> DataFrame:
    """Readable name of every feature of the per-plant linear models."""
    names = linear_models.fit_linear(spark, base).select("feature").distinct()
    return names.select("feature", feature_label("feature").alias("label"))


def _models_r2(scored: DataFrame, keys, models: dict) -> DataFrame:
    """R² per group and named prediction column, as (keys..., model, n, r2)."""
    items = F.array(*[F.struct(F.lit(k).alias("model"), F.col(v).alias("prediction"))
                      for k, v in models.items()])
    long = scored.select(*keys, "label", F.inline(items))
    return regression_scores(long, [*keys, "model"]).select(*keys, "model", "n", "r2")


def _wide_r2(scored: DataFrame, keys, models: dict) -> DataFrame:
    r = _models_r2(scored, keys, models)
    return r.groupBy(*keys).pivot("model", list(models)).agg(F.first("r2"), F.first("n")).select(
        *keys, F.col(f"{list(models)[0]}_first(n)").alias("n"),
        *[F.col(f"{m}_first(r2)").alias(f"r2_{m}") for m in models])


def split_robustness(spark: SparkSession, base: str) -> DataFrame:
    """Linear model against the rolling mean, refitted on each split of the split plan."""
    roles = splits.assign_roles(nowcast(spark, base), load_splits(spark, base))
    feats = linear_models.FEATURES
    scored = linear.fit_predict(roles, feats, [*KEYS, "split_name"], min_train=len(feats) + 1, min_test=25)
    w = _wide_r2(scored, [*KEYS, "split_name"], {"linear": "prediction", "rolling": "y_roll10"})
    return w.select(*KEYS, "split_name", "n", "r2_linear", "r2_rolling",
                    (F.col("r2_linear") - F.col("r2_rolling")).alias("gain"))


def feature_ablation(spark: SparkSession, base: str) -> DataFrame:
    """Gain over the rolling mean of a per-plant model on each named feature set.

    Every set is fitted in the same pass: rows are repeated once per set with the
    features outside the set held at zero, and a constant-zero feature gets a zero
    coefficient in the minimum-norm solution, so each set's fit is exactly its own.
    """
    sets = read_table(spark, base, "feature_sets").dropDuplicates(["set_name", "position"])
    members: dict[str, list[str]] = {}
    for r in sorted(sets.collect(), key=lambda r: (r.set_name, r.position)):
        members.setdefault(r.set_name, []).append(r.feature)
    universe = sorted({f for fs in members.values() for f in fs})
    c = clean_daily(spark, base)
    w = frames.by_day(KEYS)
    prev = w.rowsBetween(-10, -1)
    roll = F.when(F.count("n_out").over(prev) >= 5, F.avg("n_out").over(prev))
    base_rows = c.select(*KEYS, "obs_date", F.col("n_out").alias("label"), *universe, roll.alias("y_roll10"))
    per_set = F.array(*[F.struct(F.lit(name).alias("set_name"),
                                 *[(F.col(f) if f in fs else F.lit(0.0)).alias(f) for f in universe],
                                 F.array(*[F.col(f) for f in fs]).alias("_req"))
                        for name, fs in members.items()])
    long = base_rows.select(*KEYS, "obs_date", "label", "y_roll10", F.inline(per_set))
    long = long.where(F.col("y_roll10").isNotNull() & F.col("label").isNotNull()
                      & F.forall("_req", lambda v: v.isNotNull())).drop("_req")
    roles = splits.with_role(long, main_split(spark, base))
    feats = universe + ["y_roll10"]
    scored = linear.fit_predict(roles, feats, [*KEYS, "set_name"], min_train=100, min_test=25)
    r = _wide_r2(scored, [*KEYS, "set_name"], {"model": "prediction", "rolling": "y_roll10"})
    return r.select(*KEYS, "set_name", "n", "r2_model", "r2_rolling",
                    (F.col("r2_model") - F.col("r2_rolling")).alias("gain"))


def horizon_skill(spark: SparkSession, base: str) -> DataFrame:
    """R² of the linear model, persistence and rolling mean per plant and horizon."""
    h = splits.with_role(frames.horizon_frame(clean_daily(spark, base)), main_split(spark, base))
    feats = frames.horizon_columns()
    scored = linear.fit_predict(h, feats, [*KEYS, "horizon"], min_train=31, min_test=2)
    return _models_r2(scored, [*KEYS, "horizon"],
                      {"linear": "prediction", "persistence": "y_lag0", "rolling": "y_roll10"})


def imputation_effect(spark: SparkSession, base: str) -> DataFrame:
    """Skill of a model fitted on the gap-filled series, by measured and reconstructed days."""
    series = gap_fill(clean_daily(spark, base), list(INFLUENTS) + ["n_out"])
    framed = splits.with_role(frames.gap_filled_frame(series), main_split(spark, base))
    feats = frames.nowcast_columns()
    scored = linear.fit_predict(framed, feats, KEYS)
    subsets = F.array(F.lit("all"), F.when(F.col("is_measured"), F.lit("measured"))
                      .otherwise(F.lit("reconstructed")))
    tagged = scored.withColumn("subset", F.explode(subsets))
    r = _wide_r2(tagged, [*KEYS, "subset"],
                 {"model": "prediction", "persistence": "y_lag1", "rolling": "y_roll10"})
    return r.select(*KEYS, "subset", "n", "r2_model", "r2_persistence", "r2_rolling")


def best_candidate(spark: SparkSession, base: str) -> DataFrame:
    """The trivial forecaster with the highest test R² per plant, earliest listed on ties."""
    order = {m: i for i, m in enumerate(frame_jobs.BASELINES)}
    m = frame_jobs.regression_metrics(spark, base).where(F.col("r2").isNotNull())
    pos = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])[F.col("model")]
    w = Window.partitionBy(*KEYS).orderBy(F.col("r2").desc(), pos)
    return m.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        *KEYS, F.col("model").alias("best"), F.col("r2").alias("best_r2"), F.lit("test").alias("selected_on"))


def significant_gains(spark: SparkSession, base: str) -> DataFrame:
    """better, worse or inconclusive by the gain interval, and the rank of the better ones."""
    g = linear_models.bootstrap_r2_gain(spark, base)
    verdict = (F.when(F.col("ci_low") > 0, F.lit("better")).when(F.col("ci_high") <= 0, F.lit("worse"))
               .otherwise(F.lit("inconclusive")))
    g = g.withColumn("verdict", verdict)
    w = Window.partitionBy("verdict").orderBy(F.col("gain").desc(), *KEYS)
    rank = F.when(F.col("verdict") == "better", F.row_number().over(w)).cast("int")
    return g.select(*KEYS, "gain", "verdict", rank.alias("rank_better"))


def regression_report(spark: SparkSession, base: str) -> DataFrame:
    """Per plant: linear and baseline R², the gain interval and the share of lag terms,
    written as JSON lines."""
    models = linear_models.stored_models(spark, base)
    scored = linear_models.scored_with(spark, base, models)
    lin = regression_scores(scored, KEYS).select(*KEYS, F.col("n").alias("n_test"), F.col("r2").alias("r2_linear"))
    base_r2 = frame_jobs.regression_metrics(spark, base).groupBy(*KEYS).pivot(
        "model", list(frame_jobs.BASELINES)).agg(F.first("r2"))
    base_r2 = base_r2.select(*KEYS, *[F.col(m).alias(f"r2_{m}") for m in frame_jobs.BASELINES])
    gain = linear_models.gain_interval(spark, base, scored).select(
        *KEYS, F.col("ci_low").alias("gain_ci_low"), F.col("ci_high").alias("gain_ci_high"))
    shares = linear.coefficient_shares(models, linear_models.LAG_FEATURES)
    lag_share = shares.where(F.col("feature").startswith("y_lag")).groupBy(*KEYS).agg(
        F.sum("share_pct").alias("lag_share"))
    report = (lin.join(base_r2, KEYS, "left").join(gain, KEYS, "left").join(lag_share, KEYS, "left")
              .select(*KEYS, "n_test", "r2_linear", "r2_persistence", "r2_rolling", "r2_train_mean",
                      "gain_ci_low", "gain_ci_high", "lag_share"))
    path = workspace_path(spark, "regression_report")
    write_json_lines(report, path)
    return spark.read.schema(report.schema).json(path)


def stack_results(spark: SparkSession, base: str) -> DataFrame:
    """Trivial-forecast metrics, split robustness and feature ablation in one long table."""
    metrics = frame_jobs.regression_metrics(spark, base).select(
        *KEYS, F.lit("metrics").alias("source"), F.col("model").alias("variant"), "n", "r2")
    robust = split_robustness(spark, base).select(
        *KEYS, F.lit("robustness").alias("source"), F.col("split_name").alias("variant"), "n",
        F.col("r2_linear").alias("r2"))
    ablation = feature_ablation(spark, base).select(
        *KEYS, F.lit("ablation").alias("source"), F.col("set_name").alias("variant"), "n",
        F.col("r2_model").alias("r2"))
    return metrics.unionByName(robust).unionByName(ablation)
