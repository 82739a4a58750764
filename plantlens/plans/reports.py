"""Study reports: several jobs gathered into one long table per plant, written as JSON lines.

Every report row is ``(plant_id, section, subject, metric, value, text)``: ``section``
names the part of the study, ``subject`` what the row is about within it (a parameter,
a step, a target and horizon, ...), numeric results sit in ``value`` and labels such as
a chosen model in ``text``.  Sections are the jobs' own DataFrames melted into that
layout, so a report costs what its jobs cost plus one write; the written report is read
back, so a consumer never recomputes the study.

Sequence networks are not part of the reports; see the package README.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.operators import bootstrap, evaluation, frames, linear, trees
from plantlens.operators.evaluation import regression_scores
from plantlens.operators.splits import with_role
from plantlens.plans import exceedance, ingestion, profiling, studies
from plantlens.plans.classifiers import FEATURES as BREACH_FEATURES
from plantlens.plans.classifiers import breach_rows
from plantlens.plans.inputs import breach_limit, clean_daily, main_split
from plantlens.sources.sinks import workspace_path, write_json_lines
from plantlens.sources.tables import load_bounds

KEYS = ["plant_id"]
REPORT_SCHEMA = T.StructType([
    T.StructField("plant_id", T.LongType()), T.StructField("section", T.StringType()),
    T.StructField("subject", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("text", T.StringType())])


def melt(df: DataFrame, section: str, subject_cols=(), keys=KEYS) -> DataFrame:
    """One report row per input row and result column.  Numbers and flags go to
    ``value`` (true = 1), everything else to ``text``."""
    subject_cols = list(subject_cols)
    subject = (F.concat_ws("/", *[F.col(c).cast("string") for c in subject_cols]) if subject_cols
               else F.lit("all"))
    items = []
    for f in df.schema.fields:
        if f.name in keys or f.name in subject_cols:
            continue
        numeric = isinstance(f.dataType, (T.NumericType, T.BooleanType))
        value = F.col(f.name).cast("double") if numeric else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if numeric else F.col(f.name).cast("string")
        items.append(F.struct(F.lit(f.name).alias("metric"), value.alias("value"), text.alias("text")))
    return df.select(*[F.col(k).cast("long") for k in keys], F.lit(section).alias("section"),
                     subject.alias("subject"), F.inline(F.array(*items)))


def write_report(spark: SparkSession, parts, name: str) -> DataFrame:
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    path = workspace_path(spark, name)
    write_json_lines(report.select(*[f.name for f in REPORT_SCHEMA.fields]), path)
    return spark.read.schema(REPORT_SCHEMA).json(path)


def main_study_report(spark: SparkSession, base: str) -> DataFrame:
    """Cleaning audit, sampling, removal and seasons, the same-day nitrogen regression
    and the breach classifiers of every limit, per plant."""
    parts = [
        melt(ingestion.cleaning_cascade(spark, base).drop("step_no"), "cleaning", ["step"]),
        melt(profiling.sampling_profile(spark, base), "sampling"),
        melt(profiling.overall_removal(spark, base), "removal", ["parameter"]),
        melt(profiling.seasonal_contrast(spark, base), "seasons", ["parameter", "season"]),
        melt(studies.regression_report(spark, base), "regression"),
        melt(exceedance.exceedance_report(spark, base), "classifiers", ["measure"]),
    ]
    return write_report(spark, parts, "main_study_report")


# Targets of the horizon study and the forecast horizons in measurements.
HORIZON_TARGETS = ("n_out", "cod_out", "bod5_out")
STUDY_HORIZONS = (1, 2, 3, 5, 7, 10)


def horizon_rows(spark: SparkSession, base: str) -> DataFrame:
    """Horizon frames of every study target stacked with a ``target`` column, with their
    role under the main split."""
    clean = clean_daily(spark, base)
    parts = [frames.horizon_frame(clean, STUDY_HORIZONS, t, t.replace("_out", "_in"))
             .withColumn("target", F.lit(t)) for t in HORIZON_TARGETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_role(out, main_split(spark, base)).where(F.col("role").isin("train", "test"))


def horizon_study_report(spark: SparkSession, base: str) -> DataFrame:
    """Per plant, target and horizon: R² of a pooled forest, the plant's linear model,
    persistence and the rolling mean, with the forest's gain intervals over both."""
    keys = [*KEYS, "target", "horizon"]
    feats = frames.horizon_columns()
    path = workspace_path(spark, "horizon_rows")
    horizon_rows(spark, base).write.parquet(path)
    rows = spark.read.parquet(path)
    jobs = [(t, h) for t in HORIZON_TARGETS for h in STUDY_HORIZONS]

    def forest(job):
        t, h = job
        part = rows.where((F.col("target") == t) & (F.col("horizon") == h))
        model = trees.fit_regressor(part.where(F.col("role") == "train"), feats, "forest")
        scored = trees.regression_score(model, part.where(F.col("role") == "test"), feats, "forest")
        return scored.select(*keys, "obs_date", "forest")

    with ThreadPoolExecutor(max_workers=4) as pool:
        scored_parts = list(pool.map(forest, jobs))
    forest_scores = scored_parts[0]
    for p in scored_parts[1:]:
        forest_scores = forest_scores.unionByName(p)
    # Written once: the scores feed the R² table and both intervals.
    forest_path = workspace_path(spark, "horizon_forest_scores")
    forest_scores.write.parquet(forest_path)
    forest_scores = spark.read.parquet(forest_path)
    lin = linear.fit_predict(rows, feats, keys, min_train=31, min_test=2)
    test = lin.select(*keys, "obs_date", "label", F.col("prediction").alias("linear"),
                      F.col("y_lag0").alias("persistence"), F.col("y_roll10").alias("rolling"))
    scored = test.join(forest_scores, [*keys, "obs_date"])
    models = {"forest": "forest", "linear": "linear", "persistence": "persistence", "rolling": "rolling"}
    long = scored.select(*keys, "label", F.inline(F.array(*[
        F.struct(F.lit(k).alias("model"), F.col(v).alias("prediction")) for k, v in models.items()])))
    r2 = regression_scores(long, [*keys, "model"])
    wide = r2.groupBy(*keys).pivot("model", list(models)).agg(F.first("r2"))
    sizes = r2.where(F.col("model") == "forest").select(*keys, "n")
    gains = []
    for b in ("persistence", "rolling"):
        g = bootstrap.bootstrap_r2_gain(scored.select(*keys, "obs_date", "label", F.col("forest").alias("prediction"),
                                                      F.col(b).alias("baseline")), keys)
        gains.append(g.select(*keys, F.col("ci_low").alias(f"forest_vs_{b}_low"),
                              F.col("ci_high").alias(f"forest_vs_{b}_high")))
    out = sizes.join(wide.select(*keys, *[F.col(m).alias(f"r2_{m}") for m in models]), keys)
    for g in gains:
        out = out.join(g, keys, "left")
    return write_report(spark, [melt(out, "horizon_skill", ["target", "horizon"])], "horizon_study_report")


# Probability thresholds at which the deployed alarm's onset performance is reported.
ONSET_THRESHOLDS = (0.5, 0.4, 0.35, 0.3, 0.25, 0.2)


def deployed_alarm_on_onsets(spark: SparkSession, base: str):
    """The same-day breach forest refitted on the training period and scored on test
    days whose previous measurement was compliant: (summary, thresholds) DataFrames."""
    limit = breach_limit(load_bounds(spark, base))
    rows = breach_rows(spark, base)
    model = trees.fit_classifier(rows.where(F.col("role") == "train"), BREACH_FEATURES, "forest")
    test = trees.class_score(model, rows.where(F.col("role") == "test"), BREACH_FEATURES)
    onsets = test.where(F.col("flag_lag1") == 0).withColumn("closeness", F.col("y_lag1") - F.lit(limit))
    path = workspace_path(spark, "deployed_onset_scores")
    onsets.select(*KEYS, "obs_date", "label", "score", "closeness").write.parquet(path)
    onsets = spark.read.parquet(path)
    ci = bootstrap.bootstrap_auc(onsets, KEYS).select(*KEYS, "auc", "ci_low", "ci_high")
    base_auc = evaluation.roc_auc(onsets.select(*KEYS, "label", F.col("closeness").alias("score")), KEYS)
    counts = onsets.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("label") == 1).alias("events"),
        (F.lit(100.0) * F.avg("label")).alias("base_rate_pct"),
        F.max(F.when(F.col("label") == 1, F.col("score"))).alias("max_probability"))
    summary = counts.join(ci, KEYS, "left").join(
        base_auc.select(*KEYS, F.col("auc").alias("closeness_auc")), KEYS, "left")
    sweep = evaluation.threshold_sweep(onsets, KEYS, list(ONSET_THRESHOLDS))
    return summary, sweep


def early_warning_report(spark: SparkSession, base: str) -> DataFrame:
    """The deployed breach forest judged after compliant days, at several thresholds,
    and the dedicated alarms chosen on validation for onsets and 5 and 10 ahead."""
    summary, sweep = deployed_alarm_on_onsets(spark, base)
    parts = [
        melt(summary, "deployed_on_onsets"),
        melt(sweep, "deployed_thresholds", ["threshold"]),
        melt(exceedance.validated_alarm(spark, base), "dedicated_alarms", ["task"]),
    ]
    return write_report(spark, parts, "early_warning_report")
