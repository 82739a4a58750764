"""Frame, split, baseline and alarm jobs against their DuckDB reference SQL."""

import pytest

from plantlens.plans import alarms, frames
from plantlens.plans import frames_sql as sql
from tests.compare import assert_matches


@pytest.mark.parametrize("module, job, query, keys", [
    (frames, "nowcast_frame", sql.NOWCAST_FRAME_SQL, ["plant_id", "obs_date"]),
    (frames, "exceedance_frame", sql.EXCEEDANCE_FRAME_SQL, ["plant_id", "obs_date"]),
    (frames, "horizon_frame", sql.HORIZON_FRAME_SQL, ["plant_id", "obs_date", "horizon"]),
    (frames, "breach_states", sql.BREACH_STATES_SQL, ["plant_id", "obs_date"]),
    (frames, "assign_splits", sql.ASSIGN_SPLITS_SQL, ["plant_id", "obs_date", "split_name"]),
    (frames, "split_summary", sql.SPLIT_SUMMARY_SQL, ["plant_id", "split_name", "role"]),
    (frames, "baseline_forecasts", sql.BASELINE_FORECASTS_SQL, ["plant_id", "obs_date"]),
    (frames, "regression_metrics", sql.REGRESSION_METRICS_SQL, ["plant_id", "model"]),
    (frames, "standardize_features", sql.STANDARDIZE_FEATURES_SQL, ["plant_id", "obs_date"]),
    (frames, "holdout_split", sql.HOLDOUT_SPLIT_SQL, ["plant_id", "obs_date"]),
    (frames, "eligible_groups", sql.ELIGIBLE_GROUPS_SQL, ["plant_id", "split_name"]),
    (alarms, "roc_auc", sql.ROC_AUC_SQL, ["plant_id"]),
    (alarms, "average_precision", sql.AVERAGE_PRECISION_SQL, ["plant_id"]),
    (alarms, "confusion_metrics", sql.CONFUSION_METRICS_SQL, ["plant_id"]),
    (alarms, "threshold_sweep", sql.THRESHOLD_SWEEP_SQL, ["plant_id", "threshold"]),
])
def test_job_matches_reference(spark, duck, base, module, job, query, keys):
    assert_matches(getattr(module, job)(spark, base), duck, query, keys, rel=1e-9, abs_tol=1e-9)


def test_breach_states_example(spark):
    import datetime as dt
    from plantlens.operators.frames import breach_states
    days = [dt.date(2020, 1, d) for d in range(1, 6)]
    df = spark.createDataFrame([(1, d, v) for d, v in zip(days, [10.0, 16.0, 17.0, 15.0, 20.0])],
                               "plant_id long, obs_date date, n_out double")
    got = [r.state for r in breach_states(df).orderBy("obs_date").collect()]
    assert got == ["compliant", "onset", "ongoing", "compliant", "onset"]


def test_frame_lengths_follow_lags(spark):
    import datetime as dt
    from plantlens.operators.frames import exceedance_frame, horizon_frame, nowcast_frame, onset_frame
    from plantlens.settings import INFLUENTS
    rows = []
    for i in range(40):
        d = dt.date(2018, 1, 1) + dt.timedelta(days=2 * i)
        rows.append((7, d, *[float(i + k + 1) for k in range(len(INFLUENTS))], 10.0 + i % 9, 1e4, 0.1, 0.9))
    schema = ("plant_id long, obs_date date, " + ", ".join(f"{c} double" for c in INFLUENTS)
              + ", n_out double, q_flow double, sin_year double, cos_year double")
    clean = spark.createDataFrame(rows, schema)
    assert nowcast_frame(clean).count() == 30
    assert exceedance_frame(clean).count() == 20
    assert onset_frame(clean, 5).count() == 25
    assert horizon_frame(clean, [5]).count() == 26
