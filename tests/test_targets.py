"""Jobs over several effluents against reference SQL and plain least squares."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from plantlens.operators.cleaning import clean_by_target
from plantlens.operators.episodes import breach_episodes
from plantlens.plans.inputs import latest_rows
from plantlens.plans.targets_sql import CLEAN_BY_TARGET_SQL
from plantlens.sources.tables import load_bounds
from tests.compare import assert_matches


def test_episodes_of_a_made_up_plant(spark):
    values = [10.0, 16.0, 17.0, 15.0, 20.0]
    clean = spark.createDataFrame([(1, dt.date(2020, 1, 2 * i + 1), v, 2000.0) for i, v in enumerate(values)],
                                  "plant_id long, obs_date date, n_out double, q_flow double")
    got = breach_episodes(clean, {"n_out": 15.0}).orderBy("start_date").collect()
    assert [(r.start_date.day, r.end_date.day, r.n_days, r.peak, r.peak_date.day, r.excess_kg, r.ended) for r in got] == [
        (3, 5, 2, 17.0, 5, 6.0, True), (9, 9, 1, 20.0, 9, 10.0, False)]


def test_each_target_has_its_own_days(spark, duck, base):
    assert_matches(clean_by_target(latest_rows(spark, base), load_bounds(spark, base)), duck, CLEAN_BY_TARGET_SQL,
                   ["plant_id", "target", "obs_date"])


def lagged(y, x, ks):
    back = lambda v, k: np.concatenate([np.full(k, np.nan), v[:len(v) - k]])
    ys = [back(y, k) for k in ks]
    return np.column_stack([*ys, *[back(x, k) for k in ks], np.mean(ys, axis=0)])


def least_squares(a, y, at, penalty=0.0):
    """Predictions at the rows ``at`` of a model with an unpenalised intercept."""
    mean, centre = a.mean(axis=0), y.mean()
    a = a - mean
    if penalty:
        coef = np.linalg.solve(a.T @ a + penalty * np.eye(a.shape[1]), a.T @ (y - centre))
    else:
        coef = np.linalg.lstsq(a, y - centre, rcond=1e-10)[0]
    return (at - mean) @ coef + centre
