"""Per-plant linear fits against a brute-force numpy solve on the same training rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantlens.operators import linear
from plantlens.plans.inputs import scaled_nowcast


@pytest.fixture(scope="module")
def train(spark, base):
    return scaled_nowcast(spark, base).where(F.col("role") == "train").toPandas()


def test_minimum_norm_on_duplicated_feature(spark):
    """A feature given twice shares its weight equally: the minimum-norm solution."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=60)
    z = rng.normal(size=60)
    y = 2.0 * x - z + 0.5 + rng.normal(scale=0.01, size=60)
    rows = [(1, float(a), float(a), float(b), float(c)) for a, b, c in zip(x, z, y)]
    df = spark.createDataFrame(rows, "plant_id long, a double, a2 double, b double, label double")
    m = linear.fit_least_squares(df, ["a", "a2", "b"]).toPandas().set_index("feature").coef
    assert abs(m["a"] - m["a2"]) < 1e-8 and abs(m["a"] + m["a2"] - 2.0) < 0.01
    assert abs(m["b"] + 1.0) < 0.01 and abs(m["intercept"] - 0.5) < 0.01


def test_moments_read_the_rows_once_and_join_what_tasks_found(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(1e4, 3.0, (600, 3))
    plants = rng.integers(0, 3, 600)
    df = spark.createDataFrame([(int(p), *map(float, v)) for p, v in zip(plants, values)] + [(None, 1.0, 2.0, 3.0)],
                               "plant_id long, a double, b double, label double").repartition(7)
    found = linear.centered_moments(df, ["a", "b"])
    assert len(found._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("|").split("LogicalRDD")) == 2
    got = {r.plant_id: r for r in found.collect()}
    assert sorted(got) == [0, 1, 2]
    for plant, r in got.items():
        own = values[plants == plant]
        assert r.n == len(own)
        np.testing.assert_allclose(r.means, own.mean(0), rtol=1e-12)
        np.testing.assert_allclose(r.gram, (np.cov(own.T) * (len(own) - 1))[np.triu_indices(3)], rtol=1e-8)
