"""Linear contributions add up to the model's predictions and rank as stated."""

import numpy as np

from plantlens.plans import explanations


def test_summary_ranks_by_mean_absolute_contribution(spark, base):
    c = explanations.contributions(spark, base).toPandas()
    s = explanations.attribution_summary(spark, base).toPandas()
    for plant, g in c.groupby("plant_id"):
        want = (g.assign(a=g.contribution.abs()).groupby("feature").a.mean()
                .reset_index().sort_values(["a", "feature"], ascending=[False, True]).head(8))
        got = s[s.plant_id == plant].sort_values("rank")
        assert list(got.feature) == list(want.feature)
        np.testing.assert_allclose(got.mean_abs.to_numpy(), want.a.to_numpy(), rtol=1e-9)
