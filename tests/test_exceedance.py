"""Class-balanced logistic fits and the choice of the best classifier."""

import numpy as np


def _brute_balanced(x, y, penalty=1.0):
    sd = x.std(0)
    z = (x - x.mean(0)) / np.where(sd == 0, 1.0, sd)
    a = np.column_stack([np.ones(len(z)), z])
    w = np.where(y == 1, len(y) / (2.0 * (y == 1).sum()), len(y) / (2.0 * (y == 0).sum()))
    d = np.ones(a.shape[1])
    d[0] = 0.0
    b = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-a @ b))
        g = a.T @ (w * (y - p)) - penalty * d * b
        h = (a * (w * p * (1 - p))[:, None]).T @ a + penalty * np.diag(d)
        step = np.linalg.solve(h, g)
        b += step
        if np.abs(step).max() < 1e-12:
            break
    return b


def test_melt_puts_numbers_and_labels_in_their_columns(spark):
    from plantlens.plans import reports
    df = spark.createDataFrame([(7, "n_out", "forest", 0.9, 12, True)],
                               "plant_id long, measure string, model string, auc double, n long, ok boolean")
    got = {(r.subject, r.metric): (r.value, r.text)
           for r in reports.melt(df, "classifiers", ["measure"]).collect()}
    assert got == {("n_out", "model"): (None, "forest"), ("n_out", "auc"): (0.9, None),
                   ("n_out", "n"): (12.0, None), ("n_out", "ok"): (1.0, None)}


def test_seed_ensemble_matches_numpy(spark):
    from plantlens.operators.evaluation import seed_ensemble
    # made-up predictions of three seeds on eight days for two plants
    rng = np.random.default_rng(11)
    rows = []
    for plant in (1, 2):
        y = rng.normal(10, 3, size=8)
        for seed in range(3):
            p = y + rng.normal(0, 1 + seed, size=8)
            rows += [(plant, seed, day, float(a), float(b)) for day, (a, b) in enumerate(zip(y, p))]
    df = spark.createDataFrame(rows, "plant_id long, seed int, obs_date int, label double, prediction double")
    got = {r.plant_id: r for r in seed_ensemble(df, ["plant_id"]).collect()}

    def r2(y, p):
        return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()

    for plant in (1, 2):
        part = [r for r in rows if r[0] == plant]
        y = np.array([r[3] for r in part if r[1] == 0])
        preds = np.array([[r[4] for r in part if r[1] == s] for s in range(3)])
        per_seed = [r2(y, p) for p in preds]
        g = got[plant]
        assert g.n_seeds == 3 and g.n == 8
        assert np.isclose(g.r2_ensemble, r2(y, preds.mean(0)))
        assert np.isclose(g.r2_mean, np.mean(per_seed))
        assert np.isclose(g.r2_sd, np.std(per_seed, ddof=1))
        assert np.isclose(g.rmse_mean, np.mean([np.sqrt(((y - p) ** 2).mean()) for p in preds]))
        assert np.isclose(g.mape_mean, np.mean([np.mean(np.abs(y - p) / np.abs(y)) for p in preds]))
