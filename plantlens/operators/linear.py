"""Per-plant linear least squares and ridge from grouped sufficient statistics.

A least-squares fit with intercept needs only the row count, the means and the centered
cross-product matrix of features and label.  Tasks compute these for their own rows, and
one shuffle on the plant key puts them together, so a plant with a third of all rows is as
cheap as any other; the tiny p x p solve then runs per plant row in a vectorised helper.
Each task centers its rows on their own means, which keeps the sums well conditioned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "intercept"
# Groups whose sums a task holds before it passes them on.
GROUPS_HELD = 1000


def _joined(a, b):
    """Row count, means and centered products of two sets of rows together."""
    (n, mean, gram), (m, other, more) = a, b
    apart = other - mean
    return n + m, mean + apart * (m / (n + m)), gram + more + np.outer(apart, apart) * (n * m / (n + m))


def centered_moments(df: DataFrame, features, label: str = "label", keys=("plant_id",)) -> DataFrame:
    """Per group: n, the means of features and label, and the upper triangle (row by
    row) of the centered cross-product matrix of features and label, as arrays.

    The rows are read once.  Each task multiplies its own rows of a group, centered on
    their own means, in one matrix product (numpy); what the tasks found for a group is
    then put together, one small row per task.  No group is ever gathered in one task.
    """
    keys = list(keys)
    cols = list(features) + [label]
    rows = df.select(*keys, *[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)]).dropna(subset=keys)
    names = rows.columns[len(keys):]
    doubles = T.ArrayType(T.DoubleType())
    schema = T.StructType([*rows.schema.fields[:len(keys)], T.StructField("n", T.LongType()),
                           T.StructField("means", doubles), T.StructField("gram", doubles)])
    upper = np.triu_indices(len(cols))

    def table(found):
        out = pd.DataFrame(list(found), columns=keys)
        out["n"] = [n for n, _, _ in found.values()]
        out["means"] = [mean for _, mean, _ in found.values()]
        out["gram"] = [gram[upper] for _, _, gram in found.values()]
        return out

    def partial(batches):
        found = {}
        for pdf in batches:
            for key, g in pdf.groupby(keys, sort=False):
                a = g[names].to_numpy(dtype=float)
                # Taken off first, the first row leaves exact zeros where all values are equal.
                first = a[0]
                a = a - first
                mean = a.mean(0)
                a = a - mean
                own = len(a), first + mean, a.T @ a
                found[key] = _joined(found[key], own) if key in found else own
            if len(found) >= GROUPS_HELD:
                yield table(found)
                found = {}
        if found:
            yield table(found)

    def together(batches):
        held = None
        for pdf in batches:
            found = {} if held is None else held
            for *key, n, mean, entries in pdf.itertuples(index=False, name=None):
                gram = np.zeros((len(cols), len(cols)))
                gram[upper] = entries
                own, key = (n, np.asarray(mean), gram), tuple(key)
                found[key] = _joined(found[key], own) if key in found else own
            held = dict([found.popitem()]) if found else None
            if found:
                yield table(found)
        if held:
            yield table(held)

    return (rows.mapInPandas(partial, schema).repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(together, schema))


def some_moments(moments: DataFrame, features, chosen, keys=("plant_id",)) -> DataFrame:
    """The moments of the ``chosen`` features only, so that one pass over the rows serves several models."""
    k = len(features) + 1
    place = {pair: i for i, pair in enumerate(zip(*np.triu_indices(k)))}
    kept = sorted(list(features).index(f) for f in chosen) + [k - 1]
    pick = lambda name, places: F.array(*[F.col(name)[int(i)] for i in places]).alias(name)
    return moments.select(*keys, "n", pick("means", kept),
                          pick("gram", [place[a, b] for i, a in enumerate(kept) for b in kept[i:]]))


def _solve(a, xy, ridge: float, rcond: float):
    if ridge > 0:
        return np.linalg.solve(a + ridge * np.eye(len(xy)), xy)
    lam, vec = np.linalg.eigh(a)
    keep = lam > rcond * max(lam.max(), 0.0)
    inv = np.where(keep, 1.0 / np.where(keep, lam, 1.0), 0.0)
    return vec @ (inv * (vec.T @ xy))


def solve_models(moments: DataFrame, features, ridge: float = 0.0, min_rows: int | None = None,
                 rcond: float = 1e-12, keys=("plant_id",), standardized: bool = False) -> DataFrame:
    """Coefficients per group: minimum-norm least squares (``ridge = 0``) or ridge with an
    unpenalised intercept.  One row per group and feature, plus the intercept, with the
    population SD of each feature over the fitted rows.  With ``standardized`` the norm is that
    of the coefficients of z-scores; what is returned still applies to the features as they are."""
    p = len(features)
    min_rows = p + 1 if min_rows is None else min_rows
    names = list(features)
    key_fields = [f for f in moments.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("feature", T.StringType()),
                                        T.StructField("coef", T.DoubleType()),
                                        T.StructField("sd", T.DoubleType())])

    def fit(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                r = row._asdict()
                full = np.zeros((p + 1, p + 1))
                full[np.triu_indices(p + 1)] = np.asarray(r["gram"], dtype=float)
                full = full + np.triu(full, 1).T
                means = np.asarray(r["means"], dtype=float)
                sd = np.sqrt(np.maximum(np.diag(full)[:p], 0.0) / r["n"])
                varies = standardized & (sd > 1e-12 * np.abs(means[:p]))
                unit = np.where(varies, sd, 1.0)
                coef = _solve(full[:p, :p] / np.outer(unit, unit), full[:p, p] / unit, ridge, rcond) / unit
                intercept = means[p] - float(means[:p] @ coef)
                head = {k: r[k] for k in keys}
                for f, c, s in zip(names, coef, sd):
                    out.append({**head, "feature": f, "coef": float(c), "sd": float(s)})
                out.append({**head, "feature": INTERCEPT, "coef": float(intercept), "sd": None})
            yield pd.DataFrame(out, columns=[*keys, "feature", "coef", "sd"])

    eligible = moments.where(F.col("n") >= min_rows)
    return eligible.mapInPandas(fit, schema)


def fit_least_squares(df: DataFrame, features, label: str = "label", ridge: float = 0.0,
                      min_rows: int | None = None, keys=("plant_id",)) -> DataFrame:
    return solve_models(centered_moments(df, features, label, keys), features, ridge, min_rows, keys=keys)


def wide_coefficients(models: DataFrame, features, keys=("plant_id",)) -> DataFrame:
    """One row per group with a ``coef_<feature>`` column for each feature and the intercept."""
    names = list(features) + [INTERCEPT]
    return (models.groupBy(*keys).pivot("feature", names).agg(F.first("coef"))
            .select(*keys, *[F.col(n).alias(f"coef_{n}") for n in names]))


def predict(df: DataFrame, wide: DataFrame, features, keys=("plant_id",), out: str = "prediction") -> DataFrame:
    """intercept + sum of coef * feature for the rows of groups that have a model."""
    pred = F.col(f"coef_{INTERCEPT}")
    for f in features:
        pred = pred + F.col(f"coef_{f}") * F.col(f)
    j = df.join(wide, list(keys))
    return j.withColumn(out, pred).drop(*wide.columns[len(keys):])


def coefficient_shares(models: DataFrame, lag_features, keys=("plant_id",)) -> DataFrame:
    """Share of |coef * SD| of each feature in the plant's total, and the lag subtotal."""
    m = models.where(F.col("feature") != INTERCEPT).withColumn("_wt", F.abs(F.col("coef") * F.col("sd")))
    g = Window.partitionBy(*keys)
    total = F.sum("_wt").over(g)
    m = m.withColumn("share_pct", F.when(total != 0, F.lit(100.0) * F.col("_wt") / total))
    lag = F.sum(F.when(F.col("feature").isin(list(lag_features)), F.col("share_pct"))).over(g)
    return m.select(*keys, "feature", "share_pct", lag.alias("lag_share_pct"))


def top_features(shares: DataFrame, k: int = 5, keys=("plant_id",)) -> DataFrame:
    """The ``k`` largest shares per plant, ties broken by feature name."""
    w = Window.partitionBy(*keys).orderBy(F.col("share_pct").desc_nulls_last(), F.col("feature"))
    r = shares.withColumn("rank", F.row_number().over(w).cast("int"))
    return r.where(F.col("rank") <= k).select(*keys, "rank", "feature", "share_pct")


def fit_predict(df: DataFrame, features, group_keys, min_train: int | None = None,
                min_test: int = 1, ridge: float = 0.0, role: str = "role") -> DataFrame:
    """Fits one model per group on its ``train`` rows and scores its ``test`` rows.

    Groups with fewer than ``min_train`` train rows (default: one more than the number
    of features) or fewer than ``min_test`` test rows get no predictions.  Rescaling a
    feature does not change least-squares predictions with an intercept, and the
    minimum-norm choice only concerns exactly collinear directions, so features are
    used as they are.
    """
    keys = list(group_keys)
    train = df.where(F.col(role) == "train")
    models = solve_models(centered_moments(train, features, "label", keys), features, ridge,
                          min_train, keys=keys)
    test = df.where(F.col(role) == "test")
    if min_test > 1:
        n_test = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        test = test.withColumn("_n", n_test).where(F.col("_n") >= min_test).drop("_n")
    return predict(test, wide_coefficients(models, features, keys), features, keys)
