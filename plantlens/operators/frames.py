"""Supervised frames built from the cleaned daily frame by lags and leads per plant.

Lags count rows of the daily frame (measurements), not calendar days.  Every window is
partitioned by plant and ordered by day; the daily frame holds at most one row per plant
and day, so a window partition is bounded by the calendar however many sheet lines a
plant sends.  All lags, leads and rolling means of one frame share a single window
specification, so Spark sorts each plant once and evaluates them in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.functions.chemistry import removal_efficiency
from plantlens.operators.complete import complete_rows
from plantlens.settings import BREACH_LIMIT_N, DENSE_LAGS, HORIZONS, INFLUENTS, SPARSE_LAGS

TARGET, PAIRED = "n_out", "n_in"


def by_day(keys=("plant_id",), date_col: str = "obs_date") -> Window:
    return Window.partitionBy(*keys).orderBy(date_col)


def lag_columns(col: str, lags, prefix: str, w: Window) -> dict[str, Column]:
    return {f"{prefix}{k}": (F.col(col) if k == 0 else F.lag(col, k).over(w)) for k in lags}


def mean_of(cols) -> Column:
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total / F.lit(float(len(cols)))


def nowcast_columns(target: str = TARGET, paired: str = PAIRED, lags: int = DENSE_LAGS):
    return (list(INFLUENTS) + [f"y_lag{k}" for k in range(1, lags + 1)]
            + [f"x_lag{k}" for k in range(1, lags + 1)] + [f"y_roll{lags}"])


def nowcast_frame(clean: DataFrame, target: str = TARGET, paired: str = PAIRED,
                  lags: int = DENSE_LAGS, keys=("plant_id",), extra=()) -> DataFrame:
    """Current influents and ``lags`` previous target and paired values; label = target.

    A plant with m daily rows gives max(0, m - lags) rows.  ``extra`` columns of the
    daily frame are carried along unchanged.
    """
    w = by_day(keys)
    ks = range(1, lags + 1)
    cols = {**lag_columns(target, ks, "y_lag", w), **lag_columns(paired, ks, "x_lag", w)}
    framed = clean.select(*keys, "obs_date", F.col(target).alias("label"), *INFLUENTS,
                          *[c for c in extra if c not in INFLUENTS], *[v.alias(k) for k, v in cols.items()])
    framed = framed.withColumn(f"y_roll{lags}", mean_of([f"y_lag{k}" for k in ks]))
    feats = nowcast_columns(target, paired, lags)
    return complete_rows(framed, feats + ["label"]).select(
        *keys, "obs_date", "label", *feats, *[c for c in extra if c not in INFLUENTS])


def horizon_columns(lags: int = DENSE_LAGS):
    return (list(INFLUENTS) + ["sin_year", "cos_year", f"y_roll{lags}"]
            + [f"y_lag{k}" for k in range(lags)] + [f"x_lag{k}" for k in range(lags)])


def horizon_frame(clean: DataFrame, horizons=HORIZONS, target: str = TARGET, paired: str = PAIRED,
                  lags: int = DENSE_LAGS, keys=("plant_id",), open_days: bool = False) -> DataFrame:
    """Lags 0..lags-1, the rolling mean of the current and previous values, and the
    label ``h`` rows ahead, one row per origin day and horizon.

    Days whose label is still unknown are left out, or kept with a null label if ``open_days``.

    All leads are computed in the same window pass and then unrolled into rows, so the
    frame for every horizon costs one sort per plant.
    """
    w = by_day(keys)
    ks = range(lags)
    cols = {**lag_columns(target, ks, "y_lag", w), **lag_columns(paired, ks, "x_lag", w)}
    leads = F.array(*[F.struct(F.lit(int(h)).alias("horizon"),
                               F.lead(target, int(h)).over(w).alias("label"),
                               F.lead("obs_date", int(h)).over(w).alias("label_date"))
                      for h in horizons])
    framed = clean.select(*keys, "obs_date", *INFLUENTS, "sin_year", "cos_year",
                          *[v.alias(k) for k, v in cols.items()], leads.alias("_leads"))
    framed = framed.withColumn(f"y_roll{lags}", mean_of([f"y_lag{k}" for k in ks]))
    feats = horizon_columns(lags)
    out = complete_rows(framed, feats).select(*keys, "obs_date", *feats, F.inline("_leads"))
    return (out if open_days else out.where(F.col("label").isNotNull())).select(
        *keys, "obs_date", "label", *feats, "horizon", "label_date")


def breach(c, limit: float) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col > F.lit(float(limit))).cast("int")


def exceedance_columns(lags: int = DENSE_LAGS):
    return (nowcast_columns(lags=lags) + ["q_flow"] + [f"flag_lag{k}" for k in range(1, lags + 1)]
            + ["breach_rate"])


def exceedance_frame(clean: DataFrame, limit: float = BREACH_LIMIT_N, target: str = TARGET,
                     lags: int = DENSE_LAGS, keys=("plant_id",), paired: str = PAIRED) -> DataFrame:
    """Nowcast features, flow and ``lags`` breach flags of the previous nowcast rows.

    The flag k nowcast rows back is the breach of the target k daily rows back; the
    extra condition is that the nowcast row k back exists, so each plant loses its
    first 2*lags daily rows.
    """
    w = by_day(keys)
    pos = F.row_number().over(w)
    now = nowcast_frame(clean.withColumn("_pos", pos), target, paired, lags=lags, keys=keys,
                        extra=("q_flow", "_pos"))
    ks = range(1, lags + 1)
    flags = {f"flag_lag{k}": breach(f"y_lag{k}", limit).cast("double") for k in ks}
    out = now.where(F.col("_pos") > 2 * lags).withColumns(flags)
    out = out.withColumn("breach_rate", mean_of([f"flag_lag{k}" for k in ks]))
    cols = [c for c in exceedance_columns(lags) if c not in INFLUENTS]
    return out.select(*keys, "obs_date", *INFLUENTS, *cols, breach("label", limit).alias("label"))


def onset_columns(lags: int = DENSE_LAGS):
    return (list(INFLUENTS) + ["q_flow", "sin_year", "cos_year"]
            + [f"y_lag{k}" for k in range(1, lags + 1)] + [f"x_lag{k}" for k in range(1, lags + 1)]
            + [f"y_roll{lags}", "trend", "headroom", "removal_lag1", "breach_rate"])


def onset_frame(clean: DataFrame, horizon: int = 5, limit: float = BREACH_LIMIT_N,
                target: str = TARGET, paired: str = PAIRED, lags: int = DENSE_LAGS,
                keys=("plant_id",), keep_value: bool = False) -> DataFrame:
    """Early-warning frame: breach ``horizon`` rows ahead (0 = same day) with history.

    ``keep_value`` adds ``value_ahead``, the target value the label is taken from.
    """
    w = by_day(keys)
    ks = range(1, lags + 1)
    cols = {**lag_columns(target, ks, "y_lag", w), **lag_columns(paired, ks, "x_lag", w)}
    ahead = F.col(target) if horizon == 0 else F.lead(target, int(horizon)).over(w)
    framed = clean.select(*keys, "obs_date", *INFLUENTS, "q_flow", "sin_year", "cos_year",
                          *[v.alias(k) for k, v in cols.items()], ahead.alias("_ahead"))
    ys = [f"y_lag{k}" for k in ks]
    rate = mean_of([f"_f{k}" for k in ks])
    framed = framed.withColumns({f"_f{k}": breach(f"y_lag{k}", limit).cast("double") for k in ks})
    framed = framed.withColumns({
        f"y_roll{lags}": mean_of(ys),
        "trend": F.col("y_lag1") - F.col("y_lag4"),
        "headroom": F.lit(float(limit)) - F.col("y_lag1"),
        "removal_lag1": removal_efficiency("x_lag1", "y_lag1"),
        "breach_rate": rate,
    })
    feats = onset_columns(lags)
    required = [c for c in feats if c != "removal_lag1"] + ["_ahead"]
    extra = [F.col("_ahead").alias("value_ahead")] if keep_value else []
    return complete_rows(framed, required).select(
        *keys, "obs_date", *feats, breach("_ahead", limit).alias("label"),
        (F.col("y_lag1") <= F.lit(float(limit))).alias("prev_compliant"), *extra)


def sparse_lag_frame(clean: DataFrame, lags=SPARSE_LAGS, limit: float | None = BREACH_LIMIT_N,
                     target: str = TARGET, features=INFLUENTS, roll: int = 10, min_roll: int = 5,
                     keys=("plant_id",)) -> DataFrame:
    """Influents, target lags at the chosen positions, a rolling mean and breach flags.

    Rows with a null in the chosen features are dropped first, so lags count complete
    rows; then rows lacking any lag are dropped.
    """
    complete = complete_rows(clean, [*features, target])
    w = by_day(keys)
    prev = w.rowsBetween(-roll, -1)
    roll_mean = F.when(F.count(target).over(prev) >= min_roll, F.avg(target).over(prev))
    cols = {f"y_lag{k}": F.lag(target, int(k)).over(w) for k in lags}
    framed = complete.select(*keys, "obs_date", F.col(target).alias("label"), *features,
                             *[v.alias(k) for k, v in cols.items()], roll_mean.alias(f"y_roll{roll}"))
    out_cols = list(features) + list(cols) + [f"y_roll{roll}"]
    if limit is not None:
        framed = framed.withColumns({f"flag_lag{k}": breach(f"y_lag{k}", limit) for k in lags})
        out_cols += [f"flag_lag{k}" for k in lags]
    return complete_rows(framed, out_cols).select(*keys, "obs_date", "label", *out_cols)


def breach_states(clean: DataFrame, limit: float = BREACH_LIMIT_N, target: str = TARGET,
                  keys=("plant_id",)) -> DataFrame:
    """compliant, onset (breach after a compliant or no previous row) or ongoing breach."""
    w = by_day(keys)
    now = breach(target, limit)
    prev = F.lag(now, 1).over(w)
    state = (F.when(now == 0, F.lit("compliant")).when(prev == 1, F.lit("ongoing"))
             .when(now == 1, F.lit("onset")))
    return clean.select(*keys, "obs_date", now.alias("breach"), state.alias("state"),
                        (prev == 0).alias("prev_compliant"))


def sequence_arrays(nowcast: DataFrame, lags: int = DENSE_LAGS, keys=("plant_id",)) -> DataFrame:
    """``seq[i] = [y_lag(i+1), x_lag(i+1)]``, newest step first."""
    seq = F.array(*[F.array(F.col(f"y_lag{k}"), F.col(f"x_lag{k}")) for k in range(1, lags + 1)])
    return nowcast.select(*keys, "obs_date", "label", seq.alias("seq"))


def standardize_all_rows(df: DataFrame, cols, keys=("plant_id",)) -> DataFrame:
    """Z-scores per plant with the mean and population SD over all of its rows (SD 0 -> 1)."""
    g = Window.partitionBy(*keys)
    out = {}
    for c in cols:
        sd = F.stddev_pop(c).over(g)
        out[c] = (F.col(c) - F.avg(c).over(g)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return df.withColumns(out)


def gap_filled_frame(series: DataFrame, target: str = TARGET, paired: str = PAIRED,
                     lags: int = DENSE_LAGS, keys=("plant_id",)) -> DataFrame:
    """Nowcast frame on the daily gap-filled series, scaled over all days before lagging.

    ``series`` has one row per calendar day, so lags are calendar days here.
    """
    scaled = standardize_all_rows(series, list(INFLUENTS) + [target], keys)
    framed = nowcast_frame(scaled, target, paired, lags, keys, extra=("is_measured",))
    return framed
