"""Calendar re-indexing and gap filling of irregular daily series.

The daily frame of one plant is bounded by the calendar (a century is about 36,500
rows), so all windows here are partitioned by plant and ordered by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_reindex(df: DataFrame, keys=("plant_id",), date_col: str = "obs_date") -> DataFrame:
    """One row per calendar day from each plant's first to last measurement.

    Unsampled days carry nulls; ``is_measured`` tells the two apart.
    """
    span = df.groupBy(*keys).agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    days = span.select(*keys, F.explode(F.sequence("_first", "_last")).alias(date_col))
    measured = df.withColumn("is_measured", F.lit(True))
    out = days.join(measured, [*keys, date_col], "left")
    return out.withColumn("is_measured", F.coalesce("is_measured", F.lit(False)))


def time_interpolate(df: DataFrame, cols, keys=("plant_id",), date_col: str = "obs_date",
                     measured: str | None = None) -> DataFrame:
    """Linear interpolation in elapsed days between the surrounding measured values.

    The previous and next measured value and day come from ``last`` with ``ignorenulls``
    over running frames in ascending and descending day order; days before the first or
    after the last measurement keep the nearest value.  When ``measured`` names a flag
    column that is true exactly on the rows where every column is present, the days
    are looked up once for all columns.
    """
    before = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    # The next measured value is a running frame over the reversed order: Spark evaluates
    # running frames in one pass, whereas an unbounded-following frame is quadratic.
    after = Window.partitionBy(*keys).orderBy(F.col(date_col).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    shared = {}
    if measured is not None:
        d = F.when(F.col(measured), F.col(date_col))
        shared = {"_d0": F.last(d, True).over(before), "_d1": F.last(d, True).over(after)}
        df = df.withColumns(shared)
    out = {}
    for c in cols:
        if measured is not None:
            d0, d1 = F.col("_d0"), F.col("_d1")
        else:
            d = F.when(F.col(c).isNotNull(), F.col(date_col))
            d0, d1 = F.last(d, True).over(before), F.last(d, True).over(after)
        v = F.col(c) if measured is None else F.when(F.col(measured), F.col(c))
        v0, v1 = F.last(v, True).over(before), F.last(v, True).over(after)
        span = F.datediff(d1, d0)
        frac = F.try_divide(F.datediff(F.col(date_col), d0).cast("double"), span)
        interp = F.when(F.col(c).isNotNull(), F.col(c)).when(
            d0.isNull(), v1).when(d1.isNull(), v0).when(span == 0, v0).otherwise(v0 + (v1 - v0) * frac)
        out[c] = interp
    out = df.withColumns(out)
    return out.drop(*shared) if shared else out


def gap_fill(df: DataFrame, cols, window: int = 50, keys=("plant_id",), date_col: str = "obs_date") -> DataFrame:
    """Daily series where a gap day takes the trailing ``window``-day mean of the
    interpolated series (current day included); measured days keep their values.

    The trailing mean is a difference of running sums and counts ``window`` rows apart
    (one row per calendar day), which Spark evaluates in a single pass instead of
    re-aggregating every frame.
    """
    source = df.select(*keys, date_col, *cols)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    daily = calendar_reindex(source.withColumn("_complete", complete), keys, date_col)
    daily = daily.withColumn("_complete", F.coalesce("_complete", F.lit(False)))
    interp = time_interpolate(daily.withColumns({f"_i_{c}": F.col(c) for c in cols}),
                              [f"_i_{c}" for c in cols], keys, date_col, measured="_complete")
    w = Window.partitionBy(*keys).orderBy(date_col)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    sums = {}
    for c in cols:
        sums[f"_s_{c}"] = F.sum(f"_i_{c}").over(running)
        sums[f"_n_{c}"] = F.count(f"_i_{c}").over(running)
    interp = interp.withColumns(sums)
    filled = {}
    for c in cols:
        s = F.col(f"_s_{c}") - F.coalesce(F.lag(f"_s_{c}", window).over(w), F.lit(0.0))
        n = F.col(f"_n_{c}") - F.coalesce(F.lag(f"_n_{c}", window).over(w), F.lit(0))
        filled[c] = F.when(F.col("is_measured"), F.col(c)).otherwise(F.try_divide(s, n))
    return interp.withColumns(filled).select(*keys, date_col, "is_measured", *cols)
