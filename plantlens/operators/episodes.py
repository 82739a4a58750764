"""Spells of consecutive measurements above a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlens.settings import FLOW


def breach_episodes(clean: DataFrame, limits: dict[str, float], keys=("plant_id",)) -> DataFrame:
    """Longest runs of consecutive days of ``clean`` with a measure above its limit.

    Days without a sample neither end nor lengthen a run.  ``excess_kg`` adds up what was
    discharged above the limit on the sampled days, ``peak_date`` is the first day of the
    highest value, and ``ended`` tells whether a later day is known.  All measures share one
    sort per plant; the days below the limit are only counted.
    """
    keys = list(keys)
    by_day = Window.partitionBy(*keys).orderBy("obs_date")
    last = F.max("obs_date").over(Window.partitionBy(*keys))
    days = clean.select(*keys, "obs_date", FLOW, last.alias("last_date"), *[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.lit(float(limit)).alias("limit"),
                 # The same for all days of a run: the number of days so far that were not above the limit.
                 F.count_if(~F.coalesce(F.col(m) > limit, F.lit(False))).over(by_day).alias("run")).alias(m)
        for m, limit in limits.items()])
    above = days.select(*keys, "obs_date", FLOW, "last_date", F.inline(F.array(*limits))).where(F.col("value") > F.col("limit"))
    return above.groupBy(*keys, "measure", "run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"), F.count("*").alias("n_days"),
        F.max("value").alias("peak"), F.min(F.struct(-F.col("value"), "obs_date"))["obs_date"].alias("peak_date"),
        F.sum((F.col("value") - F.col("limit")) * F.col(FLOW) / 1000).alias("excess_kg"),
        (F.max("obs_date") < F.first("last_date")).alias("ended")).drop("run")
