"""Plants compared by treatment process and against their design capacity.

The cleaned daily frame says how each plant performs; the plants table says what it is
(process, design flow, start of operation).  Joining the two per plant shows whether a
plant runs above its design flow and how its nitrogen removal and breach rate compare
with the other plants of the same process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from plantlens.plans.inputs import breach_limit, clean_daily
from plantlens.sources.tables import load_bounds, read_table

KEYS = ["plant_id"]


def plant_registry_report(spark: SparkSession, base: str) -> DataFrame:
    """Per plant: its registry entry, measured days, mean flow and its share of the design
    flow, nitrogen removal (ratio of means), the share of days above the nitrogen limit,
    and both figures relative to the mean of the plants of the same process."""
    limit = breach_limit(load_bounds(spark, base))
    plants = read_table(spark, base, "plants").dropDuplicates(["plant_id"]).select(
        *KEYS, "plant_code", F.trim(F.regexp_replace("plant_name", r"\s+", " ")).alias("plant_name"),
        "country_code", F.lower(F.trim("process_type")).alias("process_type"), "design_flow_m3d",
        "commissioned")
    c = clean_daily(spark, base)
    per_plant = c.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_days"), F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"), F.avg("q_flow").alias("mean_q_flow"),
        F.avg("n_in").alias("mean_n_in"), F.avg("n_out").alias("mean_n_out"),
        F.avg((F.col("n_out") > F.lit(limit)).cast("double")).alias("breach_rate"))
    removal = F.when(F.col("mean_n_in") > 0, F.lit(100.0) * (F.lit(1.0) - F.col("mean_n_out") / F.col("mean_n_in")))
    utilization = F.when(F.col("design_flow_m3d") > 0, F.col("mean_q_flow") / F.col("design_flow_m3d"))
    joined = plants.join(per_plant, KEYS).withColumns(
        {"n_removal_pct": removal, "flow_utilization": utilization})
    # One partial aggregate per process joined back, rather than a window per process,
    # so a process that most plants share is not gathered in one task.
    peers = joined.groupBy("process_type").agg(
        F.count(F.lit(1)).alias("process_plants"), F.avg("n_removal_pct").alias("_proc_removal"),
        F.avg("breach_rate").alias("_proc_breach"))
    return joined.join(peers, "process_type").select(
        *KEYS, "plant_code", "plant_name", "country_code", "process_type", "design_flow_m3d",
        "commissioned", "n_days", "first_date", "last_date", "mean_q_flow", "flow_utilization",
        "n_removal_pct", "breach_rate", "process_plants",
        (F.col("n_removal_pct") - F.col("_proc_removal")).alias("removal_vs_process"),
        (F.col("breach_rate") - F.col("_proc_breach")).alias("breach_rate_vs_process"))
