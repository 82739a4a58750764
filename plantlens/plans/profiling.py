"""Profiling jobs on the cleaned daily frame: sampling, coverage, statistics, seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.functions.calendar import calendar_parts
from plantlens.functions.chemistry import mass_load, removal_efficiency
from plantlens.operators import profile
from plantlens.operators.cleaning import operational_daily
from plantlens.operators.gaps import gap_fill
from plantlens.plans.inputs import clean_daily, latest_rows
from plantlens.settings import EFFLUENTS
from plantlens.sources.sinks import workspace_path, write_csv
from plantlens.sources.tables import load_bounds


def sampling_profile(spark: SparkSession, base: str) -> DataFrame:
    """How irregularly each plant is sampled: gaps between measurements and the span."""
    return profile.sampling_profile(clean_daily(spark, base))


def coverage_audit(spark: SparkSession, base: str) -> DataFrame:
    """Measured against calendar days, i.e. how much a gap-filled series would invent."""
    return profile.coverage_audit(clean_daily(spark, base))


def describe_columns(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of each measure per plant, also written as a CSV folder."""
    out = profile.describe_columns(clean_daily(spark, base))
    path = workspace_path(spark, "describe_columns")
    write_csv(out, path)
    return out


def overall_removal(spark: SparkSession, base: str) -> DataFrame:
    """Removal per plant and parameter as a ratio of means over the whole record."""
    return profile.overall_removal(clean_daily(spark, base))


def attenuation(spark: SparkSession, base: str) -> DataFrame:
    """How much each plant damps influent variability."""
    return profile.attenuation(clean_daily(spark, base))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise correlations of influents, previous and rolling effluent N and effluent N."""
    return profile.correlation_matrix(clean_daily(spark, base))


def target_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of effluent N with each driver and the annual sine."""
    return profile.target_correlations(clean_daily(spark, base))


def monthly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Means and nitrogen removal by month of year."""
    return profile.monthly_profile(clean_daily(spark, base))


def seasonal_contrast(spark: SparkSession, base: str) -> DataFrame:
    """Summer (June-August) against the rest: removal, means and breach rates."""
    return profile.seasonal_contrast(clean_daily(spark, base), load_bounds(spark, base))


def seasonal_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Summer against the rest for each year, and the number of worse summers."""
    return profile.seasonal_by_year(clean_daily(spark, base))


def mann_whitney_summer(spark: SparkSession, base: str) -> DataFrame:
    """Rank-sum test of per-row removal, summer against the rest."""
    return profile.mann_whitney_summer(clean_daily(spark, base))


def density_profile(spark: SparkSession, base: str) -> DataFrame:
    """Kernel densities of the effluent measures on a 100-point grid (violin plots)."""
    return profile.density_profile(clean_daily(spark, base), list(EFFLUENTS))


def operational_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Loads, influent ratios and operational indicators per plant-day."""
    d = operational_daily(latest_rows(spark, base), load_bounds(spark, base))
    load_bod = mass_load("bod5_in", "q_flow")
    return d.select(
        "plant_id", "obs_date",
        mass_load("n_in", "q_flow").alias("load_in_n"),
        mass_load("n_out", "q_flow").alias("load_out_n"),
        F.try_divide("cod_in", "bod5_in").alias("cod_bod"),
        F.try_divide("cod_in", "n_in").alias("cod_n"),
        F.try_divide("cod_in", "p_in").alias("cod_p"),
        F.try_divide("bod5_in", "tss_in").alias("bod_tss"),
        F.try_divide(load_bod, F.col("sludge")).alias("bod_load_per_sludge"),
        "hrt")


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts, annual harmonics and nitrogen removal of each plant-day."""
    c = calendar_parts(clean_daily(spark, base))
    return c.select("plant_id", "obs_date", F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("day_of_year").cast("int"), F.col("weekday").cast("int"), "is_summer",
                    "sin_year", "cos_year", removal_efficiency("n_in", "n_out").alias("removal_n"))


def gap_filled_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily calendar series with unsampled days reconstructed and tagged."""
    return gap_fill(clean_daily(spark, base), ["n_out", "n_in", "cod_out", "temperature_in"])
