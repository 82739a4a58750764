"""Shared inputs of the jobs: the latest raw rows and the cleaned daily frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlens.operators.cleaning import clean_measurements
from plantlens.settings import CANONICAL, CleaningProfile
from plantlens.sources.sheets import latest_loads
from plantlens.sources.tables import load_bounds, read_table


def lab_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lab_rows")


def latest_rows(spark: SparkSession, base: str) -> DataFrame:
    """The latest load of every sheet line."""
    return latest_loads(lab_rows(spark, base))


_MATERIALIZED: dict = {}


def _input_stamp(spark: SparkSession, base: str, names) -> tuple:
    """Modification times and sizes of the input tables, read through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        stamp.append((name, fs.getFileStatus(path).getModificationTime(), summary.getLength(),
                      summary.getFileCount()))
    return tuple(stamp)


def compute_clean_daily(spark: SparkSession, base: str, profile: CleaningProfile = CANONICAL) -> DataFrame:
    """The cleaned daily frame computed from the raw table."""
    return clean_measurements(latest_rows(spark, base), load_bounds(spark, base), profile)


def clean_daily(spark: SparkSession, base: str, profile: CleaningProfile = CANONICAL) -> DataFrame:
    """The cleaned daily frame of every plant (13 measures and the annual harmonics).

    The frame is written once per session and version of the input tables under the
    checkpoint folder and read back by every later job, so the raw table is shuffled
    once rather than by each job; the written table also cuts the lineage that a lost
    executor would otherwise replay.
    """
    from plantlens.sources.sinks import workspace_path, write_table
    key = (spark.sparkContext.applicationId, base, profile,
           _input_stamp(spark, base, ("lab_rows", "parameter_limits")))
    path = _MATERIALIZED.get(key)
    if path is None:
        frame = compute_clean_daily(spark, base, profile)
        path = workspace_path(spark, f"clean_daily_{profile.name}")
        write_table(frame, path)
        _MATERIALIZED[key] = path
    return spark.read.parquet(path)


def main_split(spark: SparkSession, base: str, name: str = "main"):
    """The split of ``split_plan`` with the given name."""
    from plantlens.sources.tables import load_splits
    for s in load_splits(spark, base):
        if s.name == name:
            return s
    raise ValueError(f"split_plan has no split named {name!r}")


def nowcast(spark: SparkSession, base: str) -> DataFrame:
    """The same-day nitrogen frame of every plant."""
    from plantlens.operators.frames import nowcast_frame
    return nowcast_frame(clean_daily(spark, base))


def exceedance(spark: SparkSession, base: str) -> DataFrame:
    """The same-day breach frame of every plant."""
    from plantlens.operators.frames import exceedance_frame
    bounds = load_bounds(spark, base)
    return exceedance_frame(clean_daily(spark, base), breach_limit(bounds))


def breach_limit(bounds, measure: str = "n_out") -> float:
    """Discharge limit of ``measure`` from ``parameter_limits``."""
    v = bounds.breach_of(measure)
    if v is None:
        raise ValueError(f"parameter_limits gives no breach limit for {measure}")
    return v


def scaled_nowcast(spark: SparkSession, base: str, split: str = "main") -> DataFrame:
    """Nowcast rows with their role under ``split``, influents z-scored with training
    statistics (embargo and unused rows kept, for the caller to filter)."""
    from plantlens.operators.splits import standardize_by_train, with_role
    from plantlens.settings import INFLUENTS
    from pyspark.sql import functions as F
    framed = with_role(nowcast(spark, base), main_split(spark, base, split))
    z = standardize_by_train(framed, INFLUENTS)
    return z.select(*[F.col(f"z_{c}").alias(c) if c in INFLUENTS else F.col(c)
                      for c in framed.columns])
