"""Declared schemas and readers for the lab tables.

Tables are Parquet folders or files named ``<base>/<name>.parquet``.  They are always
read with a declared schema so that a drifting writer fails loudly instead of silently
changing types, and so that Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.settings import RAW_MEASURES, Bounds, Split

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

SCHEMAS = {
    "lab_rows": T.StructType(
        [T.StructField("source_file", _S), T.StructField("line_no", _I),
         T.StructField("plant_id", _L), T.StructField("loaded_at", T.TimestampType()),
         T.StructField("raw_date", _S)]
        + [T.StructField(m, _S) for m in RAW_MEASURES]
        + [T.StructField("remark", _S)]
    ),
    "sheet_headers": T.StructType([
        T.StructField("source_file", _S), T.StructField("col_pos", _I),
        T.StructField("top_header", _S), T.StructField("sub_header", _S),
    ]),
    "parameter_limits": T.StructType([
        T.StructField("measure", _S), T.StructField("lower_open", _D),
        T.StructField("upper_open", _D), T.StructField("breach_limit", _D),
        T.StructField("unit", _S),
    ]),
    "split_plan": T.StructType([
        T.StructField("split_name", _S), T.StructField("train_end", T.DateType()),
        T.StructField("test_start", T.DateType()), T.StructField("test_end", T.DateType()),
    ]),
    "feature_sets": T.StructType([
        T.StructField("set_name", _S), T.StructField("position", _I), T.StructField("feature", _S),
    ]),
    "plants": T.StructType([
        T.StructField("plant_id", _L), T.StructField("plant_code", _S),
        T.StructField("plant_name", _S), T.StructField("country_code", _S),
        T.StructField("process_type", _S), T.StructField("design_flow_m3d", _D),
        T.StructField("commissioned", T.DateType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def load_bounds(spark: SparkSession, base: str) -> Bounds:
    """Plausibility bounds and breach limits from ``parameter_limits`` (a fixed, tiny table).

    The values become literals in filter expressions, so Catalyst folds them and pushes
    them down instead of joining every raw row against the table.
    """
    df = read_table(spark, base, "parameter_limits").where(F.col("measure").isin(SCHEMAS["lab_rows"].names))
    lower, upper, breach = {}, {}, {}
    for r in df.dropDuplicates(["measure"]).collect():
        for target, value in ((lower, r.lower_open), (upper, r.upper_open), (breach, r.breach_limit)):
            if value is not None and value == value:
                target[r.measure] = float(value)
    return Bounds(lower=lower, upper=upper, breach=breach)


def load_splits(spark: SparkSession, base: str) -> list[Split]:
    """The chronological splits of ``split_plan`` (a fixed, tiny table), sorted by name."""
    df = read_table(spark, base, "split_plan").dropDuplicates(["split_name"])
    return sorted((Split(r.split_name, r.train_end, r.test_start, r.test_end) for r in df.collect()),
                  key=lambda s: s.name)


def split_table(spark: SparkSession, base: str) -> DataFrame:
    """``split_plan`` as a DataFrame with one row per split name."""
    return read_table(spark, base, "split_plan").dropDuplicates(["split_name"])


def plant_ids(df: DataFrame) -> DataFrame:
    return df.select("plant_id").distinct().where(F.col("plant_id").isNotNull())
