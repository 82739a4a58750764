"""Incremental maintenance of the cleaned daily table as new raw rows are loaded.

Each batch of newly loaded rows is added to the raw table, then only the (plant, day)
cells it touches are cleaned again: the days of every copy ever loaded of the batch's
sheet lines, so also the days that a corrected line used to fall on.  The batch writes
those cells, each with its new values or marked as gone when no row survives cleaning,
and reading the daily table takes the last word on each cell.

Raw copies are never deleted and no batch rewrites another's cells.  So a batch that
stopped anywhere can simply run again: it finds the same days and writes the same cells.
Batches run one after another, with growing numbers.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.functions.parsing import parse_date
from plantlens.operators.cleaning import clean_measurements
from plantlens.settings import MEASURES, RAW_COLUMNS, Bounds
from plantlens.sources.sheets import LINE_KEY, latest_loads
from plantlens.sources.sinks import workspace_path
from plantlens.sources.tables import SCHEMAS
from plantlens.streaming.ingest import read_batches, write_batch

CELL = ["plant_id", "obs_date"]
VALUES = [*MEASURES, "sin_year", "cos_year"]
DAILY_SCHEMA = T.StructType([T.StructField("plant_id", T.LongType()), T.StructField("obs_date", T.DateType()),
                             *(T.StructField(c, T.DoubleType()) for c in VALUES), T.StructField("measured", T.BooleanType())])
LOG_SCHEMA = T.StructType([T.StructField("last_loaded_at", T.TimestampType()), T.StructField("rows", T.LongType())])


def upsert_batch(spark: SparkSession, batch: DataFrame, raw_table: str, daily_table: str, log: str,
                 bounds: Bounds, batch_id: int) -> None:
    """Merges one batch of loaded rows into the raw table and the cleaned daily table."""
    write_batch(batch.select(*RAW_COLUMNS), raw_table, batch_id)
    loads = read_batches(spark, raw_table, SCHEMAS["lab_rows"]).withColumn("obs_date", parse_date("raw_date"))
    own = loads.where(F.col("batch_id") == batch_id)

    path = workspace_path(spark, "touched_days")
    (loads.join(own.select(*LINE_KEY).distinct(), list(LINE_KEY), "left_semi")
     .where(F.col("obs_date").isNotNull()).select(*CELL).distinct().write.parquet(path))
    touched = spark.read.parquet(path)

    # Every copy of the lines that ever stood on a touched day, to tell which copy counts now.
    lines = loads.join(touched, CELL, "left_semi").select(*LINE_KEY).distinct()
    current = latest_loads(loads.drop("obs_date").join(lines, list(LINE_KEY), "left_semi"))
    fresh = clean_measurements(current, bounds).withColumn("measured", F.lit(True))
    cells = touched.join(fresh, CELL, "left").withColumn("measured", F.coalesce("measured", F.lit(False)))
    write_batch(cells.select(*DAILY_SCHEMA.names), daily_table, batch_id)
    write_batch(own.agg(F.max("loaded_at").alias("last_loaded_at"), F.count("*").alias("rows")), log, batch_id)


def read_daily(spark: SparkSession, daily_table: str) -> DataFrame:
    """The cleaned daily table as of its last batch."""
    cells = read_batches(spark, daily_table, DAILY_SCHEMA)
    last = cells.groupBy(*CELL).agg(F.max_by(F.struct("measured", *VALUES), "batch_id").alias("last"))
    return last.where("last.measured").select(*CELL, *(f"last.{c}" for c in VALUES))


def last_merged_load(spark: SparkSession, log: str) -> datetime.datetime | None:
    """The greatest load time among the batches merged so far."""
    return read_batches(spark, log, LOG_SCHEMA).agg(F.max("last_loaded_at")).first()[0]
