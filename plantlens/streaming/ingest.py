"""Streaming upsert of lab rows into the latest-load-per-line raw table.

Loaders drop Parquet files of lab rows into a landing folder.  A Structured Streaming
query reads the folder with the declared raw schema and writes every micro-batch to a
folder of its own in the raw table.  Reading the table merges the batches: each sheet
line shows its copy with the greatest ``loaded_at``, whatever order the copies arrived
in, so late rows win over older copies and are never dropped for lateness.

A batch costs what its own rows cost, however long a plant's history is.  No batch
rewrites another's rows, so a crash can't lose any, and a replayed batch replaces only
itself.  Batch numbers come from the query's checkpoint: a table and its checkpoint
belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantlens.settings import RAW_COLUMNS
from plantlens.sources.sheets import latest_loads
from plantlens.sources.tables import SCHEMAS


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of raw lab rows, oldest files first."""
    return (spark.readStream.schema(SCHEMAS["lab_rows"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Writes ``rows`` as batch ``batch_id`` of ``table``, in place of an earlier try of it."""
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of every batch of ``table``, with their ``batch_id``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(table)


def start_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Starts the streaming upsert; returns the running query."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*RAW_COLUMNS), table, batch_id)

    writer = (read_landing(spark, landing, files_per_batch).writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_raw(spark: SparkSession, table: str) -> DataFrame:
    """The raw table as of its last batch: one row per sheet line, its latest load."""
    return latest_loads(read_batches(spark, table, SCHEMAS["lab_rows"])).select(*RAW_COLUMNS)
