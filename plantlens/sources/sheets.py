"""Lab-sheet ingestion: latest load per sheet line, header normalisation, layout check.

A sheet line may be ingested several times: exact duplicates, and re-sends of the same
``(source_file, line_no)`` with a later ``loaded_at`` that may carry corrected values.
The latest load of a line is the valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.settings import RAW_COLUMNS
from plantlens.sources.sinks import workspace_path, write_table
from plantlens.sources.tables import read_table

LINE_KEY = ("source_file", "line_no")

# Unit tokens removed from joined header names.
UNIT_TOKENS = ("(mg/l)_", "(m3/day)_", "_(m3)", "_(m3/dan)", "(C˚)_")

# Normalised header name -> raw table column.
HEADER_COLUMNS = {
    "Date": "raw_date",
    "Q_flow": "q_flow",
    "Temperature_in": "temperature_in",
    "Temperature_(°C)_in": "temperature_in",
    "pH_in": "ph_in",
    "COD_in": "cod_in",
    "COD_out": "cod_out",
    "BOD5_in": "bod5_in",
    "BOD5_out": "bod5_out",
    "N_in": "n_in",
    "N_out": "n_out",
    "P_in": "p_in",
    "P_out": "p_out",
    "TSS_in": "tss_in",
    "TSS_out": "tss_out",
    "Vm_(excess_sludge)": "sludge",
    "Vg_(gas)": "gas",
    "HRT": "hrt",
}

# Column order of the two known sheet layouts: 14 positions, or 17 with sparse columns.
LAYOUT_14 = ("raw_date", "q_flow", "temperature_in", "ph_in", "cod_in", "cod_out", "bod5_in",
             "bod5_out", "n_in", "n_out", "p_in", "p_out", "tss_in", "tss_out")
LAYOUT_17 = LAYOUT_14 + ("sludge", "gas", "hrt")


def latest_loads(lab_rows: DataFrame, key=LINE_KEY, order_col: str = "loaded_at") -> DataFrame:
    """One row per sheet line: the copy with the greatest ``loaded_at``.

    Copies with equal ``loaded_at`` are identical, so exact duplicates collapse too.  The
    rank filter lets Spark insert a partial per-key limit before the shuffle, so repeated
    copies are dropped map-side; the key is a sheet line, which no plant can skew.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return (lab_rows.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def _trim_ws(c):
    return F.regexp_replace(c, r"^(?U)\s+|(?U)\s+$", "")


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Column name for each (source_file, col_pos) from the two header rows.

    A blank top header belongs to the nearest non-blank one on its left; the trimmed
    top text is joined to the trimmed sub-header with ``_``; unit tokens are removed,
    white space becomes ``_``, repeated ``_`` collapse and ``_`` is trimmed at both ends.
    A sub-header of ``Date`` stands alone.
    """
    h = headers.dropDuplicates(["source_file", "col_pos"])
    w = (Window.partitionBy("source_file").orderBy("col_pos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    top = _trim_ws(F.last("top_header", ignorenulls=True).over(w))
    sub = _trim_ws(F.col("sub_header"))
    joined = F.when(sub.isNull(), top).otherwise(F.concat(F.coalesce(top, F.lit("")), F.lit("_"), sub))
    for token in UNIT_TOKENS:
        joined = F.replace(joined, F.lit(token), F.lit(""))
    joined = F.regexp_replace(joined, r"(?U)\s+", "_")
    joined = F.regexp_replace(joined, "_+", "_")
    joined = F.regexp_replace(joined, "^_+|_+$", "")
    name = F.when(F.col("sub_header") == "Date", F.lit("Date")).otherwise(joined)
    return h.select("source_file", "col_pos", name.alias("column_name"))


def layout_check(names: DataFrame) -> DataFrame:
    """Per sheet: its mapped column list and whether it matches a known layout."""
    lookup = F.create_map(*[F.lit(x) for kv in HEADER_COLUMNS.items() for x in kv])
    mapped = names.withColumn("column", F.coalesce(F.try_element_at(lookup, F.col("column_name")),
                                                   F.concat(F.lit("?"), F.col("column_name"))))
    per_sheet = (mapped.groupBy("source_file")
                 .agg(F.array_sort(F.collect_list(F.struct("col_pos", "column"))).alias("_cols"))
                 .withColumn("columns", F.transform("_cols", lambda s: s["column"]))
                 .drop("_cols"))
    known14 = F.array(*[F.lit(c) for c in LAYOUT_14])
    known17 = F.array(*[F.lit(c) for c in LAYOUT_17])
    return per_sheet.select(
        "source_file", F.size("columns").alias("n_columns"), "columns",
        ((F.col("columns") == known14) | (F.col("columns") == known17)).alias("known_layout"))


def ingest_lab_sheets(spark: SparkSession, lab_rows: DataFrame, headers: DataFrame,
                      out_path: str | None = None):
    """Writes the latest load of every sheet line as the raw table, partitioned by plant.

    Returns ``(raw_table, unknown_layouts)``: the written table read back, and the sheets
    whose normalised headers match neither known layout.  Rows of every sheet are kept;
    the layout check is a side output for the labs.
    """
    out_path = out_path or workspace_path(spark, "raw_lab_rows")
    latest = latest_loads(lab_rows.select(*RAW_COLUMNS))
    write_table(latest, out_path, partition_by=["plant_id"])
    raw = spark.read.schema(lab_rows.select(*RAW_COLUMNS).schema).parquet(out_path)
    raw = raw.select(*RAW_COLUMNS)
    unknown = layout_check(normalize_headers(headers)).where(~F.col("known_layout"))
    return raw, unknown


def read_lab_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lab_rows")
