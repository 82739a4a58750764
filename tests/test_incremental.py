"""Batches merged one by one into the raw table and the cleaned daily table."""

import datetime

import pytest

from plantlens.settings import CONCENTRATIONS, MEASURES, RAW_COLUMNS
from plantlens.sources.sinks import workspace_path
from plantlens.sources.tables import SCHEMAS, load_bounds
from plantlens.streaming import ingest, upsert


@pytest.fixture
def tables(spark):
    root = workspace_path(spark, "incremental_test")
    return [f"{root}/{name}" for name in ("raw", "daily", "log")]


def _rows(spark, *lines):
    """Made-up sheet lines ``(line_no, day of loading, raw_date, n_out)`` of plant 7, otherwise plausible."""
    out = []
    for line_no, loaded, raw_date, n_out in lines:
        row = dict.fromkeys(RAW_COLUMNS) | dict.fromkeys(MEASURES, "20") | dict.fromkeys(CONCENTRATIONS, "5")
        row |= {"source_file": "a.csv", "line_no": line_no, "plant_id": 7, "raw_date": raw_date, "n_out": n_out,
                "q_flow": "20000", "loaded_at": datetime.datetime(2020, 1, loaded)}
        out.append(tuple(row[f] for f in SCHEMAS["lab_rows"].names))
    return spark.createDataFrame(out, SCHEMAS["lab_rows"])


def _days(spark, daily):
    return {(r.plant_id, r.obs_date.day): r.n_out for r in upsert.read_daily(spark, daily).collect()}


def test_emptied_plant_leaves_the_table(spark, tiny_base, tables):
    bounds = load_bounds(spark, tiny_base)
    upsert.upsert_batch(spark, _rows(spark, (3, 1, "1.6.2019", "4")), *tables, bounds, 0)
    assert _days(spark, tables[1]) == {(7, 1): 4.0}
    assert upsert.read_daily(spark, tables[1]).schema["plant_id"].dataType.simpleString() == "bigint"
    upsert.upsert_batch(spark, _rows(spark, (3, 2, "1.6.2019", "n/a")), *tables, bounds, 1)
    assert _days(spark, tables[1]) == {}
    assert upsert.last_merged_load(spark, tables[2]) == datetime.datetime(2020, 1, 2)


def test_interrupted_batch_moves_a_corrected_date(spark, tiny_base, tables):
    bounds = load_bounds(spark, tiny_base)
    upsert.upsert_batch(spark, _rows(spark, (3, 1, "1.6.2019", "4"), (4, 1, "2.6.2019", "6")), *tables, bounds, 0)
    batch = _rows(spark, (3, 2, "2.6.2019", "8"))
    ingest.write_batch(batch, tables[0], 1)  # stopped before the daily table was written
    for _ in range(2):
        upsert.upsert_batch(spark, batch, *tables, bounds, 1)
        assert _days(spark, tables[1]) == {(7, 2): 7.0}


def test_older_copy_arriving_later_changes_nothing(spark, tiny_base, tables):
    bounds = load_bounds(spark, tiny_base)
    upsert.upsert_batch(spark, _rows(spark, (3, 9, "1.6.2019", "4")), *tables, bounds, 0)
    upsert.upsert_batch(spark, _rows(spark, (3, 2, "5.6.2019", "8")), *tables, bounds, 1)
    assert _days(spark, tables[1]) == {(7, 1): 4.0}
    assert [r.n_out for r in ingest.read_raw(spark, tables[0]).collect()] == ["4"]
