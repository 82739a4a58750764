"""The cleaning rules on rows made for the test."""

import datetime as dt

from plantlens.operators.cleaning import clean_measurements
from plantlens.settings import MEASURES, Bounds


def test_each_text_is_parsed_once_for_all_rules(spark):
    good = {m: "7,5" for m in MEASURES} | {"q_flow": "2000"}
    days = [("1.2.2015", good), ("1.2.2015", good | {"n_out": "8.5"}), ("2.2.2015", good | {"n_out": None}),
            ("3.2.2015", good | {"n_out": "0"}), ("4.2.2015", good | {"n_out": "n/a"}), (None, good)]
    rows = spark.createDataFrame([(1, day, *[cells[m] for m in MEASURES]) for day, cells in days],
                                 "plant_id long, raw_date string, " + ", ".join(f"{m} string" for m in MEASURES))
    clean = clean_measurements(rows, Bounds(lower={"q_flow": 1000.0}, upper={"q_flow": 30000.0, "cod_out": 100.0}))
    assert [(r.obs_date, r.n_out, r.cod_out) for r in clean.collect()] == [(dt.date(2015, 2, 1), 8.0, 7.5)]
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("RLIKE") == len(MEASURES) + 1
