"""Gap filling of irregular daily series on small hand-made series."""

import datetime as dt

from plantlens.operators.gaps import gap_fill


def test_gap_days_take_trailing_mean_of_interpolation(spark):
    d0 = dt.date(2020, 1, 1)
    rows = [(1, d0, 10.0), (1, d0 + dt.timedelta(3), 40.0), (1, d0 + dt.timedelta(5), 20.0),
            (2, d0, 5.0)]
    df = spark.createDataFrame(rows, "plant_id long, obs_date date, v double")
    got = gap_fill(df, ["v"]).orderBy("plant_id", "obs_date").collect()
    assert [r.v for r in got if r.plant_id == 1] == [10.0, 15.0, 20.0, 40.0, 26.0, 20.0]
    assert [r.is_measured for r in got if r.plant_id == 1] == [True, False, False, True, False, True]
    assert [(r.v, r.is_measured) for r in got if r.plant_id == 2] == [(5.0, True)]


def test_window_limits_the_trailing_mean(spark):
    d0 = dt.date(2020, 1, 1)
    rows = [(1, d0, 0.0), (1, d0 + dt.timedelta(4), 40.0)]
    df = spark.createDataFrame(rows, "plant_id long, obs_date date, v double")
    got = [r.v for r in gap_fill(df, ["v"], window=2).orderBy("obs_date").collect()]
    # interpolation 0, 10, 20, 30, 40; a two-day window averages each gap day with the day before
    assert got == [0.0, 5.0, 15.0, 25.0, 40.0]
