"""Calendar parts and annual harmonics of an observation date."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.settings import SUMMER_MONTHS

TWO_PI_OVER_YEAR = 2.0 * math.pi / 365.25


def annual_harmonics(date_col: str = "obs_date") -> dict[str, Column]:
    """Sine and cosine of 2*pi*dayofyear/365.25."""
    angle = F.dayofyear(date_col) * F.lit(TWO_PI_OVER_YEAR)
    return {"sin_year": F.sin(angle), "cos_year": F.cos(angle)}


def calendar_parts(df: DataFrame, date_col: str = "obs_date", months=SUMMER_MONTHS) -> DataFrame:
    """Adds year, month, day_of_year, weekday (Monday 0) and is_summer."""
    return df.withColumns({
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day_of_year": F.dayofyear(date_col),
        "weekday": F.weekday(date_col),
        "is_summer": F.month(date_col).isin(list(months)),
    })
