"""Profiling jobs against their DuckDB reference SQL."""

import numpy as np
import pytest
from plantlens.plans import profiling
from plantlens.plans import profiling_sql as sql
from tests.compare import assert_matches


@pytest.mark.parametrize("module, job, query, keys", [
    (profiling, "sampling_profile", sql.SAMPLING_PROFILE_SQL, ["plant_id"]),
    (profiling, "coverage_audit", sql.COVERAGE_AUDIT_SQL, ["plant_id"]),
    (profiling, "describe_columns", sql.DESCRIBE_COLUMNS_SQL, ["plant_id", "measure"]),
    (profiling, "overall_removal", sql.OVERALL_REMOVAL_SQL, ["plant_id", "parameter"]),
    (profiling, "attenuation", sql.ATTENUATION_SQL, ["plant_id", "parameter"]),
    (profiling, "monthly_profile", sql.MONTHLY_PROFILE_SQL, ["plant_id", "month"]),
    (profiling, "seasonal_contrast", sql.SEASONAL_CONTRAST_SQL, ["plant_id", "parameter", "season"]),
    (profiling, "seasonal_by_year", sql.SEASONAL_BY_YEAR_SQL, ["plant_id", "year"]),
    (profiling, "target_correlations", sql.TARGET_CORRELATIONS_SQL, ["plant_id", "driver"]),
    (profiling, "calendar_features", sql.CALENDAR_FEATURES_SQL, ["plant_id", "obs_date"]),
])
def test_job_matches_reference(spark, duck, base, module, job, query, keys):
    assert_matches(getattr(module, job)(spark, base), duck, query, keys, rel=1e-9, abs_tol=1e-8)
