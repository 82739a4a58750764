"""The plant registry report against its DuckDB reference SQL."""

from plantlens.plans import registry
from plantlens.plans.registry_sql import PLANT_REGISTRY_REPORT_SQL
from tests.compare import assert_matches


def test_registry_report_matches_reference(spark, duck, base):
    assert_matches(registry.plant_registry_report(spark, base), duck, PLANT_REGISTRY_REPORT_SQL,
                   ["plant_id"], rel=1e-9, abs_tol=1e-8)
