"""Readable labels for model feature names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact feature-name labels used in reports and attribution tables.
EXACT_LABELS = {
    "n_in": "Influent N",
    "temperature_in": "Temperature",
    "ph_in": "pH",
    "cod_in": "Influent COD",
    "bod5_in": "Influent BOD5",
    "p_in": "Influent P",
    "tss_in": "Influent TSS",
    "y_roll10": "Rolling mean of effluent N",
    "intercept": "Intercept",
}
# Prefixes of lagged features and the quantity they lag.
LAG_PREFIXES = {"y_lag": "Effluent N", "x_lag": "Influent N"}


def feature_label(c, exact: dict | None = None, prefixes: dict | None = None) -> Column:
    """Exact lookup, then ``<prefix><k>`` as ``<name> (t-k)``, else the name unchanged."""
    exact = EXACT_LABELS if exact is None else exact
    prefixes = LAG_PREFIXES if prefixes is None else prefixes
    name = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for kv in exact.items() for x in kv])
    out = F.try_element_at(lookup, name)
    for prefix, label in prefixes.items():
        k = F.regexp_extract(name, rf"^{prefix}([0-9]+)$", 1)
        out = F.coalesce(out, F.when(k != "", F.concat(F.lit(f"{label} (t-"), k, F.lit(")"))))
    return F.coalesce(out, name)
