"""Treatment-performance expressions: removal, loads, breaches, guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def removal_efficiency(cin, cout) -> Column:
    """Per-row removal 100*(1 - out/in); null when the influent is zero or null."""
    return F.lit(100.0) * (F.lit(1.0) - F.try_divide(_col(cout), _col(cin)))


def mass_load(conc, flow) -> Column:
    """Load in kg/day from a concentration in mg/l and a flow in m3/day."""
    return _col(conc) * _col(flow) / F.lit(1000.0)


def exceedance_flag(c, limit: float) -> Column:
    """1 when strictly above the limit, 0 otherwise, null when the value is null."""
    return (_col(c) > F.lit(float(limit))).cast("int")


def mask_invalid(c, lo: float, hi: float) -> Column:
    """Nulls values outside the open range (lo, hi), infinities and NaN included."""
    v = _col(c)
    ok = (v > F.lit(lo)) & (v < F.lit(hi)) & ~F.isnan(v)
    return F.when(ok, v)


def safe_corr(x, y) -> Column:
    """Pearson correlation as an aggregate; null when either SD is zero (never an error)."""
    x, y = _col(x), _col(y)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def safe_ratio(num, den) -> Column:
    """num/den, null on a zero or null denominator."""
    return F.try_divide(_col(num), _col(den))
