"""Column expressions: parsing raw sheet text, calendar parts, removal, loads, labels."""

from plantlens.functions.parsing import parse_date, parse_number, DATE_PATTERN, NUMBER_PATTERN
from plantlens.functions.calendar import calendar_parts, annual_harmonics
from plantlens.functions.chemistry import removal_efficiency, mass_load, exceedance_flag, mask_invalid, safe_corr
from plantlens.functions.labels import feature_label

__all__ = [
    "parse_date", "parse_number", "DATE_PATTERN", "NUMBER_PATTERN", "calendar_parts",
    "annual_harmonics", "removal_efficiency", "mass_load", "exceedance_flag", "mask_invalid",
    "safe_corr", "feature_label",
]
