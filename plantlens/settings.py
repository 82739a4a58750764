"""Column families and study defaults shared by every module.

The measure names are the snake-case column names of the raw lab table.  The defaults
mirror the published study: strict plausibility bounds come from the
``parameter_limits`` table, the rest are the fixed choices of the analyses.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Influent measures in sheet order: temperature, pH and five concentrations.
INFLUENTS = ("temperature_in", "ph_in", "cod_in", "bod5_in", "n_in", "p_in", "tss_in")
# Effluent concentrations, the five parameters that have an in/out pair.
EFFLUENTS = ("cod_out", "bod5_out", "n_out", "p_out", "tss_out")
FLOW = "q_flow"
# Sparse operational columns: excess sludge, biogas and hydraulic retention time.
SPARSE = ("sludge", "gas", "hrt")
# The 13 measures of the cleaned daily frame.
MEASURES = INFLUENTS + EFFLUENTS + (FLOW,)
# Every measure column of the raw table, in table order.
RAW_MEASURES = (FLOW,) + INFLUENTS + EFFLUENTS + SPARSE
# The 12 concentrations checked for completeness and for exact zeros.
CONCENTRATIONS = INFLUENTS + EFFLUENTS
# The parameters with an influent and an effluent column.
PARAMETERS = ("cod", "bod5", "n", "p", "tss")
# Effluent measures whose plausibility caps apply in the canonical cleaning.
CAPPED_EFFLUENTS = ("cod_out", "bod5_out")

KEYS = ("plant_id",)
SUMMER_MONTHS = (6, 7, 8)
DENSE_LAGS = 10
SPARSE_LAGS = (1, 2, 3, 5, 7, 10)
HORIZONS = (1, 2, 3, 5, 7, 10)
BREACH_LIMIT_N = 15.0
# No plant was sampled before this day; earlier dates such as 1.1.1900 are placeholders.
FIRST_DAY = _dt.date(2014, 1, 1)

RAW_COLUMNS = (
    "source_file", "line_no", "plant_id", "loaded_at", "raw_date",
) + RAW_MEASURES + ("remark",)


@dataclass(frozen=True)
class Split:
    """A chronological split: train before ``train_end``, test within the closed range."""

    name: str
    train_end: _dt.date
    test_start: _dt.date
    test_end: _dt.date


MAIN_SPLIT = Split("main", _dt.date(2019, 2, 1), _dt.date(2019, 4, 15), _dt.date(2020, 3, 11))


@dataclass(frozen=True)
class Bounds:
    """Open plausibility bounds and discharge limits by measure (None = no bound)."""

    lower: dict = field(default_factory=dict)
    upper: dict = field(default_factory=dict)
    breach: dict = field(default_factory=dict)

    def lower_of(self, measure):
        return self.lower.get(measure)

    def upper_of(self, measure):
        return self.upper.get(measure)

    def breach_of(self, measure):
        return self.breach.get(measure)


@dataclass(frozen=True)
class CleaningProfile:
    """How raw text becomes the cleaned frame.

    ``junk`` is ``"null"`` or ``"zero"``: what unparseable text becomes.  ``raw_required``
    checks completeness on the raw text before parsing (the reported profile);
    otherwise completeness is checked on the parsed values of ``required``.  The zero rule
    concerns the concentrations among ``required``.
    """

    name: str
    required: tuple = CONCENTRATIONS + (FLOW,)
    raw_required: bool = False
    junk: str = "null"
    flow_range: bool = True
    zero_rule: bool = True
    capped_effluents: tuple = CAPPED_EFFLUENTS
    daily_mean: bool = True


CANONICAL = CleaningProfile("canonical")
SINGLE_TARGET = {t: CleaningProfile(f"single_target_{t}", required=INFLUENTS + (t,), flow_range=False,
                                    capped_effluents=(t,)) for t in EFFLUENTS}
REPORTED = CleaningProfile("reported", required=CONCENTRATIONS, raw_required=True, junk="zero")
OPERATIONAL = CleaningProfile("operational", required=(), zero_rule=False)
PROFILES = {p.name: p for p in (CANONICAL, REPORTED, OPERATIONAL)}
