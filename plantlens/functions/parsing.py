"""Parsing of lab-sheet text into dates and numbers, as native Spark expressions.

Sheets are typed by hand: dates use ``.``, ``/`` or ``,`` as separators with optional zero
padding and a stray trailing dot; numbers use a decimal comma or point and may carry
stray dots or spaces at both ends.  Everything that is not a clean day-first date or a
plain decimal number is rejected rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month of one or two digits and a four-digit year, after normalising separators.
DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
# A plain decimal, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_date_text(c) -> Column:
    """Separators ``/`` and ``,`` become ``.``; dots at both ends are removed."""
    return F.btrim(F.translate(_col(c), "/,", ".."), F.lit("."))


def parse_date(c) -> Column:
    """Day-first sheet date as DATE; null for impossible days, short years or words."""
    s = normalized_date_text(c)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "d.M.yyyy"))


def normalized_number_text(c) -> Column:
    """Decimal commas become points; dots and spaces at both ends are removed."""
    return F.btrim(F.replace(_col(c), F.lit(","), F.lit(".")), F.lit(". "))


def parse_number(c, junk: str = "null") -> Column:
    """Sheet number as DOUBLE.

    ``junk="null"`` turns text that is not a plain decimal into null; ``junk="zero"``
    turns it into 0.0 (the reported profile).  Null text stays null either way.
    """
    raw = _col(c)
    s = normalized_number_text(raw)
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    if junk == "zero":
        return F.when(raw.isNotNull(), F.coalesce(value, F.lit(0.0)))
    if junk != "null":
        raise ValueError(f"junk policy must be 'null' or 'zero', not {junk!r}")
    return value
