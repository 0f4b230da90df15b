"""Exact money and number parsing. Money is integer paise; floats never hold money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rupee text with at most two decimal places, optional sign.
RUPEE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
# A plain decimal number, as text or as a JSON number rendered to text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer written without decimals.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rupees_to_paise(text) -> Column:
    """Rupee text ('12500.00', '0.29') to exact paise; NULL unless a plain number with <= 2 places."""
    t = _col(text)
    as_decimal = t.try_cast("decimal(20,2)")
    return F.when(t.rlike(RUPEE_PATTERN), (as_decimal * F.lit(100)).try_cast("bigint"))


def json_integer(text) -> Column:
    """A JSON number or numeric text as a bigint, rounded half away from zero.

    Text that is no plain number ('12,345.00', '') gives NULL. The value goes
    through a decimal that holds every decimal place, so it is rounded once:
    '12.5' gives 13 and '12.4999999' gives 12.
    """
    t = F.trim(_col(text))
    rounded = F.round(t.try_cast("decimal(38,18)"), 0)
    return F.when(t.rlike(DECIMAL_PATTERN), rounded.try_cast("bigint"))


def strict_integer(text) -> Column:
    """Integer text ('842') as a bigint; anything else gives NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
