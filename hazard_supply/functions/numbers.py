"""Numeric parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazard_supply.functions.text import strip_text

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_long(text: Column) -> Column:
    """64-bit integer from text with optional surrounding white space and sign.

    NULL when the form is wrong or the value does not fit 64 bits.
    """
    core = strip_text(text)
    return F.when(core.rlike(INTEGER_TEXT), core.try_cast("long"))


def parse_finite_double(text: Column) -> Column:
    """Finite double from a decimal number with optional sign, fraction and exponent.

    ``nan``, ``inf`` and values overflowing to infinity give NULL.
    """
    core = strip_text(text)
    value = F.when(core.rlike(DECIMAL_TEXT), core.try_cast("double"))
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")), value)


def round_half_away(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals by scaling first.

    ``round(x * 10^n) / 10^n`` in double precision, halves away from zero.
    Rounding the decimal expansion instead (``round(x, n)``) differs on
    values such as 23/40 = 0.575 (0.57 here, 0.58 there).
    """
    scale = float(10 ** places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)
