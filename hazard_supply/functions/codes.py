"""County codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIVE_DIGITS = r"^[0-9]{5}\z"
SAME_CODE = r"^0?[0-9]{5}\z"


def is_county_fips(col: Column) -> Column:
    """True when the text is exactly five ASCII digits (no padding)."""
    return F.coalesce(col.rlike(FIVE_DIGITS), F.lit(False))


def county_from_same(col: Column) -> Column:
    """Five-digit county code of a SAME code, or NULL when it is malformed.

    Six digits led by '0' lose the zero; five digits are kept; anything else
    (other lengths, padding, non-ASCII digits) is rejected.  Statewide codes
    such as ``040000`` map to ``40000`` and are not expanded.
    """
    return F.when(col.rlike(SAME_CODE), F.substring(col, -5, 5))
