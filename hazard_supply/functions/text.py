"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separators U+001C..U+001F, the
# characters a Python-style strip() removes; Spark's trim() only removes spaces.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def strip_text(col: Column) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) at both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def non_blank(col: Column) -> Column:
    """The stripped text, or NULL when it is NULL or blank."""
    stripped = strip_text(col)
    return F.when(F.length(stripped) > 0, stripped)
