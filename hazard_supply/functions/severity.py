"""Severity ranks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of each recognised severity text, matched exactly (case-sensitive);
# any other text ranks 0.
SEVERITY_RANKS = {"Unknown": 0, "Minor": 1, "Moderate": 2, "Severe": 3, "Extreme": 4}


def severity_rank(col: Column) -> Column:
    """Integer rank of a severity text; 0 for unrecognised text."""
    pairs = []
    for text, rank in SEVERITY_RANKS.items():
        pairs += [F.lit(text), F.lit(rank)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(0)).cast("int")
