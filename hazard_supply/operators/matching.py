"""Joins that leave rows without a partner where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 18  # of 64 bits each


def split_by_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may have a partner in ``keys`` and those that have none.

    Every key sets one bit of a map, and each task gets that map.  It has a fixed
    size, so with very many keys more rows without a partner land in the first
    part, but none with a partner in the second.  Nulls match nulls.  Joining only
    the first part saves a shuffle of all others.
    """

    def place(frame: DataFrame) -> Column:
        return F.pmod(F.xxhash64(*[frame[c].cast(keys.schema[c].dataType) for c in on]), F.lit(_WORDS * 64))

    bits = (keys.select(place(keys).alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(_place % 64 AS int)))").alias("_bits")))
    marked = rows.join(F.broadcast(bits), F.shiftright(place(rows), 6) == bits["_word"], "left")
    hit = F.coalesce(F.getbit("_bits", (place(rows) % 64).cast("int")) == 1, F.lit(False))
    return marked.where(hit).drop("_word", "_bits"), marked.where(~hit).drop("_word", "_bits")
