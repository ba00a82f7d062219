"""Document fingerprints by consistent weighted sampling of word counts.

For each sample, every word draws two gamma values and a uniform one from its
hash.  They put the word's count on a random logarithmic grid and give it a
rank; the word with the lowest rank is the sample.  Two documents agree in a
sample with a probability equal to the generalised Jaccard similarity of their
word counts: the sum of the smaller counts over the sum of the larger ones.

Everything is expressed in Spark's own functions and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOGETHER = 4  # samples computed in one row
_BITS = 21


def _uniform(bits: Column, part: int) -> Column:
    """A number between 0 and 1 from 21 of 64 random bits."""
    return (F.shiftrightunsigned(bits, part * _BITS).bitwiseAND(F.lit((1 << _BITS) - 1)) + F.lit(0.5)) * F.lit(2.0**-_BITS)


def fingerprints(texts: DataFrame, keys: list[str], columns: list[str], samples: int = 64) -> DataFrame:
    """Fingerprint several text columns of each row.

    ``keys`` tell rows apart; rows with equal keys are taken as one text.  Words
    are runs of anything but ASCII white space, and null is the empty text.
    Returns the keys and, for each column, an array of ``samples`` integers under
    the column's name.

    The columns of one row share the random draws.  Input that is already
    partitioned by one of the keys is not shuffled again.
    """
    words = [F.struct(F.lit(i).alias("which"), F.split(F.coalesce(c, F.lit("")), r"[\x20\x09-\x0D]+").alias("words"))
             for i, c in enumerate(columns)]
    counted = (texts.select(*keys, F.inline(F.array(*words)))
               .select(*keys, "which", F.explode("words").alias("word"))
               .select(*keys, "which", F.xxhash64("word").alias("word"))
               .groupBy(*keys, "word").agg(*[F.count_if(F.col("which") == i).alias(f"n{i}") for i in range(len(columns))]))
    logs = [F.when(F.col(f"n{i}") == 1, F.lit(0.0)).otherwise(F.log(F.col(f"n{i}").cast("double"))).alias(f"log{i}")
            for i in range(len(columns))]
    drawn = counted.select(*keys, "word", *logs).select(
        "*", F.explode(F.array(*[F.lit(b) for b in range(samples // _TOGETHER)])).alias("block"))
    bits = drawn.select("*", *[F.xxhash64("word", "block", F.lit(2 * k + j)).alias(f"bits{k}_{j}")
                               for k in range(_TOGETHER) for j in range(2)])
    gammas = bits.select(*keys, "block", *[f"log{i}" for i in range(len(columns))], *[e for k in range(_TOGETHER) for e in (
        (-F.log(_uniform(F.col(f"bits{k}_0"), 0) * _uniform(F.col(f"bits{k}_0"), 1))).alias(f"r{k}"),
        F.log(-F.log(_uniform(F.col(f"bits{k}_1"), 0) * _uniform(F.col(f"bits{k}_1"), 1))).alias(f"c{k}"),
        _uniform(F.col(f"bits{k}_0"), 2).alias(f"b{k}"))])

    def rank(i: int, k: int) -> Column:
        # A null logarithm stands for a word that the column lacks; min() passes over it.
        grid = F.floor(F.col(f"log{i}") / F.col(f"r{k}") + F.col(f"b{k}"))
        return F.col(f"c{k}") - F.col(f"r{k}") * (grid - F.col(f"b{k}") + 1)

    lowest = gammas.groupBy(*keys, "block").agg(*[F.min(rank(i, k)).alias(f"m{i}_{k}")
                                                  for i in range(len(columns)) for k in range(_TOGETHER)])
    # The lowest rank itself tells which word was drawn and at which point of its grid.
    rows = F.struct("block", *[F.array(*[F.hash(f"m{i}_{k}") for k in range(_TOGETHER)]).alias(f"f{i}") for i in range(len(columns))])
    return (lowest.groupBy(*keys).agg(F.sort_array(F.collect_list(rows)).alias("rows"))
            .select(*keys, *[F.flatten(F.col("rows")[f"f{i}"]).alias(c) for i, c in enumerate(columns)]))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples of two fingerprints: their estimated similarity."""
    equal = F.zip_with(one, other, lambda a, b: (a == b).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, e: total + e) / F.size(one)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits for each sample."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
