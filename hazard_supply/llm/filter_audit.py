"""How text filters interact: what each one removes in every order they can be applied in.

The ids that fail a filter are stored, one table per filter.  What a filter
removes after others is then an anti-join of its table with theirs, and what
they had removed already a semi-join.  These tables grow with the corpus while
their compressed files stay small, so the joins are told to sort both sides
rather than to send one whole to every task.  Only the set of earlier filters
matters, not their order, so all orders follow from one small table of counts
by filter and set.  Documents that fail no filter survive every set; of them
only the number is needed.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazard_supply.session import work_dir


def text_failures(docs: DataFrame) -> DataFrame:
    """``row`` (unique), ``doc_id``, ``lang``, and whether each row fails the filters A to E.

    A: under 200 words; B: under half of the words differ; C: over 3 % of the
    characters are capitals A-Z; D: the text holds one of ``#$%&*|``; E: a
    smaller doc_id has the same text.  A null text counts as empty.  A row
    without doc_id passes E and makes no other row fail it; rows that share a
    doc_id and text pass or fail together.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[\x20\x09-\x0D]+"), "")
    read = docs.select("doc_id", "lang", text.alias("text"), words.alias("words"), F.monotonically_increasing_id().alias("row"))
    read = read.select("row", "doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"),
                       (F.size("words") < 200).alias("A"),
                       (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
                       (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text")).alias("C"),
                       F.col("text").rlike("[#$%&*|]").alias("D"))
    read = _stored(read, "rows")
    # The first id of each text is looked up by id, so that many copies of a text are no hot key.
    firsts = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True)).hint("merge")
    return (read.join(firsts, ["doc_id", "digest"], "left")
            .select("row", "doc_id", "lang", "A", "B", "C", "D", (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E")))


def audit_filters(failures: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Counts for each part, order of the filters and step; zeros included.

    ``failures`` has a unique ``row``, ``doc_id``, ``lang`` and a boolean column per
    filter, named by one letter.  A part is a language; null and empty count as
    one.  ``labels`` tells good (``quality`` 1) and toxic (``toxic`` 1) documents by
    ``doc_id``; of repeated labels the highest counts, and rows without one are
    neither.  An empty table gives no rows.

    Returns part, filter_order, step (from 1), kept, removed, redundant,
    unique_fails, good_lost, toxic_lost and shapley: what the step's filter
    removes, summed over all orders.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")).hint("merge")
    rows = failures.select("row", "doc_id", F.coalesce("lang", F.lit("")).alias("part"), *filters)
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
    failed = F.filter(F.array(*[F.when(F.col(name), F.lit(name)) for name in filters]), lambda name: name.isNotNull())
    ids = (rows.where(reduce(Column.__or__, [F.col(name) for name in filters])).join(marks, "doc_id", "left")
           .select("row", "part", "good", "toxic", F.explode(failed).alias("filter")))
    by_filter = _stored(ids, "failures", "filter")

    # A set of filters is a number with one bit for each.
    bit = F.element_at(F.create_map(*[F.lit(x) for i, name in enumerate(filters) for x in (name, 1 << i)]), F.col("filter"))
    sets = F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))
    tried = by_filter.select("*", F.explode(F.filter(sets, lambda s: s.bitwiseAND(bit) == 0)).alias("earlier"))
    gone = by_filter.select("row", F.explode(F.filter(sets, lambda s: s.bitwiseAND(bit) != 0)).alias("earlier")).hint("merge")
    key = ["part", "filter", "earlier"]

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    removed = tried.join(gone, ["row", "earlier"], "left_anti").groupBy(*key).agg(
        F.count(F.lit(1)).alias("removed"), count(F.col("good")).alias("good_lost"), count(F.col("toxic")).alias("toxic_lost"))
    redundant = tried.join(gone, ["row", "earlier"], "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("redundant"))

    steps = [{"filter_order": order, "step": step, "filter": name, "earlier": sum(1 << filters.index(f) for f in order[:step - 1]),
              "others": (1 << len(filters)) - 1 - (1 << filters.index(name))}
             for order in map("".join, permutations(filters)) for step, name in enumerate(order, 1)]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: string, earlier: int, others: int>>")
    orders = parts.select("part", "documents", F.inline(table))
    alone = removed.select("part", "filter", F.col("earlier").alias("others"), F.col("removed").alias("unique_fails"))
    full = orders.join(removed, key, "left").join(redundant, key, "left").join(alone, ["part", "filter", "others"], "left").na.fill(0)
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return full.select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed", "redundant",
        "unique_fails", "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def _stored(table: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write the table to a new shared folder and read it back, so that row numbers stay as they are."""
    path = f"{work_dir(table.sparkSession)}/hazard_supply/filter_audit/{uuid.uuid4().hex}/{name}"
    table.write.partitionBy(*partition_by).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
