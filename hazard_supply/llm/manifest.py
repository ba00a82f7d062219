"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Rows are the leaves.  Every 16 consecutive nodes of a source have the digest of
their digests as parent, up to one node a source; the sources' nodes form a
tree of the same kind above.  A proof is made of the siblings met on the way
up.  Inner nodes find theirs by pointer jumping: each holds the siblings
towards some ancestor, and joining the nodes with themselves on it doubles
the distance, until all hold the whole way to the root.  The 16 leaves under one
node share its way, which they meet once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazard_supply.session import work_dir

_WIDTH = 16
_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in fields.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def prove_rows(docs: DataFrame, received: dict[str, Column]) -> DataFrame:
    """Digests and proof of every row, checked against the row as it was received.

    ``received`` gives the fields that may differ from the manifest's, e.g. read
    from a copy of the dataset.  Rows of a source are ordered by doc_id; null
    comes first, for sources too, and rows with equal doc_id are ordered by
    digest.  An empty table gives no rows.

    Returns doc_id, leaf, subroot (the source's node), root, proof_sha256 (of all
    siblings from the leaf up, left to right), folded_root (recomputed from
    the received row and the siblings) and verified (whether it is the root).
    """
    work_dir(docs.sparkSession)
    fields = {name: F.col(name) for name in _FIELDS}
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), leaf_digest(fields).alias("digest"),
                         leaf_digest(fields | received).alias("received")).checkpoint()
    placed = _place(leaves, "tree", ["doc_id", "digest"])
    # A node's key is its tree, height and place; the node of 16 leaves has height 1.
    run = placed.groupBy(_key("tree", 1, F.floor(F.col("place") / _WIDTH)).alias("key"), "tree", "size").agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "doc_id", "digest", "received"))).alias("leaves"))
    # The only leaf of a source is the source's node itself.
    run = run.withColumn("digest", F.when(F.col("size") == 1, F.col("leaves")[0]["digest"]).otherwise(_parent(F.col("leaves")))).checkpoint()
    nodes = run.select("key", "tree", F.floor(F.col("place") / _WIDTH).alias("place"), _parents(F.col("size")).alias("size"), "digest")
    links, tops = _climb(nodes, 1)
    top = _place(tops.select("key", "digest", F.col("tree").alias("source"), F.lit("/").alias("tree")), "tree", ["source"])
    upper, roots = _climb(top.select("key", "tree", "place", "size", "digest"), 0)
    root_key, root = (F.lit(value).cast("string") for value in roots.select("key", "digest").first() or (None, None))
    named = tops.select("key", F.col("digest").alias("subroot"))
    ways = _ways(links.withColumn("subroot", F.lit(None).cast("string")).unionByName(upper.join(named, "key", "left")), root_key)

    rows = run.join(ways.select("key", "steps", "subroot"), "key", "left").select(
        "size", "leaves", F.coalesce("subroot", root).alias("subroot"), F.coalesce("steps", F.array().cast(_STEPS)).alias("steps"),
        F.posexplode("leaves").alias("i", "leaf"))
    own = F.when(F.col("size") > 1, F.array(_siblings(F.col("leaves"), F.col("i")))).otherwise(F.array().cast(_STEPS))
    rows = rows.select("leaf.*", "subroot", F.concat(own, "steps").alias("steps"))
    folded = F.aggregate("steps", F.col("received"), lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return rows.select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                       folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


_STEPS = "array<struct<left: string, right: string>>"


def _key(tree: str, height: int, place: Column) -> Column:
    return F.concat_ws("/", F.lit(height), place.cast("long"), tree)


def _parents(size: Column) -> Column:
    return F.ceil(size / _WIDTH)


def _parent(members: Column) -> Column:
    return F.sha2(F.array_join(members["digest"], ""), 256)


def _siblings(members: Column, i: Column) -> Column:
    """The digests left and right of member ``i``."""
    digests = members["digest"]
    return F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"), F.array_join(F.slice(digests, i + 2, F.lit(_WIDTH)), "").alias("right"))


def _place(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number the rows of each group from 0 in order, and add the group's ``size``.

    Rows are sorted over all tasks and numbered within each; a table with one row
    for each group in each task tells how many came before.  So a group that
    holds most rows is spread like the rest.
    """
    tasks = (rows.orderBy(group, *order).withColumn("_task", F.spark_partition_id())
             .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    counts = tasks.groupBy(group, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    counts = counts.select(group, "_task", "_first", F.sum("_n").over(whole).alias("size"),
                           (F.sum("_n").over(whole.orderBy("_task")) - F.col("_n")).alias("_before"))
    return tasks.join(counts, [group, "_task"]).withColumn("place", F.col("_before") + F.col("_row") - F.col("_first")).drop("_task", "_row", "_first", "_before")


def _climb(nodes: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees above nodes of one height; returns the links to parents and the top node of each tree."""
    links, tops = [], []
    while True:
        tops.append(nodes.where("size = 1"))
        height += 1
        groups = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / _WIDTH).alias("place")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "digest", "key"))).alias("members")).withColumn(
            "up", _key("tree", height, F.col("place"))).checkpoint()
        links.append(groups.select("up", "members", F.posexplode("members").alias("i", "member")).select(
            F.col("member.key").alias("key"), "up", F.array(_siblings(F.col("members"), F.col("i"))).cast(_STEPS).alias("steps")))
        if groups.isEmpty():
            break
        nodes = groups.select(F.col("up").alias("key"), "tree", "place", _parents(F.col("size")).alias("size"), _parent(F.col("members")).alias("digest"))
    return _union(links), _union(tops)


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *rest = tables
    for table in rest:
        first = first.unionByName(table)
    return first


def _ways(links: DataFrame, root: Column) -> DataFrame:
    """All siblings between each node and the root, and the digest of its source's node if that is met."""
    parents = links.select(F.col("up").alias("key")).distinct()
    inner = links.join(parents, "key", "left_semi").checkpoint()
    while not inner.where(F.col("up") != root).isEmpty():
        inner = _jump(inner, inner, root).checkpoint()
    # The nodes right above the leaves, by far the most, only meet their parent's whole way.
    return inner.unionByName(_jump(links.join(parents, "key", "left_anti"), inner, root))


def _jump(links: DataFrame, further: DataFrame, root: Column) -> DataFrame:
    """Extend each link by the link of the node it ends at; those that end at the root stay."""
    onward = further.select(F.col("key").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("subroot").alias("_subroot"))
    extended = links.where(F.col("up") != root).join(onward, "up").select(
        "key", F.col("_up").alias("up"), F.concat("steps", "_steps").alias("steps"), F.coalesce("subroot", "_subroot").alias("subroot"))
    return links.where(F.col("up") == root).unionByName(extended)
