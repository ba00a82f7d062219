"""Exact duplicates in a corpus that grows by batches.

Accepted batches are snapshots that never change.  Each has a static
filter over its texts' digests, nine bits a text, that rules out most texts
of a later batch.  Texts that pass look up their digest in the snapshot, and their
bytes are compared with the stored text's.  Copies within a batch are grouped on their own.
"""

from __future__ import annotations

import math
import uuid
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazard_supply.session import work_dir

_SHARD_KEYS = 200_000  # digests under one filter, so that a task's share has a bound
_HOT = 10_000  # a group with over 1/10,000 of all rows is broadcast; there are fewer than 10,000

_FILTER = "shard int, seed int, segment int, segments int, prints binary"


def exact_duplicates(batches: list[DataFrame]) -> DataFrame:
    """For every row of all batches, oldest first, the row to keep of those with its text.

    Texts are equal when they are the same without white space; null counts as
    empty.  The longest original text stays, then the smallest doc_id; a row
    without doc_id stays only if no equal one has an id, and its copies count as one
    row then, as do rows that repeat the doc_id that stays at the same length.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Empty batches
    give no rows.
    """
    spark = batches[0].sparkSession
    folder = f"{work_dir(spark)}/hazard_supply/exact_duplicates/{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    texts = _union([_texts(docs).withColumn("batch", F.lit(i)) for i, docs in enumerate(batches)])
    rows = stored(texts.select("batch", "doc_id", "n_chars", F.sha2("text", 256).alias("text_sha256")), "rows")
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = stored(rows.groupBy("batch", "text_sha256").agg(F.count(F.lit(1)).alias("n"), F.min(best).alias("best"))
                    .withColumn("key", F.xxhash64("text_sha256")), "groups")
    sizes = {r["batch"]: (r["texts"], r["n"]) for r in groups.groupBy("batch").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n")).collect()}
    shards = math.ceil(max([1, *[texts for texts, _ in sizes.values()]]) / _SHARD_KEYS)
    groups = groups.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))

    matches = []
    for old in range(len(batches) - 1):
        snapshot = groups.where(F.col("batch") == old)
        filters = stored(build_filters(snapshot.select("shard", "key")), f"filter-{old}")
        later = screen(groups.where(F.col("batch") > old).select("shard", "key").distinct(), filters)
        found = groups.where(F.col("batch") > old).join(later, "key", "left_semi")
        bucket = snapshot.select("key", F.col("batch").alias("home"), F.col("text_sha256").alias("old_sha256"), F.col("best.doc_id").alias("old_id"))
        matches.append(found.join(bucket, "key").select("batch", "text_sha256", F.col("best.doc_id").alias("id"), "home", "old_sha256", "old_id"))
    if matches:
        same = _same_bytes(texts, stored(_union(matches), "matches")).groupBy("batch", "text_sha256").agg(F.min("home").alias("home"))
        groups = groups.join(same, ["batch", "text_sha256"], "left")
    else:
        groups = groups.withColumn("home", F.col("batch"))
    groups = groups.withColumn("home", F.coalesce("home", "batch"))
    whole = groups.groupBy("home", "text_sha256").agg(F.sum("n").alias("group_size"), F.min("best").alias("best"))
    answer = stored(groups.select("batch", "home", "text_sha256", "n").join(whole, ["home", "text_sha256"]).drop("home"), "answer")

    # Large groups meet their rows where these are; the rest are shuffled, and texts that occur once need no look-up.
    total = sum(n for _, n in sizes.values())
    hot = F.broadcast(answer.where(F.col("n") * _HOT > total))
    key = ["batch", "text_sha256"]
    small = answer.where((F.col("n") * _HOT <= total) & (F.col("group_size") > 1))
    told = rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(small, key, "left"), allowMissingColumns=True)
    best = F.coalesce("best", best)
    return told.select("doc_id", best["doc_id"].alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                       (F.col("doc_id").eqNullSafe(best["doc_id"]) & (-F.col("n_chars") == best["shorter"])).alias("kept"), "text_sha256")


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.length(text).alias("n_chars"), F.regexp_replace(text, "[\x20\x09-\x0D]+", "").alias("text"))


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *rest = tables
    for table in rest:
        first = first.unionByName(table)
    return first


def _same_bytes(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """The matches whose two texts, one row of either batch, are equal byte by byte."""
    sides = matches.select("batch", "text_sha256", "home", F.explode(F.array(
        F.struct(F.col("batch").alias("at"), F.col("id"), F.col("text_sha256").alias("sha256")),
        F.struct(F.col("home").alias("at"), F.col("old_id").alias("id"), F.col("old_sha256").alias("sha256")))).alias("side"))
    sides = sides.select(F.col("batch").alias("match"), "text_sha256", "home", "side.*")
    here = (texts["batch"] == sides["at"]) & texts["doc_id"].eqNullSafe(sides["id"]) & (F.sha2(texts["text"], 256) == sides["sha256"])
    # One shuffle of the texts at any size, as no bound on the number of matches is known.
    return (texts.join(sides.hint("merge"), here).groupBy(F.col("match").alias("batch"), "text_sha256", "home")
            .agg(F.collect_set("at").alias("sides"), F.collect_set("text").alias("texts"))
            .where((F.size("sides") == 2) & (F.size("texts") == 1)))


def build_filters(keys: DataFrame) -> DataFrame:
    """One binary fuse filter for each ``shard`` of distinct 64-bit ``key`` values."""
    def build(table: pa.Table) -> pa.Table:
        seed, segment, segments, prints = fuse(table["key"].to_numpy())
        return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()), "seed": pa.array([seed], pa.int32()), "segment": pa.array([segment], pa.int32()),
                         "segments": pa.array([segments], pa.int32()), "prints": [prints.tobytes()]})

    return keys.groupBy("shard").applyInArrow(build, _FILTER)


def screen(keys: DataFrame, filters: DataFrame) -> DataFrame:
    """The keys that may be in the filters of their shard: all that are, and one in 256 others."""
    def test(table: pa.Table, held: pa.Table) -> pa.Table:
        if not held.num_rows or not table.num_rows:
            return pa.table({"key": pa.array([], pa.int64())})
        (one,) = held.to_pylist()
        wanted = table["key"].to_numpy()
        passed = may_hold(wanted, one["seed"], one["segment"], one["segments"], np.frombuffer(one["prints"], np.uint8))
        return pa.table({"key": wanted[passed]})

    return keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(test, "key long")


def _hashed(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places, in consecutive segments, and an eight-bit fingerprint for each key."""
    h = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    h ^= h >> np.uint64(31)
    start = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    low = np.uint64(segment - 1)
    places = np.stack([start, (start + np.uint64(segment)) ^ ((h >> np.uint64(18)) & low), (start + np.uint64(2 * segment)) ^ (h & low)])
    return places.astype(np.int64), (h ^ (h >> np.uint64(40))).astype(np.uint8)


def may_hold(keys: np.ndarray, seed: int, segment: int, segments: int, prints: np.ndarray) -> np.ndarray:
    """Whether the fingerprint of each key equals the XOR of what its three places hold."""
    places, own = _hashed(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(prints[places], axis=0) == own


def fuse(keys: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """Build a 3-wise binary fuse filter over distinct keys: seed, segment length, number of first segments, fingerprints.

    Keys that are alone at one of their places are taken out until none is left,
    all such keys at a time; in reverse order, each then sets that place so
    that its three places give its fingerprint.  A seed that leaves keys over is given up.
    """
    n = len(keys)
    log = math.log(max(n, 2))
    segment = 2 ** max(2, min(18, int(log / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / log)
    for seed in count():
        segments = max(1, math.ceil(room / segment) - 2 + seed // 8)
        places, prints = _hashed(keys, seed, segment, segments)
        here = np.bincount(places.ravel(), minlength=(segments + 2) * segment)
        who = np.zeros(len(here), np.int64)
        np.bitwise_xor.at(who, places, np.broadcast_to(np.arange(n), places.shape))
        taken, alone = [], np.flatnonzero(here == 1)
        while len(alone):
            out, first = np.unique(who[alone], return_index=True)
            taken.append((out, alone[first]))
            left = places[:, out]
            np.subtract.at(here, left, 1)
            np.bitwise_xor.at(who, left, np.broadcast_to(out, left.shape))
            alone = np.unique(left[here[left] == 1])
        if sum(len(out) for out, _ in taken) == n:
            break
    table = np.zeros(len(here), np.uint8)
    for out, place in reversed(taken):
        table[place] = prints[out] ^ np.bitwise_xor.reduce(table[places[:, out]], axis=0)
    return seed, segment, segments, table
