"""Near-duplicate documents: MinHash with tensored banding, links confirmed on full sets.

Each document is the set of its word shingles.  Table keys are formed by
pairing every band of one small collection of minhashes with every band of a
second one, so ``m * m`` tables need only ``2 * m`` bands.  Documents that
meet in a table form candidate groups; inside a group the full shingle sets
decide which documents are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazard_supply.llm.words import hash_windows, hash_words, mix, slices
from hazard_supply.operators.components import connected_components
from hazard_supply.operators.matching import split_by_keys
from hazard_supply.session import configure

_BAND = 2  # minhashes in a band; a table key joins two bands
_MISS = 1e-4  # chance that one collection has no equal band for a pair at the threshold
_BLOCK = 600_000  # shingles of one group in a part
_PER_DOCUMENT = 200  # what a document adds to that besides its shingles
_SIGNED = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>"


def bands_needed(percent: int) -> int:
    """Bands in each collection so that pairs at the threshold meet in a table."""
    same = (percent / 100) ** _BAND
    return math.ceil(math.log(_MISS) / math.log(1 - same)) if same < 1 else 1


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    words, first = hash_words(texts, lower=True)
    shingles = hash_windows(words, size)
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= size:
            yield np.unique(shingles[start : end - size + 1])
        else:
            yield hash_windows(words[start:end], max(1, end - start)) ^ np.uint64(end - start)


def _minhashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    out = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(out, np.multiply.outer(factors, shingles[i : i + 4096]).min(axis=1), out=out)
    return out


def _sign(bands: int, size: int):
    factors = np.random.default_rng(7).integers(1, 1 << 63, 2 * bands * _BAND, dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, keys, signed = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                sizes.append(len(shingles))
                keys.append((shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)))
                low = mix(_minhashes(shingles, factors).reshape(-1, _BAND))
                signed.append(low[:, 0] * np.uint64(3) + low[:, 1])
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            flat = pa.array(np.concatenate(signed).view(np.int64))
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * 2 * bands, pa.int32()), flat),
            ], names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"])

    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets similar enough, without those implied by others.

    Two sets are similar when ``100 * intersection >= percent * union``.  Such
    sets share at least one of their rarest shingles, as many as either may lack
    and one more, so only those that do are compared; a passage common to many
    texts makes no candidates.  A pair needs no look once other links join it:
    sets are taken from outside the largest class until none is left there, and
    n copies of one text cost n comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_rarity = np.empty(len(counts), np.int64)
    by_rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ids = np.sort(owners * len(counts) + by_rarity[ids]) - owners * len(counts)  # in each set, the rarest first

    rare = np.arange(len(ids)) - offsets[owners] <= (sizes - -(-percent * sizes // 100))[owners]
    rare_ids, rare_owners = ids[rare], owners[rare]
    rare_from = np.searchsorted(rare_owners, np.arange(len(sets) + 1))
    holders = rare_owners[np.argsort(rare_ids, kind="stable")]
    held = np.bincount(rare_ids, minlength=len(counts))
    held_from = np.cumsum(held) - held

    label, waiting, out = np.arange(len(sets)), np.ones(len(sets), bool), []
    in_a = np.zeros(len(counts), bool)
    while True:
        outside = np.flatnonzero(waiting & (label != np.bincount(label).argmax()))
        if not len(outside):
            return out
        a = outside[0]
        waiting[a] = False
        own = rare_ids[rare_from[a] : rare_from[a + 1]]
        others = np.unique(holders[_ranges(held_from[own], held[own])])
        others = others[(label[others] != label[a]) & (100 * np.minimum(sizes[others], sizes[a]) >= percent * np.maximum(sizes[others], sizes[a]))]
        if len(others):
            in_a[ids[offsets[a] : offsets[a + 1]]] = True
            shared = _count_in(in_a, ids, offsets[others], sizes[others])
            in_a[ids[offsets[a] : offsets[a + 1]]] = False
            for b in others[100 * shared >= percent * (sizes[a] + sizes[others] - shared)]:
                if label[b] != label[a]:
                    out.append((int(a), int(b)))
                    label[label == label[b]] = label[a]


def _count_in(wanted: np.ndarray, ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many ids of each range are wanted."""
    return np.add.reduceat(wanted[ids[_ranges(start, length)]], np.cumsum(length) - length, dtype=np.int64)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(length.sum()) + np.repeat(start - (np.cumsum(length) - length), length)


def _confirm(rule: tuple[int, int]):
    size, percent = rule  # words in a shingle, least likeness

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("group", "chunk", "part", "node")])
        group, chunk, part, node = (table.column(c).to_numpy() for c in ("group", "chunk", "part", "node"))
        texts = table.column("text")
        change = (np.diff(group) != 0) | (np.diff(chunk) != 0) | (np.diff(part) != 0)
        cuts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(group)]])
        out = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            sets = list(shingle_sets(texts[start:end].combine_chunks(), size))
            out += [(node[start + a], node[start + b]) for a, b in linked_pairs(sets, percent)]
        ends = np.array(out, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0].copy(), "b": ends[:, 1].copy()})

    return run


def _links(texts: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the texts that meet in a place, that is one ``(chunk, part)`` of a group.

    ``placed`` has ``doc_id``, ``text_key``, ``group``, ``node``, ``load`` and the
    ``places`` of each text.  Tasks get about one block each.  Texts are shipped
    rather than their shingle sets, which are larger and hardly compress.
    """
    load = placed.agg(F.sum(F.col("load") * F.array_size("places"))).first()[0] or 0
    # Repeated rows of a document meet in the join already, so dropping them moves no text again.
    likely, _ = split_by_keys(texts, placed, ["doc_id", "text_key"])
    found = likely.join(placed.drop("load"), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
    return (found.select("group", "node", "text", F.inline("places"))
            .groupBy(F.pmod(F.xxhash64("group", "chunk", "part"), F.lit(max(1, math.ceil(load / _BLOCK)))).alias("shard"))
            .applyInArrow(_confirm((size, percent)), "a long, b long"))


def _compare_groups(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of the texts linked within each candidate group, as ``(node, component)``.

    A group is cut into parts of bounded size.  Each part is compared in itself and
    with the group's first text.  What that links to the first text is settled;
    only the rest, in chunks, meets the other parts.  So near copies of one text
    are read once, however many there are.
    """
    members = members.withColumn("load", F.col("n_shingles") + _PER_DOCUMENT)
    parts = members.groupBy("group").agg(F.least(F.ceil(F.sum("load") / _BLOCK), F.count(F.lit(1))).cast("int").alias("parts"))
    members = (members.join(parts, "group").withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) as int)"))
               .select("group", "node", "doc_id", "text_key", "load", "parts", "part").checkpoint())
    # A group is named after its first node.
    own = F.expr("""transform(if(node = group, sequence(0, parts - 1), array(part)), p -> struct(0 as chunk, p as part))""")
    links = _links(texts, members.withColumn("places", own).drop("parts", "part"), size, percent).checkpoint()
    linked = connected_components(links)

    split = members.where("parts > 1").join(linked, "node", "left")
    rest = split.where(F.coalesce("component", "node") != F.col("group")).select("group", "node", "load").checkpoint()
    if not rest.take(1):
        return linked
    chunks = rest.groupBy("group").agg(F.ceil(F.sum("load") / _BLOCK).cast("int").alias("chunks"))
    again = (members.join(chunks, "group").join(rest.select("node", F.lit(True).alias("is_rest")), "node", "left")
             .withColumn("places", F.expr("""array_union(
                 transform(sequence(0, chunks - 1), c -> struct(c as chunk, part as part)),
                 if(is_rest, transform(sequence(0, parts - 1), p -> struct(cast(pmod(xxhash64(node, 1), chunks) as int) as chunk, p as part)),
                    cast(array() as array<struct<chunk: int, part: int>>)))""")))
    more = _links(texts, again.select("group", "node", "doc_id", "text_key", "load", "places"), size, percent)
    return connected_components(linked.union(more))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A-Z are
    lower-cased; words are runs of anything but ASCII white space.  A text with
    fewer words than a shingle is one shingle; a null, empty or blank text has
    none and is linked with nothing.  Two texts are linked when their sets have
    ``100 * intersection >= percent * union``.

    Returns one row per input row: ``doc_id``, ``text_key`` (hash of the text),
    ``n_shingles``, ``component_id`` (the smallest doc_id that links reach) and
    ``kept`` (the row has that doc_id).  Rows without a doc_id take the group of
    an equal text that has one; where none has, they are kept on their own with
    a null component.

    Equal sets are one node from the start, so thousands of copies cost one
    comparison.  Large groups are compared in parts, see :func:`_compare_groups`.
    """
    spark = configure(docs.sparkSession)
    bands = bands_needed(percent)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = texts.mapInArrow(_sign(bands, shingle_words), _SIGNED).checkpoint()
    nodes = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
             .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "bands")).alias("first"))
             .select("set_a", "set_b", "first.*", F.monotonically_increasing_id().alias("node")).checkpoint())
    # Nodes meet in a table only if they share both of its bands, so bands of one node alone form no keys.
    single = nodes.select("node", F.posexplode("bands").alias("i", "band"))
    shared = single.groupBy("i", "band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("i", "band")
    tables = (single.join(shared, ["i", "band"]).groupBy("node").agg(F.collect_list(F.struct("i", "band")).alias("bands"))
              .select("node", F.expr(f"""explode(flatten(transform(filter(bands, x -> x.i < {bands}),
                  x -> transform(filter(bands, y -> y.i >= {bands}), y -> xxhash64(x.i, y.i, x.band, y.band)))))""").alias("key"))
              .checkpoint())
    firsts = (tables.groupBy("key").agg(F.min("node").alias("center"), F.max("node").alias("last"))
              .where("center < last").select("key", "center"))
    meetings = tables.join(firsts, "key").where("node > center").select("node", "center").distinct()
    groups = connected_components(meetings).withColumnRenamed("component", "group")

    members = groups.join(nodes.select("node", "doc_id", "text_key", "n_shingles"), "node")
    linked = _compare_groups(texts, members, shingle_words, percent)
    rooted = nodes.join(linked, "node", "left").select(
        "set_a", "set_b", "doc_id", F.coalesce("component", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = rooted.join(smallest, "root").select("set_a", "set_b", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns; repeated rows go."""
    decided = near_duplicates(docs, shingle_words, percent).groupBy("doc_id", "text_key").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("times"))
    # Most rows stay and occur once; only the others are moved.
    special = decided.where("NOT kept OR times > 1").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"), F.col("kept").alias("_kept")).checkpoint()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    likely, others = split_by_keys(keyed, special, ["_text_key"])
    same = likely["doc_id"].eqNullSafe(special["_id"]) & (likely["_text_key"] == special["_text_key"])
    left = likely.join(special.where("NOT _kept"), same, "left_anti").dropDuplicates()
    return left.union(others).drop("_text_key")
