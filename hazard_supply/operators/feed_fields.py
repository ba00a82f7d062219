"""Which fields the alert feed carries, with which JSON types, and since when."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazard_supply.functions.timestamps import snapshot_stamp
from hazard_supply.operators.snapshots import document_error
from hazard_supply.sources.snapshots import first_landed_keys, keep_first_landed, with_digest

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", type(None): "null"}
_FIELDS = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string()), ("n", pa.int64())]))


def count_fields(document: str) -> Counter:
    """How often each (path, JSON type) occurs in one document, at any depth.

    The document is ``$``, a member adds ``.`` and its key, an element ``[]``.
    The last of repeated keys counts.
    """
    # Numbers are only counted, so their digits are not converted.
    found, todo = Counter(), [("$", json.loads(document, strict=False, parse_int=len, parse_float=len))]
    while todo:
        path, value = todo.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            todo += [(path + "[]", element) for element in value]
    return found


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            # Half a surrogate pair has no UTF-8 form and becomes a question mark.
            fields = [(path.encode("utf-8", "replace").decode(), kind, n) for (path, kind), n in count_fields(batch["payload"][i].as_py()).items()]
            row = batch.slice(i, 1)
            yield pa.record_batch([row["file_name"], row["landed_at"], row["digest"], row["retrieved_at"], pa.array([fields], _FIELDS)],
                                  names=["file_name", "landed_at", "digest", "retrieved_at", "fields"])


def feed_field_history(snapshots: DataFrame) -> DataFrame:
    """Every path and JSON type in the snapshots, how often it occurs, and when it was first and last seen.

    Snapshots that are no JSON document or have no valid stamp are left out; a
    document without a list of features counts, as that is a change of format too.  Keys are
    not known beforehand and values nest to any depth, which column expressions
    can't follow, so each document is walked in Python where it was read.  Only its
    distinct paths with their counts leave the task.
    """
    stamped = with_digest(snapshots).withColumn("retrieved_at", snapshot_stamp(F.col("file_name")))
    error = F.coalesce(document_error(F.col("payload"), F.col("retrieved_at")), F.lit("no_features_list"))
    counted = stamped.where(error == "no_features_list").select("file_name", "landed_at", "digest", "retrieved_at", "payload").mapInArrow(
        _count_batches, "file_name string, landed_at timestamp, digest string, retrieved_at timestamp, "
                        "fields array<struct<path: string, json_type: string, n: long>>")
    fields = keep_first_landed(counted, first_landed_keys(snapshots)).select("file_name", "retrieved_at", F.inline("fields"))
    # Two keys may give the same path text, so a snapshot's paths are summed up first.
    per_snapshot = fields.groupBy("path", "json_type", "file_name").agg(F.sum("n").alias("n"), F.first("retrieved_at").alias("at"))
    return per_snapshot.groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("n").alias("occurrences"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
