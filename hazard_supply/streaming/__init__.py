"""Structured Streaming jobs: archive, normalise and keyed history upserts.

Every sink is written from ``foreachBatch`` so that a replayed micro-batch
(after a restart from the checkpoint) leaves the same result:

* append-only sinks keyed by an instant anti-join on what is already there;
* per-batch outputs are written as a new attempt folder of their batch;
  readers take one complete attempt per batch, so a replay adds nothing
  and no file is ever deleted;
* keyed tables (alert records, per-instant county weather) are streaming
  aggregations whose state lives in Spark's state store; every updated key
  is appended to a change log and the current table is the latest value
  per key;
* inventory verdicts come from a streaming aggregation too: its state holds the
  lines of each facility id of a file.
"""
