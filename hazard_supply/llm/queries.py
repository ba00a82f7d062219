"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)``.  Tokenizer files are looked up in
``tokenizer_dir``, which defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazard_supply.llm import byte_bpe, credentials, exact_duplicates, filter_audit, near_duplicates, packing, repeated_passages, token_counts, top_k, toxicity
from hazard_supply.plans.tables import table


def tokenizer_file(name: str, tokenizer_dir: str | None) -> bytes:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token ids in sequences of at most 2048."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), 2048)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    found = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.secret_digests(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k.top_k(table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", k=20, scale=64)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 4096 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir), 4096)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document less the passages of 35 words and more that occur elsewhere too."""
    return repeated_passages.repeated_digests(table(spark, tables_dir, "documents"), 35)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the multilingual ranks, and decoded again."""
    return byte_bpe.encode_digests(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the third that is held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train_on(docs, table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each order, per language."""
    failures = filter_audit.text_failures(table(spark, tables_dir, "documents"))
    return filter_audit.audit_filters(failures, table(spark, tables_dir, "labels"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are equal but for white space, taken in as two batches.

    Ids grow as documents arrive, so the lower half of them is the snapshot that
    the other half is screened against.
    """
    docs = table(spark, tables_dir, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5).alias("id")).first()["id"]
    older = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return exact_duplicates.exact_duplicates([docs.where(older), docs.where(~older)])
