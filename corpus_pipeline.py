"""Clean and pack a text corpus, stage by stage.

Each stage reads what the one before it wrote.  ``run`` applies them to the
``documents`` table of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hazard_supply.llm import credentials, near_duplicates, queries, repeated_passages, toxicity
from hazard_supply.llm.packing import pack_documents
from hazard_supply.plans.tables import table
from hazard_supply.session import work_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the ``labels`` table."""
    return toxicity.drop_toxic(docs, toxicity.train_on(docs, table(spark, sf_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that occur more than once."""
    return repeated_passages.remove_repeated(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind."""
    return credentials.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 2048."""
    return pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json", None), 2048)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each result is written as Parquet to a new shared folder."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/hazard_supply/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
