"""From raw documents to packed training sequences.

Each stage takes the documents that the previous one kept, and its result is
written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from esgcredit.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from esgcredit.llm.store import stored, table, temporary_tables, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    return toxicity.drop_toxic(spark, docs, data_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a placeholder in the place of secrets."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that no source prevails."""
    return mixing.mix_sources(docs).drop("pass")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4,096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    What a stage read or wrote on its way is removed once its result is written.
    """
    docs, last = table(spark, data_dir, "documents"), []
    for name, stage in STAGES:
        with temporary_tables(spark) as made:
            docs = stored(stage(spark, docs, data_dir), name)
            result = made.pop()
            made += last
            last = [result]
    return docs
