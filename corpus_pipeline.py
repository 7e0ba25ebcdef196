"""From raw documents to token sequences for training.

Each stage takes (spark, docs, data folder) and works on all that the stage before
kept.  ``run`` writes each stage's result as Parquet below ``spark.checkpoint.dir`` and
reads it again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.byte_pairs import BytePairs
from ridewise.llm.line_quality import good_documents
from ridewise.llm.near_duplicates import one_of_each
from ridewise.llm.pseudonyms import key_of, pseudonymised
from ridewise.llm.source_mix import mixed_documents
from ridewise.llm.tables import keep, read


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes common lines, and documents that fail the base rules or keep too little."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal data."""
    return pseudonymised(docs, key_of(spark)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out text until the sources have their target weights."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, token_ids and n_tokens of every mixed document."""
    return BytePairs(spark).encode(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
