"""From raw documents to packed training sequences.

Every stage works on all rows that the one before kept, and its result is
written to the shared folder before the next begins, so a lost executor costs
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm import exact_dedup, language_id, near_duplicates, packing, quality_rules
from deskpulse.session import run_dir
from deskpulse.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return quality_rules.keep_good_documents(docs)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly in one of the languages that the labelled ones are in."""
    return language_id.keep_known_languages(docs, language_id.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality rules", drop_repetitive),
    ("language identification", drop_unknown_languages),
    ("exact deduplication", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
