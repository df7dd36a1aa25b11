"""The operators applied to the ``documents``, ``labels`` and ``pages`` of a folder of tables."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from deskpulse.llm import (
    bpe_table,
    exact_dedup,
    language_id,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    token_files,
    toxicity,
    url_filter,
)
from deskpulse.session import run_dir
from deskpulse.sources.tables import read_table

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
TOXIC_FROM, GOOD_FROM = 0.3, 0.7


def held_out() -> Column:
    """Whether a document is kept from all training: a quarter of the ids, by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def encode_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its ids, and return hashes of both."""
    docs = read_table(spark, root, "documents").select("doc_id", bpe_table.encode(F.col("text")).alias("ids"))
    texts = docs.select("doc_id", "ids", bpe_table.decode(F.col("ids")).alias("decoded"))
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


@F.arrow_udf(LongType())
def _ids_crc32(lists: pa.Array) -> pa.Array:
    ids, at = lists.values.to_numpy().astype("<u4"), np.asarray(lists.offsets)
    return pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at, at[1:], strict=False)], pa.int64())


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus to token files and list what they hold for each document."""
    files = token_files.write_token_files(read_table(spark, root, "documents"), run_dir(spark, "token-files"))
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", _ids_crc32(F.col("ids")).alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, root, "documents")
    model = language_id.fit_language_model(docs.where(~held_out()))
    found = docs.select("doc_id", language_id.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.mixture")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack(packing.token_pieces(read_table(spark, root, "documents")))


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """For each document the row that stays of all with exactly its text: the one with the largest id."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"), keep="largest")


def repetition_signals(spark: SparkSession, root: str) -> DataFrame:
    """Repetition signals and verdict of every document."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", quality_rules.quality_signals(F.col("text")).alias("signals")).select("doc_id", "signals.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates of every document, with its number of similar texts."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from labels not held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    found = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"), "found.spans")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels not held out.

    Statistics are measured once and stored; texts are not joined or shuffled.
    """
    folder = run_dir(spark, "statistics")
    read_table(spark, root, "documents").select("doc_id", quality_model.statistics(F.col("text")).alias("stats")).write.parquet(folder)
    measured = spark.read.parquet(folder)
    labels = read_table(spark, root, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit_quality_model(measured.join(labels, "doc_id"))
    scored = measured.select("doc_id", held_out().alias("held_out"), quality_model.quality_score(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
