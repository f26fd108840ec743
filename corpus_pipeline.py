"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` writes each
result to the shared folder and hands it to the next stage.  All stages but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from quorum.llm.queries import table, tokenizer_paths
from quorum.llm.stored import stored, without_ids


def row_key() -> Column:
    """A hash of a row's doc_id and text."""
    return F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    labels = table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels))
    toxic = scores.where("score >= 0.5").select(F.xxhash64("doc_id", "text_id").alias("_key")).distinct()
    return without_ids(docs.withColumn("_key", row_key()), stored(toxic), "_key").drop("_key")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones of the corpus; `n_chars` follows the text."""
    cleaned = line_dedup.deduplicate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    matches = decontamination.benchmark_matches(docs, table(spark, folder, "benchmark"))
    leaked = matches.where("contaminated").select(F.xxhash64("doc_id", "text_id").alias("_key")).distinct()
    return without_ids(docs.withColumn("_key", row_key()), stored(leaked), "_key").drop("_key")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with their tokens, without documents that have become empty."""
    return packing.packed_tokens(docs.where("text <> ''"), *tokenizer_paths())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
