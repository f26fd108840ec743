"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    repeats,
    sharding,
    source_audit,
    token_counts,
    toxicity,
    warc,
)
from quorum.llm.stored import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_paths() -> tuple[str, str]:
    """Definition and rank file of the tokenizer; `TOKENIZER_DIR` names their folder."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels))
    return scores.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those whose text is equal but for white space."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    listed = F.filter("spans", lambda s: s["kind"].isin(*base))
    scores = F.array_join(F.transform("spans", lambda s: F.format_number(s["score"], 1)), ",")
    return found.select(
        "doc_id", *[count(kind) for kind in base], F.sha2(joined(listed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), scores.alias("scores")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return line_dedup.deduplicate_lines(table(spark, folder, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2,048 to 16,384 tokens: the tokens of each part of each document, and where they go."""
    return packing.packed_tokens(table(spark, folder, "documents"), *tokenizer_paths())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, all benchmark items that it holds, and the best of them."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and whether it is the one that stays."""
    return near_dedup.near_duplicates(table(spark, folder, "documents")).drop("text_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, read the archive back and list its records."""
    archive = shared_folder(spark)
    warc.write_archive(table(spark, folder, "pages"), archive, date="2024-01-01T00:00:00Z")
    return warc.read_archive(spark, archive).select(
        warc.header_field("Page-ID").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        warc.header_field("WARC-Type").alias("record_type"),
        warc.header_field("Refers-To-Page-ID").cast("bigint").alias("refers_to"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, with a new cache; `TOKENIZER_DIR` names the folder of tokenizers."""
    tokenizer, ranks = tokenizer_paths()
    counted = token_counts.count_tokens(
        table(spark, folder, "documents").select("doc_id", "text"),
        tokenizer,
        cache=shared_folder(spark),
        ranks=ranks,
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", F.octet_length(text).alias("n"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("id"))
    placed = sharding.balanced_shards(docs, F.col("n") + 1, F.col("id"), ["doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's most typical terms."""
    return source_audit.source_divergence(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order, per language."""
    failures = filter_audit.document_failures(table(spark, folder, "documents"), table(spark, folder, "labels"))
    audit = filter_audit.filter_interactions(failures)
    return audit.select("part", "filter_order", "step", *filter_audit.COUNTS, "shapley")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in passages of 400 bytes that repeat anywhere, and a digest of the rest."""
    cut = repeats.without_repeated_passages(table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
