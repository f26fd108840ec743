"""Exact duplicates by a 128-bit content hash, with the bytes compared inside every group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.stored import stored

SPACES = " \t\n\x0b\x0c\r"


def exact_duplicates(docs: DataFrame, ignored: str = SPACES) -> DataFrame:
    """For every row, the row that stays of those with an equal text.

    `docs` needs `doc_id` and `text`; other columns are ignored.  Texts are equal when
    identical after every character of `ignored` is deleted; null is an empty text.  Of equal
    texts, the row with the most characters stays, then the one with the least `doc_id`
    (null last); of rows that repeat all this, one.  Returns `doc_id`, `keep_id` (the doc_id
    of the row that stays), `group_size`, `kept` and `text_sha256` (of the compared text,
    in hexadecimal).

    Groups form by MD5.  Their texts are compared byte by byte: each task sends one copy of
    a text, however many there are, and texts that differ under one hash get groups of their own.
    """
    text = F.coalesce("text", F.lit(""))
    bare = docs.select("doc_id", F.length(text).alias("n_chars"), F.translate(text, ignored, "").alias("bare"))
    hashed = bare.withColumns({"hash": F.md5("bare"), "text_sha256": F.sha2("bare", 256)})
    rows = stored(hashed.drop("bare").withColumn("row", F.monotonically_increasing_id()))
    key = ["hash", "text_sha256"]
    texts = hashed.select(*key, "bare").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_texts"))
    alike = F.when(F.col("n_texts") > 1, F.raise_error(F.lit("different texts share both MD5 and SHA-256"))).otherwise(F.lit(True))
    best = F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row"))
    heads = rows.groupBy(*key).agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = heads.join(texts.where(alike).drop("n_texts"), key)
    return rows.join(groups, key).select(
        "doc_id",
        F.bitwise_not("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.bitwise_not("best.row")).alias("kept"),
        "text_sha256",
    )
