"""Near-duplicate documents by consistent weighted sampling over weighted word shingles.

A shingle weighs its count in the document times the mean inverse document
frequency of its words.  Improved consistent weighted sampling draws the same
shingle from two documents with a probability equal to their weighted Jaccard
similarity.  Documents that agree on all samples of a band share a bucket, and
links are verified by the exact weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.groups import similar_groups
from quorum.llm.stored import only_ids, stored, without_ids
from quorum.llm.words import mixed, shingles, slices, slots, spaced, word_reader

SLOT_BITS = 18
DRAW_BITS = 14


def word_frequencies(texts: DataFrame, bits: int = SLOT_BITS) -> tuple[int, np.ndarray]:
    """The number of texts, and for every slot of a hashed word the number of texts that hold it.

    `texts` has one lower-case string column without nulls.  All texts count.  Every task
    sends its own sums, and the driver gets at most `2 ** bits` of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sums, n = word_reader(), np.zeros(1 << bits, dtype=np.int64), 0
        for batch in batches:
            n += len(batch)
            for _, part in slices(batch.column(0)):
                found = words(part)
                sums += np.bincount(np.unique((found.owner << bits) | slots(found.hashes, bits)) & ((1 << bits) - 1), minlength=1 << bits)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(sums[used], n))], ["slot", "n"])

    total = texts.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros((1 << bits) + 1, dtype=np.int64)
    sums[total["slot"].to_numpy(dtype=np.int64)] = total["n"].to_numpy(dtype=np.int64)
    return int(sums[-1]), sums[:-1]


def damped_idf(n: int, frequencies: np.ndarray) -> np.ndarray:
    """Word weights from 1 (in every text) to 2 (in one text of many), in proportion to inverse document frequency.

    Without the constant part, the few words in which two copies differ would outweigh
    all those they share as soon as a text has many copies.
    """
    idf = np.log((n + 1) / (np.maximum(frequencies, 1) + 1)) / np.log(max(n + 1, 3) / 2)
    return (1 + np.clip(idf, 0, 1)).astype(np.float32)


def sampling_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the random numbers of consistent weighted sampling: r, beta, and ln c - r."""
    u = np.random.Generator(np.random.PCG64(7)).random((5, 1 << DRAW_BITS)) * (1 - 1e-9) + 1e-10
    r = -np.log(u[0] * u[1])
    return r.astype(np.float32), u[4].astype(np.float32), (np.log(-np.log(u[2] * u[3])) - r).astype(np.float32)


def band_keys(tables: tuple, hashes: np.ndarray, weights: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Bucket of each text in each band, from `bands * rows` consistent weighted samples.

    `first` has the bounds of the texts' shingles; no text may be without any.  A sample
    is the shingle with the least draw and the level its weight reached, packed behind
    the draw so that one running minimum finds all three.
    """
    r, beta, ln_c = tables
    log_weight = np.log(weights)
    short = hashes & np.uint64(0xFFFFFFFF)
    found = np.empty((bands * rows, len(first) - 1), dtype=np.uint64)
    for k in range(bands * rows):
        at = slots(hashes * np.uint64(2 * int(mixed(np.array([k + 1], np.uint64))[0] >> np.uint64(2)) + 1), DRAW_BITS)
        own_r, own_beta = r[at], beta[at]
        level = np.floor(log_weight / own_r + own_beta)
        draw = ln_c[at] - own_r * (level - own_beta) + np.float32(100)
        tag = (short + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        found[k] = np.minimum.reduceat((draw.view(np.uint32).astype(np.uint64) << np.uint64(32)) | tag, first[:-1]) & np.uint64(0xFFFFFFFF)
    keys = np.empty((len(first) - 1, bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(first) - 1, band, dtype=np.uint64)
        for k in range(rows):
            key = mixed(key * np.uint64(31) + found[band * rows + k])
        keys[:, band] = key
    return keys.view(np.int64)


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 8,
    rows: int = 3,
) -> DataFrame:
    """Class of every document: connected groups of documents with at least `threshold` weighted Jaccard similarity.

    `docs` needs `doc_id` and `text`; other columns are ignored.  Returns one row per input
    row: `doc_id`, `class_id` (the least `doc_id` of its class), `class_size` (rows in the
    class), `kept` (true for exactly one row of each class, also where rows repeat) and
    `text_id` (a 64-bit hash that equal texts share).  Equal texts are always one class,
    and null is an empty text.  Texts without any word are alike only when equal.  A text of
    fewer than `shingle_words` words is one shingle.  Rows without a doc_id take part; where
    all rows of a class lack one, so does the class id.

    With the default bands, two documents of similarity 0.8 meet with a probability of 0.997.
    """
    spark = docs.sparkSession
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = own.select("doc_id", F.xxhash64("text").alias("id"), spaced(F.col("text")).alias("text"))
    n, frequencies = word_frequencies(own.select(spaced(F.col("text")).alias("text")))
    weights = spark.sparkContext.broadcast(damped_idf(n, frequencies))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tables = word_reader(), sampling_tables()
        for batch in batches:
            own, where = np.unique(batch.column(0).to_numpy(), return_index=True)
            for at, part in slices(batch.column(1).take(pa.array(where))):
                found = shingles(words(part), shingle_words, weights.value)
                full = np.flatnonzero(np.diff(found.first))
                if len(full):
                    keys = band_keys(tables, found.hashes, found.weights, np.append(found.first[full], found.first[-1]), bands, rows)
                    ids = np.repeat(own[at + full], bands)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], ["id", "bucket"])

    def elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A shingle that occurs n times is n elements, so shared elements weigh what the lesser count does."""
        words, hashes, each, bounds = word_reader(), [], [], [np.zeros(1, np.int64)]
        for _, part in slices(texts):
            found = shingles(words(part), shingle_words, weights.value)
            counts = found.counts.astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(counts)])
            turn = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
            value = np.repeat(found.hashes, counts)
            value = np.where(turn > 0, mixed(value + turn.astype(np.uint64)), value)
            owner = np.repeat(np.repeat(np.arange(len(part)), np.diff(found.first)), counts)
            order = np.lexsort((value, owner))
            hashes.append(value[order])
            each.append(np.repeat(found.weights / found.counts, counts)[order])
            bounds.append(bounds[-1][-1] + ends[found.first[1:]])
        return np.concatenate(hashes), np.concatenate(each), np.concatenate(bounds)

    buckets = keyed.select("id", "text").mapInArrow(sample, "id bigint, bucket bigint")
    groups = similar_groups(buckets, keyed.select("id", "text"), elements, threshold)
    rows_of = own.select("doc_id", F.xxhash64("text").alias("text_id"), F.monotonically_increasing_id().alias("row"))
    placed = stored(
        rows_of.join(groups.withColumnRenamed("id", "text_id"), "text_id", "left").select(
            "doc_id", "text_id", "row", F.coalesce("class_id", "text_id").alias("class")
        )
    )
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    heads = placed.groupBy("class").agg(F.min(order).alias("head"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(heads, "class").select(
        "doc_id", F.col("head.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("head.row")).alias("kept"), "text_id"
    )


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` that stay when one document of each class of near duplicates does, with all their columns."""
    name = "_key"
    while name in docs.columns:
        name += "_"
    classes = near_duplicates(docs, **settings)
    keys = classes.groupBy(F.xxhash64("doc_id", "text_id").alias(name)).agg(
        F.max("kept").alias("stays"), F.count(F.lit(1)).alias("n")
    )
    marked = stored(keys.where(~F.col("stays") | (F.col("n") > 1)))
    gone, repeated = marked.where(~F.col("stays")).select(name), marked.where("stays").select(name)
    rest = without_ids(docs.withColumn(name, F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))), gone, name)
    once = without_ids(rest, repeated, name)
    return once.unionByName(only_ids(rest, repeated, name).dropDuplicates([name])).drop(name)
