"""Removal of repeated lines, exact and fuzzy, across a whole corpus.

Every line gets a one-permutation MinHash signature over its character shingles.
Lines that agree on a band of the signature are compared by exact Jaccard
similarity, connected groups of similar lines are found by union-find, and one
line of each group stays where it first occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.groups import in_shared_buckets, packed_buckets, similar_groups
from quorum.llm.stored import stored
from quorum.llm.words import mixed, slices, text_buffers

#: Lines are hashed in runs of this size, whose arrays fit a core's cache.
KEYED_BYTES = 1 << 15


def character_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` characters of each text, with the texts' bounds; shorter texts have none."""
    data, at = text_buffers(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    at = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), at)
    value, width = codes + np.uint64(1), 1
    while width < size:
        step = min(width, size - width)
        runs = max(len(codes) - width - step + 1, 0)
        value = value[:runs] * np.uint64(0xD6E8FEB86659FD93) + value[step : step + runs] * np.uint64(2 * width + 1)
        width += step
    n = np.maximum(np.diff(at) - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(n)])
    if len(n) == 1:
        return mixed(value[: first[1]]), first
    return mixed(value[np.repeat(at[:-1] - first[:-1], n) + np.arange(first[-1])]), first


def line_keys(texts: pa.Array, size: int, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text in each band; also the indices of the texts that have any (those of `size` characters).

    One hash of each shingle decides its bin and its rank there.  An empty bin borrows
    from the next one to its left, marked with the distance.
    """
    values, first = character_shingles(texts, size)
    full = np.flatnonzero(np.diff(first))
    bins, lines = bands * rows, len(full)
    owner = np.repeat(np.arange(lines), np.diff(first)[full])
    least = np.full(lines * bins, np.uint64(2**64 - 1))
    np.minimum.at(least, owner * bins + (((values >> np.uint64(40)) * np.uint64(bins)) >> np.uint64(24)).astype(np.int64), mixed(values))
    least = np.tile(least.reshape(lines, bins), 2)
    column = np.arange(2 * bins)
    source = np.maximum.accumulate(np.where(least != np.uint64(2**64 - 1), column, 0), axis=1)[:, bins:]
    signature = np.take_along_axis(least, source, axis=1) + (column[bins:] - source).astype(np.uint64)
    signature = signature.reshape(lines, bands, rows)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (lines, 1))
    for k in range(rows):
        keys = mixed(keys * np.uint64(31) + signature[:, :, k])
    return keys.view(np.int64), full


def character_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct character shingles of each text in order of hash: hashes, weights of 1 and bounds."""
    hashes, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, part in slices(texts):
        values, first = character_shingles(part, size)
        bits = np.uint64(max(1, int(len(part)).bit_length()))
        owner = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(first))
        keys = np.sort((owner << (np.uint64(64) - bits)) | (values >> np.uint64(20)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        keys = keys[new]
        bounds.append(bounds[-1][-1] + np.searchsorted(keys >> (np.uint64(64) - bits), np.arange(1, len(part) + 1, dtype=np.uint64)))
        hashes.append(keys << np.uint64(20))
    found = np.concatenate(hashes)
    return found, np.ones(len(found), np.float32), np.concatenate(bounds)


def _placed_words(words: Column) -> Column:
    """Sorted (word, bits) as an array of bits where each word stands at its number, so that a line is looked up directly."""
    before = F.slice(F.concat(F.array(F.lit(-1).cast("bigint")), F.transform(words, lambda w: w["word"])), 1, F.size(words))
    filled = lambda w, last: F.concat(F.array_repeat(F.lit(0).cast("bigint"), (w["word"] - last - 1).cast("int")), F.array(w["bits"]))
    return F.flatten(F.zip_with(words, before, filled))


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_characters: int = 8,
    bands: int = 12,
    rows: int = 5,
) -> DataFrame:
    """`docs` with each repeated line removed everywhere but at its first occurrence.

    Lines end at line feeds and are compared without white space around them; lines of white
    space stay.  Lines repeat each other when equal, or when connected by pairs of at least
    `threshold` Jaccard similarity over runs of `shingle_characters` characters; shorter
    lines repeat only equal ones.  The first occurrence is that in the least `doc_id`
    (null last), then the earliest line.  All rows stay, a document whose lines all repeat
    earlier ones with an empty text; a null text stays null.  Rows that repeat both doc_id and
    text count as one document.  All columns stay; `n_lines` and `n_removed` count the
    lines of a document that hold text, and those removed.

    With the default bands, two lines of similarity 0.8 meet with a probability of 0.99.
    """
    trimmed = lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r"))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    lines = keyed.select("doc_id", "_key", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")).select(
        "doc_id", "_key", "line_no", trimmed(F.col("raw")).alias("text")
    ).where("text <> ''")
    identified = lines.select(F.xxhash64("text").alias("id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, where = np.unique(batch.column(0).to_numpy(), return_index=True)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for at, part in slices(batch.column(1).take(pa.array(where)), KEYED_BYTES):
                keys, full = line_keys(part, shingle_characters, bands, rows)
                found.append((np.repeat(own[at + full], bands), keys.ravel()))
            yield packed_buckets(*map(np.concatenate, zip(*found)))

    groups = similar_groups(
        in_shared_buckets(identified.mapInArrow(sign, "part int, pairs binary")),
        identified,
        lambda texts: character_sets(texts, shingle_characters),
        threshold,
    )
    placed = stored(
        lines.select("doc_id", "_key", "line_no", F.xxhash64("text").alias("id"))
        .join(groups, "id", "left")
        .select("doc_id", "_key", "line_no", F.coalesce("class_id", "id").alias("class"))
    )
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_key", "line_no")
    heads = placed.groupBy("class").agg(F.min(place).alias("head"), F.max(place).alias("end")).where("head < end").drop("end")
    gone = (
        placed.join(heads, "class")
        .where((F.col("_key") != F.col("head._key")) | (F.col("line_no") != F.col("head.line_no")))
        .groupBy("_key", F.expr("line_no div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(line_no % 64 as int))")).alias("bits"))
        .groupBy("_key")
        .agg(_placed_words(F.sort_array(F.collect_list(F.struct("word", "bits")))).alias("_gone"), F.sum(F.bit_count("bits")).cast("int").alias("_n_gone"))
    )
    split = F.split("text", "\n")
    rest = F.filter(split, lambda line, at: F.coalesce(F.getbit(F.get("_gone", F.floor(at / 64).cast("int")), at % 64), F.lit(0)) == 0)
    texts = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    full = F.size(F.filter(split, lambda line: trimmed(line) != ""))
    return (
        keyed.join(stored(gone), "_key", "left")
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(full))
        .withColumn("n_removed", F.coalesce("_n_gone", F.lit(0)))
        .withColumn("text", texts)
        .drop("_key", "_gone", "_n_gone")
    )
