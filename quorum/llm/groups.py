"""Groups of similar texts: from texts that share a bucket to verified links to connected groups.

A task gets whole buckets with their texts, compares them there by one matrix product
and returns only the links that connect them, so pairs are never rows.  A bucket of too many
texts is first split into blocks.  Blocks of such a bucket meet each other only
as far as the first comparison has left texts outside the bucket's main group.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum.llm.stored import only_ids, stored

BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 20
PAIRED_TEXTS = 6
VOCABULARY = 1 << 14
PART_BITS = 10
GATHERED_ROWS = 1 << 20

#: Weighted elements of the texts of a column: hashes, weights and bounds; text `i` lies between bounds `i` and
#: `i + 1`.  A text has an element once, and an element weighs the same in every text.
Elements = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def jaccard(sides: list[tuple[np.ndarray, np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """Weighted Jaccard similarity of `n` pairs of sets.

    Each side has the hashes, weights and bounds of the pairs' sets, each set sorted by
    hash; set `i` lies between bounds `i` and `i + 1`.  Two empty sets are alike.
    """
    bits = np.uint64(max(1, int(n).bit_length()))
    keys, owners = [], []
    for hashes, _, first in sides:
        owners.append(np.repeat(np.arange(n), np.diff(first)))
        keys.append((owners[-1].astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    total = sum(np.bincount(o, weights=side[1], minlength=n) for o, side in zip(owners, sides))
    both = np.zeros(n)
    if len(keys[0]) and len(keys[1]):
        at = np.minimum(np.searchsorted(keys[1], keys[0]), len(keys[1]) - 1)
        hit = keys[1][at] == keys[0]
        both = np.bincount(owners[0][hit], weights=np.minimum(sides[0][1][hit], sides[1][1][at[hit]]), minlength=n)
    return np.where(total > 0, both / np.maximum(total - both, 1e-12), 1.0)


def similarity_matrix(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every two of the sets, which share their elements' weights."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    total = np.bincount(owner, weights=weights, minlength=n)
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count > 1
    kept = np.flatnonzero(shared[column])
    kept = kept[np.argsort(column[kept], kind="stable")]
    column, owner, root = (np.cumsum(shared) - 1)[column[kept]], owner[kept], np.sqrt(weights[kept])
    both, width = np.zeros((n, n)), int(shared.sum())
    for lo in range(0, width, VOCABULARY):
        own = slice(*np.searchsorted(column, [lo, lo + VOCABULARY]))
        sets = np.zeros((n, min(VOCABULARY, width - lo)), np.float32)
        sets[owner[own], column[own] - lo] = root[own]
        both += sets @ sets.T
    return both / np.maximum(total[:, None] + total - both, 1e-12)


def bucket_links(buckets: np.ndarray, texts: pa.Array, elements: Elements, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all similar texts of each bucket; rows of a bucket lie together."""
    hashes, weights, first = elements(texts)
    edges = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(np.append(edges, len(buckets)))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in range(2, PAIRED_TEXTS + 1):
        i, j = np.triu_indices(n, 1)
        starts = edges[sizes == n][:, None]
        left.append((starts + i).ravel())
        right.append((starts + j).ravel())
    a, b = np.concatenate(left), np.concatenate(right)
    alike = np.zeros(len(a), bool)
    for lo in range(0, len(a), 500):
        sides = []
        for rows in (a[lo : lo + 500], b[lo : lo + 500]):
            length = first[rows + 1] - first[rows]
            bounds = np.concatenate([[0], np.cumsum(length)])
            at = np.repeat(first[rows] - bounds[:-1], length) + np.arange(bounds[-1])
            sides.append((hashes[at], weights[at], bounds))
        alike[lo : lo + 500] = jaccard(sides, len(sides[0][2]) - 1) >= threshold - 1e-6
    left, right = [a[alike]], [b[alike]]
    for start, n in zip(edges[sizes > PAIRED_TEXTS], sizes[sizes > PAIRED_TEXTS]):
        own = slice(first[start], first[start + n])
        near = similarity_matrix(hashes[own], weights[own], first[start : start + n + 1] - first[start]) >= threshold - 1e-6
        np.fill_diagonal(near, True)
        label, before = np.arange(n), None
        while before is None or (label != before).any():
            before, label = label, np.where(near, label, n).min(axis=1)
        left.append(start + label)
        right.append(start + np.arange(n))
    return np.concatenate(left), np.concatenate(right)


def components(links: DataFrame) -> DataFrame:
    """Union-find over a table of links: (`id`, `class_id`) of every id but the least of each connected group.

    `links` has bigint columns `a` and `b`; `class_id` is the least id of the group.
    Each round hangs the neighbours of every id on their least one, first the larger
    neighbours and then the smaller, which halves paths; it ends when nothing moves.
    A well-connected id is never gathered in one task.
    """
    state = lambda edges: edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "class_id"))).first()
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("class_id")).distinct()
    )
    now = state(edges)
    while now[0]:
        ways = edges.unionByName(edges.select(F.col("class_id").alias("id"), F.col("id").alias("class_id")))
        least = ways.groupBy("id").agg(F.min("class_id").alias("low"))
        larger = (
            ways.join(least, "id")
            .where("class_id > id")
            .select(F.col("class_id").alias("id"), F.least("id", "low").alias("class_id"))
            .distinct()
        )
        least = larger.groupBy("id").agg(F.min("class_id").alias("low"))
        smaller = larger.join(least, "id")
        edges = stored(
            smaller.where("class_id > low")
            .select(F.col("class_id").alias("id"), F.col("low").alias("class_id"))
            .unionByName(least.withColumnRenamed("low", "class_id"))
            .distinct()
        )
        before, now = now, state(edges)
        if before == now:
            break
    return edges


def packed_buckets(ids: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pairs of an id and a bucket (bigint) as a few rows for `in_shared_buckets`: `part`, which the bucket decides, and its `pairs`."""
    part = (buckets.view(np.uint64) >> np.uint64(64 - PART_BITS)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    count = np.bincount(part, minlength=1 << PART_BITS)
    pairs = np.stack([ids[order], buckets[order]], axis=1)
    own = np.flatnonzero(count)
    ends = np.append(0, np.cumsum(count[own]) * 16).astype(np.int32)
    packs = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(pairs)])
    return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), packs], ["part", "pairs"])


def in_shared_buckets(packs: DataFrame) -> DataFrame:
    """(`id`, `bucket`) of the pairs in `packs` whose bucket has several ids, from rows that `packed_buckets` made.

    Most buckets have one id, so their pairs never become rows.  A task keeps one pair of each bucket
    of a part and hands on the others as they come, so a large bucket takes no more memory than a small one.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, told, new = np.zeros((0, 2), np.int64), np.zeros(0, bool), []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new += [np.frombuffer(pack.as_buffer(), np.int64).reshape(-1, 2) for pack in batch["pairs"]]
                if sum(map(len, new)) < max(GATHERED_ROWS, len(seen)):
                    continue
            pairs, told = np.concatenate([seen, *new]), np.append(told, np.zeros(sum(map(len, new)), bool))
            if not len(pairs):
                continue
            order = np.argsort(pairs[:, 1], kind="stable")
            pairs, told = pairs[order], told[order]
            start = np.flatnonzero(np.append(True, pairs[1:, 1] != pairs[:-1, 1]))
            size = np.diff(np.append(start, len(pairs)))
            several = np.logical_or.reduceat(pairs[:, 0] != np.repeat(pairs[start, 0], size), start) | told[start]
            found = pairs[np.repeat(several, size) & ~told]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["id", "bucket"])
            seen, told, new = pairs[start], several, []

    return packs.groupBy("part").applyInArrow(shared, "id bigint, bucket bigint")


def similar_groups(buckets: DataFrame, texts: DataFrame, elements: Elements, threshold: float) -> DataFrame:
    """Connected groups of texts of at least `threshold` weighted Jaccard similarity among those that share a bucket.

    `buckets` has (`id`, `bucket`), where copies of a text share their id; `texts` has
    (`id`, `text`) of all texts, copies too.  Returns (`id`, `class_id`) as `components` does.
    """
    # One shuffle finds the shared buckets; rows of a large bucket spill to disk, not to memory.
    whole = Window.partitionBy("bucket")
    shared = buckets.withColumns({"low": F.min("id").over(whole), "high": F.max("id").over(whole)}).where("low < high")
    members = stored(shared.select("id", "bucket").distinct())
    found = stored(only_ids(texts, stored(members.select("id").distinct()), "id").distinct())
    sized = members.join(found.select("id", F.octet_length("text").alias("size")), "id")
    # Similar texts share several buckets; of buckets with the same texts one is enough.
    same = sized.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"), F.bit_xor(F.xxhash64("id")).alias("texts"))
    kept = stored(
        same.groupBy("n", "bytes", "texts")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "bytes", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).alias("blocks"))
    )
    placed = members.join(kept, "bucket").withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), "blocks"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket").combine_chunks()
        buckets, ids = table["bucket"].to_numpy(), table["id"].to_numpy()
        size = np.cumsum(pc.binary_length(table["text"]).to_numpy())
        edges = np.append(np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])), len(buckets))
        a, b, lo = [], [], 0
        while lo < len(buckets):
            most = np.searchsorted(size, (size[lo - 1] if lo else 0) + BLOCK_BYTES // 2, "right")
            hi = max(edges[np.searchsorted(edges, most, "right") - 1], edges[np.searchsorted(edges, lo, "right")])
            left, right = bucket_links(buckets[lo:hi], table["text"].slice(lo, hi - lo).combine_chunks(), elements, threshold)
            a.append(ids[lo + left])
            b.append(ids[lo + right])
            lo = hi
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    def links(rows: DataFrame, total: int) -> DataFrame:
        """Links within each bucket of (`id`, `bucket`); a call of `compare` gets many small buckets."""
        tasks = max(total // (2 * BLOCK_BYTES), 1) * 2
        own = rows.join(found, "id").select("bucket", "id", "text", F.pmod(F.xxhash64("bucket"), F.lit(tasks)).alias("task"))
        compared = own.groupBy("task").applyInArrow(lambda table: compare(table.drop_columns(["task"])), "a bigint, b bigint")
        return stored(compared.where("a <> b"))

    total = kept.agg(F.sum("bytes"), F.max("blocks")).first()
    near = links(placed.select("id", F.xxhash64("bucket", "block").alias("bucket")), total[0] or 0)
    groups = components(near)
    if (total[1] or 0) <= 1:
        return groups
    split = stored(
        placed.where("blocks > 1").join(groups, "id", "left").select("bucket", "blocks", "block", "id", F.coalesce("class_id", "id").alias("class_id"))
    )
    main = split.groupBy("bucket", "class_id").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(F.max_by("class_id", "n").alias("main"), F.count(F.lit(1)).alias("classes"))
    rest = split.join(main.where("classes > 1"), "bucket")
    # Texts outside the main group meet all texts of their bucket: their blocks meet every block.
    apart = rest.where("class_id <> main")
    n_apart = apart.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    part = F.pmod(F.xxhash64("id", F.lit(2)), "parts")
    rest = rest.join(n_apart, "bucket")
    met = stored(
        rest.select("bucket", "block", "id", every("parts").alias("part"))
        .unionByName(rest.where("class_id <> main").select("bucket", "id", part.alias("part"), every("blocks").alias("block")))
        .select("id", F.xxhash64("bucket", "block", "part").alias("bucket"))
        .distinct()
    )
    across = links(met, met.join(found, "id").agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    return components(across.unionByName(groups.select(F.col("class_id").alias("a"), F.col("id").alias("b"))))
