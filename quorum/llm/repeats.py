"""Passages that repeat anywhere in a corpus, found byte for byte and cut out of every text.

A window is a run of `length` bytes.  Each window is named by the least hash of its shorter
byte runs ("grams"), so equal windows share a name wherever they stand, and neighbouring
windows mostly do too.  Only runs of windows whose name occurs twice can repeat; they are
compared in full, the rest of the corpus is never sorted or moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.stored import only_ids, stored, without_ids
from quorum.llm.words import _powers, mixed, text_buffers

LENGTH = 400
GRAM = 64
CHUNK = 1 << 21
GROUP = 10_000


class ByteRuns:
    """Hashes of runs of bytes, read off one running sum; a task keeps one for its tables of powers."""

    def __init__(self):
        self.up, self.down = _powers(1 << 16)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self.up):
            self.up, self.down = _powers(2 * len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.down[start])

    def all_of(self, sums: np.ndarray, length: int) -> np.ndarray:
        """The hash of every run of `length` bytes."""
        return mixed((sums[length:] - sums[:-length]) * self.down[: len(sums) - length])


def least_in_window(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values, from running minima of blocks."""
    rows = np.append(x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def window_runs(data: np.ndarray, runs: ByteRuns, length: int, gram: int) -> list[np.ndarray]:
    """Neighbouring windows of one name: first window, number of windows, name, hash of all
    their bytes, and whether the named gram stands there more than once."""
    found = []
    width = length - gram + 1
    for lo in range(0, len(data) - length + 1, CHUNK):
        part = data[lo : lo + CHUNK + length - 1]
        sums = runs.sums(part)
        grams = runs.all_of(sums, gram)
        names = least_in_window(grams, width)
        start = np.append(0, np.flatnonzero(names[1:] != names[:-1]) + 1)
        end = np.append(start[1:], len(names))
        name = names[start]
        again = [np.count_nonzero(grams[a : b + width - 1] == k) > 1 for a, b, k in zip(start, end, name)]
        whole = runs.hashes(sums, start, end + length - 1) + (end - start).astype(np.uint64)
        found.append([lo + start, end - start, name.view(np.int64), whole.view(np.int64), np.array(again)])
    return [np.concatenate(column) for column in zip(*found)]


def _each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    data, at = text_buffers(texts)
    for lo, hi in zip(at[:-1], at[1:]):
        yield data[lo:hi]


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text, "doc_id").alias("key"), F.xxhash64("doc_id", text).alias("key2"))


def _found_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = ByteRuns()
        for batch in batches:
            found = [window_runs(data, runs, length, gram) for data in _each_text(batch.column(2))]
            if not found:
                continue
            owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            at, n, name, whole, again = (np.concatenate(c) for c in zip(*found))
            keys = [batch.column(i).take(pa.array(owner)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(at, pa.int64()), pa.array(n, pa.int32()), pa.array(name), pa.array(whole), pa.array(again)],
                ["key", "key2", "at", "n", "name", "whole", "again"],
            )

    long = texts.where(F.octet_length("text") >= length).select("key", "key2", "text")
    return long.mapInArrow(read, "key bigint, key2 bigint, at bigint, n int, name bigint, whole bigint, again boolean")


def _windows(batch: pa.RecordBatch, runs: ByteRuns, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a batch of passages: the passage and place of every window, and a hash of its name and bytes."""
    found = [runs.all_of(runs.sums(data), length) for data in _each_text(batch["bytes"])]
    sizes = [len(f) for f in found]
    owner = np.repeat(np.arange(len(found)), sizes)
    place = np.concatenate([np.arange(n) for n in sizes])
    return owner, place, np.concatenate(found)


def _compared_in_groups(passages: DataFrame, length: int) -> DataFrame:
    """Windows of passages met once that stand elsewhere; all passages of a name come in one task, one after the other."""

    def compare(passages: pa.Table, runs: ByteRuns) -> pa.RecordBatch:
        batch = passages.combine_chunks().to_batches()[0]
        owner, place, value = _windows(batch, runs, length)
        name = batch["name"].to_numpy()[owner]
        many = batch["many"].to_numpy(zero_copy_only=False)[owner]
        order = np.lexsort((value, name))
        new = np.append(True, (value[order][1:] != value[order][:-1]) | (name[order][1:] != name[order][:-1]))
        group = np.cumsum(new) - 1
        alone = (np.bincount(group) == 1) & (np.bincount(group, weights=many[order]) == 0)
        hit = order[~alone[group]]
        hit = np.sort(hit[~many[hit]])
        owner, place = owner[hit], place[hit]
        first = np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)) if len(hit) else np.zeros(0, bool)
        start = np.flatnonzero(first)
        n = np.diff(np.append(start, len(hit)))
        rows = pa.array(owner[start])
        at = batch["at"].to_numpy()[owner[start]] + place[start]
        return pa.RecordBatch.from_arrays([batch["key"].take(rows), batch["key2"].take(rows), pa.array(at), pa.array(n, pa.int64())], ["key", "key2", "at", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, waiting = ByteRuns(), []
        for batch in batches:
            if not len(batch):
                continue
            name = batch["name"].to_numpy()
            last = int(np.searchsorted(name, name[-1]))
            if last or (waiting and waiting[-1]["name"][-1].as_py() != name[0]):
                # the names before the last one are complete
                done = [*waiting, batch.slice(0, last)] if last else waiting
                yield compare(pa.Table.from_batches(done), runs)
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield compare(pa.Table.from_batches(waiting), runs)

    return passages.repartition("name").sortWithinPartitions("name").mapInArrow(read, "key bigint, key2 bigint, at bigint, n bigint")


def _compared_by_window(passages: DataFrame, length: int) -> DataFrame:
    """The same for names with very many different passages: every window is a row, so no task holds a whole name."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = ByteRuns()
        for batch in batches:
            if len(batch):
                owner, place, value = _windows(batch, runs, length)
                columns = [batch[name].take(pa.array(owner)) for name in ("key", "key2", "name", "many")]
                at = pa.array(batch["at"].to_numpy()[owner] + place)
                yield pa.RecordBatch.from_arrays([*columns, at, pa.array(value.view(np.int64))], ["key", "key2", "name", "many", "at", "value"])

    windows = stored(passages.mapInArrow(read, "key bigint, key2 bigint, name bigint, many boolean, at bigint, value bigint"))
    place = F.xxhash64("key", "key2", "at")
    same = windows.groupBy("name", "value").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("many").alias("many"))
    repeated = same.where("many or a <> b").select("name", "value")
    return windows.where("not many").join(repeated, ["name", "value"], "left_semi").select("key", "key2", "at", F.lit(1).cast("bigint").alias("n"))


def repeated_windows(texts: DataFrame, length: int, gram: int, group: int) -> DataFrame:
    """Runs of windows (`key`, `key2`, `at`, `n`) whose bytes also start elsewhere."""
    runs = stored(_found_runs(texts, length, gram).withColumn("run", F.monotonically_increasing_id()))
    names = runs.groupBy("name").agg(F.count(F.lit(1)).alias("c"), F.max("again").alias("again"))
    shared = stored(runs.drop("again").join(names.where("c > 1 or again").select("name", F.col("again").alias("inside")), "name"))
    # equal runs of windows repeat as a whole; one of each stands for all of them below
    kinds = stored(shared.groupBy("name", "whole").agg(F.count(F.lit(1)).alias("c"), F.min("run").alias("run"), F.max("inside").alias("inside")))
    copies = shared.join(kinds.where("c > 1").select("name", "whole"), ["name", "whole"], "left_semi")
    whole = copies.select("key", "key2", "at", F.col("n").cast("bigint").alias("n"))

    sizes = kinds.groupBy("name").agg(F.count(F.lit(1)).alias("kinds"))
    open_ = kinds.join(sizes, "name").where("kinds > 1 or (inside and c = 1)")
    asked = open_.select("run", (F.col("c") > 1).alias("many"), (F.col("kinds") > group).alias("hot"))
    wanted = stored(
        shared.join(asked, "run").groupBy("key", "key2").agg(F.collect_list(F.struct("at", "n", "name", "many", "hot")).alias("runs"))
    )
    own = only_ids(texts.drop("doc_id").withColumn("bytes", F.col("text").cast("binary")).drop("text"), wanted.select("key").distinct(), "key")
    cut = F.substring("bytes", (F.col("r.at") + 1).cast("int"), F.col("r.n") + length - 1)
    passages = stored(
        own.join(wanted, ["key", "key2"])
        .select("key", "key2", "bytes", F.explode("runs").alias("r"))
        .select("key", "key2", "r.at", "r.name", "r.many", "r.hot", cut.alias("bytes"))
    )
    parts = [whole, _compared_in_groups(passages.where("not hot").drop("hot"), length), _compared_by_window(passages.where("hot").drop("hot"), length)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, group: int = GROUP) -> DataFrame:
    """Every text without the bytes that repeat elsewhere.

    A byte goes if any string of `length` bytes that covers it also starts at another place of the
    corpus, in the same text or another; all copies go, the first too.  Strings are
    judged on the texts as given and never cross texts.  `docs` needs `doc_id` and `text`; null is an
    empty text, other columns are ignored, and rows that repeat count as copies.  Returns `doc_id`,
    `n_bytes`, `removed` (an array of `start` and `end` in bytes, apart from one another) and
    `kept` (the remaining bytes joined; a cut may fall inside a character).

    `gram` and `group` only affect speed: the length of the byte runs that name windows, and
    the most different passages of one name that are compared inside one task (10,000 have some 2 million windows,
    which take about 100 MB).  Windows of names with more become rows of their own.
    """
    texts = _texts(docs)
    found = repeated_windows(texts, length, gram, group).distinct()
    spans = stored(found.groupBy("key", "key2").agg(F.collect_list(F.struct("at", "n")).alias("runs")))
    keys = stored(spans.select("key").distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for data, runs in zip(batch["bytes"], batch["runs"]):
                data, at = data.as_py(), runs.values.field("at").to_numpy()
                if not len(at):
                    removed.append([])
                    kept.append(data)
                    continue
                end = at + runs.values.field("n").to_numpy() + length - 1
                order = np.argsort(at, kind="stable")
                at, end = at[order], np.maximum.accumulate(end[order])
                new = np.append(True, at[1:] > end[:-1])
                at, end = at[new], end[np.append(new[1:], True)]
                removed.append([{"start": a, "end": b} for a, b in zip(at.tolist(), end.tolist())])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*at.tolist(), len(data)])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    sized = texts.select("doc_id", "key", "key2", F.octet_length("text").cast("bigint").alias("n_bytes"), F.col("text").cast("binary").alias("bytes"))
    changed = only_ids(sized, keys, "key").join(spans, ["key", "key2"], "left").withColumn("runs", F.coalesce("runs", F.array()))
    rest = without_ids(sized, keys, "key").select("doc_id", "n_bytes", F.array().cast("array<struct<start: bigint, end: bigint>>").alias("removed"), F.col("bytes").alias("kept"))
    return changed.mapInArrow(cut, schema).unionByName(rest)
