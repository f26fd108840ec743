"""Training sequences of several permitted lengths, filled by best fit."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorum.llm.token_counts import token_encoder, tokenizer_files

LENGTHS = (2048, 4096, 8192, 16384)
#: The length at which attention costs as much as all other work on a sequence.
ATTENTION = 32_768
BLOCK_PARTS = 50_000
BLOCK_TOKENS = 1 << 22


def sequence_cost(length: int, overhead: int, attention: int) -> float:
    """Cost of a training sequence: its length, a fixed part, and attention, which grows with the square of the length."""
    return overhead + length + length * length / attention


def pack(sizes: np.ndarray, lengths: tuple[int, ...], overhead: int, attention: int = ATTENTION) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each size, and the length of each bin.

    Sizes go from large to small into the open bin with the least room that holds them.  Where
    none does, each permitted length is tried on the sizes still to place: the largest that fit fill it up, and the
    length opens whose `sequence_cost` for each unit of such content is least.  So short bins take what fills them well, and
    longer ones open for sizes that would leave them half empty.  In the
    end every bin shrinks to the least permitted length that holds its contents.
    """
    lengths = tuple(sorted(lengths))
    cost = {c: sequence_cost(c, overhead, attention) for c in lengths}
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order].tolist()
    below = [-size for size in falling]

    def content(i: int, length: int) -> int:
        """What a new bin would hold: size `i` and the largest later ones that fit."""
        room, at = length - falling[i], i + 1
        while room and at < len(falling):
            at = bisect_left(below, -room, at)
            if at == len(falling) or not falling[at]:
                break
            # equal sizes go in together
            same = min(bisect_right(below, below[at], at) - at, room // falling[at])
            room -= same * falling[at]
            at += same
        return max(length - room, 1)

    chosen, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    open_bins: dict[int, list[int]] = {}
    rooms: list[int] = []
    for i, (row, size) in enumerate(zip(order.tolist(), falling)):
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            bin_ = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        else:
            room = min((c for c in lengths if c >= size), key=lambda c: (cost[c] / content(i, c), c))
            bin_ = len(used)
            used.append(0)
        chosen[row], offset[row] = bin_, used[bin_]
        used[bin_] += size
        room -= size
        if room not in open_bins:
            open_bins[room] = []
            insort(rooms, room)
        open_bins[room].append(bin_)
    return chosen, offset, np.array([lengths[bisect_left(lengths, u)] for u in used], np.int64)


def packed_sequences(docs: DataFrame, size: Column, lengths: tuple[int, ...] = LENGTHS, overhead: int = 64) -> DataFrame:
    """Where each part of each document goes: one row per part.

    `size` is the length of a document in the unit of `lengths` (null: 0).  A document longer
    than the greatest length is cut into parts of that length and a rest; an empty document is
    one part of size 0.  Returns `doc_id`, `part` (from 0), `part_start` and `part_size` (within
    the document), `sequence_id`, `sequence_length` (one of `lengths`) and `sequence_offset`.
    Parts of a sequence don't overlap, and together with padding they fill it.

    Every task packs the rows that it reads, in blocks of `BLOCK_PARTS` parts, so nothing is
    shuffled and no row waits for another task; only the last sequences of a block may hold
    more padding than one packing of everything would leave.
    """
    most, lengths = max(lengths), tuple(lengths)
    names = ["doc_id", "part", "part_start", "part_size", "sequence_id", "sequence_length", "sequence_offset"]

    def packed(ids: list, task: int, first: int, part: np.ndarray, parts: np.ndarray) -> tuple[int, pa.RecordBatch]:
        bins, offsets, sizes = pack(parts, lengths, overhead)
        columns = [pa.concat_arrays(ids), part, part * most, parts, (task << 36) + first + bins, sizes[bins], offsets]
        return first + len(sizes), pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ids, part, parts, waiting = 0, [], [], [], 0
        task = 0
        for batch in batches:
            task = batch.column(2)[0].as_py() if len(batch) else task
            total = batch.column(1).to_numpy()
            n = np.maximum(-(-total // most), 1)
            for lo in range(0, len(total), 1000):
                own = slice(lo, lo + 1000)
                row = np.repeat(np.arange(len(total))[own], n[own])
                number = np.arange(len(row)) - np.repeat(np.cumsum(n[own]) - n[own], n[own])
                ids.append(batch.column(0).take(pa.array(row)))
                part.append(number)
                parts.append(np.minimum(total[row] - number * most, most))
                waiting += len(row)
                if waiting >= BLOCK_PARTS:
                    first, done = packed(ids, task, first, np.concatenate(part), np.concatenate(parts))
                    yield done
                    ids, part, parts, waiting = [], [], [], 0
        if waiting:
            yield packed(ids, task, first, np.concatenate(part), np.concatenate(parts))[1]

    rows = docs.select("doc_id", F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"), F.spark_partition_id().cast("bigint").alias("task"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{name} bigint" for name in names[1:]))


def packed_tokens(docs: DataFrame, tokenizer: str, ranks: str | None = None, lengths: tuple[int, ...] = LENGTHS, overhead: int = 64) -> DataFrame:
    """The tokens of every document, placed in training sequences: one row per part, as `packed_sequences` with tokens as the unit.

    `tokens` has the part's tokens; those of a sequence, by `sequence_offset`, are its content.
    `tokenizer` and `ranks` are as in `count_tokens`; no special tokens are added, and null
    counts as empty.  A task packs its rows in blocks of about `BLOCK_TOKENS` tokens.
    """
    most, lengths = max(lengths), tuple(lengths)
    files = docs.sparkSession.sparkContext.broadcast(tokenizer_files(tokenizer, ranks))
    names = ["doc_id", "part", "part_start", "part_size", "sequence_id", "sequence_length", "sequence_offset", "tokens"]

    def packed(ids: pa.Array, number: list[int], parts: list[np.ndarray], first: int) -> tuple[int, pa.RecordBatch]:
        sizes, part = np.array([len(p) for p in parts], np.int64), np.array(number, np.int64)
        bins, offsets, filled = pack(sizes, lengths, overhead)
        tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(parts)))
        columns = [part, part * most, sizes, first + bins, filled[bins], offsets]
        return first + len(filled), pa.RecordBatch.from_arrays([ids, *map(pa.array, columns), tokens], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first, ids, number, parts, waiting = token_encoder(*files.value), None, [], [], [], 0
        for batch in batches:
            if first is None and len(batch):
                first = batch.column(2)[0].as_py() << 36
            kind, known = batch.schema.field(0).type, {}
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if text not in known:
                    known[text] = np.asarray(encode(text), np.int32)
                for i in range(max(1, -(-len(known[text]) // most))):
                    ids.append(doc)
                    number.append(i)
                    parts.append(known[text][i * most : (i + 1) * most])
                    waiting += len(parts[-1])
                    if waiting >= BLOCK_TOKENS or len(parts) >= BLOCK_PARTS:
                        first, done = packed(pa.array(ids, kind), number, parts, first)
                        yield done
                        ids, number, parts, waiting = [], [], [], 0
        if parts:
            yield packed(pa.array(ids, kind), number, parts, first)[1]

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.spark_partition_id().cast("bigint").alias("task"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{name} bigint" for name in names[1:-1]) + ", tokens array<int>")
