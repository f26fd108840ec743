"""Documents that hold passages of benchmark items, also reworded ones.

A passage can only pass for an item if it shares enough words with it, so it also holds
some of the item's rarer words.  Those words find the places to compare, and no accepted
passage is missed.  A longest common subsequence of words then decides, and for reworded
items the words of the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.near_dedup import SLOT_BITS, word_frequencies
from quorum.llm.words import slices, slots, spaced, word_reader


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, by one pass of bit operations over the text."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | (1 << i)
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        hit = row & places.get(word, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


@dataclass
class Probes:
    """Words that find the items: sorted hashes with the probe of each; a probe's item and how many of its words a place must hold."""

    words: np.ndarray
    probes: np.ndarray
    items: np.ndarray
    needed: np.ndarray


def item_probes(items: list[tuple[int, np.ndarray, np.ndarray]], frequencies: np.ndarray, texts: int, overlap: float, reworded: float, answer: float) -> Probes:
    """Two probes for each item, one for either way to pass for it.

    A passage that shares t of n words lacks n - t, so of the n - t + m rarest it has m, for any
    m up to t.  The m is taken that the fewest other texts should reach.  A reworded passage is
    found by the words of the answer, or by those of the item if the answer is short.
    """
    words, owners, needed = [], [], []
    rates = (frequencies + 1) / (texts + 1)
    for i, (_, own, end) in enumerate(items):
        for sought, share in ((own, overlap), (end, answer) if len(end) >= 4 else (own, reworded)) if len(end) else ((own, 1.0),):
            shared = max(1, math.ceil(share * len(sought) - 1e-9))
            rate = rates[slots(sought, SLOT_BITS)]
            order, m = np.argsort(rate, kind="stable"), np.arange(1, shared + 1)
            # The chance of m hits, where hits come singly at these rates, is about rate ** m / m!.
            chance = m * np.log(np.cumsum(rate[order])[len(sought) - shared :]) - np.cumsum(np.log(m))
            needed.append(int(m[np.argmin(chance)]))
            words.append(np.unique(sought[order[: len(sought) - shared + needed[-1]]]))
            owners.append(i)
    word, probe = np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])
    order = np.argsort(word, kind="stable")
    return Probes(word[order], probe[order], np.array(owners), np.array(needed))


def is_short(item: np.ndarray, common: np.ndarray) -> bool:
    """Whether an item has fewer than four different words that are not `common`."""
    return len(np.unique(item[~common[slots(item, SLOT_BITS)]])) < 4


def common_slots(n: int, frequencies: np.ndarray, items: list[np.ndarray]) -> np.ndarray:
    """Which slots of hashed words are common: in over a tenth of the texts and of the items, and in more than two items.

    So the words of an item that has leaked into many texts are not.
    """
    in_items = np.bincount(np.concatenate([np.unique(slots(item, SLOT_BITS)) for item in items]), minlength=len(frequencies))
    return (frequencies > 0.1 * n) & (in_items > max(2, 0.1 * len(items)))


def last_quarter(item: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The last quarter of an item's words, or more until it has two that are not `common`."""
    rare = np.flatnonzero(~common[slots(item, SLOT_BITS)])
    start = len(item) - max(1, len(item) // 4)
    return item[min(start, rare[-2] if len(rare) > 1 else 0) :]


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: float = 0.7,
    reworded: float = 0.5,
    answer: float = 0.8,
) -> DataFrame:
    """The benchmark items that each document holds.

    `docs` needs `doc_id` and `text`; `benchmark` has `item_id`, `text` and perhaps `answer`.
    Returns one row per document: `doc_id`, `text_id` (a hash that equal texts share), `items`
    (all items it holds, by id, each with its `overlap`: the share of the item's words that the
    document has in order near one place), `item_id` and `overlap` of the best of them (null and
    0 if none; of equals the lowest id) and `contaminated`, whether there are any.  A document
    holds an item from `overlap` on, and from `reworded` on if it has there a share `answer` of
    the answer's words in order; an item without an answer is checked by its last quarter, or more of it if that has
    fewer than two words outside the most common ones.  Null counts as empty; items without
    words match nothing.  An item with fewer than four different words outside the most common
    ones says too little for a part of it to count, so a document must hold all its words in a row.

    A place has three times as many words as the item, and places start at every item's length,
    so each passage of up to twice the item's length lies in one.
    """
    spark = docs.sparkSession
    text = spaced(F.coalesce("text", F.lit("")))
    answers = spaced(F.coalesce("answer", F.lit(""))) if "answer" in benchmark.columns else F.lit("")
    asked = benchmark.where("item_id is not null").select("item_id", text.alias("text"), answers.alias("answer")).toPandas().sort_values("item_id")
    read = word_reader()
    tokens = lambda column: (lambda found: np.split(found.hashes, found.first[1:-1]))(read(pa.array(column, pa.string()))) if len(column) else []
    items = [(int(i), words, end) for i, words, end in zip(asked["item_id"], tokens(asked["text"]), tokens(asked["answer"])) if len(words)]
    found = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"), text.alias("text"))
    held = "array<struct<item_id:bigint,overlap:double>>"
    if not items:
        return _with_best(found.drop("text").withColumn("items", F.array().cast(held)))
    n, frequencies = word_frequencies(docs.select(text.alias("text")))
    common = common_slots(n, frequencies, [words for _, words, _ in items])
    items = [(i, words, words[:0] if is_short(words, common) else end if len(end) else last_quarter(words, common)) for i, words, end in items]
    probes = item_probes(items, frequencies, n, overlap, reworded, answer)
    kind = f"doc_id {dict(found.dtypes)['doc_id']}, text_id bigint, items {held}"
    return _with_best(found.mapInArrow(_search(spark, items, probes, (overlap, reworded, answer)), kind))


def _with_best(found: DataFrame) -> DataFrame:
    best = F.array_max(F.transform("items", lambda i: F.struct(i["overlap"].alias("overlap"), (-i["item_id"]).alias("order"))))
    return found.withColumns({"item_id": -best["order"], "overlap": F.coalesce(best["overlap"], F.lit(0.0)), "contaminated": F.size("items") > 0}).select(
        "doc_id", "text_id", "item_id", "overlap", "contaminated", "items"
    )


def _search(spark, items: list, probes: Probes, limits: tuple[float, float, float]):
    shared = spark.sparkContext.broadcast((items, probes))
    overlap, reworded, answer = limits

    def accepted(words: float, own: int, ends: float, end: int) -> bool:
        return words >= overlap * own - 1e-9 or (words >= reworded * own - 1e-9 and ends >= answer * end - 1e-9)

    def checked(own: list[int], end: list[int], near: list[int]) -> tuple[float, bool]:
        """Share of the item's words that stand in order in a place, and whether it passes for the item."""
        if not end:
            whole = any(near[i : i + len(own)] == own for i, word in enumerate(near) if word == own[0])
            return float(whole), whole
        held = set(near)
        # In any order there are at least as many, which is quick to see.
        if not accepted(sum(map(held.__contains__, own)), len(own), sum(map(held.__contains__, end)), len(end)):
            return 0.0, False
        shared = common_words(own, near)
        return shared / len(own), accepted(shared, len(own), common_words(end, near), len(end))

    def places(hashes: np.ndarray, first: np.ndarray, known: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
        """Text, item and start of every place that holds enough words of one of the item's probes."""
        index = shared.value[1]
        at = np.flatnonzero(known[slots(hashes, SLOT_BITS)])
        lo, hi = (np.searchsorted(index.words, hashes[at], side) for side in ("left", "right"))
        times = hi - lo
        if not times.any():
            return []
        probe = index.probes[np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())]
        at = np.repeat(at, times)
        text = np.searchsorted(first, at, "right") - 1
        # Two steps before each text's first keep its places apart from those of the text before.
        begin = first[:-1] + 2 * np.arange(1, len(first))
        total = int(first[-1]) + 2 * len(first)
        steps, counts = np.unique(probe * total + begin[text] + (at - first[text]) // lengths[index.items[probe]], return_counts=True)
        starts = np.unique(np.concatenate([steps - 2, steps - 1, steps]))
        held = np.zeros(len(starts), np.int64)
        for ahead in range(3):
            held[np.searchsorted(starts, steps - ahead)] += counts
        starts = starts[held >= index.needed[starts // total]]
        item, step = index.items[starts // total], starts % total
        text = np.searchsorted(begin - 2, step, "right") - 1
        return sorted(set(zip(text.tolist(), item.tolist(), ((step - begin[text]) * lengths[item]).tolist())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = word_reader()
        items, probes = shared.value
        lengths, known = np.array([len(words) for _, words, _ in items]), np.zeros(1 << SLOT_BITS, bool)
        known[slots(probes.words, SLOT_BITS)] = True
        lists = [(own.tolist(), end.tolist()) for _, own, end in items]
        for batch in batches:
            held: list[dict[int, float]] = [{} for _ in range(len(batch))]
            for first_row, part in slices(batch.column(2)):
                found = read(part)
                for text, item, start in places(found.hashes, found.first, known, lengths):
                    begin, end = found.first[text], found.first[text + 1]
                    near = found.hashes[begin + max(start, 0) : min(begin + start + 3 * lengths[item], end)].tolist()
                    share, hit = checked(*lists[item], near)
                    if hit:
                        own = held[first_row + text]
                        own[items[item][0]] = max(own.get(items[item][0], 0.0), share)
            rows = [[{"item_id": item, "overlap": share} for item, share in sorted(own.items())] for own in held]
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, kind)], ["doc_id", "text_id", "items"])

    return run
