"""Hashed words, word stems and word shingles of whole Arrow text columns, computed with numpy.

A word is a run of ASCII letters, digits and non-ASCII characters; every other
character separates words.  Callers first pass texts through `spaced` in Spark, which
sets other punctuation, and characters of scripts without spaces, apart.  All
functions work on many texts at once, in slices of bounded size, so that very
long and very many texts need the same memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 17

# The ranges come first, as they are quick to rule out.
SEPARATORS = r"[\x{80}-\x{10FFFF}&&[\p{P}\p{S}\p{Z}\p{Cc}\x{200B}]]"
UNSPACED = r"([\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]\p{M}*)"


def spaced(text: Column) -> Column:
    """The text in lower case, with spaces for non-ASCII punctuation, symbols and spaces.

    Every character of a script that writes no spaces between words becomes a word.
    """
    lower = F.lower(text)
    parted = F.regexp_replace(F.regexp_replace(lower, SEPARATORS, " "), UNSPACED, " $1 ")
    return F.when(F.octet_length(lower) > F.length(lower), parted).otherwise(lower)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of an odd number modulo 2**64, and of its inverse."""
    odd = 0x9E3779B97F4A7C15
    up = np.full(n, odd, dtype=np.uint64)
    down = np.full(n, pow(odd, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for lo, hi in ((48, 58), (65, 91), (97, 123), (128, 256)):
        table[lo:hi] = True
    return table


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and `len + 1` offsets of a text column without nulls."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of consecutive texts of about `most_bytes` together (a longer text is alone), with their first index."""
    _, at = text_buffers(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most_bytes, "right")) - 1)
        yield lo, texts.slice(lo, hi - lo)
        lo = hi


@dataclass
class Words:
    """Words of a run of texts: text `i` has `hashes[first[i]:first[i + 1]]`."""

    hashes: np.ndarray
    first: np.ndarray
    stems: list[np.ndarray]

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_reader(stem_lengths: tuple[int, ...] = ()) -> Callable[[pa.Array], Words]:
    """A function that hashes every word of a text column and, for each given length, its first so many characters.

    A hash is a polynomial over the word's bytes, read off running sums over all bytes.
    Make one reader for a task: it keeps its tables of powers.
    """
    is_word, tables = _word_bytes(), [_powers(2 * SLICE_BYTES)]

    def read(texts: pa.Array) -> Words:
        data, at = text_buffers(texts)
        inside = is_word[data]
        edge = np.empty_like(inside)
        edge[:1], edge[1:] = False, inside[:-1]
        edge[at[:-1][at[:-1] < len(data)]] = False
        starts = np.flatnonzero(inside & ~edge)
        first = np.searchsorted(starts, at)
        if not len(starts):
            return Words(np.zeros(0, np.uint64), first, [np.zeros(0, np.uint64) for _ in stem_lengths])
        edge[-1:], edge[:-1] = False, inside[1:]
        edge[at[1:][at[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~edge) + 1
        if len(data) > len(tables[0][0]):
            tables[0] = _powers(len(data))
        up, down = tables[0]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
        hashed = lambda stop: mixed((sums[stop] - sums[starts]) * down[starts] + (stop - starts).astype(np.uint64))
        stems = []
        if stem_lengths:
            leads = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(max(stem_lengths), len(data)))
            rank = np.searchsorted(leads, starts)
            stems = [hashed(np.minimum(leads[rank + n], ends)) for n in stem_lengths]
        return Words(hashed(ends), first, stems)

    return read


@dataclass
class Shingles:
    """Distinct word shingles of a run of texts: text `i` has `first[i]:first[i + 1]`, in order of hash.

    `counts` says how often a shingle occurs in its text; `weights` multiplies that
    with the mean weight of its words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    first: np.ndarray


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Index of each hash in a table of `2 ** bits` entries."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    value = np.zeros(len(parts[0]), dtype=np.uint64)
    for part in parts:
        value = value * np.uint64(0xD6E8FEB86659FD93) + part
    return mixed(value)


def shingles(found: Words, size: int, word_weights: np.ndarray | None = None) -> Shingles:
    """Distinct runs of `size` words of each text; a shorter text is one shingle of all its words.

    `word_weights` has a weight for every slot of a word's hash; without it all words weigh 1.
    """
    n, h = np.diff(found.first), found.hashes
    each = np.ones(len(h), np.float32) if word_weights is None else word_weights[slots(h, len(word_weights).bit_length() - 1)]
    owner = found.owner
    runs = max(len(h) - size + 1, 0)
    whole = owner[:runs] == owner[size - 1 :]
    value = _joined([h[k : k + runs] for k in range(size)])[whole] if runs else h[:0]
    weight = (sum(each[k : k + runs] for k in range(size)) / np.float32(size))[whole] if runs else each[:0]
    owner = owner[:runs][whole]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        at = found.first[short]
        parts = [np.where(k < n[short], h[np.minimum(at + k, len(h) - 1)], np.uint64(0)) for k in range(size)]
        mean = np.array([each[i : i + m].mean() for i, m in zip(at, n[short])], dtype=np.float32)
        value, weight, owner = np.append(value, _joined(parts)), np.append(weight, mean), np.append(owner, short)
    bits = max(1, int(len(n)).bit_length())
    order = np.argsort((owner.astype(np.uint64) << np.uint64(64 - bits)) | (value >> np.uint64(bits)))
    value, owner, weight = value[order], owner[order], weight[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(value))).astype(np.float32)
    return Shingles(value[at], counts, counts * weight[at], np.searchsorted(owner[at], np.arange(len(n) + 1)))
