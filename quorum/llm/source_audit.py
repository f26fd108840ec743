"""How far the sources of a corpus use words differently, per language, in exact whole numbers.

The words that a language keeps form a minimal transducer.  All texts run through it to be counted
again by ordinal, so only numbers move between tasks, and equal values are ranked by ordinal.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.llm import transducer
from quorum.llm.stored import stored
from quorum.llm.words import slices, text_buffers

LEAST_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
PASS_BYTES = 64 << 20
NOT_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
CELLS = 1 << 22


def _read(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """`lang` and `term` of every term in at least `least_docs` documents of its language."""
    words = F.array_distinct(F.split(F.translate("text", ascii_uppercase, ascii_lowercase), NOT_TERM))
    terms = docs.select("lang", F.explode(words).alias("term")).where("term <> ''")
    return terms.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_docs).drop("n")


def vocabulary(terms: DataFrame) -> DataFrame:
    """The terms of each language as transducers, cut by range of terms where there are very many.

    Returns `lang`, `first` (the first 8 bytes of the least term, as a number in the same order), `terms`, the transducer's arrays as bytes,
    `n_bytes` of these, and `base`, the terms of the language that sort before this part.  Terms that share 8 bytes share a part.
    """
    fields = "root int, label binary, target binary, before binary, final binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, terms = None, []

        def part() -> pa.RecordBatch:
            t = transducer.build([term.encode() for term in terms])
            first = int.from_bytes(terms[0].encode()[:8].ljust(8, b"\0"), "big") - (1 << 63)
            row = {"lang": lang, "first": first, "terms": terms, "root": t.root}
            row |= {name: getattr(t, name).tobytes() for name in ("label", "target", "before", "final")}
            return pa.RecordBatch.from_pylist([row], schema=kind)

        kind = pa.schema(
            [("lang", pa.string()), ("first", pa.int64()), ("terms", pa.list_(pa.string())), ("root", pa.int32())]
            + [(name, pa.binary()) for name in ("label", "target", "before", "final")]
        )
        for batch in batches:
            for own, term in zip(batch["lang"].to_pylist(), batch["term"].to_pylist()):
                if own != lang and terms:
                    yield part()
                    terms = []
                lang = own
                terms.append(term)
        if terms:
            yield part()

    start = F.substring(F.col("term").cast("binary"), 1, 8)
    placed = terms.repartitionByRange("lang", start).sortWithinPartitions("lang", "term")
    parts = stored(placed.mapInArrow(read, f"lang string, first bigint, terms array<string>, {fields}"))
    earlier = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.select("lang", "first", F.size("terms").alias("n"), F.octet_length("label").alias("m"))
    base = F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")
    return parts.join(sizes.select("lang", "first", base, (F.col("m") * 10).cast("bigint").alias("n_bytes")), ["lang", "first"])


class LoadedTerms:
    """Transducers of several languages and ranges, joined into one table of arcs."""

    def __init__(self, parts: list[dict]):
        parts = sorted(parts, key=lambda p: (p["lang"], p["first"]))
        read = lambda name, kind: [np.frombuffer(p[name], kind) for p in parts]
        labels = read("label", np.uint8)
        shift = np.cumsum([0, *map(len, labels)])[:-1]
        self.all = transducer.Transducer(
            0,
            np.concatenate(labels),
            np.concatenate([t + s for t, s in zip(read("target", np.int32), shift)]),
            np.concatenate(read("before", np.int32)),
            np.concatenate(read("final", bool)),
        )
        self.root = np.array([p["root"] for p in parts]) + shift
        self.first, self.base = (np.array([p[name] for p in parts], np.int64) for name in ("first", "base"))
        names = [p["lang"] for p in parts]
        self.range = {lang: (names.index(lang), names.index(lang) + names.count(lang)) for lang in set(names)}

    def ordinals(self, lang: str, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        lo, hi = self.range.get(lang, (0, 0))
        if lo == hi:
            return np.full(len(start), -1)
        key = np.zeros(len(start), np.uint64)
        for k in range(8 if hi - lo > 1 else 0):
            at = start + k
            key = (key << np.uint64(8)) | np.where(at < end, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)
        part = lo + np.maximum(np.searchsorted(self.first[lo:hi], (key ^ np.uint64(1 << 63)).view(np.int64), "right") - 1, 0)
        found = transducer.ordinals(self.all, data, start, end, self.root[part])
        return np.where(found < 0, -1, found + self.base[part])


def _lowered() -> tuple[np.ndarray, np.ndarray]:
    """For each byte: its lower case, and whether it belongs to a term."""
    byte = np.arange(256)
    upper, lower = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    return np.where(upper, byte + 32, byte).astype(np.uint8), upper | lower | (byte >= 128)


def term_counts(docs: DataFrame, parts: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Occurrences `n` of each kept term (`ordinal`) in each `lang` and `source` that has it.

    The transducers go to the tasks in sets of at most `pass_bytes` (one part at least); the texts are read once for each set.
    """
    sizes = sorted(parts.select("lang", "first", "n_bytes").collect())
    sets, room = [], 0
    for lang, first, n in sizes:
        if not sets or room + n > pass_bytes:
            sets.append([])
            room = 0
        sets[-1].append((lang, first))
        room += n
    found = None
    for members in sets:
        (low_lang, low), (high_lang, high) = members[0], members[-1]
        own = F.struct("lang", "first").between(F.struct(F.lit(low_lang), F.lit(low)), F.struct(F.lit(high_lang), F.lit(high)))
        loaded = parts.where(own).drop("terms", "n_bytes").toArrow().to_pylist()
        counts = _counted(docs, docs.sparkSession.sparkContext.broadcast(loaded))
        found = counts if found is None else found.unionByName(counts)
    if found is None:
        return docs.sparkSession.createDataFrame([], "lang string, source string, ordinal bigint, n bigint")
    return found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _counted(docs: DataFrame, shared) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, (lower, inside) = LoadedTerms(shared.value), _lowered()
        for batch in batches:
            keys = pa.table([batch["lang"], batch["source"]], ["lang", "source"])
            group = keys.append_column("row", pa.array(range(len(batch)))).group_by(["lang", "source"]).aggregate([("row", "list")])
            for lang, source, rows in zip(*(group[name].to_pylist() for name in ("lang", "source", "row_list"))):
                counts = []
                for _, texts in slices(batch["text"].take(pa.array(rows)), 1 << 20):
                    data, at = text_buffers(texts)
                    is_term = np.append(inside[data], False)
                    edge = np.append(True, ~is_term[:-1])
                    edge[at] = True
                    start = np.flatnonzero(is_term & edge)
                    stop = np.flatnonzero(~is_term | edge)
                    end = stop[np.searchsorted(stop, start, "right")]
                    if len(start):
                        counts.append(np.unique(terms.ordinals(lang, lower[data], start, end), return_counts=True))
                if counts:
                    ordinal, n = (np.concatenate(c) for c in zip(*counts))
                    ordinal, n = ordinal[ordinal >= 0], n[ordinal >= 0]
                    same = [pa.array([value] * len(n), pa.string()) for value in (lang, source)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(ordinal), pa.array(n)], ["lang", "source", "ordinal", "n"])

    return docs.select("lang", "source", "text").mapInArrow(read, "lang string, source string, ordinal bigint, n bigint")


def _share(n: str, total: str) -> Column:
    """`1 + floor(SCALE * (n + 1) / total)` of two SQL expressions, exact for any counts."""
    return F.expr(f"1 + (cast({n} + 1 as decimal(19, 0)) * {SCALE}) div cast({total} as decimal(19, 0))")


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language, the divergence summed over all kept terms."""
    known = {}
    for row in groups.select("lang", "place", "none").orderBy("lang", "place").toLocalIterator():
        known.setdefault(row["lang"], []).append(row["none"])
    shared = shares.sparkSession.sparkContext.broadcast({lang: np.array(none) for lang, none in known.items()})
    terms = shares.groupBy("lang", "ordinal").agg(F.collect_list("place").alias("place"), F.collect_list("p").alias("p"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none, sums = shared.value, {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in set(langs):
                rows = np.flatnonzero(langs == lang)
                size = len(none[lang])
                total = sums.setdefault(lang, np.zeros((size, size), np.int64))
                step = max(1, CELLS // size)
                for lo in range(0, len(rows), step):
                    part = pa.array(rows[lo : lo + step])
                    place, p = batch["place"].take(part), batch["p"].take(part)
                    table = np.tile(none[lang], (len(part), 1))
                    table[np.repeat(np.arange(len(part)), place.value_lengths().to_numpy()), place.flatten().to_numpy()] = p.flatten().to_numpy()
                    for i in range(size):
                        away = table[:, i : i + 1] - table
                        total[i] += (away * away // table).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(total.ravel())], ["lang", "place", "other", "value"])

    sums = terms.mapInArrow(read, "lang string, place bigint, other bigint, value bigint")
    return sums.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    `docs` needs `text`, `lang` and `source`; null is an empty string in each, other columns are
    ignored.  Terms are runs of letters and non-ASCII characters with A to Z in lower case; a language keeps those in at least
    `least_docs` of its documents.  With V kept terms, N their occurrences in a group and n those of one term, the group gives it a share
    of `p = 1 + floor(10**9 * (n + 1) / (N + V))`.  A share p diverges from q by `floor((p - q)**2 / q)`.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (greatest value first, then the item in byte order).
    In part `pair`, items are the other sources of the language and values sum the divergence from
    their shares over all kept terms (0 without any).  In part `term`, items are the `top_terms` terms that the source has and uses more
    than its language does.  An empty table gives no rows.

    Sources are numbered on the driver: one number for each language and source, as the result has a row for each two of them.
    """
    docs = _read(docs)
    parts = stored(vocabulary(stored(kept_terms(docs, least_docs))))
    counts = stored(term_counts(docs, parts, pass_bytes))
    kept = parts.groupBy("lang").agg(F.sum(F.size("terms")).alias("v"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
    order = Window.partitionBy("lang").orderBy("source")
    total = F.coalesce("n", F.lit(0)) + F.coalesce("v", F.lit(0))
    none = F.when(total > 0, _share("0", "coalesce(n, 0) + coalesce(v, 0)")).otherwise(1)
    language = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("lang")) + F.coalesce("v", F.lit(0))
    groups = stored(groups.select("lang", "source", total.alias("total"), language.alias("language"), none.alias("none"), (F.row_number().over(order) - 1).cast("bigint").alias("place")))

    shares = stored(counts.join(groups, ["lang", "source"]).select("lang", "source", "place", "ordinal", "n", "language", _share("n", "total").alias("p")))
    others = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("place <> other").join(_pair_sums(shares, groups), ["lang", "place", "other"], "left")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("value", F.coalesce("value", F.lit(0))).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    whole = shares.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"), F.max("language").alias("language"))
    expected = whole.select("lang", "ordinal", _share("n", "language").alias("q"))
    used_more = shares.join(expected, ["lang", "ordinal"]).where("p > q").withColumn("value", F.expr("((p - q) * (p - q)) div q"))
    by_ordinal = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    best = used_more.withColumn("rank", F.row_number().over(by_ordinal)).where(F.col("rank") <= top_terms)
    names = parts.select("lang", "base", F.posexplode("terms").alias("at", "item")).select("lang", (F.col("base") + F.col("at")).alias("ordinal"), "item")
    terms = best.join(names, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.unionByName(terms)
