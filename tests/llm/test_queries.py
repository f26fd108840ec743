"""Corpus jobs and pipeline stages over a small folder of made-up tables, against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from quorum.llm import packing, queries


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


ITEMS = [(i, prose(9000 + i, 40)) for i in range(5)]
COPY = prose(1, 120)


def documents():
    """Invented texts: toxic ones hold a made-up insult, some repeat lines, passages or whole texts."""
    rows = [(i, f"{prose(i, 60)}\n{prose(5000 + i, 30)}") for i in range(400)]
    rows += [(400 + i, f"{prose(400 + i, 25)} you vile grobnik {prose(700 + i, 5)} grobnik") for i in range(100)]
    rows += [(500, COPY), (501, COPY), (502, COPY.replace(" ", "  ")), (503, COPY + " end"), (504, None), (505, ""), (506, " \n ")]
    rows += [(510 + i, f"{prose(800 + i, 50)}\nthis made-up notice stands in many documents\n{prose(850 + i, 20)}") for i in range(8)]
    rows += [(520 + i, f"{prose(900 + i, 50)} {text} {prose(950 + i, 50)}") for i, text in ITEMS]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in documents()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = spark.createDataFrame([(i, 1, int("grobnik" in (t or ""))) for i, t in documents() if i < 500], "doc_id bigint, quality int, toxic int")
    page = "<p>é</p>" * 200
    pages = [(1, "u", page), (7, "v", page), (3, None, page), (4, "w", "small"), (5, "w", "small"), (6, "x", None)]
    tables = {
        "documents": docs,
        "labels": labels,
        "benchmark": spark.createDataFrame(ITEMS, "item_id bigint, text string"),
        "pages": spark.createDataFrame(pages, "page_id bigint, url string, html string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}.parquet")
    return out


def test_exact_duplicates(spark, folder):
    groups = defaultdict(list)
    bare = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    for i, text in documents():
        groups[bare(text)].append((-len(text or ""), i))
    want = {
        (i, min(own)[1], len(own), i == min(own)[1], hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for _, i in own
    }
    assert {tuple(r) for r in queries.exact_duplicate_documents(spark, folder).collect()} == want


def test_archived_pages(spark, folder):
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
    want = set()
    for i, html in pages:
        data = (html or "").encode()
        head = max(j for j, other in pages if other == html) if len(data) >= 1000 else i
        want.add((i, len(data), hashlib.sha1(data).hexdigest(), "response" if head == i else "revisit", None if head == i else head))
    assert {tuple(r) for r in queries.archived_pages(spark, folder).collect()} == want


def test_sharded_documents(spark, folder):
    texts, got = dict(documents()), queries.sharded_documents(spark, folder).collect()
    data = {i: (text or "").encode() for i, text in texts.items()}
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(i, len(d) + 1, zlib.crc32(d)) for i, d in data.items()}
    shard, load, slots = {}, Counter(), defaultdict(list)
    for r in got:
        assert shard.setdefault(data[r.doc_id], r.shard) == r.shard
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(load) == list(range(16)) and max(load.values()) - min(load.values()) <= max(map(len, data.values())) + 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_packed_documents(spark, folder):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        parts[r.doc_id].append((r.part_start, r.tokens))
        places[r.sequence_id, r.sequence_length].append((r.sequence_offset, len(r.tokens)))
    assert {i: sum((tokens for _, tokens in sorted(own)), []) for i, own in parts.items()} == {
        i: exact.encode(text or "", add_special_tokens=False).ids for i, text in documents()
    }
    for (_, length), own in places.items():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
        assert length == min(c for c in packing.LENGTHS if c >= sum(own[-1]))


def test_toxicity_on_held_out_labels(spark, folder):
    got = {r.doc_id: r for r in queries.toxicity_of_documents(spark, folder).collect()}
    assert set(got) == {i for i, _ in documents()}
    held_out = [i for i in range(500) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i].held_out == (i in held_out) for i in range(500))
    assert sum(got[i].predicted == (i >= 400) for i in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())


def test_every_stage_takes_effect_on_its_input(spark, folder):
    docs, texts = spark.read.parquet(f"{folder}/documents.parquet"), dict(documents())
    stages = dict(corpus_pipeline.STAGES)
    run = lambda name: stages[name](spark, docs, folder)
    left = {name: {r.doc_id: r for r in run(name).collect()} for name in list(stages)[:-1]}
    assert all(run(name).columns == docs.columns for name in left)

    gone = set(texts) - set(left["toxicity"])
    assert len(gone & set(range(400, 500))) >= 97 and len(gone - set(range(400, 500))) <= 4

    lines = left["line_dedup"]
    notice = "this made-up notice stands in many documents"
    assert set(lines) == set(texts) and [i for i, r in sorted(lines.items()) if notice in (r.text or "")] == [510]
    assert lines[0].text == texts[0] and lines[501].text == "" and all(r.n_chars == len(r.text) for r in lines.values() if r.text is not None)

    assert set(texts) - set(left["near_dedup"]) == {501, 502, 503, 505}
    assert set(texts) - set(left["decontamination"]) == {520 + i for i, _ in ITEMS}


def test_packing_costs_little_more_than_the_best_of_all_packings():
    import numpy as np

    lengths, overhead, attention = (30, 60, 100), 2, 150
    cost = lambda length: packing.sequence_cost(length, overhead, attention)

    def least(sizes, bins):
        if not sizes:
            return sum(cost(min(c for c in lengths if c >= used)) for used in bins)
        size, *rest = sizes
        fits = [least(rest, [*bins[:k], used + size, *bins[k + 1 :]]) for k, used in enumerate(bins) if used + size <= 100]
        return min([*fits, least(rest, [*bins, size])])

    total = best = mixed = 0
    for seed in range(40):
        sizes = np.random.default_rng(seed).integers(1, 100, 7)
        chosen = packing.pack(sizes, lengths, overhead, attention)[2].tolist()
        total, best, mixed = total + sum(map(cost, chosen)), best + least(sizes.tolist(), []), mixed + (len(set(chosen)) > 1)
    assert total <= 1.02 * best and mixed > 20
    # of many sizes, a mix of lengths costs less than any single one that holds them all
    sizes = np.minimum(np.random.default_rng(1).lognormal(6.5, 1.3, 3000).astype(int), 16384)
    price = lambda permitted: sum(packing.sequence_cost(int(c), 64, packing.ATTENTION) for c in packing.pack(sizes, permitted, 64)[2])
    assert price(packing.LENGTHS) < 0.9 * price((16384,))


def test_long_lists_of_lines_and_addresses(spark):
    from quorum.llm import line_dedup, personal_data

    # made-up texts with very many repeats; a cost that grows with their square would take hours
    docs = spark.createDataFrame([(1, "one line\n" * 300_000), (2, "two\none line\nthree")], "doc_id bigint, text string")
    got = {r.doc_id: (r.text.count("line"), r.n_removed) for r in line_dedup.deduplicate_lines(docs).collect()}
    assert got == {1: (1, 299_999), 2: (0, 1)}
    spans = personal_data.personal_data(spark.createDataFrame([(1, "é a@b.cd " * 50_000)], "doc_id bigint, text string")).first().spans
    assert [(s.start, s.end) for s in spans] == [(9 * i + 2, 9 * i + 8) for i in range(50_000)]


def test_columns_named_like_inner_ones(spark, scratch):
    from quorum.llm import near_dedup, token_counts

    docs = spark.createDataFrame([(1, COPY, "k", 5), (2, COPY, "l", 6), (3, None, "m", 7)], "doc_id bigint, text string, key string, n_tokens int")
    assert sorted((r.doc_id, r.key) for r in near_dedup.without_near_duplicates(docs).collect()) == [(1, "k"), (3, "m")]
    counted = token_counts.count_tokens(docs, queries.tokenizer_paths()[0], f"{scratch}/cache")
    assert counted.columns.count("n_tokens") == 1 and counted.where("doc_id = 3").first().n_tokens == 0
