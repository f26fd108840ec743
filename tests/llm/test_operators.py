"""Corpus operators on small made-up tables with nulls, empty texts, repeated rows and clashing column names."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quorum.llm import (
    decontamination,
    exact_dedup,
    groups,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    sharding,
    token_counts,
    toxicity,
    warc,
    words,
)

SCHEMA = "doc_id bigint, text string, id string, size string, bucket string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in rows], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_exact_duplicates(spark):
    rows = [(3, "a b"), (1, "ab"), (2, "a  b"), (5, "a  b"), (7, None), (6, " "), (None, "c"), (9, "d"), (9, "d")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(frame(spark, rows)).collect()}
    assert got == {
        (3, 2, 4, False), (1, 2, 4, False), (2, 2, 4, True), (5, 2, 4, False), (7, 6, 2, False), (6, 6, 2, True),
        (None, None, 1, True), (9, 9, 2, True), (9, 9, 2, False),
    }  # fmt: off
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def test_exact_duplicates_digest(spark):
    row = exact_dedup.exact_duplicates(frame(spark, [(1, "ä \n b")])).first()
    assert row.text_sha256 == hashlib.sha256("äb".encode()).hexdigest()


def test_near_duplicates(spark):
    base = prose(1, 200).split()
    near = [*base[:100], "changed", *base[101:]]
    rows = [(4, " ".join(base)), (2, " ".join(near)), (8, " ".join(base)), (5, prose(2, 200)), (6, None), (7, ""), (9, "!!!"), (3, "one two"), (3, "one two")]
    got = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert {(r.doc_id, r.class_id) for r in got} == {(4, 2), (2, 2), (8, 2), (5, 5), (6, 6), (7, 6), (9, 9), (3, 3)}
    assert sorted(r.doc_id for r in got if r.kept) == [2, 3, 5, 6, 9]
    left = near_dedup.without_near_duplicates(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "id", "size", "bucket"]
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 5, 6, 9]


def test_words_beside_typographic_marks_and_in_scripts_without_spaces(spark):
    texts = ["¡Idiota! «uno»—dos… niño\u00a0x", "!idiota! 'uno' - dos... niño x", "我们在家,ABC", "我 们 在 家 abc", None]
    got = [r[0] for r in frame(spark, enumerate(texts)).orderBy("doc_id").select(words.spaced(F.col("text"))).collect()]
    hashes = [words.word_reader()(pa.array([text])).hashes.tolist() for text in got[:4]]
    assert hashes[0] == hashes[1] and len(hashes[0]) == 5
    assert hashes[2] == hashes[3] and len(hashes[2]) == 5 and got[4] is None


def test_near_duplicates_in_a_script_without_spaces(spark):
    # made-up text of random characters
    rng = random.Random(8)
    text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(300))
    got = near_dedup.near_duplicates(frame(spark, [(1, text), (2, f"{text[:150]}的{text[151:]}"), (3, text[::-1])])).collect()
    assert {(r.doc_id, r.class_id) for r in got} == {(1, 1), (2, 1), (3, 3)}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)] + [(200, 201), (201, 200), (300, 300)]
    root = {}

    def find(x):
        while root.get(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = {r.id: r.class_id for r in groups.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {x: find(x) for link in links for x in link if find(x) != x}


def test_weighted_jaccard_against_brute_force():
    rng = np.random.default_rng(1)
    sets = [[{int(h): float(w) for h, w in zip(rng.integers(0, 50, 20) * (2**58 // 50) * 32, rng.random(20))} for _ in range(2)] for _ in range(9)]
    sides = []
    for side in (0, 1):
        keys = [np.array(sorted(pair[side]), np.uint64) for pair in sets]
        weights = [np.array([pair[side][int(k)] for k in own]) for pair, own in zip(sets, keys)]
        sides.append((np.concatenate(keys), np.concatenate(weights), np.cumsum([0, *map(len, keys)])))
    want = []
    for a, b in sets:
        both = [(a.get(k, 0), b.get(k, 0)) for k in a.keys() | b.keys()]
        want.append(sum(map(min, both)) / sum(map(max, both)))
    assert groups.jaccard(sides, len(sets)) == pytest.approx(want)


def test_lines(spark):
    long, other = prose(4, 40), prose(5, 40)
    near = long.replace(long.split()[20], "new", 1)
    rows = [(2, f"{other}\n {near} \n\nend"), (1, f"{long}\nend"), (3, None), (4, ""), (5, "end"), (None, f"own\n{other}"), (6, "same\nsame")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed, r.size) for r in line_dedup.deduplicate_lines(frame(spark, rows)).collect()}
    assert got == {
        1: (f"{long}\nend", 2, 0, "y"),
        2: (f"{other}\n", 3, 2, "y"),
        3: (None, 0, 0, "y"),
        4: ("", 0, 0, "y"),
        5: ("", 1, 1, "y"),
        6: ("same", 2, 1, "y"),
        None: ("own", 2, 1, "y"),
    }


def _luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_personal_data(spark):
    # made-up addresses and numbers
    texts = [
        "é mail a.b@c.d.e, x@y and a@b.c_d@e.f", "1.2.3.4 256.1.1.1 1.2.3.4.5 0001.02.3.4", "card 4111 1111 1111 1111 4111-1111-1111-1112",
        "+49 (30) 123.456-7 and +1 2", "IBAN DE89 3704 0044 0532 0130 00", "ssn 123-45-6789 or 123-45-6789" + " " * 60 + "987-65-4320", None, "", "1" * 30000 + " " + "a" * 30000, "1 " * 20000,
    ]  # fmt: off
    found = [r.spans for r in personal_data.personal_data(frame(spark, enumerate(texts))).orderBy("doc_id").collect()]
    base = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and _luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    for text, spans in list(zip(texts, found))[:8]:
        want = [(k, m.start(), m.end()) for k, (p, valid) in base.items() for m in re.finditer(p, text or "") if valid(m[0])]
        assert [(s.kind, s.start, s.end) for s in spans if s.kind in base] == want
    assert ("iban", 5, 32) in [(s.kind, s.start, s.end) for s in found[4]]
    assert [s.start for s in found[5] if s.kind == "ssn"] == [4, 19]
    assert found[8] == found[9] == []
    shown = personal_data.personal_data(frame(spark, [(1, "to a@b.c!")])).select(personal_data.redacted(F.col("text"), F.col("spans")))
    assert shown.first()[0] == "to [email]!"


def test_account_number_before_other_words_and_numbers(spark):
    # made-up and example numbers
    number, short = "DE89 3704 0044 0532 0130 00", "NO9386011117947"
    texts = [f"{number} BIC COBADEFF", f"to {number} 12345 and {short} A", f"{number[:-1]}1 BIC", f"{number}7"]
    found = [r.spans for r in personal_data.personal_data(frame(spark, enumerate(texts))).orderBy("doc_id").collect()]
    assert [[text[s.start : s.end] for s in spans if s.kind == "iban"] for text, spans in zip(texts, found)] == [[number], [number, short], [], []]


def test_packing():
    rng = np.random.default_rng(2)
    sizes = np.append(rng.integers(0, 101, 500), [100, 0, 0])
    bins, offsets, lengths = packing.pack(sizes, (30, 60, 100), 2)
    for i in range(len(lengths)):
        own = sorted((o, s) for o, s in zip(offsets[bins == i], sizes[bins == i]))
        assert all(a + s == b for (a, s), (b, _) in zip(own, own[1:]))
        filled = own[-1][0] + own[-1][1]
        assert lengths[i] == min(c for c in (30, 60, 100) if c >= filled)
    assert sizes.sum() / lengths.sum() > 0.95


def test_packed_sequences_hold_every_character_once(spark):
    rows = [(1, "a" * 250), (2, "b" * 100), (3, None), (3, None), (None, "c")]
    got = packing.packed_sequences(frame(spark, rows), F.length("text"), (50, 100)).collect()
    assert sorted((r.part_start, r.part_size) for r in got if r.doc_id == 1) == [(0, 100), (100, 100), (200, 50)]
    assert sorted(r.part_size for r in got if r.doc_id in (2, 3)) == [0, 0, 100] and [r.part_size for r in got if r.doc_id is None] == [1]


def test_packed_tokens_rebuild_every_text(spark):
    from tokenizers import Tokenizer

    path, ranks = (os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken"))
    texts = {1: prose(1, 150), 2: "é 中文 and more", 3: None, 4: prose(1, 150), 5: "<|endoftext|> a"}
    got = packing.packed_tokens(frame(spark, texts.items()), path, ranks, (50, 100)).collect()
    exact = Tokenizer.from_file(path)
    for i, text in texts.items():
        own = sorted((r.part_start, r.tokens) for r in got if r.doc_id == i)
        assert sum((tokens for _, tokens in own), []) == exact.encode(text or "", add_special_tokens=False).ids
    for sequence in {r.sequence_id for r in got}:
        own = sorted((r.sequence_offset, r.part_size, len(r.tokens), r.sequence_length) for r in got if r.sequence_id == sequence)
        assert [at for at, *_ in own] == [sum(size for _, size, *_ in own[:i]) for i in range(len(own))]
        assert all(size == n for _, size, n, _ in own) and sum(size for _, size, *_ in own) <= own[0][3]


def test_benchmark_matches_against_brute_force(spark):
    items = [(i, prose(100 + i, 15 + 5 * i)) for i in range(6)] + [(9, ""), (10, None)]
    reworded = items[3][1].split()
    reworded[2:14:3] = ["word"] * 4
    docs = [(i, f"{prose(i, 90)} {text} {prose(50 + i, 200)}") for i, text in items[:6]] + [(20 + i, prose(300 + i, 300)) for i in range(20)]
    docs += [(50, " ".join([prose(7, 70), *reworded])), (60, None), (61, ""), (62, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: r.item_id for r in decontamination.benchmark_matches(frame(spark, docs), benchmark).where("contaminated").collect()}
    assert got == {**{i: i for i in range(6)}, 50: 3, 62: 0}
    assert decontamination.benchmark_matches(frame(spark, docs), benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_item_reworded_but_for_common_words(spark):
    common = "the of and to in is that for it was".split()
    mixed = lambda seed: [word for pair in zip(common * 2, prose(seed, 20).split()) for word in pair]
    items = [mixed(900 + i) for i in range(5)]
    passage = [word if i % 2 == 0 or i >= 30 else f"other{i}" for i, word in enumerate(items[2])]
    docs = [(i, " ".join(mixed(700 + i) + mixed(800 + i))) for i in range(40)] + [(50, " ".join([*mixed(1), *passage, *mixed(2)]))]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    got = decontamination.benchmark_matches(frame(spark, docs), benchmark).where("contaminated").collect()
    assert [(r.doc_id, r.item_id, r.overlap) for r in got] == [(50, 2, 0.625)]


def test_all_benchmark_items_of_a_document(spark):
    items = [(i, prose(600 + i, 20)) for i in range(4)]
    docs = [(1, "\n".join([items[3][1], prose(1, 50), items[0][1], " ".join(items[2][1].split()[:16])])), (2, prose(2, 80)), (3, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_matches(frame(spark, docs), benchmark).collect()}
    assert [tuple(item) for item in got[1]["items"]] == [(0, 1.0), (2, 0.8), (3, 1.0)]
    assert (got[1].item_id, got[1].overlap, got[1].contaminated) == (0, 1.0, True)
    assert got[2]["items"] == got[3]["items"] == [] and not got[2].contaminated


def test_long_and_short_benchmark_items(spark):
    items = [(1, prose(71, 900)), (2, "what is the capital"), (3, "who wrote zanzor"), (8, "what is the colour"), (9, "what is the number")]
    parts = items[0][1].split()
    reworded = " ".join("other" if i % 4 == 0 and i < 600 else word for i, word in enumerate(parts))
    docs = [(i, f"{prose(i, 100)} {text} {prose(9 + i, 100)}") for i, text in items[:3]]
    docs += [(4, f"{prose(4, 100)} {reworded}"), (5, f"{prose(5, 50)} what the capital is {prose(6, 50)}"), (6, "who then wrote of zanzor")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: r.item_id for r in decontamination.benchmark_matches(frame(spark, docs), benchmark).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 1, 5: None, 6: None}


def test_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(1, 30))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        assert decontamination.common_words(a, b) == row[-1]


def test_archive_round_trip(spark, scratch):
    big = "<p>ü</p>" * 200
    pages = [(1, "u1", big), (5, "u2", big), (3, None, big), (2, "u\r\nX: y", "small"), (4, "u", "small"), (6, "u", None)]
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/a", "2024-01-01T00:00:00Z")
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    records = warc.read_archive(spark, f"{scratch}/a")
    got = {int(r.page): r for r in records.select("*", warc.header_field("Page-ID").alias("page"), warc.header_field("WARC-Type").alias("type"), warc.header_field("Refers-To-Page-ID").alias("refers")).collect()}
    assert {i: bytes(r.payload).decode() for i, r in got.items()} == {i: html or "" for i, _, html in pages}
    assert {i: (r.type, r.refers) for i, r in got.items()} == {1: ("revisit", "5"), 3: ("revisit", "5"), **{i: ("response", None) for i in (2, 4, 5, 6)}}
    warc.write_warc_files(records, f"{scratch}/files")
    rest = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/files/*.gz").select("content").collect())
    import gzip

    rest, n = gzip.decompress(rest), 0
    while rest:
        head, _, body = rest.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and body[length : length + 4] == b"\r\n\r\n"
        rest, n = body[length + 4 :], n + 1
    assert n == 6


def test_token_counts_and_their_cache(spark, scratch):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path, ranks = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "byte_bpe_50k.tiktoken")
    texts = ["Hello  world's\n\n é", "<|endoftext|> a", None, "", "x" * 5000, "Hello  world's\n\n é", "  \t 12345 ½ 中文 ​"]
    count = lambda some, **more: {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(frame(spark, enumerate(some)), path, f"{scratch}/cache", **more).collect()}
    exact = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(exact.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert count(texts, ranks=ranks) == want
    assert spark.read.parquet(f"{scratch}/cache").count() == 5
    assert count(["new", *texts])[1] == want[0]
    assert spark.read.parquet(f"{scratch}/cache").count() == 6


def test_balanced_shards(spark):
    rows = [(i, prose(i % 97, 5 + i % 31)) for i in range(600)] + [(i, "same text") for i in range(600, 900)] + [(None, None), (None, None)]
    docs = frame(spark, rows).withColumn("key", F.xxhash64(F.coalesce("text", F.lit("")))).drop("size")
    got = sharding.balanced_shards(docs, F.length("text") + 1, F.col("key"), ["doc_id"], shards=4).collect()
    assert len(got) == 902
    shard, load, slots = {}, [0] * 4, [[] for _ in range(4)]
    for r in got:
        assert shard.setdefault(r.text, r.shard) == r.shard
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(load) - min(load) < 0.05 * sum(load)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.balanced_shards(docs.limit(0), F.length("text"), F.col("key"), ["doc_id"]).count() == 0


def test_toxicity_on_held_out_documents(spark):
    # made-up insults: two stems that only labelled examples reveal, one listed word
    rng, rows, labels = random.Random(5), [], []
    for i in range(600):
        toxic = i % 5 == 0
        text = prose(1000 + i, 60).split()
        if toxic:
            text[rng.randrange(60)] = rng.choice(["zorgen", "zorgel", "zorgik", "quixen", "quixor", "idiot"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    rows += [(1000, None), (1001, "")]
    docs, known = frame(spark, rows), spark.createDataFrame(labels + [(7, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, known.where(~toxicity.held_out(F.col("doc_id"))))
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert len(score) == 602 and score[1000] == score[1001] < 0.5
    held = [(i, t) for i, t in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(score[i] >= 0.5) == bool(t) for i, t in held]) > 0.95
    empty = toxicity.fit_toxicity(docs, known.limit(0))
    assert toxicity.toxicity_scores(docs, empty).count() == 602
