"""Corpus operators against brute-force versions, on small texts made up for the test."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridpulse.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    suffix_dedup,
    training_order,
    url_templates,
)
from gridpulse.llm.text import blocks
from gridpulse.llm.tokens import Encoder, read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choices("abcdeéßñ", k=rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages and odd texts, by id."""
    rnd = random.Random(5)
    base, passage = prose(rnd, 220), prose(rnd, 60)
    found = {1: base, 2: base, 3: base.replace(" a", " X", 3), 4: None, 5: "", 6: " \n\t", 7: "one two", 8: "ONE  two"}
    for i in range(10, 30):
        found[i] = prose(rnd, 40) + "\n" + passage[: rnd.randint(100, 400)] + "\n" + prose(rnd, 40)
    found |= {40: "ab " * 300, 41: prose(rnd, 30_000), 42: "x" * 5_000, 43: "\n".join(["same line here"] * 9)}
    return found | {44: "an end mark <|endoftext|> within a text"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with more columns, some named like those that operators make."""
    rows = [(k, v, "en", "component_id", 1, [1]) for k, v in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, n long, spans array<int>").repartition(3)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates(docs, texts):
    low = {k: WORD.findall((t or "").translate({i: i + 32 for i in range(65, 91)})) for k, t in texts.items()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in low.items()}
    part = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    got = by_id(near_dedup.near_duplicates(docs))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()} == {
        k: (len(sets[k]), part[k], part[k] == k) for k in sets
    }
    assert near_dedup.keep_first(docs).columns == docs.columns


def test_superminhash_estimates_similarity():
    items = np.random.default_rng(3).integers(0, 2**48, 1000).astype(np.uint64)
    a, b = near_dedup.superminhash(np.concatenate([items[:800], items[200:]]), np.array([800, 800]), 256)
    assert abs((a == b).mean() - 0.6) < 0.1
    one = near_dedup.superminhash(items[:1], np.array([1]), 256)[0]
    assert sorted((one >> np.uint64(32)).tolist()) == list(range(256))  # each slot visited once


def test_suffix_array_removes_later_copies(docs, texts):
    seen, want = set(), {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[k] = bytes(x for x, g in zip(data, gone, strict=True) if not g)
    assert {k: bytes(r.kept) for k, r in by_id(suffix_dedup.remove_repeats(docs)).items()} == want


def test_suffix_order_is_lexicographic():
    data = np.frombuffer(("abracadabra" * 30 + "ab" * 200).encode(), np.uint8)
    starts = np.arange(len(data) - 50)
    sums = suffix_dedup.prefix_sums(suffix_dedup.BYTE_CODES[data])
    order = suffix_dedup.suffix_order(data, sums, starts, 50)
    strings = [data[s : s + 50].tobytes() for s in starts[order]]
    assert strings == sorted(strings)


def test_suffix_trees_remove_all_copies(docs, texts):
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    times = collections.Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = {}
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if times[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[k] = " ".join(x for i, x in enumerate(w) if i not in gone)
    assert {k: r.kept for k, r in by_id(substring_dedup.remove_passages(docs)).items()} == want


@pytest.mark.parametrize("budget", [2, 10, 1000])
def test_tree_groups_of_any_size_agree(budget):
    symbols = np.random.default_rng(1).integers(0, 2, 600).astype(np.uint64)
    starts = np.arange(590)
    times = collections.Counter(symbols[i : i + 8].tobytes() for i in starts)
    want = [times[symbols[i : i + 8].tobytes()] > 1 for i in starts]
    assert substring_dedup.repeated_leaves(symbols, starts, 8, budget).tolist() == want


def test_lines(docs, texts):
    got = by_id(line_dedup.deduplicate_lines(docs))
    assert got[43].text == "same line here" and got[43].n_removed == 8
    assert got[2].text == "" and got[1].text == texts[1]
    assert got[4].text is None and got[6].text == texts[6]


def test_benchmark_leaks(spark, docs, texts):
    item = " ".join(WORD.findall(texts[1])[20:35])
    items = spark.createDataFrame([(1, item.upper()), (2, "one TWO"), (3, None), (4, "?!"), (1, item)], "item_id long, text string")
    got = {k: (r.item_ids, len(r.hit_words)) for k, r in by_id(decontamination.find_leaks(docs, items)).items()}
    assert got[7] == got[8] == ([2], 2)
    assert got[1] == got[2] == ([1], 15)
    left = by_id(decontamination.cut_spans(docs, items))
    assert left[7].text == "" and left[10].text == texts[10] and left[4].text is None
    assert set(by_id(decontamination.drop_contaminated(docs, items))) == set(texts) - set(got)
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_quality_counts_and_verdicts(spark, docs, texts):
    labels = spark.createDataFrame([(k, int(k < 25), 0) for k in range(10, 30)], "doc_id long, quality int, toxic int")
    got = by_id(quality.judge_quality(docs, quality.fit_quality(docs, labels)))
    assert {k: r.n_words for k, r in got.items()} == {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    assert got[40].n_repeat_words == 300 and got[40].base_failed and not got[40].kept
    assert got[43].n_dup_lines == 8 and got[7].base_failed
    cut = quality.best_threshold(np.array([0.0, 1.0, 2.0, 3.0]), np.array([False, False, True, True]))
    assert cut == 1.5


def test_few_toxic_words_in_long_texts_count(spark):
    # The insults are words made up for the test; all texts are labelled as good quality.
    rnd, rows = random.Random(8), []
    for i in range(240):
        insult = rnd.choice(["zgrunkol", "wuxiplot"]) + " " if i % 4 == 0 else ""
        rows.append((i, prose(rnd, 150) + " " + insult + prose(rnd, 150), "en"))
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(160)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_quality(texts, quality.fit_quality(texts, labels)).collect()}
    unseen = range(160, 240)
    assert not [i for i in unseen if i % 4 == 0 and i in kept]
    assert len([i for i in unseen if i % 4 and i in kept]) >= 57


def test_url_rules(spark):
    urls = [None, "x", "HTTPS://A.Example.ORG/es/1?q", "http://b.com/fr/2#x", "http://c.net", "http://myorg/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_templates.UrlRule("org", "/", "allow"), url_templates.UrlRule("example.org", "/es/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_templates.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("", "", None),
        1: ("", "", None),
        2: ("a.example.org", "/es/1", "example.org/es/"),
        3: ("b.com", "/fr/2", None),
        4: ("c.net", "", None),
        5: ("myorg", "/es/", None),
    }


def test_url_templates_judge_hosts_without_rules(spark):
    # Hosts made up for the test: rules fit a.com and b.com only, and c.net is small.
    heads = {"a.com": "de es fr", "b.com": "de es fr", "c.net": "es fr", "a.com:8080": "de es fr"}
    urls = [f"http://{h}/{s}/{i}" for h, found in heads.items() for s in found.split() for i in range(3 if h == "c.net" else 40)]
    urls += [f"http://a.com/en/{i}" for i in range(5)]
    rules = [url_templates.UrlRule("com", f"/{s}/", v) for s, v in (("de", "block"), ("es", "block"), ("fr", "allow"))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_templates.judge_urls(pages, rules).where("rule is null").collect()
    assert len(got) == 131
    assert {(r.host, r.path[1:3], r.verdict) for r in got} == {
        ("c.net", "es", "block"),
        ("c.net", "fr", "allow"),
        ("a.com:8080", "de", "block"),
        ("a.com:8080", "es", "block"),
        ("a.com:8080", "fr", "allow"),
        ("a.com", "en", "allow"),
    }


def test_added_tokens_keep_their_ids():
    # Texts made up for the test, with the vocabulary's end mark written out in them.
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>'s  x  ", "é<|endoftext|>\n\n c", "<|endof", "text|> d", "", "  <|endoftext|>"]
    model, ids = Tokenizer.from_str(read_tokenizer()), []
    for block in blocks(pa.array(texts)):
        found, counts = Encoder(read_tokenizer()).encode(block)
        ids += [x.tolist() for x in np.split(found, np.cumsum(counts)[:-1])]
    assert ids == [model.encode(t, add_special_tokens=False).ids for t in texts]


def test_pack_holds_each_token_once(docs, texts):
    model = Tokenizer.from_str(read_tokenizer())
    want = {k: [*model.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}
    pieces = packing.pack(packing.cut_documents(docs, read_tokenizer())).collect()
    got, room = collections.defaultdict(dict), collections.defaultdict(dict)
    for p in pieces:
        got[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        room[p.sequence_id][p.offset] = p.length
    assert {k: sum((v[s] for s in sorted(v)), []) for k, v in got.items()} == want
    for held in room.values():
        assert sorted(held) == [sum(held[o] for o in held if o < x) for x in sorted(held)] and sum(held.values()) <= 2048


def test_short_rests_fill_their_sequences(spark):
    lengths = spark.range(20_000).selectExpr("id as doc_id", "0L as start", "explode(array(1L, 2L, 17L, 2048L)) as length")
    for length, at_most in ((1, 10), (2, 20), (17, 180), (2048, 20_000)):
        packed = packing.pack(lengths.where(f"length = {length}"))
        held = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
        filled = held.agg(F.count("*"), F.max("n"), F.sum("n"), F.count_if(F.col("n") != F.col("end"))).first()
        assert filled[0] <= at_most and filled[1] <= 2048 and tuple(filled[2:]) == (20_000 * length, 0)


def test_training_order_round_trip(docs, texts, tmp_path):
    folder = f"file://{tmp_path}/shards"
    index = training_order.write_training_order(docs, folder, read_tokenizer(), key=7, size=64, per_shard=50)
    rows = {r.slot: r for r in index.collect()}
    assert sorted(rows) == list(range(len(rows)))
    read = {r.slot: r.ids_crc32 for r in training_order.check_shards(folder, index, 64, 50).collect()}
    assert read == {s: r.ids_crc32 for s, r in rows.items()}
    assert sorted(t.doc_id for r in rows.values() for t in r.texts) == sorted(texts)


def test_sequences_travel_compressed(docs, texts):
    rows = training_order.token_sequences(docs, read_tokenizer(), size=2048).collect()
    records = [pa.decompress(r.packed, 4096, "zstd", asbytes=True) for r in rows]
    assert sum(len(r.packed) for r in rows) < 0.8 * sum(map(len, records))
    assert sum(len(r.texts) for r in rows) == len(texts)


def test_shards_are_even_and_grow(docs):
    slotted = sharding.with_slots(docs)
    slots = sharding.balanced_map(slotted, 4)
    rows = sharding.assign_shards(slotted, slots).collect()
    for shard in range(4):
        held = sorted(r.slot for r in rows if r.shard == shard)
        assert held == list(range(len(held)))
    even = {s: 10 for s in range(64)}
    grown = sharding.rebalance(sharding.first_map(4, 64), even, 5)
    moved = [s for s in grown if grown[s] != s % 4]
    assert all(grown[s] == 4 for s in moved) and 12 <= len(moved) <= 13


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_dedup.near_duplicates(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert substring_dedup.remove_passages(none).count() == 0
    assert line_dedup.deduplicate_lines(none).count() == 0
    assert packing.pack(packing.cut_documents(none, read_tokenizer())).count() == 0
