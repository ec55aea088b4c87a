"""The text operators against plain Python versions, on small made-up documents that
include null, empty, repeated and very long texts."""

from __future__ import annotations

import math
import os
import random
import re
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from tallybook.llm import (compression_classifier, language, line_dedup, mixing, near_duplicates,
                           ngram_trie, packing, quality_rules, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random words, near copies, shared lines and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "el", "io", "ur", "É")]
    shared = ["This line stands in a lot of the documents.", "another  Common line of the site\t"]
    out = [(0, None), (1, ""), (2, " \n\t \n"), (3, "one"), (4, "two words"),
           (5, "x" * 50_000), (6, "again " * 3000)]
    for i in range(7, 120):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(12, 90))]
        lines = [" ".join(text[at:at + 9]).capitalize() + "." for at in range(0, len(text), 9)]
        if i % 3 == 0:
            lines.insert(rng.randrange(len(lines)), rng.choice(shared))
        out.append((i, "\n".join(lines)))
    long = " ".join(rng.choice(vocabulary) for _ in range(400)).split()
    for i in range(120, 150):  # near copies of one text, and two exact copies of another
        copy = list(long)
        for _ in range(i % 12):
            copy[rng.randrange(400)] = "changed"
        out.append((i, " ".join(copy)))
    out += [(150, out[60][1]), (151, out[60][1].upper())]
    return [(i, t, "en", f"s{i % 3}" if i % 11 else None, 0) for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements(docs, rows):
    def plain(text):
        own = WORD.findall(text or "")
        windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))
    ledger = quality_rules.rule_ledger(docs)
    got = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "fail_bits").collect()
    assert {r[0]: tuple(r)[1:6] for r in got} == {i: plain(t) for i, t, *_ in rows}
    kept = {r.doc_id for r in quality_rules.keep_passing(docs).collect()}
    assert kept == {r.doc_id for r in got if r.fail_bits == 0}
    effect = {r.rule: r for r in quality_rules.ablation(ledger, "base").collect()}
    assert effect["few_words"].failing == sum(len(words(t)) < 10 for _, t, *_ in rows)


def test_filtering_keeps_clashing_columns(spark):
    df = spark.createDataFrame([(1, "a b c d e f g h i j k.", 7, 8)],
                               "doc_id bigint, text string, n_words int, _row int")
    assert quality_rules.keep_passing(df).collect() == df.collect()


@pytest.mark.parametrize("batch", [3, 10_000])
def test_line_dedup(spark, docs, rows, batch):
    where = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            where[key(line)].add(i)

    def stays(i, line):
        return len(key(line)) < 20 or len(where[key(line)]) < 3 or i == max(where[key(line)])
    expected = {i: "\n".join(x for x in (t or "").split("\n") if stays(i, x)) for i, t, *_ in rows}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = line_dedup.drop_repeated_lines(docs).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: r.text or "" for r in got} == expected
    assert sum(r.n_dropped for r in got) > 0


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        own = words(text)
        sets[i] = ({tuple(own[k:k + 4]) for k in range(len(own) - 3)} if len(own) > 3
                   else {tuple(own)} if own else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[b], changed = group[a], True
    got = near_duplicates.near_duplicate_groups(docs, words=4).collect()
    assert {r.doc: (r.n_shingles, r.component) for r in got} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 20


def test_near_duplicates_at_half_similarity(spark):
    assert near_duplicates.least_matches(80) == 24
    pairs = [(2 * i + k, " ".join([f"both{i}x{w}" for w in range(40)]
                                  + [f"own{i}x{k}x{w}" for w in range(20)]))
             for i in range(40) for k in (0, 1)]
    got = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(pairs, "doc_id bigint, text string"), words=1, percent=50).collect()
    assert {r.doc: r.component for r in got} == {i: i // 2 * 2 for i, _ in pairs}


def test_mixing_meets_targets(docs, rows):
    sized = docs.select(F.col("doc_id").alias("doc"), "source",
                        mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.mixing_plan(sized).collect()
    assert {r.doc: r.size for r in plan} == {i: len(words(t)) for i, t, *_ in rows}
    taken, target = Counter(), {}
    for r in plan:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    total = sum(r.size for r in plan)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    largest = max(r.size for r in plan)
    assert all(abs(taken[s] - t) <= largest / 2 for s, t in target.items())
    assert set(mixing.mixing_plan(sized).collect()) == set(plan)


def test_mixing_beside_a_large_source(spark):
    """Small sources and large ones meet their targets, whatever else is mixed."""
    rng = random.Random(8)
    sizes = {"large": [rng.randrange(20, 400) for _ in range(9000)] + [60_000],
             "small": [rng.randrange(20, 400) for _ in range(60)] + [3001],
             "other": [rng.randrange(20, 400) for _ in range(60)] + [3001]}
    sized = spark.createDataFrame([(i, s, n) for s, own in sizes.items()
                                   for i, n in enumerate(own)], "doc bigint, source string, size bigint")
    weights = (1.0, 0.005, 0.006)
    got = mixing.mixing_plan(sized, weights, 0.7).groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(got) == 3
    assert all(abs(r.taken - r.target) <= 2 for r in got), got


def test_packing_round_trip(docs, rows):
    tokenizer = packing.Tokenizer(packing.rank_file())
    ids = {i: [*tokenizer.encode(t or ""), 0] for i, t, *_ in rows}
    pieces = packing.pack(docs).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(found[p.doc_id])
        found[p.doc_id] += struct.unpack(f"<{p.length}I", p.ids)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert found == ids
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_cheapest_cuts():
    rng = random.Random(2)
    for _ in range(50):
        places = sorted(rng.sample(range(1, 60), 25)) + [60]
        costs = [rng.randrange(9) for _ in places]
        best = {0: 0}
        for place, cost in zip(places, costs, strict=True):
            last = place == 60
            best[place] = min(v + (0 if last else cost + 20 - (place - p))
                              for p, v in best.items() if 0 < place - p <= 20)
        cuts = packing.choose_cuts(np.array(places), np.array(costs), 20)
        cost = dict(zip(places, costs, strict=True))
        assert sum(cost[b] + 20 - (b - a) for a, b in zip([0, *cuts], cuts[:-1])) == best[60]


def test_archives_round_trip(spark, scratch):
    # Made-up pages: equal, empty and null payloads, and an address with a line break.
    pages = [(5, "http://a/5", "<p>same</p>"), (2, "http://a/\n2", "<p>same</p>"), (3, None, None),
             (4, "http://a/4", ""), (6, "http://a/6", "é" * 70_000)]
    files = warc.write_archives(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"file://{scratch}")
    got = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        2: ("response", None, 11), 5: ("revisit", 2, 11), 3: ("response", None, 0),
        4: ("revisit", 3, 0), 6: ("response", None, 140_000)}
    assert got[6].payload.decode() == "é" * 70_000 and got[2].url == "http://a/%0A2"


@pytest.mark.parametrize("chunk", [50, 2_000_000])
def test_language_model(docs, rows, scratch, chunk, monkeypatch):
    monkeypatch.setattr(ngram_trie, "CHUNK_ROWS", chunk)
    single, pairs = Counter(), Counter()
    for _, text, *_ in rows:
        own = [*words(text), "\n"]
        single.update(own)
        pairs.update(zip(own, own[1:]))
    total, distinct = sum(single.values()), len(single)
    assert 1 in pairs.values()
    kept = {k: n - 0.75 for k, n in pairs.items()}
    mass = Counter()
    for (first, _), n in kept.items():
        mass[first] += n

    def plain(text):
        own, score, before = [*words(text), "\n"], 0.0, None
        for w in own:
            p = (single[w] + 0.5) / (total + 0.5 * (distinct + 1))
            if before:
                p = (kept.get((before, w), 0) + (single[before] - mass[before]) * p) / single[before]
            score, before = score + math.log10(p), w
        return score
    model = ngram_trie.train(docs, f"file://{scratch}")
    assert model.tokens == total and model.words.entries == distinct
    assert model.pairs.entries == len(pairs)
    for r in ngram_trie.score(docs, model).collect():
        # Quantising moves each token's logarithm by half a step at most.
        assert abs(r.score - plain(rows[r.doc_id][1])) <= r.n_tokens * ngram_trie.STEP / 2 + 1e-6


def test_sorted_keys_find_every_key():
    rng = np.random.default_rng(1)
    for top in (300, 1 << 20, 1 << 63):
        keys = np.unique(rng.integers(0, top, 200).astype(np.uint64))
        coded = ngram_trie.SortedKeys.encode(keys)
        assert (coded.find(keys) == np.arange(len(keys))).all()
        others = np.setdiff1d(np.append(keys + np.uint64(1), np.uint64(2**64 - 1)), keys)
        assert (coded.find(others) == -1).all()


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(9)
    # Made-up texts: plain words are good, words with symbols bad.
    made = [(i, " ".join(rng.choice(["stone", "river", "green", "walks", "under"]) + "#*$%"[i % 2 * 4:]
                         for _ in range(60)), i % 2) for i in range(400)]
    df = spark.createDataFrame(made, "doc_id bigint, text string, label int")
    model = compression_classifier.fit(df.select("doc_id", "text"),
                                       df.filter("doc_id < 200").select("doc_id", "label"))
    odd = spark.createDataFrame([(400, None), (401, "")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in compression_classifier.score(
        df.select("doc_id", "text").unionByName(odd), model).collect()}
    assert sum((got[i] > 0.5) == (label == 1) for i, _, label in made[200:]) > 190
    assert 0 <= got[400] == got[401] <= 1


def test_language_needs_only_some_evidence(spark):
    texts = [("the house and the river are here", "en"), ("das haus und der fluss sind hier", "de")] * 20
    known = spark.createDataFrame(texts, "text string, lang string")
    pages = [(1, "http://x.example.org/a", "<p>the river and the house</p>"),
             (2, "http://x.example.org/b", "<html lang='de'><p>der fluss und das haus</p>"),
             (3, "http://y.example.de/", ""), (4, None, None)]
    got = {r.page_id: r for r in language.identify(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), known).collect()}
    assert [got[i].language for i in (1, 2, 3)] == ["en", "de", "de"]
    assert len(got) == 4 and all(0 < r.probability <= 1 for r in got.values())


def test_checksums_cover_the_ids(docs):
    p = packing.pack(docs).select("ids", F.crc32("ids").alias("c")).first()
    assert p.c == zlib.crc32(p.ids)


def test_ids_of_long_white_space(spark):
    folder = os.environ["TOKENIZER_DIR"]
    expected = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = ["a\n" + " " * 2_000_000 + "\nb", "\t" * 9000 + "c" + "\u3000" * 5000, " " * 5000 + "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    pieces = packing.pack(docs).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = b"".join(p.ids for p in pieces if p.doc_id == i)
        own = expected.encode(text, add_special_tokens=False).ids
        assert list(np.frombuffer(ids, "<u4")) == [*own, 0]


def test_word_counts_beyond_32_bits(spark, scratch):
    rows = [(key, 3_000_000_000) for key in (-5, 7, 7)]
    level = ngram_trie.write_level(spark.createDataFrame(rows, "key bigint, value bigint"),
                                   f"file://{scratch}", "<u8")
    keys = np.array([-5, 7], np.int64).view(np.uint64) ^ ngram_trie.SIGN
    assert level.reader()(keys)[2].tolist() == [3_000_000_000, 6_000_000_000]


def test_classifier_learns_from_the_end_of_long_texts(spark):
    """Made-up texts that are alike for 50,000 characters and differ only after that."""
    rng = random.Random(6)
    start = "the river runs under the stone bridge " * 1300
    kinds = [["winner", "casino", "jackpot", "bonus"], ["meadow", "harvest", "orchard", "barley"]]
    made = [(i, start + " ".join(rng.choices(kinds[i % 2], k=9000)), i % 2) for i in range(60)]
    df = spark.createDataFrame(made, "doc_id bigint, text string, label int")
    model = compression_classifier.fit(df, df.filter("doc_id < 40"))
    got = {r.doc_id: r.score for r in compression_classifier.score(df, model).collect()}
    assert all((got[i] > 0.5) == (label == 1) for i, _, label in made[40:])


def test_classifier_without_labels_is_undecided(spark):
    df = spark.createDataFrame([(1, "some text", 1), (2, None, 0)], "doc_id bigint, text string, label int")
    for labels in (df, df.filter("false"), df.filter("label = 1")):
        scores = compression_classifier.score(df, compression_classifier.fit(df, labels)).collect()
        assert [r.score for r in scores] == [0.5, 0.5]


def test_language_evidence_is_read_as_meant(spark):
    """Country suffixes are no language codes, and longer codes are not cut to two letters."""
    known = spark.createDataFrame(
        [(f"{word} {word} {word}", lang) for word, lang in
         [("house", "en"), ("house", "en"), ("talo", "fi"), ("budynok", "uk"), ("bahay", "fil")]]
        + [(f"w{i}x w{i}y", f"x{i}") for i in range(70)], "text string, lang string")
    pages = spark.createDataFrame(
        [(1, "http://a.example.co.uk/", ""), (2, "http://b.example.org/", "<html lang='fil'>"),
         (3, "http://c.example.org/", "<html lang=fi-FI>"), (4, "http://d.example.com.ua/", None)],
        "page_id int, url string, html string")
    got = {r.page_id: (r.language, r.declared) for r in language.identify(pages, known).collect()}
    assert got == {1: ("en", None), 2: ("fil", "fil"), 3: ("fi", "fi"), 4: ("uk", None)}
