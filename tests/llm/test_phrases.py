"""Phrase mining against a plain version, on made-up documents with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tallybook.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, rank int, a string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=10, absorbed=50, top=2000):
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                count.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in frequent.items():
        cuts = [(1000000 * a * a // (count[lang, *words[:k]] * count[lang, *words[k:]]), k)
                for k in range(1, len(words))]
        score, k = min(cuts)
        around = [b for (other, *longer), b in frequent.items() if other == lang
                  and len(longer) == 3 and len(words) == 2 and words in (longer[:2], longer[1:])]
        if not any(100 * b >= absorbed * a for b in around):
            found.append((lang, -score, -a, " ".join(words).encode(), count[lang, *words[:k]],
                          count[lang, *words[k:]]))
    out, rank = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.add((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up documents over few words, so that many phrases repeat."""
    rng = random.Random(3)
    vocabulary = ["Red", "blue", "ÉTÉ", "green", "x" * 300, "of", "the", "THE", "sea", " ice"]
    ends = [" ", " ", " ", "\t", ", ", ". ", "\n", "\r\n", "!", " ; "]
    out = [(0, None, "en"), (1, "", "en"), (2, " .,;\n", None), (3, "one", "fr"),
           (4, "so so " * 5000, "en"), (5, "ends here", "en"), (6, "starts here", "en")]
    for i in range(7, 200):
        text = "".join(rng.choice(vocabulary[:rng.randrange(3, 11)]) + rng.choice(ends)
                       for _ in range(rng.randrange(1, 60)))
        out.append((i, text + "New York City" * (i % 3 == 0), rng.choice(["en", "en", "fr", None])))
    return [(*row, 1, "clash") for row in [*out, out[20], out[20]]]


@pytest.mark.parametrize("block_words", [50, 2_000_000])
def test_phrases_match_a_plain_version(spark, rows, block_words):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {tuple(r) for r in phrases.collocations(docs, block_words=block_words).collect()}
    assert len(got) > 50
    assert got == plain(rows)


def test_the_best_phrases_are_the_first_of_all(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in phrases.collocations(docs, least=3, absorbed=90, top=7).collect()}
    assert got == plain(rows, least=3, absorbed=90, top=7)


def test_no_words_give_no_phrases(spark, rows):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.collocations(spark.createDataFrame(rows[:3], SCHEMA)).collect() == []


def test_counted_pairs_leave_a_block_in_order():
    # A made-up piece of 400 words out of 20.
    items = np.random.default_rng(1).integers(0, 20, 400).astype(np.int32)
    block = pa.record_batch([pa.array([7]), pa.array([zstandard.compress(items.tobytes())]),
                             pa.array([list(range(100, 120))], pa.list_(pa.int64()))],
                            names=["block", "items", "words"])
    counted, = phrases._count_pairs(iter([block]))
    rows = list(zip(counted.column("n").to_pylist(), counted.column("pair").to_pylist(), strict=True))
    assert rows == sorted(rows)
    assert sum(n for n, _ in rows) == 399 and len(rows) == len(set(zip(items[:-1], items[1:], strict=True)))
