"""SimHash groups against a comparison of all pairs, on made-up documents."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tallybook.llm import simhash

SCHEMA = "doc_id bigint, text string, fp int, component string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest id in reach of each row; rows are (id, fingerprint)."""
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((prints[j][0] for j, other in enumerate(group)
                 if other == g and prints[j][0] is not None), default=None) for g in group]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies of a long text, odd and repeated rows."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    out = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "two words"),
           (6, "Straße É a b c"), (7, "y" * 70_000), (8, "again " * 90_000), (None, "no id here"),
           (None, "two words")]
    for _ in range(3):
        long = rng.choices(words, k=3000)
        for _ in range(25):
            copy = list(long)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append((len(out), " ".join(copy)))
    out += [(len(out) + i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(60)]
    return [*out, out[20], out[4], (4, "another text of that id")]


@pytest.mark.parametrize(("distance", "tree_size"), [(2, 4096), (2, 3), (5, 4096), (0, 4096)])
def test_groups_match_all_pairs(spark, rows, distance, tree_size):
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(3)
    prints = [(i, plain_fingerprint(text)) for i, text in rows]
    expected = sorted(zip(prints, plain_groups(prints, distance), strict=True), key=repr)
    got = simhash.similar_groups(docs, distance=distance, tree_size=tree_size).collect()
    assert sorted((((r.doc, r.fp & 2**64 - 1), r.component) for r in got), key=repr) == expected


def test_the_hash_is_the_one_of_spark_sql(spark):
    text = "a few words"
    value = spark.sql(f"SELECT xxhash64('{text}') AS h").first().h
    assert simhash.fingerprint(text) == value & 2**64 - 1


def test_trees_find_everything_in_reach():
    rng = random.Random(1)
    values = [rng.getrandbits(64) & 0xFFF for _ in range(300)]
    tree = simhash.BKTree()
    for value in values:
        tree.add(value)
    for value in values[:50]:
        near = sorted(v for v in values if (v ^ value).bit_count() <= 2)
        assert sorted(tree.within(value, 2)) == near


def test_no_documents(spark):
    assert simhash.similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []
