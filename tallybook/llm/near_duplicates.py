"""Near-duplicate documents by an inverted join on signature coordinates.

A document is the set of its word shingles. Documents with equal sets form a
class at once. Each class gets a MinHash signature, and a coordinate and its value
form a token under which the class can be posted. Similar classes share at least
`matches` of the COORDINATES tokens, so each class is posted only under its rarest
COORDINATES - matches + 1 tokens: two classes that share enough must meet under
one of them. A token that no other class has needs no posting but uses up its
place, which leaves most documents without any.

Classes that meet are first compared with the smallest class under each token, so
a large group of near copies falls together without listing its pairs. Only
classes that are still apart from the largest component under a token meet again one
by one. Pairs that share enough coordinates are confirmed on their full shingle sets.

A class also carries a small sketch. It tells how many coordinates two classes share,
and its parity bits give a lower bound on the number of shingles that only one of them
has, so most pairs below the threshold go before any shingle set is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import hashed_words, mix
from tallybook.operators.iterative import cut_lineage, link_components

SHINGLE = 5
SIMILARITY = 80  # percent
COORDINATES = 48
MISS = 1e-6  # the largest chance that a similar pair shares too few coordinates

# Sketch fields. Each v field holds one bit of every coordinate's value: coordinates that
# are equal agree in all of them. The p fields hold, for 64 * PARITY_WORDS hash buckets,
# whether the number of shingles in the bucket is odd.
VALUE_BITS = 4
PARITY_WORDS = 8
_VALUES = [f"v{i}" for i in range(VALUE_BITS)]
_PARITIES = [f"p{i}" for i in range(PARITY_WORDS)]

_SIGNED = ("row bigint, n_shingles bigint, s1 bigint, s2 bigint, sketch struct<"
           + ", ".join(f"{name}: bigint" for name in _VALUES + _PARITIES) + ">, tokens array<bigint>")


def least_matches(percent: int) -> int:
    """How many coordinates two sets of this similarity share, but for a chance of MISS."""
    same, chance = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        chance += comb(COORDINATES, n) * same**n * (1 - same)**(COORDINATES - n)
        if chance > MISS:
            break
    if not n:
        raise ValueError(f"{COORDINATES} coordinates cannot find pairs of {percent} % similarity")
    return n


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text that has a word. A text
    of fewer than `words` words has its whole sequence as its only shingle."""
    for first, hashes, firsts in hashed_words(column):
        count = np.diff(firsts)
        joined = np.zeros(len(hashes), np.uint64)
        for k in range(words):
            joined[:len(hashes) - k] += mix(hashes[k:], k + 1)
        joined = mix(joined)
        for i in np.flatnonzero(count):
            low, n = firsts[i], count[i]
            if n >= words:
                yield first + int(i), np.unique(joined[low:low + n - words + 1])
            else:
                short = np.zeros(1, np.uint64)
                for k in range(n):
                    short += mix(hashes[low + k:low + k + 1], k + 1)
                yield first + int(i), mix(short, int(n))


def _sign(words: int, with_sets: bool):
    seeds = np.random.default_rng(7).integers(0, 2**63, COORDINATES, dtype=np.uint64)
    odd = seeds * np.uint64(2) + np.uint64(1)
    coordinate = np.arange(COORDINATES, dtype=np.uint64)
    places = coordinate << np.uint64(56)
    planes = np.arange(VALUE_BITS, dtype=np.uint64)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, s1, s2, sketches, values, sets = [], [], [], [], [], [], []
            for row, found in shingle_sets(batch.column("text"), words):
                rows.append(row)
                if with_sets:
                    sets.append(found.view(np.int64))
                    continue
                sizes.append(len(found))
                s1.append(mix(found, 11).sum(dtype=np.uint64))
                s2.append(mix(found, 12).sum(dtype=np.uint64))
                low = np.full(COORDINATES, 2**64 - 1, np.uint64)
                for at in range(0, len(found), 4096):
                    np.minimum(low, (found[at:at + 4096, None] * odd).min(axis=0), out=low)
                low = mix(low)
                bucket = mix(found, 13) % np.uint64(64 * PARITY_WORDS)
                odd_buckets = np.bincount(bucket.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                sketches.append(np.concatenate([
                    ((low >> planes & np.uint64(1)) << coordinate).sum(axis=1, dtype=np.uint64),
                    np.packbits(odd_buckets.astype(np.uint8)).view(np.uint64)]))
                values.append((low >> np.uint64(8) | places).view(np.int64))
            ids = batch.column("row").take(pa.array(rows, pa.int64()))
            if with_sets:
                lengths = np.cumsum([0, *map(len, sets)])
                arrays = [ids, pa.ListArray.from_arrays(
                    pa.array(lengths, pa.int32()), np.concatenate([*sets, np.zeros(0, np.int64)]))]
                yield pa.RecordBatch.from_arrays(arrays, names=["row", "shingles"])
            else:
                flat = np.concatenate([*values, np.zeros(0, np.int64)])
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(rows) + 1) * COORDINATES, pa.int32()), flat)
                fields = np.array(sketches, np.uint64).reshape(len(rows), -1).view(np.int64)
                names = _VALUES + _PARITIES
                sketch = pa.StructArray.from_arrays(
                    [pa.array(fields[:, i].copy() if len(rows) else [], pa.int64())
                     for i in range(len(names))], names=names)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()),
                     *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (s1, s2)),
                     sketch, tokens], names=["row", "n_shingles", "s1", "s2", "sketch", "tokens"])
    return run


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """(token, row) for each class's rarest tokens, without those it has alone."""
    tokens = classes.select("row", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rare = (tokens.join(shared, "token").groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("common")))
    # Tokens that are a class's own come first in its order and take up places.
    places = 1 - matches + F.size("common")
    return rare.filter(places > 0).select(
        "row", F.explode(F.slice("common", F.lit(1), F.greatest(places, F.lit(0)))).alias("t")
    ).select("t.token", "row")


def _may_link(percent: int) -> Column:
    """Whether classes a and b, of (na, ka) and (nb, kb), can be similar enough: by their
    sizes, their shared coordinates and the shingles that only one of them has."""
    def differing(field: str) -> Column:
        return F.col(f"ka.{field}").bitwiseXOR(F.col(f"kb.{field}"))

    unequal = reduce(Column.bitwiseOR, map(differing, _VALUES))
    apart = reduce(Column.__add__, [F.bit_count(differing(field)) for field in _PARITIES])
    return ((100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
            & (F.bit_count(unequal) <= COORDINATES - least_matches(percent))
            & ((100 + percent) * apart <= (100 - percent) * (F.col("na") + F.col("nb"))))


def _side(classes: DataFrame, x: str, *more: str) -> DataFrame:
    """Size and sketch of classes under the names that `_may_link` expects."""
    return classes.select(F.col("row").alias(x), F.col("n_shingles").alias(f"n{x}"),
                          F.col("sketch").alias(f"k{x}"), *more)


def _with_leaders(postings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, na, nb) of the smallest class under a token and each other one there."""
    leaders = postings.groupBy("token").agg(F.min("row").alias("a"))
    pairs = (postings.join(leaders, "token").filter("a < row")
             .select("a", F.col("row").alias("b")).distinct())
    return (pairs.join(_side(classes, "a"), "a").join(_side(classes, "b"), "b")
            .filter(_may_link(percent)).select("a", "b", "na", "nb"))


def _still_apart(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, na, nb) of classes that share a token and lie in different components.
    Members of a token's largest component do not meet each other."""
    main = (placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("token").agg(F.max(F.struct("n", "component")).alias("m"),
                                  F.count(F.lit(1)).alias("components"))
            .filter("components > 1").select("token", F.col("m.component").alias("main")))
    open_ = placed.join(main, "token").join(classes, "row")
    left = _side(open_.filter("component <> main"), "a", "token", F.col("component").alias("ca"))
    right = _side(open_, "b", "token", F.col("component").alias("cb"), "main")
    once = (F.col("cb") == F.col("main")) | (F.col("a") < F.col("b"))
    meet = (left["token"] == right["token"]) & (F.col("ca") != F.col("cb")) & once
    return left.join(right, meet & _may_link(percent)).select("a", "b", "na", "nb").distinct()


def _similar(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    both = (pairs.join(full.select(F.col("row").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(full.select(F.col("row").alias("b"), F.col("shingles").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return both.withColumn("_common", common).filter(
        100 * F.col("_common") >= percent * (F.col("na") + F.col("nb") - F.col("_common"))
    ).select("a", "b")


def _with_component(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Adds `component` to rows; a class without links is its own component."""
    return (rows.join(parts, F.col("row") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "row")).drop("node"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          words: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """(doc, n_shingles, component) of every document.

    Documents are linked when their sets of `words`-word shingles (A-Z in lower
    case) have a Jaccard similarity of at least `percent`; `component` is the
    smallest id reachable over links. A null or empty text has no shingles and no
    links. Rows that share an id are one document with the texts' smallest
    component. A null id is taken as the smallest possible one.
    """
    own = docs.select(F.coalesce(F.col(id_column), F.lit(-(2**63))).cast("long").alias("row"),
                      F.col(text).alias("text"))
    signed = cut_lineage(own.mapInArrow(_sign(words, False), _SIGNED))
    key = ["n_shingles", "s1", "s2"]
    classes = cut_lineage(signed.groupBy(*key).agg(F.min("row").alias("row"),
                                                   F.min_by("sketch", "row").alias("sketch"),
                                                   F.min_by("tokens", "row").alias("tokens")))
    postings = cut_lineage(_postings(classes, least_matches(percent)))
    posted = classes.join(postings.select("row").distinct(), "row", "left_semi").select(
        "row", "n_shingles", "sketch")
    full = cut_lineage(own.join(posted.select("row"), "row", "left_semi")
                       .mapInArrow(_sign(words, True), "row bigint, shingles array<bigint>"))

    links = cut_lineage(_similar(_with_leaders(postings, posted, percent), full, percent))
    parts = cut_lineage(link_components(links, "a", "b"))
    found = cut_lineage(_similar(
        _still_apart(_with_component(postings, parts), posted, percent), full, percent))
    if not found.isEmpty():
        stars = parts.select(F.col("component").alias("a"), F.col("node").alias("b"))
        parts = cut_lineage(link_components(found.unionByName(stars), "a", "b"))
    group = _with_component(classes.select("row"), parts)
    of_class = classes.join(group, "row").select(*key, "component")
    linked = (signed.select("row", *key).join(of_class, key)
              .groupBy("row").agg(F.min("component").alias("component"),
                                  F.max("n_shingles").alias("n_shingles")))
    return (own.select("row").join(linked, "row", "left")
            .select(F.col("row").alias("doc"), F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                    F.coalesce("component", "row").alias("component")))


def keep_first(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
               words: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """`docs` without the near duplicates of a document with a smaller id."""
    groups = near_duplicate_groups(docs, id_column, text, words, percent)
    later = groups.filter("doc <> component").select("doc").distinct()
    return docs.join(later, docs[id_column] == later["doc"], "left_anti")
