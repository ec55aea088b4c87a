"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents with equal fingerprints form a class at once. Fingerprints are cut into
`distance` + 2 bands of bits, so two that differ in at most `distance` bits agree in at
least two bands. All fingerprints that agree in the same two bands form a shard, and
most have no company there and leave. A shard becomes one or more BK-trees of bounded
size: a child hangs under its parent by their Hamming distance, and a search follows only
edges within the radius. Each tree is sent to the members of its own shard alone, so
what travels grows with the input and no tree has to fit on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.iterative import cut_lineage, link_components

SHINGLE = 3
DISTANCE = 2
SEED = 42
TREE_SIZE = 4096  # fingerprints in one tree
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is in over half of the XXH64
    hashes of its shingles, repeats included. Without words it is zero."""
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum([len(word) + 1 for word in own]).tolist()
    starts = [0, *ends[:-1]]
    last = ends[words - 1:] or ends[-1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[first:end - 1], SEED)
                           for first, end in zip(starts[part], last[part], strict=False)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(2 * counts > len(last), bitorder="little")
    return int(majority.view("<u8")[0])


class BKTree:
    """Fingerprints under a metric: the subtree under a node's edge `d` holds exactly the
    values at Hamming distance `d` from that node."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self._children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at = 0 if self.values else None
        while at is not None:
            above, edge = at, (self.values[at] ^ value).bit_count()
            at = self._children[above].get(edge)
            if at is None:
                self._children[above][edge] = len(self.values)
        self.values.append(value)
        self._children.append({})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All values at a distance of at most `radius`."""
        todo = [0] if self.values else []
        while todo:
            at = todo.pop()
            apart = (self.values[at] ^ value).bit_count()
            if apart <= radius:
                yield self.values[at]
            todo += [child for edge, child in self._children[at].items()
                     if abs(edge - apart) <= radius]


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(np.array(found, np.uint64).view(np.int64))],
                names=["doc", "fp"])
    return run


def _band_keys(distance: int) -> Column:
    """For every two bands of `fp`, their bits and which two they are."""
    bands = distance + 2
    edges = [64 * i // bands for i in range(bands + 1)]

    def mask(i: int) -> int:
        return (1 << edges[i + 1]) - (1 << edges[i])

    def signed(bits: int) -> int:
        return bits - (1 << 64) if bits >> 63 else bits
    return F.array(*[
        F.struct(F.lit(number).alias("bands"),
                 F.col("fp").bitwiseAND(F.lit(signed(mask(i) | mask(j))).cast("long")).alias("bits"))
        for number, (i, j) in enumerate(combinations(range(bands), 2))])


def _search_trees(distance: int):
    """Links within each tree and from other members of its shard to it. Rows come sorted
    by tree, with the tree's own members first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, tree, group = None, BKTree(), {}

        def root(value: int) -> int:
            while group[value] != value:
                group[value] = value = group[group[value]]
            return value

        for batch in batches:
            links = []
            columns = [batch.column(c).to_pylist() for c in ("bands", "bits", "tree", "own", "fp")]
            for *key, own, value in zip(*columns, strict=True):
                if key != here:
                    here, tree, group = key, BKTree(), {}
                value &= 2**64 - 1
                near = {root(other) for other in tree.within(value, distance)}
                links += [(value, other) for other in near]
                if own:
                    tree.add(value)
                    group[value] = value
                    group.update(dict.fromkeys(near, value))
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])
    return run


def _links(classes: DataFrame, distance: int, tree_size: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that connect all those within `distance` bits."""
    posted = classes.select("fp", F.explode(_band_keys(distance)).alias("k")).select("k.*", "fp")
    shards = (posted.groupBy("bands", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select("bands", "bits", F.ceil(F.col("n") / tree_size).alias("trees")))
    # A member belongs to one tree and searches that one and the later ones of its shard.
    own = F.pmod(F.xxhash64("fp"), F.col("trees"))
    members = (posted.join(shards, ["bands", "bits"]).withColumn("home", own)
               .select("bands", "bits", "fp", "home",
                       F.explode(F.sequence("home", F.col("trees") - 1)).alias("tree"))
               .withColumn("own", F.col("home") == F.col("tree")))
    return (members.repartition("bands", "bits", "tree")
            .sortWithinPartitions("bands", "bits", "tree", F.desc("own"))
            .mapInArrow(_search_trees(distance), "a bigint, b bigint"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                   words: int = SHINGLE, distance: int = DISTANCE,
                   tree_size: int = TREE_SIZE) -> DataFrame:
    """(doc, fp, component) of every row.

    `fp` is the SimHash of the text's `words`-word shingles (A-Z in lower case) as a signed
    integer. Fingerprints that differ in at most `distance` bits are linked, and `component`
    is the smallest id reachable over links. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Every row counts by itself, also those that share
    an id; rows with a null id are grouped but never name a component, which is null where
    no row of it has an id.
    """
    own = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = cut_lineage(own.mapInArrow(_fingerprints(words), "doc bigint, fp bigint"))
    classes = cut_lineage(signed.groupBy("fp").agg(F.min("doc").alias("least")))
    parts = link_components(_links(classes, distance, tree_size), "a", "b")
    linked = cut_lineage(parts.join(classes, F.col("node") == F.col("fp"))
                         .select("fp", "component", "least"))
    lowest = linked.groupBy("component").agg(F.min("least").alias("low"))
    named = linked.join(lowest, "component").select("fp", "low")
    of_class = classes.join(named, "fp", "left").select(
        "fp", F.coalesce("low", "least").alias("component"))
    return signed.join(of_class, "fp").select("doc", "fp", "component")
