"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words; the documents of a source then share
one expected number of copies. The whole part of it is taken outright, and the
rest is a probability below one that the cube method turns into a yes or no per
document while keeping the source's total words and total documents.

The flight phase works on blocks of a few thousand documents, so a source of any
size spreads over many tasks. A block leaves a few undecided documents, mostly small
ones; those of many blocks form new blocks, until one small landing problem per source
remains.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import WORD_PATTERN
from tallybook.operators.iterative import cut_lineage
from tallybook.operators.ranking import rank_global

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_COPIES = 2
BLOCK = 4096  # documents that one flight handles
LANDING = 14  # documents of a source that are decided last, together

_UNIT = "source string, doc bigint, size bigint, rows bigint, share double, taken int"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   budget: float = BUDGET, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds `target` to a table of (source, source_size).

    Sources in code-point order, null last, weigh `weights` in turn and divide
    `budget` times all words. No target exceeds `max_copies` times its source's
    size; what is cut off goes to the others by weight, again until none exceeds.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = rank_global(sources, [F.asc_nulls_last("source")], "_rank")
    table = cut_lineage(ranked.select(
        "source", "source_size", (F.col("source_size") * F.lit(max_copies)).alias("_most"),
        F.get(cycle, ((F.col("_rank") - 1) % len(weights)).cast("int")).alias("_weight")))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:  # each turn fills at least one more source
        is_full = F.col("_most") <= F.col("_weight") * rate
        n, used, open_weight = table.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("_most")).otherwise(0)),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("_weight")))).first()
        if n == full or not open_weight:
            break
        rate, full = (budget * total - used) / open_weight, n
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * rate)
    return table.select("source", "source_size", target.alias("target"))


def flight(sizes: list[int], shares: list[float], rng: random.Random) -> list[float]:
    """Moves probabilities to 0 or 1 along directions that keep both the expected
    words and the expected documents; at most two or three stay between."""
    shares = list(shares)
    active: list[int] = []
    for unit in range(len(sizes)):
        if not 1e-9 < shares[unit] < 1 - 1e-9:
            shares[unit] = float(round(shares[unit]))
            continue
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = active
        # The null space of the two balancing rows (size, 1) over three documents.
        move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - shares[i]) / m if m > 0 else shares[i] / -m
                 for i, m in zip(active, move, strict=True) if m)
        down = min(shares[i] / m if m > 0 else (1 - shares[i]) / -m
                   for i, m in zip(active, move, strict=True) if m)
        step = up if rng.random() * (up + down) < down else -down
        still = []
        for i, m in zip(active, move, strict=True):
            shares[i] += step * m
            if 1e-9 < shares[i] < 1 - 1e-9:
                still.append(i)
            else:
                shares[i] = float(round(shares[i]))
        active = still
    return shares


def settle(sizes: list[int], shares: list[float], least: float, rng: random.Random) -> list[float]:
    """Decides documents of more than `least` words, where sizes descend. All later
    documents make up for each by an equal change of their probabilities, which keeps
    the expected words; a document that they cannot make up for stays open."""
    own, shares = np.array(sizes, dtype=np.float64), np.array(shares, dtype=np.float64)
    for i in range(len(own)):
        if own[i] <= least:
            break
        later = np.flatnonzero((shares[i + 1:] > 1e-9) & (shares[i + 1:] < 1 - 1e-9)) + i + 1
        words = own[later].sum()
        if not 1e-9 < shares[i] < 1 - 1e-9 or not words:
            continue
        less, more = own[i] * (1 - shares[i]) / words, own[i] * shares[i] / words
        if shares[later].min() < less or shares[later].max() + more > 1:
            continue
        taken = rng.random() < shares[i]
        shares[i] = float(taken)
        shares[later] += -less if taken else more
    return shares.tolist()


def landing(sizes: list[int], shares: list[float]) -> list[float]:
    """Decides the last few documents by the choice nearest their expected words,
    then nearest their expected number."""
    shares = np.array(shares)
    left = np.flatnonzero((shares > 0) & (shares < 1))
    if len(left):
        own = np.array(sizes, dtype=np.float64)[left]
        choices = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
        off_words = np.abs(choices @ own - own @ shares[left])
        off_count = np.abs(choices.sum(axis=1) - shares[left].sum())
        shares[left] = choices[np.lexsort((off_count, off_words))[0]]
    return shares.tolist()


def _decide(key: tuple, units: pd.DataFrame) -> pd.DataFrame:
    """Decides the units of one block of a source; the last block leaves none open."""
    source, block, last = key
    units = units.sort_values(["doc", "size"])
    sizes = (units["size"] * units["rows"]).tolist()
    rng = random.Random(f"{source!r} {block} {len(sizes)} {sum(sizes)}")
    order = list(range(len(sizes)))
    rng.shuffle(order)
    # A spread of the smaller half is left to the end, to even out the rest.
    order.sort(key=lambda i: -sizes[i])
    half = len(order) // 2
    held = order[half::(len(order) - half - 1) // LANDING + 1]
    chosen = set(held)
    order = [i for i in order if i not in chosen] + held
    sizes, shares = [sizes[i] for i in order], [units["share"].iat[i] for i in order]
    flying = len(order) - len(held)
    # What stays open must be small enough for the held documents to even out.
    shares = settle(sizes, shares, sum(sizes[flying:]) / 4, rng)
    shares[:flying] = flight(sizes[:flying], shares[:flying], rng)
    if last:
        shares = landing(sizes, shares)
    units["share"] = pd.Series(dict(zip(order, shares, strict=True))).sort_index().to_numpy()
    units["taken"] = [int(p) if p in (0.0, 1.0) else None for p in units["share"]]
    return units[["source", "doc", "size", "rows", "share", "taken"]].astype({"taken": "Int32"})


def draw(units: DataFrame) -> DataFrame:
    """Decides `taken` (0 or 1) for rows of (source, doc, size, rows, share)."""
    decided: list[DataFrame] = []
    level = 0
    while True:
        counts = units.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
        most = counts.agg(F.max("_n")).first()[0] or 0
        last = F.col("_n") <= BLOCK  # each source lands as soon as it fits in one block
        blocks = F.when(last, 0).otherwise(F.pmod(
            F.xxhash64("doc", "size", F.lit(level)), F.ceil(F.col("_n") / (BLOCK // 2))))
        blocked = units.join(counts.withColumnRenamed("source", "_s"),
                             F.col("source").eqNullSafe(F.col("_s"))).select(
            "source", "doc", "size", "rows", "share", blocks.alias("_block"), last.alias("_last"))
        out = cut_lineage(blocked.groupBy("source", "_block", "_last")
                          .applyInPandas(_decide, _UNIT))
        decided.append(out.filter("taken IS NOT NULL").drop("share"))
        if most <= BLOCK:
            break
        units = out.filter("taken IS NULL").drop("taken")
        level += 1
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    return result


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds source_size, target and `copies` to rows of (doc, source, size).

    Rows equal in all three columns are one unit and get the same number of
    copies. Empty documents take part in the document totals. Reruns over the same
    rows decide alike, wherever the rows lie.
    """
    units = cut_lineage(sized.groupBy("source", "doc", "size")
                        .agg(F.count(F.lit(1)).alias("rows")))
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).cast("long").alias("source_size"))
    targets = cut_lineage(source_targets(sources, weights, budget, max_copies))
    per_word = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    joined = units.join(targets.withColumnRenamed("source", "_s"),
                        F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    expected = joined.withColumn("_copies", per_word).withColumn("_whole", F.floor("_copies"))
    drawn = draw(expected.select("source", "doc", "size", "rows",
                                 (F.col("_copies") - F.col("_whole")).alias("share")))
    return (match_units(expected, drawn.drop("rows"))
            .select("source", "doc", "size", "rows", "source_size", "target",
                    (F.col("_whole") + F.col("taken")).cast("int").alias("copies")))


def match_units(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Joins rows and units on (doc, source, size), nulls included."""
    keys = ["doc", "source", "size"]
    named = units.select(*[F.col(c).alias(f"_u_{c}" if c in keys else c) for c in units.columns])
    same = [rows[c].eqNullSafe(named[f"_u_{c}"]) for c in keys]
    return rows.join(named, same).drop(*[f"_u_{c}" for c in keys])


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                  max_copies: int = MAX_COPIES) -> DataFrame:
    """The documents of the mix: rows of `docs` (doc_id, source, text and any other
    columns), each as often as it is taken."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    sized = docs.select(F.col("doc_id").alias("doc"), "source", word_count(F.col("text"))
                        .alias("size"), row)
    plan = mixing_plan(sized.drop("_row"), weights, budget, max_copies)
    taken = match_units(sized, plan.select("doc", "source", "size", "copies"))
    return (taken.filter("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*"))
