"""Iterative graph and model computations as repeated DataFrame passes.

Each iteration is a few joins and aggregations over data partitioned by key;
lineage is cut every iteration with a reliable checkpoint or a stored table (in
the shared spark.checkpoint.dir), so a lost executor recomputes one iteration at
most and plans stay small however many iterations run.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.session import run_dir, shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes `df` to the reliable checkpoint folder and returns a frame reading
    it back. The rows are cached while they are written, so the plan runs once
    rather than once to count and once more to write."""
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a table of links, as (node, component) with the
    smallest node of each component; nodes without a link to another are left out.

    Links are rewired in two alternating steps. The first points a node's larger
    neighbours at its smallest neighbour, the second points its smaller ones
    there. A path halves in each turn, so the number of turns grows with the
    logarithm of the longest path, and the table never holds more rows than at the
    start. It ends as one star per component.
    """
    l, r = F.col(left), F.col(right)
    links = cut_lineage(links.filter(l != r).select(F.greatest(l, r).alias("n"),
                                                    F.least(l, r).alias("m")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("m").alias("n"), F.col("n").alias("m")))
        least = both.groupBy("n").agg(F.min("m").alias("low")).select(
            "n", F.least("n", "low").alias("low"))
        larger = (links.select(F.col("m").alias("n"), F.col("n").alias("far")).join(least, "n")
                  .select(F.col("far").alias("n"), F.col("low").alias("m")).distinct())
        low = larger.groupBy("n").agg(F.min("m").alias("low"))
        smaller = (larger.join(low, "n").filter("m <> low")
                   .select(F.col("m").alias("n"), F.col("low").alias("m")))
        links = cut_lineage(smaller.unionByName(low.withColumnRenamed("low", "m")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("n", "m").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("n").alias("node"), F.col("m").alias("component")).unionByName(
                links.select(F.col("m").alias("node"), F.col("m").alias("component")).distinct())
        state = now


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Connected components of nodes linked by sharing a group.

    `memberships` holds (node, group) rows. Rather than every pair of nodes within
    a group (quadratic in a hot group), each node is linked to the smallest node of
    its group. Returns (node, component) with component the smallest node.
    """
    m = cut_lineage(memberships.select(F.col(node).alias("a"), F.col(group).alias("g")).distinct())
    first = m.groupBy("g").agg(F.min("a").alias("b"))
    parts = link_components(m.join(first, "g").select("a", "b"), "a", "b")
    return (m.select("a").distinct().join(parts, F.col("a") == F.col("node"), "left")
            .select(F.col("a").alias(node), F.coalesce("component", "a").alias("component")))


def additive_ratings(matchups: DataFrame, left: str, right: str, weight: str, value: str,
                     ridge: float = 50.0, tolerance: float = 1e-6,
                     relaxation: float = 1.5) -> tuple[DataFrame, DataFrame, int]:
    """Fits value ~ mean + a[left] + b[right], weighted, by alternating ridge
    updates: block coordinate descent on a convex quadratic, over-relaxed by
    `relaxation` (any value in (0, 2) converges; above 1 it converges faster).

    `matchups` has one row per (left, right) pair with the total `weight` and
    the weighted mean `value`. Each side's update is the weighted mean residual
    against the other side's current effects, shrunk toward 0 by `ridge`
    pseudo-observations.

    Pairs are stored twice, dealt out by either side, and effects are stored after
    every update. So Spark knows that effects, one row a player, are far smaller than
    pairs and can bring them to the pairs, which are added up where they lie and
    shuffled in no iteration. Returns (left effects, right effects, iterations).
    """
    spark = matchups.sparkSession
    folder = run_dir(spark, "ratings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    m = stored(matchups.select(F.col(left).alias("left"), F.col(right).alias("right"),
                               F.col(weight).cast("double").alias("w"),
                               F.col(value).cast("double").alias("y")), "matchups")
    mean = m.agg((F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("mu")).first()["mu"]
    # Numbers stand for the players, whose names may be long.
    lefts, rights = (stored(m.select(side).distinct().withColumn(n, F.monotonically_increasing_id()), side)
                     for side, n in (("left", "l"), ("right", "r")))
    by_left = stored(m.join(lefts, "left").join(rights, "right").select("l", "r", "w", "y").repartition("l"),
                     "by_left")
    by_right = stored(by_left.repartition("r"), "by_right")

    def start(pairs: DataFrame, key: str) -> DataFrame:
        above = F.sum(F.col("w") * (F.col("y") - mean)).alias("above")
        return stored(pairs.groupBy(key).agg(above, F.sum("w").alias("n")).select(
            key, "above", "n", F.lit(0.0).alias("before"), F.lit(0.0).alias("effect")), f"{key}0")

    def step(pairs: DataFrame, old: DataFrame, key: str, other: DataFrame, other_key: str,
             iteration: int) -> DataFrame:
        met = (pairs.join(other.select(other_key, "effect"), other_key).groupBy(key)
               .agg(F.sum(F.col("w") * F.col("effect")).alias("met")))
        target = (F.col("above") - F.col("met")) / (F.col("n") + ridge)
        return stored(old.join(met, key).select(
            key, "above", "n", F.col("effect").alias("before"),
            ((1 - relaxation) * F.col("effect") + relaxation * target).alias("effect")), f"{key}{iteration}")

    a, b = start(by_left, "l"), start(by_right, "r")
    for iterations in count(1):
        a = step(by_left, a, "l", b, "r", iterations)
        b = step(by_right, b, "r", a, "l", iterations)
        moves = a.select("effect", "before").unionByName(b.select("effect", "before"))
        if (moves.agg(F.max(F.abs(F.col("effect") - F.col("before")))).first()[0] or 0.0) < tolerance:
            break
    return (a.join(lefts, "l").select(F.col("left").alias(left), F.col("effect").alias("a")),
            b.join(rights, "r").select(F.col("right").alias(right), F.col("effect").alias("b")),
            iterations)
