"""Row numbering and running totals that never gather a group in one task.

A window partitioned by a grouping key puts the whole group in one task; a
season, an account or a month can hold a large share of the rows. Here rows
are instead range-partitioned on (group, order), so a large group spans many
tasks. Each row's position inside its block (a range partition's slice of one
group) comes from the block itself, and the sizes or totals of earlier blocks
of the same group, a table with one row per block, supply the offset.

The range-partitioned rows are written to the shared checkpoint folder before
they are numbered, so both uses of them see the same partitions (recomputing
a range exchange could sample different bounds) and a lost executor never
renumbers rows. Orders must end in keys that make them total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.operators.iterative import cut_lineage
from tallybook.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _ranged_blocks(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                   partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on (by, order), checkpointed, with the
    block coordinates _part (range partition) and _local (index in partition)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    return (ranged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
            .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
            .drop("_mid"))


def _attach(rows: DataFrame, blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    cond = [rows["_part"] == blocks["_part"]] + [rows[c].eqNullSafe(blocks[c]) for c in by]
    return rows.join(blocks, cond).drop(blocks["_part"]).drop(*[blocks[c] for c in by])


def _earlier_blocks(by: Sequence[str]):
    w = Window.partitionBy(*by) if by else Window
    return w.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str,
                partitions: int | None = None, few_groups: bool = False) -> DataFrame:
    """Numbers rows from 1 within each `by` group in `order` (row_number). With `few_groups`
    the table of blocks is stored first. Spark knows its size then, and while that is below
    the broadcast threshold, the rows are not shuffled to meet it."""
    rows = _ranged_blocks(df, by, order, partitions)
    blocks = rows.groupBy("_part", *by).agg(F.min("_local").alias("_first"),
                                            F.count(F.lit(1)).alias("_n"))
    blocks = blocks.withColumn("_offset",
                               F.coalesce(F.sum("_n").over(_earlier_blocks(by)), F.lit(0))).drop("_n")
    out = _attach(rows, cut_lineage(blocks) if few_groups else blocks, by)
    out = out.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1)
                         .cast("bigint"))
    return out.drop("_part", "_local", "_first", "_offset")


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                name: str = "pos") -> DataFrame:
    """Numbers the rows of a report from 1 within each `by` group, such as a season, in
    `order`. Range partitioning samples its input before it deals it out. A report has far
    fewer rows than what it sums up, so they are cached for that instead of computed twice."""
    held = df.storageLevel.useDisk or df.storageLevel.useMemory  # by the caller, who releases it
    rows = df if held else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return number_rows(rows, by, order, name, few_groups=True)
    finally:
        if not held:
            rows.unpersist()


def rank_global(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Numbers all rows from 1 in `order`, in parallel."""
    return number_rows(df, [], order, name, partitions)


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                  value: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Cumulative sum of `value` within `by`, over this row and all before it in
    `order`. Each block is summed in its own task and offset by the totals of
    the group's earlier blocks."""
    rows = _ranged_blocks(df.withColumn("_v", value), by, order, partitions)
    local = (Window.partitionBy("_part", *by).orderBy("_local")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_cum", F.sum("_v").over(local))
    blocks = rows.groupBy("_part", *by).agg(F.sum("_v").alias("_t"))
    blocks = blocks.withColumn("_offset", F.sum("_t").over(_earlier_blocks(by))).drop("_t")
    out = _attach(rows, blocks, by)
    total = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_cum")
    return (out.withColumn(name, total.cast(df.select(value).schema[0].dataType))
            .drop("_v", "_cum", "_part", "_local", "_offset"))


def running_max(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                value: Column, name: str, partitions: int | None = None) -> DataFrame:
    """The largest `value` within `by` up to and including each row in `order`. NULLs
    don't count. Blocks are combined as in running_total."""
    rows = _ranged_blocks(df.withColumn("_v", value), by, order, partitions)
    local = (Window.partitionBy("_part", *by).orderBy("_local")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_cum", F.max("_v").over(local))
    blocks = rows.groupBy("_part", *by).agg(F.max("_v").alias("_t"))
    blocks = blocks.withColumn("_before", F.max("_t").over(_earlier_blocks(by))).drop("_t")
    out = _attach(rows, blocks, by)
    return (out.withColumn(name, F.greatest("_before", "_cum"))
            .drop("_v", "_cum", "_part", "_local", "_before"))
