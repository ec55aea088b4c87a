"""Reshaping: wide rows to one row per account, nested voucher lines to rows,
and positional unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Selects, renames and casts by a list of (source, source type, target,
    target type); columns not listed are dropped."""
    return df.select(*[F.col(src).cast(dst_type).alias(dst) for src, _, dst, dst_type in mapping])


def typed_as(df: DataFrame, ddl: str) -> DataFrame:
    """`df` cast to the columns and types of a DDL schema string."""
    schema = df.sparkSession.createDataFrame([], ddl).schema
    return apply_mapping(df, [(f.name, "", f.name, f.dataType.simpleString()) for f in schema])


def expand_legs(df: DataFrame, legs: Sequence[tuple[str, Column | str]],
                amount_type: str = "decimal(18,2)", only_when: Column | None = None) -> DataFrame:
    """One output row per (input row, leg): adds acc_no and txn_amt.

    `legs` pairs a fixed account number with the column holding its amount.
    The rows are produced in one pass with inline(array(struct ...)), so the
    input is read once whatever the number of legs. Rows failing `only_when`
    produce no legs; selecting them this way, instead of with a filter, keeps
    an expensive condition from being evaluated twice.
    """
    structs = [
        F.struct(F.lit(acc).alias("acc_no"),
                 (F.col(amt) if isinstance(amt, str) else amt).cast(amount_type).alias("txn_amt"))
        for acc, amt in legs
    ]
    keep = [F.col(c) for c in df.columns]
    arr = F.array(*structs)
    if only_when is not None:
        arr = F.when(only_when, arr)
    return df.select(*keep, F.inline(arr))


def flatten_lines(df: DataFrame, sides: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per element of several array-of-struct columns.

    `sides` pairs an array column with the tag to put in `side`. Adds `side`,
    `line_no` (1-based position in its list) and the element fields; a NULL
    list contributes no rows.
    """
    def tagger(tag: str):
        return lambda x, i: F.struct(F.lit(tag).alias("side"),
                                     (i + 1).cast("int").alias("line_no"), x.alias("line"))

    tagged = [F.transform(F.coalesce(F.col(col), F.array()), tagger(tag)) for col, tag in sides]
    keep = [F.col(c) for c in df.columns if c not in {c2 for c2, _ in sides}]
    return (df.select(*keep, F.explode(F.concat(*tagged)).alias("_l"))
            .select(*keep, "_l.side", "_l.line_no", "_l.line.*"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
