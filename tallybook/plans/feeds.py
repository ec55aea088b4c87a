"""Landing-file feeds to ledger legs.

Each feed row becomes three credit legs, one per amount column, in a single
pass. Rows whose date is missing, unparseable or after the as-of date are
rejected with a reason instead of being posted. The two feeds differ only in
their layout, which is data (FeedLayout), not code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.columns import feed_date
from tallybook.operators.shaping import expand_legs
from tallybook.plans.legs import (FILE_FEED_SOURCE, LEDGER_COLUMNS, as_ledger, distinct_legs,
                                  leg_id)

DEFAULT_AS_OF = dt.date(2024, 12, 31)


@dataclass(frozen=True)
class FeedLayout:
    """Where a feed keeps its voucher code, date, reference and amounts."""

    name: str
    code_prefix: str
    code_column: str
    date_column: str
    reference_column: str
    legs: tuple[tuple[str, str], ...]

    def voucher_code(self) -> Column:
        code = F.col(self.code_column)
        return F.concat(F.lit(self.code_prefix), code) if self.code_prefix else code

    @property
    def main_amount(self) -> str:
        return self.legs[0][1]


# Ledger accounts per feed: A101 takes the main amount, the others the taxes.
PARQUET_FEED = FeedLayout("parquet", "", "code", "tdate", "trnrefid",
                          (("A101", "trn_amount"), ("A102", "vat"), ("A103", "excise_duty")))
AVRO_FEED = FeedLayout("avro", "DIS_", "Tran_ref_id", "Transaction_dt", "Tran_ref_id",
                       (("A101", "amt"), ("A104", "gst"), ("A105", "custom_duty")))


def date_verdict(raw: Column, as_of: dt.date) -> tuple[Column, Column]:
    """(parsed date, reject reason or NULL) for a feed date text."""
    parsed = feed_date(raw)
    reason = (F.when(parsed.isNull(), F.lit("bad_date"))
              .when(parsed > F.lit(as_of), F.lit("future_date")))
    return parsed, reason


def feed_legs(feed: DataFrame, layout: FeedLayout, as_of: dt.date = DEFAULT_AS_OF,
              accepted: bool | None = None) -> DataFrame:
    """Legs of a feed: ledger columns plus raw_date and reject_reason (NULL when
    accepted). `accepted` keeps only accepted (True) or rejected (False) legs;
    the choice is made inside the leg generator, so the date rules run once per
    row. Not yet deduplicated."""
    parsed, reason = date_verdict(F.col(layout.date_column), as_of)
    rows = feed.select(
        layout.voucher_code().alias("voucher_code"),
        F.lit("C").alias("txn_type"),
        parsed.alias("txn_date"),
        F.lit(FILE_FEED_SOURCE).cast("int").alias("source_system_id"),
        F.col(layout.reference_column).alias("source_system_txn_id"),
        F.col(layout.date_column).alias("raw_date"),
        reason.alias("reject_reason"),
        *[F.col(amount) for _, amount in layout.legs],
    )
    keep = None
    if accepted is not None:
        keep = F.col("reject_reason").isNull() if accepted else F.col("reject_reason").isNotNull()
    legs = expand_legs(rows, layout.legs, only_when=keep).drop(*[a for _, a in layout.legs])
    return legs.withColumn("txn_id", leg_id())


def posted_legs(feed: DataFrame, layout: FeedLayout, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Legs with an accepted date, repeats included, in ledger columns."""
    return as_ledger(feed_legs(feed, layout, as_of, accepted=True))


def accepted_legs(feed: DataFrame, layout: FeedLayout,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct legs with an accepted date, in ledger columns."""
    return distinct_legs(posted_legs(feed, layout, as_of))


def rejected_legs(feed: DataFrame, layout: FeedLayout,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct rejected legs with the raw date text and the reason."""
    legs = feed_legs(feed, layout, as_of, accepted=False)
    return legs.select(*LEDGER_COLUMNS, "raw_date", "reject_reason").distinct()


def ingest_feed(feed: DataFrame, layout: FeedLayout,
                as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(accepted legs, rejected legs) of a landing feed."""
    return accepted_legs(feed, layout, as_of), rejected_legs(feed, layout, as_of)


def file_reconciliation(parquet_feed: DataFrame, avro_feed: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per landing file: rows received, distinct rows, accepted and rejected legs
    and the accepted main amount, for reconciling files against the ledger."""
    parts = []
    for feed, layout in ((parquet_feed, PARQUET_FEED), (avro_feed, AVRO_FEED)):
        _, reason = date_verdict(F.col(layout.date_column), as_of)
        copies = (feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
                  .withColumn("accepted", reason.isNull()))
        legs_per_row = len(layout.legs)
        parts.append(
            copies.groupBy("file_name").agg(
                F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                (F.sum(F.when(F.col("accepted"), 1).otherwise(0)) * legs_per_row)
                .cast("bigint").alias("accepted_legs"),
                (F.sum(F.when(F.col("accepted"), 0).otherwise(1)) * legs_per_row)
                .cast("bigint").alias("rejected_legs"),
                F.coalesce(F.sum(F.when(F.col("accepted"), F.col(layout.main_amount))),
                           F.lit(0)).cast("decimal(28,2)").alias("accepted_amount"))
            .select(F.lit(layout.name).alias("feed"), "file_name", "rows", "distinct_rows",
                    "accepted_legs", "rejected_legs", "accepted_amount"))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB dialect) for the feed jobs, generated per layout.

def _feed_sql(layout: FeedLayout, as_of: dt.date = DEFAULT_AS_OF) -> str:
    from tallybook.functions.columns import MONTH_ABBREVIATIONS

    months = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS)
    code = (f"'{layout.code_prefix}' || {layout.code_column}" if layout.code_prefix
            else layout.code_column)
    d = layout.date_column
    pattern = "'^([0-9]{2})-([A-Za-z]{3})-([0-9]{2})$'"
    legs = " UNION ALL ".join(
        f"SELECT *, '{acc}' AS acc_no, CAST({amt} AS DECIMAL(18,2)) AS txn_amt FROM parsed"
        for acc, amt in layout.legs)
    return f"""
WITH parsed AS (
  SELECT *, {code} AS voucher_code, 'C' AS txn_type,
         CASE WHEN regexp_matches({d}, {pattern})
                   AND list_position([{months}], regexp_extract({d}, {pattern}, 2)) > 0
              THEN TRY_CAST('20' || regexp_extract({d}, {pattern}, 3) || '-' ||
                            lpad(CAST(list_position([{months}], regexp_extract({d}, {pattern}, 2)) AS VARCHAR), 2, '0')
                            || '-' || regexp_extract({d}, {pattern}, 1) AS DATE) END AS txn_date,
         CAST(1 AS INTEGER) AS source_system_id, {layout.reference_column} AS source_system_txn_id,
         {d} AS raw_date
  FROM {layout.name}_feed),
legs AS ({legs}),
tagged AS (
  SELECT *, CASE WHEN txn_date IS NULL THEN 'bad_date'
                 WHEN txn_date > DATE '{as_of.isoformat()}' THEN 'future_date' END AS reject_reason
  FROM legs)
"""


def _accepted_sql(layout: FeedLayout) -> str:
    from tallybook.plans.legs import SQL_LEG_ID
    return _feed_sql(layout) + f"""
SELECT DISTINCT {SQL_LEG_ID} AS txn_id, voucher_code, txn_type, txn_date, acc_no, txn_amt,
       source_system_id, source_system_txn_id
FROM tagged WHERE reject_reason IS NULL
"""


def _rejected_sql(layout: FeedLayout) -> str:
    from tallybook.plans.legs import SQL_LEG_ID
    return _feed_sql(layout) + f"""
SELECT DISTINCT {SQL_LEG_ID} AS txn_id, voucher_code, txn_type, txn_date, acc_no, txn_amt,
       source_system_id, source_system_txn_id, raw_date, reject_reason
FROM tagged WHERE reject_reason IS NOT NULL
"""


PARQUET_FEED_INGEST_SQL = _accepted_sql(PARQUET_FEED)
AVRO_FEED_INGEST_SQL = _accepted_sql(AVRO_FEED)
PARQUET_FEED_REJECTS_SQL = _rejected_sql(PARQUET_FEED)
AVRO_FEED_REJECTS_SQL = _rejected_sql(AVRO_FEED)


def _reconciliation_sql(layout: FeedLayout) -> str:
    return _feed_sql(layout) + f""",
distinct_rows AS (SELECT *, count(*) AS copies FROM parsed GROUP BY ALL)
SELECT '{layout.name}' AS feed, file_name, sum(copies) AS rows, count(*) AS distinct_rows,
       {len(layout.legs)} * count(*) FILTER (WHERE ok) AS accepted_legs,
       {len(layout.legs)} * count(*) FILTER (WHERE NOT ok) AS rejected_legs,
       CAST(coalesce(sum({layout.main_amount}) FILTER (WHERE ok), 0) AS DECIMAL(28,2)) AS accepted_amount
FROM (SELECT *, coalesce(txn_date <= DATE '{DEFAULT_AS_OF.isoformat()}', false) AS ok
      FROM distinct_rows) x
GROUP BY file_name
"""


FEED_FILE_RECONCILIATION_SQL = (
    f"SELECT * FROM ({_reconciliation_sql(PARQUET_FEED)}) "
    f"UNION ALL SELECT * FROM ({_reconciliation_sql(AVRO_FEED)})")
