"""The ledger leg: the one row shape every source is posted in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.columns import content_id

LEDGER_COLUMNS = ["txn_id", "voucher_code", "txn_type", "txn_date", "acc_no", "txn_amt",
                  "source_system_id", "source_system_txn_id"]

LEDGER_SCHEMA = ("txn_id string, voucher_code string, txn_type string, txn_date date, "
                 "acc_no string, txn_amt decimal(18,2), source_system_id int, "
                 "source_system_txn_id string")

# Source system ids: both landing-file feeds are system 1, the queue 3, vouchers 4.
FILE_FEED_SOURCE = 1
QUEUE_SOURCE = 3
VOUCHER_SOURCE = 4


def leg_id() -> Column:
    """Content id of a leg: equal for two legs exactly when all other ledger columns are."""
    return content_id(*LEDGER_COLUMNS[1:])


def as_ledger(df: DataFrame) -> DataFrame:
    """Casts and orders the ledger columns."""
    return df.select(
        F.col("txn_id").cast("string"), F.col("voucher_code").cast("string"),
        F.col("txn_type").cast("string"), F.col("txn_date").cast("date"),
        F.col("acc_no").cast("string"), F.col("txn_amt").cast("decimal(18,2)"),
        F.col("source_system_id").cast("int"), F.col("source_system_txn_id").cast("string"))


# Stored ledgers are partitioned by the month of txn_date (yyyy-MM). A leg's
# month is part of its content, so equal legs always land in the same month.
LEDGER_PARTITION = "txn_month"


def store_legs(legs: DataFrame, path: str, schema: str = LEDGER_SCHEMA) -> int:
    """Appends legs not stored yet to the ledger table at `path`, partitioned by
    month; returns how many were new. `schema` lists the stored leg columns."""
    from tallybook.sources.sinks import append_new

    month = F.date_format("txn_date", "yyyy-MM").alias(LEDGER_PARTITION)
    return append_new(legs.select("*", month), path, "txn_id",
                      f"{schema}, {LEDGER_PARTITION} string", partition_by=LEDGER_PARTITION)


def read_ledger(spark: SparkSession, path: str, schema: str = LEDGER_SCHEMA) -> DataFrame:
    """The legs stored at `path`, in the columns of `schema`."""
    names = [f.name for f in spark.createDataFrame([], schema).schema]
    return spark.read.schema(f"{schema}, {LEDGER_PARTITION} string").parquet(path).select(*names)


def distinct_legs(legs: DataFrame) -> DataFrame:
    """One row per txn_id. Ids are content hashes of the other columns, so this is
    row distinctness. Legs are dealt out by id before they are compared: few are
    copies, so comparing them earlier would hold a scan's legs in memory and spill."""
    return legs.select(*LEDGER_COLUMNS).repartition("txn_id").distinct()


def sql_content_id(*exprs: str) -> str:
    """The DuckDB form of content_id over SQL expressions, for reference SQL."""
    parts = [f"coalesce(length(CAST({e} AS VARCHAR)) || ':' || CAST({e} AS VARCHAR), '-')"
             for e in exprs]
    return "sha256(concat_ws('|', " + ", ".join(parts) + "))"


SQL_LEG_ID = sql_content_id(*LEDGER_COLUMNS[1:])
