"""Streams into the ledger: queue messages, landing-file feeds, and signed
account totals kept up to date as legs arrive from all four sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.columns import content_id
from tallybook.operators.shaping import union_all
from tallybook.plans import feeds, messages
from tallybook.plans.ledger import build_ledger
from tallybook.plans.legs import LEDGER_SCHEMA, read_ledger, store_legs
from tallybook.sources.sinks import VersionedTable, append_new

DEAD_LETTER_SCHEMA = "message_id string, body string, reject_reason string"
REJECT_SCHEMA = (LEDGER_SCHEMA + ", raw_date string, reject_reason string, reject_id string")
TAGGED_LEDGER_SCHEMA = LEDGER_SCHEMA + ", ingest_batch bigint"
TOTALS_SCHEMA = ("acc_no string, debit_total decimal(28,2), credit_total decimal(28,2), "
                 "net decimal(29,2), legs bigint")


def tagged_union(frames: dict[str, DataFrame]) -> DataFrame:
    """One stream carrying rows of several sources: (_source, _row as JSON).

    Sources with different schemas cannot be unioned directly; encoding each
    row keeps one query (one checkpoint, one writer per table) for all of them.
    """
    parts = [df.select(F.lit(name).alias("_source"), F.to_json(F.struct(*df.columns)).alias("_row"))
             for name, df in frames.items()]
    return union_all(parts)


def untag(batch: DataFrame, name: str, schema) -> DataFrame:
    """The rows of source `name` in a micro-batch of a tagged_union stream."""
    return (batch.filter(F.col("_source") == name)
            .select(F.from_json("_row", schema).alias("r")).select("r.*"))


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


# Queue messages.

def queue_batch(batch: DataFrame, ledger_path: str, dead_letter_path: str) -> None:
    """Posts one micro-batch of queue messages: legs to the ledger, invalid
    messages to the dead letters, each stored once however often it arrives."""
    classified = messages.classify_messages(batch)
    store_legs(messages.message_legs(classified), ledger_path)
    append_new(messages.dead_letters(classified), dead_letter_path, "message_id",
               DEAD_LETTER_SCHEMA)


def start_queue_ingest(source: DataFrame, ledger_path: str, dead_letter_path: str,
                       checkpoint: str, available_now: bool = True,
                       name: str | None = None) -> StreamingQuery:
    """Consumes a stream of queue messages (message_id, sent_at, body)."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        queue_batch(batch, ledger_path, dead_letter_path)
    return _start(source, handler, checkpoint, available_now, name)


# Landing-file feeds.

def _feed_rejects(feed: DataFrame, layout: feeds.FeedLayout, as_of: dt.date) -> DataFrame:
    rejects = feeds.rejected_legs(feed, layout, as_of)
    return rejects.withColumn("reject_id", content_id("txn_id", "raw_date", "reject_reason"))


def feed_batch(parquet_rows: DataFrame, avro_rows: DataFrame, ledger_path: str,
               rejects_path: str, as_of: dt.date) -> None:
    """Posts one micro-batch of landing-file rows from both feeds."""
    legs = union_all([feeds.accepted_legs(parquet_rows, feeds.PARQUET_FEED, as_of),
                      feeds.accepted_legs(avro_rows, feeds.AVRO_FEED, as_of)]).distinct()
    store_legs(legs, ledger_path)
    rejects = union_all([_feed_rejects(parquet_rows, feeds.PARQUET_FEED, as_of),
                         _feed_rejects(avro_rows, feeds.AVRO_FEED, as_of)]).distinct()
    append_new(rejects, rejects_path, "reject_id", REJECT_SCHEMA)


def start_landing_ingest(parquet_files: DataFrame, avro_files: DataFrame, ledger_path: str,
                         rejects_path: str, checkpoint: str,
                         as_of: dt.date = feeds.DEFAULT_AS_OF, available_now: bool = True,
                         name: str | None = None) -> StreamingQuery:
    """Ingests files arriving in both landing folders in one query, so the
    ledger and the rejects each have a single writer."""
    tagged = tagged_union({"parquet": parquet_files, "avro": avro_files})
    p_schema, a_schema = parquet_files.schema, avro_files.schema

    def handler(batch: DataFrame, batch_id: int) -> None:
        feed_batch(untag(batch, "parquet", p_schema), untag(batch, "avro", a_schema),
                   ledger_path, rejects_path, as_of)

    return _start(tagged, handler, checkpoint, available_now, name)


# Signed totals over legs from all four sources.

def _totals(legs: DataFrame) -> DataFrame:
    amt = F.col("txn_amt")
    return (legs.groupBy("acc_no")
            .agg(F.coalesce(F.sum(F.when(F.col("txn_type") == "D", amt)), F.lit(0))
                 .cast("decimal(28,2)").alias("debit_total"),
                 F.coalesce(F.sum(F.when(F.col("txn_type") == "C", amt)), F.lit(0))
                 .cast("decimal(28,2)").alias("credit_total"),
                 F.count(F.lit(1)).alias("legs")))


def balances_batch(legs: DataFrame, batch_id: int, ledger_path: str,
                   totals: VersionedTable) -> None:
    """Stores the batch's new legs tagged with the batch id, then publishes
    totals version `batch_id` = previous version + this batch's stored legs.

    Reading the batch's legs back by tag (not the frame just appended) makes a
    retried batch count the legs its failed attempt already stored, once.
    """
    store_legs(legs.withColumn("ingest_batch", F.lit(batch_id).cast("bigint")), ledger_path,
               TAGGED_LEDGER_SCHEMA)
    stored = read_ledger(legs.sparkSession, ledger_path, TAGGED_LEDGER_SCHEMA)
    increment = _totals(stored.filter(F.col("ingest_batch") == batch_id))
    earlier = [v for v in totals.versions() if v < batch_id]
    parts = [increment]
    if earlier:
        prev = totals.read(earlier[-1], TOTALS_SCHEMA).drop("net")
        parts.append(prev)
    merged = (union_all(parts).groupBy("acc_no")
              .agg(F.sum("debit_total").cast("decimal(28,2)").alias("debit_total"),
                   F.sum("credit_total").cast("decimal(28,2)").alias("credit_total"),
                   F.sum("legs").cast("bigint").alias("legs"))
              .withColumn("net", (F.col("debit_total") - F.col("credit_total"))
                          .cast("decimal(29,2)"))
              .select("acc_no", "debit_total", "credit_total", "net", "legs"))
    totals.write(merged, batch_id)


def start_balances(parquet_rows: DataFrame, avro_rows: DataFrame, queue_rows: DataFrame,
                   voucher_rows: DataFrame, ledger_path: str, totals: VersionedTable,
                   checkpoint: str, as_of: dt.date = feeds.DEFAULT_AS_OF,
                   available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Keeps signed per-account totals up to date as the four sources stream in."""
    frames = {"parquet": parquet_rows, "avro": avro_rows, "queue": queue_rows,
              "vouchers": voucher_rows}
    schemas = {k: v.schema for k, v in frames.items()}
    tagged = tagged_union(frames)

    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = {k: untag(batch, k, schemas[k]) for k in frames}
        legs = build_ledger(rows["parquet"], rows["avro"], rows["queue"], rows["vouchers"], as_of)
        balances_batch(legs, batch_id, ledger_path, totals)

    return _start(tagged, handler, checkpoint, available_now, name)
