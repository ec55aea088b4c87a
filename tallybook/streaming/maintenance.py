"""Streams that maintain derived tables: hourly queue-message counts and the
account master under a stream of put, update and delete requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.columns import utc_hour
from tallybook.operators.shaping import union_all
from tallybook.plans import messages
from tallybook.plans.accounts import MASTER_COLUMNS
from tallybook.sources.sinks import VersionedTable

ARRIVALS_SCHEMA = "hour timestamp, messages bigint"
FIRSTS_SCHEMA = "hour timestamp, valid bigint, invalid bigint"
ACCOUNT_STATE_SCHEMA = ("acc_no string, acc_desc string, acc_name string, acc_type string, "
                        "request_id bigint, deleted boolean")


def _previous(table: VersionedTable, batch_id: int) -> int | None:
    earlier = [v for v in table.versions() if v < batch_id]
    return earlier[-1] if earlier else None


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def _add_by_hour(increment: DataFrame, batch_id: int, counts: VersionedTable, schema: str) -> None:
    """Version `batch_id` of the counts: the previous version plus a batch's counts."""
    prev = _previous(counts, batch_id)
    parts = [increment] if prev is None else [increment, counts.read(prev, schema)]
    columns = [c for c in increment.columns if c != "hour"]
    counts.write(union_all(parts).groupBy("hour").agg(*[F.sum(c).alias(c) for c in columns]), batch_id)


def start_arrival_counts(source: DataFrame, counts: VersionedTable, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Counts all queue messages by the hour in which they were sent, however late they arrive."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy(utc_hour("sent_at").alias("hour")).agg(F.count(F.lit(1)).alias("messages"))
        _add_by_hour(arrived, batch_id, counts, ARRIVALS_SCHEMA)
    return _start(source, handler, checkpoint, available_now)


def start_first_counts(source: DataFrame, counts: VersionedTable, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Counts queue messages by hour the first time their id is seen, as valid or invalid.

    Spark's state store keeps the ids, so a batch reads nothing of earlier ones. A message may
    come again at any time, so ids never expire; a production session should keep the state
    in RocksDB (spark.sql.streaming.stateStore.providerClass) rather than in memory.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        valid = F.col("reject_reason").isNull()
        judged = messages.classify_messages(batch).select("message_id", valid.alias("valid"))
        hours = batch.select("message_id", utc_hour("sent_at").alias("hour"))
        first = hours.join(judged, "message_id").groupBy("hour").agg(
            F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid"))
        _add_by_hour(first, batch_id, counts, FIRSTS_SCHEMA)
    return _start(source.dropDuplicates(["message_id"]), handler, checkpoint, available_now)


def hourly_counts(arrivals: VersionedTable, firsts: VersionedTable) -> DataFrame:
    """Messages, distinct ones (valid and invalid) and redelivered ones per hour."""
    distinct = F.coalesce(F.col("valid") + F.col("invalid"), F.lit(0))
    return arrivals.read(schema=ARRIVALS_SCHEMA).join(firsts.read(schema=FIRSTS_SCHEMA), "hour", "left").select(
        "hour", "messages", distinct.alias("distinct_messages"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("valid", "invalid")],
        (F.col("messages") - distinct).alias("redelivered"))


def initial_state(accounts: DataFrame) -> DataFrame:
    """The starting master as state rows: decided by no request (id 0), present."""
    return accounts.select(*MASTER_COLUMNS, F.lit(0).cast("bigint").alias("request_id"),
                           F.lit(False).alias("deleted"))


def requests_as_state(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("accountNo").alias("acc_no"),
                           F.col("description").alias("acc_desc"),
                           F.col("accountName").alias("acc_name"),
                           F.col("acctType").alias("acc_type"), "request_id",
                           (F.col("action") == "delete").alias("deleted"))


def merge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Per account, the row with the highest request_id wins, across batches and
    whatever the arrival order. Deleted accounts stay as tombstones so that an
    older request arriving later cannot bring them back."""
    payload = F.struct("acc_desc", "acc_name", "acc_type", "request_id", "deleted")
    return (state.unionByName(changes).groupBy("acc_no")
            .agg(F.max_by(payload, "request_id").alias("s"))
            .select("acc_no", "s.*"))


def account_batch(batch: DataFrame, batch_id: int, accounts: DataFrame,
                  state: VersionedTable) -> None:
    """Applies one micro-batch of account requests: version `batch_id` of the
    state is the previous version merged with the batch."""
    prev = _previous(state, batch_id)
    base = initial_state(accounts) if prev is None else state.read(prev, ACCOUNT_STATE_SCHEMA)
    state.write(merge_state(base, requests_as_state(batch)), batch_id)


def current_master(state: VersionedTable) -> DataFrame:
    """The master as of the latest committed version: live accounts only."""
    return (state.read(schema=ACCOUNT_STATE_SCHEMA).filter(~F.col("deleted"))
            .select(*MASTER_COLUMNS))


def start_account_changes(requests: DataFrame, accounts: DataFrame, state: VersionedTable,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Applies account requests to the stored master as they arrive."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        account_batch(batch, batch_id, accounts, state)
    return _start(requests, handler, checkpoint, available_now)
