"""Audits: postings against the account master of their time, and announced landing files
against the files that were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.columns import object_path, object_uri, route_label
from tallybook.operators.ranking import running_max
from tallybook.plans.accounts import UPSERT_ACTIONS
from tallybook.plans.vouchers import VOUCHER_POSTING_SQL, submitted_legs

LEG_COLUMNS = ["voucher_code", "txn_date", "txn_type", "acc_no", "txn_amt", "submitted_at"]


def voucher_accounts(vouchers: DataFrame, accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Every voucher leg with its account as it stood when the voucher was submitted.

    Of the requests received before that moment, the one with the highest id decides; the
    master's own row counts as the first request of its account. Legs, requests and master
    rows are put in one order of time per account, where the deciding request is the running
    maximum. So no leg is joined to many requests, and a busy account spans several tasks.
    """
    details = {"description": "acc_desc", "accountName": "acc_name", "acctType": "acc_type"}
    request = F.struct("request_id", "action", *[F.col(c).alias(n) for c, n in details.items()])
    first = F.struct(F.lit(-(2**63)).cast("long").alias("request_id"), F.lit("put").alias("action"),
                     *details.values())
    legs = submitted_legs(vouchers).select(
        "acc_no", F.col("submitted_at").alias("at"), F.lit(0).alias("step"),
        F.col("txn_id").alias("id"), F.struct(*LEG_COLUMNS).alias("leg"))
    events = (legs
              .unionByName(requests.select(F.col("accountNo").alias("acc_no"),
                                           F.col("received_at").alias("at"), F.lit(1).alias("step"),
                                           F.col("request_id").cast("string").alias("id"),
                                           request.alias("request")), allowMissingColumns=True)
              .unionByName(accounts.select("acc_no", F.lit(None).cast("timestamp").alias("at"),
                                           F.lit(0).alias("step"), F.lit("").alias("id"),
                                           first.alias("request")), allowMissingColumns=True))
    # A leg comes before requests received at the same moment.
    order = [F.asc_nulls_first("at"), F.col("step"), F.col("id")]
    known = running_max(events, ["acc_no"], order, F.col("request"), "decides")
    is_open = F.col("decides.action").isin(UPSERT_ACTIONS)
    state = F.when(F.col("decides").isNull(), "unknown").when(is_open, "open").otherwise("deleted")
    return known.filter("leg IS NOT NULL").select(
        "leg.*", state.alias("state"),
        *[F.when(is_open, F.col(f"decides.{name}")).alias(name) for name in details.values()])


def landing_files(file_events: DataFrame, parquet_feed: DataFrame, avro_feed: DataFrame) -> DataFrame:
    """One row per landing path that was announced or loaded, with its status.

    `loaded` and `not_notified` files have rows in a feed. Announced files without rows are
    `not_loaded` if any of their notifications leads to a feed, else `unsupported`.
    """
    routed = route_label(object_uri("bucket", "object_key")) != "unsupported"
    announced = (file_events.select("event_id", "event_time", "bucket", "object_key").distinct()
                 .groupBy(object_path("object_key").alias("path"))
                 .agg(F.count(F.lit(1)).alias("notifications"),
                      F.min("event_time").alias("first_notified"), F.bool_or(routed).alias("routed")))
    loaded = (parquet_feed.select("file_name").unionAll(avro_feed.select("file_name"))
              .groupBy(F.col("file_name").alias("path")).agg(F.count(F.lit(1)).alias("rows_loaded")))
    status = (F.when(F.col("rows_loaded").isNull(), F.when(F.col("routed"), "not_loaded")
                     .otherwise("unsupported"))
              .when(F.col("notifications").isNull(), "not_notified").otherwise("loaded"))
    return announced.join(loaded, "path", "full").select(
        "path", F.substring_index("path", "/", -1).alias("file"),
        F.coalesce("notifications", F.lit(0)).alias("notifications"), "first_notified",
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"), status.alias("status"))


# Reference SQL (DuckDB dialect).

VOUCHER_ACCOUNT_AUDIT_SQL = f"""
WITH legs AS ({VOUCHER_POSTING_SQL}),
lines AS (
  SELECT voucherNo, date, 'D' AS side, unnest(debitTransactions) AS l, submitted_at FROM vouchers
  UNION ALL SELECT voucherNo, date, 'C', unnest(creditTransactions), submitted_at FROM vouchers),
times AS (
  SELECT voucherNo, TRY_CAST(date AS DATE) AS day, side, l.accountNo AS acc_no,
         TRY_CAST(trim(l.amount) AS DECIMAL(18,2)) AS amt, min(submitted_at) AS submitted_at
  FROM lines GROUP BY ALL),
timed AS (
  SELECT g.*, t.submitted_at FROM legs g JOIN times t
    ON g.voucher_code = t.voucherNo AND g.txn_date = t.day AND g.txn_type = t.side
       AND g.acc_no = t.acc_no AND g.txn_amt = t.amt),
decided AS (
  SELECT g.txn_id, arg_max(struct_pack(a := r.action, d := r.description, n := r.accountName,
                                       t := r.acctType), r.request_id) AS r
  FROM timed g JOIN account_requests r ON r.accountNo = g.acc_no AND r.received_at < g.submitted_at
  GROUP BY g.txn_id)
SELECT g.voucher_code, g.txn_date, g.txn_type, g.acc_no, g.txn_amt, g.submitted_at,
       CASE WHEN d.r.a IN ('put', 'update') THEN 'open' WHEN d.r.a IS NOT NULL THEN 'deleted'
            WHEN m.acc_no IS NOT NULL THEN 'open' ELSE 'unknown' END AS state,
       CASE WHEN d.r.a IN ('put', 'update') THEN d.r.d WHEN d.r.a IS NULL THEN m.acc_desc END AS acc_desc,
       CASE WHEN d.r.a IN ('put', 'update') THEN d.r.n WHEN d.r.a IS NULL THEN m.acc_name END AS acc_name,
       CASE WHEN d.r.a IN ('put', 'update') THEN d.r.t WHEN d.r.a IS NULL THEN m.acc_type END AS acc_type
FROM timed g LEFT JOIN decided d USING (txn_id) LEFT JOIN accounts m ON m.acc_no = g.acc_no
"""

LANDING_FILE_AUDIT_SQL = """
WITH e AS (
  SELECT DISTINCT *, url_decode(replace(object_key, '+', ' ')) AS path FROM file_events),
announced AS (
  SELECT path, count(*) AS notifications, min(event_time) AS first_notified,
         bool_or(contains(bucket || '/' || path, 'parquet') OR contains(bucket || '/' || path, 'avro')) AS routed
  FROM e GROUP BY path),
loaded AS (
  SELECT file_name AS path, count(*) AS rows_loaded
  FROM (SELECT file_name FROM parquet_feed UNION ALL SELECT file_name FROM avro_feed) GROUP BY path)
SELECT path, regexp_extract(path, '[^/]*$') AS file, coalesce(notifications, 0) AS notifications,
       first_notified, coalesce(rows_loaded, 0) AS rows_loaded,
       CASE WHEN rows_loaded IS NULL AND routed THEN 'not_loaded' WHEN rows_loaded IS NULL THEN 'unsupported'
            WHEN notifications IS NULL THEN 'not_notified' ELSE 'loaded' END AS status
FROM announced FULL JOIN loaded USING (path)
"""
