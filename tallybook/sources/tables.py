"""Schemas of the input tables and a reader that applies them.

Every table is read with its declared schema, so no job depends on inference
and a column that changes type upstream fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.session import join_path

VOUCHER_LINES = "array<struct<accountNo: string, amount: string>>"

SCHEMAS: dict[str, str] = {
    "deliveries": (
        "id bigint, innings bigint, overs bigint, ballnumber bigint, batter string, "
        "bowler string, non_striker string, extra_type string, batsman_run bigint, "
        "extras_run bigint, total_run bigint, non_boundary bigint, iswicketdelivery bigint, "
        "player_out string, kind string, fielders_involved string, battingteam string"
    ),
    "matches": (
        "id bigint, city string, date string, season string, matchnumber string, "
        "team1 string, team2 string, venue string, tosswinner string, tossdecision string, "
        "superover string, winningteam string, wonby string, margin string, method string, "
        "player_of_match string, team1players string, team2players string, "
        "umpire1 string, umpire2 string"
    ),
    "parquet_feed": (
        "file_name string, code string, tdate string, trn_amount decimal(18,2), "
        "vat decimal(18,2), excise_duty decimal(18,2), trnrefid string"
    ),
    "avro_feed": (
        "file_name string, Tran_ref_id string, Transaction_dt string, amt decimal(18,2), "
        "gst decimal(18,2), custom_duty decimal(18,2)"
    ),
    "queue_messages": "message_id string, sent_at timestamp, body string",
    "file_events": (
        "event_id bigint, event_time timestamp, bucket string, object_key string, "
        "size_bytes bigint"
    ),
    "accounts": "acc_no string, acc_desc string, acc_name string, acc_type string",
    "account_requests": (
        "request_id bigint, received_at timestamp, action string, accountNo string, "
        "description string, accountName string, acctType string"
    ),
    "vouchers": (
        f"voucherNo string, narration string, date string, debitTransactions {VOUCHER_LINES}, "
        f"creditTransactions {VOUCHER_LINES}, submitted_at timestamp"
    ),
    "search_requests": (
        "request_id bigint, requested_at timestamp, target string, search_key string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads `<data_dir>/<name>.parquet` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
