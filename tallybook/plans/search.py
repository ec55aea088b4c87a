"""Voucher searches over the ledger, their JSON payloads, and search hit rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.columns import utc_date
from tallybook.plans.accounts import lookup
from tallybook.plans.legs import LEDGER_COLUMNS


def voucher_search(ledger: DataFrame, search_requests: DataFrame) -> DataFrame:
    """Every leg whose voucher_code equals a voucher search key exactly.

    The requests are reduced to distinct keys before the join, so repeated
    searches for one voucher do not multiply the ledger side of the shuffle.
    """
    wanted = search_requests.filter(F.col("target") == "voucher").select(
        "request_id", F.col("search_key").alias("voucher_code"))
    keys = wanted.select("voucher_code").distinct()
    hits = ledger.join(keys, "voucher_code", "left_semi")
    return wanted.join(hits, "voucher_code").select("request_id", *LEDGER_COLUMNS)


def search_payloads(results: DataFrame) -> DataFrame:
    """One JSON document per (request, leg), every key present even when null."""
    leg = F.struct(*[F.col(c) for c in LEDGER_COLUMNS])
    return results.select("request_id", "txn_id",
                          F.to_json(leg, {"ignoreNullFields": "false",
                                          "dateFormat": "yyyy-MM-dd"}).alias("payload"))


def hit_rate(search_requests: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per UTC day and target: requests, hits and their share."""
    account_hits = lookup(accounts, search_requests).select("request_id", "found")
    voucher_hits = (voucher_search(ledger, search_requests).select("request_id").distinct()
                    .withColumn("found", F.lit(True)))
    hits = account_hits.unionByName(voucher_hits).groupBy("request_id").agg(
        F.max(F.col("found").cast("int")).alias("hit"))
    rows = search_requests.join(hits, "request_id", "left").select(
        utc_date("requested_at").alias("day"), "target",
        F.coalesce("hit", F.lit(0)).alias("hit"))
    return (rows.groupBy("day", "target")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("hit").cast("bigint").alias("hits"))
            .withColumn("hit_rate", (F.col("hits") / F.col("requests")).cast("double")))


# Reference SQL (DuckDB dialect).

def _voucher_search_sql() -> str:
    from tallybook.plans.ledger import LEDGER_CTE
    return LEDGER_CTE + """
SELECT s.request_id, l.*
FROM search_requests s JOIN ledger l ON l.voucher_code = s.search_key
WHERE s.target = 'voucher'
"""


VOUCHER_SEARCH_SQL = _voucher_search_sql()


def _hit_rate_sql() -> str:
    from tallybook.plans.ledger import LEDGER_CTE
    return LEDGER_CTE + """
, hits AS (
  SELECT s.request_id,
         CASE WHEN s.target = 'account'
                   THEN EXISTS (SELECT 1 FROM accounts a WHERE a.acc_no = s.search_key)
              WHEN s.target = 'voucher'
                   THEN EXISTS (SELECT 1 FROM ledger l WHERE l.voucher_code = s.search_key)
              ELSE false END AS hit
  FROM search_requests s)
SELECT CAST(timezone('UTC', s.requested_at) AS DATE) AS day, s.target, count(*) AS requests,
       count(*) FILTER (WHERE h.hit) AS hits,
       CAST(count(*) FILTER (WHERE h.hit) AS DOUBLE) / count(*) AS hit_rate
FROM search_requests s JOIN hits h USING (request_id)
GROUP BY ALL
"""


SEARCH_HIT_RATE_SQL = _hit_rate_sql()
