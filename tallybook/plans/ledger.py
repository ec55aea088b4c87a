"""The consolidated ledger and the reports read from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.ranking import rank_within
from tallybook.operators.shaping import union_all
from tallybook.plans import feeds, messages, vouchers
from tallybook.plans.legs import distinct_legs

MONEY = "decimal(28,2)"
# Ledger accounts that collect taxes: VAT, excise, GST and customs duty.
TAX_ACCOUNTS = ["A102", "A103", "A104", "A105"]
ACCOUNT_TYPES = ["I", "E", "A", "L"]


def build_ledger(parquet_feed: DataFrame, avro_feed: DataFrame, queue_messages: DataFrame,
                 voucher_rows: DataFrame, as_of: dt.date = feeds.DEFAULT_AS_OF) -> DataFrame:
    """Every distinct leg from both file feeds, the queue and the vouchers. Repeats are
    removed once, from the legs of all sources together."""
    parts = [
        feeds.posted_legs(parquet_feed, feeds.PARQUET_FEED, as_of),
        feeds.posted_legs(avro_feed, feeds.AVRO_FEED, as_of),
        messages.posted_legs(messages.classify_messages(queue_messages)),
        vouchers.posted_legs(vouchers.voucher_lines(voucher_rows)),
    ]
    return distinct_legs(union_all(parts))


CONSERVATION_FIGURES = ["received", "distinct_received", "posted_legs", "rejected"]


def source_conservation(parquet_feed: DataFrame, avro_feed: DataFrame, queue_messages: DataFrame,
                        voucher_rows: DataFrame,
                        as_of: dt.date = feeds.DEFAULT_AS_OF) -> DataFrame:
    """Per source: rows received, distinct rows, legs posted and items rejected
    (rejected legs, dead letters or rejected voucher lines), so every input can
    be accounted for. All sixteen figures come from one job: the rows behind
    each figure are tagged and counted together."""
    classified = messages.classify_messages(queue_messages)
    lines = vouchers.voucher_lines(voucher_rows)
    figures = {
        "parquet": (parquet_feed, parquet_feed.distinct(),
                    feeds.accepted_legs(parquet_feed, feeds.PARQUET_FEED, as_of),
                    feeds.rejected_legs(parquet_feed, feeds.PARQUET_FEED, as_of)),
        "avro": (avro_feed, avro_feed.distinct(),
                 feeds.accepted_legs(avro_feed, feeds.AVRO_FEED, as_of),
                 feeds.rejected_legs(avro_feed, feeds.AVRO_FEED, as_of)),
        "queue": (queue_messages, queue_messages.select("message_id").distinct(),
                  messages.message_legs(classified), messages.dead_letters(classified)),
        "voucher": (voucher_rows, voucher_rows.distinct(), vouchers.voucher_legs(lines),
                    vouchers.line_rejects(lines)),
    }
    tagged = union_all([
        frame.select(F.lit(source).alias("source"), F.lit(figure).alias("figure"))
        for source, frames in figures.items()
        for figure, frame in zip(CONSERVATION_FIGURES, frames)])
    counts = tagged.groupBy("source").pivot("figure", CONSERVATION_FIGURES).count()
    sources = tagged.sparkSession.createDataFrame([(k,) for k in figures], "source string")
    return sources.join(counts, "source", "left").select(
        "source", *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f)
                    for f in CONSERVATION_FIGURES])


def side_totals(*keys: str):
    amt = F.col("txn_amt")
    debit = F.coalesce(F.sum(F.when(F.col("txn_type") == "D", amt)), F.lit(0)).cast(MONEY)
    credit = F.coalesce(F.sum(F.when(F.col("txn_type") == "C", amt)), F.lit(0)).cast(MONEY)
    return debit.alias("debit_total"), credit.alias("credit_total")


def signed_totals(legs: DataFrame) -> DataFrame:
    """Per account: debits, credits, signed net and leg count."""
    return (legs.groupBy("acc_no")
            .agg(*side_totals(), F.count(F.lit(1)).alias("legs"))
            .select("acc_no", "debit_total", "credit_total",
                    (F.col("debit_total") - F.col("credit_total")).cast("decimal(29,2)")
                    .alias("net"), "legs"))


def balance_report(legs: DataFrame, report_date: dt.date = dt.date(2024, 12, 31),
                   ) -> DataFrame:
    """Per account: |debits - credits|, numbered by account, with a report date label."""
    from tallybook.operators.ranking import rank_global

    totals = signed_totals(legs).select(
        "acc_no", F.abs(F.col("net")).cast(MONEY).alias("balance"))
    numbered = rank_global(totals, [F.col("acc_no").asc()], name="row_no")
    return numbered.select("row_no", "acc_no", "balance",
                           F.lit(report_date).cast("date").alias("report_date"))


def daily_account_totals(legs: DataFrame) -> DataFrame:
    """Per day and account: debit and credit totals, legs and legs without an amount."""
    return (legs.groupBy("txn_date", "acc_no")
            .agg(*side_totals(), F.count(F.lit(1)).alias("legs"),
                 F.count_if(F.col("txn_amt").isNull()).alias("null_amount_legs")))


def monthly_tax(legs: DataFrame) -> DataFrame:
    """Tax collected per month and tax account from the feeds and the queue."""
    taxes = legs.filter(F.col("acc_no").isin(TAX_ACCOUNTS)
                        & F.col("source_system_id").isin(1, 3))
    return (taxes.groupBy(F.trunc("txn_date", "month").alias("month"), "acc_no")
            .agg(F.coalesce(F.sum("txn_amt"), F.lit(0)).cast(MONEY).alias("amount"),
                 F.count(F.lit(1)).alias("legs")))


def unbalanced(legs: DataFrame) -> DataFrame:
    """Vouchers (code and date) whose debits and credits differ."""
    totals = legs.groupBy("voucher_code", "txn_date").agg(
        F.coalesce(F.sum(F.when(F.col("txn_type") == "D", F.col("txn_amt"))), F.lit(0))
        .cast(MONEY).alias("debits"),
        F.coalesce(F.sum(F.when(F.col("txn_type") == "C", F.col("txn_amt"))), F.lit(0))
        .cast(MONEY).alias("credits"))
    return (totals.filter(F.col("debits") != F.col("credits"))
            .withColumn("difference", (F.col("debits") - F.col("credits")).cast("decimal(29,2)")))


def trial_balance(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Net position by account type; unknown types and unmatched accounts apart.

    Legs are first totalled per account, so the join to the master sees one
    row per account rather than one per leg, and a hot account cannot skew it.
    """
    per_account = legs.groupBy("acc_no").agg(*side_totals())
    kinds = accounts.select("acc_no", F.upper(F.trim("acc_type")).alias("t"),
                            F.lit(True).alias("matched"))
    typed = (per_account.join(kinds, "acc_no", "left")
             .withColumn("acc_type",
                         F.when(F.col("matched").isNull(), F.lit("UNMATCHED"))
                         .when(F.col("t").isin(ACCOUNT_TYPES), F.col("t"))
                         .otherwise(F.lit("UNKNOWN"))))
    return (typed.groupBy("acc_type")
            .agg(F.sum("debit_total").cast(MONEY).alias("debit_total"),
                 F.sum("credit_total").cast(MONEY).alias("credit_total"),
                 F.count_distinct("acc_no").alias("accounts"))
            .select("acc_type", "debit_total", "credit_total",
                    (F.col("debit_total") - F.col("credit_total")).cast("decimal(29,2)")
                    .alias("net"), "accounts"))


def orphan_accounts(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with legs that are missing from the account master."""
    per_account = legs.groupBy("acc_no").agg(
        F.count(F.lit(1)).alias("legs"), F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.sort_array(F.collect_set("source_system_id")).alias("sources"))
    return per_account.join(accounts.select("acc_no"), "acc_no", "left_anti")


def repeated_references(legs: DataFrame) -> DataFrame:
    """Source references posted more than once with different content."""
    return (legs.groupBy("source_system_id", "source_system_txn_id", "acc_no")
            .agg(F.count_distinct("txn_id").alias("versions"),
                 F.sort_array(F.collect_set("voucher_code")).alias("voucher_codes"))
            .filter(F.col("versions") > 1))


def running_balance(legs: DataFrame) -> DataFrame:
    """Each account's signed balance after every leg, in date then id order.

    A busy account (the cash account is on a large share of voucher lines) is
    split over many tasks by running_total rather than summed in one window.
    """
    from tallybook.operators.ranking import running_total

    signed = F.when(F.col("txn_type") == "D", F.col("txn_amt")).otherwise(-F.col("txn_amt"))
    rows = legs.select("acc_no", "txn_id", "txn_date",
                       signed.cast("decimal(18,2)").alias("signed_amt"))
    out = running_total(rows, ["acc_no"], [F.col("txn_date").asc(), F.col("txn_id").asc()],
                        F.col("signed_amt").cast(MONEY), "running_balance")
    return out.select("acc_no", "txn_id", "txn_date", "signed_amt", "running_balance")


def top_turnover_monthly(legs: DataFrame, top: int = 10) -> DataFrame:
    """The `top` accounts by turnover (sum of absolute amounts) in each month."""
    per_month = (legs.filter(F.col("txn_date").isNotNull())
                 .groupBy(F.trunc("txn_date", "month").alias("month"), "acc_no")
                 .agg(F.coalesce(F.sum(F.abs("txn_amt")), F.lit(0)).cast(MONEY).alias("turnover"),
                      F.count(F.lit(1)).alias("legs")))
    ranked = rank_within(per_month, ["month"], [F.col("turnover").desc(), F.col("acc_no").asc()],
                         name="rank")
    return (ranked.filter(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int"), "acc_no", "turnover", "legs"))


def link_components(legs: DataFrame) -> DataFrame:
    """Accounts connected through shared vouchers (same code and date), as
    connected components named by their smallest account, with their size."""
    from tallybook.operators.iterative import connected_components

    members = legs.select("acc_no", F.struct("voucher_code", "txn_date").alias("voucher"))
    comps = connected_components(members, "acc_no", "voucher")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select("acc_no", "component", "size")


def approx_distinct_per_month(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact legs and HyperLogLog++ estimates of distinct accounts and
    source references (relative standard deviation `rsd`)."""
    ref = F.concat_ws("|", F.col("source_system_id").cast("string"), "source_system_txn_id")
    return (legs.groupBy(F.trunc("txn_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.approx_count_distinct("acc_no", rsd).alias("accounts"),
                 F.approx_count_distinct(ref, rsd).alias("references")))


# Reference SQL (DuckDB dialect). LEDGER_CTE states the consolidated ledger
# over the raw source tables; each report SQL starts from it.

def _ledger_cte() -> str:
    parts = [feeds.PARQUET_FEED_INGEST_SQL, feeds.AVRO_FEED_INGEST_SQL,
             messages.QUEUE_MESSAGE_LEGS_SQL, vouchers.VOUCHER_POSTING_SQL]
    union = " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)
    return f"WITH ledger AS (SELECT DISTINCT * FROM ({union}))"


LEDGER_CTE = _ledger_cte()
VOUCHER_LEGS_CTE = f"WITH ledger AS ({vouchers.VOUCHER_POSTING_SQL})"

SIDES_SQL = """
CAST(coalesce(sum(txn_amt) FILTER (WHERE txn_type = 'D'), 0) AS DECIMAL(28,2)) AS debit_total,
CAST(coalesce(sum(txn_amt) FILTER (WHERE txn_type = 'C'), 0) AS DECIMAL(28,2)) AS credit_total"""

LEDGER_BUILD_SQL = LEDGER_CTE + " SELECT * FROM ledger"

SIGNED_ACCOUNT_TOTALS_SQL = LEDGER_CTE + f"""
SELECT acc_no, debit_total, credit_total, CAST(debit_total - credit_total AS DECIMAL(29,2)) AS net, legs
FROM (SELECT acc_no, {SIDES_SQL}, count(*) AS legs FROM ledger GROUP BY acc_no) t
"""

ACCOUNT_BALANCE_REPORT_SQL = VOUCHER_LEGS_CTE + f"""
SELECT row_number() OVER (ORDER BY acc_no) AS row_no, acc_no,
       CAST(abs(debit_total - credit_total) AS DECIMAL(28,2)) AS balance,
       DATE '2024-12-31' AS report_date
FROM (SELECT acc_no, {SIDES_SQL} FROM ledger GROUP BY acc_no) t
"""

LEDGER_DAILY_ACCOUNT_TOTALS_SQL = LEDGER_CTE + f"""
SELECT txn_date, acc_no, {SIDES_SQL}, count(*) AS legs,
       count(*) FILTER (WHERE txn_amt IS NULL) AS null_amount_legs
FROM ledger GROUP BY txn_date, acc_no
"""

MONTHLY_TAX_COLLECTIONS_SQL = LEDGER_CTE + """
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, acc_no,
       CAST(coalesce(sum(txn_amt), 0) AS DECIMAL(28,2)) AS amount, count(*) AS legs
FROM ledger
WHERE acc_no IN ('A102', 'A103', 'A104', 'A105') AND source_system_id IN (1, 3)
GROUP BY ALL
"""

UNBALANCED_VOUCHERS_SQL = VOUCHER_LEGS_CTE + """
SELECT voucher_code, txn_date, debits, credits, CAST(debits - credits AS DECIMAL(29,2)) AS difference
FROM (SELECT voucher_code, txn_date,
             CAST(coalesce(sum(txn_amt) FILTER (WHERE txn_type = 'D'), 0) AS DECIMAL(28,2)) AS debits,
             CAST(coalesce(sum(txn_amt) FILTER (WHERE txn_type = 'C'), 0) AS DECIMAL(28,2)) AS credits
      FROM ledger GROUP BY voucher_code, txn_date) t
WHERE debits <> credits
"""

TRIAL_BALANCE_BY_TYPE_SQL = LEDGER_CTE + f"""
, typed AS (
  SELECT l.*, CASE WHEN a.acc_no IS NULL THEN 'UNMATCHED'
                   WHEN upper(trim(a.acc_type)) IN ('I', 'E', 'A', 'L') THEN upper(trim(a.acc_type))
                   ELSE 'UNKNOWN' END AS acc_type
  FROM ledger l LEFT JOIN accounts a ON l.acc_no = a.acc_no)
SELECT acc_type, debit_total, credit_total, CAST(debit_total - credit_total AS DECIMAL(29,2)) AS net, accounts
FROM (SELECT acc_type, {SIDES_SQL}, count(DISTINCT acc_no) AS accounts FROM typed GROUP BY acc_type) t
"""

LEDGER_ORPHAN_ACCOUNTS_SQL = LEDGER_CTE + """
SELECT acc_no, count(*) AS legs, min(txn_date) AS first_date, max(txn_date) AS last_date,
       list_sort(list_distinct(list(source_system_id))) AS sources
FROM ledger WHERE acc_no NOT IN (SELECT acc_no FROM accounts WHERE acc_no IS NOT NULL)
GROUP BY acc_no
"""

REPEATED_SOURCE_REFERENCES_SQL = LEDGER_CTE + """
SELECT source_system_id, source_system_txn_id, acc_no, count(DISTINCT txn_id) AS versions,
       list_sort(list_distinct(list(voucher_code))) AS voucher_codes
FROM ledger GROUP BY ALL HAVING count(DISTINCT txn_id) > 1
"""

ACCOUNT_RUNNING_BALANCE_SQL = VOUCHER_LEGS_CTE + """
SELECT acc_no, txn_id, txn_date, signed_amt,
       CAST(sum(signed_amt) OVER (PARTITION BY acc_no ORDER BY txn_date, txn_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
         AS running_balance
FROM (SELECT *, CAST(CASE WHEN txn_type = 'D' THEN txn_amt ELSE -txn_amt END AS DECIMAL(18,2)) AS signed_amt
      FROM ledger) t
"""

TOP_TURNOVER_ACCOUNTS_MONTHLY_SQL = LEDGER_CTE + """
SELECT month, CAST(rank AS INTEGER) AS rank, acc_no, turnover, legs FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY turnover DESC, acc_no) AS rank
  FROM (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, acc_no,
               CAST(coalesce(sum(abs(txn_amt)), 0) AS DECIMAL(28,2)) AS turnover, count(*) AS legs
        FROM ledger WHERE txn_date IS NOT NULL GROUP BY ALL) t) r
WHERE rank <= 10
"""

REJECT_SUMMARY_SQL = f"""
SELECT source, reject_reason, count(*) AS rejected FROM (
  SELECT 'parquet' AS source, reject_reason FROM ({feeds.PARQUET_FEED_REJECTS_SQL})
  UNION ALL SELECT 'avro', reject_reason FROM ({feeds.AVRO_FEED_REJECTS_SQL})
  UNION ALL SELECT 'queue', reject_reason FROM ({messages.MESSAGE_DEAD_LETTERS_SQL})
  UNION ALL SELECT 'voucher', reject_reason FROM ({vouchers.VOUCHER_LINE_REJECTS_SQL})) t
GROUP BY ALL
"""

ACCOUNT_LINK_COMPONENTS_SQL = VOUCHER_LEGS_CTE + """
, e AS (SELECT DISTINCT acc_no, voucher_code, txn_date FROM ledger),
adj AS (SELECT DISTINCT a.acc_no AS src, b.acc_no AS dst
        FROM e a JOIN e b ON a.voucher_code = b.voucher_code
                         AND a.txn_date IS NOT DISTINCT FROM b.txn_date),
reach AS (SELECT * FROM adj),
closure AS (
  WITH RECURSIVE r(src, dst) AS (SELECT src, dst FROM adj
                                UNION SELECT r.src, adj.dst FROM r JOIN adj ON r.dst = adj.src)
  SELECT src, min(dst) AS component FROM r GROUP BY src)
SELECT src AS acc_no, component, count(*) OVER (PARTITION BY component) AS size FROM closure
"""

LEDGER_SOURCE_CONSERVATION_SQL = f"""
SELECT 'parquet' AS source, (SELECT count(*) FROM parquet_feed) AS received,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM parquet_feed)) AS distinct_received,
       (SELECT count(*) FROM ({feeds.PARQUET_FEED_INGEST_SQL})) AS posted_legs,
       (SELECT count(*) FROM ({feeds.PARQUET_FEED_REJECTS_SQL})) AS rejected
UNION ALL
SELECT 'avro', (SELECT count(*) FROM avro_feed),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM avro_feed)),
       (SELECT count(*) FROM ({feeds.AVRO_FEED_INGEST_SQL})),
       (SELECT count(*) FROM ({feeds.AVRO_FEED_REJECTS_SQL}))
UNION ALL
SELECT 'queue', (SELECT count(*) FROM queue_messages),
       (SELECT count(DISTINCT message_id) FROM queue_messages),
       (SELECT count(*) FROM ({messages.QUEUE_MESSAGE_LEGS_SQL})),
       (SELECT count(*) FROM ({messages.MESSAGE_DEAD_LETTERS_SQL}))
UNION ALL
SELECT 'voucher', (SELECT count(*) FROM vouchers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM vouchers)),
       (SELECT count(*) FROM ({vouchers.VOUCHER_POSTING_SQL})),
       (SELECT count(*) FROM ({vouchers.VOUCHER_LINE_REJECTS_SQL}))
"""

# The streamed balances publish exactly the batch totals over all sources.
STREAMING_ACCOUNT_BALANCES_SQL = SIGNED_ACCOUNT_TOTALS_SQL
