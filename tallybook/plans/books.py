"""Bookkeeping over the ledger: the journal, statements, the yearly close, open items and
suspected double entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.operators.ranking import rank_global
from tallybook.plans.ledger import LEDGER_CTE, MONEY, VOUCHER_LEGS_CTE, side_totals, SIDES_SQL

JOURNAL_COLUMNS = ["entry_no", "txn_date", "source_system_id", "voucher_code", "txn_type", "acc_no",
                   "txn_amt", "source_system_txn_id"]
RETAINED_EARNINGS = "RETAINED"
RESULT_TYPES = ["I", "E"]  # income and expense accounts


def write_journal(legs: DataFrame, path: str) -> DataFrame:
    """Numbers all legs from 1 in book order, replaces the journal at `path` with them and
    returns it as stored. Its files, read by name, hold the entries in order: every file is
    one range of entry numbers, so no task sorts the whole ledger. Leg ids follow from the other
    columns, all of which are in the order, so they are left behind before legs are sorted."""
    order = [F.asc_nulls_first("txn_date"), F.asc("source_system_id"), F.asc("voucher_code"),
             F.desc("txn_type"), F.asc("acc_no"), F.asc_nulls_first("txn_amt"),
             F.asc("source_system_txn_id")]
    numbered = rank_global(legs.select(*JOURNAL_COLUMNS[1:]), order, "entry_no").select(*JOURNAL_COLUMNS)
    (numbered.repartitionByRange("entry_no").sortWithinPartitions("entry_no")
     .write.mode("overwrite").parquet(path))
    return legs.sparkSession.read.schema(numbered.schema).parquet(path)


def monthly_statements(legs: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance per account and month with legs.
    Legs are totalled first, so a window sees one row a month, however busy the account."""
    months = (legs.groupBy("acc_no", F.trunc("txn_date", "month").alias("month"))
              .agg(*side_totals(), F.count(F.lit(1)).alias("legs")))
    earlier = Window.partitionBy("acc_no").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.col("debit_total") - F.col("credit_total")
    opening = F.coalesce(F.sum(moved).over(earlier), F.lit(0))
    return (months.withColumn("opening_balance", opening.cast(MONEY))
            .select("acc_no", "month", "opening_balance", "debit_total", "credit_total",
                    (F.col("opening_balance") + moved).cast(MONEY).alias("closing_balance"), "legs"))


def closing_entries(legs: DataFrame, accounts: DataFrame, last_year: int = 2024) -> DataFrame:
    """Entries dated 31 December that bring every income and expense account to zero in each
    year up to `last_year`, and one a year that carries the result to retained earnings."""
    closed = accounts.filter(F.upper(F.trim("acc_type")).isin(RESULT_TYPES)).select("acc_no")
    year = F.year("txn_date")
    nets = (legs.filter(year <= last_year).groupBy(year.alias("year"), "acc_no").agg(*side_totals())
            .select("year", "acc_no", (F.col("debit_total") - F.col("credit_total")).alias("net"))
            .filter("net <> 0").join(closed, "acc_no", "left_semi"))
    # The closing entries reverse the nets, so the result entry equals their sum.
    results = nets.groupBy("year").agg((-F.sum("net")).alias("net")).select(
        "year", F.lit(RETAINED_EARNINGS).alias("acc_no"), "net", F.lit("result").alias("entry"))
    return nets.withColumn("entry", F.lit("close")).unionByName(results).select(
        F.make_date("year", F.lit(12), F.lit(31)).alias("txn_date"), "entry", "acc_no",
        F.when(F.col("net") >= 0, "C").otherwise("D").alias("txn_type"),
        F.abs("net").cast("decimal(29,2)").alias("txn_amt"))


def open_items(legs: DataFrame, report_date: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per account, debits that its credits have not paid off, by days outstanding. Credits
    settle the oldest debits first. Legs are totalled by day before they are put in order."""
    day = Window.partitionBy("acc_no").orderBy("txn_date")
    days = (legs.filter(F.col("txn_date") <= F.lit(report_date)).groupBy("acc_no", "txn_date")
            .agg(*side_totals())
            .withColumn("credits", F.sum("credit_total").over(Window.partitionBy("acc_no")))
            .withColumn("upto", F.sum("debit_total").over(day)))
    left = F.greatest(F.least(F.col("debit_total"), F.col("upto") - F.col("credits")), F.lit(0))
    age = F.datediff(F.lit(report_date), "txn_date")
    bands = {"days_0_30": age <= 30, "days_31_60": age.between(31, 60), "days_61_90": age.between(61, 90),
             "days_over_90": age > 90}
    return (days.withColumn("left", left).groupBy("acc_no")
            .agg(F.sum("left").cast(MONEY).alias("open_total"),
                 *[F.sum(F.when(band, F.col("left")).otherwise(0)).cast(MONEY).alias(name)
                   for name, band in bands.items()])
            .filter("open_total > 0"))


def double_postings(legs: DataFrame, days: int = 7) -> DataFrame:
    """Legs with an equal account, side and amount under another voucher within `days`.

    Equal legs of a day and voucher are counted first. The doubles of a leg are all its
    equals around its date less those of its own voucher, so no pairs are formed."""
    same = ["acc_no", "txn_type", "txn_amt"]
    counted = (legs.groupBy(*same, "voucher_code", "txn_date").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("day", F.unix_date("txn_date")))

    def around(*keys: str):
        return F.sum("n").over(Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, days))
    return (counted.withColumn("doubles", around(*same) - around(*same, "voucher_code"))
            .filter("doubles > 0")
            .select("voucher_code", "txn_date", "txn_type", "acc_no", "txn_amt", "doubles",
                    F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy")).drop("copy"))


# Reference SQL (DuckDB dialect).

GENERAL_JOURNAL_SQL = LEDGER_CTE + """
SELECT row_number() OVER (ORDER BY txn_date NULLS FIRST, source_system_id, voucher_code, txn_type DESC,
                          acc_no, txn_amt NULLS FIRST, source_system_txn_id, txn_id) AS entry_no,
       txn_date, source_system_id, voucher_code, txn_type, acc_no, txn_amt, source_system_txn_id
FROM ledger
"""

MONTHLY_ACCOUNT_STATEMENTS_SQL = LEDGER_CTE + f"""
, m AS (SELECT acc_no, CAST(date_trunc('month', txn_date) AS DATE) AS month, {SIDES_SQL},
               count(*) AS legs FROM ledger GROUP BY ALL),
b AS (SELECT *, sum(debit_total - credit_total) OVER (PARTITION BY acc_no ORDER BY month) AS closing FROM m)
SELECT acc_no, month, CAST(closing - debit_total + credit_total AS DECIMAL(28,2)) AS opening_balance,
       debit_total, credit_total, CAST(closing AS DECIMAL(28,2)) AS closing_balance, legs FROM b
"""

YEAR_END_CLOSE_SQL = LEDGER_CTE + f"""
, n AS (SELECT year, acc_no, debit_total - credit_total AS net FROM (
          SELECT year(txn_date) AS year, acc_no, {SIDES_SQL} FROM ledger
          WHERE year(txn_date) <= 2024 AND acc_no IN (
            SELECT acc_no FROM accounts WHERE upper(trim(acc_type)) IN ('I', 'E')) GROUP BY ALL) t
        WHERE debit_total <> credit_total)
SELECT make_date(year, 12, 31) AS txn_date, 'close' AS entry, acc_no,
       CASE WHEN net > 0 THEN 'C' ELSE 'D' END AS txn_type, CAST(abs(net) AS DECIMAL(29,2)) AS txn_amt FROM n
UNION ALL
SELECT make_date(year, 12, 31), 'result', 'RETAINED', CASE WHEN sum(net) > 0 THEN 'D' ELSE 'C' END,
       CAST(abs(sum(net)) AS DECIMAL(29,2)) FROM n GROUP BY year
"""

OPEN_ITEM_AGING_SQL = VOUCHER_LEGS_CTE + """
, credits AS (SELECT acc_no, sum(txn_amt) AS paid FROM ledger
              WHERE txn_type = 'C' AND txn_date <= DATE '2024-12-31' GROUP BY acc_no),
debits AS (SELECT acc_no, txn_date, txn_amt, sum(txn_amt) OVER (PARTITION BY acc_no ORDER BY txn_date, txn_id) AS upto
           FROM ledger WHERE txn_type = 'D' AND txn_date <= DATE '2024-12-31'),
left_over AS (SELECT acc_no, DATE '2024-12-31' - txn_date AS age,
                     greatest(least(txn_amt, upto - coalesce(paid, 0)), 0) AS amt
              FROM debits LEFT JOIN credits USING (acc_no))
SELECT acc_no, CAST(sum(amt) AS DECIMAL(28,2)) AS open_total,
       CAST(coalesce(sum(amt) FILTER (WHERE age <= 30), 0) AS DECIMAL(28,2)) AS days_0_30,
       CAST(coalesce(sum(amt) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(28,2)) AS days_31_60,
       CAST(coalesce(sum(amt) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(28,2)) AS days_61_90,
       CAST(coalesce(sum(amt) FILTER (WHERE age > 90), 0) AS DECIMAL(28,2)) AS days_over_90
FROM left_over GROUP BY acc_no HAVING sum(amt) > 0
"""

POSSIBLE_DOUBLE_POSTINGS_SQL = VOUCHER_LEGS_CTE + """
SELECT a.voucher_code, a.txn_date, a.txn_type, a.acc_no, a.txn_amt, count(*) AS doubles
FROM ledger a JOIN ledger b ON a.acc_no = b.acc_no AND a.txn_type = b.txn_type AND a.txn_amt = b.txn_amt
  AND a.voucher_code <> b.voucher_code AND abs(a.txn_date - b.txn_date) <= 7
GROUP BY a.txn_id, a.voucher_code, a.txn_date, a.txn_type, a.acc_no, a.txn_amt
"""
