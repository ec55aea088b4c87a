"""Journal vouchers to ledger legs.

Each non-blank debit or credit line becomes one leg sharing the voucher
number; malformed lines are rejected with a reason. Unbalanced vouchers are
accepted, as the entry forms allow them; unbalanced_vouchers reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.columns import content_id, iso_date
from tallybook.operators.shaping import flatten_lines
from tallybook.plans.legs import LEDGER_COLUMNS, VOUCHER_SOURCE, as_ledger, distinct_legs

VOUCHER_SIDES = (("debitTransactions", "D"), ("creditTransactions", "C"))
# Digits with an optional '.' and one or two decimals, after trimming spaces.
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def voucher_lines(vouchers: DataFrame, *more: str) -> DataFrame:
    """Non-blank lines with side, 1-based line_no, parsed date and amount, and
    reject_reason (NULL when the line can be posted), and the columns `more` of the voucher."""
    lines = flatten_lines(vouchers.select("voucherNo", "date", *more,
                                          *[c for c, _ in VOUCHER_SIDES]), VOUCHER_SIDES)
    lines = lines.filter(~(_blank(F.col("accountNo")) & _blank(F.col("amount"))))
    amount_text = F.trim(F.col("amount"))
    amount = F.when(F.coalesce(amount_text.rlike(AMOUNT_PATTERN), F.lit(False)),
                    amount_text.try_cast("decimal(18,2)"))
    date = iso_date("date")
    reason = (F.when(date.isNull(), F.lit("bad_date"))
              .when(_blank(F.col("accountNo")), F.lit("missing_account"))
              .when(amount.isNull(), F.lit("bad_amount")))
    return lines.select("voucherNo", "date", "side", "line_no", "accountNo", "amount",
                        date.alias("txn_date"), amount.alias("txn_amt"),
                        reason.alias("reject_reason"), *more)


def _posted(lines: DataFrame, *more: str) -> DataFrame:
    """The leg of every postable line, repeats included."""
    return lines.filter(F.col("reject_reason").isNull()).select(
        content_id(F.lit(VOUCHER_SOURCE), "voucherNo", "date", "side", "line_no", "accountNo",
                   "amount").alias("txn_id"),
        F.col("voucherNo").alias("voucher_code"), F.col("side").alias("txn_type"),
        "txn_date", F.col("accountNo").alias("acc_no"), "txn_amt",
        F.lit(VOUCHER_SOURCE).alias("source_system_id"),
        F.col("voucherNo").alias("source_system_txn_id"), *more)


def posted_legs(lines: DataFrame) -> DataFrame:
    """The leg of every postable line, repeats included, in ledger columns."""
    return as_ledger(_posted(lines))


def voucher_legs(lines: DataFrame) -> DataFrame:
    """One leg per postable line; a resubmitted identical voucher posts once."""
    return distinct_legs(posted_legs(lines))


def submitted_legs(vouchers: DataFrame) -> DataFrame:
    """The legs of `voucher_legs` with the time at which each was first submitted."""
    legs = _posted(voucher_lines(vouchers, "submitted_at"), "submitted_at")
    return legs.groupBy(*LEDGER_COLUMNS).agg(F.min("submitted_at").alias("submitted_at"))


def line_rejects(lines: DataFrame) -> DataFrame:
    """Distinct rejected lines with the first reason that applies."""
    return (lines.filter(F.col("reject_reason").isNotNull())
            .select(F.col("voucherNo").alias("voucher_no"), F.col("date").alias("voucher_date"),
                    "side", "line_no", F.col("accountNo").alias("account_no"), "amount",
                    "reject_reason")
            .distinct())


def post_vouchers(vouchers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(legs, rejected lines) of a batch of vouchers."""
    lines = voucher_lines(vouchers)
    return voucher_legs(lines), line_rejects(lines)


def resubmissions(vouchers: DataFrame) -> DataFrame:
    """Voucher numbers submitted more than once; `reused` when the content differs.

    Content is compared through a hash of its JSON form, so each group keeps
    only small values while it is aggregated, however many times it repeats.
    """
    content = F.sha2(F.to_json(F.struct("narration", "date", "debitTransactions",
                                        "creditTransactions"),
                               {"ignoreNullFields": "false"}), 256)
    return (vouchers.groupBy("voucherNo")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.count_distinct(content).alias("distinct_contents"),
                 F.min("submitted_at").alias("first_submitted"),
                 F.max("submitted_at").alias("last_submitted"))
            .filter(F.col("submissions") > 1)
            .select(F.col("voucherNo").alias("voucher_no"), "submissions", "distinct_contents",
                    "first_submitted", "last_submitted",
                    (F.col("distinct_contents") > 1).alias("reused")))


# Reference SQL (DuckDB dialect) for voucher posting.

def _lines_sql() -> str:
    sides = " UNION ALL ".join(
        f"SELECT voucherNo, date, '{tag}' AS side, CAST(i AS INTEGER) AS line_no, "
        f"{col}[i].accountNo AS accountNo, {col}[i].amount AS amount "
        f"FROM vouchers v, range(1, coalesce(len(v.{col}), 0) + 1) r(i)"
        for col, tag in VOUCHER_SIDES)
    return f"""
WITH raw AS ({sides}),
lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS txn_date,
    CASE WHEN regexp_full_match(trim(amount), '[0-9]+(\\.[0-9]{{1,2}})?')
         THEN TRY_CAST(trim(amount) AS DECIMAL(18,2)) END AS txn_amt
  FROM raw WHERE NOT (coalesce(accountNo, '') = '' AND coalesce(amount, '') = '')),
tagged AS (
  SELECT *, CASE WHEN txn_date IS NULL THEN 'bad_date'
                 WHEN coalesce(accountNo, '') = '' THEN 'missing_account'
                 WHEN txn_amt IS NULL THEN 'bad_amount' END AS reject_reason
  FROM lines)
"""


def _voucher_legs_sql() -> str:
    from tallybook.plans.legs import sql_content_id
    tid = sql_content_id(str(VOUCHER_SOURCE), "voucherNo", "date", "side", "line_no",
                         "accountNo", "amount")
    return _lines_sql() + f"""
SELECT DISTINCT {tid} AS txn_id, voucherNo AS voucher_code, side AS txn_type, txn_date,
       accountNo AS acc_no, txn_amt, CAST({VOUCHER_SOURCE} AS INTEGER) AS source_system_id,
       voucherNo AS source_system_txn_id
FROM tagged WHERE reject_reason IS NULL
"""


VOUCHER_POSTING_SQL = _voucher_legs_sql()

VOUCHER_LINE_REJECTS_SQL = _lines_sql() + """
SELECT DISTINCT voucherNo AS voucher_no, date AS voucher_date, side, line_no,
       accountNo AS account_no, amount, reject_reason
FROM tagged WHERE reject_reason IS NOT NULL
"""

VOUCHER_RESUBMISSIONS_SQL = """
SELECT voucherNo AS voucher_no, count(*) AS submissions,
       count(DISTINCT (narration, date, debitTransactions, creditTransactions)) AS distinct_contents,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted,
       count(DISTINCT (narration, date, debitTransactions, creditTransactions)) > 1 AS reused
FROM vouchers GROUP BY voucherNo HAVING count(*) > 1
"""
