"""Account master maintenance, history and lookup.

Requests are upserts and deletes keyed by account number; for each key the
request with the highest request_id decides. That is an aggregate (max_by),
so the latest request per key is found with a map-side partial aggregate and
a hot key never gathers its requests in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.ranking import number_rows

MASTER_COLUMNS = ["acc_no", "acc_desc", "acc_name", "acc_type"]
UPSERT_ACTIONS = ["put", "update"]


def latest_requests(requests: DataFrame) -> DataFrame:
    """The deciding (highest request_id) request per account number."""
    payload = F.struct("request_id", "action", "description", "accountName", "acctType")
    return (requests.groupBy(F.col("accountNo").alias("acc_no"))
            .agg(F.max_by(payload, "request_id").alias("r"))
            .select("acc_no", "r.*"))


def apply_requests(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """The master after all requests: the deciding put or update replaces the row,
    a deciding delete removes it, untouched accounts stay as they are."""
    latest = latest_requests(requests)
    upserts = latest.filter(F.col("action").isin(UPSERT_ACTIONS)).select(
        "acc_no", F.col("description").alias("acc_desc"), F.col("accountName").alias("acc_name"),
        F.col("acctType").alias("acc_type"))
    untouched = accounts.select(*MASTER_COLUMNS).join(latest.select("acc_no"), "acc_no",
                                                      "left_anti")
    return untouched.unionByName(upserts)


def master_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per account that was added, removed or changed between two masters.
    Values compare exactly; NULL equals NULL only."""
    fields = {"acc_desc": "desc", "acc_name": "name", "acc_type": "type"}
    before, after = (
        master.select("acc_no", F.lit(True).alias(f"in_{side}"),
                      *[F.col(c).alias(f"{side}_{short}") for c, short in fields.items()])
        for master, side in ((old, "old"), (new, "new")))
    same = F.lit(True)
    for short in fields.values():
        same = same & F.col(f"old_{short}").eqNullSafe(F.col(f"new_{short}"))
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(~same, "changed"))
    return (before.join(after, "acc_no", "full").withColumn("change", change)
            .filter("change IS NOT NULL")
            .select("acc_no", "change", *[f"{side}_{short}" for short in fields.values()
                                          for side in ("old", "new")]))


def master_as_of(accounts: DataFrame, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The master as it stood at `as_of`, applying requests received before then."""
    return apply_requests(accounts, requests.filter(F.col("received_at") < F.lit(as_of)))


def history(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Type-2 history: one version per put, update or initial row, closed by the
    next request on the same account (a delete closes without opening)."""
    initial = accounts.select(*MASTER_COLUMNS, F.lit(0).cast("bigint").alias("request_id"),
                              F.lit("initial").alias("action"))
    changes = requests.select(F.col("accountNo").alias("acc_no"),
                              F.col("description").alias("acc_desc"),
                              F.col("accountName").alias("acc_name"),
                              F.col("acctType").alias("acc_type"), "request_id", "action")
    events = number_rows(initial.unionByName(changes), ["acc_no"], [F.col("request_id").asc()],
                         "seq")
    # The next event on the same account closes a version; joining on the
    # unique (account, sequence number) keeps a busy account spread out.
    following = events.select("acc_no", (F.col("seq") - 1).alias("seq"),
                              F.col("request_id").alias("valid_to_request"))
    versions = (events.filter(F.col("action") != "delete")
                .join(following, ["acc_no", "seq"], "left"))
    return versions.select(*MASTER_COLUMNS, F.col("request_id").alias("valid_from_request"),
                           "valid_to_request",
                           F.col("valid_to_request").isNull().alias("is_current"))


def lookup(accounts: DataFrame, search_requests: DataFrame) -> DataFrame:
    """Account searches answered in bulk: details when the key matches exactly."""
    wanted = search_requests.filter(F.col("target") == "account").select("request_id",
                                                                         "search_key")
    found = accounts.select(F.col("acc_no").alias("search_key"),
                            F.col("acc_desc").alias("description"), "acc_name", "acc_type",
                            F.lit(True).alias("found"))
    return (wanted.join(found, "search_key", "left")
            .select("request_id", "search_key", F.coalesce("found", F.lit(False)).alias("found"),
                    "description", "acc_name", "acc_type"))


# Reference SQL (DuckDB dialect).

_MASTER_SQL = """
WITH req AS (SELECT * FROM account_requests {where}),
latest AS (
  SELECT accountNo AS acc_no,
         arg_max(struct_pack(action := action, d := description, n := accountName, t := acctType),
                 request_id) AS r
  FROM req GROUP BY accountNo)
SELECT acc_no, acc_desc, acc_name, acc_type FROM accounts
WHERE acc_no NOT IN (SELECT acc_no FROM latest)
UNION ALL
SELECT acc_no, r.d, r.n, r.t FROM latest WHERE r.action IN ('put', 'update')
"""

ACCOUNT_MASTER_MAINTENANCE_SQL = _MASTER_SQL.format(where="")
ACCOUNTS_AS_OF_SQL = _MASTER_SQL.format(
    where="WHERE received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")

ACCOUNTS_HISTORY_SQL = """
WITH events AS (
  SELECT acc_no, acc_desc, acc_name, acc_type, CAST(0 AS BIGINT) AS request_id, 'initial' AS action
  FROM accounts
  UNION ALL
  SELECT accountNo, description, accountName, acctType, request_id, action FROM account_requests),
v AS (SELECT *, lead(request_id) OVER (PARTITION BY acc_no ORDER BY request_id) AS valid_to_request
      FROM events)
SELECT acc_no, acc_desc, acc_name, acc_type, request_id AS valid_from_request, valid_to_request,
       valid_to_request IS NULL AS is_current
FROM v WHERE action <> 'delete'
"""

ACCOUNT_LOOKUP_SQL = """
SELECT s.request_id, s.search_key, a.acc_no IS NOT NULL AS found, a.acc_desc AS description,
       a.acc_name, a.acc_type
FROM search_requests s LEFT JOIN accounts a ON s.search_key = a.acc_no
WHERE s.target = 'account'
"""

# The streamed master ends equal to applying all requests at once.
ACCOUNT_CHANGES_STREAM_SQL = ACCOUNT_MASTER_MAINTENANCE_SQL

ACCOUNT_MASTER_CHANGES_SQL = f"""
WITH new_master AS ({ACCOUNT_MASTER_MAINTENANCE_SQL.strip().rstrip(";")})
SELECT coalesce(o.acc_no, n.acc_no) AS acc_no,
       CASE WHEN o.acc_no IS NULL THEN 'added' WHEN n.acc_no IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.acc_desc AS old_desc, n.acc_desc AS new_desc, o.acc_name AS old_name,
       n.acc_name AS new_name, o.acc_type AS old_type, n.acc_type AS new_type
FROM accounts o FULL JOIN new_master n ON o.acc_no = n.acc_no
WHERE o.acc_no IS NULL OR n.acc_no IS NULL
   OR (o.acc_desc, o.acc_name, o.acc_type) IS DISTINCT FROM (n.acc_desc, n.acc_name, n.acc_type)
"""
