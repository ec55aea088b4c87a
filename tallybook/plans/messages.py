"""Queue messages to ledger legs and dead letters.

Bodies are parsed into Spark's VARIANT type, so JSON validity, field presence
and JSON value types are checked inside the JVM without a Python UDF. The
first failing rule names the dead-letter reason; invalid messages post nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.shaping import expand_legs
from tallybook.plans.legs import QUEUE_SOURCE, as_ledger, distinct_legs, leg_id

# Fields every transaction message must carry.
REQUIRED_FIELDS = ["tn_rf_id", "Txn_no", "tn_dt", "amt", "gst", "excise_duty"]
AMOUNT_FIELDS = ["amt", "gst", "excise_duty"]
# Ledger account per message amount.
MESSAGE_LEGS = (("A101", "amt"), ("A104", "gst"), ("A103", "excise_duty"))
# 'yyyy-MM-dd HH:mm' with a 24-hour clock, then an AM/PM suffix that is ignored.
MESSAGE_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}) (AM|PM)\z"
_NUMERIC_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field(v: Column, name: str, type_: str | None = None) -> Column:
    path = f"$.{name}"
    if type_ is None:
        return F.try_variant_get(v, path, "variant")
    return F.try_variant_get(v, path, type_)


def _amount(v: Column, name: str) -> Column:
    """An amount to the cent; NULL where it does not fit the ledger."""
    return F.round(_field(v, name, "decimal(38,10)"), 2).try_cast("decimal(18,2)")


def message_date(text: Column) -> Column:
    """The date part of a message time; NULL unless the whole text is well formed
    with a real date and a 00:00-23:59 time."""
    day = F.regexp_extract(text, MESSAGE_TIME_PATTERN, 1)
    hour = F.regexp_extract(text, MESSAGE_TIME_PATTERN, 2).try_cast("int")
    minute = F.regexp_extract(text, MESSAGE_TIME_PATTERN, 3).try_cast("int")
    ok = F.coalesce(text.rlike(MESSAGE_TIME_PATTERN), F.lit(False)) & (hour <= 23) & (minute <= 59)
    return F.when(ok, F.try_to_date(day, "yyyy-MM-dd"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds the parsed fields and reject_reason (NULL for a valid message).

    The body is parsed once per row into a VARIANT column (and once into a
    string map for the empty-value rule); every rule then reads those columns.
    """
    # The parser stops after the first JSON value, so the body is read as the first of two
    # list items. The second is the body's own hash, which a body cannot hold, so it is only
    # found when nothing follows the object.
    mark = F.sha2("body", 256)
    parsed = messages.select(
        "message_id", "body",
        mark.alias("_mark"),
        F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(', "'), mark, F.lit('"]')))
        .alias("_list"),
        F.from_json(F.col("body"), "map<string,string>").alias("_m"))
    alone = F.coalesce(F.try_variant_get("_list", "$[1]", "string") == F.col("_mark"), F.lit(False))
    parsed = parsed.withColumn("_v", F.when(alone, F.try_variant_get("_list", "$[0]", "variant")))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | _field(v, name).isNull()
    empty = F.exists(F.map_values(F.col("_m")), lambda x: x.isNull() | (x == ""))
    bad_number = F.lit(False)
    for name in AMOUNT_FIELDS:
        bad_number = bad_number | ~F.coalesce(
            F.schema_of_variant(_field(v, name)).rlike(_NUMERIC_SCHEMA)
            & _amount(v, name).isNotNull(), F.lit(False))
    fields = parsed.select(
        "message_id", "body", is_object.alias("_is_object"), missing.alias("_missing"),
        empty.alias("_empty"), bad_number.alias("_bad_number"),
        _field(v, "amt", "decimal(38,10)").alias("_amt"),
        message_date(_field(v, "tn_dt", "string")).alias("txn_date"),
        _field(v, "Txn_no", "string").alias("voucher_code"),
        _field(v, "tn_rf_id", "string").alias("source_system_txn_id"),
        *[_amount(v, n).alias(n) for n in AMOUNT_FIELDS])
    reason = (F.when(~F.col("_is_object"), F.lit("bad_json"))
              .when(F.col("_missing"), F.lit("missing_field"))
              .when(F.coalesce(F.col("_empty"), F.lit(True)), F.lit("empty_field"))
              .when(F.col("_bad_number"), F.lit("bad_number"))
              .when(F.coalesce(F.col("_amt") < 0, F.lit(True)), F.lit("negative_amount"))
              .when(F.col("txn_date").isNull(), F.lit("bad_date")))
    return fields.select("message_id", "body", "voucher_code", "source_system_txn_id",
                         "txn_date", *AMOUNT_FIELDS, reason.alias("reject_reason"))


def posted_legs(classified: DataFrame) -> DataFrame:
    """Three credit legs per valid message, repeats included."""
    rows = classified.select(
        "voucher_code", F.lit("C").alias("txn_type"), "txn_date",
        F.lit(QUEUE_SOURCE).cast("int").alias("source_system_id"), "source_system_txn_id",
        *AMOUNT_FIELDS, "reject_reason")
    legs = (expand_legs(rows, MESSAGE_LEGS, only_when=F.col("reject_reason").isNull())
            .drop(*AMOUNT_FIELDS, "reject_reason").withColumn("txn_id", leg_id()))
    return as_ledger(legs)


def message_legs(classified: DataFrame) -> DataFrame:
    """Three credit legs per valid message, deduplicated by content."""
    return distinct_legs(posted_legs(classified))


def dead_letters(classified: DataFrame) -> DataFrame:
    """Invalid messages once per message_id. A redelivery is an exact copy, so
    distinct rows are one per message_id, and the de-duplication stays a hash
    aggregate that collapses copies before the shuffle.

    Invalid rows are emitted by a generator yielding zero or one row rather
    than by a filter: Catalyst would push a filter on the reason below the
    repartition and re-evaluate the JSON rules inside the scan.
    """
    reason = F.col("reject_reason")
    return (classified.select("message_id", "body",
                              F.explode(F.when(reason.isNotNull(), F.array(reason)))
                              .alias("reject_reason"))
            .distinct())


def ingest_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(legs, dead letters) of a batch of queue messages."""
    classified = classify_messages(messages)
    return message_legs(classified), dead_letters(classified)


# Reference SQL (DuckDB dialect) for message validation and posting.

def _classified_sql() -> str:
    required = " OR ".join(f"json_extract(body, '$.{f}') IS NULL" for f in REQUIRED_FIELDS)
    bad_number = " OR ".join(
        f"coalesce(json_type(body, '$.{f}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)"
        for f in AMOUNT_FIELDS)
    pattern = "'^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}) (AM|PM)$'"
    tn = "json_extract_string(body, '$.tn_dt')"
    amounts = ", ".join(
        f"CAST(round(CAST(json_extract_string(body, '$.{f}') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS {f}"
        for f in AMOUNT_FIELDS)
    return f"""
WITH m0 AS (
  SELECT message_id, body AS raw_body, CASE WHEN json_valid(body) THEN body END AS body
  FROM queue_messages),
m AS (SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS is_object FROM m0),
c AS (
  SELECT message_id, raw_body, body,
    CASE WHEN NOT is_object THEN 'bad_json'
         WHEN {required} THEN 'missing_field'
         WHEN list_bool_or(list_transform(json_keys(body),
                lambda k: CAST(json_extract(body, '$."' || k || '"') AS VARCHAR) IN ('null', '""'))) THEN 'empty_field'
         WHEN {bad_number} THEN 'bad_number'
         WHEN CAST(json_extract_string(body, '$.amt') AS DECIMAL(38,10)) < 0 THEN 'negative_amount'
         WHEN NOT coalesce(regexp_matches({tn}, {pattern}), false)
              OR CAST(regexp_extract({tn}, {pattern}, 2) AS INTEGER) > 23
              OR CAST(regexp_extract({tn}, {pattern}, 3) AS INTEGER) > 59
              OR TRY_CAST(regexp_extract({tn}, {pattern}, 1) AS DATE) IS NULL THEN 'bad_date'
    END AS reject_reason
  FROM m)
"""


MESSAGE_DEAD_LETTERS_SQL = _classified_sql() + """
SELECT DISTINCT message_id, raw_body AS body, reject_reason FROM c WHERE reject_reason IS NOT NULL
"""


def _legs_sql() -> str:
    from tallybook.plans.legs import SQL_LEG_ID
    amounts = {f: (f"CAST(round(CAST(json_extract_string(body, '$.{f}') AS DECIMAL(38,10)), 2) "
                   f"AS DECIMAL(18,2))") for f in AMOUNT_FIELDS}
    legs = " UNION ALL ".join(
        f"SELECT *, '{acc}' AS acc_no, {amounts[f]} AS txn_amt FROM v" for acc, f in MESSAGE_LEGS)
    return _classified_sql() + f""",
v AS (
  SELECT body, json_extract_string(body, '$.Txn_no') AS voucher_code, 'C' AS txn_type,
         CAST(substr(json_extract_string(body, '$.tn_dt'), 1, 10) AS DATE) AS txn_date,
         CAST(3 AS INTEGER) AS source_system_id,
         json_extract_string(body, '$.tn_rf_id') AS source_system_txn_id
  FROM c WHERE reject_reason IS NULL),
l AS ({legs})
SELECT DISTINCT {SQL_LEG_ID} AS txn_id, voucher_code, txn_type, txn_date, acc_no, txn_amt,
       source_system_id, source_system_txn_id
FROM l
"""


QUEUE_MESSAGE_LEGS_SQL = _legs_sql()

# The streamed ingest stores exactly the batch legs.
QUEUE_MESSAGE_INGEST_SQL = QUEUE_MESSAGE_LEGS_SQL

MESSAGE_COUNTS_HOURLY_SQL = _classified_sql() + """
, ids AS (SELECT DISTINCT message_id, reject_reason IS NULL AS valid FROM c),
rows AS (SELECT message_id, date_trunc('hour', timezone('UTC', sent_at)) AS hour FROM queue_messages),
per_id AS (SELECT DISTINCT r.message_id, r.hour, i.valid FROM rows r JOIN ids i USING (message_id))
SELECT a.hour, a.messages, d.distinct_messages, d.valid, d.invalid,
       a.messages - d.distinct_messages AS redelivered
FROM (SELECT hour, count(*) AS messages FROM rows GROUP BY hour) a
JOIN (SELECT hour, count(*) AS distinct_messages, count(*) FILTER (WHERE valid) AS valid,
             count(*) FILTER (WHERE NOT valid) AS invalid FROM per_id GROUP BY hour) d USING (hour)
"""
