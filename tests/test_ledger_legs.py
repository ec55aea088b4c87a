"""The legs of all sources are compared with their copies once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallybook.plans.books import write_journal
from tallybook.plans.ledger import build_ledger
from tallybook.sources.tables import SCHEMAS


def repeated_ledger(spark):
    """The ledger of made-up rows, each of which arrives twice."""
    amounts = [Decimal("10.00"), Decimal("1.00"), Decimal("0.50")]
    now = dt.datetime(2024, 1, 1)
    body = ('{"tn_rf_id": "r1", "Txn_no": "1", "tn_dt": "2003-04-24 14:17 PM", "amt": 20.5, "gst": 1.5, '
            '"excise_duty": 0.5}')
    rows = {"parquet_feed": ("f1", "V1", "20-Nov-16", *amounts, "T1"),
            "avro_feed": ("f2", "A1", "20-Nov-16", *amounts),
            "queue_messages": ("m1", now, body),
            "vouchers": ("J1", "Being rent", "2022-01-08", [("A1", "5.00")], [("A2", "5.00")], now)}
    return build_ledger(*(spark.createDataFrame([row] * 2, SCHEMAS[name]) for name, row in rows.items()))


def test_ledger_removes_repeats_in_one_shuffle(spark):
    legs = repeated_ledger(spark)
    plan = legs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert "HashAggregate" not in plan[plan.index("Exchange "):]
    assert legs.count() == legs.select("txn_id").distinct().count() == 11


def test_journal_numbers_repeated_legs_once(spark, scratch):
    numbers = [r.entry_no for r in write_journal(repeated_ledger(spark), f"{scratch}/journal").collect()]
    assert sorted(numbers) == list(range(1, 12))
