"""Ingest that survives bad input, tables stored as part files, and jobs run twice."""

from __future__ import annotations

import pytest

from tallybook import queries
from tallybook.operators.iterative import connected_components, link_components
from tallybook.plans import messages, vouchers
from tallybook.sources.tables import read_table
from tallybook.streaming.sources import run_until_done, table_stream

GOOD = ('{"tn_rf_id": "a", "Txn_no": "1", "tn_dt": "2004-05-06 14:30 PM", "amt": 1, "gst": 0, '
        '"excise_duty": 0}')


# Made-up bodies, most of them damaged on purpose.
@pytest.mark.parametrize(("body", "reason"), [
    (GOOD, None), (GOOD + " ", None), (GOOD + " junk", "bad_json"), (GOOD + GOOD, "bad_json"),
    (GOOD + ", " + GOOD, "bad_json"), (GOOD + "] junk", "bad_json"), ("", "bad_json"),
    (GOOD + ', "end"', "bad_json"), (GOOD + ', "end"] x', "bad_json"),
    (GOOD.replace('"amt": 1', '"amt": 12345678901234567890'), "bad_number"),
    (GOOD.replace('"amt": 1', '"amt": 1e30'), "bad_number"),
    (GOOD.replace("PM", "PM\\n"), "bad_date")])
def test_one_bad_message_leaves_the_others_posted(spark, body, reason):
    rows = [("m1", GOOD.replace('"1"', '"7"')), ("m2", body), ("m3", GOOD.replace('"1"', '"8"'))]
    found = messages.classify_messages(spark.createDataFrame(rows, "message_id string, body string"))
    assert {r.message_id: r.reject_reason for r in found.collect()} == {
        "m1": None, "m2": reason, "m3": None}
    assert messages.message_legs(found).count() == (9 if reason is None else 6)


def test_amount_with_a_line_break_is_rejected(spark):
    line = [("A1", "5\n")]
    df = spark.createDataFrame([("v", "2024-01-01", line, None)], (
        "voucherNo string, date string, debitTransactions array<struct<accountNo: string, "
        "amount: string>>, creditTransactions array<struct<accountNo: string, amount: string>>"))
    # Spaces around an amount are allowed, line breaks are not.
    assert vouchers.voucher_lines(df).first().reject_reason == "bad_amount"


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_files_and_folders(spark, sf001, scratch, files):
    table = read_table(spark, sf001, "queue_messages")
    table.repartition(files).write.parquet(f"{scratch}/queue_messages.parquet")
    stream = table_stream(spark, scratch, "queue_messages")
    run_until_done(stream.writeStream.format("parquet").option("path", f"{scratch}/out")
                   .option("checkpointLocation", f"{scratch}/checkpoint")
                   .trigger(availableNow=True).start())
    assert spark.read.parquet(f"{scratch}/out").count() == table.count()


def test_long_chains_are_one_component(spark):
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    found = link_components(chain, "a", "b").collect()
    assert len(found) == 1001 and {r.component for r in found} == {0}
    member = chain.selectExpr("inline(array(struct(a AS n, a AS g), struct(b AS n, a AS g)))")
    assert {r.component for r in connected_components(member, "n", "g").collect()} == {0}


@pytest.mark.parametrize("name", ["parquet_feed_ingest", "avro_feed_ingest", "voucher_posting"])
def test_posting_twice_stores_once(spark, sf001, scratch, name):
    first = getattr(queries, name)(spark, sf001, scratch).count()
    assert getattr(queries, name)(spark, sf001, scratch).count() == first > 0
    assert spark.read.option("header", "true").csv(f"{scratch}/rejects").count() > 0


def test_each_master_is_a_new_version(spark, sf001, scratch):
    first = queries.account_master_maintenance(spark, sf001, scratch)
    second = queries.account_master_maintenance(spark, sf001, scratch)
    assert sorted(first.collect(), key=repr) == sorted(second.collect(), key=repr)
    assert first.inputFiles() != second.inputFiles()
