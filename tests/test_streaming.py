"""Streams equal their batch forms, resume after a stop and ignore replays.

Inputs are the sf0.01 tables split into several files inside a scratch folder,
so that the streams see several micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallybook.plans import accounts, feeds, ledger, messages
from tallybook.plans.legs import read_ledger
from tallybook.sources.files import AVRO_FORMAT
from tallybook.sources.sinks import VersionedTable
from tallybook.sources.tables import SCHEMAS, read_table
from tallybook.streaming import ledger_streams as ls
from tallybook.streaming import maintenance as mt
from tallybook.streaming.sources import folder_stream, run_until_done
from tests.support import rows_of


def write_parts(df, folder, parts, fmt="parquet"):
    """Appends `df` to `folder` as `parts` files (a new write per call)."""
    writer = df.repartition(parts).write.mode("append")
    if fmt == "avro":
        writer.format(AVRO_FORMAT).save(folder)
    else:
        writer.parquet(folder)


def test_queue_stream_resumes_and_ignores_replay(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "queue_messages")
    first = msgs.filter(F.abs(F.hash("message_id")) % 3 != 0)
    rest = msgs.filter(F.abs(F.hash("message_id")) % 3 == 0)
    src, ledger_path, dead = (os.path.join(scratch, p) for p in ("src", "ledger", "dead"))
    ckpt = os.path.join(scratch, "ckpt")
    write_parts(first, src, 2)

    def run(checkpoint):
        stream = folder_stream(spark, src, SCHEMAS["queue_messages"], max_files_per_trigger=1)
        run_until_done(ls.start_queue_ingest(stream, ledger_path, dead, checkpoint))

    run(ckpt)
    write_parts(rest, src, 2)
    run(ckpt)
    expected_legs, expected_dead = messages.ingest_messages(msgs)
    stored = read_ledger(spark, ledger_path)
    assert rows_of(stored.collect()) == rows_of(expected_legs.collect())
    stored_dead = spark.read.parquet(dead).select("message_id", "body", "reject_reason")
    assert rows_of(stored_dead.collect()) == rows_of(expected_dead.collect())
    # A replay of every file from a new checkpoint stores nothing new.
    run(os.path.join(scratch, "ckpt2"))
    assert read_ledger(spark, ledger_path).count() == stored.count()


def test_landing_stream_archives_after_commit(spark, sf001, scratch):
    pq = read_table(spark, sf001, "parquet_feed")
    av = read_table(spark, sf001, "avro_feed")
    land_p, land_a = os.path.join(scratch, "land_p"), os.path.join(scratch, "land_a")
    write_parts(pq, land_p, 3)
    write_parts(av, land_a, 3, fmt="avro")
    p = folder_stream(spark, land_p, SCHEMAS["parquet_feed"], max_files_per_trigger=1,
                      archive_dir=os.path.join(scratch, "arch_p"))
    a = folder_stream(spark, land_a, SCHEMAS["avro_feed"], fmt="avro", max_files_per_trigger=1,
                      archive_dir=os.path.join(scratch, "arch_a"))
    ledger_path, rejects = os.path.join(scratch, "ledger"), os.path.join(scratch, "rejects")
    run_until_done(ls.start_landing_ingest(p, a, ledger_path, rejects,
                                           os.path.join(scratch, "ckpt")))
    expected = (feeds.accepted_legs(pq, feeds.PARQUET_FEED)
                .unionByName(feeds.accepted_legs(av, feeds.AVRO_FEED)))
    stored = read_ledger(spark, ledger_path)
    assert rows_of(stored.collect()) == rows_of(expected.collect())
    expected_rejects = (feeds.rejected_legs(pq, feeds.PARQUET_FEED)
                        .unionByName(feeds.rejected_legs(av, feeds.AVRO_FEED)))
    stored_rejects = spark.read.parquet(rejects).drop("reject_id")
    assert rows_of(stored_rejects.collect()) == rows_of(expected_rejects.collect())
    archived = [f for _, _, files in os.walk(os.path.join(scratch, "arch_p")) for f in files
                if f.endswith(".parquet")]
    assert archived, "files of committed batches are moved to the archive"


def test_account_changes_stream_orders_by_request_id(spark, sf001, scratch):
    master = read_table(spark, sf001, "accounts")
    reqs = read_table(spark, sf001, "account_requests")
    src = os.path.join(scratch, "src")
    # Later requests are written first, so they arrive before earlier ones.
    write_parts(reqs.filter(F.col("request_id") % 2 == 1), src, 2)
    write_parts(reqs.filter(F.col("request_id") % 2 == 0), src, 2)
    state = VersionedTable(spark, os.path.join(scratch, "state"))
    stream = folder_stream(spark, src, SCHEMAS["account_requests"], max_files_per_trigger=1)
    run_until_done(mt.start_account_changes(stream, master, state, os.path.join(scratch, "ckpt")))
    assert len(state.versions()) >= 2
    got = mt.current_master(state)
    assert rows_of(got.collect()) == rows_of(accounts.apply_requests(master, reqs).collect())


def test_streaming_balances_equal_batch_totals(spark, sf001, scratch):
    names = ("parquet_feed", "avro_feed", "queue_messages", "vouchers")
    tables = {n: read_table(spark, sf001, n) for n in names}
    streams = []
    for n in names:
        folder = os.path.join(scratch, n)
        write_parts(tables[n], folder, 2)
        streams.append(folder_stream(spark, folder, SCHEMAS[n], max_files_per_trigger=1))
    totals = VersionedTable(spark, os.path.join(scratch, "totals"))
    run_until_done(ls.start_balances(*streams, os.path.join(scratch, "ledger"), totals,
                                     os.path.join(scratch, "ckpt")))
    expected = ledger.signed_totals(ledger.build_ledger(*[tables[n] for n in names]))
    got = totals.read(schema=ls.TOTALS_SCHEMA)
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_hourly_counts_survive_split_batches(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "queue_messages")
    src = os.path.join(scratch, "src")
    write_parts(msgs, src, 3)
    tables = {}
    for name, start in (("arrivals", mt.start_arrival_counts), ("firsts", mt.start_first_counts)):
        tables[name] = VersionedTable(spark, os.path.join(scratch, name))
        for _ in range(2):  # the second run resumes and finds nothing new
            stream = folder_stream(spark, src, SCHEMAS["queue_messages"], max_files_per_trigger=1)
            run_until_done(start(stream, tables[name], os.path.join(scratch, f"{name}_ckpt")))
        assert len(tables[name].versions()) == 3
    got = mt.hourly_counts(**tables)
    totals = got.agg(F.sum("messages"), F.sum("distinct_messages"), F.sum("redelivered")).first()
    assert totals[0] == msgs.count()
    assert totals[1] == msgs.select("message_id").distinct().count()
    assert totals[2] == totals[0] - totals[1]
