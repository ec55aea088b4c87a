"""Report jobs write what the reports return; the ledger build is safe to rerun."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallybook.plans import batting, jobs
from tallybook.plans.legs import read_ledger
from tallybook.sources.files import read_csv
from tallybook.sources.tables import read_table
from tests.support import rows_of

SEASON_BATTING_CSV = ("pos bigint, player string, mat bigint, inns bigint, not_outs bigint, "
                      "runs bigint, hs bigint, avg double, bf bigint, sr decimal(10,2), "
                      "hundreds bigint, fifties bigint, fours bigint, sixes bigint, season string")


def test_report_job_round_trip_and_manifest(spark, sf001, scratch):
    d, m = read_table(spark, sf001, "deliveries"), read_table(spark, sf001, "matches")
    reports = [r for r in jobs.BATTING_BOWLING_REPORTS if r[0] in ("season_batting", "centuries")]
    manifest = jobs.run_reports(d, m, scratch, reports)
    expected = batting.season_batting(d, m)
    back = read_csv(spark, os.path.join(scratch, "season_batting"), SEASON_BATTING_CSV)
    # Partition values come back URL-decoded from the folder names.
    assert rows_of(back.select(*expected.columns).collect()) == rows_of(expected.collect())
    per_season = {r.season: r.row_count for r in manifest.filter(F.col("report") == "season_batting").collect()}
    assert per_season == {r.season: r["count"] for r in expected.groupBy("season").count().collect()}
    for folder in os.listdir(os.path.join(scratch, "season_batting")):
        if folder.startswith("season="):
            files = [f for f in os.listdir(os.path.join(scratch, "season_batting", folder))
                     if f.endswith(".csv")]
            assert len(files) == 1
    # A rerun overwrites instead of adding files.
    jobs.run_reports(d, m, scratch, reports)
    again = read_csv(spark, os.path.join(scratch, "season_batting"), SEASON_BATTING_CSV)
    assert again.count() == expected.count()


def test_ledger_build_rerun_adds_nothing(spark, sf001, scratch):
    tables = [read_table(spark, sf001, n) for n in ("parquet_feed", "avro_feed",
                                                    "queue_messages", "vouchers")]
    path = os.path.join(scratch, "ledger")
    first = jobs.ledger_build_job(*tables, path).count()
    second = jobs.ledger_build_job(*tables, path).count()
    assert first == second > 0
    stored = read_ledger(spark, path)
    assert stored.select("txn_id").distinct().count() == first


def test_routed_files_are_ingested_once(spark, sf001, scratch):
    from tallybook.plans import feeds

    events = read_table(spark, sf001, "file_events")
    pq, av = read_table(spark, sf001, "parquet_feed"), read_table(spark, sf001, "avro_feed")
    paths = [os.path.join(scratch, p) for p in ("ledger", "rejects", "unsupported")]
    counts = {r.route: r.events for r in jobs.ingest_routed_files(events, pq, av, *paths).collect()}
    assert set(counts) <= {"parquet", "avro", "unsupported"}
    stored = read_ledger(spark, paths[0])
    routed_names = {r.object_key for r in events.collect()}
    expected = (feeds.accepted_legs(pq.filter(F.col("file_name").isin(list(routed_names))),
                                    feeds.PARQUET_FEED)
                .unionByName(feeds.accepted_legs(av.filter(F.col("file_name").isin(list(routed_names))),
                                                 feeds.AVRO_FEED)))
    assert rows_of(stored.collect()) == rows_of(expected.collect())
    rejects = read_csv(spark, os.path.join(paths[1], "parquet"), jobs.FEED_REJECT_SCHEMA + ", reject_key string")
    first = rejects.count()
    assert first > 0
    # Running the same notifications again stores nothing new anywhere.
    jobs.ingest_routed_files(events, pq, av, *paths)
    assert read_ledger(spark, paths[0]).count() == stored.count()
    assert read_csv(spark, os.path.join(paths[1], "parquet"),
                    jobs.FEED_REJECT_SCHEMA + ", reject_key string").count() == first
    assert spark.read.parquet(paths[2]).count() == counts.get("unsupported", 0)


def test_router_posts_rejects_and_logs_once(spark, sf001, scratch):
    from tallybook import queries

    def stored():
        return (read_ledger(spark, f"{scratch}/ledger").count(),
                *(read_csv(spark, f"{scratch}/rejects/{feed}",
                           jobs.FEED_REJECT_SCHEMA + ", reject_key string").count()
                  for feed in ("parquet", "avro")),
                spark.read.parquet(f"{scratch}/unsupported").count())
    routed = queries.landing_file_router(spark, sf001, scratch)
    first = stored()
    assert min(first[:3]) > 0
    assert first[3] == routed.filter("route = 'unsupported'").count()
    queries.landing_file_router(spark, sf001, scratch)
    assert stored() == first
