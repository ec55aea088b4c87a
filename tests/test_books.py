"""Journal, audits, CSV loads and season ratings against plain versions and worked cases."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from tallybook import queries
from tallybook.operators.ranking import rank_global
from tallybook.plans import audits, books, landing, models, squads
from tallybook.sources.catalog import load_csv_table, write_csv_export
from tallybook.sources.tables import SCHEMAS, read_table


def test_journal_files_hold_the_entries_in_order(spark, data_root, scratch):
    path = f"{scratch}/journal"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files
    total = queries.general_journal(spark, os.path.join(data_root, "sf0.001"), path).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert len(files) > 1
    entries = [r.entry_no for f in files for r in spark.read.parquet(f"{path}/{f}").collect()]
    assert entries == list(range(1, total + 1))


def test_csv_loads_keep_every_value(spark, scratch):
    # Made-up values that CSV files often lose.
    texts = [None, "", "NA", " outer spaces ", 'say "hi"', '"', '""', "a,b", "back\\slash", '\\"', "#no",
             "two\nlines", "carriage\rreturn", "both\r\nends", "\n", "\t", "É", "null", "'"]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    for kept in (df, df.filter("id < 40")):  # the second load replaces the table
        write_csv_export(kept.selectExpr("*", "id % 3 AS x", "id % 2 AS y"), f"{scratch}/csv", "x", "y")
        loaded = load_csv_table(spark, f"{scratch}/csv", "id bigint, a string, b string", "loaded_texts")
        assert sorted(loaded.collect(), key=lambda r: r.id) == kept.orderBy("id").collect()
    assert spark.table("loaded_texts").count() == 40


def test_vouchers_meet_their_account_of_the_time(spark):
    def at(hour):
        return dt.datetime(2024, 1, 1, hour)
    line = [("A", "5")]
    vouchers = spark.createDataFrame(
        [(f"v{hour}", None, "2024-01-01", [(acc, "5")], None, at(hour))
         for hour, acc in ((1, "A"), (3, "A"), (5, "A"), (7, "A"), (5, "B"), (9, "C"))]
        + [("v7", None, "2024-01-01", line, None, at(2))], SCHEMAS["vouchers"])
    accounts = spark.createDataFrame([("A", "old", "n", "I"), ("C", None, "c", None)], SCHEMAS["accounts"])
    requests = spark.createDataFrame(
        [(9, at(3), "put", "A", "nine", "n", "E"), (5, at(4), "delete", "A", None, None, None),
         (10, at(5), "delete", "A", None, None, None), (1, at(1), "update", "B", None, "b", "")],
        SCHEMAS["account_requests"])
    got = {(r.voucher_code, r.acc_no): (r.state, r.acc_desc, r.submitted_at.hour)
           for r in audits.voucher_accounts(vouchers, accounts, requests).collect()}
    assert got == {("v1", "A"): ("open", "old", 1), ("v3", "A"): ("open", "old", 3),
                   ("v5", "A"): ("open", "nine", 5), ("v7", "A"): ("open", "old", 2),
                   ("v5", "B"): ("open", None, 5), ("v9", "C"): ("open", None, 9)}


def test_malformed_keys_are_routed_as_written(spark):
    when = dt.datetime(2024, 1, 1)
    events = spark.createDataFrame([(1, when, "b", "in/100%.parquet", 1), (2, when, "b", "in/a+b%20c.csv", 1),
                                    (2, when, "b", "in/a+b%20c.csv", 1)], SCHEMAS["file_events"])
    assert {(r.uri, r.route) for r in landing.route_files(events).collect()} == {
        ("s3://b/in/100%.parquet", "parquet"), ("s3://b/in/a b c.csv", "unsupported")}
    feed = spark.createDataFrame([("seen", None, None, None, None, None, None)] * 2, SCHEMAS["parquet_feed"])
    none = spark.createDataFrame([], SCHEMAS["avro_feed"])
    assert {tuple(r)[:3] + tuple(r)[4:] for r in audits.landing_files(events, feed, none).collect()} == {
        ("in/100%.parquet", "100%.parquet", 1, 0, "not_loaded"),
        ("in/a b c.csv", "a b c.csv", 1, 0, "unsupported"), ("seen", "seen", 0, 2, "not_notified")}


def test_quoted_names(spark):
    df = spark.createDataFrame([("['A Bee', 'C, Dee', 'A Bee', '']",), ("[]",), ("'open",), (None,)], "t string")
    assert [r[0] for r in df.select(squads.quoted_names("t")).collect()] == [
        ["A Bee", "C, Dee", ""], [], [], None]


@pytest.mark.parametrize("size", ["sf0.001"])
def test_season_ratings_solve_the_least_squares(spark, data_root, size):
    deliveries, matches = (read_table(spark, os.path.join(data_root, size), name)
                           for name in ("deliveries", "matches"))
    season_of = {r.id: r.season for r in matches.collect()}
    seasons = defaultdict(dict)
    for r in deliveries.collect():
        if r.id in season_of and r.extra_type != "wides":
            seasons[season_of[r.id]][r.id, r.innings, r.overs, r.ballnumber] = r
    expected = {}
    for season, balls in seasons.items():
        balls = list(balls.values())
        names = sorted({("bat", r.batter) for r in balls} | {("bowl", r.bowler) for r in balls})
        column = {name: i for i, name in enumerate(names)}
        runs = np.array([r.batsman_run for r in balls], float)
        x = np.zeros((len(balls), len(names)))
        for i, r in enumerate(balls):
            x[i, [column["bat", r.batter], column["bowl", r.bowler]]] = 1
        effect = np.linalg.solve(x.T @ x + 60 * np.eye(len(names)), x.T @ (runs - runs.mean()))
        for (side, name), i in column.items():
            if side == "bowl":
                expected[season, name] = 6 * (runs.mean() + effect[i])
    got = models.season_bowler_ratings(deliveries, matches).collect()
    assert {(r.season, r.bowler): pytest.approx(r.rating, abs=1e-6) for r in got} == expected
    for r in got:
        earlier = [s for s, name in expected if name == r.bowler and s < r.season]
        assert r.previous_rating == (pytest.approx(expected[max(earlier), r.bowler], abs=1e-6)
                                     if earlier else None)


def test_journal_sorts_legs_without_their_ids(spark, scratch, monkeypatch):
    sorted_columns = []

    def rank(rows, *args):
        sorted_columns.extend(rows.columns)
        return rank_global(rows, *args)

    monkeypatch.setattr(books, "rank_global", rank)
    legs = spark.sql("SELECT 'an id' AS txn_id, 'V1' AS voucher_code, 'C' AS txn_type, DATE'2024-01-01' AS txn_date, "
                     "'A101' AS acc_no, CAST(1 AS decimal(18,2)) AS txn_amt, 1 AS source_system_id, "
                     "'r1' AS source_system_txn_id")
    assert [r.entry_no for r in books.write_journal(legs, f"{scratch}/journal").collect()] == [1]
    assert "txn_id" not in sorted_columns
