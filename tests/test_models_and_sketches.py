"""Queries without exact SQL, checked against brute force, held-out accuracy,
tolerance bounds or an exact round trip."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallybook import queries
from tallybook.operators.iterative import additive_ratings, cut_lineage
from tallybook.operators.ranking import rank_global
from tallybook.plans import models
from tallybook.plans.legs import LEDGER_COLUMNS
from tallybook.plans.models import chase_states
from tallybook.sources.tables import read_table


def test_ratings_equal_direct_least_squares(spark, sf001):
    ratings = queries.player_ratings_iterative(spark, sf001).collect()
    d = read_table(spark, sf001, "deliveries").distinct()
    faced = (F.col("extra_type").isNull()) | (F.col("extra_type") != "wides")
    m = (d.groupBy("batter", "bowler")
         .agg(F.count_if(faced).alias("w"), F.sum(F.when(faced, F.col("batsman_run")).otherwise(0)).alias("runs"))
         .filter("w > 0").collect())
    bats = sorted({r.batter for r in m})
    bowls = sorted({r.bowler for r in m})
    bi = {b: i for i, b in enumerate(bats)}
    wi = {b: len(bats) + i for i, b in enumerate(bowls)}
    w = np.array([r.w for r in m], float)
    y = np.array([r.runs / r.w for r in m], float)
    mu = (w * y).sum() / w.sum()
    n = len(bats) + len(bowls)
    x = np.zeros((len(m), n))
    for k, r in enumerate(m):
        x[k, bi[r.batter]] = 1.0
        x[k, wi[r.bowler]] = 1.0
    # Minimise sum w (y - mu - a - b)^2 + 50 (|a|^2 + |b|^2) directly.
    lhs = x.T @ (x * w[:, None]) + 50.0 * np.eye(n)
    rhs = x.T @ (w * (y - mu))
    sol = np.linalg.solve(lhs, rhs)
    for r in ratings:
        exact = sol[bi[r.player]] * 100 if r.role == "batter" else -sol[wi[r.player]] * 100
        assert r.rating == pytest.approx(exact, abs=0.05)


def test_chase_model_beats_constant_rate(spark, sf001):
    d, m = read_table(spark, sf001, "deliveries"), read_table(spark, sf001, "matches")
    preds = queries.chase_win_probability(spark, sf001)
    states = chase_states(d, m)
    rate = states.filter("season_year < 2022").agg(F.avg("label")).first()[0]
    scored = preds.join(states.select("match_id", "overs", "label"), ["match_id", "overs"])
    row = scored.agg(F.avg((F.col("p_chase_win") - F.col("label")) ** 2).alias("model"),
                     F.avg((F.lit(rate) - F.col("label")) ** 2).alias("constant"),
                     F.min("p_chase_win"), F.max("p_chase_win"), F.count(F.lit(1))).first()
    assert row[4] > 0
    assert 0.0 <= row[2] <= row[3] <= 1.0
    assert row["model"] < row["constant"]


def test_components_equal_union_find(spark, sf001):
    got = {r.acc_no: (r.component, r.size) for r in
           queries.account_link_components(spark, sf001).collect()}
    legs = queries.voucher_posting(spark, sf001).select("acc_no", "voucher_code", "txn_date").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in legs:
        key = (r.voucher_code, r.txn_date)
        find(r.acc_no)
        if key in first:
            a, b = find(first[key]), find(r.acc_no)
            parent[max(a, b)] = min(a, b)
        else:
            first[key] = r.acc_no
    groups = {}
    for acc in parent:
        groups.setdefault(find(acc), []).append(acc)
    expected = {acc: (min(g), len(g)) for g in groups.values() for acc in g}
    assert got == expected


def _within(est, exact, rel, small_abs, small_below):
    if exact < small_below:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


def test_approx_distinct_players_within_tolerance(spark, sf001):
    got = {r.season: r for r in queries.approx_distinct_players_per_season(spark, sf001).collect()}
    d = read_table(spark, sf001, "deliveries").distinct()
    m = read_table(spark, sf001, "matches").select("id", "season")
    fielder = F.when(F.col("fielders_involved") != "NA", F.col("fielders_involved"))
    exact = (d.join(m, "id").groupBy("season")
             .agg(F.count_distinct("batter").alias("b"), F.count_distinct("bowler").alias("w"),
                  F.count_distinct(fielder).alias("f")).collect())
    assert len(exact) == len(got)
    for e in exact:
        g = got[e.season]
        assert _within(g.batters, e.b, 0.05, 2, 40)
        assert _within(g.bowlers, e.w, 0.05, 2, 40)
        assert _within(g.fielders, e.f, 0.05, 2, 40)


def test_approx_accounts_per_month_within_tolerance(spark, sf001):
    got = {r.month: r for r in queries.approx_distinct_accounts_per_month(spark, sf001).collect()}
    legs = queries.consolidated_ledger(spark, sf001)
    exact = (legs.groupBy(F.trunc("txn_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("legs"), F.count_distinct("acc_no").alias("a"),
                  F.count_distinct("source_system_id", "source_system_txn_id").alias("r"))
             .collect())
    assert len(exact) == len(got)
    for e in exact:
        g = got[e.month]
        assert g.legs == e.legs
        assert _within(g.accounts, e.a, 0.03, 2, 60)
        assert _within(g.references, e.r, 0.03, 2, 60)


def test_innings_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.season: r for r in queries.approx_innings_score_quantiles(spark, sf001).collect()}
    d = read_table(spark, sf001, "deliveries").distinct()
    m = read_table(spark, sf001, "matches").select("id", "season")
    totals = (d.filter(F.col("innings").isin(1, 2)).groupBy("id", "innings")
              .agg(F.sum("total_run").alias("t")).join(m, "id")
              .groupBy("season").agg(F.sort_array(F.collect_list("t")).alias("ts")).collect())
    for row in totals:
        ts, g = row.ts, got[row.season]
        n = len(ts)
        assert g.innings_count == n
        for q, value in ((0.5, g.p50), (0.9, g.p90)):
            ranks = [i + 1 for i, t in enumerate(ts) if t == value]
            assert ranks, "the estimate is one of the season's totals"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_payloads_round_trip(spark, sf001):
    results = queries.voucher_search(spark, sf001)
    payloads = queries.voucher_search_payloads(spark, sf001)
    legs = {(r.request_id, r.txn_id): r for r in results.collect()}
    rows = payloads.collect()
    assert len(rows) == len(legs) > 0
    for p in rows:
        doc = json.loads(p.payload)
        assert list(doc) == LEDGER_COLUMNS
        leg = legs[(p.request_id, p.txn_id)]
        assert doc["txn_date"] == (leg.txn_date.isoformat() if leg.txn_date else None)
        assert doc["txn_amt"] == (float(leg.txn_amt) if leg.txn_amt is not None else None)
        assert doc["source_system_id"] == leg.source_system_id
        for c in ("txn_id", "voucher_code", "txn_type", "acc_no", "source_system_txn_id"):
            assert doc[c] == leg[c]


def test_global_rank_equals_brute_force(spark):
    # Made-up rows with ties in the leading key and a few NULLs.
    rows = [(i % 7 if i % 11 else None, f"k{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "v int, k string")
    got = rank_global(df, [F.col("v").desc(), F.col("k").asc()], partitions=5).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r.v, r.k) for r in sorted(got, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in got) == list(range(1, 301))


def test_ratings_do_not_shuffle_pairs_again(spark, monkeypatch):
    pairs = spark.createDataFrame([("a", "x", 6, 1.0), ("a", "y", 3, 2.0), ("b", "x", 3, 0.0)],
                                  "bat string, bowl string, balls int, runs double")
    plans, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if path.endswith("/l2"):
            plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    bat, _, _ = additive_ratings(pairs, "bat", "bowl", "balls", "runs")
    assert {r.bat for r in bat.collect()} == {"a", "b"}
    # Only sums per player are shuffled.
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
    assert plans[0].count("Exchange hashpartitioning") == 1


def test_matchups_are_counted_once(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(models, "cut_lineage", lambda df: kept.append(cut_lineage(df)) or kept[-1])
    ball = spark.createDataFrame([(1, 1, 0, 1, "a", "x", "NA", 4)], "id int, innings int, overs int, ballnumber int, "
                                 "batter string, bowler string, extra_type string, batsman_run int")
    assert models.player_ratings(ball).count() == 2
    assert [c for df in kept for c in df.columns] == ["batter", "bowler", "balls", "runs", "rpb"]
