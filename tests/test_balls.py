"""Balls are compared with their copies once, match by match."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tallybook.operators import ranking
from tallybook.plans import batting, bowling, innings, jobs
from tallybook.sources.tables import SCHEMAS
from tests.support import rows_of


def deliveries(spark, copies: int = 2):
    """Two made-up innings of 30 balls in each of 3 matches, every ball `copies` times."""
    n = F.col("n")
    rows = spark.range(180 * copies).select((F.col("id") % 180).alias("n")).select(
        (n % 3).alias("id"), (F.floor(n / 90) + 1).alias("innings"),
        F.floor(n % 90 / 18).alias("overs"), (F.floor(n % 18 / 3) + 1).alias("ballnumber"),
        F.concat(F.lit("batter "), F.floor(n / 90)).alias("batter"), F.lit("a bowler").alias("bowler"),
        F.lit("a partner").alias("non_striker"), F.lit("NA").alias("extra_type"),
        F.lit(4).alias("batsman_run"), F.lit(0).alias("extras_run"), F.lit(4).alias("total_run"),
        F.lit(0).alias("non_boundary"), F.lit(0).alias("iswicketdelivery"), F.lit("NA").alias("player_out"),
        F.lit("NA").alias("kind"), F.lit("NA").alias("fielders_involved"), F.lit("a team").alias("battingteam"))
    return spark.createDataFrame([], SCHEMAS["deliveries"]).unionByName(rows)


def exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (\w+\([^)]*\))", plan)


def test_a_job_releases_its_stored_balls(spark, scratch):
    matches = spark.createDataFrame([], SCHEMAS["matches"])
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.run_reports(deliveries(spark), matches, scratch, jobs.SPELL_REPORTS[:1])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == before


def test_reports_of_a_job_share_their_bases(spark, scratch):
    """Both reports find the base stored, also after the first has been ranked."""
    found = []

    def most_fours(d, m):
        found.append(batting.innings_scores(d, m).storageLevel.useDisk)
        return batting.most_fours_innings(d, m)

    jobs.run_reports(deliveries(spark), spark.createDataFrame([], SCHEMAS["matches"]), scratch,
                     [("first", most_fours, "csv"), ("second", most_fours, "csv")])
    assert found == [True, True]


def test_spell_reports_of_a_job_share_their_spells(spark, scratch):
    found = []

    def dot_balls(d, m):
        found.append(bowling.spells(d, m).storageLevel.useDisk)
        return bowling.most_dot_balls(d, m)

    jobs.run_reports(deliveries(spark), spark.createDataFrame([], SCHEMAS["matches"]), scratch,
                     [("first", dot_balls, "json"), ("second", dot_balls, "json")])
    assert found == [True, True]


def test_a_report_is_computed_once_to_be_ranked(spark, monkeypatch):
    ranked, number_rows = [], ranking.number_rows
    monkeypatch.setattr(ranking, "number_rows",
                        lambda df, *args, **more: ranked.append(df.is_cached) or number_rows(df, *args, **more))
    rows = spark.createDataFrame([("2020", 3), ("2020", 1), (None, 2), (None, 5)], "season string, runs int")
    out = ranking.rank_within(rows, ["season"], [F.col("runs").desc()])
    assert ranked == [True] and not rows.is_cached
    assert rows_of(out.select("season", "runs", "pos").collect()) == rows_of([("2020", 3, 1), ("2020", 1, 2), (None, 5, 1), (None, 2, 2)])


def test_ranked_rows_are_not_shuffled_to_be_numbered(spark):
    rows = spark.range(20_000).select((F.col("id") % 3).alias("season"), F.col("id").alias("runs"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10000b")
    try:
        out = ranking.rank_within(rows, ["season"], [F.col("runs").desc()])
        assert not any("_part" in e for e in exchanges(out) if e.startswith("hash"))
        assert out.filter(F.col("pos") == F.floor((19_999 - F.col("runs")) / 3) + 1).count() == 20_000
    finally:
        spark.conf.set(setting, before)


def test_quality_check_shuffles_balls_once(spark):
    matches = spark.createDataFrame([(0,), (1,)], "id bigint")
    clean, quarantine = innings.quality_check(deliveries(spark), matches)
    assert sum("hashpartitioning(id" in e for e in exchanges(clean)) <= 2  # balls and matches
    assert clean.count() == 120
    assert {tuple(r) for r in quarantine.groupBy("reason").count().collect()} == {
        ("repeated", 180), ("orphan_match", 60)}


def test_collapses_shuffle_an_innings_once(spark):
    assert len(exchanges(innings.batting_collapses(deliveries(spark)))) == 1


def test_an_innings_is_shuffled_once(spark):
    assert len(exchanges(innings.score_progression(deliveries(spark)))) == 1
    last = innings.score_progression(deliveries(spark)).agg(F.max("score"), F.max("ball_seq"), F.count("*"))
    assert tuple(last.first()) == (120, 30, 180)
