"""Bowling leaderboards: season tables, match figures and spell reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.columns import (count_when, int_div, iso_date, overs_notation, rate,
                                         sum_when)
from tallybook.operators.ranking import rank_within
from tallybook.plans.balls import (BOWLER_WICKET_KINDS, bowler_wicket, conceded_runs,
                                   distinct_balls, extra_in, legal_ball, match_sheet)


def season_bowling(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Bowling totals per bowler and season, ranked by wickets, most first.

    Byes, leg byes and balls of unknown type are left out; penalty balls stay.
    Wickets are the dismissal kinds credited to the bowler, while the four- and
    five-wicket hauls count every dismissal, run-outs included. Overs are the
    distinct over numbers a bowler bowled in a match, across its innings.
    """
    balls = (distinct_balls(deliveries, ["id", "innings", "overs", "bowler", "extra_type",
                                         "kind", "total_run", "iswicketdelivery"])
             .filter(F.col("extra_type").isNotNull() & ~extra_in(["byes", "legbyes"])))
    per_over = (balls.groupBy("id", "bowler", "innings", "overs")
                .agg(count_when(F.col("kind").isin(BOWLER_WICKET_KINDS)).alias("wickets"),
                     F.sum("total_run").alias("runs"),
                     F.sum("iswicketdelivery").alias("dismissals")))
    per_match = (per_over.groupBy("id", "bowler")
                 .agg(F.sum("wickets").alias("wickets"), F.sum("runs").alias("runs"),
                      F.count_distinct("innings").alias("innings"),
                      F.count_distinct("overs").alias("overs"),
                      F.sum("dismissals").alias("dismissals")))
    season = (per_match.join(match_sheet(matches, ["id", "season"]), "id")
              .groupBy("bowler", "season")
              .agg(F.count(F.lit(1)).alias("matches"), F.sum("innings").alias("innings"),
                   F.sum("wickets").alias("wickets"), F.sum("runs").alias("runs"),
                   F.sum("overs").alias("overs"),
                   count_when(F.col("dismissals") == 4).alias("four_w"),
                   count_when(F.col("dismissals") > 4).alias("five_w")))
    rows = season.select(F.col("bowler").alias("player"), "matches", "innings", "wickets",
                         "runs", "overs", rate("runs", "overs").alias("econ"), "four_w",
                         "five_w", "season")
    ranked = rank_within(rows, ["season"], [F.col("wickets").desc(), F.col("player").asc()])
    return ranked.select("pos", "player", "matches", "innings", "wickets", "runs", "overs",
                         "econ", "four_w", "five_w", "season")


def most_runs_conceded(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every bowler's figures in every match, ranked per season by runs
    conceded on plain ('NA') balls, most first.

    The strike rate is plain balls per wicket (every dismissal kind counts),
    truncated to an integer, and 0 without a wicket.
    """
    balls = distinct_balls(deliveries, ["id", "overs", "bowler", "battingteam", "extra_type",
                                        "total_run", "iswicketdelivery"])
    plain = F.col("extra_type") == "NA"
    per_match = (balls.groupBy("id", "bowler", "battingteam")
                 .agg(F.count_distinct("overs").alias("overs"),
                      sum_when(plain, "total_run").alias("runs"),
                      count_when(F.col("iswicketdelivery") == 1).alias("wickets"),
                      count_when(plain).alias("plain_balls")))
    sr = (F.when(F.col("wickets") == 0, F.lit(0))
          .otherwise(int_div("plain_balls", "wickets"))).cast("int")
    rows = (per_match.join(match_sheet(matches), "id")
            .select(F.col("bowler").alias("player"), "overs", "runs", "wickets", sr.alias("sr"),
                    F.col("battingteam").alias("against"), "venue",
                    iso_date("date").alias("match_date"), "season",
                    F.col("id").alias("match_id"))
            .dropna())
    ranked = rank_within(rows, ["season"], [F.col("runs").desc(), F.col("player").asc(),
                                            F.col("match_id").asc()])
    return ranked.select("pos", "player", "overs", "runs", "wickets", "sr", "against", "venue",
                         "match_date", "season", "match_id")


def spells(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per spell: a bowler's figures in one match, innings merged.

    Run-outs are not the bowler's wickets, byes and leg byes cost the bowler
    nothing, wides, no-balls and penalties are not legal balls, and a dot ball
    concedes nothing after that adjustment. A maiden is an over number of the
    spell that conceded nothing, even a short one. This is the shared base of
    the dot-ball, economy and strike-rate reports.
    """
    balls = distinct_balls(deliveries, ["id", "overs", "bowler", "battingteam", "extra_type",
                                        "kind", "total_run", "iswicketdelivery"])
    per_ball = balls.select("id", "overs", "bowler", "battingteam",
                            conceded_runs().alias("runs"),
                            bowler_wicket().alias("wicket"), legal_ball().alias("legal"))
    per_over = (per_ball.groupBy("id", "bowler", "battingteam", "overs")
                .agg(F.sum("runs").alias("runs"), count_when(F.col("wicket")).alias("wkts"),
                     count_when(F.col("runs") == 0).alias("dots"),
                     count_when(F.col("legal")).alias("balls")))
    per_spell = (per_over.groupBy("id", "bowler", "battingteam")
                 .agg(F.sum("runs").alias("runs"), F.sum("wkts").alias("wkts"),
                      F.sum("dots").alias("dots"), F.sum("balls").alias("balls"),
                      count_when(F.col("runs") == 0).alias("maid")))
    return (per_spell.join(match_sheet(matches), "id")
            .select("season", F.col("bowler").alias("player"),
                    overs_notation("balls").alias("ov"), "runs", "wkts", "maid", "dots",
                    "balls", rate("balls", "wkts").alias("sr"),
                    F.col("battingteam").alias("against"), "venue",
                    F.col("date").alias("match_date"), F.col("id").alias("match_id")))


def most_dot_balls(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Spells ranked per season by dot balls, most first, then fewest runs."""
    rows = spells(deliveries, matches).withColumn("sr", F.coalesce("sr", F.lit(0.0)))
    ranked = rank_within(rows, ["season"], [F.col("dots").desc(), F.col("runs").asc(),
                                            F.col("player").asc(), F.col("match_id").asc()])
    return ranked.select("pos", "season", "player", "ov", "runs", "wkts", "maid", "dots", "sr",
                         "against", "venue", "match_date", "match_id")


def best_economy_innings(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Spells of at least two overs ranked per season by economy, lowest first."""
    rows = (spells(deliveries, matches)
            .withColumn("econ", rate("runs", "balls", 6))
            .filter(F.col("ov") >= 2)
            .withColumn("econ", F.coalesce("econ", F.lit(0.0)))
            .withColumn("sr", F.coalesce("sr", F.lit(0.0))))
    ranked = rank_within(rows, ["season"], [F.col("econ").asc(), F.col("player").asc(),
                                            F.col("match_id").asc()])
    return ranked.select("pos", "season", "player", "ov", "runs", "wkts", "dots", "econ", "sr",
                         "against", "venue", "match_date", "match_id")


def best_strike_rate_innings(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Spells with a wicket ranked per season by balls per wicket, lowest first."""
    rows = spells(deliveries, matches).filter(F.col("sr") > 0)
    ranked = rank_within(rows, ["season"], [F.col("sr").asc(), F.col("wkts").desc(),
                                            F.col("player").asc(), F.col("match_id").asc()])
    return ranked.select("pos", "season", "player", "ov", "runs", "wkts", "sr", "against",
                         "venue", "match_date", "match_id")


# Reference SQL (DuckDB dialect) stating each report over the raw tables; the
# tests compare the DataFrame plans above with it.

SEASON_BOWLING_SQL = """
WITH balls AS (SELECT DISTINCT * FROM deliveries
               WHERE extra_type IS NOT NULL AND extra_type NOT IN ('byes', 'legbyes')),
pm AS (
  SELECT id, bowler,
         count(*) FILTER (WHERE kind IN ('caught', 'caught and bowled', 'stumped', 'bowled', 'lbw')) AS wickets,
         sum(total_run) AS runs, count(DISTINCT innings) AS innings,
         count(DISTINCT overs) AS overs, sum(iswicketdelivery) AS dismissals
  FROM balls GROUP BY id, bowler),
ps AS (
  SELECT bowler AS player, season, count(*) AS matches, sum(innings) AS innings,
         sum(wickets) AS wickets, sum(runs) AS runs, sum(overs) AS overs,
         count(*) FILTER (WHERE dismissals = 4) AS four_w,
         count(*) FILTER (WHERE dismissals > 4) AS five_w
  FROM pm JOIN matches USING (id) GROUP BY bowler, season)
SELECT row_number() OVER (PARTITION BY season ORDER BY wickets DESC, player) AS pos,
       player, matches, innings, wickets, runs, overs,
       ((200 * runs + overs) // (2 * overs)) / 100.0 AS econ, four_w, five_w, season
FROM ps
"""

MOST_RUNS_CONCEDED_SQL = """
WITH balls AS (SELECT DISTINCT * FROM deliveries),
pm AS (
  SELECT id, bowler, battingteam, count(DISTINCT overs) AS overs,
         sum(CASE WHEN extra_type = 'NA' THEN total_run ELSE 0 END) AS runs,
         count(*) FILTER (WHERE iswicketdelivery = 1) AS wickets,
         count(*) FILTER (WHERE extra_type = 'NA') AS plain_balls
  FROM balls GROUP BY id, bowler, battingteam),
rows AS (
  SELECT p.bowler AS player, p.overs, p.runs, p.wickets,
         CAST(CASE WHEN p.wickets = 0 THEN 0 ELSE p.plain_balls // p.wickets END AS INTEGER) AS sr,
         p.battingteam AS against, m.venue, TRY_CAST(m.date AS DATE) AS match_date, m.season,
         p.id AS match_id
  FROM pm p JOIN matches m ON p.id = m.id)
SELECT row_number() OVER (PARTITION BY season ORDER BY runs DESC, player, match_id) AS pos, *
FROM rows
WHERE venue IS NOT NULL AND match_date IS NOT NULL AND season IS NOT NULL
"""

_SPELLS_SQL = """
WITH balls AS (SELECT DISTINCT * FROM deliveries),
pb AS (
  SELECT id, overs, bowler, battingteam,
         CASE WHEN extra_type IN ('byes', 'legbyes') THEN 0 ELSE total_run END AS runs,
         iswicketdelivery = 1 AND kind <> 'run out' AS wicket,
         extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs', 'penalty') AS legal
  FROM balls),
po AS (
  SELECT id, bowler, battingteam, overs, sum(runs) AS runs,
         count(*) FILTER (WHERE wicket) AS wkts, count(*) FILTER (WHERE runs = 0) AS dots,
         count(*) FILTER (WHERE legal) AS balls
  FROM pb GROUP BY id, bowler, battingteam, overs),
sp AS (
  SELECT id, bowler, battingteam, sum(runs) AS runs, sum(wkts) AS wkts, sum(dots) AS dots,
         sum(balls) AS balls, count(*) FILTER (WHERE runs = 0) AS maid
  FROM po GROUP BY id, bowler, battingteam),
spells AS (
  SELECT m.season, s.bowler AS player, ((s.balls // 6) * 10 + s.balls % 6) / 10.0 AS ov,
         s.runs, s.wkts, s.maid, s.dots, s.balls,
         CASE WHEN s.wkts = 0 THEN NULL ELSE ((200 * s.balls + s.wkts) // (2 * s.wkts)) / 100.0 END AS sr,
         CASE WHEN s.balls = 0 THEN NULL ELSE ((200 * s.runs * 6 + s.balls) // (2 * s.balls)) / 100.0 END AS econ,
         s.battingteam AS against, m.venue, m.date AS match_date, s.id AS match_id
  FROM sp s JOIN matches m ON s.id = m.id)
"""

MOST_DOT_BALLS_SQL = _SPELLS_SQL + """
SELECT row_number() OVER (PARTITION BY season ORDER BY dots DESC, runs, player, match_id) AS pos,
       season, player, ov, runs, wkts, maid, dots, coalesce(sr, 0.0) AS sr, against, venue,
       match_date, match_id
FROM spells
"""

BEST_ECONOMY_INNINGS_SQL = _SPELLS_SQL + """
SELECT row_number() OVER (PARTITION BY season ORDER BY coalesce(econ, 0.0), player, match_id) AS pos,
       season, player, ov, runs, wkts, dots, coalesce(econ, 0.0) AS econ, coalesce(sr, 0.0) AS sr,
       against, venue, match_date, match_id
FROM spells WHERE ov >= 2
"""

BEST_STRIKE_RATE_INNINGS_SQL = _SPELLS_SQL + """
SELECT row_number() OVER (PARTITION BY season ORDER BY sr, wkts DESC, player, match_id) AS pos,
       season, player, ov, runs, wkts, sr, against, venue, match_date, match_id
FROM spells WHERE sr > 0
"""
