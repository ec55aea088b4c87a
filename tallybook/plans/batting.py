"""Batting leaderboards: centuries, innings scores, season tables and fastest fifties.

Each report keeps its own definition of balls faced, runs and boundaries,
because the leaderboards differ on them (see each function).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.columns import (count_when, decimal_rate, iso_date, opponent, rate,
                                         season_year, short_date_label)
from tallybook.operators.ranking import rank_within
from tallybook.plans.balls import (FACED_EXTRA_TYPES, distinct_balls, extra_in,
                                   match_sheet, not_wide)


def centuries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Batter innings of 100 or more raw runs, ranked per season by runs ascending.

    The qualifying total is the raw sum of batsman_run; the reported runs leave
    out wides, byes and leg byes. Balls faced are plain ('NA') balls only, and
    boundaries count only when they were not run (non_boundary = 0).
    """
    balls = distinct_balls(deliveries, ["id", "battingteam", "batter", "extra_type",
                                        "batsman_run", "non_boundary"])
    boundary = F.col("non_boundary") == 0
    per_innings = (
        balls.groupBy("id", "battingteam", "batter")
        .agg(F.sum("batsman_run").alias("raw_runs"),
             F.sum(F.when(extra_in(["wides", "byes", "legbyes"]), 0)
                   .otherwise(F.col("batsman_run"))).cast("bigint").alias("runs"),
             count_when(F.col("extra_type") == "NA").alias("bf"),
             count_when((F.col("batsman_run") == 4) & boundary).alias("fours"),
             count_when((F.col("batsman_run") == 6) & boundary).alias("sixes"))
        .filter(F.col("raw_runs") >= 100)
    )
    rows = (per_innings.join(match_sheet(matches), "id")
            .select(F.col("batter").alias("player"), "runs", "bf", "fours", "sixes",
                    F.when(F.col("battingteam") != F.col("team1"), F.col("team1"))
                    .otherwise(F.col("team2")).alias("against"),
                    "venue", F.col("date").alias("match_date"), "season",
                    F.col("id").alias("match_id"))
            .dropna())
    ranked = rank_within(rows, ["season"], [F.col("runs").asc(), F.col("player").asc(),
                                            F.col("match_id").asc()])
    return ranked.select("pos", "player", "runs", "bf", "fours", "sixes", "against",
                         "venue", "match_date", "season", "match_id")


def innings_scores(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every batter's score in every match (wides and unknown extras left out),
    unranked: the shared base of the most-fours and most-sixes reports."""
    balls = distinct_balls(deliveries, ["id", "battingteam", "batter", "extra_type",
                                        "batsman_run"]).filter(not_wide())
    per_match = (balls.groupBy("id", "batter", "battingteam")
                 .agg(F.sum("batsman_run").alias("runs"),
                      F.count(F.lit(1)).alias("bf"),
                      count_when(F.col("batsman_run") == 4).alias("fours"),
                      count_when(F.col("batsman_run") == 6).alias("sixes")))
    return (per_match.join(match_sheet(matches), "id")
            .select(F.col("batter").alias("player"), "runs", "bf",
                    rate("runs", "bf", 100).alias("sr"), "fours", "sixes",
                    opponent("battingteam", "team1", "team2").alias("against"),
                    "venue", F.col("date").alias("match_date"), "season",
                    F.col("id").alias("match_id")))


def _rank_scores(scores: DataFrame, by: str) -> DataFrame:
    ranked = rank_within(scores, ["season"], [F.col(by).desc(), F.col("player").asc(),
                                              F.col("match_id").asc()])
    return ranked.select("pos", "player", "runs", "bf", "sr", "fours", "sixes", "against",
                         "venue", "match_date", "season", "match_id")


def most_fours_innings(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Innings scores ranked per season by fours, most first."""
    return _rank_scores(innings_scores(deliveries, matches), "fours")


def most_sixes_innings(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Innings scores ranked per season by sixes, most first."""
    return _rank_scores(innings_scores(deliveries, matches), "sixes")


def batter_match_totals(deliveries: DataFrame) -> DataFrame:
    """Per batter and match, over all balls: innings batted, dismissals on
    strike, runs, balls faced (no wides), boundaries and milestone counts."""
    balls = distinct_balls(deliveries, ["id", "innings", "batter", "player_out",
                                        "extra_type", "batsman_run"])
    per_innings = (balls.groupBy("id", "batter", "innings")
                   .agg(count_when(F.col("player_out") == F.col("batter")).alias("outs"),
                        F.sum("batsman_run").alias("runs"),
                        count_when(extra_in(FACED_EXTRA_TYPES)).alias("bf"),
                        count_when(F.col("batsman_run") == 4).alias("fours"),
                        count_when(F.col("batsman_run") == 6).alias("sixes")))
    return (per_innings.groupBy("id", "batter")
            .agg(F.count(F.lit(1)).alias("inns"), F.sum("outs").alias("outs"),
                 F.sum("runs").alias("runs"), F.sum("bf").alias("bf"),
                 F.sum("fours").alias("fours"), F.sum("sixes").alias("sixes"))
            .withColumn("hundreds", F.floor(F.col("runs") / 100).cast("bigint"))
            .withColumn("fifties", F.floor(F.col("runs") / 50).cast("bigint")))


def season_batting_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Per batter and season: the season batting table before ranking.

    A century also counts as two fifties, and a batter never dismissed on
    strike has no average and is left out, as in the published tables.
    """
    per_match = batter_match_totals(deliveries).join(match_sheet(matches, ["id", "season"]), "id")
    season = (per_match.groupBy("batter", "season")
              .agg(F.count(F.lit(1)).alias("mat"), F.sum("inns").alias("inns"),
                   F.sum("outs").alias("outs"), F.sum("runs").alias("runs"),
                   F.max("runs").alias("hs"), F.sum("bf").alias("bf"),
                   F.sum("hundreds").alias("hundreds"), F.sum("fifties").alias("fifties"),
                   F.sum("fours").alias("fours"), F.sum("sixes").alias("sixes")))
    return (season
            .select(F.col("batter").alias("player"), "mat", "inns",
                    (F.col("inns") - F.col("outs")).alias("not_outs"), "runs", "hs",
                    rate("runs", "outs").alias("avg"), "bf",
                    decimal_rate("runs", "bf", 100).alias("sr"), "hundreds", "fifties",
                    "fours", "sixes", "season")
            .filter(F.col("avg").isNotNull() & F.col("sr").isNotNull()))


_SEASON_BATTING_COLUMNS = ["pos", "player", "mat", "inns", "not_outs", "runs", "hs", "avg",
                           "bf", "sr", "hundreds", "fifties", "fours", "sixes", "season"]


def season_batting(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Season batting table ranked per season by runs, most first."""
    ranked = rank_within(season_batting_totals(deliveries, matches), ["season"],
                         [F.col("runs").desc(), F.col("player").asc()])
    return ranked.select(*_SEASON_BATTING_COLUMNS)


def season_batting_starred(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """The season batting table with '*' after every high score."""
    return (season_batting(deliveries, matches)
            .withColumn("hs", F.concat(F.col("hs").cast("string"), F.lit("*")))
            .select(*_SEASON_BATTING_COLUMNS))


def fastest_fifties(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Balls each batter needed to reach 50 in a match, fewest first per season.

    Wides are not balls faced. Balls are numbered in innings, over and ball
    order; the fifty comes on the first ball where the running score reaches
    50, while runs and boundaries cover the whole match.
    """
    balls = distinct_balls(deliveries, ["id", "innings", "overs", "ballnumber", "batter",
                                        "battingteam", "extra_type", "batsman_run"]
                           ).filter(not_wide())
    order = [F.col("innings"), F.col("overs"), F.col("ballnumber")]
    w = Window.partitionBy("id", "batter").orderBy(*order)
    numbered = (balls.withColumn("n", F.row_number().over(w))
                .withColumn("score", F.sum("batsman_run").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    per_match = (numbered.groupBy("id", "batter", "battingteam")
                 .agg(F.min(F.when(F.col("score") >= 50, F.col("n"))).cast("bigint").alias("bf"),
                      F.sum("batsman_run").alias("runs"),
                      count_when(F.col("batsman_run") == 4).alias("fours"),
                      count_when(F.col("batsman_run") == 6).alias("sixes"))
                 .filter(F.col("bf").isNotNull()))
    rows = (per_match.join(match_sheet(matches), "id")
            .select(season_year("season").alias("season"), F.col("batter").alias("player"),
                    "runs", "bf", "fours", "sixes",
                    opponent("battingteam", "team1", "team2").alias("against"), "venue",
                    short_date_label(iso_date("date")).alias("match_date"),
                    F.col("id").alias("match_id")))
    ranked = rank_within(rows, ["season"], [F.col("bf").asc(), F.col("player").asc(),
                                            F.col("match_id").asc()])
    return ranked.select("pos", "season", "player", "runs", "bf", "fours", "sixes",
                         "against", "venue", "match_date", "match_id")


# Reference SQL (DuckDB dialect) stating each report over the raw tables; the
# tests compare the DataFrame plans above with it.

CENTURIES_SQL = """
WITH balls AS (SELECT DISTINCT * FROM deliveries),
agg AS (
  SELECT id, battingteam, batter,
         sum(CASE WHEN extra_type IN ('wides', 'byes', 'legbyes') THEN 0 ELSE batsman_run END) AS runs,
         count(*) FILTER (WHERE extra_type = 'NA') AS bf,
         count(*) FILTER (WHERE batsman_run = 4 AND non_boundary = 0) AS fours,
         count(*) FILTER (WHERE batsman_run = 6 AND non_boundary = 0) AS sixes
  FROM balls GROUP BY id, battingteam, batter HAVING sum(batsman_run) >= 100),
rows AS (
  SELECT a.batter AS player, a.runs, a.bf, a.fours, a.sixes,
         CASE WHEN a.battingteam <> m.team1 THEN m.team1 ELSE m.team2 END AS against,
         m.venue, m.date AS match_date, m.season, a.id AS match_id
  FROM agg a JOIN matches m ON a.id = m.id
  WHERE m.venue IS NOT NULL AND m.date IS NOT NULL AND m.season IS NOT NULL)
SELECT row_number() OVER (PARTITION BY season ORDER BY runs, player, match_id) AS pos, *
FROM rows
"""

_INNINGS_SCORES_SQL = """
WITH balls AS (SELECT DISTINCT * FROM deliveries),
agg AS (
  SELECT id, batter, battingteam, sum(batsman_run) AS runs, count(*) AS bf,
         count(*) FILTER (WHERE batsman_run = 4) AS fours,
         count(*) FILTER (WHERE batsman_run = 6) AS sixes
  FROM balls WHERE extra_type <> 'wides' GROUP BY id, batter, battingteam),
rows AS (
  SELECT a.batter AS player, a.runs, a.bf,
         ((200 * a.runs * 100 + a.bf) // (2 * a.bf)) / 100.0 AS sr, a.fours, a.sixes,
         CASE WHEN a.battingteam = m.team1 THEN m.team2 ELSE m.team1 END AS against,
         m.venue, m.date AS match_date, m.season, a.id AS match_id
  FROM agg a JOIN matches m ON a.id = m.id)
SELECT row_number() OVER (PARTITION BY season ORDER BY {order} DESC, player, match_id) AS pos,
       *
FROM rows
"""

MOST_FOURS_INNINGS_SQL = _INNINGS_SCORES_SQL.format(order="fours")
MOST_SIXES_INNINGS_SQL = _INNINGS_SCORES_SQL.format(order="sixes")

_SEASON_BATTING_SQL = """
WITH balls AS (SELECT DISTINCT * FROM deliveries),
pm AS (
  SELECT id, batter, count(DISTINCT innings) AS inns,
         count(*) FILTER (WHERE player_out = batter) AS outs, sum(batsman_run) AS runs,
         count(*) FILTER (WHERE extra_type IN ('noballs', 'NA', 'byes', 'legbyes', 'penalty')) AS bf,
         count(*) FILTER (WHERE batsman_run = 4) AS fours,
         count(*) FILTER (WHERE batsman_run = 6) AS sixes
  FROM balls GROUP BY id, batter),
ps AS (
  SELECT batter, season, count(*) AS mat, sum(inns) AS inns, sum(outs) AS outs,
         sum(runs) AS runs, max(runs) AS hs, sum(bf) AS bf, sum(runs // 100) AS hundreds,
         sum(runs // 50) AS fifties, sum(fours) AS fours, sum(sixes) AS sixes
  FROM pm JOIN matches m USING (id) GROUP BY batter, season),
rows AS (
  SELECT batter AS player, mat, inns, inns - outs AS not_outs, runs, {hs} AS hs,
         ((200 * runs + outs) // (2 * outs)) / 100.0 AS avg, bf,
         CAST(CAST((200 * runs * 100 + bf) // (2 * bf) AS DECIMAL(20, 0)) / 100 AS DECIMAL(10, 2)) AS sr,
         hundreds, fifties, fours, sixes, season
  FROM ps WHERE outs <> 0 AND bf <> 0)
SELECT row_number() OVER (PARTITION BY season ORDER BY runs DESC, player) AS pos, *
FROM rows
"""

SEASON_BATTING_SQL = _SEASON_BATTING_SQL.format(hs="hs")
SEASON_BATTING_STARRED_SQL = _SEASON_BATTING_SQL.format(hs="CAST(hs AS VARCHAR) || '*'")

FASTEST_FIFTIES_SQL = """
WITH balls AS (SELECT DISTINCT * FROM deliveries WHERE extra_type <> 'wides'),
numbered AS (
  SELECT *, row_number() OVER w AS n,
         sum(batsman_run) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score
  FROM balls WINDOW w AS (PARTITION BY id, batter ORDER BY innings, overs, ballnumber)),
agg AS (
  SELECT id, batter, battingteam, min(n) FILTER (WHERE score >= 50) AS bf,
         sum(batsman_run) AS runs, count(*) FILTER (WHERE batsman_run = 4) AS fours,
         count(*) FILTER (WHERE batsman_run = 6) AS sixes
  FROM numbered GROUP BY id, batter, battingteam),
rows AS (
  SELECT CASE m.season WHEN '2007/08' THEN 2008 WHEN '2009/10' THEN 2010
                       WHEN '2020/21' THEN 2020 ELSE TRY_CAST(m.season AS INTEGER) END AS season,
         a.batter AS player, a.runs, a.bf, a.fours, a.sixes,
         CASE WHEN a.battingteam = m.team1 THEN m.team2 ELSE m.team1 END AS against,
         m.venue, strftime(TRY_CAST(m.date AS DATE), '%d-%b-%y') AS match_date, a.id AS match_id
  FROM agg a JOIN matches m ON a.id = m.id WHERE a.bf IS NOT NULL)
SELECT row_number() OVER (PARTITION BY season ORDER BY bf, player, match_id) AS pos, *
FROM rows
"""
