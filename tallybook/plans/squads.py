"""Squads and expectations: who was picked and used, what an innings still has in it, and
how players did against what is usual at that stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.plans.balls import distinct_balls, extra_in, match_sheet


def quoted_names(text: Column | str) -> Column:
    """The names in a text such as ['A Bee', 'C Dee']: whatever stands between the first and
    second single quote, the third and fourth, and so on. A repeated name comes once."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("'([^']*)'"), 1))


def squad_usage(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per season, team and player: matches in the eleven, and in how many of them the player
    batted, bowled, did neither or won."""
    sides = [F.struct(F.col(team).alias("team"), quoted_names(f"{team}players").alias("players"))
             for team in ("team1", "team2")]
    picked = (matches.select("id", "season", "winningteam", F.inline(F.array(*sides)))
              .select("id", "season", "team", (F.col("winningteam") == F.col("team")).alias("won"),
                      F.explode("players").alias("player")).distinct())
    seen = [F.struct(F.col(name).alias("player"), F.lit(name != "bowler").alias("batted"))
            for name in ("batter", "non_striker", "bowler")]
    used = (deliveries.select("id", F.inline(F.array(*seen))).groupBy("id", "player")
            .agg(F.bool_or("batted").alias("batted"), F.bool_or(~F.col("batted")).alias("bowled")))
    batted, bowled = (F.coalesce(F.col(c), F.lit(False)) for c in ("batted", "bowled"))
    return (picked.join(used, ["id", "player"], "left").groupBy("season", "team", "player")
            .agg(F.count(F.lit(1)).alias("selected"), F.count_if(batted).alias("batted"),
                 F.count_if(bowled).alias("bowled"), F.count_if(~batted & ~bowled).alias("unused"),
                 F.count_if("won").alias("won")))


def runs_to_come(deliveries: DataFrame) -> DataFrame:
    """Average runs still to come in a first innings, by overs gone and wickets lost. Balls
    are totalled by over first, so the windows see a few rows per innings."""
    overs = (distinct_balls(deliveries.filter("innings = 1"), ["total_run", "iswicketdelivery"])
             .groupBy("id", "overs").agg(F.sum("total_run").alias("runs"),
                                         F.count_if(F.col("iswicketdelivery") == 1).alias("fell")))
    innings = Window.partitionBy("id").orderBy("overs")
    lost = F.sum("fell").over(innings.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.sum("runs").over(innings.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (overs.select("overs", F.coalesce(lost, F.lit(0)).alias("wickets"), ahead.alias("ahead"))
            .groupBy("overs", "wickets").agg(F.count(F.lit(1)).alias("innings_seen"),
                                             F.avg("ahead").alias("avg_runs_to_come")))


def runs_against_expectation(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Per season and player, runs scored and conceded beside the average of all balls bowled
    in the same over with as many wickets down. Players' balls are totalled by situation
    before the averages are joined."""
    balls = distinct_balls(deliveries, ["batter", "bowler", "extra_type", "batsman_run",
                                        "iswicketdelivery"])
    before = (Window.partitionBy("id", "innings").orderBy("overs", "ballnumber")
              .rowsBetween(Window.unboundedPreceding, -1))
    wickets = F.sum(F.when(F.col("iswicketdelivery") == 1, 1).otherwise(0)).over(before)
    situation = ["season", "overs", "wickets"]
    faced = (balls.withColumn("wickets", F.coalesce(wickets, F.lit(0))).filter(~extra_in(["wides"]))
             .join(match_sheet(matches, ["id", "season"]), "id"))
    parts = [F.struct(F.col(name).alias("player"), F.lit(name == "batter").alias("bats"))
             for name in ("batter", "bowler")]
    totals = (faced.select(*situation, "batsman_run", F.inline(F.array(*parts)))
              .groupBy(*situation, "player", "bats")
              .agg(F.count(F.lit(1)).alias("balls"), F.sum("batsman_run").alias("runs")))
    usual = faced.groupBy(*situation).agg(F.avg("batsman_run").alias("usual"))
    rows = totals.join(usual, situation).withColumn("expected", F.col("balls") * F.col("usual"))

    def total(value: str, bats: bool, none: float = 0) -> Column:
        return F.sum(F.when(F.col("bats") == bats, F.col(value)).otherwise(F.lit(none)))
    return rows.groupBy("season", "player").agg(
        total("balls", True).alias("balls_faced"), total("runs", True).alias("runs_scored"),
        total("expected", True, 0.0).alias("expected_scored"),
        total("balls", False).alias("balls_bowled"), total("runs", False).alias("runs_conceded"),
        total("expected", False, 0.0).alias("expected_conceded"))


# Reference SQL (DuckDB dialect).

SEASON_SQUAD_USAGE_SQL = """
WITH sides AS (
  SELECT id, season, winningteam, team1 AS team, team1players AS names FROM matches
  UNION ALL SELECT id, season, winningteam, team2, team2players FROM matches),
picked AS (
  SELECT DISTINCT id, season, team, winningteam = team AS won,
         unnest(regexp_extract_all(names, '''([^'']*)''', 1)) AS player FROM sides),
bat AS (SELECT DISTINCT id, batter AS player FROM deliveries
        UNION SELECT DISTINCT id, non_striker FROM deliveries),
bowl AS (SELECT DISTINCT id, bowler AS player FROM deliveries)
SELECT p.season, p.team, p.player, count(*) AS selected, count(b.id) AS batted, count(w.id) AS bowled,
       count(*) FILTER (WHERE b.id IS NULL AND w.id IS NULL) AS unused, count(*) FILTER (WHERE won) AS won
FROM picked p LEFT JOIN bat b USING (id, player) LEFT JOIN bowl w USING (id, player)
GROUP BY ALL
"""

FIRST_INNINGS_RUNS_TO_COME_SQL = """
WITH b AS (SELECT DISTINCT * FROM deliveries WHERE innings = 1),
states AS (SELECT DISTINCT id, overs FROM b),
s AS (SELECT s.id, s.overs, count(*) FILTER (WHERE b.overs < s.overs AND b.iswicketdelivery = 1) AS wickets,
             sum(b.total_run) FILTER (WHERE b.overs >= s.overs) AS ahead
      FROM states s JOIN b USING (id) GROUP BY ALL)
SELECT overs, wickets, count(*) AS innings_seen, avg(ahead) AS avg_runs_to_come FROM s GROUP BY ALL
"""

RUNS_AGAINST_EXPECTATION_SQL = """
WITH b AS (SELECT DISTINCT * FROM deliveries),
w AS (SELECT *, coalesce(sum(iswicketdelivery) OVER (PARTITION BY id, innings ORDER BY overs, ballnumber
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS wickets FROM b),
f AS (SELECT w.*, m.season, avg(batsman_run) OVER (PARTITION BY m.season, overs, wickets) AS usual
      FROM w JOIN matches m USING (id) WHERE coalesce(extra_type, '') <> 'wides'),
bat AS (SELECT season, batter AS player, count(*) AS n, sum(batsman_run) AS runs, sum(usual) AS usual FROM f GROUP BY ALL),
bowl AS (SELECT season, bowler AS player, count(*) AS n, sum(batsman_run) AS runs, sum(usual) AS usual FROM f GROUP BY ALL)
SELECT season, player, coalesce(bat.n, 0) AS balls_faced, coalesce(bat.runs, 0) AS runs_scored,
       coalesce(bat.usual, 0) AS expected_scored, coalesce(bowl.n, 0) AS balls_bowled,
       coalesce(bowl.runs, 0) AS runs_conceded, coalesce(bowl.usual, 0) AS expected_conceded
FROM bat FULL JOIN bowl USING (season, player)
"""
