"""Match-sheet reports: the cleaned sheet, awards, standings, head-to-heads and venues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.columns import count_when, iso_date, season_year, short_date_label
from tallybook.operators.ranking import rank_within

# Points for a win and for a match without a result.
WIN_POINTS = 2
NO_RESULT_POINTS = 1
DECIDED = ["Runs", "Wickets"]


def match_sheet_clean(matches: DataFrame) -> DataFrame:
    """Typed match sheet: season year, parsed and printed dates, NA as NULL."""
    date = iso_date("date")
    return matches.select(
        "id", season_year("season").alias("season_year"), date.alias("match_date"),
        short_date_label(date).alias("date_label"), "team1", "team2", "venue",
        F.when(F.col("winningteam") != "NA", F.col("winningteam")).alias("winner"), "wonby",
        F.when(F.col("margin") != "NA", F.col("margin").try_cast("int")).alias("margin_num"),
        F.coalesce(F.col("method") == "D/L", F.lit(False)).alias("by_method"))


def player_of_match_awards(matches: DataFrame) -> DataFrame:
    """Player-of-the-match awards per player and season, most first.

    Written in Spark SQL over the DataFrame, which Spark binds as a relation
    for this query only (no session-wide view is registered).
    """
    return matches.sparkSession.sql("""
        WITH awards AS (
          SELECT season, player_of_match AS player, count(*) AS awards
          FROM {matches} WHERE player_of_match IS NOT NULL
          GROUP BY season, player_of_match)
        SELECT season, player, awards,
               CAST(row_number() OVER (PARTITION BY season ORDER BY awards DESC, player) AS BIGINT)
                 AS pos
        FROM awards""", matches=matches)


def team_season_standings(matches: DataFrame) -> DataFrame:
    """Points table per season from match results."""
    sides = matches.select("season", "winningteam",
                           F.explode(F.array("team1", "team2")).alias("team"))
    table = (sides.groupBy("season", "team")
             .agg(F.count(F.lit(1)).alias("played"),
                  count_when(F.col("winningteam") == F.col("team")).alias("won"),
                  count_when(F.col("winningteam") == "NA").alias("no_result"))
             .withColumn("lost", F.col("played") - F.col("won") - F.col("no_result"))
             .withColumn("points", F.col("won") * WIN_POINTS + F.col("no_result") * NO_RESULT_POINTS))
    ranked = rank_within(table, ["season"], [F.col("points").desc(), F.col("won").desc(),
                                             F.col("team").asc()])
    return ranked.select("season", "team", "played", "won", "lost", "no_result", "points", "pos")


def head_to_head_records(matches: DataFrame) -> DataFrame:
    """Results between every pair of teams that met, over all seasons (Spark SQL)."""
    return matches.sparkSession.sql("""
        WITH pairs AS (
          SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b,
                 winningteam, date
          FROM {matches})
        SELECT team_a, team_b, count(*) AS matches,
               count_if(winningteam = team_a) AS a_wins,
               count_if(winningteam = team_b) AS b_wins,
               count_if(winningteam = 'NA') AS no_result,
               min(date) AS first_date, max(date) AS last_date
        FROM pairs GROUP BY team_a, team_b""", matches=matches)


def toss_and_chase_by_venue(matches: DataFrame) -> DataFrame:
    """Per venue: how often the toss winner won, and the chasing side won, decided matches."""
    decided = F.col("wonby").isin(DECIDED)
    out = (matches.groupBy("venue")
           .agg(F.count(F.lit(1)).alias("matches"), count_when(decided).alias("decided"),
                count_when(decided & (F.col("tosswinner") == F.col("winningteam")))
                .alias("toss_wins"),
                count_when(F.col("wonby") == "Wickets").alias("chase_wins")))
    return (out
            .withColumn("toss_win_rate", F.when(F.col("decided") > 0,
                                                F.col("toss_wins") / F.col("decided")))
            .withColumn("chase_win_rate", F.when(F.col("decided") > 0,
                                                 F.col("chase_wins") / F.col("decided"))))


def loaded_match_sheet(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """All columns of the match sheet, with the balls and runs stored for each match. Repeated
    balls count, as this tells what was loaded."""
    loaded = balls.groupBy("id").agg(F.count(F.lit(1)).alias("balls"), F.sum("total_run").alias("runs"))
    return matches.join(loaded, "id", "left").select(
        *matches.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("balls", "runs")])


# Reference SQL (DuckDB dialect).

MATCH_SHEET_CLEAN_SQL = """
SELECT id,
       CASE season WHEN '2007/08' THEN 2008 WHEN '2009/10' THEN 2010 WHEN '2020/21' THEN 2020
                   ELSE TRY_CAST(season AS INTEGER) END AS season_year,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS match_date,
       strftime(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END,
                '%d-%b-%y') AS date_label,
       team1, team2, venue, CASE WHEN winningteam <> 'NA' THEN winningteam END AS winner, wonby,
       CASE WHEN margin <> 'NA' THEN TRY_CAST(margin AS INTEGER) END AS margin_num,
       coalesce(method = 'D/L', false) AS by_method
FROM matches
"""

PLAYER_OF_MATCH_AWARDS_SQL = """
SELECT season, player_of_match AS player, count(*) AS awards,
       row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, player_of_match) AS pos
FROM matches WHERE player_of_match IS NOT NULL GROUP BY season, player_of_match
"""

TEAM_SEASON_STANDINGS_SQL = """
WITH s AS (
  SELECT season, team, count(*) AS played, count(*) FILTER (WHERE winningteam = team) AS won,
         count(*) FILTER (WHERE winningteam = 'NA') AS no_result
  FROM (SELECT season, winningteam, team1 AS team FROM matches
        UNION ALL SELECT season, winningteam, team2 FROM matches) t
  GROUP BY season, team)
SELECT season, team, played, won, played - won - no_result AS lost, no_result,
       2 * won + no_result AS points,
       row_number() OVER (PARTITION BY season ORDER BY 2 * won + no_result DESC, won DESC, team) AS pos
FROM s
"""

HEAD_TO_HEAD_RECORDS_SQL = """
SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, count(*) AS matches,
       count(*) FILTER (WHERE winningteam = least(team1, team2)) AS a_wins,
       count(*) FILTER (WHERE winningteam = greatest(team1, team2)) AS b_wins,
       count(*) FILTER (WHERE winningteam = 'NA') AS no_result,
       min(date) AS first_date, max(date) AS last_date
FROM matches GROUP BY ALL
"""

TOSS_AND_CHASE_BY_VENUE_SQL = """
SELECT venue, count(*) AS matches, count(*) FILTER (WHERE wonby IN ('Runs', 'Wickets')) AS decided,
       count(*) FILTER (WHERE wonby IN ('Runs', 'Wickets') AND tosswinner = winningteam) AS toss_wins,
       count(*) FILTER (WHERE wonby = 'Wickets') AS chase_wins,
       CAST(count(*) FILTER (WHERE wonby IN ('Runs', 'Wickets') AND tosswinner = winningteam) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE wonby IN ('Runs', 'Wickets')), 0) AS toss_win_rate,
       CAST(count(*) FILTER (WHERE wonby = 'Wickets') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE wonby IN ('Runs', 'Wickets')), 0) AS chase_win_rate
FROM matches GROUP BY venue
"""

SCORECARD_CSV_LOAD_SQL = """
SELECT m.*, coalesce(b.balls, 0) AS balls, coalesce(b.runs, 0) AS runs
FROM matches m LEFT JOIN (
  SELECT id, count(*) AS balls, sum(total_run) AS runs FROM deliveries GROUP BY id) b USING (id)
"""
