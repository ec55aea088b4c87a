"""Player analytics: head-to-heads, careers, form, milestones, phases and hat-tricks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.columns import count_when, rate
from tallybook.operators.ranking import number_rows, rank_global, running_total
from tallybook.plans.balls import (BOWLER_WICKET_KINDS, bowler_wicket, conceded_runs,
                                   distinct_balls, extra_in, legal_ball, match_sheet, phase)
from tallybook.plans.batting import batter_match_totals


def batter_vs_bowler(deliveries: DataFrame) -> DataFrame:
    """Every batter's record against every bowler they faced."""
    balls = distinct_balls(deliveries, ["batter", "bowler", "extra_type", "batsman_run",
                                        "total_run", "player_out", "kind"])
    faced = ~extra_in(["wides"])
    out = (balls.groupBy("batter", "bowler")
           .agg(count_when(faced).alias("balls"), F.sum("batsman_run").alias("runs"),
                count_when((F.col("player_out") == F.col("batter"))
                           & (F.col("kind") != "run out")).alias("dismissals"),
                count_when(faced & (F.col("total_run") == 0)).alias("dots"),
                count_when(F.col("batsman_run") == 4).alias("fours"),
                count_when(F.col("batsman_run") == 6).alias("sixes")))
    return out.withColumn("sr", rate("runs", "balls", 100))


def player_career_batting(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Career batting totals per batter, ranked by runs across all batters."""
    per_match = batter_match_totals(deliveries).join(
        match_sheet(matches, ["id"]).dropDuplicates(["id"]), "id", "left_semi")
    career = (per_match.groupBy(F.col("batter").alias("player"))
              .agg(F.count(F.lit(1)).alias("matches"), F.sum("inns").alias("innings"),
                   F.sum("runs").alias("runs"), F.sum("bf").alias("bf"),
                   F.sum("outs").alias("outs"), F.max("runs").alias("hs"),
                   F.sum("fours").alias("fours"), F.sum("sixes").alias("sixes"),
                   count_when(F.col("runs") >= 100).alias("hundreds"),
                   count_when((F.col("runs") >= 50) & (F.col("runs") < 100)).alias("fifties")))
    rows = career.select("player", "matches", F.col("innings").cast("bigint"),
                         F.col("runs").cast("bigint"), F.col("bf").cast("bigint"),
                         F.col("outs").cast("bigint"), F.col("hs").cast("bigint"),
                         rate("runs", "outs").alias("avg"), rate("runs", "bf", 100).alias("sr"),
                         F.col("fours").cast("bigint"), F.col("sixes").cast("bigint"),
                         "hundreds", "fifties")
    ranked = rank_global(rows, [F.col("runs").desc(), F.col("player").asc()], name="rank")
    return ranked.select("rank", "player", "matches", "innings", "runs", "bf", "outs", "hs",
                         "avg", "sr", "fours", "sixes", "hundreds", "fifties")


def _bowler_match_figures(deliveries: DataFrame) -> DataFrame:
    balls = distinct_balls(deliveries, ["id", "bowler", "extra_type", "kind", "total_run",
                                        "iswicketdelivery"])
    return (balls.groupBy("id", "bowler")
            .agg(count_when(legal_ball()).alias("balls"),
                 F.sum(conceded_runs()).cast("bigint").alias("runs"),
                 count_when(bowler_wicket()).alias("wickets")))


def player_career_bowling(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Career bowling totals per bowler with best match figures, ranked by wickets."""
    per_match = _bowler_match_figures(deliveries).join(
        match_sheet(matches, ["id"]).dropDuplicates(["id"]), "id", "left_semi")
    best = F.max_by(F.struct("wickets", "runs"), F.struct(F.col("wickets"), -F.col("runs")))
    career = (per_match.groupBy(F.col("bowler").alias("player"))
              .agg(F.count(F.lit(1)).alias("matches"), F.sum("balls").cast("bigint").alias("balls"),
                   F.sum("runs").cast("bigint").alias("runs"),
                   F.sum("wickets").cast("bigint").alias("wickets"), best.alias("best")))
    rows = career.select("player", "matches", "balls", "runs", "wickets",
                         rate("runs", "balls", 6).alias("econ"),
                         rate("runs", "wickets").alias("avg"),
                         F.col("best.wickets").alias("best_wickets"),
                         F.col("best.runs").alias("best_runs"))
    ranked = rank_global(rows, [F.col("wickets").desc(), F.col("runs").asc(),
                                F.col("player").asc()], name="rank")
    return ranked.select("rank", "player", "matches", "balls", "runs", "wickets", "econ", "avg",
                         "best_wickets", "best_runs")


def _batter_match_runs(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    balls = distinct_balls(deliveries, ["id", "batter", "batsman_run"])
    per_match = balls.groupBy("id", "batter").agg(F.sum("batsman_run").cast("bigint").alias("runs"))
    return per_match.join(match_sheet(matches, ["id", "date"]), "id")


def _career_sequence(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Per batter and match (date, then id order): match_seq and career runs so far.

    Numbering and running sums use range-partitioned blocks, so a batter with
    a very long career is not gathered in one task.
    """
    rows = _batter_match_runs(deliveries, matches)
    order = [F.col("date").asc(), F.col("id").asc()]
    seq = number_rows(rows, ["batter"], order, "match_seq")
    return running_total(seq, ["batter"], order, F.col("runs"), "cum")


def batter_rolling_form(deliveries: DataFrame, matches: DataFrame, window: int = 5) -> DataFrame:
    """Runs per match with the mean of the last `window` matches, in date order.

    The window sum is the career total now minus the total `window` matches
    earlier, found by joining on (batter, match_seq), a unique key.
    """
    rows = _career_sequence(deliveries, matches)
    earlier = rows.select("batter", (F.col("match_seq") + window).alias("match_seq"),
                          F.col("cum").alias("cum_before"))
    joined = rows.join(earlier, ["batter", "match_seq"], "left")
    used = F.least(F.col("match_seq"), F.lit(window))
    return joined.select(
        F.col("batter").alias("player"), F.col("id").alias("match_id"),
        F.col("date").alias("match_date"), "match_seq", "runs",
        ((F.col("cum") - F.coalesce("cum_before", F.lit(0))) / used).cast("double").alias("form5"),
        used.cast("bigint").alias("matches_in_window"))


def career_run_milestones(deliveries: DataFrame, matches: DataFrame,
                          step: int = 1000) -> DataFrame:
    """The match where each batter's career runs first reached each multiple of `step`."""
    cum = _career_sequence(deliveries, matches)
    lo = F.floor((F.col("cum") - F.col("runs")) / step) + 1
    hi = F.floor(F.col("cum") / step)
    reached = (cum.filter(hi >= lo)
               .withColumn("n", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))))
               .withColumn("milestone", F.col("n") * step))
    return reached.select(F.col("batter").alias("player"), F.col("milestone").cast("bigint"),
                          F.col("id").alias("match_id"), F.col("date").alias("match_date"),
                          "match_seq")


def season_award_leaders(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Per season: most runs and most bowler wickets, ties to the smaller name."""
    season = match_sheet(matches, ["id", "season"])
    bat = (distinct_balls(deliveries, ["id", "batter", "batsman_run"])
           .groupBy("id", "batter").agg(F.sum("batsman_run").alias("runs"))
           .join(season, "id").groupBy("season", "batter").agg(F.sum("runs").alias("runs"))
           .groupBy("season")
           .agg(F.min_by(F.struct("batter", "runs"), F.struct(-F.col("runs"), F.col("batter")))
                .alias("b")))
    bowl = (distinct_balls(deliveries, ["id", "bowler", "extra_type", "kind"])
            .filter(F.col("extra_type").isNotNull() & ~extra_in(["byes", "legbyes"]))
            .groupBy("id", "bowler")
            .agg(count_when(F.col("kind").isin(BOWLER_WICKET_KINDS)).alias("wickets"))
            .join(season, "id").groupBy("season", "bowler")
            .agg(F.sum("wickets").alias("wickets"))
            .groupBy("season")
            .agg(F.min_by(F.struct("bowler", "wickets"),
                          F.struct(-F.col("wickets"), F.col("bowler"))).alias("w")))
    return bat.join(bowl, "season", "full").select(
        "season", F.col("b.batter").alias("top_batter"), F.col("b.runs").cast("bigint").alias("runs"),
        F.col("w.bowler").alias("top_bowler"), F.col("w.wickets").cast("bigint").alias("wickets"))


def bowler_phase_economy(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Economy and wickets per bowler, season and innings phase."""
    balls = (distinct_balls(deliveries, ["id", "innings", "overs", "bowler", "extra_type",
                                         "kind", "total_run", "iswicketdelivery"])
             .filter(F.col("innings").isin(1, 2)))
    per_match = (balls.groupBy("id", "bowler", phase().alias("phase"))
                 .agg(count_when(legal_ball()).alias("balls"),
                      F.sum(conceded_runs()).alias("runs"),
                      count_when(bowler_wicket()).alias("wickets")))
    season = (per_match.join(match_sheet(matches, ["id", "season"]), "id")
              .groupBy("season", F.col("bowler").alias("player"), "phase")
              .agg(F.sum("balls").cast("bigint").alias("balls"),
                   F.sum("runs").cast("bigint").alias("runs"),
                   F.sum("wickets").cast("bigint").alias("wickets")))
    return season.withColumn("econ", rate("runs", "balls", 6))


def hat_tricks(deliveries: DataFrame) -> DataFrame:
    """Three consecutive balls of a bowler's own in one innings that all took a
    bowler's wicket; wides and no-balls without a wicket are not counted as balls."""
    balls = distinct_balls(deliveries, ["bowler", "extra_type", "kind", "iswicketdelivery"])
    listed = balls.filter(~(extra_in(["wides", "noballs"]) & (F.col("iswicketdelivery") != 1)))
    wk = (F.col("iswicketdelivery") == 1) & ~F.col("kind").isin("run out", "retired hurt")
    w = Window.partitionBy("id", "innings", "bowler").orderBy("overs", "ballnumber")
    flagged = listed.withColumn("wk", F.coalesce(wk, F.lit(False)))
    runs = (flagged.withColumn("p1", F.lag("wk", 1).over(w))
            .withColumn("p2", F.lag("wk", 2).over(w))
            .filter(F.col("wk") & F.col("p1") & F.col("p2")))
    return runs.select("id", "innings", "bowler", F.col("overs").alias("third_over"),
                       F.col("ballnumber").alias("third_ballnumber"))


# Reference SQL (DuckDB dialect).

_BALLS = "WITH balls AS (SELECT DISTINCT * FROM deliveries)"

BATTER_VS_BOWLER_SQL = _BALLS + """
, s AS (
  SELECT batter, bowler,
         count(*) FILTER (WHERE extra_type IS NULL OR extra_type <> 'wides') AS balls,
         CAST(sum(batsman_run) AS BIGINT) AS runs,
         count(*) FILTER (WHERE player_out = batter AND kind <> 'run out') AS dismissals,
         count(*) FILTER (WHERE (extra_type IS NULL OR extra_type <> 'wides') AND total_run = 0) AS dots,
         count(*) FILTER (WHERE batsman_run = 4) AS fours,
         count(*) FILTER (WHERE batsman_run = 6) AS sixes
  FROM balls GROUP BY batter, bowler)
SELECT *, CASE WHEN balls > 0 THEN ((200 * runs * 100 + balls) // (2 * balls)) / 100.0 END AS sr FROM s
"""

PLAYER_CAREER_BATTING_SQL = _BALLS + """
, pm AS (
  SELECT id, batter, count(DISTINCT innings) AS inns,
         count(*) FILTER (WHERE player_out = batter) AS outs, sum(batsman_run) AS runs,
         count(*) FILTER (WHERE extra_type IN ('noballs', 'NA', 'byes', 'legbyes', 'penalty')) AS bf,
         count(*) FILTER (WHERE batsman_run = 4) AS fours,
         count(*) FILTER (WHERE batsman_run = 6) AS sixes
  FROM balls WHERE id IN (SELECT id FROM matches) GROUP BY id, batter),
c AS (
  SELECT batter AS player, count(*) AS matches, CAST(sum(inns) AS BIGINT) AS innings,
         CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(bf) AS BIGINT) AS bf,
         CAST(sum(outs) AS BIGINT) AS outs, CAST(max(runs) AS BIGINT) AS hs,
         CAST(sum(fours) AS BIGINT) AS fours, CAST(sum(sixes) AS BIGINT) AS sixes,
         count(*) FILTER (WHERE runs >= 100) AS hundreds,
         count(*) FILTER (WHERE runs >= 50 AND runs < 100) AS fifties
  FROM pm GROUP BY batter)
SELECT row_number() OVER (ORDER BY runs DESC, player) AS rank, player, matches, innings, runs, bf,
       outs, hs,
       CASE WHEN outs > 0 THEN ((200 * runs + outs) // (2 * outs)) / 100.0 END AS avg,
       CASE WHEN bf > 0 THEN ((200 * runs * 100 + bf) // (2 * bf)) / 100.0 END AS sr,
       fours, sixes, hundreds, fifties
FROM c
"""

_BOWLING_BALLS = _BALLS + """
, pb AS (
  SELECT id, bowler, innings, overs,
         CASE WHEN extra_type IN ('byes', 'legbyes') THEN 0 ELSE total_run END AS runs,
         iswicketdelivery = 1 AND kind <> 'run out' AS wicket,
         extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs', 'penalty') AS legal
  FROM balls)
"""

PLAYER_CAREER_BOWLING_SQL = _BOWLING_BALLS + """
, pm AS (
  SELECT id, bowler, count(*) FILTER (WHERE legal) AS balls, sum(runs) AS runs,
         count(*) FILTER (WHERE wicket) AS wickets
  FROM pb WHERE id IN (SELECT id FROM matches) GROUP BY id, bowler),
c AS (
  SELECT bowler AS player, count(*) AS matches, CAST(sum(balls) AS BIGINT) AS balls,
         CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(wickets) AS BIGINT) AS wickets,
         arg_max(wickets, (wickets, -runs)) AS best_wickets,
         CAST(arg_max(runs, (wickets, -runs)) AS BIGINT) AS best_runs
  FROM pm GROUP BY bowler)
SELECT row_number() OVER (ORDER BY wickets DESC, runs, player) AS rank, player, matches, balls,
       runs, wickets,
       CASE WHEN balls > 0 THEN ((200 * runs * 6 + balls) // (2 * balls)) / 100.0 END AS econ,
       CASE WHEN wickets > 0 THEN ((200 * runs + wickets) // (2 * wickets)) / 100.0 END AS avg,
       best_wickets, best_runs
FROM c
"""

_MATCH_RUNS = _BALLS + """
, r AS (SELECT id, batter, CAST(sum(batsman_run) AS BIGINT) AS runs FROM balls GROUP BY id, batter),
rm AS (SELECT r.*, m.date FROM r JOIN matches m ON r.id = m.id)
"""

BATTER_ROLLING_FORM_SQL = _MATCH_RUNS + """
SELECT batter AS player, id AS match_id, date AS match_date, row_number() OVER w AS match_seq, runs,
       avg(runs) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form5,
       count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS matches_in_window
FROM rm WINDOW w AS (PARTITION BY batter ORDER BY date, id)
"""

CAREER_RUN_MILESTONES_SQL = _MATCH_RUNS + """
, c AS (
  SELECT *, row_number() OVER w AS match_seq,
         sum(runs) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM rm WINDOW w AS (PARTITION BY batter ORDER BY date, id)),
ms AS (SELECT *, unnest(range(CAST((cum - runs) // 1000 + 1 AS BIGINT), CAST(cum // 1000 + 1 AS BIGINT))) AS n FROM c)
SELECT batter AS player, CAST(n * 1000 AS BIGINT) AS milestone, id AS match_id, date AS match_date, match_seq
FROM ms
"""

SEASON_AWARD_LEADERS_SQL = _BALLS + """
, bat AS (
  SELECT season, batter, sum(batsman_run) AS runs FROM balls JOIN matches USING (id) GROUP BY ALL),
bowl AS (
  SELECT season, bowler,
         count(*) FILTER (WHERE kind IN ('caught', 'caught and bowled', 'stumped', 'bowled', 'lbw')) AS wickets
  FROM balls JOIN matches USING (id)
  WHERE extra_type IS NOT NULL AND extra_type NOT IN ('byes', 'legbyes') GROUP BY ALL),
tb AS (SELECT season, arg_min(batter, (-runs, batter)) AS top_batter,
              CAST(arg_min(runs, (-runs, batter)) AS BIGINT) AS runs FROM bat GROUP BY season),
tw AS (SELECT season, arg_min(bowler, (-wickets, bowler)) AS top_bowler,
              CAST(arg_min(wickets, (-wickets, bowler)) AS BIGINT) AS wickets FROM bowl GROUP BY season)
SELECT coalesce(tb.season, tw.season) AS season, top_batter, runs, top_bowler, wickets
FROM tb FULL JOIN tw ON tb.season = tw.season
"""

BOWLER_PHASE_ECONOMY_SQL = _BOWLING_BALLS + """
, s AS (
  SELECT season, bowler AS player,
         CASE WHEN overs <= 5 THEN 'powerplay' WHEN overs <= 14 THEN 'middle' ELSE 'death' END AS phase,
         count(*) FILTER (WHERE legal) AS balls, CAST(sum(runs) AS BIGINT) AS runs,
         count(*) FILTER (WHERE wicket) AS wickets
  FROM pb JOIN matches USING (id) WHERE innings IN (1, 2) GROUP BY ALL)
SELECT *, CASE WHEN balls > 0 THEN ((200 * runs * 6 + balls) // (2 * balls)) / 100.0 END AS econ FROM s
"""

HAT_TRICKS_SQL = _BALLS + """
, l AS (
  SELECT *, coalesce(iswicketdelivery = 1 AND kind NOT IN ('run out', 'retired hurt'), false) AS wk
  FROM balls WHERE NOT (coalesce(extra_type IN ('wides', 'noballs'), false) AND iswicketdelivery <> 1)),
f AS (
  SELECT *, lag(wk, 1) OVER w AS p1, lag(wk, 2) OVER w AS p2
  FROM l WINDOW w AS (PARTITION BY id, innings, bowler ORDER BY overs, ballnumber))
SELECT id, innings, bowler, overs AS third_over, ballnumber AS third_ballnumber
FROM f WHERE wk AND p1 AND p2
"""
