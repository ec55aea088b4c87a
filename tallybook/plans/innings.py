"""Team innings analytics: totals, phases, partnerships, collapses, extras,
dismissals and data-quality checks on the ball-by-ball table.

Orderings inside an innings use (overs, ballnumber). Windows are partitioned
by match and innings, whose size cricket bounds, never by a team or season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.columns import count_when, opponent, sum_when
from tallybook.operators.ranking import rank_global
from tallybook.plans.balls import (BALL_KEY, DISMISSAL_KINDS, EXTRA_TYPES, by_match, distinct_balls,
                                   extra_in, match_sheet, phase)

_BALL_ORDER = ["overs", "ballnumber"]


def _legal_for_batting():
    """Balls that count toward an innings' legal balls: not wides or no-balls."""
    return ~extra_in(["wides", "noballs"])


def innings_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every team innings ranked across all matches by total, highest first."""
    balls = distinct_balls(deliveries, ["id", "innings", "battingteam", "extra_type",
                                        "total_run", "extras_run", "iswicketdelivery"])
    per_team = (balls.groupBy("id", "innings", "battingteam")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("total_run").alias("total"),
                     count_when(F.col("iswicketdelivery") == 1).alias("wickets"),
                     count_when(_legal_for_batting()).alias("legal_balls"),
                     F.sum("extras_run").alias("extras")))
    per_innings = (per_team.groupBy("id", "innings")
                   .agg(F.min_by("battingteam", F.struct(-F.col("n"), F.col("battingteam")))
                        .alias("batting_team"),
                        F.sum("total").alias("total"), F.sum("wickets").alias("wickets"),
                        F.sum("legal_balls").alias("legal_balls"),
                        F.sum("extras").alias("extras")))
    rows = per_innings.join(match_sheet(matches, ["id", "season", "venue"]), "id").select(
        F.col("id").alias("match_id"), "innings", "season", "venue", "batting_team",
        F.col("total").cast("bigint"), "wickets", "legal_balls", F.col("extras").cast("bigint"))
    ranked = rank_global(rows, [F.col("total").desc(), F.col("match_id").asc(),
                                F.col("innings").asc()], name="rank")
    return ranked.select("match_id", "innings", "season", "venue", "batting_team", "total",
                         "wickets", "legal_balls", "extras", "rank")


def _innings_runs(deliveries: DataFrame) -> DataFrame:
    balls = distinct_balls(deliveries, ["id", "innings", "total_run"])
    return balls.groupBy("id", "innings").agg(F.sum("total_run").alias("total"))


def venue_first_innings_scores(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Average, lowest and highest first-innings totals per venue and season.

    A chain of Spark SQL CTEs over the two DataFrames: distinct balls, first
    innings totals, then the per-venue figures.
    """
    return deliveries.sparkSession.sql("""
        WITH balls AS (
          SELECT DISTINCT id, innings, overs, ballnumber, total_run FROM {deliveries}),
        firsts AS (
          SELECT id, sum(total_run) AS total FROM balls WHERE innings = 1 GROUP BY id),
        placed AS (
          SELECT m.venue, m.season, f.total FROM firsts f JOIN {matches} m ON f.id = m.id)
        SELECT venue, season, count(*) AS innings_count, CAST(avg(total) AS DOUBLE) AS avg_total,
               CAST(min(total) AS BIGINT) AS min_total, CAST(max(total) AS BIGINT) AS max_total
        FROM placed GROUP BY venue, season""", deliveries=deliveries, matches=matches)


def approx_innings_score_quantiles(deliveries: DataFrame, matches: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Per season: innings count and approximate median and 90th-percentile totals
    of innings 1 and 2 (Greenwald-Khanna sketch, rank error about n / accuracy)."""
    totals = _innings_runs(deliveries).filter(F.col("innings").isin(1, 2))
    return (totals.join(match_sheet(matches, ["id", "season"]), "id")
            .groupBy("season")
            .agg(F.count(F.lit(1)).alias("innings_count"),
                 F.percentile_approx("total", 0.5, accuracy).cast("bigint").alias("p50"),
                 F.percentile_approx("total", 0.9, accuracy).cast("bigint").alias("p90")))


def phase_scoring(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs, wickets and run rate per batting team, season and innings phase."""
    balls = (distinct_balls(deliveries, ["id", "innings", "overs", "battingteam", "extra_type",
                                         "total_run", "iswicketdelivery"])
             .filter(F.col("innings").isin(1, 2)))
    per_match = (balls.groupBy("id", "battingteam", phase().alias("phase"))
                 .agg(F.sum("total_run").alias("runs"),
                      count_when(F.col("iswicketdelivery") == 1).alias("wickets"),
                      count_when(_legal_for_batting()).alias("legal_balls")))
    season = (per_match.join(match_sheet(matches, ["id", "season"]), "id")
              .groupBy("season", F.col("battingteam").alias("team"), "phase")
              .agg(F.sum("runs").cast("bigint").alias("runs"),
                   F.sum("wickets").cast("bigint").alias("wickets"),
                   F.sum("legal_balls").cast("bigint").alias("legal_balls")))
    return season.withColumn(
        "run_rate", F.when(F.col("legal_balls") > 0,
                           F.col("runs") / F.col("legal_balls") * 6).cast("double"))


def score_progression(deliveries: DataFrame) -> DataFrame:
    """Running team score and wickets after every ball of every innings."""
    balls = distinct_balls(deliveries, ["total_run", "iswicketdelivery"])
    w = Window.partitionBy("id", "innings").orderBy(*_BALL_ORDER)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return balls.select(
        *BALL_KEY, F.row_number().over(w).cast("bigint").alias("ball_seq"),
        F.sum("total_run").over(upto).cast("bigint").alias("score"),
        F.sum(F.when(F.col("iswicketdelivery") == 1, 1).otherwise(0)).over(upto)
        .cast("bigint").alias("wickets"))


def batting_partnerships(deliveries: DataFrame) -> DataFrame:
    """Runs and balls of every partnership; the wicket ball ends its partnership."""
    balls = distinct_balls(deliveries, ["batter", "non_striker", "total_run",
                                        "iswicketdelivery"])
    w = (Window.partitionBy("id", "innings").orderBy(*_BALL_ORDER)
         .rowsBetween(Window.unboundedPreceding, -1))
    numbered = balls.withColumn(
        "w", (F.coalesce(F.sum(F.when(F.col("iswicketdelivery") == 1, 1).otherwise(0)).over(w),
                         F.lit(0)) + 1).cast("bigint"))
    pos = F.struct("overs", "ballnumber")
    per = (numbered.groupBy("id", "innings", "w")
           .agg(F.min_by(F.struct("batter", "non_striker"), pos).alias("first"),
                F.max_by("iswicketdelivery", pos).alias("last_wicket"),
                F.sum("total_run").cast("bigint").alias("runs"),
                F.count(F.lit(1)).alias("balls")))
    return per.select(
        "id", "innings", "w",
        F.least("first.batter", "first.non_striker").alias("batter_a"),
        F.greatest("first.batter", "first.non_striker").alias("batter_b"),
        "runs", "balls", (F.col("last_wicket") == 1).alias("ended_by_wicket"))


def partnership_records(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """The highest partnership for each wicket number in each season.

    Ties go to fewer balls, then the earlier match id and innings. The record is
    picked with a max_by aggregate, combined map-side, so a season with many
    partnerships is never gathered in one task.
    """
    parts = batting_partnerships(deliveries).join(
        match_sheet(matches, ["id", "season"]), "id")
    best = F.max_by(F.struct("batter_a", "batter_b", "runs", "balls", "id", "innings"),
                    F.struct(F.col("runs"), -F.col("balls"), -F.col("id"), -F.col("innings")))
    return (parts.groupBy("season", F.col("w").alias("wicket")).agg(best.alias("b"))
            .select("season", "wicket", "b.batter_a", "b.batter_b", "b.runs", "b.balls",
                    F.col("b.id").alias("match_id"), "b.innings"))


def batting_collapses(deliveries: DataFrame, wickets: int = 5, max_runs: int = 30) -> DataFrame:
    """Innings where `wickets` wickets fell for at most `max_runs` runs: the first
    wicket number k starting such a run, and the runs from after wicket k-1 up
    to and including wicket k + wickets - 1."""
    balls = distinct_balls(deliveries, ["total_run", "iswicketdelivery"])
    upto = (Window.partitionBy("id", "innings").orderBy(*_BALL_ORDER)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = balls.withColumn("cum", F.sum("total_run").over(upto))
    wk = cum.filter(F.col("iswicketdelivery") == 1)
    wo = Window.partitionBy("id", "innings").orderBy(*_BALL_ORDER)
    spans = (wk.withColumn("k", F.row_number().over(wo).cast("bigint"))
             .withColumn("before", F.coalesce(F.lag("cum", 1).over(wo), F.lit(0)))
             .withColumn("end", F.lead("cum", wickets - 1).over(wo))
             .filter(F.col("end").isNotNull())
             .withColumn("runs_between", (F.col("end") - F.col("before")).cast("bigint"))
             .filter(F.col("runs_between") <= max_runs))
    return (spans.groupBy("id", "innings")
            .agg(F.min_by(F.struct("k", "runs_between"), "k").alias("f"))
            .select("id", "innings", F.col("f.k").alias("first_k"),
                    F.col("f.runs_between").alias("runs_between")))


# Extra types broken out in the extras report, in report column order.
EXTRA_COLUMNS = ["wides", "noballs", "byes", "legbyes", "penalty"]


def extras_conceded_by_team(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Extras each fielding side gave away per season, by kind."""
    balls = distinct_balls(deliveries, ["id", "battingteam", "extra_type", "extras_run"])
    per_match = (balls.groupBy("id", "battingteam")
                 .agg(*[sum_when(F.col("extra_type") == k, "extras_run").alias(k)
                        for k in EXTRA_COLUMNS],
                      F.count(F.lit(1)).alias("balls_bowled")))
    rows = (per_match.join(match_sheet(matches, ["id", "season", "team1", "team2"]), "id")
            .withColumn("team", opponent("battingteam", "team1", "team2")))
    out = (rows.groupBy("season", "team")
           .agg(*[F.sum(k).cast("bigint").alias(k) for k in EXTRA_COLUMNS],
                F.sum("balls_bowled").cast("bigint").alias("balls_bowled")))
    total = sum((F.col(k) for k in EXTRA_COLUMNS[1:]), F.col(EXTRA_COLUMNS[0]))
    return out.select("season", "team", *EXTRA_COLUMNS, total.cast("bigint").alias("total"),
                      "balls_bowled")


def dismissal_kinds_by_season(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Dismissals per season and kind, with each kind's share of the season."""
    wk = distinct_balls(deliveries, ["id", "kind", "iswicketdelivery"]).filter(
        F.col("iswicketdelivery") == 1)
    per_match = wk.groupBy("id", "kind").agg(F.count(F.lit(1)).alias("n"))
    season = (per_match.join(match_sheet(matches, ["id", "season"]), "id")
              .groupBy("season", "kind").agg(F.sum("n").cast("bigint").alias("dismissals")))
    share = F.col("dismissals") / F.sum("dismissals").over(Window.partitionBy("season"))
    return season.withColumn("share", share.cast("double"))


def fielding_dismissals(deliveries: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs credited to each fielder as recorded."""
    wk = (distinct_balls(deliveries, ["kind", "iswicketdelivery", "fielders_involved"])
          .filter((F.col("iswicketdelivery") == 1) & F.col("fielders_involved").isNotNull()
                  & (F.col("fielders_involved") != "NA")))
    kind = F.col("kind")
    out = (wk.groupBy(F.col("fielders_involved").alias("fielder"))
           .agg(count_when(kind == "caught").alias("catches"),
                count_when(kind == "stumped").alias("stumpings"),
                count_when(kind == "run out").alias("run_outs"),
                count_when(~F.coalesce(kind.isin("caught", "stumped", "run out"), F.lit(False)))
                .alias("other")))
    return out.withColumn("total", F.col("catches") + F.col("stumpings") + F.col("run_outs")
                          + F.col("other"))


def approx_distinct_players_per_season(deliveries: DataFrame, matches: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """Per season: HyperLogLog++ estimates of distinct batters, bowlers and fielders."""
    balls = distinct_balls(deliveries, ["id", "batter", "bowler", "fielders_involved"])
    fielder = F.when(F.col("fielders_involved") != "NA", F.col("fielders_involved"))
    return (balls.join(match_sheet(matches, ["id", "season"]), "id")
            .groupBy("season")
            .agg(F.approx_count_distinct("batter", rsd).alias("batters"),
                 F.approx_count_distinct("bowler", rsd).alias("bowlers"),
                 F.approx_count_distinct(fielder, rsd).alias("fielders")))


def quality_check(deliveries: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean balls, quarantine) for the ball-by-ball table.

    The quarantine has one row per (ball key, broken rule) with the number of
    rows sharing the key. Clean balls are one row per key for keys that break
    no rule other than arriving more than once.
    """
    # A repeated ball is an exact copy, so grouping on the whole row gives one
    # row per ball key with its number of copies, as a hash aggregate. Balls are
    # dealt out by match once, for the grouping and for the join.
    per_key = by_match(deliveries).groupBy(*deliveries.columns).agg(
        F.count(F.lit(1)).alias("occurrences"))
    ids = matches.select("id", F.lit(True).alias("has_match")).dropDuplicates(["id"])
    checked = per_key.join(ids, "id", "left")
    kind, extra = F.col("kind"), F.col("extra_type")
    rules = [
        ("repeated", F.col("occurrences") > 1),
        ("orphan_match", F.col("has_match").isNull()),
        ("null_extra_type", extra.isNull()),
        ("bad_code", (extra.isNotNull() & ~extra.isin(EXTRA_TYPES))
         | (kind.isNotNull() & ~kind.isin(DISMISSAL_KINDS))),
        ("run_mismatch", ~F.coalesce(F.col("total_run") == F.col("batsman_run")
                                     + F.col("extras_run"), F.lit(True))),
        ("wicket_mismatch", ~F.coalesce((F.col("iswicketdelivery") == 1) == (kind != "NA"),
                                        F.lit(True))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda r: r.isNotNull())
    tagged = checked.withColumn("reasons", reasons)
    quarantine = tagged.select(*BALL_KEY, F.explode("reasons").alias("reason"), "occurrences")
    clean = (tagged.filter(F.size(F.array_remove("reasons", "repeated")) == 0)
             .select(*deliveries.columns))
    return clean, quarantine


# Reference SQL (DuckDB dialect).

_BALLS = "WITH balls AS (SELECT DISTINCT * FROM deliveries)"

INNINGS_TOTALS_SQL = _BALLS + """
, pt AS (
  SELECT id, innings, battingteam, count(*) AS n, sum(total_run) AS total,
         count(*) FILTER (WHERE iswicketdelivery = 1) AS wickets,
         count(*) FILTER (WHERE extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) AS legal_balls,
         sum(extras_run) AS extras
  FROM balls GROUP BY ALL),
pi AS (
  SELECT id, innings, arg_min(battingteam, (-n, battingteam)) AS batting_team,
         CAST(sum(total) AS BIGINT) AS total, CAST(sum(wickets) AS BIGINT) AS wickets,
         CAST(sum(legal_balls) AS BIGINT) AS legal_balls, CAST(sum(extras) AS BIGINT) AS extras
  FROM pt GROUP BY id, innings)
SELECT pi.id AS match_id, innings, m.season, m.venue, batting_team, total, wickets, legal_balls,
       extras, row_number() OVER (ORDER BY total DESC, pi.id, innings) AS rank
FROM pi JOIN matches m ON pi.id = m.id
"""

VENUE_FIRST_INNINGS_SCORES_SQL = _BALLS + """
, t AS (SELECT id, sum(total_run) AS total FROM balls WHERE innings = 1 GROUP BY id)
SELECT venue, season, count(*) AS innings_count, avg(total) AS avg_total,
       CAST(min(total) AS BIGINT) AS min_total, CAST(max(total) AS BIGINT) AS max_total
FROM t JOIN matches USING (id) GROUP BY venue, season
"""

PHASE_SCORING_SQL = _BALLS + """
, b AS (
  SELECT *, CASE WHEN overs <= 5 THEN 'powerplay' WHEN overs <= 14 THEN 'middle' ELSE 'death' END AS phase
  FROM balls WHERE innings IN (1, 2)),
s AS (
  SELECT season, battingteam AS team, phase, CAST(sum(total_run) AS BIGINT) AS runs,
         count(*) FILTER (WHERE iswicketdelivery = 1) AS wickets,
         count(*) FILTER (WHERE extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) AS legal_balls
  FROM b JOIN matches USING (id) GROUP BY ALL)
SELECT *, CASE WHEN legal_balls > 0 THEN runs / legal_balls * 6 END AS run_rate FROM s
"""

SCORE_PROGRESSION_SQL = _BALLS + """
SELECT id, innings, overs, ballnumber,
       row_number() OVER w AS ball_seq,
       CAST(sum(total_run) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS score,
       CAST(sum(CASE WHEN iswicketdelivery = 1 THEN 1 ELSE 0 END)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS wickets
FROM balls WINDOW w AS (PARTITION BY id, innings ORDER BY overs, ballnumber)
"""

_PARTNERSHIPS_CTE = _BALLS + """
, n AS (
  SELECT *, 1 + coalesce(sum(CASE WHEN iswicketdelivery = 1 THEN 1 ELSE 0 END) OVER (
             PARTITION BY id, innings ORDER BY overs, ballnumber
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS w
  FROM balls),
p AS (
  SELECT id, innings, CAST(w AS BIGINT) AS w,
         arg_min(batter, (overs, ballnumber)) AS b1, arg_min(non_striker, (overs, ballnumber)) AS b2,
         arg_max(iswicketdelivery, (overs, ballnumber)) AS last_wicket,
         CAST(sum(total_run) AS BIGINT) AS runs, count(*) AS balls
  FROM n GROUP BY id, innings, w),
parts AS (
  SELECT id, innings, w, least(b1, b2) AS batter_a, greatest(b1, b2) AS batter_b, runs, balls,
         last_wicket = 1 AS ended_by_wicket
  FROM p)
"""

BATTING_PARTNERSHIPS_SQL = _PARTNERSHIPS_CTE + "SELECT * FROM parts"

PARTNERSHIP_RECORDS_BY_WICKET_SQL = _PARTNERSHIPS_CTE + """
, ranked AS (
  SELECT m.season, p.*, row_number() OVER (
           PARTITION BY m.season, p.w ORDER BY p.runs DESC, p.balls, p.id, p.innings) AS r
  FROM parts p JOIN matches m ON p.id = m.id)
SELECT season, w AS wicket, batter_a, batter_b, runs, balls, id AS match_id, innings
FROM ranked WHERE r = 1
"""

BATTING_COLLAPSES_SQL = _BALLS + """
, c AS (
  SELECT *, sum(total_run) OVER (PARTITION BY id, innings ORDER BY overs, ballnumber
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM balls),
w AS (
  SELECT id, innings, row_number() OVER o AS k, coalesce(lag(cum, 1) OVER o, 0) AS before,
         lead(cum, 4) OVER o AS fin
  FROM c WHERE iswicketdelivery = 1
  WINDOW o AS (PARTITION BY id, innings ORDER BY overs, ballnumber))
SELECT id, innings, CAST(min(k) AS BIGINT) AS first_k,
       CAST(arg_min(fin - before, k) AS BIGINT) AS runs_between
FROM w WHERE fin IS NOT NULL AND fin - before <= 30 GROUP BY id, innings
"""

EXTRAS_CONCEDED_BY_TEAM_SQL = _BALLS + """
, b AS (
  SELECT m.season, CASE WHEN b.battingteam = m.team1 THEN m.team2 ELSE m.team1 END AS team, b.*
  FROM balls b JOIN matches m ON b.id = m.id)
SELECT season, team,
  CAST(coalesce(sum(extras_run) FILTER (WHERE extra_type = 'wides'), 0) AS BIGINT) AS wides,
  CAST(coalesce(sum(extras_run) FILTER (WHERE extra_type = 'noballs'), 0) AS BIGINT) AS noballs,
  CAST(coalesce(sum(extras_run) FILTER (WHERE extra_type = 'byes'), 0) AS BIGINT) AS byes,
  CAST(coalesce(sum(extras_run) FILTER (WHERE extra_type = 'legbyes'), 0) AS BIGINT) AS legbyes,
  CAST(coalesce(sum(extras_run) FILTER (WHERE extra_type = 'penalty'), 0) AS BIGINT) AS penalty,
  CAST(coalesce(sum(extras_run) FILTER (WHERE extra_type IN ('wides', 'noballs', 'byes', 'legbyes', 'penalty')), 0) AS BIGINT) AS total,
  count(*) AS balls_bowled
FROM b GROUP BY season, team
"""

DISMISSAL_KINDS_BY_SEASON_SQL = _BALLS + """
, d AS (SELECT season, kind, count(*) AS dismissals
        FROM balls JOIN matches USING (id) WHERE iswicketdelivery = 1 GROUP BY ALL)
SELECT season, kind, dismissals,
       CAST(dismissals AS DOUBLE) / sum(dismissals) OVER (PARTITION BY season) AS share
FROM d
"""

FIELDING_DISMISSALS_SQL = _BALLS + """
SELECT fielders_involved AS fielder,
       count(*) FILTER (WHERE kind = 'caught') AS catches,
       count(*) FILTER (WHERE kind = 'stumped') AS stumpings,
       count(*) FILTER (WHERE kind = 'run out') AS run_outs,
       count(*) FILTER (WHERE kind IS NULL OR kind NOT IN ('caught', 'stumped', 'run out')) AS other,
       count(*) AS total
FROM balls
WHERE iswicketdelivery = 1 AND fielders_involved IS NOT NULL AND fielders_involved <> 'NA'
GROUP BY fielders_involved
"""

DELIVERIES_QUALITY_CHECK_SQL = """
WITH k AS (
  SELECT id, innings, overs, ballnumber, count(*) AS occurrences, any_value(extra_type) AS extra_type,
         any_value(kind) AS kind, any_value(total_run) AS total_run,
         any_value(batsman_run) AS batsman_run, any_value(extras_run) AS extras_run,
         any_value(iswicketdelivery) AS iswicketdelivery,
         count(*) FILTER (WHERE extra_type IS NULL) > 0 AS null_extra
  FROM deliveries GROUP BY id, innings, overs, ballnumber),
r AS (
  SELECT *, unnest([
    CASE WHEN occurrences > 1 THEN 'repeated' END,
    CASE WHEN id NOT IN (SELECT id FROM matches) THEN 'orphan_match' END,
    CASE WHEN null_extra THEN 'null_extra_type' END,
    CASE WHEN (extra_type IS NOT NULL AND extra_type NOT IN ('NA', 'wides', 'noballs', 'byes', 'legbyes', 'penalty'))
           OR (kind IS NOT NULL AND kind NOT IN ('NA', 'caught', 'bowled', 'lbw', 'run out', 'stumped',
                                                'caught and bowled', 'hit wicket', 'retired hurt'))
         THEN 'bad_code' END,
    CASE WHEN total_run <> batsman_run + extras_run THEN 'run_mismatch' END,
    CASE WHEN (iswicketdelivery = 1) <> (kind <> 'NA') THEN 'wicket_mismatch' END]) AS reason
  FROM k)
SELECT id, innings, overs, ballnumber, reason, occurrences FROM r WHERE reason IS NOT NULL
"""
