"""Learned and iterated cricket measures: opponent-adjusted player ratings and
the chasing side's win probability after each over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.columns import count_when, season_year
from tallybook.operators.iterative import additive_ratings, cut_lineage
from tallybook.plans.balls import distinct_balls, extra_in, match_sheet

# Balls in a full innings of this format; overs are 0-based.
INNINGS_BALLS = 120
DECIDED = ["Runs", "Wickets"]


def player_ratings(deliveries: DataFrame, ridge: float = 50.0) -> DataFrame:
    """Opponent-adjusted batting and bowling ratings, iterated to convergence.

    Every batter-bowler pairing contributes its runs per ball faced (wides are
    not balls faced), weighted by balls. The fit is runs per ball = overall mean
    + batter effect + bowler effect, so a batter's rating is credited more for
    runs against bowlers who concede little elsewhere, and a bowler's for
    economy against strong batters. Ratings are runs per 100 balls above the
    mean for batters and runs per 100 balls saved for bowlers; `ridge` shrinks
    players with few balls toward 0.
    """
    balls = distinct_balls(deliveries, ["batter", "bowler", "extra_type", "batsman_run"])
    faced = ~extra_in(["wides"])
    matchups = (balls.groupBy("batter", "bowler")
                .agg(count_when(faced).alias("balls"),
                     F.sum(F.when(faced, F.col("batsman_run")).otherwise(0)).alias("runs"))
                .filter(F.col("balls") > 0)
                .withColumn("rpb", F.col("runs") / F.col("balls")))
    matchups = cut_lineage(matchups)
    bat, bowl, iterations = additive_ratings(matchups, "batter", "bowler", "balls", "rpb",
                                             ridge=ridge)
    bat_balls = matchups.groupBy("batter").agg(F.sum("balls").alias("balls"))
    bowl_balls = matchups.groupBy("bowler").agg(F.sum("balls").alias("balls"))
    batters = bat.join(bat_balls, "batter").select(
        F.col("batter").alias("player"), F.lit("batter").alias("role"),
        (F.col("a") * 100).alias("rating"), F.col("balls").cast("bigint"))
    bowlers = bowl.join(bowl_balls, "bowler").select(
        F.col("bowler").alias("player"), F.lit("bowler").alias("role"),
        (-F.col("b") * 100).alias("rating"), F.col("balls").cast("bigint"))
    return batters.unionByName(bowlers).withColumn("iterations", F.lit(iterations).cast("int"))


def season_bowler_ratings(deliveries: DataFrame, matches: DataFrame, ridge: float = 60.0) -> DataFrame:
    """Runs an over that each bowler concedes to an average batter, fitted anew for every
    season, beside the rating of the season before.

    A player of one season is a player of their own and runs are taken relative to their
    season's mean, so the fits of all seasons advance together in one iteration.
    """
    balls = (distinct_balls(deliveries, ["batter", "bowler", "extra_type", "batsman_run"])
             .filter(~extra_in(["wides"])))
    matchups = (balls.groupBy("id", "batter", "bowler")
                .agg(F.count(F.lit(1)).alias("balls"), F.sum("batsman_run").alias("runs"))
                .join(match_sheet(matches, ["id", "season"]), "id")
                .groupBy("season", "batter", "bowler").agg(F.sum("balls").alias("balls"),
                                                           F.sum("runs").alias("runs")))
    matchups = cut_lineage(matchups)
    means = matchups.groupBy("season").agg((F.sum("runs") / F.sum("balls")).alias("mean"))
    centred = matchups.join(means, "season").select(
        F.struct("season", "batter").alias("batter"), F.struct("season", "bowler").alias("bowler"),
        "balls", (F.col("runs") / F.col("balls") - F.col("mean")).alias("above"))
    _, effects, _ = additive_ratings(centred, "batter", "bowler", "balls", "above", ridge=ridge,
                                     tolerance=1e-8)
    bowled = matchups.groupBy("season", "bowler").agg(F.sum("balls").alias("balls"))
    rated = (effects.select("bowler.season", "bowler.bowler", "b").join(bowled, ["season", "bowler"])
             .join(means, "season").withColumn("rating", 6 * (F.col("mean") + F.col("b"))))
    previous = F.lag("rating").over(Window.partitionBy("bowler").orderBy("season"))
    return rated.select("season", "bowler", "balls", "rating", previous.alias("previous_rating"))


def chase_states(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """The chasing side's state after each over of the second innings, with the
    match outcome: target, runs, wickets, balls left and required rate."""
    balls = distinct_balls(deliveries, ["id", "innings", "overs", "extra_type", "total_run",
                                        "iswicketdelivery"])
    target = (balls.filter(F.col("innings") == 1).groupBy("id")
              .agg((F.sum("total_run") + 1).alias("target")))
    per_over = (balls.filter(F.col("innings") == 2).groupBy("id", "overs")
                .agg(F.sum("total_run").alias("runs"),
                     count_when(F.col("iswicketdelivery") == 1).alias("wkts"),
                     count_when(~extra_in(["wides", "noballs"])).alias("legal")))
    upto = (Window.partitionBy("id").orderBy("overs")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    state = (per_over
             .withColumn("runs_so_far", F.sum("runs").over(upto))
             .withColumn("wickets", F.sum("wkts").over(upto))
             .withColumn("balls_used", F.sum("legal").over(upto)))
    sheet = match_sheet(matches, ["id", "season", "wonby"])
    out = (state.join(target, "id").join(sheet, "id")
           .filter(F.col("wonby").isin(DECIDED))
           .withColumn("season_year", season_year("season"))
           .withColumn("label", (F.col("wonby") == "Wickets").cast("double"))
           .withColumn("balls_left", F.greatest(F.lit(0), INNINGS_BALLS - F.col("balls_used")))
           .withColumn("runs_needed", F.col("target") - F.col("runs_so_far"))
           .withColumn("wickets_left", 10 - F.col("wickets"))
           .withColumn("required_rate", F.greatest(F.col("runs_needed"), F.lit(0))
                       / F.greatest(F.col("balls_left"), F.lit(1)) * 6)
           .withColumn("reached", (F.col("runs_needed") <= 0).cast("double")))
    return out.select(F.col("id").alias("match_id"), "overs", "season_year", "label", "target",
                      "runs_so_far", "wickets_left", "balls_left", "runs_needed",
                      "required_rate", "reached")


FEATURES = ["runs_needed", "balls_left", "wickets_left", "required_rate", "reached", "target"]


def chase_win_probability(deliveries: DataFrame, matches: DataFrame, train_before: int = 2022,
                          test_seasons: tuple[int, ...] = (2022, 2023)) -> DataFrame:
    """Probability that the chasing side wins, after each over of the second
    innings of the held-out seasons, from a logistic regression trained with
    Spark ML on decided matches of earlier seasons."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    states = chase_states(deliveries, matches)
    train = states.filter(F.col("season_year") < train_before)
    test = states.filter(F.col("season_year").isin(list(test_seasons)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("match_id", F.col("overs").cast("bigint"),
                         vector_to_array("probability")[1].alias("p_chase_win"))
