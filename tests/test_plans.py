"""Physical plans of the reports and posting jobs stay on the JVM, never funnel
all rows through one task, and read only the columns they use."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tallybook import queries
from tallybook.operators.ranking import number_rows
from tallybook.plans import batting, bowling, innings, players

REPORTS = ["centuries", "most_fours_innings", "most_sixes_innings", "season_batting",
           "season_bowling", "most_runs_conceded", "fastest_fifties", "most_dot_balls",
           "season_batting_starred", "best_economy_innings", "best_strike_rate_innings"]
POSTING = ["parquet_feed_ingest", "avro_feed_ingest", "queue_message_legs", "voucher_posting",
           "message_dead_letters", "signed_account_totals"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def unranked(monkeypatch):
    """Replaces the ranking step with a constant so the plan shown is the
    report's own work up to ranking (ranking checkpoints its input)."""
    def no_rank(df, by, order, name="pos"):
        return df.withColumn(name, F.lit(0).cast("bigint"))

    for module in (batting, bowling, innings, players):
        if hasattr(module, "rank_within"):
            monkeypatch.setattr(module, "rank_within", no_rank)


@pytest.mark.parametrize("name", REPORTS + POSTING)
def test_no_python_and_no_single_partition(spark, sf001, unranked, name):
    plan = physical_plan(getattr(queries, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan
    assert "SinglePartition" not in plan


def test_reports_read_only_the_columns_they_use(spark, sf001, unranked):
    plan = physical_plan(queries.centuries(spark, sf001))
    assert "ReadSchema: struct<id:bigint,innings:bigint,overs:bigint,ballnumber:bigint," in plan
    for unused in ("fielders_involved", "player_out", "umpire1", "team1players"):
        assert unused not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = physical_plan(queries.phase_scoring(spark, sf001))
    assert "PushedFilters: [In(innings, [1,2])" in plan or "PushedFilters: [IsNotNull(innings), In(innings" in plan


def test_group_numbering_has_no_single_partition_step(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(100)], "g int, v int")
    plan = physical_plan(number_rows(df, ["g"], [F.col("v").desc()], "pos"))
    assert "SinglePartition" not in plan
    for marker in ("BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan
