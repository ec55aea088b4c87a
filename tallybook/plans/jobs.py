"""Multi-output jobs: the two leaderboard jobs, the ball-by-ball quality check
and the consolidated ledger build. Each writes its outputs and returns a small
result describing what it wrote."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.plans import batting, bowling, feeds, innings, ledger, vouchers
from tallybook.operators.shaping import typed_as
from tallybook.plans.balls import StoredBalls, store_balls
from tallybook.plans.landing import route_files
from tallybook.plans.legs import LEDGER_SCHEMA, read_ledger, store_legs
from tallybook.sources.arrivals import LandingFolder
from tallybook.sources.sinks import append_new, write_partitioned
from tallybook.sources.tables import SCHEMAS

Report = Callable[[DataFrame | StoredBalls, DataFrame], DataFrame]

# The first job: seven batting and bowling leaderboards, written as CSV.
BATTING_BOWLING_REPORTS: list[tuple[str, Report, str]] = [
    ("centuries", batting.centuries, "csv"),
    ("most_fours_innings", batting.most_fours_innings, "csv"),
    ("season_batting", batting.season_batting, "csv"),
    ("season_bowling", bowling.season_bowling, "csv"),
    ("most_runs_conceded", bowling.most_runs_conceded, "csv"),
    ("fastest_fifties", batting.fastest_fifties, "csv"),
    ("most_sixes_innings", batting.most_sixes_innings, "csv"),
]

# The second job: starred season batting as CSV and three spell reports as JSON lines.
SPELL_REPORTS: list[tuple[str, Report, str]] = [
    ("most_dot_balls", bowling.most_dot_balls, "json"),
    ("season_batting_starred", batting.season_batting_starred, "csv"),
    ("best_economy_innings", bowling.best_economy_innings, "json"),
    ("best_strike_rate_innings", bowling.best_strike_rate_innings, "json"),
]

# What several reports of a job start from.
SHARED_BASES: list[Report] = [batting.innings_scores, bowling.spells]

# What the reports read of a ball, besides its key.
REPORT_COLUMNS = ["batter", "bowler", "battingteam", "extra_type", "kind", "player_out", "batsman_run",
                  "total_run", "non_boundary", "iswicketdelivery"]
MANIFEST_SCHEMA = "report string, season string, row_count bigint"


def run_reports(deliveries: DataFrame, matches: DataFrame, out_dir: str,
                reports: list[tuple[str, Report, str]]) -> DataFrame:
    """Writes each report to `out_dir/<report>` partitioned by season (one file
    per season folder, overwriting earlier output) and returns the manifest:
    rows per (report, season).

    The inputs are cast to their declared types first and repeated balls are
    removed once for all reports. Each report is persisted while it is written
    and counted, so it is computed once. So are the SHARED_BASES that a report
    needs: Spark finds them in the plan of every report that starts from them.
    """
    spark = deliveries.sparkSession
    d = store_balls(typed_as(deliveries, SCHEMAS["deliveries"]), REPORT_COLUMNS)
    m = typed_as(matches, SCHEMAS["matches"])
    shared = [base(d, m).persist(StorageLevel.DISK_ONLY) for base in SHARED_BASES]
    manifests = []
    try:
        for name, report, fmt in reports:
            df = report(d, m).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                write_partitioned(df, f"{out_dir.rstrip('/')}/{name}", "season", fmt, order=["pos"])
                counts = (df.groupBy(F.col("season").cast("string").alias("season"))
                          .agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("report"), "season", "row_count").collect())
            finally:
                df.unpersist()
            manifests.extend(counts)
    finally:
        for frame in (*shared, d.rows):
            frame.unpersist()
    return spark.createDataFrame(manifests, MANIFEST_SCHEMA)


def quality_check_job(deliveries: DataFrame, matches: DataFrame, out_dir: str) -> DataFrame:
    """Writes validated balls (one per key) and the quarantine with reasons under
    `out_dir`, and returns the quarantine as written."""
    clean, quarantine = innings.quality_check(deliveries, matches)
    base = out_dir.rstrip("/")
    clean.write.mode("overwrite").parquet(f"{base}/validated_deliveries")
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    return deliveries.sparkSession.read.parquet(f"{base}/quarantine")


FEED_REJECT_SCHEMA = LEDGER_SCHEMA + ", raw_date string, reject_reason string"


def ingest_feed_job(feed: DataFrame, layout: feeds.FeedLayout, ledger_path: str,
                    rejects_path: str, as_of: dt.date = feeds.DEFAULT_AS_OF) -> int:
    """Posts a batch of landing-feed rows: appends accepted legs to the ledger and
    rejected legs, with the reason, to a CSV rejects folder with a header. Both
    appends skip rows already stored, so rerunning a file changes nothing.
    Returns the number of legs newly added to the ledger."""
    accepted, rejected = feeds.ingest_feed(feed, layout, as_of)
    added = store_legs(accepted, ledger_path)
    keyed = rejected.withColumn("reject_key", F.sha2(F.to_json(F.struct(*rejected.columns)), 256))
    append_new(keyed, rejects_path, "reject_key", FEED_REJECT_SCHEMA + ", reject_key string",
               fmt="csv")
    return added


def ingest_landing_folder(folder: LandingFolder, layout: feeds.FeedLayout, ledger_path: str,
                          rejects_path: str, as_of: dt.date = feeds.DEFAULT_AS_OF) -> int:
    """Posts all files that have arrived in a feed's landing folder and archives them. Returns
    the number of files. A run that was stopped is completed by the next one."""
    return folder.process(SCHEMAS[f"{layout.name}_feed"], layout.name, lambda rows: ingest_feed_job(
        rows, layout, ledger_path, rejects_path, as_of))


def post_vouchers_job(submitted: DataFrame, ledger_path: str, rejects_path: str) -> int:
    """Posts a batch of vouchers: appends their legs to the ledger and the lines that
    cannot be posted, with the reason, to a CSV folder. A batch that is posted again
    adds nothing. Returns the number of legs newly added."""
    legs, rejected = vouchers.post_vouchers(submitted)
    added = store_legs(legs, ledger_path)
    keyed = rejected.withColumn("reject_key", F.sha2(F.to_json(F.struct(*rejected.columns)), 256))
    schema = ", ".join(f"{name} {kind}" for name, kind in keyed.dtypes)
    append_new(keyed, rejects_path, "reject_key", schema, fmt="csv")
    return added


def ingest_routed_files(file_events: DataFrame, parquet_feed: DataFrame, avro_feed: DataFrame,
                        ledger_path: str, rejects_path: str, unsupported_path: str,
                        as_of: dt.date = feeds.DEFAULT_AS_OF) -> DataFrame:
    """Routes storage notifications and ingests the rows of every routed file.

    Each feed's rows are kept when their file_name is the decoded key of an
    event routed to that feed (a semi-join, so events never multiply rows);
    events for unsupported files are appended to `unsupported_path` instead of
    failing the run. Returns the per-route event counts.
    """
    routed = route_files(file_events).withColumn(
        "file_name", F.regexp_replace("uri", r"^s3://[^/]*/", ""))
    for layout, feed in ((feeds.PARQUET_FEED, parquet_feed), (feeds.AVRO_FEED, avro_feed)):
        keys = routed.filter(F.col("route") == layout.name).select("file_name").distinct()
        ingest_feed_job(feed.join(keys, "file_name", "left_semi"), layout, ledger_path,
                        f"{rejects_path.rstrip('/')}/{layout.name}", as_of)
    unsupported = routed.filter(F.col("route") == "unsupported").select(
        "event_id", "event_time", "uri")
    append_new(unsupported, unsupported_path, "event_id",
               "event_id bigint, event_time timestamp, uri string")
    return routed.groupBy("route").agg(F.count(F.lit(1)).alias("events"))


def ledger_build_job(parquet_feed: DataFrame, avro_feed: DataFrame, queue_messages: DataFrame,
                     vouchers: DataFrame, ledger_path: str,
                     as_of: dt.date = feeds.DEFAULT_AS_OF) -> DataFrame:
    """Appends every leg not yet stored to the ledger table at `ledger_path` and
    returns the stored ledger. Running it again with the same inputs adds nothing."""
    legs = ledger.build_ledger(parquet_feed, avro_feed, queue_messages, vouchers, as_of)
    store_legs(legs, ledger_path)
    return read_ledger(legs.sparkSession, ledger_path)


# Reference SQL (DuckDB dialect) for the job manifests: rows per report and season.

def _manifest_sql(reports: list[tuple[str, Report, str]]) -> str:
    import importlib

    parts = []
    for name, report, _ in reports:
        module = importlib.import_module(report.__module__)
        sql = getattr(module, f"{name.upper()}_SQL")
        parts.append(f"SELECT '{name}' AS report, CAST(season AS VARCHAR) AS season, "
                     f"count(*) AS row_count FROM ({sql}) GROUP BY season")
    return " UNION ALL ".join(parts)


BATTING_BOWLING_REPORTS_JOB_SQL = _manifest_sql(BATTING_BOWLING_REPORTS)
SPELL_REPORTS_JOB_SQL = _manifest_sql(SPELL_REPORTS)
