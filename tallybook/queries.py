"""Named queries: each takes (spark, data_dir), reads the tables it needs from
`data_dir` (one `<table>.parquet` per table) and returns the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from tallybook.plans import (accounts, audits, batting, books, bowling, feeds, innings, jobs, landing,
                             ledger, match_sheet, messages, models, players, search, squads, vouchers)
from tallybook.plans.legs import read_ledger
from tallybook.session import run_dir
from tallybook.sources.sinks import VersionedTable
from tallybook.sources.tables import read_table

AS_OF = dt.date(2024, 12, 31)
REPORT_DATE = dt.date(2024, 12, 31)
MASTER_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _cricket(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "matches")


def centuries(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.centuries(*_cricket(spark, data_dir))


def most_fours_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.most_fours_innings(*_cricket(spark, data_dir))


def most_sixes_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.most_sixes_innings(*_cricket(spark, data_dir))


def season_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.season_batting(*_cricket(spark, data_dir))


def season_batting_starred(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.season_batting_starred(*_cricket(spark, data_dir))


def fastest_fifties(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.fastest_fifties(*_cricket(spark, data_dir))


def season_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    return bowling.season_bowling(*_cricket(spark, data_dir))


def most_runs_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    return bowling.most_runs_conceded(*_cricket(spark, data_dir))


def most_dot_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    return bowling.most_dot_balls(*_cricket(spark, data_dir))


def best_economy_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bowling.best_economy_innings(*_cricket(spark, data_dir))


def best_strike_rate_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bowling.best_strike_rate_innings(*_cricket(spark, data_dir))


# Ledger: posting from each source.

def parquet_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Posts the feed to the ledger in `out_dir` (a new folder unless given), rejects
    beside it, and returns the stored legs."""
    base = out_dir or run_dir(spark, "parquet_feed")
    jobs.ingest_feed_job(read_table(spark, data_dir, "parquet_feed"), feeds.PARQUET_FEED,
                         f"{base}/ledger", f"{base}/rejects", AS_OF)
    return read_ledger(spark, f"{base}/ledger")


def avro_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Posts the feed to the ledger in `out_dir` (a new folder unless given), rejects
    beside it, and returns the stored legs."""
    base = out_dir or run_dir(spark, "avro_feed")
    jobs.ingest_feed_job(read_table(spark, data_dir, "avro_feed"), feeds.AVRO_FEED,
                         f"{base}/ledger", f"{base}/rejects", AS_OF)
    return read_ledger(spark, f"{base}/ledger")


def parquet_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "parquet_feed")
    return feeds.rejected_legs(feed, feeds.PARQUET_FEED, AS_OF)


def avro_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "avro_feed")
    return feeds.rejected_legs(feed, feeds.AVRO_FEED, AS_OF)


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.file_reconciliation(read_table(spark, data_dir, "parquet_feed"),
                                     read_table(spark, data_dir, "avro_feed"), AS_OF)


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = messages.classify_messages(read_table(spark, data_dir, "queue_messages"))
    return messages.dead_letters(classified)


def queue_message_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = messages.classify_messages(read_table(spark, data_dir, "queue_messages"))
    return messages.message_legs(classified)


def voucher_posting(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts the vouchers to the ledger in `out_dir` (a new folder unless given),
    rejected lines beside it, and returns the stored legs."""
    base = out_dir or run_dir(spark, "vouchers")
    jobs.post_vouchers_job(read_table(spark, data_dir, "vouchers"), f"{base}/ledger",
                           f"{base}/rejects")
    return read_ledger(spark, f"{base}/ledger")


def voucher_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legs of all vouchers, computed and not stored."""
    return vouchers.voucher_legs(vouchers.voucher_lines(read_table(spark, data_dir, "vouchers")))


def voucher_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = vouchers.voucher_lines(read_table(spark, data_dir, "vouchers"))
    return vouchers.line_rejects(lines)


def voucher_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return vouchers.resubmissions(read_table(spark, data_dir, "vouchers"))


def consolidated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated ledger computed from the four sources (not stored)."""
    return ledger.build_ledger(read_table(spark, data_dir, "parquet_feed"),
                               read_table(spark, data_dir, "avro_feed"),
                               read_table(spark, data_dir, "queue_messages"),
                               read_table(spark, data_dir, "vouchers"), AS_OF)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    parts = [
        parquet_feed_rejects(spark, data_dir).select(F.lit("parquet").alias("source"),
                                                     "reject_reason"),
        avro_feed_rejects(spark, data_dir).select(F.lit("avro").alias("source"),
                                                  "reject_reason"),
        message_dead_letters(spark, data_dir).select(F.lit("queue").alias("source"),
                                                     "reject_reason"),
        voucher_line_rejects(spark, data_dir).select(F.lit("voucher").alias("source"),
                                                     "reject_reason"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return rows.groupBy("source", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))


# Ledger reports.

def ledger_source_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.source_conservation(read_table(spark, data_dir, "parquet_feed"),
                                      read_table(spark, data_dir, "avro_feed"),
                                      read_table(spark, data_dir, "queue_messages"),
                                      read_table(spark, data_dir, "vouchers"), AS_OF)


def account_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.balance_report(voucher_legs(spark, data_dir), REPORT_DATE)


def signed_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.signed_totals(consolidated_ledger(spark, data_dir))


def ledger_daily_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.daily_account_totals(consolidated_ledger(spark, data_dir))


def monthly_tax_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.monthly_tax(consolidated_ledger(spark, data_dir))


def unbalanced_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.unbalanced(voucher_legs(spark, data_dir))


def trial_balance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.trial_balance(consolidated_ledger(spark, data_dir),
                                read_table(spark, data_dir, "accounts"))


def ledger_orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.orphan_accounts(consolidated_ledger(spark, data_dir),
                                  read_table(spark, data_dir, "accounts"))


def repeated_source_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.repeated_references(consolidated_ledger(spark, data_dir))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.running_balance(voucher_legs(spark, data_dir))


def top_turnover_accounts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.top_turnover_monthly(consolidated_ledger(spark, data_dir))


def approx_distinct_accounts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.approx_distinct_per_month(consolidated_ledger(spark, data_dir))


def general_journal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the numbered journal to `out_dir` (a new folder unless given) and returns it."""
    return books.write_journal(consolidated_ledger(spark, data_dir), out_dir or run_dir(spark, "journal"))


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.monthly_statements(consolidated_ledger(spark, data_dir))


def year_end_close(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replaces the closing entries in `out_dir` (a new folder unless given) and returns them."""
    path = out_dir or run_dir(spark, "year_end_close")
    (books.closing_entries(consolidated_ledger(spark, data_dir), read_table(spark, data_dir, "accounts"))
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def open_item_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.open_items(voucher_legs(spark, data_dir), REPORT_DATE)


def possible_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.double_postings(voucher_legs(spark, data_dir))


def voucher_account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.voucher_accounts(*(read_table(spark, data_dir, name) for name in
                                     ("vouchers", "accounts", "account_requests")))


# Accounts and searches.

def account_master_maintenance(spark: SparkSession, data_dir: str, out_dir: str | None = None
                               ) -> DataFrame:
    """Writes the new account master as the next version under `out_dir` (a new folder
    unless given) and returns that version."""
    table = VersionedTable(spark, out_dir or run_dir(spark, "account_master"))
    version = (table.latest() or 0) + 1
    table.write(accounts.apply_requests(read_table(spark, data_dir, "accounts"),
                                        read_table(spark, data_dir, "account_requests")), version)
    return table.read(version)


def account_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that all requests together add, change or remove."""
    old = read_table(spark, data_dir, "accounts")
    return accounts.master_changes(
        old, accounts.apply_requests(old, read_table(spark, data_dir, "account_requests")))


def accounts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.master_as_of(read_table(spark, data_dir, "accounts"),
                                 read_table(spark, data_dir, "account_requests"), MASTER_AS_OF)


def accounts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.history(read_table(spark, data_dir, "accounts"),
                            read_table(spark, data_dir, "account_requests"))


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.lookup(read_table(spark, data_dir, "accounts"),
                           read_table(spark, data_dir, "search_requests"))


def voucher_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.voucher_search(consolidated_ledger(spark, data_dir),
                                 read_table(spark, data_dir, "search_requests"))


def voucher_search_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_payloads(voucher_search(spark, data_dir))


def search_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.hit_rate(read_table(spark, data_dir, "search_requests"),
                           read_table(spark, data_dir, "accounts"),
                           consolidated_ledger(spark, data_dir))


# Landing files.

def landing_file_router(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Posts every routed file to the ledger in `out_dir` (a new folder unless given),
    rejects and unsupported files beside it, and returns the routed events."""
    base = out_dir or run_dir(spark, "landing")
    events = read_table(spark, data_dir, "file_events")
    jobs.ingest_routed_files(events, read_table(spark, data_dir, "parquet_feed"),
                             read_table(spark, data_dir, "avro_feed"), f"{base}/ledger",
                             f"{base}/rejects", f"{base}/unsupported", AS_OF)
    return landing.route_files(events)


def file_arrival_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.daily_volume(read_table(spark, data_dir, "file_events"))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.landing_files(*(read_table(spark, data_dir, name) for name in
                                  ("file_events", "parquet_feed", "avro_feed")))


# Innings and player analytics.

def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.innings_totals(*_cricket(spark, data_dir))


def venue_first_innings_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.venue_first_innings_scores(*_cricket(spark, data_dir))


def approx_innings_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.approx_innings_score_quantiles(*_cricket(spark, data_dir))


def phase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.phase_scoring(*_cricket(spark, data_dir))


def score_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.score_progression(read_table(spark, data_dir, "deliveries"))


def batting_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.batting_partnerships(read_table(spark, data_dir, "deliveries"))


def partnership_records_by_wicket(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.partnership_records(*_cricket(spark, data_dir))


def batting_collapses(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.batting_collapses(read_table(spark, data_dir, "deliveries"))


def extras_conceded_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.extras_conceded_by_team(*_cricket(spark, data_dir))


def dismissal_kinds_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.dismissal_kinds_by_season(*_cricket(spark, data_dir))


def fielding_dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.fielding_dismissals(read_table(spark, data_dir, "deliveries"))


def approx_distinct_players_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.approx_distinct_players_per_season(*_cricket(spark, data_dir))


def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.batter_vs_bowler(read_table(spark, data_dir, "deliveries"))


def player_career_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.player_career_batting(*_cricket(spark, data_dir))


def player_career_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.player_career_bowling(*_cricket(spark, data_dir))


def batter_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.batter_rolling_form(*_cricket(spark, data_dir))


def career_run_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.career_run_milestones(*_cricket(spark, data_dir))


def season_award_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.season_award_leaders(*_cricket(spark, data_dir))


def bowler_phase_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.bowler_phase_economy(*_cricket(spark, data_dir))


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.hat_tricks(read_table(spark, data_dir, "deliveries"))


def season_squad_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries, matches = _cricket(spark, data_dir)
    return squads.squad_usage(matches, deliveries)


def first_innings_runs_to_come(spark: SparkSession, data_dir: str) -> DataFrame:
    return squads.runs_to_come(read_table(spark, data_dir, "deliveries"))


def runs_against_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    return squads.runs_against_expectation(*_cricket(spark, data_dir))


# Match sheet.

def match_sheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_sheet.match_sheet_clean(read_table(spark, data_dir, "matches"))


def player_of_match_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_sheet.player_of_match_awards(read_table(spark, data_dir, "matches"))


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_sheet.team_season_standings(read_table(spark, data_dir, "matches"))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_sheet.head_to_head_records(read_table(spark, data_dir, "matches"))


def toss_and_chase_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_sheet.toss_and_chase_by_venue(read_table(spark, data_dir, "matches"))


# Jobs that write their outputs under a fresh folder of the shared folder.

def batting_bowling_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "batting_bowling_reports")
    return jobs.run_reports(*_cricket(spark, data_dir), out, jobs.BATTING_BOWLING_REPORTS)


def spell_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "spell_reports")
    return jobs.run_reports(*_cricket(spark, data_dir), out, jobs.SPELL_REPORTS)


def deliveries_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quality_check_job(*_cricket(spark, data_dir), run_dir(spark, "quality_check"))


def ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ledger_build_job(read_table(spark, data_dir, "parquet_feed"),
                                 read_table(spark, data_dir, "avro_feed"),
                                 read_table(spark, data_dir, "queue_messages"),
                                 read_table(spark, data_dir, "vouchers"),
                                 run_dir(spark, "ledger") + "/ledger", AS_OF)


# Streams, run over the whole table with an availableNow trigger.

def queue_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the queue table into a fresh ledger and returns the stored legs."""
    from tallybook.plans.legs import read_ledger
    from tallybook.streaming import ledger_streams as ls
    from tallybook.streaming.sources import run_until_done, table_stream

    base = run_dir(spark, "queue_ingest")
    query = ls.start_queue_ingest(table_stream(spark, data_dir, "queue_messages"),
                                  f"{base}/ledger", f"{base}/dead_letters", f"{base}/checkpoint")
    run_until_done(query)
    return read_ledger(spark, f"{base}/ledger")


def streaming_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams all four sources and returns the latest published totals."""
    from tallybook.sources.sinks import VersionedTable
    from tallybook.streaming import ledger_streams as ls
    from tallybook.streaming.sources import run_until_done, table_stream

    base = run_dir(spark, "balances")
    totals = VersionedTable(spark, f"{base}/totals")
    query = ls.start_balances(*[table_stream(spark, data_dir, n) for n in
                                ("parquet_feed", "avro_feed", "queue_messages", "vouchers")],
                              f"{base}/ledger", totals, f"{base}/checkpoint", AS_OF)
    run_until_done(query)
    return totals.read(schema=ls.TOTALS_SCHEMA)


def message_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the queue table and returns the latest hourly counts."""
    from tallybook.sources.sinks import VersionedTable
    from tallybook.streaming import maintenance as mt
    from tallybook.streaming.sources import run_until_done, table_stream

    base = run_dir(spark, "hourly_counts")
    tables = []
    for name, start in (("arrivals", mt.start_arrival_counts), ("firsts", mt.start_first_counts)):
        tables.append(VersionedTable(spark, f"{base}/{name}"))
        run_until_done(start(table_stream(spark, data_dir, "queue_messages"), tables[-1],
                             f"{base}/{name}_checkpoint"))
    return mt.hourly_counts(*tables)


def account_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams account requests onto the master and returns the current master."""
    from tallybook.sources.sinks import VersionedTable
    from tallybook.streaming import maintenance as mt
    from tallybook.streaming.sources import run_until_done, table_stream

    base = run_dir(spark, "account_changes")
    state = VersionedTable(spark, f"{base}/state")
    query = mt.start_account_changes(table_stream(spark, data_dir, "account_requests"),
                                     read_table(spark, data_dir, "accounts"), state,
                                     f"{base}/checkpoint")
    run_until_done(query)
    return mt.current_master(state)


# Iterated and learned measures.

def account_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.link_components(voucher_legs(spark, data_dir))


def player_ratings_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.player_ratings(read_table(spark, data_dir, "deliveries"))


def bowler_matchup_ratings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.season_bowler_ratings(*_cricket(spark, data_dir))


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.chase_win_probability(*_cricket(spark, data_dir))
