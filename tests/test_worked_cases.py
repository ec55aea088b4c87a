"""Small hand-built cases whose expected values were worked out by hand.

All names, teams and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallybook.plans import accounts, batting, bowling, feeds, ledger, messages, vouchers
from tallybook.sources.tables import SCHEMAS

MATCH = (1, "Town", "2020-10-01", "2020/21", "1", "Red", "Blue", "Park", "Red", "bat", "N",
         "Red", "Runs", "10", "NA", "P", "[]", "[]", "U1", "U2")


def ball(over, no, extra, bat_run, total, wicket=False, innings=1, batter="P"):
    return (1, innings, over, no, batter, "X", "Q", extra, bat_run, total - bat_run, total, 0,
            1 if wicket else 0, batter if wicket else "NA", "bowled" if wicket else "NA", "NA",
            "Red")


@pytest.fixture(scope="module")
def matches(spark):
    return spark.createDataFrame([MATCH], SCHEMAS["matches"])


@pytest.fixture(scope="module")
def case_a(spark):
    rows = [ball(0, 1, "NA", 4, 4), ball(0, 2, "wides", 0, 1), ball(0, 3, "legbyes", 0, 1),
            ball(0, 4, "noballs", 6, 7), ball(0, 5, "NA", 0, 0), ball(0, 6, "penalty", 0, 5),
            ball(0, 7, "NA", 1, 1), ball(0, 8, "NA", 0, 0, wicket=True)]
    # The same ball delivered twice must count once.
    rows.append(rows[0])
    return spark.createDataFrame(rows, SCHEMAS["deliveries"])


def sixes_case(spark, with_wicket=True):
    rows = [ball(i // 6, i % 6 + 1, "NA", 6, 6) for i in range(17)]
    if with_wicket:
        rows.append(ball(2, 6, "NA", 0, 0, wicket=True))
    return spark.createDataFrame(rows, SCHEMAS["deliveries"])


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_case_a_innings_scores(case_a, matches):
    for report in (batting.most_fours_innings, batting.most_sixes_innings):
        r = one(report(case_a, matches))
        assert (r.runs, r.bf, r.sr, r.fours, r.sixes, r.against) == (11, 7, 157.14, 1, 1, "Blue")


def test_case_a_season_batting(case_a, matches):
    r = one(batting.season_batting(case_a, matches))
    assert (r.runs, r.bf, r.not_outs, r.avg) == (11, 7, 0, 11.0)
    assert one(batting.season_batting_starred(case_a, matches)).hs == "11*"


def test_case_a_bowling_definitions_differ(case_a, matches):
    r = one(bowling.season_bowling(case_a, matches))
    assert (r.runs, r.wickets, r.overs, r.econ) == (18, 1, 1, 18.0)
    r = one(bowling.most_runs_conceded(case_a, matches))
    assert (r.runs, r.wickets, r.sr, r.against) == (5, 1, 4, "Red")
    r = one(bowling.most_dot_balls(case_a, matches))
    assert (r.runs, r.ov, r.sr, r.dots, r.maid) == (18, 0.5, 5.0, 3, 0)
    assert one(bowling.best_strike_rate_innings(case_a, matches)).sr == 5.0


def test_case_a_has_no_milestone_rows(case_a, matches):
    assert batting.centuries(case_a, matches).count() == 0
    assert batting.fastest_fifties(case_a, matches).count() == 0
    assert bowling.best_economy_innings(case_a, matches).count() == 0


def test_case_b_milestones(spark, matches):
    d = sixes_case(spark)
    r = one(batting.centuries(d, matches))
    assert (r.runs, r.bf, r.sixes) == (102, 18, 17)
    r = one(batting.season_batting(d, matches))
    assert (r.hundreds, r.fifties, r.sr) == (1, 2, Decimal("566.67"))
    r = one(batting.fastest_fifties(d, matches))
    assert (r.bf, r.runs, r.sixes, r.season, r.match_date) == (9, 102, 17, 2020, "01-Oct-20")
    r = one(bowling.best_economy_innings(d, matches))
    assert (r.ov, r.econ, r.sr) == (3.0, 34.0, 18.0)


def test_case_b_without_the_wicket(spark, matches):
    d = sixes_case(spark, with_wicket=False)
    assert batting.season_batting(d, matches).count() == 0
    assert batting.season_batting_starred(d, matches).count() == 0
    assert bowling.best_strike_rate_innings(d, matches).count() == 0
    r = one(bowling.most_dot_balls(d, matches))
    assert (r.ov, r.sr) == (2.5, 0.0)


def test_orphan_balls_drop_out(spark, matches):
    rows = [ball(i // 6, i % 6 + 1, "NA", 6, 6) for i in range(18)]
    orphan = [(99,) + r[1:] for r in rows]
    d = spark.createDataFrame(rows + orphan, SCHEMAS["deliveries"])
    assert one(batting.centuries(d, matches)).match_id == 1


AS_OF = dt.date(2020, 12, 31)


def parquet_feed(spark, dates):
    rows = [("f1.parquet", f"V{i}", d, Decimal("100.00"), Decimal("5.00"), Decimal("1.00"), f"P{i}")
            for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, SCHEMAS["parquet_feed"])


def test_feed_date_rules(spark):
    feed = parquet_feed(spark, ["31-Dec-20", "01-Jan-21", "05-Jan-98", "31-Feb-20", None, "31-DEC-20"])
    legs = feeds.feed_legs(feed, feeds.PARQUET_FEED, AS_OF)
    got = {(r.voucher_code, r.reject_reason) for r in legs.collect()}
    assert legs.count() == 18
    assert got == {("V0", None), ("V1", "future_date"), ("V2", "future_date"),
                   ("V3", "bad_date"), ("V4", "bad_date"), ("V5", "bad_date")}
    accepted = feeds.accepted_legs(feed, feeds.PARQUET_FEED, AS_OF).collect()
    assert sorted((r.acc_no, r.txn_amt) for r in accepted) == [
        ("A101", Decimal("100.00")), ("A102", Decimal("5.00")), ("A103", Decimal("1.00"))]
    assert feeds.rejected_legs(feed, feeds.PARQUET_FEED, AS_OF).count() == 15


def test_repeated_feed_rows_post_once(spark):
    feed = parquet_feed(spark, ["31-Dec-20"])
    accepted, _ = feeds.ingest_feed(feed.unionByName(feed), feeds.PARQUET_FEED, AS_OF)
    assert accepted.count() == 3


def test_avro_null_tax_keeps_the_leg(spark):
    row = ("f.avro", "77", "01-Jan-20", Decimal("100.00"), None, Decimal("1.00"))
    feed = spark.createDataFrame([row], SCHEMAS["avro_feed"])
    legs, _ = feeds.ingest_feed(feed, feeds.AVRO_FEED, AS_OF)
    got = sorted((r.voucher_code, r.acc_no, r.txn_amt) for r in legs.collect())
    assert got == [("DIS_77", "A101", Decimal("100.00")), ("DIS_77", "A104", None),
                   ("DIS_77", "A105", Decimal("1.00"))]


def message(i, body):
    return (f"m{i}", dt.datetime(2024, 1, 1, 0, i), body)


def test_message_validation(spark):
    good = ('{"tn_rf_id": "R%d", "Txn_no": "0123456789", "tn_dt": "2005-03-04 15:07 PM", '
            '"amt": %s, "gst": -1.5, "excise_duty": 0.01}')
    rows = [
        message(0, good % (0, "0")),
        message(1, good % (1, "-1")),
        message(2, '{"tn_rf_id": "", "Txn_no": "1", "tn_dt": "2005-03-04 15:07 PM", '
                   '"amt": 1, "gst": 1, "excise_duty": 1}'),
        message(3, '{"Txn_no": "1", "tn_dt": "2005-03-04 15:07 PM", "amt": 1, "gst": 1, '
                   '"excise_duty": 1}'),
        message(4, '{"tn_rf_id": "R4", "Txn_no": "1", "tn_dt": "2005-03-04 15:07 PM", '),
        message(5, good.replace("15:07", "25:07") % (5, "1")),
        message(6, good.replace('"amt": %s', '"amt": "%s"') % (6, "1")),
        message(7, good.replace("}", ', "remarks": null}') % (7, "1")),
    ]
    # Message 0 arrives twice; the copy must not post twice.
    rows.append(rows[0])
    df = spark.createDataFrame(rows, SCHEMAS["queue_messages"])
    legs, dead = messages.ingest_messages(df)
    reasons = {r.message_id: r.reject_reason for r in dead.collect()}
    assert reasons == {"m1": "negative_amount", "m2": "empty_field", "m3": "missing_field",
                       "m4": "bad_json", "m5": "bad_date", "m6": "bad_number",
                       "m7": "empty_field"}
    got = sorted((r.acc_no, r.txn_amt, r.voucher_code, r.txn_date) for r in legs.collect())
    assert got == [("A101", Decimal("0.00"), "0123456789", dt.date(2005, 3, 4)),
                   ("A103", Decimal("0.01"), "0123456789", dt.date(2005, 3, 4)),
                   ("A104", Decimal("-1.50"), "0123456789", dt.date(2005, 3, 4))]


def voucher(no, debits, credits, date="2020-01-01"):
    return (no, "made-up narration", date, debits, credits, dt.datetime(2024, 1, 1))


def test_voucher_posting_and_balances(spark):
    blank = {"accountNo": "", "amount": ""}
    rows = [
        voucher("J1", [{"accountNo": "C1", "amount": "100"}, blank, blank],
                [{"accountNo": "C2", "amount": "100.00"}, blank, blank]),
        voucher("J2", [{"accountNo": "C1", "amount": "1,250.00"}], None),
        voucher("J3", [{"accountNo": "", "amount": "5"}], [{"accountNo": "C2", "amount": "5"}],
                date="2020-02-30"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["vouchers"])
    legs, rejects = vouchers.post_vouchers(df)
    got = sorted((r.voucher_code, r.txn_type, r.acc_no, r.txn_amt) for r in legs.collect())
    assert got == [("J1", "C", "C2", Decimal("100.00")), ("J1", "D", "C1", Decimal("100.00"))]
    reasons = sorted((r.voucher_no, r.side, r.reject_reason) for r in rejects.collect())
    assert reasons == [("J2", "D", "bad_amount"), ("J3", "C", "bad_date"), ("J3", "D", "bad_date")]
    totals = {r.acc_no: r.net for r in ledger.signed_totals(legs).collect()}
    assert totals == {"C1": Decimal("100.00"), "C2": Decimal("-100.00")}
    balances = {r.acc_no: (r.row_no, r.balance) for r in ledger.balance_report(legs).collect()}
    assert balances == {"C1": (1, Decimal("100.00")), "C2": (2, Decimal("100.00"))}


def test_resubmitted_voucher_posts_once_but_alike_lines_stay(spark):
    line = {"accountNo": "C1", "amount": "10"}
    rows = [voucher("J1", [line, line], [{"accountNo": "C2", "amount": "20"}])] * 2
    legs, _ = vouchers.post_vouchers(spark.createDataFrame(rows, SCHEMAS["vouchers"]))
    assert legs.count() == 3


def test_account_requests(spark):
    master = spark.createDataFrame([("K1", "d1", "n1", "A"), ("K2", "d2", "n2", "E")],
                                   SCHEMAS["accounts"])
    t = dt.datetime(2024, 1, 1)
    reqs = spark.createDataFrame([
        (3, t, "update", "K9", None, " new", "i"),
        (4, t, "delete", "K8", None, None, None),
        (5, t, "put", "K1", "x", "y", "L"),
        (2, t, "delete", "K1", None, None, None),
        (6, t, "delete", "K2", None, None, None),
    ], SCHEMAS["account_requests"])
    got = sorted(tuple(r) for r in accounts.apply_requests(master, reqs).collect())
    assert got == [("K1", "x", "y", "L"), ("K9", None, " new", "i")]
    search = spark.createDataFrame([(1, t, "account", "K1"), (2, t, "account", "K1 ")],
                                   SCHEMAS["search_requests"])
    found = {r.request_id: r.found for r in accounts.lookup(master, search).collect()}
    assert found == {1: True, 2: False}
    hist = sorted((r.acc_no, r.valid_from_request, r.valid_to_request, r.is_current)
                  for r in accounts.history(master, reqs).collect())
    assert hist == [("K1", 0, 2, False), ("K1", 5, None, True), ("K2", 0, 6, False),
                    ("K9", 3, None, True)]
