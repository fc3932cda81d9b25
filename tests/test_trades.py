"""Trade identity, consolidation laws and feed checks on ticks built here
(all values made up for tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tickline.operators import analytics
from tickline.operators.trades import consolidate, session_dates
from tickline.schema import TICKS_SCHEMA

S1 = dt.datetime(2024, 3, 4, 10, 30)
S2 = dt.datetime(2024, 3, 4, 15, 12)
S3 = dt.datetime(2024, 3, 5, 0, 50)  # after midnight: still the 4 March session
D = Decimal


def row(snap, pos, p, v, a, ba, sa, t, cp=None, pcp=0):
    return (snap, "AAA", pos, D(p), v, D(cp if cp is not None else p - 20000), D(0), a, D(ba), D(sa), False, D(pcp), t)


def snapshots():
    # Newest first. S2 repeats S1's trades and adds two; S3 loses one trade.
    s1 = [
        row(S1, 0, 20100, 100, "BU", 400, 200, "10:05:00", pcp=100),
        row(S1, 1, 20000, 200, "SD", 300, 200, "10:01:00"),
        row(S1, 2, 20000, 300, "BU", 300, 0, "09:30:00"),
        row(S1, 3, 20000, 500, None, 0, 0, "09:15:00"),
        row(S1, 4, 20000, 500, None, 0, 0, "09:15:00"),
    ]
    s2 = [
        row(S2, 0, 20200, 100, "BU", 500, 200, "14:00:00", pcp=100),
        row(S2, 1, 20100, 100, "BU", 400, 200, "10:05:00", pcp=100),
        row(S2, 2, 20000, 200, "SD", 300, 200, "10:01:00"),
        row(S2, 3, 20000, 300, "BU", 300, 0, "09:30:00"),
        row(S2, 4, 20000, 500, None, 0, 0, "09:15:00"),
        row(S2, 5, 20000, 500, None, 0, 0, "09:15:00"),
    ]
    s3 = [
        row(S3, 0, 20200, 100, "BU", 500, 200, "14:00:00", pcp=100),
        row(S3, 1, 20000, 200, "SD", 300, 200, "10:01:00"),
        row(S3, 2, 20000, 300, "BU", 300, 0, "09:30:00"),
        row(S3, 3, 20000, 500, None, 0, 0, "09:15:00"),
        row(S3, 4, 20000, 500, None, 0, 0, "09:15:00"),
    ]
    return s1, s2, s3


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_consolidation_laws(spark):
    s1, s2, s3 = snapshots()
    once = consolidate(spark.createDataFrame(s1 + s2 + s3, TICKS_SCHEMA))
    reordered = consolidate(spark.createDataFrame(s3 + s1 + s2 + s2, TICKS_SCHEMA))
    assert as_set(once) == as_set(reordered)
    rows = {(r.t, r.occ): r for r in once.collect()}
    assert len(rows) == 6  # two identical auction trades survive as occ 1 and 2
    assert rows[("09:15:00", 1)].n_snapshots == 3 and rows[("09:15:00", 2)].n_snapshots == 3
    lost = rows[("10:05:00", 1)]
    assert (lost.first_seen, lost.last_seen, lost.n_snapshots) == (S1, S2, 2)
    assert all(r.session_date == dt.date(2024, 3, 4) for r in rows.values())


def test_price_streaks_cover_every_trade(spark):
    s1, s2, s3 = snapshots()
    trades = consolidate(spark.createDataFrame(s1 + s2 + s3, TICKS_SCHEMA))
    streaks = sorted((r.first_seq, r.last_seq, r.p, r.n_trades) for r in analytics.price_streaks(trades).collect())
    assert streaks == [(1, 4, D("20000.00"), 4), (5, 5, D("20100.00"), 1), (6, 6, D("20200.00"), 1)]


def test_runs_on_days_without_trading_belong_to_the_session_before(spark):
    runs = [dt.datetime(2024, 3, d, h) for d, h in ((1, 15), (3, 15), (4, 0), (4, 15), (6, 10))]  # Friday, Sunday, its night, Monday, a holiday
    ticks = spark.createDataFrame([(r, *snapshots()[0][0][1:]) for r in runs] + [(dt.datetime(2024, 2, 1, 15), *snapshots()[0][0][1:])], TICKS_SCHEMA)
    calendar = spark.createDataFrame([(dt.date(2024, 3, d),) for d in (1, 4, 5, 7)], "session_date date")
    found = {r.snapshot_ts: r.session_date for r in session_dates(ticks, calendar).collect()}
    assert [found[r].day for r in runs] == [1, 1, 1, 4, 5] and found[dt.datetime(2024, 2, 1, 15)] is None
