"""Closing sessions, compaction, revisions and change feeds on made-up trades, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from conftest import body, fetch_row, make_fetch_log
from tickline.operators import analytics, feed
from tickline.operators.closing import session_audit
from tickline.operators.trades import consolidate
from tickline.operators.reports import fetch_error_counts, retry_outcomes, snapshot_manifest
from tickline.schema import TICKS_SCHEMA
from tickline.sinks import closed_sessions
from test_streaming import as_set
from test_trades import S1, S2, S3, row, snapshots


def test_bar_revisions_equal_bars_of_what_was_known(spark):
    s1, s2, s3 = snapshots()
    early = [row(S3, 9, 19900, 700, "SD", 0, 700, "09:10:00")]  # an older trade that only the last run shows
    trades = consolidate(spark.createDataFrame(s1 + s2 + s3 + early, TICKS_SCHEMA))
    found = {r.known_from: r for r in analytics.daily_bar_revisions(trades).collect()}
    assert [found[s].revision for s in (S1, S2, S3)] == [1, 2, 3] and [found[s].n_new for s in (S1, S2, S3)] == [5, 1, 1]
    for known in (S1, S2, S3):
        bar = analytics.daily_ohlcv(trades.where(F.col("first_seen") <= F.lit(known))).first()
        assert {c: found[known][c] for c in bar.asDict()} == bar.asDict()
    assert (found[S2].open, found[S3].open) == (D(20000), D(19900))


def test_sessions_are_published_only_when_complete(spark, scratch):
    def attempts(total):
        page = body(total, [])
        rows = [fetch_row(i, t, "probe", 0, 1, 200, body(2, []) if t == "BBB" else page) for i, t in enumerate(("AAA", "BBB", "CCC"))]
        return feed.attempt_log(make_fetch_log(spark, rows + [fetch_row(9, "AAA", "probe", 0, 2, 500, body(99, [])), fetch_row(10, "DDD", "probe", 0, 1, 200, body(0, []))]))

    whole = [row(S1, 0, 20000, 200, "SD", 100, 200, "10:00:00"), row(S1, 1, 20000, 100, "BU", 100, 0, "09:30:00")]
    gap = [(S1, "BBB", *whole[0][2:])]  # its 100 bought shares are missing
    trades = consolidate(spark.createDataFrame(whole + gap, TICKS_SCHEMA))
    first = session_audit(trades, attempts(3))
    found = {r.ticker: (r.n_trades, r.feed_total, r.missing_bu, r.missing_sd, r.status) for r in first.collect()}
    assert found == {"AAA": (2, 3, D(0), D(0), "incomplete"), "BBB": (1, 2, D(100), D(0), "incomplete"), "CCC": (0, 3, None, None, "incomplete")}
    closed_sessions.store_closed(first, trades, scratch)
    assert closed_sessions.read_closed(spark, scratch).count() == 0
    assert closed_sessions.read_closed(spark, scratch, published=False).count() == 3

    second = session_audit(trades, attempts(2)).where("ticker = 'AAA'")
    assert second.first().status == "complete"
    closed_sessions.store_closed(second, trades, scratch)
    for _ in range(2):
        assert as_set(closed_sessions.read_closed(spark, scratch)) == as_set(trades.where("ticker = 'AAA'").select(*closed_sessions.OUTPUT_COLUMNS))
        assert {r.ticker for r in closed_sessions.read_closed(spark, scratch, published=False).collect()} == {"BBB"}
        closed_sessions.store_closed(second, trades, scratch)

    twice = consolidate(spark.createDataFrame([*whole, row(S1, 2, 20000, 100, "BU", 90, 0, "09:20:00")], TICKS_SCHEMA))
    assert session_audit(twice, attempts(2)).where("ticker = 'AAA'").first().status == "inconsistent"
