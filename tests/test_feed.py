"""From fetch-log rows to ticks, rejects and run reports, on rows built here.

The fetch log below is made up for the tests: one ticker with two pages,
a retried page, a truncated body, a landed copy and a malformed tick.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import body, fetch_row, make_fetch_log, tick
from tickline.operators import feed, reports

# Page 0 holds 100 ticks (newest first), page 1 the two oldest.
PAGE0 = [tick(20000 + (i % 3) * 100, 100, "BU" if i % 2 else "SD", 0, 0, f"10:{59 - i % 60:02d}:00") for i in range(100)]
PAGE1 = [tick(20100, 200, "", 0, 0, "09:15:00"), tick(20000, 300, None, 0, 0, "09:15:00")]
BAD = dict(tick(20000, 100, "BU", 0, 0, "10:00:00"))
del BAD["v"]


@pytest.fixture()
def fetches(spark):
    rows = [
        fetch_row(1, "AAA", "probe", 0, 1, 200, body(102, PAGE0)),
        fetch_row(2, "AAA", "page", 0, 1, 429, '{"message": "slow down"}', error="HTTP 429"),
        fetch_row(3, "AAA", "page", 0, 2, 200, body(102, PAGE0)),
        fetch_row(4, "AAA", "page", 1, 1, 200, body(102, PAGE1)[:40]),
        fetch_row(5, "AAA", "page", 1, 2, 200, body(102, PAGE1)),
        fetch_row(5, "AAA", "page", 1, 2, 200, body(102, PAGE1)),
        fetch_row(6, "BBB", "probe", 0, 1, None, None, error="ReadTimeout"),
        fetch_row(7, "BBB", "probe", 0, 2, 503, "<html>503</html>"),
        fetch_row(8, "CCC", "probe", 0, 1, 200, body(0, [])),
        fetch_row(9, "DDD", "probe", 0, 1, 200, body(1, [BAD])),
        fetch_row(10, "DDD", "page", 0, 1, 200, body(1, [BAD])),
        fetch_row(11, "EEE", "probe", 0, 1, 200, body(200, [])),
        fetch_row(12, "EEE", "page", 0, 1, 200, json.dumps({"total": 200.5, "data": []})),
    ]
    return make_fetch_log(spark, rows)


def test_ticks_follow_page_order_and_skip_failed_attempts(fetches):
    ticks = feed.feed_ticks(fetches).orderBy("ticker", "feed_pos").collect()
    aaa = [r for r in ticks if r.ticker == "AAA"]
    assert [r.feed_pos for r in aaa] == list(range(102))
    assert aaa[100].a is None and aaa[101].a is None  # "" and null sides are both NULL
    assert aaa[101].v == 300
    assert {r.ticker for r in ticks} == {"AAA"}


def test_bad_input_is_quarantined_with_reason(fetches):
    bad = {(r.fetch_id, r.reason, r.element) for r in feed.bad_pages(fetches).collect()}
    assert (4, "invalid_body", None) in bad
    assert (10, "bad_tick", 0) in bad
    assert (12, "invalid_body", None) in bad
    assert not any(fid in (2, 6, 7) for fid, _, _ in bad)  # non-200 attempts are not quarantined


def test_odd_bodies_and_elements(spark):
    no_side = tick(20000, 100, "BU", 0, 0, "10:00:00")
    del no_side["a"]
    good = body(2, [tick(20000, 100, None, 0, 0, "10:00:01"), no_side])
    odd = [good, good + " \n", good + " x", good + "}", good + good, f"[{good}]", good.replace("2,", '"2",', 1), "", "null"]
    log = make_fetch_log(spark, [fetch_row(i, f"T{i}", "page", 0, 1, 200, text) for i, text in enumerate(odd)])
    assert {(r.ticker, r.feed_pos) for r in feed.feed_ticks(log).collect()} == {("T0", 0), ("T1", 0)}
    bad = {(r.fetch_id, r.reason, r.element) for r in feed.bad_pages(log).collect()}
    assert bad == {(0, "bad_tick", 1), (1, "bad_tick", 1)} | {(i, "invalid_body", None) for i in range(2, len(odd))}


def test_manifest_status_per_run_and_ticker(fetches):
    reqs = feed.requests(feed.attempt_log(fetches))
    manifest = {r.ticker: r for r in reports.snapshot_manifest(reqs, feed.feed_ticks(fetches)).collect()}
    assert manifest["AAA"].status == "complete" and manifest["AAA"].pages_planned == 2 and manifest["AAA"].n_rows == 102
    assert manifest["BBB"].status == "failed" and manifest["BBB"].total is None
    assert manifest["CCC"].status == "empty" and manifest["CCC"].pages_planned == 0
    assert manifest["DDD"].status == "complete" and manifest["DDD"].n_rows == 0
    # A total that is a multiple of 100 plans one extra (empty) page.
    assert manifest["EEE"].pages_planned == 3 and manifest["EEE"].status == "partial"


def test_error_counts_count_landed_copies_once(fetches):
    counts = {(r.stage): r for r in reports.fetch_error_counts(feed.requests(feed.attempt_log(fetches))).collect()}
    page = counts["page"]
    assert page.n_requests == 4  # AAA/0, AAA/1, DDD/0, EEE/0
    assert page.n_attempts == 6
    assert page.n_errors == 3  # 429, truncated body, non-integer total
    assert page.n_failed == 1
    probe = counts["probe"]
    assert (probe.n_requests, probe.n_attempts, probe.n_errors, probe.n_failed) == (5, 6, 2, 1)


def test_probe_totals_and_page_plan(spark, fetches):
    totals = feed.probe_totals(feed.attempt_log(fetches))
    by = {r.ticker: r for r in totals.collect()}
    assert by["BBB"].status == "failed" and by["BBB"].attempts == 2
    plan = feed.plan_pages(totals, "https://x.test/{ticker}?page={page}&size=100")
    pages = sorted((r.ticker, r.page, r.url) for r in plan.collect())
    assert [p for p in pages if p[0] == "EEE"] == [
        ("EEE", 0, "https://x.test/EEE?page=0&size=100"),
        ("EEE", 1, "https://x.test/EEE?page=1&size=100"),
        ("EEE", 2, "https://x.test/EEE?page=2&size=100"),
    ]
    assert not [p for p in pages if p[0] == "CCC"]


@pytest.mark.parametrize("total,expected", [(0, 0), (1, 1), (99, 1), (100, 2), (101, 2), (200, 3)])
def test_pages_planned(spark, total, expected):
    got = spark.range(1).select(feed.pages_planned(F.lit(total)).alias("n")).first().n
    assert got == expected


def test_latency_percentiles_nearest_rank(spark):
    import datetime as dt

    from tickline.operators.reports import fetch_latency_stats

    base = dt.datetime(2024, 3, 4, 3, 30, tzinfo=dt.timezone.utc)
    # Latencies 0.1 s .. 1.0 s for ten attempts of one run and stage (made up).
    rows = [
        (i, dt.datetime(2024, 3, 4, 10, 30), "probe", 200, base, base + dt.timedelta(milliseconds=100 * (i + 1)))
        for i in range(10)
    ]
    df = spark.createDataFrame(
        rows, "fetch_id BIGINT, snapshot_ts TIMESTAMP_NTZ, stage STRING, http_status INT, started_at TIMESTAMP, ended_at TIMESTAMP"
    )
    r = fetch_latency_stats(df).first()
    # Nearest rank: ceil(0.5 * 10) = 5, ceil(0.9 * 10) = 9, ceil(0.99 * 10) = 10.
    assert (r.n, r.p50, r.p90, r.p99, r.max) == (10, 0.5, 0.9, 1.0, 1.0)


def test_run_summary_batches_and_whole_run(spark, fetches):
    watchlist = spark.createDataFrame([(0, "AAA", 0), (1, "BBB", 0), (50, "CCC", 1)], "list_pos BIGINT, ticker STRING, batch_no INT")
    attempts = feed.attempt_log(fetches)
    manifest = reports.snapshot_manifest(feed.requests(attempts), feed.feed_ticks(fetches))
    rows = {r.batch_no: r for r in reports.run_summary(attempts, manifest, watchlist).collect()}
    assert set(rows) == {0, 1, None}
    # Batch 0 holds AAA (complete) and BBB (failed): partial.
    assert (rows[0].n_tickers, rows[0].n_attempts, rows[0].state) == (2, 7, "partial")
    assert (rows[1].n_tickers, rows[1].state) == (1, "complete")
    # The whole run also counts DDD and EEE, which are not on the watchlist.
    assert (rows[None].n_tickers, rows[None].n_attempts) == (5, 12)
    assert rows[None].seconds_ceil == 12 and rows[None].seconds > 11


def test_retries_copies_and_late_landings(spark, fetches):
    outcomes = {(r.ticker, r.stage, r.page): r for r in reports.retry_outcomes(feed.requests(feed.attempt_log(fetches))).collect()}
    aaa0 = outcomes[("AAA", "page", 0)]
    assert (aaa0.attempts, aaa0.first_status, aaa0.succeeded, aaa0.success_attempt) == (2, 429, True, 2)
    bbb = outcomes[("BBB", "probe", 0)]
    assert (bbb.attempts, bbb.first_status, bbb.succeeded, bbb.success_attempt) == (2, None, False, None)
    copies = [(r.fetch_id, r.copies, r.page) for r in reports.duplicate_landings(fetches).collect()]
    assert copies == [(5, 2, 1)]
    # Every attempt landed ten seconds after it ended: none is late by an hour.
    assert reports.late_landings(feed.attempt_log(fetches)).count() == 0
    assert reports.late_landings(feed.attempt_log(fetches), late_after_seconds=5).count() == 5
