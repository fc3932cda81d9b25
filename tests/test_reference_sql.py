"""The Spark jobs against the reference SQL, run in DuckDB over the same
tables (the smallest table set and the one with odd rows)."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from tickline.plans import feed_reports, history, ingest, market, watchlists
from tickline.plans.sql import reference_sql
from tickline.streaming import jobs as streams

JOBS = {
    "ingest_snapshot": ingest.ingest_snapshot,
    "read_snapshot_archive": history.read_snapshot_archive,
    "snapshot_manifest": feed_reports.snapshot_manifest,
    "fetch_error_counts": feed_reports.fetch_error_counts,
    "watchlist_from_text": watchlists.watchlist_from_text,
    "consolidate_trades": history.consolidate_trades,
    "daily_ohlcv": market.daily_ohlcv,
    "find_feed_gaps": history.find_feed_gaps,
    "check_side_volumes": history.check_side_volumes,
    "check_tick_change": history.check_tick_change,
    "flag_large_trades": history.flag_large_trades,
    "check_reference_change": history.check_reference_change,
    "session_vwap": market.session_vwap,
    "minute_bars": market.minute_bars,
    "fetch_latency_stats": feed_reports.fetch_latency_stats,
    "side_imbalance": market.side_imbalance,
    "auction_summary": market.auction_summary,
    "trade_size_histogram": market.trade_size_histogram,
    "market_breadth": market.market_breadth,
    "top_tickers_by_value": market.top_tickers_by_value,
    "paging_duplicates": history.paging_duplicates,
    "daily_panel": market.daily_panel,
    "vwap_schedule_backtest": market.vwap_schedule_backtest,
    "diff_snapshots": history.diff_snapshots,
    "assign_session_dates": history.assign_session_dates,
    "reconcile_reference_prices": history.reconcile_reference_prices,
    "snapshot_inventory": history.snapshot_inventory,
    "new_trades_per_run": history.new_trades_per_run,
    "capture_latency": history.capture_latency,
    "intraday_volume_profile": market.intraday_volume_profile,
    "rolling_volatility": market.rolling_volatility,
    "trades_as_of": market.trades_as_of,
    "category_turnover": market.category_turnover,
    "watchlist_coverage": feed_reports.watchlist_coverage,
    "consolidate_trades_feed_only": history.consolidate_trades_feed_only,
}
# Streams equal their batch SQL; run on the smallest table set only.
STREAMS = {
    "ingest_stream": streams.ingest_stream,
    "stream_gap_alerts": streams.stream_gap_alerts,
    "stream_session_totals": streams.stream_session_totals,
    "stream_minute_bars": streams.stream_minute_bars,
    "stream_fetch_health": streams.stream_fetch_health,
}
TABLES = ["page_fetches", "archive_lines", "watchlist_lines", "category_bodies", "ref_prices"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    return v


def _check(spark, data_dir, table_set, name, job):
    base = os.path.join(data_dir, table_set)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir.rstrip("/")), table_set)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    cur = con.execute(reference_sql()[name])
    cols = [c[0] for c in cur.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in job(spark, base).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, table_set, name):
    _check(spark, data_dir, table_set, name, JOBS[name])


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_reference_sql(spark, data_dir, name):
    _check(spark, data_dir, "sf0.001", name, STREAMS[name])
