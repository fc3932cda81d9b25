"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state,
used by the tests to check the Spark jobs. Each file computes one result
over the landed tables registered as views under their own names."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def with_views(name: str, **views: str) -> str:
    """The SQL of ``name`` with other SQL results bound as named views."""
    ctes = ", ".join(f"{view} AS ({sql})" for view, sql in views.items())
    body = load(name)
    return f"WITH {ctes} SELECT * FROM ({body})" if views else body


def feed_ticks() -> str:
    return load("ticks_from_fetch_log")


def all_ticks() -> str:
    return f"SELECT * FROM ({feed_ticks()}) UNION ALL SELECT * FROM ({load('archive_ticks')})"


def trade_history() -> str:
    return with_views("trade_history", all_ticks=all_ticks())


def feed_trade_history() -> str:
    return with_views("trade_history", all_ticks=feed_ticks())


def daily_bars() -> str:
    return with_views("daily_bars", trades=trade_history())


QUERIES = {
    "ingest_snapshot": feed_ticks,
    "read_snapshot_archive": lambda: load("archive_ticks"),
    "snapshot_manifest": lambda: with_views("run_manifest", ticks=feed_ticks()),
    "fetch_error_counts": lambda: load("fetch_error_counts"),
    "watchlist_from_text": lambda: load("clean_watchlist"),
    "consolidate_trades": trade_history,
    "daily_ohlcv": daily_bars,
    "find_feed_gaps": lambda: with_views("feed_gaps", ticks=all_ticks()),
    "stream_gap_alerts": lambda: with_views("feed_gaps", ticks=feed_ticks()),
    "check_side_volumes": lambda: with_views("side_volume_check", ticks=feed_ticks()),
    "check_tick_change": lambda: with_views("tick_change_check", ticks=feed_ticks()),
    "flag_large_trades": lambda: with_views("large_trade_check", ticks=feed_ticks()),
    "check_reference_change": lambda: with_views("reference_change_check", ticks=feed_ticks()),
    "stream_session_totals": lambda: with_views("session_totals", trades=feed_trade_history()),
    "session_vwap": lambda: with_views("session_vwap", trades=trade_history()),
    "minute_bars": lambda: with_views("minute_bars", trades=trade_history()),
    "stream_minute_bars": lambda: with_views("minute_bars", trades=feed_trade_history()),
    "stream_fetch_health": lambda: load("fetch_health"),
    "ingest_stream": feed_ticks,
    "fetch_latency_stats": lambda: load("fetch_latency"),
    "side_imbalance": lambda: with_views("side_imbalance", trades=trade_history()),
    "auction_summary": lambda: with_views("auction_summary", trades=trade_history()),
    "trade_size_histogram": lambda: with_views("trade_size_histogram", trades=trade_history()),
    "market_breadth": lambda: with_views("market_breadth", trades=trade_history()),
    "top_tickers_by_value": lambda: with_views("top_tickers", bars=daily_bars()),
    "paging_duplicates": lambda: with_views("paging_duplicates", ticks=feed_ticks()),
    "daily_panel": lambda: with_views("daily_panel", ticks=all_ticks()),
    "vwap_schedule_backtest": lambda: with_views("schedule_backtest", trades=trade_history()),
    "diff_snapshots": lambda: with_views("snapshot_diffs", all_ticks=all_ticks()),
    "assign_session_dates": lambda: with_views("session_dates", ticks=all_ticks()),
    "reconcile_reference_prices": lambda: with_views("implied_reference_prices", ticks=all_ticks()),
    "snapshot_inventory": lambda: with_views("snapshot_inventory", feed=feed_ticks(), archive=load("archive_ticks")),
    "new_trades_per_run": lambda: with_views("trades_by_run", ticks=all_ticks(), trades=trade_history()),
    "capture_latency": lambda: with_views("capture_latency", trades=feed_trade_history()),
    "intraday_volume_profile": lambda: with_views("volume_profile", trades=trade_history()),
    "rolling_volatility": lambda: with_views("volatility", bars=daily_bars()),
    "trades_as_of": lambda: with_views("feed_as_of", ticks=all_ticks()),
    "category_turnover": lambda: with_views("category_turnover", bars=daily_bars()),
    "watchlist_coverage": lambda: with_views(
        "watchlist_coverage", listed=load("clean_watchlist"), manifest=with_views("run_manifest", ticks=feed_ticks()), trades=trade_history()
    ),
    "consolidate_trades_feed_only": feed_trade_history,
}


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return {name: build() for name, build in QUERIES.items()}
