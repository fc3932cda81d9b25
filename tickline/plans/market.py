"""Market reports over the consolidated trade history (ingested runs and the
stored archive together)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import analytics, categories, panel
from tickline.operators.trades import consolidate
from tickline.plans import loaders
from tickline.sources.tables import category_bodies, ref_prices
from tickline.sources.watchlist import category_membership, latest_category_response

# Local time of the default as-of view.
DEFAULT_AS_OF = "2024-03-15 12:00:00"


def daily_ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_ohlcv(loaders.every_trade(spark, base_dir))


def daily_bar_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each daily bar, as it was known after each run."""
    return analytics.daily_bar_revisions(loaders.every_trade(spark, base_dir))


def minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.minute_bars(loaders.every_trade(spark, base_dir))


def session_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.session_vwap(loaders.every_trade(spark, base_dir))


def side_imbalance(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.side_imbalance(loaders.every_trade(spark, base_dir))


def auction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.auction_summary(loaders.every_trade(spark, base_dir))


def top_tickers_by_value(spark: SparkSession, base_dir: str, k: int = analytics.TOP_K) -> DataFrame:
    return analytics.top_tickers_by_value(daily_ohlcv(spark, base_dir), k)


def market_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.market_breadth(loaders.every_trade(spark, base_dir))


def intraday_volume_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.intraday_volume_profile(loaders.every_trade(spark, base_dir))


def trade_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.trade_size_histogram(loaders.every_trade(spark, base_dir))


def price_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.over_kept(loaders.every_trade(spark, base_dir), analytics.price_streaks)


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rolling_volatility(daily_ohlcv(spark, base_dir))


def trades_as_of(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Time travel: each ticker's feed as last stored at or before ``as_of``."""
    return analytics.trades_as_of(loaders.every_tick(spark, base_dir), as_of)


def category_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume and value per category and session, with the categories of the
    latest valid category response."""
    bodies = category_bodies(spark, base_dir)
    chosen = latest_category_response(bodies)
    members = category_membership(bodies).join(chosen, "response_id", "left_semi").select("name", "ticker").distinct()
    ohlcv = daily_ohlcv(spark, base_dir)
    joined = members.join(ohlcv, "ticker")
    return joined.groupBy("name", "session_date").agg(
        F.count_distinct("ticker").alias("n_tickers"),
        F.sum("volume").cast("long").alias("volume"),
        F.sum("value").cast("decimal(38,2)").alias("value"),
    )


def category_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each ticker was listed in each category."""
    return categories.category_history(category_bodies(spark, base_dir))


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each category's members moved against their reference prices, minute by minute."""
    history = category_history(spark, base_dir)
    return loaders.over_kept(loaders.every_trade(spark, base_dir), lambda trades: categories.category_index(trades, history))


def daily_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close and turnover of every ticker on every trading day, days without trades included.

    Trading days are those with reference prices; runs at weekends and on
    holidays belong to the session before.
    """
    calendar = ref_prices(spark, base_dir).select("session_date").distinct()
    trades = consolidate(loaders.every_tick(spark, base_dir), calendar)
    return panel.daily_panel(analytics.daily_ohlcv(trades), calendar)


def vwap_schedule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price of an order spread by the ticker's past volume profile, beside the market's average price."""
    return loaders.over_kept(loaders.every_trade(spark, base_dir), panel.schedule_backtest)
