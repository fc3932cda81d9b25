"""Approximate summaries of the trade history.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which are partially aggregated on
every executor, so a busy ticker or session never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.schema import TRADE_KEY

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.05


def approx_distinct_trades(ident_ticks: DataFrame) -> DataFrame:
    """Estimated distinct trades per session, without deduplicating: a
    HyperLogLog sketch over a 64-bit hash of the trade key."""
    key = F.xxhash64(*[F.col(c) for c in TRADE_KEY])
    return ident_ticks.groupBy("session_date").agg(
        F.approx_count_distinct(key, DISTINCT_RSD).cast("double").alias("n_trades_approx")
    )


def approx_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of trade volume per ticker."""
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = trades.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_trades"), q.alias("q"))
    return agg.select(
        "ticker",
        "n_trades",
        F.col("q")[0].cast("long").alias("q50"),
        F.col("q")[1].cast("long").alias("q90"),
        F.col("q")[2].cast("long").alias("q99"),
    )


def heavy_tickers(trades: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Tickers with at least ``share`` of a session's trades.

    Counts per (session, ticker) are partial aggregates, small enough to be
    exact. A session's total is a window over them: one row per ticker.
    """
    counts = trades.groupBy("session_date", "ticker").agg(F.count(F.lit(1)).alias("n"))
    summed = counts.where("session_date IS NOT NULL").withColumn("total", F.sum("n").over(Window.partitionBy("session_date")))
    return summed.where(F.col("n") >= F.lit(share) * F.col("total")).select(
        "session_date", "ticker", F.col("n").cast("double").alias("est_trades")
    )
