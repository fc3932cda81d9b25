"""Market analytics over the consolidated trade history.

Every operator takes the trades of ``trades.consolidate`` (each trade once).
Open and close prices use aggregate functions (``min_by``/``max_by``) rather
than windows, so a busy ticker's session is reduced by partial aggregation
on every executor before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import event_ts
from tickline.operators.sequence import ordered_scan
from tickline.operators.trades import trade_order
from tickline.schema import TICK_COLUMNS

TOP_K = 10


def order_key() -> F.Column:
    """A struct that sorts a ticker's trades of a session in trade order."""
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(trade_order())])


def daily_ohlcv(trades: DataFrame) -> DataFrame:
    value = (F.col("p") * F.col("v")).cast("decimal(38,2)")
    return trades.groupBy("ticker", "session_date").agg(
        F.min_by("p", order_key()).alias("open"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.max_by("p", order_key()).alias("close"),
        F.sum("v").cast("long").alias("volume"),
        F.sum(value).cast("decimal(38,2)").alias("value"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def daily_bar_revisions(trades: DataFrame) -> DataFrame:
    """Every version of each daily bar, from the run that first showed its newest trades.

    Trades are first reduced to one row per revision, then accumulated in the
    order in which they became known. A running least (or greatest) pair of
    trade order and price gives the first (or last) price known by then.
    """
    value = (F.col("p") * F.col("v")).cast("decimal(38,2)")
    placed = F.struct(order_key().alias("place"), "p")
    fresh = trades.groupBy("ticker", "session_date", F.col("first_seen").alias("known_from")).agg(
        F.min(placed).alias("first"),
        F.max(placed).alias("last"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.sum("v").alias("volume"),
        F.sum(value).alias("value"),
        F.count(F.lit(1)).alias("n_new"),
    )
    revisions = Window.partitionBy("ticker", "session_date").orderBy("known_from")
    known = revisions.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fresh.select(
        "ticker",
        "session_date",
        "known_from",
        F.row_number().over(revisions).alias("revision"),
        F.min("first").over(known)["p"].alias("open"),
        F.max("high").over(known).alias("high"),
        F.min("low").over(known).alias("low"),
        F.max("last").over(known)["p"].alias("close"),
        F.sum("volume").over(known).cast("long").alias("volume"),
        F.sum("value").over(known).cast("decimal(38,2)").alias("value"),
        F.sum("n_new").over(known).alias("n_trades"),
        "n_new",
    )


def minute_bars(trades: DataFrame) -> DataFrame:
    bar_start = F.date_trunc("minute", event_ts("session_date", "t")).cast("timestamp_ntz")
    return (
        trades.withColumn("bar_start", bar_start)
        .where(F.col("bar_start").isNotNull())
        .groupBy("ticker", "bar_start")
        .agg(
            F.min_by("p", order_key()).alias("open"),
            F.max("p").alias("high"),
            F.min("p").alias("low"),
            F.max_by("p", order_key()).alias("close"),
            F.sum("v").cast("long").alias("volume"),
            F.count(F.lit(1)).alias("n_trades"),
        )
    )


def session_vwap(trades: DataFrame) -> DataFrame:
    pv = F.col("p").cast("double") * F.col("v")
    cont = F.col("a").isNotNull()
    return trades.groupBy("ticker", "session_date").agg(
        F.try_divide(F.sum(pv), F.sum("v")).alias("vwap"),
        F.try_divide(F.sum(F.when(cont, pv)), F.sum(F.when(cont, F.col("v")))).alias("vwap_continuous"),
        F.sum("v").cast("long").alias("volume"),
    )


def side_imbalance(trades: DataFrame) -> DataFrame:
    agg = trades.groupBy("ticker", "session_date").agg(
        F.coalesce(F.sum(F.when(F.col("a") == "BU", F.col("v"))), F.lit(0)).cast("long").alias("buy_volume"),
        F.coalesce(F.sum(F.when(F.col("a") == "SD", F.col("v"))), F.lit(0)).cast("long").alias("sell_volume"),
        F.coalesce(F.sum(F.when(F.col("a").isNull(), F.col("v"))), F.lit(0)).cast("long").alias("auction_volume"),
    )
    both = F.col("buy_volume") + F.col("sell_volume")
    return agg.withColumn(
        "imbalance", F.when(both != 0, (F.col("buy_volume") - F.col("sell_volume")).cast("double") / both)
    )


def auction_summary(trades: DataFrame) -> DataFrame:
    auction = F.when(F.col("t") <= "11:30:00", F.lit("open")).otherwise(F.lit("close"))
    return (
        trades.where(F.col("a").isNull())
        .withColumn("auction", auction)
        .groupBy("ticker", "session_date", "auction")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.sum("v").cast("long").alias("volume"),
            F.try_divide(F.sum(F.col("p").cast("double") * F.col("v")), F.sum("v")).alias("avg_price"),
        )
    )


def top_tickers_by_value(ohlcv: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k tickers with the greatest traded value per session (ties by ticker).

    The window is per session over one row per ticker, which is small.
    """
    w = Window.partitionBy("session_date").orderBy(F.col("value").desc(), F.col("ticker"))
    ranked = ohlcv.select("session_date", "ticker", "value").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("session_date", F.col("rank").cast("int"), "ticker", "value")


def market_breadth(trades: DataFrame) -> DataFrame:
    closing = trades.groupBy("ticker", "session_date").agg(F.max_by("cp", order_key()).alias("close_cp"))
    return closing.groupBy("session_date").agg(
        F.count_if(F.col("close_cp") > 0).alias("n_up"),
        F.count_if(F.col("close_cp") < 0).alias("n_down"),
        F.count_if(F.col("close_cp") == 0).alias("n_unchanged"),
    )


def quarter_hour(t: str = "t") -> F.Column:
    """A time of day cut to 15 minutes, as HH:mm."""
    minutes = F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 4, 2).cast("int")
    floored = (minutes / 15).cast("int") * 15
    return F.format_string("%02d:%02d", (floored / 60).cast("int"), floored % 60)


def intraday_volume_profile(trades: DataFrame) -> DataFrame:
    """Volume and share of a ticker's total volume per 15-minute bucket."""
    per_bucket = (
        trades.where(F.col("t").rlike(r"^[0-9]{2}:[0-9]{2}"))
        .withColumn("bucket", quarter_hour())
        .groupBy("ticker", "bucket")
        .agg(F.sum("v").cast("long").alias("volume"), F.count_distinct("session_date").alias("n_sessions"))
    )
    # One row per ticker and bucket: the per-ticker total is a small window.
    total = F.sum("volume").over(Window.partitionBy("ticker"))
    return per_bucket.select("ticker", "bucket", "volume", F.try_divide(F.col("volume"), total).alias("share"), "n_sessions")


def trade_size_histogram(trades: DataFrame) -> DataFrame:
    """Trades per power of ten of the volume, from the digit count (exact)."""
    size_class = (F.length(F.col("v").cast("string")) - 1).cast("int")
    return (
        trades.where(F.col("v") > 0)
        .withColumn("size_class", size_class)
        .groupBy("ticker", "size_class")
        .agg(F.count(F.lit(1)).alias("n_trades"), F.sum("v").cast("long").alias("volume"))
    )


def with_trade_seq(trades: DataFrame) -> DataFrame:
    """Number each ticker's trades of a session from 1 in trade order, plus
    the previous trade's price. Blocks are minutes of ``t``, so a busy
    ticker's session is spread over many tasks."""
    block = F.substring("t", 1, 5)
    return ordered_scan(
        trades, ["ticker", "session_date"], block, trade_order(), prev=["p"], row_number="seq", last_key=order_key()
    )


def price_streaks(trades: DataFrame) -> DataFrame:
    """Maximal runs of consecutive trades at the same price.

    A streak starts where the price differs from the previous trade's; the
    running count of starts numbers the streaks, and each streak is then one
    aggregate group.
    """
    keys = ["ticker", "session_date"]
    seq = with_trade_seq(trades)
    flagged = seq.withColumn(
        "is_start", F.when(F.col("prev_p").isNull() | (F.col("prev_p") != F.col("p")), F.lit(1)).otherwise(F.lit(0))
    )
    numbered = ordered_scan(flagged, keys, F.substring("t", 1, 5), [F.col("seq")], sums=["is_start"])
    streaks = numbered.groupBy(*keys, "cum_is_start").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.first("p").alias("p"),
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("v").cast("long").alias("volume"),
        F.min_by("t", "seq").alias("start_t"),
        F.max_by("t", "seq").alias("end_t"),
    )
    return streaks.select(
        *keys, F.col("first_seq").cast("long"), F.col("last_seq").cast("long"), "p",
        F.col("n_trades").cast("long"), "volume", "start_t", "end_t",
    )


def daily_returns(ohlcv: DataFrame) -> DataFrame:
    """Close-to-close return per ticker and session with a previous session.
    One row per ticker and session, so a per-ticker window stays small."""
    w = Window.partitionBy("ticker").orderBy("session_date")
    prev = F.lag("close").over(w)
    return ohlcv.select("ticker", "session_date", (F.try_divide(F.col("close").cast("double"), prev.cast("double")) - 1).alias("ret")).where(
        F.col("ret").isNotNull()
    )


def rolling_volatility(ohlcv: DataFrame, n: int = 5) -> DataFrame:
    rets = daily_returns(ohlcv)
    w = Window.partitionBy("ticker").orderBy("session_date").rowsBetween(-(n - 1), Window.currentRow)
    return rets.select(
        "ticker",
        "session_date",
        "ret",
        F.when(F.count("ret").over(w) >= n, F.stddev_samp("ret").over(w)).alias(f"vol_{n}"),
    )


def trades_as_of(ticks: DataFrame, as_of: str) -> DataFrame:
    """Each ticker's feed as last stored at or before a local time."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    eligible = ticks.where(F.col("snapshot_ts") <= cut)
    latest = eligible.groupBy("ticker").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return eligible.join(latest, ["ticker", "snapshot_ts"], "left_semi").select(*TICK_COLUMNS)
