"""Research tables over many sessions: a panel without holes and the backtest of an order schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import valid_time
from tickline.operators.analytics import quarter_hour

#: Sessions whose volume makes an order schedule.
SCHEDULE_SESSIONS = 5


def daily_panel(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily bars on every trading day from a ticker's first bar on; days without trades keep the close before them.

    ``calendar`` holds the trading days as ``session_date``, and every bar
    lies on one. Each bar fills the days up to the ticker's next one, so no
    table of all tickers and days is joined.
    """
    # One row per trading day: a small window, and small enough to broadcast.
    days = calendar.select("session_date").where("session_date IS NOT NULL").distinct()
    days = days.select("session_date", F.row_number().over(Window.orderBy("session_date")).alias("day"), F.count(F.lit(1)).over(Window.partitionBy()).alias("n_days"))
    later = F.lead("day").over(Window.partitionBy("ticker").orderBy("day"))
    spans = bars.join(F.broadcast(days), "session_date").select(
        "ticker", F.col("day").alias("traded"), "n_trades", "volume", "value", "close", F.coalesce(later - 1, F.col("n_days")).alias("until")
    )
    filled = spans.withColumn("day", F.explode(F.sequence("traded", "until"))).join(F.broadcast(days.select("day", "session_date")), "day")
    since = F.col("day") - F.col("traded")

    def on_the_day(column: str) -> F.Column:
        return F.when(since == 0, F.col(column)).otherwise(F.lit(0)).cast(bars.schema[column].dataType).alias(column)

    return filled.select("ticker", "session_date", *map(on_the_day, ("n_trades", "volume", "value")), "close", since.cast("int").alias("days_since_trade"))


def schedule_backtest(trades: DataFrame, sessions: int = SCHEDULE_SESSIONS) -> DataFrame:
    """What an order would have paid that follows the volume profile of the ticker's last ``sessions`` sessions.

    The order fills each quarter hour's share at that quarter's average price
    of the day. Quarters without trades are skipped and counted, the others
    scaled up. Sessions with fewer than ``sessions`` before them give no row.
    """
    usable = trades.where((F.col("v") > 0) & valid_time(F.col("t")))
    quarters = usable.groupBy("ticker", "session_date", quarter_hour().alias("bucket")).agg(
        F.sum("v").alias("volume"), F.sum((F.col("p") * F.col("v")).cast("decimal(38,2)")).alias("value")
    )
    # From here on there are at most a few dozen rows per ticker and session.
    number = F.dense_rank().over(Window.partitionBy("ticker").orderBy("session_date"))
    quarters = quarters.withColumn("n", number)
    price = F.col("value").cast("double") / F.col("volume")
    followed = quarters.select("ticker", F.explode(F.sequence(F.col("n") + 1, F.col("n") + sessions)).alias("n"), "bucket", F.col("volume").alias("past"))
    schedule = followed.where(F.col("n") > sessions).groupBy("ticker", "n", "bucket").agg(F.sum("past").alias("planned"))
    filled = schedule.join(quarters.select("ticker", "n", "bucket", price.alias("price")), ["ticker", "n", "bucket"], "left")
    orders = filled.groupBy("ticker", "n").agg(
        F.try_divide(F.sum(F.col("planned") * F.col("price")), F.sum(F.when(F.col("price").isNotNull(), F.col("planned")))).alias("achieved"),
        F.count_if(F.col("price").isNull()).alias("n_skipped"),
    )
    market = quarters.groupBy("ticker", "session_date", "n").agg((F.sum("value").cast("double") / F.sum("volume")).alias("vwap"))
    return market.join(orders, ["ticker", "n"]).select("ticker", "session_date", "achieved", "vwap", "n_skipped")
