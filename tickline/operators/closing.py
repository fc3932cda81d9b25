"""Is a ticker's session complete? The merged trades against the feed's own totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.columns import session_date
from tickline.schema import PRICE

SESSION_KEY = ["ticker", "session_date"]


def session_audit(trades: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per ticker and session with trades or a positive total, with a ``status``.

    ``feed_total`` is the greatest total of any valid response. The last
    running volume of each side, less the volume of the trades, is what is
    missing on that side: below zero the session is ``inconsistent``, above it,
    or with fewer trades than the feed's total, ``incomplete``, else ``complete``.
    """
    totals = attempts.where("ok").groupBy("ticker", session_date("snapshot_ts").alias("session_date")).agg(F.max("total").alias("feed_total"))

    def missing(total: str, side: str) -> F.Column:
        return (F.max(total) - F.coalesce(F.sum(F.when(F.col("a") == side, F.col("v"))), F.lit(0))).cast(PRICE)

    held = trades.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("_n"), missing("ba", "BU").alias("missing_bu"), missing("sa", "SD").alias("missing_sd"))
    both = held.join(totals, SESSION_KEY, "full_outer").withColumn("n_trades", F.coalesce("_n", F.lit(0)).cast("long"))
    both = both.where((F.col("n_trades") > 0) | (F.col("feed_total") > 0))
    status = (
        F.when((F.col("missing_bu") < 0) | (F.col("missing_sd") < 0), "inconsistent")
        .when((F.col("missing_bu") > 0) | (F.col("missing_sd") > 0) | (F.col("n_trades") < F.col("feed_total")), "incomplete")
        .otherwise("complete")
    )
    return both.select(*SESSION_KEY, "n_trades", "feed_total", "missing_bu", "missing_sd", status.alias("status"))
