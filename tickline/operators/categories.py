"""Categories over time: who was a member when, and how the members moved together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import event_ts
from tickline.operators.analytics import order_key
from tickline.sources.watchlist import category_membership, valid_category_responses

#: Local time at which a session opens, and how far local time is ahead of UTC.
SESSION_OPEN = "INTERVAL '09:15:00' HOUR TO SECOND"
UTC_OFFSET = "INTERVAL 7 HOURS"


def category_history(bodies: DataFrame) -> DataFrame:
    """From when to when each ticker was listed in each category, by its name.

    Only responses with a non-empty category list count, and of several that
    arrived at once the one with the greatest id. ``valid_to`` is the time of
    the first later response without the ticker, NULL while it is listed.
    ``n_responses`` counts the responses of the period.
    """
    used = valid_category_responses(bodies).where(F.size("category") > 0).groupBy("fetched_at").agg(F.max("response_id").alias("response_id"))
    # One row per response of the endpoint, which is asked once a run.
    order = Window.orderBy("fetched_at")
    used = used.select("response_id", "fetched_at", F.row_number().over(order).alias("n"), F.lead("fetched_at").over(order).alias("next_at"))
    listed = category_membership(bodies).select("response_id", "name", "ticker").distinct().join(used, "response_id")
    # Within an unbroken series, the response number and the row number grow together.
    series = F.col("n") - F.row_number().over(Window.partitionBy("name", "ticker").orderBy("n"))
    periods = listed.withColumn("series", series).groupBy("name", "ticker", "series").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by(F.struct("next_at"), "n")["next_at"].alias("valid_to"), F.count(F.lit(1)).alias("n_responses")
    )
    return periods.drop("series")


def category_index(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Per category and minute, 100 times one plus the members' mean change against their reference prices.

    The members are those of ``history`` when the session opened. A member
    counts from its first trade of the session on, with its latest price.
    Each ticker's minutes are reduced to changes of its own ratio first; the
    index adds these up, so a minute never needs all members' prices. Ratios
    are added as decimals: the result doesn't depend on the order of the rows.
    """
    start = F.date_trunc("minute", event_ts("session_date", "t")).cast("timestamp_ntz")
    reference = F.col("p") - F.col("cp")
    priced = trades.where(reference > 0).withColumn("minute_start", start).where("minute_start IS NOT NULL")
    ratio = (F.col("cp").cast("double") / reference.cast("double")).cast("decimal(28,18)")
    minutes = priced.withColumn("ratio", ratio).groupBy("ticker", "session_date", "minute_start").agg(F.max_by("ratio", order_key()).alias("ratio"))
    before = F.lag("ratio").over(Window.partitionBy("ticker", "session_date").orderBy("minute_start"))
    steps = minutes.select("ticker", "session_date", "minute_start", (F.col("ratio") - F.coalesce(before, F.lit(0))).alias("step"), before.isNull().cast("int").alias("is_first"))

    # One row per session: few enough to broadcast for any span of years.
    opens = minutes.select("session_date").distinct().withColumn("opened", F.col("session_date").cast("timestamp_ntz").cast("timestamp") + F.expr(SESSION_OPEN) - F.expr(UTC_OFFSET))
    listed = (F.col("valid_from") <= F.col("opened")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("opened")))
    members = history.join(F.broadcast(opens), listed).select("name", "ticker", "session_date")
    sizes = members.groupBy("name", "session_date").agg(F.count(F.lit(1)).alias("n_members"))

    moved = steps.join(members, ["ticker", "session_date"]).groupBy("name", "session_date", "minute_start").agg(F.sum("step").alias("step"), F.sum("is_first").alias("n_new"))
    upto = Window.partitionBy("name", "session_date").orderBy("minute_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moved.select("name", "session_date", "minute_start", F.sum("step").over(upto).alias("total"), F.sum("n_new").over(upto).alias("n_traded"))
    same = running["name"].eqNullSafe(sizes["name"]) & (running["session_date"] == sizes["session_date"])
    value = 100 * (1 + F.col("total").cast("double") / F.col("n_traded"))
    return running.join(sizes, same).select(running["name"], "minute_start", "n_members", "n_traded", value.alias("index_value"))
