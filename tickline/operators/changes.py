"""How the trade history changed from one landing day to the next.

Rows of a crawl run can land days late, so the history known at the end of a
day keeps changing. It isn't built anew for every day: a page answer counts
from the day on which it landed until an earlier attempt of the same request
lands. Its trades are there for these days, and the days of all answers that
show a trade add up to when the history holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import body_struct, is_valid_body, page_of, session_date, tick_strings
from tickline.operators.feed import PAGE_KEY, conform_elements
from tickline.schema import TRADE_KEY

VALUES = [c for c in TRADE_KEY if c not in ("session_date", "occ")]


def page_answers(fetch_log: DataFrame) -> DataFrame:
    """Every answer that was a page's chosen one for a time: ``since`` the day it landed, ``until`` the day another took over."""
    good = fetch_log.where((F.col("stage") == "page") & (F.col("http_status") == 200))
    days = good.select("fetch_id", *PAGE_KEY, "attempt", F.to_date("landed_at").alias("since"), "body")
    spread = int(fetch_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed = days.repartition(spread, *PAGE_KEY).withColumn("j", body_struct("body"))
    valid = parsed.where(is_valid_body(F.col("j"))).withColumn("data", page_of(F.col("j"))["data"]).drop("j", "body")
    rank = F.struct("attempt", "fetch_id")
    landed = Window.partitionBy(*PAGE_KEY).orderBy("since", "attempt", "fetch_id")
    best_before = F.min(rank).over(landed.rowsBetween(Window.unboundedPreceding, -1))
    # Of a day's answers the lowest attempt comes first, so it alone can beat all earlier ones; copies beat none.
    chosen = valid.withColumn("_before", best_before).where(F.col("_before").isNull() | (rank < F.col("_before"))).drop("_before")
    return chosen.withColumn("until", F.lead("since").over(landed))


def running(delta: Column | str, keys: list[str], day: str = "day") -> tuple[Column, Column]:
    """The sum of ``delta`` up to a row's day, and before it."""
    window = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(delta).over(window)
    return total, total - F.col(delta)


def trade_changes(fetch_log: DataFrame) -> DataFrame:
    """One row per landing day and trade that its rows added to the history (``insert``) or removed from it (``delete``).

    ``fetch_log`` holds the rows of all days; copies of a row count once.
    Applying the changes in the order of days gives the trades of all rows.
    Every window is over one trade, or one page's answers, and stays small.
    """
    elements = page_answers(fetch_log).select(*PAGE_KEY, "since", "until", F.explode(F.transform("data", tick_strings)).alias("fields"))
    ticks = conform_elements(elements).where("ok")
    ends = F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("delta")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("delta"))))
    steps = ticks.select("snapshot_ts", *VALUES, ends.alias("step")).select("snapshot_ts", *VALUES, "step.*").where("day is not null")
    steps = steps.groupBy("snapshot_ts", *VALUES, "day").agg(F.sum("delta").alias("delta"))
    # Equal auction trades of a run are told apart by their number; one with a side is the same trade however often it is shown.
    most = F.when(F.col("a").isNotNull(), F.lit(1))
    now, before = (F.least(n, most) for n in running("delta", ["snapshot_ts", *VALUES]))
    shown = steps.withColumn("now", now).withColumn("before", before).where("now <> before")
    numbers = F.sequence(F.least("now", "before") + 1, F.greatest("now", "before"))
    runs = shown.select(session_date("snapshot_ts").alias("session_date"), *VALUES, "day", F.when(F.col("now") > F.col("before"), 1).otherwise(-1).alias("delta"), F.explode(numbers).alias("occ"))
    days = runs.withColumn("occ", F.col("occ").cast("int")).groupBy(*TRADE_KEY, "day").agg(F.sum("delta").alias("delta"))
    now, before = running("delta", TRADE_KEY)
    held = days.withColumn("now", now > 0).withColumn("before", before > 0).where("now <> before")
    return held.select(F.col("day").alias("landed_on"), *TRADE_KEY, F.when(F.col("now"), "insert").otherwise("delete").alias("change"))
