"""Trades across overlapping snapshots.

Every crawl run stores a ticker's whole session so far, so one trade shows up
in many snapshots. The feed has no trade id: a trade is identified by
(session_date, ticker, t, p, v, a, ba, sa, occ). The running side volumes
``ba`` and ``sa`` make two real trades differ even when time, price, volume
and side agree; ``occ`` numbers auction trades (no side) that agree on all
of these within one snapshot, from the oldest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import event_ts, session_date
from tickline.schema import TICK_COLUMNS, TRADE_ATTRS, TRADE_KEY


def with_session_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("session_date", session_date("snapshot_ts"))


def with_trading_days(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``session_date``, the last trading day of ``calendar`` (a column ``session_date``) up to the run's own day.

    So a run at a weekend or on a holiday belongs to the session before it; one
    before the first trading day has none. Every date is looked up in a table
    with a row per calendar day, small enough to broadcast for any span of years.
    """
    dated = with_session_date(ticks).withColumnRenamed("session_date", "_day")
    opened = calendar.select("session_date").where("session_date IS NOT NULL").distinct()
    following = F.lead("session_date").over(Window.orderBy("session_date"))
    closed_until = F.coalesce(F.date_sub(following, 1), F.col("session_date"))
    days = opened.withColumn("_until", closed_until).select("session_date", F.explode(F.sequence("session_date", "_until")).alias("_day"))
    last = opened.agg(F.max("session_date")).scalar()
    dated = dated.withColumn("_day", F.when(F.col("_day").isNotNull(), F.least("_day", last)))
    return dated.join(F.broadcast(days), "_day", "left").select(*ticks.columns, "session_date")


def session_dates(ticks: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Session date and local event time of every tick; with a ``calendar``, sessions are its trading days."""
    dated = with_session_date(ticks) if calendar is None else with_trading_days(ticks, calendar)
    return dated.select("snapshot_ts", "ticker", "feed_pos", "session_date", event_ts("session_date", "t").alias("event_ts"))


def all_ticks(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Ticks of ingested runs and of the stored archive together."""
    return feed.select(*TICK_COLUMNS).unionByName(archive.select(*TICK_COLUMNS))


# Trade values shared by every copy of a trade; hash-partitioning ticks on
# them serves both the occurrence numbering and the consolidation below with
# a single shuffle, and a trade's group stays small.
TRADE_VALUES = ["ticker", "t", "p", "v", "ba", "sa"]


def with_trade_identity(ticks: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add ``session_date`` and ``occ``. With a ``calendar``, sessions are its trading days and earlier runs are left out.

    ``occ`` is 1 for a trade with a side. Auction rows (NULL ``a``) of one run
    and ticker that agree on t, p, v, ba and sa are numbered from the oldest
    (highest ``feed_pos``). The window's partition includes the trade values,
    so groups stay small. ``dense_rank``: a row stored twice for the same
    position (a snapshot added twice) keeps one number, so repeats change
    nothing.
    """
    dated = with_session_date(ticks) if calendar is None else with_trading_days(ticks, calendar).where("session_date IS NOT NULL")
    w = Window.partitionBy("snapshot_ts", *TRADE_VALUES, F.col("a").isNull()).orderBy(F.col("feed_pos").desc())
    return dated.withColumn("occ", F.when(F.col("a").isNotNull(), F.lit(1)).otherwise(F.dense_rank().over(w)))


def consolidate(ticks: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Each trade once, with the first and last snapshot that held it.

    ``n_snapshots`` counts distinct runs; cp, rcp, hl and pcp come from the
    trade's row in its latest snapshot (lowest ``feed_pos`` there). The
    result ignores snapshot order and repeats. One shuffle, by trade key;
    a trade's group is only as large as the number of snapshots showing it.
    """
    ident = with_trade_identity(ticks.repartition(*TRADE_VALUES), calendar)
    per_run = ident.groupBy(*TRADE_KEY, "snapshot_ts").agg(
        F.max_by(F.struct(*TRADE_ATTRS), -F.col("feed_pos")).alias("attrs"),
    )
    latest = F.max_by(F.col("attrs"), F.col("snapshot_ts"))
    out = per_run.groupBy(*TRADE_KEY).agg(
        latest.alias("attrs"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    return out.select(
        *TRADE_KEY, *[F.col(f"attrs.{c}").alias(c) for c in TRADE_ATTRS], "first_seen", "last_seen", "n_snapshots"
    ).withColumn("occ", F.col("occ").cast("int"))


def trade_keys(ticks: DataFrame) -> DataFrame:
    """The key of each trade that the ticks show, once, without the trade's other columns.

    The same trades as ``consolidate`` gives, but counted instead of numbered
    in order: equal auction rows of one run are as many trades as there are
    positions. ``ticks`` holds each position once, as the tick table does.
    """
    dated = with_session_date(ticks.repartition(*TRADE_VALUES))
    values = ["session_date", *TRADE_VALUES, "a"]
    in_run = dated.groupBy(*values, F.when(F.col("a").isNull(), F.col("snapshot_ts")).alias("_run")).agg(F.count(F.lit(1)).alias("_n"))
    most = in_run.groupBy(*values).agg(F.max(F.when(F.col("a").isNull(), F.col("_n")).otherwise(1)).cast("int").alias("_n"))
    return most.withColumn("occ", F.explode(F.sequence(F.lit(1), "_n"))).select(*TRADE_KEY)


def trade_order() -> list[F.Column]:
    """Order of a ticker's trades within a session: time, then the running
    side volumes (which only grow), then price, with the remaining identity
    columns as tie-breakers."""
    return [
        F.col("t"),
        (F.col("ba") + F.col("sa")),
        F.col("p"),
        F.col("v"),
        F.col("a"),
        F.col("occ"),
    ]

