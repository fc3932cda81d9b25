"""Shared first steps of the jobs: from the landed tables in ``base_dir`` to
ticks, trades and reports. Each returns a lazy DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickline.operators.feed import attempt_log, feed_ticks, requests
from tickline.operators.reports import snapshot_manifest
from tickline.operators.trades import all_ticks, consolidate, with_trade_identity
from tickline.session import ensure_checkpoint_dir
from tickline.sources.archive import archive_ticks
from tickline.sources.tables import archive_lines, fetch_log, watchlist_lines
from tickline.sources.watchlist import watchlist_from_text


def over_kept(rows: DataFrame, job: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of a job that reads ``rows`` several times.

    They are computed once and kept (memory, then disk) until the result is
    checkpointed, so bodies and lines are not parsed again for each read.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return job(kept).checkpoint(eager=True)
    finally:
        kept.unpersist()


def ingested_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks of the crawl runs in the fetch log."""
    return feed_ticks(fetch_log(spark, base_dir))


def archived_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks of the stored CSV snapshots."""
    return archive_ticks(archive_lines(spark, base_dir))


def every_tick(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_ticks(ingested_ticks(spark, base_dir), archived_ticks(spark, base_dir))


def every_trade(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consolidated trade history over ingested and archived snapshots."""
    return consolidate(every_tick(spark, base_dir))


def feed_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consolidated trade history over ingested runs only."""
    return consolidate(ingested_ticks(spark, base_dir))


def identified_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_trade_identity(every_tick(spark, base_dir))


def attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return attempt_log(fetch_log(spark, base_dir))


def request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests(attempts(spark, base_dir))


def manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_manifest(request_outcomes(spark, base_dir), ingested_ticks(spark, base_dir))


def text_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return watchlist_from_text(watchlist_lines(spark, base_dir))
