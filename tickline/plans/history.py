"""Jobs over the tick table and the trade history: checks of the feed's
columns, gaps, snapshot differences and consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import checks, closure, reports
from tickline.operators.trades import consolidate, session_dates, with_trade_identity
from tickline.plans import loaders
from tickline.sources.archive import parse_archive_lines
from tickline.sources.tables import archive_lines, ref_prices


def read_snapshot_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored CSV snapshots of both layouts as typed ticks."""
    return loaders.archived_ticks(spark, base_dir)


def archive_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed archive lines with path, line number and reason."""
    parsed = parse_archive_lines(archive_lines(spark, base_dir))
    return parsed.where(~F.col("ok")).select("path", "line_no", "reason")


def assign_session_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_dates(loaders.every_tick(spark, base_dir))


def consolidate_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade once over all ingested and archived snapshots."""
    return loaders.every_trade(spark, base_dir)


def consolidate_trades_feed_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade once over the ingested runs alone."""
    return loaders.feed_trades(spark, base_dir)


def check_reference_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_reference_change(loaders.ingested_ticks(spark, base_dir), ref_prices(spark, base_dir))


def check_tick_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_tick_change(loaders.ingested_ticks(spark, base_dir))


def check_side_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_side_volumes(loaders.ingested_ticks(spark, base_dir))


def flag_large_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.flag_large_trades(loaders.ingested_ticks(spark, base_dir))


def validate_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.validate_ticks(loaders.ingested_ticks(spark, base_dir), ref_prices(spark, base_dir))


def find_feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.find_feed_gaps(loaders.every_tick(spark, base_dir))


def diff_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.over_kept(loaders.every_tick(spark, base_dir), checks.diff_snapshots)


def paging_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.paging_duplicates(loaders.ingested_ticks(spark, base_dir))


def reconcile_reference_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.reconcile_reference_prices(loaders.every_tick(spark, base_dir), ref_prices(spark, base_dir))


def snapshot_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.snapshot_inventory(
        loaders.ingested_ticks(spark, base_dir), parse_archive_lines(archive_lines(spark, base_dir))
    )


def new_trades_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.over_kept(
        loaders.every_tick(spark, base_dir), lambda ticks: reports.new_trades_per_run(with_trade_identity(ticks), consolidate(ticks))
    )


def capture_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.capture_latency(loaders.feed_trades(spark, base_dir))


def gap_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each feed gap: do trades seen in other snapshots account for it?"""
    return loaders.over_kept(loaders.every_tick(spark, base_dir), closure.gap_closure)
