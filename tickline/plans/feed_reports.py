"""Jobs over the fetch log: probes, page plans, quarantine and run reports.

Each function takes the session and the folder holding the landed tables
and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import feed, reports, schema_drift
from tickline.operators.trades import with_trade_identity
from tickline.plans import loaders
from tickline.sources.tables import fetch_log, late_fetch_log

# Request URL of one page of a ticker's intraday feed.
FEED_URL_TEMPLATE = "https://intraday.feed.example/v1/ticks/{ticker}/paging?page={page}&size=100&headIndex=-1"


def probe_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's trade count per run from its probe; ``failed`` when no
    probe attempt succeeded."""
    return feed.probe_totals(loaders.attempts(spark, base_dir))


def plan_pages(spark: SparkSession, base_dir: str, url_template: str = FEED_URL_TEMPLATE) -> DataFrame:
    """Page requests per run from the probed totals, with the feed's paging
    quirk kept: a total that is a multiple of 100 adds one empty page."""
    return feed.plan_pages(probe_totals(spark, base_dir), url_template)


def quarantine_bad_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed responses and ticks that cannot become typed ticks, with a reason."""
    return feed.bad_pages(fetch_log(spark, base_dir))


def snapshot_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and ticker: expected count, pages planned and fetched, rows
    stored and completeness status."""
    return loaders.manifest(spark, base_dir)


def fetch_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fetch_error_counts(loaders.request_outcomes(spark, base_dir))


def retry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.retry_outcomes(loaders.request_outcomes(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration, size and state of every run and of each fifty-ticker batch."""
    return reports.run_summary(
        loaders.attempts(spark, base_dir), loaders.manifest(spark, base_dir), loaders.text_watchlist(spark, base_dir)
    )


def fetch_latency_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fetch_latency_stats(loaders.attempts(spark, base_dir))


def late_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_landings(loaders.attempts(spark, base_dir))


def duplicate_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_landings(
        fetch_log(spark, base_dir).select("fetch_id", "snapshot_ts", "ticker", "stage", "page", "attempt")
    )


def feed_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probed count against rows stored and distinct trades among them."""
    return reports.feed_completeness(
        loaders.request_outcomes(spark, base_dir), with_trade_identity(loaders.ingested_ticks(spark, base_dir))
    )


def watchlist_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.watchlist_coverage(
        loaders.text_watchlist(spark, base_dir),
        loaders.attempts(spark, base_dir),
        loaders.manifest(spark, base_dir),
        loaders.every_trade(spark, base_dir),
    )


def feed_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and JSON types of all responses, late ones included, and since when they are seen."""
    rows = fetch_log(spark, base_dir).unionByName(late_fetch_log(spark, base_dir))
    return schema_drift.feed_schema_drift(rows)
