"""Streaming jobs over the fetch log.

Each job streams the fetch log table (a file or a landing folder) with
``availableNow``, keeps its outputs under ``root`` and returns the output
after all available input is processed. Run again with the same ``root``,
a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.schema import MANIFEST_SCHEMA
from tickline.session import ensure_checkpoint_dir, work_dir
from tickline.sinks import tick_store
from tickline.sources.tables import table_path
from tickline.streaming.fetch_stream import process_available
from tickline.streaming.outputs import FetchHealth, GapAlerts, GapClosures, MinuteBars, NewTrades, SessionTotals


def _run(spark: SparkSession, base_dir: str, name: str, outputs, root: str | None, max_files_per_trigger: int | None, tables: tuple[str, ...] = ("page_fetches",)) -> str:
    ensure_checkpoint_dir(spark)
    root = root or work_dir(spark, name)
    process_available(spark, [table_path(base_dir, t) for t in tables], root, outputs, max_files_per_trigger=max_files_per_trigger)
    return root


def ingest_stream(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental ingestion: the tick table kept equal to the batch result."""
    root = _run(spark, base_dir, "ingest-stream", [], root, max_files_per_trigger)
    return tick_store.read_ticks(spark, f"{root}/ticks")


def stream_manifest(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The manifest of every run and ticker, as the ingestion keeps it current."""
    root = _run(spark, base_dir, "manifest-stream", [], root, max_files_per_trigger)
    return tick_store.read_by_key(spark, f"{root}/manifest", MANIFEST_SCHEMA)


def gap_closure_by_stream(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Which feed gaps other runs explain, kept current as pages land, also those that land days late."""
    root = _run(spark, base_dir, "gap-closure-stream", [GapClosures()], root, max_files_per_trigger, ("page_fetches", "late_page_fetches"))
    return GapClosures.read(spark, root)


def new_trades_stream(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each trade once, when a landed snapshot first shows it."""
    root = _run(spark, base_dir, "new-trades-stream", [NewTrades()], root, max_files_per_trigger)
    return NewTrades.read(spark, root)


def stream_gap_alerts(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed-gap alerts kept current as pages land."""
    root = _run(spark, base_dir, "gap-alert-stream", [GapAlerts()], root, max_files_per_trigger)
    return GapAlerts.read(spark, root)


def stream_session_totals(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct-trade totals per ticker and session."""
    root = _run(spark, base_dir, "session-total-stream", [SessionTotals()], root, max_files_per_trigger)
    return SessionTotals.read(spark, root)


def stream_minute_bars(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One-minute bars built as snapshots land, each final bar output once."""
    root = _run(spark, base_dir, "minute-bar-stream", [MinuteBars()], root, max_files_per_trigger)
    return MinuteBars.read(spark, root)


def stream_fetch_health(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Attempts, errors and error rate in sliding ten-minute windows per stage."""
    root = _run(spark, base_dir, "fetch-health-stream", [FetchHealth()], root, max_files_per_trigger)
    return FetchHealth.read(spark, root)
