"""Batch ingestion and storage jobs.

``ingest_snapshot`` turns the landed fetch log into the partitioned tick
table, a quarantine of bad input and the run manifest. The other jobs store
the same ticks in the stored CSV layout, in one database table per run, or
under any Hadoop path, and load the CSV archive beside ingested runs.

Every job takes a target location; when none is given it writes to a new
folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import feed, reports
from tickline.plans.loaders import ingested_ticks
from tickline.schema import RUN_KEY
from tickline.session import work_dir
from tickline.sinks import csv_snapshots, jdbc, tick_store
from tickline.sources.archive import parse_archive_lines
from tickline.sources.tables import archive_lines, fetch_log


def ingest_fetch_log(fetch: DataFrame, target: str, expected: DataFrame | None = None) -> dict[str, str]:
    """Write ticks, quarantine and manifest for the runs and tickers in ``fetch``.

    A (run, ticker) of ``expected`` that ``fetch`` lacks is in the manifest as failed.

    Ticks are partitioned by run and ticker and written with dynamic overwrite;
    the two small tables are stored by key. So re-ingesting replaces exactly
    the runs and tickers present in ``fetch``. Every body is read once; the
    quarantine and the manifest need only the attempts and page sizes.
    """
    read = feed.responses(fetch).persist(StorageLevel.MEMORY_AND_DISK)
    attempts = feed.ingested_attempts(read).persist(StorageLevel.MEMORY_AND_DISK)
    chosen = feed.chosen_attempts(attempts).persist(StorageLevel.MEMORY_AND_DISK)
    paths = {name: f"{target}/{name}" for name in ("ticks", "quarantine", "manifest")}
    keys = attempts.select(*RUN_KEY).distinct()
    counts = chosen.groupBy(*RUN_KEY).agg(F.sum("n_ticks").alias("n_rows"))
    tick_store.write_ticks(feed.page_ticks(read, chosen), paths["ticks"], keys, counts.where("n_rows > 0"))
    read.unpersist()
    tick_store.write_by_key(feed.bad_pages(fetch, feed.rejected_elements(chosen), attempts), keys, paths["quarantine"])
    manifest = reports.manifest_of_counts(feed.requests(attempts), counts)
    if expected is not None:
        absent = expected.select(*RUN_KEY).distinct().join(keys, RUN_KEY, "left_anti")
        manifest = manifest.unionByName(reports.failed_runs(absent))
        keys = keys.union(absent)
    tick_store.write_by_key(manifest, keys, paths["manifest"])
    chosen.unpersist()
    attempts.unpersist()
    return paths


def ingest_snapshot(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the landed fetch log of ``base_dir`` into the tick table under
    ``target`` and return the stored ticks."""
    target = target or work_dir(spark, "tick-store")
    paths = ingest_fetch_log(fetch_log(spark, base_dir), target)
    return tick_store.read_ticks(spark, paths["ticks"])


def publish_ticks(ticks: DataFrame, uri: str) -> DataFrame:
    """Publish ticks under ``uri`` (any Hadoop path, such as s3a://),
    partitioned by run and ticker, replacing only the partitions written.
    Returns the published data set read back."""
    tick_store.write_ticks(ticks, uri)
    return tick_store.read_ticks(ticks.sparkSession, uri)


def publish_snapshot_objects(spark: SparkSession, base_dir: str, uri: str | None = None) -> DataFrame:
    """Publish the ingested ticks under ``uri`` and return them read back."""
    uri = uri or work_dir(spark, "published")
    return publish_ticks(ingested_ticks(spark, base_dir), uri)


def export_snapshot_csv(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write every run's ticks as per-ticker CSV files under ``root`` and
    return the written lines (path, line_no, line)."""
    root = root or work_dir(spark, "csv-snapshots")
    # The lines and the list of files both come from the ticks.
    ticks = ingested_ticks(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv_snapshots.write_snapshot_csv(ticks, root)
    finally:
        ticks.unpersist()
    return csv_snapshots.read_snapshot_csv(spark, root)


def write_snapshot_jdbc(spark: SparkSession, base_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Store each run in its own database table and return all tables read
    back. Without ``url`` an in-process embedded database is used."""
    url = url or jdbc.embedded_database_url()
    ticks = ingested_ticks(spark, base_dir)
    tables = jdbc.write_snapshot_tables(ticks, url, properties)
    return jdbc.read_snapshot_tables(spark, url, tables, properties)


def backfill_ticks(archive: DataFrame, store: str) -> None:
    """Write archive runs into the tick table, skipping every (run, ticker)
    already stored, so ingested partitions stay untouched and a second
    backfill writes nothing."""
    spark = archive.sparkSession
    existing = tick_store.read_ticks(spark, store).select(*RUN_KEY).distinct()
    missing = archive.join(existing, RUN_KEY, "left_anti")
    tick_store.write_ticks(missing, store)


def backfill_archive(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the fetch log, then load the CSV archive beside it, once and
    idempotently; malformed archive lines go to a quarantine table."""
    target = target or work_dir(spark, "tick-store")
    paths = ingest_fetch_log(fetch_log(spark, base_dir), target)
    parsed = parse_archive_lines(archive_lines(spark, base_dir)).persist()
    backfill_ticks(parsed.where(F.col("ok")).select(*tick_store.TICK_COLUMNS), paths["ticks"])
    parsed.where(~F.col("ok")).select("path", "line_no", "reason").write.mode("overwrite").parquet(
        f"{target}/archive_quarantine"
    )
    parsed.unpersist()
    return tick_store.read_ticks(spark, paths["ticks"])
