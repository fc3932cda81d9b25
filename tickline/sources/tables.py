"""Reading the landed tables.

Tables are Parquet, one folder or file per table, named after the table. Only
the columns a job asks for are read, so scans prune columns and push filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed fetch log: one row per HTTP attempt, with the raw body.
    Rows landed twice share a ``fetch_id`` and are copies."""
    return read_table(spark, base_dir, "page_fetches")


def late_fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fetch log of runs whose rows landed over several days."""
    return read_table(spark, base_dir, "late_page_fetches")


def archive_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of stored CSV snapshot files: ``path``, ``line_no``, ``line``."""
    return read_table(spark, base_dir, "archive_lines", ["path", "line_no", "line"])


def watchlist_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watchlist_lines", ["line_no", "line"])


def category_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "category_bodies", ["response_id", "fetched_at", "http_status", "body"])


def ref_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ref_prices", ["session_date", "ticker", "ref_price", "published_at"])
