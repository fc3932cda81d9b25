"""Watchlist jobs: the cleaned ticker list from the list file and from the
broker's category responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.sources import watchlist
from tickline.sources.tables import category_bodies, watchlist_lines


def watchlist_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The list file as unique tickers in line order, numbered and batched."""
    return watchlist.watchlist_from_text(watchlist_lines(spark, base_dir))


def watchlist_from_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid category response, the cleaned codes of its first category."""
    return watchlist.watchlist_from_categories(category_bodies(spark, base_dir))


def category_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category of every valid response, one row per cleaned code."""
    return watchlist.category_membership(category_bodies(spark, base_dir))
