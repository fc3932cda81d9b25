"""Trades of closed sessions: complete ones published, all others held back.

Both tables and the audit are partitioned by session and ticker. The audit
says in which table a ticker's session counts. Closing writes the trades to
their table first, then the audit, then clears the other table. Whenever it
stops in between, readers see each trade once: the old state until the audit
is replaced, the new one from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators.closing import SESSION_KEY
from tickline.sinks.history_table import HISTORY_SCHEMA, OUTPUT_COLUMNS
from tickline.sinks.tick_store import stored_table, write_partitioned

AUDIT_SCHEMA = "n_trades BIGINT, feed_total BIGINT, missing_bu DECIMAL(18,2), missing_sd DECIMAL(18,2), status STRING, session_date DATE, ticker STRING"
AUDIT_COLUMNS = [*SESSION_KEY, "n_trades", "feed_total", "missing_bu", "missing_sd", "status"]
PARTITIONS = ["session_date", "ticker"]


def _replace(trades: DataFrame, keys: DataFrame, path: str) -> None:
    """Store the trades of ``keys``; a key without any keeps one empty row, which readers drop."""
    write_partitioned(keys.select(*SESSION_KEY).join(trades.select(*OUTPUT_COLUMNS), SESSION_KEY, "left"), path, PARTITIONS)


def store_closed(audit: DataFrame, trades: DataFrame, root: str) -> None:
    """Publish or hold back the trades of every row of ``audit``, and store the audit."""
    complete, others = audit.where("status = 'complete'"), audit.where("status <> 'complete'")
    _replace(trades, complete, f"{root}/published")
    _replace(trades, others, f"{root}/held_back")
    write_partitioned(audit, f"{root}/audit", PARTITIONS)
    for keys, path in ((others, f"{root}/published"), (complete, f"{root}/held_back")):
        stale = stored_table(audit.sparkSession, path, HISTORY_SCHEMA)
        if stale is not None:
            moved = keys.join(stale.where("t is not null").select(*SESSION_KEY).distinct(), SESSION_KEY, "left_semi").checkpoint()
            _replace(trades.limit(0), moved, path)


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{root}/audit").select(*AUDIT_COLUMNS)


def read_closed(spark: SparkSession, root: str, published: bool = True) -> DataFrame:
    """The published trades, or those held back."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/{'published' if published else 'held_back'}").where("t is not null")
    counts = read_audit(spark, root).where((F.col("status") == "complete") == F.lit(published))
    return rows.join(counts, SESSION_KEY, "left_semi").select(*OUTPUT_COLUMNS)
