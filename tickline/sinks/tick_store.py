"""The partitioned tick table and other tables keyed by crawl run.

Ticks are stored as Parquet partitioned by ``snapshot`` (the run's name,
``etl_ingest_time_yyyy_MM_dd_HH_mm_ss``) and ``ticker``. Writes use dynamic
partition overwrite, so storing a run again replaces exactly the (run,
ticker) partitions present in the input and leaves every other partition,
including other tickers of the same run, untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.columns import snapshot_name
from tickline.schema import RUN_KEY, TICK_COLUMNS, TICKS_SCHEMA

# Rows per output file within one partition; a busy ticker's partition is
# written by several tasks instead of one.
ROWS_PER_FILE = 1_000_000


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot", snapshot_name("snapshot_ts"))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    spread: F.Column | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df``. ``spread`` splits large partitions over
    several files (and tasks).

    Without it, each partition is one file, and the number of tasks is fixed:
    small tables can have thousands of partitions, which a single task would
    write in turn.
    """
    keys = [F.col(c) for c in partition_cols]
    if spread is not None:
        dealt = df.repartition(*keys, spread)
    else:
        dealt = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    (
        dealt.sortWithinPartitions(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def stored_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was stored there yet.

    Only a missing path counts as "nothing yet"; any other error is raised,
    so that a storage failure never looks like an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_ticks(ticks: DataFrame, path: str, keys: DataFrame | None = None, filled: DataFrame | None = None) -> None:
    """Store ticks partitioned by run and ticker (dynamic overwrite).

    Every (snapshot_ts, ticker) in ``keys`` is replaced, too: one without
    ticks gets a single marker row (``feed_pos`` NULL), which readers drop.
    ``filled`` lists those with ticks, if known; else the ticks are read for it.
    """
    ticks = ticks.select(*TICK_COLUMNS)
    if keys is not None:
        filled = ticks.select(*RUN_KEY).distinct() if filled is None else filled
        emptied = keys.join(filled, RUN_KEY, "left_anti")
        ticks = ticks.unionByName(emptied, allowMissingColumns=True)
    out = _with_partition_columns(ticks)
    spread = F.floor(F.col("feed_pos") / ROWS_PER_FILE)
    write_partitioned(out, path, ["snapshot", "ticker"], spread)


STORED_TICKS_SCHEMA = T.StructType(
    [f for f in TICKS_SCHEMA.fields if f.name != "ticker"]
    + [T.StructField("snapshot", T.StringType()), T.StructField("ticker", T.StringType())]
)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read the tick table back with its declared types (no type inference
    on partition values)."""
    return spark.read.schema(STORED_TICKS_SCHEMA).parquet(path).where("feed_pos IS NOT NULL").select(*TICK_COLUMNS)


def write_by_key(df: DataFrame, keys: DataFrame, path: str, key: Sequence[str] = RUN_KEY) -> None:
    """Store rows by ``key``, replacing those of every key in ``keys``.

    A write adds a few files under a new version, and readers take each key's
    latest version. So these small tables need no folder per key. Each key
    also gets one marker row (``_present`` false), so a key whose rows are all
    gone is replaced, too; readers drop markers. All rows of a key are in one
    file: a write that stopped halfway leaves no key half replaced.
    """
    stored = stored_table(df.sparkSession, path, "_version BIGINT")
    last = stored.agg(F.max("_version")).first()[0] if stored is not None else None
    present = df.withColumn("_present", F.lit(True))
    markers = keys.select(*key).distinct().withColumn("_present", F.lit(False))
    both = present.unionByName(markers, allowMissingColumns=True)
    both.withColumn("_version", F.lit((last or 0) + 1).cast("long")).repartition(*key).write.mode("append").parquet(path)


def read_by_key(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str] = RUN_KEY) -> DataFrame:
    """Read a table written by ``write_by_key`` with its declared types."""
    full = T.StructType([*schema.fields, T.StructField("_present", T.BooleanType()), T.StructField("_version", T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    latest = rows.withColumn("_latest", F.max("_version").over(Window.partitionBy(*key)))
    return latest.where("_present AND _version = _latest").select(*schema.fieldNames())
