"""Incremental ingestion of the fetch log with Structured Streaming.

The fetch log is read with ``readStream`` as rows land. Every micro-batch is
handled by ``foreachBatch``:

1. Its rows are landed in a raw table partitioned by run and micro-batch id,
   with dynamic overwrite, so replaying a micro-batch after a failure
   replaces exactly what the first try wrote.
2. The (run, ticker) keys in the micro-batch are the affected keys. Their
   rows, landed now or earlier, are read back (partition pruning on the run)
   and pushed through the batch ingestion, which replaces exactly those
   keys in ticks, quarantine and manifest.
3. Each extra output recomputes what the affected keys touch.

Because every output is a function of all rows landed so far for a key and
is replaced per key, the result equals the batch job whatever the batch
boundaries, also with copies and rows landed days late. The query's
checkpoint records which input was processed, so a restarted stream neither
skips nor repeats rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.columns import snapshot_name
from tickline.plans.ingest import ingest_fetch_log
from tickline.schema import FETCH_LOG_COLUMNS, FETCH_LOG_SCHEMA, RUN_KEY
from tickline.sinks import tick_store

LANDED_SCHEMA = T.StructType(
    list(FETCH_LOG_SCHEMA.fields) + [T.StructField("snapshot", T.StringType()), T.StructField("batch_id", T.LongType())]
)


class StreamOutput:
    """An output kept current by the stream. ``update`` gets the micro-batch's
    affected keys and the (already updated) tick table for them."""

    def update(self, spark: SparkSession, root: str, batch_id: int, keys: DataFrame, runs: list[str]) -> None:
        raise NotImplementedError


def read_landed(spark: SparkSession, root: str, runs: Sequence[str]) -> DataFrame:
    """Landed rows of the given runs (partition pruning on ``snapshot``)."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{root}/landed")
    return landed.where(F.col("snapshot").isin(list(runs))).select(*FETCH_LOG_COLUMNS)


def affected_ticks(spark: SparkSession, root: str, keys: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Stored ticks of the affected (run, ticker) keys."""
    ticks = spark.read.schema(tick_store.STORED_TICKS_SCHEMA).parquet(f"{root}/ticks")
    ticks = ticks.where(F.col("snapshot").isin(list(runs)) & F.col("feed_pos").isNotNull()).select(*tick_store.TICK_COLUMNS)
    return ticks.join(keys, RUN_KEY, "left_semi")


class FetchLogBatches:
    """The ``foreachBatch`` handler."""

    def __init__(self, root: str, outputs: Sequence[StreamOutput] = ()):
        self.root = root
        self.outputs = list(outputs)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.select(*FETCH_LOG_COLUMNS).withColumns({"snapshot": snapshot_name("snapshot_ts"), "batch_id": F.lit(batch_id).cast("long")})
        # Rebalanced, so that a run's bodies fill few files, and a large run more than one.
        landed.hint("rebalance", "snapshot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot", "batch_id").parquet(f"{self.root}/landed")
        # The keys are read from the landed rows without their bodies, and kept
        # before anything joins them: joins then know how small they are.
        new = spark.read.schema(LANDED_SCHEMA).parquet(f"{self.root}/landed").where(F.col("batch_id") == batch_id)
        named = new.select("snapshot", *RUN_KEY).distinct().persist()
        try:
            # Run names of one micro-batch: a short list used for pruning.
            runs = [r[0] for r in named.select("snapshot").distinct().collect()]
            if not runs:
                return
            keys = named.select(*RUN_KEY)
            rows = read_landed(spark, self.root, runs).join(keys, RUN_KEY, "left_semi")
            ingest_fetch_log(rows, self.root)
            for output in self.outputs:
                output.update(spark, self.root, batch_id, keys, runs)
        finally:
            named.unpersist()


def stream_source(source: str) -> tuple[str, str | None]:
    """A file stream reads folders: a table stored as a single local file is
    streamed from its folder, restricted to its file name."""
    local = source.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local), os.path.basename(local)
    return source, None


def run_fetch_stream(
    spark: SparkSession,
    source: str | Sequence[str],
    root: str,
    outputs: Sequence[StreamOutput] = (),
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start the stream over the landing folder or file ``source``, or several read together.

    With no ``processing_time`` the stream processes everything available and
    stops (``availableNow``), which is how a scheduled job runs it; with one,
    it keeps polling at that interval. Returns the streaming query.
    """

    def read(path: str) -> DataFrame:
        reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder, name = stream_source(path)
        return (reader.option("pathGlobFilter", name) if name else reader).parquet(folder)

    stream = reduce(DataFrame.unionByName, map(read, [source] if isinstance(source, str) else source))
    writer = (
        stream.writeStream.foreachBatch(FetchLogBatches(root, outputs))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def process_available(spark: SparkSession, source: str | Sequence[str], root: str, outputs: Sequence[StreamOutput] = (), **kwargs) -> None:
    """Run the stream until all available input is processed."""
    query = run_fetch_stream(spark, source, root, outputs, **kwargs)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
