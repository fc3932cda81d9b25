"""Outputs kept current by the fetch-log stream.

Each output recomputes only what the micro-batch's affected (run, ticker)
keys touch, reading earlier results with partition pruning, and replaces
its own partitions or keys, so replays are harmless.
Clocks (greatest snapshot time, greatest event time) are kept as one row
per micro-batch, written under the batch id, so a replay rewrites the same
row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.columns import event_ts, session_date, snapshot_name, valid_time
from tickline.operators import analytics, checks, closure, feed
from tickline.operators.trades import TRADE_VALUES, trade_keys, with_session_date, with_trade_identity
from tickline.schema import GAP_SCHEMA, PRICE, RUN_KEY, TRADE_ATTRS, TRADE_KEY
from tickline.sinks import tick_store
from tickline.streaming.fetch_stream import StreamOutput, affected_ticks, read_landed

# How long state is kept, in snapshot time (new trades) or event time (bars).
STATE_HORIZON = "INTERVAL 24 HOURS"

RUNS_SCHEMA = T.StructType(
    [T.StructField("snapshot_ts", T.TimestampNTZType()), T.StructField("snapshot", T.StringType())]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("session_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("t", T.StringType()),
        T.StructField("p", PRICE),
        T.StructField("v", T.LongType()),
        T.StructField("a", T.StringType()),
        T.StructField("ba", PRICE),
        T.StructField("sa", PRICE),
        T.StructField("occ", T.IntegerType()),
        T.StructField("cp", PRICE),
        T.StructField("rcp", PRICE),
        T.StructField("hl", T.BooleanType()),
        T.StructField("pcp", PRICE),
        T.StructField("emitted_from", T.TimestampNTZType()),
    ]
)


SESSION_KEY = ["ticker", "session_date"]

CLOSURE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("feed_pos", T.LongType()),
        *[T.StructField(name, PRICE) for name in ("missing_bu", "missing_sd", "found_bu", "found_sd")],
        T.StructField("closed", T.BooleanType()),
        T.StructField("session_date", T.DateType()),
    ]
)


def _write_clock(spark: SparkSession, path: str, batch_id: int, value: DataFrame) -> None:
    """Record this micro-batch's greatest time (one row, keyed by batch id)."""
    value.select(F.lit(batch_id).cast("long").alias("batch_id"), F.col("value").cast("timestamp_ntz").alias("value")).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _read_clock(spark: SparkSession, path: str, before_batch: int | None = None):
    """Greatest recorded time over earlier micro-batches (or all); None if none."""
    schema = "value TIMESTAMP_NTZ, batch_id BIGINT"
    clock = tick_store.stored_table(spark, path, schema)
    if clock is None:
        return None
    if before_batch is not None:
        clock = clock.where(F.col("batch_id") < before_batch)
    return clock.agg(F.max("value")).first()[0]


def _session_runs(spark: SparkSession, root: str, keys: DataFrame, runs: list[str]) -> tuple[DataFrame, list[str]]:
    """Affected (ticker, session_date) pairs and every stored run of those sessions."""
    runs_df = tick_store.stored_table(spark, f"{root}/runs", RUNS_SCHEMA)
    if runs_df is None:
        runs_df = spark.createDataFrame([], RUNS_SCHEMA)
    pairs = keys.select("ticker", session_date("snapshot_ts").alias("session_date")).distinct()
    sessions = pairs.select("session_date").distinct()
    session_runs = runs_df.withColumn("session_date", session_date("snapshot_ts")).join(sessions, "session_date", "left_semi")
    names = [r[0] for r in session_runs.select("snapshot").distinct().collect()]
    return pairs, sorted(set(names) | set(runs))


def record_runs(spark: SparkSession, root: str, keys: DataFrame) -> None:
    """Keep the list of runs seen (one row per run), to find a session's runs."""
    out = keys.select("snapshot_ts").distinct().withColumn("snapshot", snapshot_name("snapshot_ts"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(f"{root}/runs")


def session_ticks(spark: SparkSession, root: str, keys: DataFrame, runs: list[str]) -> tuple[DataFrame, DataFrame]:
    """Ticks of every affected (ticker, session), over all stored runs of those
    sessions, and the affected pairs."""
    record_runs(spark, root, keys)
    pairs, names = _session_runs(spark, root, keys, runs)
    ticks = spark.read.schema(tick_store.STORED_TICKS_SCHEMA).parquet(f"{root}/ticks")
    ticks = ticks.where(F.col("snapshot").isin(names) & F.col("feed_pos").isNotNull()).select(*tick_store.TICK_COLUMNS)
    ticks = ticks.withColumn("session_date", session_date("snapshot_ts")).join(pairs, ["ticker", "session_date"], "left_semi")
    return ticks.drop("session_date"), pairs


class GapAlerts(StreamOutput):
    """Feed-gap alerts per (run, ticker), replaced whenever more of it lands."""

    path = "gap_alerts"

    def update(self, spark, root, batch_id, keys, runs):
        ticks = affected_ticks(spark, root, keys, runs)
        tick_store.write_by_key(checks.find_feed_gaps(ticks), keys, f"{root}/{self.path}")

    @staticmethod
    def read(spark: SparkSession, root: str) -> DataFrame:
        return tick_store.read_by_key(spark, f"{root}/gap_alerts", GAP_SCHEMA)


class NewTrades(StreamOutput):
    """Each trade once, from the first landed snapshot that shows it.

    Rows of runs more than 24 hours of snapshot time older than the newest
    run seen before this micro-batch are too late and dropped; for the rest,
    trades already emitted are found in the output itself, read only for the
    affected sessions.
    """

    path = "new_trades"

    def update(self, spark, root, batch_id, keys, runs):
        clock = f"{root}/_clock_snapshot"
        _write_clock(spark, clock, batch_id, keys.agg(F.max("snapshot_ts").alias("value")))
        newest = _read_clock(spark, clock, before_batch=batch_id)
        live = keys
        if newest is not None:
            live = keys.where(F.col("snapshot_ts") >= F.lit(newest) - F.expr(STATE_HORIZON))
        ticks = affected_ticks(spark, root, live, runs)
        # Dealt by trade values once, for numbering and grouping.
        ident = with_trade_identity(ticks.repartition(*TRADE_VALUES))
        first = ident.groupBy(*TRADE_KEY).agg(
            F.min_by(F.struct(*TRADE_ATTRS, F.col("snapshot_ts").alias("emitted_from")), F.struct("snapshot_ts", "feed_pos")).alias("x")
        )
        candidates = first.select(*TRADE_KEY, *[F.col(f"x.{c}").alias(c) for c in TRADE_ATTRS], F.col("x.emitted_from").alias("emitted_from"))
        sessions = [r[0] for r in live.select(session_date("snapshot_ts")).distinct().collect()]
        out = f"{root}/{self.path}"
        emitted = tick_store.stored_table(spark, out, TRADE_SCHEMA)
        if emitted is not None:
            emitted = emitted.where(F.col("session_date").isin(sessions))
            cond = [candidates[c].eqNullSafe(emitted[c]) for c in TRADE_KEY]
            candidates = candidates.join(emitted, cond, "left_anti")
        candidates = candidates.select(*TRADE_SCHEMA.fieldNames()).withColumn("occ", F.col("occ").cast("int"))
        # Cut lineage before appending to the table the anti-join read.
        candidates = candidates.checkpoint(eager=True)
        candidates.write.mode("append").partitionBy("session_date").parquet(out)

    @staticmethod
    def read(spark: SparkSession, root: str) -> DataFrame:
        return spark.read.schema(TRADE_SCHEMA).parquet(f"{root}/new_trades").select(*TRADE_SCHEMA.fieldNames())


class GapClosures(StreamOutput):
    """Feed gaps with what other runs show of the missing volume.

    A late page can fill gaps of every run of its ticker's session, so these
    are all compared anew and replaced.
    """

    path = "gap_closures"

    def update(self, spark, root, batch_id, keys, runs):
        ticks, pairs = session_ticks(spark, root, keys, runs)
        closures = closure.gap_closure(ticks).withColumn("session_date", session_date("snapshot_ts"))
        tick_store.write_by_key(closures, pairs, f"{root}/{self.path}", SESSION_KEY)

    @staticmethod
    def read(spark: SparkSession, root: str) -> DataFrame:
        return tick_store.read_by_key(spark, f"{root}/gap_closures", CLOSURE_SCHEMA, SESSION_KEY).drop("session_date")


class SessionTotals(StreamOutput):
    """Distinct trades and volumes per ticker and session, recomputed for the
    affected sessions from all their stored runs."""

    path = "session_totals"

    def update(self, spark, root, batch_id, keys, runs):
        ticks, pairs = session_ticks(spark, root, keys, runs)
        totals = trade_keys(ticks).groupBy("ticker", "session_date").agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.sum("v").cast("long").alias("volume"),
            F.coalesce(F.sum(F.when(F.col("a") == "BU", F.col("v"))), F.lit(0)).cast("long").alias("buy_volume"),
            F.coalesce(F.sum(F.when(F.col("a") == "SD", F.col("v"))), F.lit(0)).cast("long").alias("sell_volume"),
        )
        tick_store.write_by_key(totals, pairs, f"{root}/{self.path}", SESSION_KEY)

    @staticmethod
    def read(spark: SparkSession, root: str) -> DataFrame:
        schema = T.StructType.fromDDL("ticker STRING, session_date DATE, n_trades BIGINT, volume BIGINT, buy_volume BIGINT, sell_volume BIGINT")
        return tick_store.read_by_key(spark, f"{root}/session_totals", schema, SESSION_KEY)


BAR_SCHEMA = (
    "ticker STRING, bar_start TIMESTAMP_NTZ, open DECIMAL(18,2), high DECIMAL(18,2), low DECIMAL(18,2), "
    "close DECIMAL(18,2), volume BIGINT, n_trades BIGINT"
)


class MinuteBars(StreamOutput):
    """One-minute bars, kept current while open and output once when final.

    Working bars are recomputed for the affected sessions. A bar is final
    once the greatest event time seen is 24 hours past its minute; it is then
    appended to the final table and never changed again.
    """

    path = "minute_bars"

    def update(self, spark, root, batch_id, keys, runs):
        ticks, pairs = session_ticks(spark, root, keys, runs)
        bars = analytics.minute_bars(trade_keys(ticks)).withColumn("session_date", F.to_date("bar_start"))
        work = f"{root}/{self.path}_open"
        tick_store.write_by_key(bars, pairs, work, SESSION_KEY)
        clock = f"{root}/_clock_event"
        last = with_session_date(ticks).where(valid_time(F.col("t"))).groupBy("session_date").agg(F.max("t").alias("t"))
        _write_clock(spark, clock, batch_id, last.agg(F.max(event_ts("session_date", "t")).alias("value")))
        newest = _read_clock(spark, clock)
        if newest is None:
            return
        final = f"{root}/{self.path}_final"
        cut = F.lit(newest) - F.expr(STATE_HORIZON) - F.expr("INTERVAL 1 MINUTE")
        # Only sessions of this micro-batch and those since the last cut can have newly final bars.
        open_days = F.lit(True)
        before = _read_clock(spark, clock, before_batch=batch_id)
        if before is not None:
            touched = [r[0] for r in pairs.select("session_date").distinct().collect()]
            last_cut = F.lit(before) - F.expr(STATE_HORIZON) - F.expr("INTERVAL 1 MINUTE")
            open_days = (F.col("session_date") >= F.to_date(last_cut)) | F.col("session_date").isin(touched)
        bars = self.read_open(spark, root)
        ready = bars.where(open_days & (F.col("session_date") <= F.to_date(cut)) & (F.col("bar_start") <= cut))
        done = tick_store.stored_table(spark, final, BAR_SCHEMA + ", session_date DATE")
        if done is not None:
            ready = ready.join(done.where(open_days), ["ticker", "bar_start"], "left_anti")
        # Cut lineage before appending to the table the anti-join read.
        ready = ready.checkpoint(eager=True)
        ready.write.mode("append").partitionBy("session_date").parquet(final)

    @staticmethod
    def read_open(spark: SparkSession, root: str) -> DataFrame:
        """The working bars of every session, with ``session_date``."""
        schema = T.StructType.fromDDL(BAR_SCHEMA + ", session_date DATE")
        return tick_store.read_by_key(spark, f"{root}/minute_bars_open", schema, SESSION_KEY)

    @staticmethod
    def read(spark: SparkSession, root: str) -> DataFrame:
        cols = ["ticker", "bar_start", "open", "high", "low", "close", "volume", "n_trades"]
        work = MinuteBars.read_open(spark, root).select(*cols)
        final = tick_store.stored_table(spark, f"{root}/minute_bars_final", BAR_SCHEMA + ", session_date DATE")
        if final is None:
            return work
        final = final.select(*cols)
        return final.unionByName(work.join(final, ["ticker", "bar_start"], "left_anti").select(*cols))


ATTEMPTS_KEY = ["started_on", *RUN_KEY]


class FetchHealth(StreamOutput):
    """Attempts and errors per stage in 10-minute windows sliding by 5 minutes
    of request start time. Distinct attempts are kept in a table keyed by the
    day they started, run and ticker; the days of new ones are recomputed from it."""

    path = "fetch_health"

    def update(self, spark, root, batch_id, keys, runs):
        landed = read_landed(spark, root, runs).join(keys, RUN_KEY, "left_semi")
        # Kept, so that the bodies are parsed once for the table and the days.
        attempts = feed.attempt_log(landed).select("started_at", "stage", "is_error", *RUN_KEY).withColumn("started_on", F.to_date("started_at")).persist()
        try:
            # The affected keys' attempts are written anew from everything landed
            # for them, copies removed. Attempts are never taken back, so each
            # replaced key holds all that it held before.
            tick_store.write_by_key(attempts, attempts.select(*ATTEMPTS_KEY), f"{root}/_attempts", ATTEMPTS_KEY)
            before = F.to_date(F.col("started_at") - F.expr("INTERVAL 10 MINUTES"))
            days = [r[0] for r in attempts.select("started_on").union(attempts.select(before)).distinct().collect()]
        finally:
            attempts.unpersist()
        schema = T.StructType.fromDDL("started_at TIMESTAMP, stage STRING, is_error BOOLEAN, snapshot_ts TIMESTAMP_NTZ, ticker STRING, started_on DATE")
        all_attempts = tick_store.read_by_key(spark, f"{root}/_attempts", schema, ATTEMPTS_KEY)
        # A day's last window reaches into the next day.
        read_days = {d + dt.timedelta(days=n) for d in days for n in (0, 1)}
        health = fetch_health(all_attempts.where(F.col("started_on").isin(sorted(read_days))))
        health = health.withColumn("window_date", F.to_date("window_start")).where(F.col("window_date").isin(days))
        health.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_date").parquet(
            f"{root}/{self.path}"
        )

    @staticmethod
    def read(spark: SparkSession, root: str) -> DataFrame:
        schema = "window_start TIMESTAMP, stage STRING, n_attempts BIGINT, n_errors BIGINT, error_rate DOUBLE, window_date DATE"
        return spark.read.schema(schema).parquet(f"{root}/fetch_health").drop("window_date")


def fetch_health(attempts: DataFrame) -> DataFrame:
    """Attempts and errors per stage in 10-minute windows sliding by 5 minutes
    (aligned to the UTC clock), from distinct attempts."""
    w = F.window("started_at", "10 minutes", "5 minutes")
    agg = attempts.groupBy(w.alias("w"), "stage").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.sum(F.col("is_error").cast("long")).alias("n_errors")
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        "stage",
        "n_attempts",
        "n_errors",
        (F.col("n_errors") / F.col("n_attempts")).alias("error_rate"),
    )
