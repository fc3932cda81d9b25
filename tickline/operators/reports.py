"""Reports on crawl runs: completeness, errors, retries, latency and landing.

All reports start from the attempt log (one narrow row per distinct attempt,
see ``feed.attempt_log``) or from the request table built from it, so the
raw bodies are parsed once and never shuffled by these reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.columns import event_ts, session_date
from tickline.operators.feed import REQUEST_KEY, pages_planned
from tickline.operators.sequence import ordered_scan
from tickline.schema import MANIFEST_SCHEMA, TRADE_KEY
from tickline.sources.archive import archive_layout

LATE_AFTER_SECONDS = 3600


def _seconds(later: F.Column, earlier: F.Column) -> F.Column:
    """Seconds between two timestamps of the same kind (both instants or
    both local wall-clock times)."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(1_000_000.0)


def snapshot_manifest(reqs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per run and ticker: expected trades, pages planned and fetched, rows
    stored and a status (failed, empty, partial or complete)."""
    return manifest_of_counts(reqs, ticks.groupBy("snapshot_ts", "ticker").agg(F.count(F.lit(1)).alias("n_rows")))


def manifest_of_counts(reqs: DataFrame, counts: DataFrame) -> DataFrame:
    """The manifest, given the number of stored ticks ``n_rows`` per run and ticker."""
    per_run = reqs.groupBy("snapshot_ts", "ticker").agg(
        F.max(F.when((F.col("stage") == "probe") & F.col("succeeded"), F.col("total"))).alias("total"),
        F.max(F.when(F.col("stage") == "probe", F.col("succeeded"))).alias("probe_ok"),
        F.collect_list(F.when((F.col("stage") == "page") & F.col("succeeded"), F.col("page"))).alias("ok_pages"),
    )
    planned = pages_planned(F.col("total"))
    out = per_run.join(counts, ["snapshot_ts", "ticker"], "left").select(
        "snapshot_ts",
        "ticker",
        "total",
        planned.alias("pages_planned"),
        F.size(F.array_distinct(F.filter("ok_pages", lambda p: p < planned))).cast("int").alias("pages_ok"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("probe_ok", F.lit(False)).alias("probe_ok"),
    )
    status = (
        F.when(~F.col("probe_ok") | F.col("total").isNull(), F.lit("failed"))
        .when(F.col("total") == 0, F.lit("empty"))
        .when(F.col("pages_ok") < F.col("pages_planned"), F.lit("partial"))
        .otherwise(F.lit("complete"))
    )
    return out.select("snapshot_ts", "ticker", "total", "pages_planned", "pages_ok", "n_rows", status.alias("status"))


def failed_runs(keys: DataFrame) -> DataFrame:
    """Manifest rows of runs and tickers from which no response landed."""
    known = {"snapshot_ts": F.col("snapshot_ts"), "ticker": F.col("ticker"), "status": F.lit("failed"), "total": F.lit(None)}
    return keys.select(*[known.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in MANIFEST_SCHEMA.fields])


def fetch_error_counts(reqs: DataFrame) -> DataFrame:
    """Per run and stage: requests, attempts, failed attempts and requests
    that never succeeded."""
    return reqs.groupBy("snapshot_ts", "stage").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("attempts").cast("long").alias("n_attempts"),
        F.sum("n_errors").cast("long").alias("n_errors"),
        F.sum((~F.col("succeeded")).cast("long")).alias("n_failed"),
    )


def retry_outcomes(reqs: DataFrame) -> DataFrame:
    return reqs.select(*REQUEST_KEY, "attempts", "first_status", "succeeded", "success_attempt")


def run_summary(attempts: DataFrame, manifest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Duration, size and state of each run and of each watchlist batch in it.

    Attempts are first reduced to one row per run and ticker; the batch
    number comes from the watchlist (NULL for tickers not on it), and
    grouping sets give the per-batch rows and the whole-run row in one pass.
    """
    per_ticker = attempts.groupBy("snapshot_ts", "ticker").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_attempts"),
    )
    per_ticker = per_ticker.join(manifest.select("snapshot_ts", "ticker", "status"), ["snapshot_ts", "ticker"], "left")
    per_ticker = per_ticker.join(watchlist.select("ticker", "batch_no"), "ticker", "left")
    # rollup gives (run, batch) rows, one whole-run row per run and a grand
    # total, which is dropped. per_ticker has one row per run and ticker.
    out = per_ticker.rollup("snapshot_ts", "batch_no").agg(
        F.grouping("snapshot_ts").alias("all_runs"),
        F.grouping("batch_no").alias("whole_run"),
        F.count(F.lit(1)).alias("n_tickers"),
        F.sum("n_attempts").alias("n_attempts"),
        _seconds(F.max("ended_at"), F.min("started_at")).alias("seconds"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "partial").alias("n_partial"),
        F.count(F.lit(1)).alias("n_all"),
    )
    out = out.where(F.col("all_runs") == 0)
    out = out.where((F.col("whole_run") == 1) | F.col("batch_no").isNotNull())
    state = (
        F.when(F.col("n_failed") == F.col("n_all"), F.lit("failed"))
        .when((F.col("n_failed") > 0) | (F.col("n_partial") > 0), F.lit("partial"))
        .otherwise(F.lit("complete"))
    )
    return out.select(
        "snapshot_ts",
        F.when(F.col("whole_run") == 0, F.col("batch_no")).cast("int").alias("batch_no"),
        F.col("n_tickers").cast("long").alias("n_tickers"),
        F.col("n_attempts").cast("long").alias("n_attempts"),
        F.col("seconds").cast("double").alias("seconds"),
        F.ceil(F.col("seconds")).cast("long").alias("seconds_ceil"),
        state.alias("state"),
    )


# Percentiles reported, as fractions num / 100 (exact integer arithmetic).
LATENCY_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def fetch_latency_stats(attempts: DataFrame) -> DataFrame:
    """Exact nearest-rank latency percentiles per run and stage.

    The q-th percentile of n latencies is the value at rank ceil(q * n) in
    ascending order. Ranks come from the block-split ordered scan (blocks of
    one millisecond of latency), so no run's latencies are gathered in one
    task; the wanted ranks are then picked with an equi-join.
    """
    lat = attempts.where(F.col("http_status").isNotNull()).select(
        "snapshot_ts", "stage", "fetch_id", _seconds(F.col("ended_at"), F.col("started_at")).alias("latency")
    )
    keys = ["snapshot_ts", "stage"]
    counts = lat.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("latency").alias("max"))
    ranked = ordered_scan(
        lat, keys, F.floor(F.col("latency") * 1000), [F.col("latency"), F.col("fetch_id")], row_number="rank"
    )
    wanted = counts.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("q"), F.expr(f"(n * {pct} + 99) div 100").alias("rank"))
                    for name, pct in LATENCY_PERCENTILES.items()
                ]
            )
        ).alias("w"),
    ).select(*keys, "w.q", "w.rank")
    picked = ranked.join(wanted, [*keys, "rank"]).groupBy(*keys).pivot("q", list(LATENCY_PERCENTILES)).agg(F.first("latency"))
    return counts.join(picked, keys).select(*keys, "n", *LATENCY_PERCENTILES, "max")


def late_landings(attempts: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    delay = _seconds(F.col("landed_at"), F.col("ended_at"))
    late = attempts.select("snapshot_ts", "ticker", "landed_at", delay.alias("delay")).where(F.col("delay") > late_after_seconds)
    return late.groupBy("snapshot_ts", "ticker").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
        F.min("landed_at").alias("first_late_at"),
    )


def duplicate_landings(fetch_log: DataFrame) -> DataFrame:
    """Attempts landed more than once. Copies agree on every column, so the
    descriptive columns are taken from any copy."""
    return (
        fetch_log.groupBy("fetch_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("snapshot_ts").alias("snapshot_ts"),
            F.first("ticker").alias("ticker"),
            F.first("stage").alias("stage"),
            F.first("page").alias("page"),
            F.first("attempt").alias("attempt"),
        )
        .where(F.col("copies") > 1)
    )


def feed_completeness(reqs: DataFrame, ticks_with_identity: DataFrame) -> DataFrame:
    """Probed count against stored rows and the distinct trades among them."""
    per_run = (
        reqs.groupBy("snapshot_ts", "ticker")
        .agg(
            F.max(F.when((F.col("stage") == "probe") & F.col("succeeded"), F.col("total"))).alias("probe_total"),
            F.max(F.when((F.col("stage") == "page") & F.col("succeeded"), F.col("total"))).alias("last_total"),
            F.max(F.when(F.col("stage") == "probe", F.col("succeeded"))).alias("probe_ok"),
        )
        .where(F.col("probe_ok"))
    )
    ident_cols = [c for c in TRADE_KEY if c != "session_date"]
    per_trade = ticks_with_identity.groupBy("snapshot_ts", *ident_cols).agg(F.count(F.lit(1)).alias("c"))
    counts = per_trade.groupBy("snapshot_ts", "ticker").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    out = per_run.join(counts, ["snapshot_ts", "ticker"], "left")
    return out.select(
        "snapshot_ts",
        "ticker",
        "probe_total",
        "last_total",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_distinct", F.lit(0))).cast("long").alias("n_repeated"),
    )


def snapshot_inventory(feed_ticks: DataFrame, archive_parsed: DataFrame) -> DataFrame:
    """Every stored or ingested snapshot with its source, layout, session and size."""
    feed = feed_ticks.groupBy("snapshot_ts").agg(
        F.count_distinct("ticker").alias("n_tickers"), F.count(F.lit(1)).alias("n_rows")
    ).select("snapshot_ts", F.lit("feed").alias("source"), F.lit(None).cast("string").alias("layout"), "n_tickers", "n_rows")
    arch = (
        archive_parsed.where(F.col("ok"))
        .groupBy("snapshot_ts")
        .agg(
            F.max(archive_layout(F.col("path"))).alias("layout"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select("snapshot_ts", F.lit("archive").alias("source"), "layout", "n_tickers", "n_rows")
    )
    both = feed.unionByName(arch)
    return both.select("snapshot_ts", "source", "layout", session_date("snapshot_ts").alias("session_date"), "n_tickers", "n_rows")


def new_trades_per_run(ident_ticks: DataFrame, trades: DataFrame) -> DataFrame:
    """Per run: distinct trades held, trades it showed first, trades last seen in it."""
    held = ident_ticks.select("snapshot_ts", *TRADE_KEY).distinct()
    per_run = held.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("n_trades"))
    first = trades.groupBy(F.col("first_seen").alias("snapshot_ts")).agg(F.count(F.lit(1)).alias("n_new"))
    last = trades.groupBy(F.col("last_seen").alias("snapshot_ts")).agg(F.count(F.lit(1)).alias("n_last"))
    out = per_run.join(first, "snapshot_ts", "left").join(last, "snapshot_ts", "left")
    return out.select(
        "snapshot_ts",
        "n_trades",
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
        F.coalesce("n_last", F.lit(0)).cast("long").alias("n_last"),
    )


def watchlist_coverage(watchlist: DataFrame, attempts: DataFrame, manifest: DataFrame, trades: DataFrame) -> DataFrame:
    """For every watchlist ticker and every fetched ticker: runs fetched, runs
    with rows, trades, and a status."""
    runs = attempts.groupBy("ticker").agg(F.count_distinct("snapshot_ts").alias("n_runs"))
    with_rows = manifest.groupBy("ticker").agg(F.count_if(F.col("n_rows") > 0).alias("n_runs_with_rows"))
    traded = trades.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_trades"))
    names = watchlist.select("ticker").unionByName(runs.select("ticker")).distinct()
    out = (
        names.join(watchlist.select("ticker", "list_pos"), "ticker", "left")
        .join(runs, "ticker", "left")
        .join(with_rows, "ticker", "left")
        .join(traded, "ticker", "left")
    )
    n_runs = F.coalesce("n_runs", F.lit(0)).cast("long")
    n_trades = F.coalesce("n_trades", F.lit(0)).cast("long")
    status = F.when(n_runs == 0, F.lit("never_fetched")).when(n_trades == 0, F.lit("never_traded")).otherwise(F.lit("traded"))
    return out.select(
        "ticker",
        "list_pos",
        n_runs.alias("n_runs"),
        F.coalesce("n_runs_with_rows", F.lit(0)).cast("long").alias("n_runs_with_rows"),
        n_trades.alias("n_trades"),
        status.alias("status"),
    )


def capture_latency(trades: DataFrame) -> DataFrame:
    """How long after a trade the crawler first stored it, per ticker and session."""
    delay = _seconds(F.col("first_seen"), event_ts("session_date", "t"))
    d = trades.select("ticker", "session_date", delay.alias("delay"))
    return d.groupBy("ticker", "session_date").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col("delay") < 0).alias("n_after_start"),
    )
