"""Column names and types shared by every job.

A *tick* is one trade as the broker's intraday feed reports it. The feed
sends ten fields per trade; the tick table adds the crawl run that stored
it (``snapshot_ts``), the ticker, and the trade's position in the feed
(``feed_pos``, 0 = newest trade).
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)

# The ten fields of a feed tick, in the order the feed and the stored CSV
# snapshots use: price, volume, change vs reference, change ratio, aggressor
# side, running buyer volume, running seller volume, large-trade flag, change
# vs previous trade, local time of day.
TICK_FIELDS = ["p", "v", "cp", "rcp", "a", "ba", "sa", "hl", "pcp", "t"]

DECIMAL_FIELDS = ["p", "cp", "rcp", "ba", "sa", "pcp"]

TICK_TYPES: dict[str, T.DataType] = {
    "p": PRICE,
    "v": T.LongType(),
    "cp": PRICE,
    "rcp": PRICE,
    "a": T.StringType(),
    "ba": PRICE,
    "sa": PRICE,
    "hl": T.BooleanType(),
    "pcp": PRICE,
    "t": T.StringType(),
}

RUN_KEY = ["snapshot_ts", "ticker"]
TICK_KEY = ["snapshot_ts", "ticker", "feed_pos"]
TICK_COLUMNS = TICK_KEY + TICK_FIELDS

TICKS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("feed_pos", T.LongType()),
    ]
    + [T.StructField(name, TICK_TYPES[name]) for name in TICK_FIELDS]
)

# A trade has no id in the feed. It is identified by its session, ticker and
# the values that do not change between snapshots; ``occ`` separates auction
# trades that are otherwise identical.
TRADE_KEY = ["session_date", "ticker", "t", "p", "v", "a", "ba", "sa", "occ"]
TRADE_ATTRS = ["cp", "rcp", "hl", "pcp"]

# Page size of the feed's paging API.
PAGE_SIZE = 100

# Name prefix of a stored snapshot (directory, table or object prefix).
SNAPSHOT_PREFIX = "etl_ingest_time_"

FETCH_LOG_COLUMNS = [
    "fetch_id",
    "snapshot_ts",
    "ticker",
    "stage",
    "page",
    "url",
    "attempt",
    "http_status",
    "body",
    "error",
    "started_at",
    "ended_at",
    "landed_at",
]

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("pages_planned", T.IntegerType()),
        T.StructField("pages_ok", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("element", T.IntegerType()),
    ]
)

GAP_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("feed_pos", T.LongType()),
        T.StructField("t", T.StringType()),
        T.StructField("missing_bu", PRICE),
        T.StructField("missing_sd", PRICE),
    ]
)
