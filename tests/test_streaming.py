"""Streams over a landing folder equal the batch jobs, across micro-batch
boundaries, a stop and restart, a late page and a landed copy. The fetch
log rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import body, fetch_row, tick
from tickline.operators import analytics, feed
from tickline.operators.trades import consolidate, trade_keys
from tickline.schema import FETCH_LOG_COLUMNS
from tickline.streaming.fetch_stream import process_available
from tickline.streaming.outputs import FetchHealth, MinuteBars, SessionTotals, fetch_health

R1 = dt.datetime(2024, 3, 4, 10, 30)
R2 = dt.datetime(2024, 3, 4, 15, 12)

ARROW_SCHEMA = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("snapshot_ts", pa.timestamp("us")),
        ("ticker", pa.string()),
        ("stage", pa.string()),
        ("page", pa.int32()),
        ("url", pa.string()),
        ("attempt", pa.int32()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
        ("started_at", pa.timestamp("us", tz="UTC")),
        ("ended_at", pa.timestamp("us", tz="UTC")),
        ("landed_at", pa.timestamp("us", tz="UTC")),
    ]
)


def feed_pages():
    early = [tick(20100, 100, "BU", 400, 200, "10:05:00"), tick(20000, 200, "SD", 300, 200, "10:01:00"), tick(20000, 300, "BU", 300, 0, "09:30:00")]
    late_page0 = [tick(20200, 100, "BU", 500, 200, "14:00:00")] + [
        tick(20000 + 100 * (i % 2), 100, "SD", 400, 200 - 0, f"13:{59 - i:02d}:00") for i in range(99)
    ]
    page1 = early + [tick(20000, 500, None, 0, 0, "09:15:00")]
    return [
        [
            fetch_row(1, "AAA", "probe", 0, 1, 200, body(3, early), snapshot=R1),
            fetch_row(2, "AAA", "page", 0, 1, 200, body(3, early), snapshot=R1),
            fetch_row(3, "BBB", "probe", 0, 1, 200, body(1, [tick(9000, 100, None, 0, 0, "09:15:00")]), snapshot=R1),
        ],
        [
            fetch_row(4, "BBB", "page", 0, 1, 503, "<html/>", snapshot=R1, error="HTTP 503"),
            fetch_row(5, "BBB", "page", 0, 2, 200, body(1, [tick(9000, 100, None, 0, 0, "09:15:00")]), snapshot=R1),
            fetch_row(6, "AAA", "probe", 0, 1, 200, body(104, late_page0), snapshot=R2),
            fetch_row(7, "AAA", "page", 0, 1, 200, body(104, late_page0), snapshot=R2),
        ],
        [
            fetch_row(2, "AAA", "page", 0, 1, 200, body(3, early), snapshot=R1),
            fetch_row(8, "AAA", "page", 1, 1, 200, body(104, page1), snapshot=R2, landed_delay=86400 * 2),
        ],
    ]


def land(folder, index, rows):
    table = pa.Table.from_pylist([dict(zip(FETCH_LOG_COLUMNS, r)) for r in rows], schema=ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, f"part-{index:03d}.parquet"))


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_small_outputs_need_no_folder_per_key(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    os.makedirs(landing)
    for index, rows in enumerate(feed_pages()):
        land(landing, index, rows)
    process_available(spark, landing, root, [SessionTotals(), MinuteBars(), FetchHealth()], max_files_per_trigger=1)
    for table in ("session_totals", "minute_bars_open", "_attempts"):
        assert not [name for name in os.listdir(f"{root}/{table}") if "=" in name]
    log = spark.read.parquet(landing)
    ticks = feed.feed_ticks(log)
    assert as_set(MinuteBars.read(spark, root)) == as_set(analytics.minute_bars(consolidate(ticks)))
    assert as_set(FetchHealth.read(spark, root)) == as_set(fetch_health(feed.attempt_log(log)))


def test_counted_trades_are_the_consolidated_ones(spark):
    rows = [(R1, 0, None), (R1, 1, None), (R1, 2, "BU"), (R1, 3, "BU"), (R2, 0, None), (R2, 1, None), (R2, 2, None)]
    ticks = spark.createDataFrame(rows, "snapshot_ts TIMESTAMP_NTZ, feed_pos LONG, a STRING").selectExpr(
        "*", "'AAA' AS ticker", "'09:15:00' AS t", "100L AS v", "false AS hl", *[f"CAST(1 AS DECIMAL(18,2)) AS {name}" for name in ("p", "ba", "sa", "cp", "rcp", "pcp")]
    )
    found = trade_keys(ticks)
    assert found.count() == 4
    assert as_set(found) == as_set(consolidate(ticks).select(*found.columns))
