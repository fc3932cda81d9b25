"""Stored tables when input shrinks, storage fails or rows are odd (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import body, fetch_row, make_fetch_log, tick
from pyspark.sql import functions as F

from tickline.functions.columns import body_struct, is_valid_body, snapshot_name
from tickline.operators import analytics, feed
from tickline.plans.ingest import ingest_fetch_log
from tickline.sinks import tick_store
from tickline.streaming.outputs import FetchHealth


def test_reingesting_an_emptied_key_leaves_no_stale_ticks(spark, scratch):
    good = body(1, [tick(20000, 100, "BU", 100, 0, "09:20:00")])
    probe = fetch_row(1, "AAA", "probe", 0, 1, 200, good)
    ingest_fetch_log(make_fetch_log(spark, [probe, fetch_row(2, "AAA", "page", 0, 1, 200, good), fetch_row(3, "BBB", "page", 0, 1, 200, good)]), scratch)
    ticks = tick_store.read_ticks(spark, f"{scratch}/ticks")
    assert ticks.count() == 2
    ingest_fetch_log(make_fetch_log(spark, [probe, fetch_row(2, "AAA", "page", 0, 1, 500, "<html>")]), scratch)
    assert [r.ticker for r in tick_store.read_ticks(spark, f"{scratch}/ticks").collect()] == ["BBB"]


def test_only_a_missing_path_counts_as_no_table(spark, scratch):
    assert tick_store.stored_table(spark, f"{scratch}/none", "a int") is None
    with pytest.raises(Exception):
        tick_store.stored_table(spark, "unknownfs://host/table", "a int")


def test_attempts_with_one_id_but_different_requests_both_count(spark):
    rows = [fetch_row(5, "AAA", "page", 0, 1, 500, None), fetch_row(5, "BBB", "page", 0, 1, 500, None), fetch_row(5, "BBB", "page", 0, 1, 500, None)]
    assert feed.attempt_log(make_fetch_log(spark, rows)).count() == 2


def test_total_must_be_a_json_integer(spark):
    good = '{"total": 1, "data": []}'
    bodies = [good, '{"total": "1", "data": []}', '{"total": 1.5, "data": []}', "<html>", None]
    # Made-up bodies that a lenient parser takes: quotes of the wrong kind, text or fields after the object, two objects, none.
    bodies += ["{'total': 1, 'data': []}", good + ',"x":2', good + "x", good + "," + good, f"[{good}]", "", good[:-1]]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(is_valid_body(body_struct("body")))
    assert [r[0] for r in rows.collect()] == [True] + [False] * 11


def test_prices_of_a_session_without_volume_are_null(spark):
    rows = [("AAA", dt.date(2024, 3, 4), "10:00:00", 100, 0, "BU")]
    trades = spark.createDataFrame(rows, "ticker string, session_date date, t string, p int, v long, a string")
    assert analytics.session_vwap(trades).first().vwap is None


def test_fetch_health_across_midnight(spark, scratch):
    def attempt(number, started):
        row = list(fetch_row(number, f"T{number}", "page", 0, 1, 500, None))
        row[10], row[11] = started, started
        return tuple(row)

    late = dt.datetime(2024, 3, 4, 23, 58, tzinfo=dt.timezone.utc)
    output = FetchHealth()
    for number, started in enumerate([late + dt.timedelta(minutes=4), late]):
        batch = make_fetch_log(spark, [attempt(number, started)])
        landed = batch.withColumn("snapshot", snapshot_name("snapshot_ts")).withColumn("batch_id", F.lit(number).cast("long"))
        tick_store.write_partitioned(landed, f"{scratch}/landed", ["snapshot", "batch_id"])
        runs = [r[0] for r in landed.select("snapshot").distinct().collect()]
        output.update(spark, scratch, number, batch.select("snapshot_ts", "ticker").distinct(), runs)
    found = {r.window_start.strftime("%H:%M"): r.n_attempts for r in FetchHealth.read(spark, scratch).collect()}
    assert found["23:55"] == 2
