"""Costly inputs are parsed and read once, on rows built here (made up for tests)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from conftest import body, fetch_row, make_fetch_log, tick
from tickline.functions.columns import body_struct, conform_ticks, page_of, tick_strings, with_response, with_tick_strings
from tickline.operators import feed
from tickline.operators.approx import heavy_tickers
from tickline.plans.loaders import over_kept
from tickline.schema import TICK_FIELDS
from tickline.sources.archive import archive_ticks


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_archive_lines_are_split_once(spark):
    lines = spark.createDataFrame([("a", 2, "x")], "path STRING, line_no INT, line STRING")
    assert optimized_plan(archive_ticks(lines)).count("split(") == 1


def test_heavy_tickers_read_the_trades_once(spark):
    trades = spark.range(10).selectExpr("DATE'2024-03-01' AS session_date", "IF(id < 9, 'AAA', 'BBB') AS ticker")
    heavy = heavy_tickers(trades, share=0.5)
    assert [tuple(r)[1:] for r in heavy.collect()] == [("AAA", 9.0)]
    assert optimized_plan(heavy).count("Range (") == 1


def test_kept_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(n):
        computed.add(1)
        return (n,)

    rows = spark.createDataFrame(spark.sparkContext.parallelize(range(10), 2).map(count), "n INT")
    totals = over_kept(rows, lambda kept: kept.crossJoin(kept.groupBy().sum("n")))
    assert {r[1] for r in totals.collect()} == {45}
    assert computed.value == 10


def test_known_attempts_save_a_second_parse_of_the_pages(spark):
    good = [tick(20100, 100, "BU", 100, 0, "10:05:00")]
    log = make_fetch_log(spark, [fetch_row(1, "AAA", "page", 0, 1, 200, "<html/>"), fetch_row(2, "AAA", "page", 0, 2, 200, body(1, good)), fetch_row(2, "AAA", "page", 0, 2, 200, body(1, good))])
    attempts = feed.attempt_log(log).localCheckpoint()
    elements = feed.page_elements(log, attempts)
    assert [(r.fetch_id, r.feed_pos) for r in elements.collect()] == [(2, 0)]
    assert [r.fetch_id for r in feed.bad_pages(log, feed.conform_elements(elements), attempts).collect()] == [1]


def test_whole_pages_read_like_single_elements(spark):
    side, auction = tick(20100, 100, "BU", 100, 0, "10:05:00"), tick(20100, 100, None, 0, 0, "09:15:00")
    missing = {name: value for name, value in side.items() if name != "a"}
    quoted = side | {"v": "100", "p": " 20,100.50", "hl": "true"}
    pages = [[side, side], [side, auction], [missing, side], [side, 7, None, "x", [side]], [quoted], [], [side | {"v": 1.5, "extra": {"a": 1}}]]
    rows = spark.createDataFrame([(i, json.dumps({"total": 1, "data": page})) for i, page in enumerate(pages)], "id INT, body STRING")
    single = F.transform(page_of(body_struct("body"))["data"], tick_strings)
    for row in with_tick_strings(rows).select("ticks", single.alias("single")).collect():
        assert row.ticks == row.single


def test_typed_reading_gives_the_same_ticks_as_text(spark):
    side, auction = tick(20100, 100, "BU", 100, 0, "10:05:00"), tick(20100, 100, None, 0, 0, "09:15:00")
    missing = {name: value for name, value in side.items() if name != "a"}
    fine = [side | {"p": p} for p in (0.29, 1.005, 1e-9, 123456789012345.67, 1e15, "20100.5", "1,234", "NaN", True, None)]
    pages = [[side, side | {"a": ""}], [side, auction], [missing, side], [side, 7, None, "x", [side]], [], [side | {"v": 1.5}], [side | {"hl": "true"}], *[[tick] for tick in fine]]
    bodies = [json.dumps({"total": 1, "data": page}) for page in pages] + ["<html/>", json.dumps({"total": "1", "data": []}), None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "id INT, body STRING")
    text = rows.select("id", F.posexplode(F.transform(page_of(body_struct("body"))["data"], tick_strings)).alias("at", "fields"))
    expected = {(r.id, r.at): tuple(r[name] for name in TICK_FIELDS) if r.ok else None for r in conform_ticks(text, F.col("fields"), ("true", "false")).collect()}
    read = with_response(rows).collect()
    found = {(r.id, at): None if at in r.rejected else tuple(tick) for r in read if r.data for at, tick in enumerate(r.data)}
    assert found == expected
    assert [r.id for r in read if not r.valid] == [len(pages), len(pages) + 1, len(pages) + 2]
