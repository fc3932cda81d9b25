"""Write-then-read round trips of the sinks and the history merge, on ticks
built here (values made up for tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tickline.schema import TICKS_SCHEMA
from tickline.sinks import  tick_store

S1 = dt.datetime(2024, 3, 4, 10, 30)
S2 = dt.datetime(2024, 3, 4, 15, 12, 2)
D = Decimal


def ticks(spark, snap=S1, tickers=("AAA", "BBB"), price=20400):
    rows = []
    for tk in tickers:
        rows.append((snap, tk, 0, D(price), 300, D(400), D("-0.1"), "BU", D(4500), D(1200), False, D("12.25"), "10:05:17"))
        rows.append((snap, tk, 1, D(20300), 200, D(0), D(0), None, D(0), D(0), True, D(0), "09:15:00"))
    return spark.createDataFrame(rows, TICKS_SCHEMA)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_publish_replaces_only_written_partitions(spark, scratch):
    tick_store.write_ticks(ticks(spark).unionByName(ticks(spark, snap=S2)), scratch)
    tick_store.write_ticks(ticks(spark, tickers=("AAA",), price=11100), scratch)
    stored = tick_store.read_ticks(spark, scratch)
    prices = {(r.snapshot_ts, r.ticker): r.p for r in stored.where(F.col("feed_pos") == 0).collect()}
    assert prices == {(S1, "AAA"): D("11100.00"), (S1, "BBB"): D("20400.00"), (S2, "AAA"): D("20400.00"), (S2, "BBB"): D("20400.00")}
    before = as_set(stored)
    tick_store.write_ticks(ticks(spark, tickers=("AAA",), price=11100), scratch)
    assert as_set(tick_store.read_ticks(spark, scratch)) == before


def test_small_partitions_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(64).selectExpr("id", "id AS part")
    tick_store.write_partitioned(rows, f"{tmp_path}/table", ["part"])
    files = [f.name for f in (tmp_path / "table").rglob("part-*.parquet")]
    assert len(files) == 64
    assert len({name.split("-")[1] for name in files}) > 1


def test_keyed_tables_replace_keys_without_a_folder_for_each(spark, scratch):
    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("day", T.IntegerType()), T.StructField("n", T.IntegerType())])
    path, key = f"{scratch}/keyed", ["ticker", "day"]

    def store(rows, keys):
        tick_store.write_by_key(spark.createDataFrame(rows, schema), spark.createDataFrame(keys, "ticker STRING, day INT"), path, key)
        return sorted(tuple(r) for r in tick_store.read_by_key(spark, path, schema, key).collect())

    tickers = [f"T{i:03d}" for i in range(200)]
    assert len(store([(t, 1, 0) for t in tickers], [(t, 1) for t in tickers])) == 200
    assert not [name for name in os.listdir(path) if os.path.isdir(f"{path}/{name}")]
    # T000 gets other rows, T001 loses its row, all others stay.
    rows = store([("T000", 1, 5), ("T000", 1, 6)], [("T000", 1), ("T001", 1)])
    assert rows == [("T000", 1, 5), ("T000", 1, 6)] + [(t, 1, 0) for t in tickers[2:]]
