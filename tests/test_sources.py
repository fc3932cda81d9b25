"""Archive lines and watchlists, on rows built here (made up for tests)."""

from __future__ import annotations

import datetime as dt
import json

from tickline.sources.archive import archive_ticks, parse_archive_lines

HEADER = "p,v,cp,rcp,a,ba,sa,hl,pcp,t"
HIVE = "raw/snapshots/etl_ingest_time=2024-02-19_14-10-00/data_AB1.csv"
FLAT = "raw/snapshots/etl_ingest_time_2024_02_26_15_12_02/data_XYZ.csv"


def test_archive_lines_both_layouts(spark):
    lines = [
        (HIVE, 1, HEADER),
        (HIVE, 2, "20400.0,300,400.0,0.0,BU,4500.0,1200.0,False,100.0,10:05:17\r"),
        (HIVE, 3, "20300.0,200,300.0,0.0,,4200.0,1200.0,False,0.0,09:15:00"),
        (HIVE, 3, "20300.0,200,300.0,0.0,,4200.0,1200.0,False,0.0,09:15:00"),
        (HIVE, 4, "20300.0,200,300.0,0.0,SD,4200.0,12"),
        (FLAT, 1, HEADER),
        (FLAT, 2, "12.25,100,-0.1,0.0,SD,0.0,100.0,True,0.0,14:45:00"),
        (FLAT, 3, "12.25,100,-0.1,0.0,SD,0.0,100.0,Yes,0.0,14:45:00"),
        (FLAT, 4, "12.25,100,-0.1,0.0,SD,0.0,100.0,True,0.0,25:45:00"),
    ]
    df = spark.createDataFrame(lines, "path STRING, line_no INT, line STRING")
    ticks = {(r.ticker, r.feed_pos): r for r in archive_ticks(df).collect()}
    assert set(ticks) == {("AB1", 0), ("AB1", 1), ("XYZ", 0)}
    assert ticks[("AB1", 0)].snapshot_ts == dt.datetime(2024, 2, 19, 14, 10)
    assert ticks[("AB1", 0)].t == "10:05:17"
    assert ticks[("AB1", 1)].a is None
    assert ticks[("XYZ", 0)].snapshot_ts == dt.datetime(2024, 2, 26, 15, 12, 2)
    assert ticks[("XYZ", 0)].hl is True
    reasons = {(r.line_no, r.reason) for r in parse_archive_lines(df).where("not ok").collect()}
    assert reasons == {(4, "field_count"), (3, "bad_value"), (4, "bad_time")}
