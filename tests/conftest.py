from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tickline.schema import FETCH_LOG_SCHEMA
from tickline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tickline-tests", **{"spark.sql.shuffle.partitions": "8"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


RUN = dt.datetime(2024, 3, 4, 10, 30)
T0 = dt.datetime(2024, 3, 4, 3, 30, tzinfo=dt.timezone.utc)


def tick(p, v, a, ba, sa, t, cp=None, rcp=0.0, hl=False, pcp=0.0):
    """A feed tick as the broker writes it (values are made up for tests)."""
    return {
        "p": float(p),
        "v": v,
        "cp": float(cp if cp is not None else p - 20000),
        "rcp": rcp,
        "a": a,
        "ba": float(ba),
        "sa": float(sa),
        "hl": hl,
        "pcp": float(pcp),
        "t": t,
    }


def body(total, ticks) -> str:
    return json.dumps({"total": total, "data": ticks})


def fetch_row(fetch_id, ticker, stage, page, attempt, status, text, snapshot=RUN, landed_delay=10, error=None):
    start = T0 + dt.timedelta(seconds=fetch_id)
    return (
        fetch_id,
        snapshot,
        ticker,
        stage,
        page,
        f"https://feed.test/{ticker}?page={page}",
        attempt,
        status,
        text,
        error,
        start,
        start + dt.timedelta(milliseconds=300),
        start + dt.timedelta(seconds=landed_delay),
    )


def make_fetch_log(spark, rows):
    return spark.createDataFrame(rows, FETCH_LOG_SCHEMA)
