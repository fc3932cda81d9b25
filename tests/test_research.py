"""Categories over time, the category index, the schedule backtest and format drift, on made-up rows against plain versions of the rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest
from tickline.operators.analytics import daily_ohlcv
from tickline.operators.categories import category_history, category_index
from tickline.operators.panel import daily_panel, schedule_backtest
from tickline.operators.trades import consolidate
from tickline.schema import TICKS_SCHEMA
from tickline.session import ensure_checkpoint_dir

UTC = dt.timezone.utc


def answers(spark, days):
    """A response per (day, categories); None stands for a cut-off body."""
    rows = [(i, dt.datetime(2024, 3, day, 1, 0, tzinfo=UTC), 200, "{" if cats is None else json.dumps({"category": [{"name": n, "ListStockCode": c} for n, c in cats]})) for i, (day, cats) in enumerate(days)]
    return spark.createDataFrame(rows, "response_id long, fetched_at timestamp, http_status int, body string")


def test_membership_periods(spark):
    bodies = answers(spark, [(1, [("A", ["X", "Y"]), (None, ["X"])]), (2, [("A", ["X"]), ("A", ["Z", " Z"])]), (3, None), (3, []), (4, [("A", ["Y", "x"])]), (5, [("A", ["OLD"])]), (5, [("A", ["Y"])])])
    found = {(r.name, r.ticker, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_responses) for r in category_history(bodies).collect()}
    assert found == {("A", "X", 1, 4, 2), ("A", "Y", 1, 2, 1), (None, "X", 1, 2, 1), ("A", "Z", 2, 4, 1), ("A", "Y", 4, None, 2), ("A", "x", 4, 5, 1)}


def random_trades(spark, tickers, days, n, seed):
    rng = random.Random(seed)
    rows, pos = [], 0
    for day in days:
        for ticker in tickers:
            for _ in range(rng.randrange(n)):
                price = rng.randrange(50, 70) * 100
                t = f"{rng.choice((9, 10, 13))}:{rng.randrange(60)}:{rng.randrange(60)}"
                t = ":".join(part.zfill(2) for part in t.split(":")) if rng.random() < 0.97 else "25:00:00"
                cp = rng.choice((price, price + 100)) if rng.random() < 0.03 else rng.randrange(-5, 6) * 100
                pos += 1
                rows.append((dt.datetime(2024, 3, day, 21), ticker, pos, Decimal(price), rng.choice((0, 100, 300)), Decimal(cp), Decimal(0), "BU", Decimal(pos), Decimal(0), False, Decimal(0), t))
    return consolidate(spark.createDataFrame(rows, TICKS_SCHEMA)).checkpoint()


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    ensure_checkpoint_dir(spark)


def is_time(t):
    return t < "24"


def test_index_equals_the_mean_of_the_latest_changes(spark):
    trades = random_trades(spark, ["X", "Y", "Z", "W"], [1, 2, 4], 25, 5)
    lists = {2: {"A": ["X", "Y", "Q"], None: ["X"]}, 4: {"A": ["Z", "Y", "X"], "B": ["W"]}}
    history = category_history(answers(spark, [(day, list(cats.items())) for day, cats in lists.items()]))
    rows = [r for r in trades.collect() if is_time(r.t) and r.p - r.cp > 0]
    expected = {}
    for day, cats in lists.items():
        for name, members in cats.items():
            own = sorted((r for r in rows if r.session_date.day == day and r.ticker in members), key=lambda r: (r.t, r.ba + r.sa, r.p))
            for minute in {r.t[:5] for r in own}:
                last = {r.ticker: float(r.cp) / float(r.p - r.cp) for r in own if r.t[:5] <= minute}
                expected[name, day, minute] = (len(members), len(last), 100 * (1 + sum(last.values()) / len(last)))
    found = {(r.name, r.minute_start.day, f"{r.minute_start:%H:%M}"): (r.n_members, r.n_traded, r.index_value) for r in category_index(trades, history).collect()}
    assert found.keys() == expected.keys() and len(found) > 30
    for key, (n, traded, value) in expected.items():
        assert found[key][:2] == (n, traded) and found[key][2] == pytest.approx(value, abs=1e-9)


def test_a_day_that_follows_its_schedule_pays_the_average(spark):
    def session(day, volumes, price):
        return [(dt.datetime(2024, 3, day, 21), "AAA", i, Decimal(price + 100 * i), v, Decimal(0), Decimal(0), "BU", Decimal(i), Decimal(0), False, Decimal(0), t) for i, (t, v) in enumerate(volumes)]

    usual = [("09:15:00", 100), ("10:29:59", 300), ("13:00:00", 600)]
    days = [session(d, usual, 1000 * d) for d in range(1, 7)] + [session(7, usual[:2], 7000), session(8, [("14:00:00", 100)], 8000)]
    found = [tuple(r)[1:] for r in schedule_backtest(consolidate(spark.createDataFrame(sum(days, []), TICKS_SCHEMA))).orderBy("session_date").collect()]
    assert found == [(dt.date(2024, 3, 6), 6150.0, 6150.0, 0), (dt.date(2024, 3, 7), 7075.0, 7075.0, 1), (dt.date(2024, 3, 8), None, 8000.0, 3)]


def test_panel_fills_closed_days_with_the_last_close(spark):
    calendar = spark.createDataFrame([(dt.date(2024, 3, d),) for d in (1, 4, 5, 6)], "session_date date")

    def seen(day, ticker, price):
        return (dt.datetime(2024, 3, day, 21), ticker, 0, Decimal(price), 100, Decimal(0), Decimal(0), "BU", Decimal(price), Decimal(0), False, Decimal(0), "10:00:00")

    # The runs of Saturday and Sunday show Friday's trade again; the one of 29 February is before the first day.
    ticks = [seen(1, "AAA", 900), seen(2, "AAA", 900), seen(3, "AAA", 900), seen(5, "AAA", 700), seen(4, "BBB", 500), seen(9, "CCC", 300)]
    ticks.append((dt.datetime(2024, 2, 29, 21), *seen(1, "AAA", 100)[1:]))
    bars = consolidate(spark.createDataFrame(ticks, TICKS_SCHEMA), calendar)
    found = sorted((r.ticker, r.session_date.day, r.n_trades, r.volume, int(r.value), int(r.close), r.days_since_trade) for r in daily_panel(daily_ohlcv(bars), calendar).collect())
    assert found == [
        ("AAA", 1, 1, 100, 90000, 900, 0), ("AAA", 4, 0, 0, 0, 900, 1), ("AAA", 5, 1, 100, 70000, 700, 0), ("AAA", 6, 0, 0, 0, 700, 1),
        ("BBB", 4, 1, 100, 50000, 500, 0), ("BBB", 5, 0, 0, 0, 500, 1), ("BBB", 6, 0, 0, 0, 500, 2), ("CCC", 6, 1, 100, 30000, 300, 0),
    ]
