"""Models and sketches against brute force on data built here (made up)."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from tickline.operators import approx, models


def test_return_correlation_matches_brute_force(spark):
    rng = random.Random(3)
    tickers = [f"T{i:02d}" for i in range(7)]
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(15)]
    rows = []
    for tk in tickers:
        for d in days:
            if rng.random() < 0.85:
                rows.append((tk, d, 0.0 if tk == "T06" else rng.gauss(0, 0.02)))
    df = spark.createDataFrame(rows, "ticker STRING, session_date DATE, ret DOUBLE")
    got = {(r.ticker_a, r.ticker_b): (r.n_common, r.correlation) for r in models.return_correlation(df, block_size=2).collect()}
    series = {tk: {d: x for t, d, x in rows if t == tk} for tk in tickers}
    expected = {}
    for i, a in enumerate(tickers):
        for b in tickers[i + 1 :]:
            common = sorted(set(series[a]) & set(series[b]))
            if len(common) < 10:
                continue
            xa = np.array([series[a][d] for d in common])
            xb = np.array([series[b][d] for d in common])
            corr = None if xa.std() == 0 or xb.std() == 0 else float(np.corrcoef(xa, xb)[0, 1])
            expected[(a, b)] = (len(common), corr)
    assert set(got) == set(expected)
    for pair, (n, c) in expected.items():
        assert got[pair][0] == n
        if c is None:
            assert got[pair][1] is None or math.isnan(got[pair][1])
        else:
            assert abs(got[pair][1] - c) < 1e-9


def test_failure_model_is_judged_on_later_runs(spark):
    # Made-up attempts: probes of one ticker nearly always fail.
    draw = random.Random(2)
    start = dt.datetime(2024, 3, 4, 10, 30)
    rows = [
        (start + dt.timedelta(days=run), "probe", ticker, 0, 1, start, draw.random() < (0.9 if ticker == "BAD" else 0.05))
        for run in range(10)
        for ticker in ("BAD", "AAA", "BBB")
        for _ in range(40)
    ]
    schema = "snapshot_ts timestamp_ntz, stage string, ticker string, page int, attempt int, started_at timestamp, is_error boolean"
    (found,) = models.fetch_failure_model(spark.createDataFrame(rows, schema)).collect()
    assert found.n_attempts == 3 * 120
    assert found.squared_error < 0.6 * found.plain_squared_error
    assert models.fetch_failure_model(spark.createDataFrame([], schema)).count() == 0


def brute_kmeans(vectors, k, rounds=100):
    names = sorted(vectors, key=lambda t: (-vectors[t][1], t))
    centres = [np.array(vectors[t][0]) for t in names[:k]]
    order = sorted(vectors)
    assign = None
    for _ in range(rounds):
        new_assign = {t: int(np.argmin([np.sum((np.array(vectors[t][0]) - c) ** 2) for c in centres])) for t in order}
        if new_assign == assign:
            break
        assign = new_assign
        for j in range(k):
            members = [np.array(vectors[t][0]) for t in order if assign[t] == j]
            if members:
                centres[j] = np.mean(members, axis=0)
    return {t: (assign[t], float(np.sqrt(np.sum((np.array(vectors[t][0]) - centres[assign[t]]) ** 2)))) for t in order}


def test_kmeans_matches_brute_force(spark):
    rng = random.Random(11)
    buckets = ["09:15", "09:30", "09:45", "10:00"]
    rows, vectors = [], {}
    for i in range(12):
        weights = [rng.random() ** (1 + i % 3) for _ in buckets]
        present = [b for b, w in zip(buckets, weights) if w > 0.05] or buckets[:1]
        vols = {b: int(1000 * w) + 1 for b, w in zip(buckets, weights) if b in present}
        tv = sum(vols.values())
        vec = [vols.get(b, 0) / tv for b in buckets]
        vectors[f"K{i:02d}"] = (vec, tv)
        rows += [(f"K{i:02d}", b, vols[b], vols[b] / tv, 1) for b in present]
    df = spark.createDataFrame(rows, "ticker STRING, bucket STRING, volume BIGINT, share DOUBLE, n_sessions BIGINT")
    got = {r.ticker: (r.cluster, r.distance) for r in models.kmeans_profiles(df).collect()}
    expected = brute_kmeans(vectors, 4)
    assert {t: c for t, (c, _) in got.items()} == {t: c for t, (c, _) in expected.items()}
    for t in got:
        assert abs(got[t][1] - expected[t][1]) < 1e-9


def test_quantiles_within_rank_bounds(spark):
    rng = random.Random(5)
    vols = [100 * rng.choice([1, 2, 3, 5, 8, 13, 21, 100]) for _ in range(3000)]
    df = spark.createDataFrame([("AAA", v) for v in vols], "ticker STRING, v BIGINT")
    r = approx.approx_trade_size_quantiles(df).first()
    n = len(vols)
    for q, x in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
        assert x in vols
        assert sum(v < x for v in vols) <= (q + 0.01) * n
        assert sum(v <= x for v in vols) >= (q - 0.01) * n
