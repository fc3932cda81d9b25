"""Statistical models over the trade history and the fetch log.

* Return correlation: all ticker pairs, computed on blocks of tickers.
* Intraday profile clusters: k-means with fixed starting centres.
* Trade side: a decision tree predicting the aggressor side.
* Fetch failure: a logistic model of failed requests.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.sequence import ordered_scan
from tickline.operators.trades import trade_order
from tickline.session import ensure_checkpoint_dir, ship_package

MIN_COMMON_SESSIONS = 10
TICKERS_PER_BLOCK = 256


def _block_pair_correlation(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pearson correlation of every ticker pair of two blocks over their
    common sessions, with masked matrix products."""
    cols = ["ticker_a", "ticker_b", "n_common", "correlation"]
    left = pdf[pdf["side"] == 0]
    right = pdf[pdf["side"] == 1]
    same = bool(pdf["same"].iloc[0])
    if same:
        right = left
    if left.empty or right.empty:
        return pd.DataFrame(columns=cols)
    sessions = sorted(set(left["session_date"]) | set(right["session_date"]))

    def matrix(part):
        wide = part.pivot_table(index="session_date", columns="ticker", values="ret", aggfunc="first")
        return wide.reindex(sessions)

    a, b = matrix(left), matrix(right)
    xa, xb = a.to_numpy(dtype=float), b.to_numpy(dtype=float)
    ma, mb = ~np.isnan(xa), ~np.isnan(xb)
    xa, xb = np.where(ma, xa, 0.0), np.where(mb, xb, 0.0)
    fa, fb = ma.astype(float), mb.astype(float)
    n = fa.T @ fb
    sa, sb = xa.T @ fb, fa.T @ xb
    saa, sbb = (xa * xa).T @ fb, fa.T @ (xb * xb)
    sab = xa.T @ xb
    with np.errstate(invalid="ignore", divide="ignore"):
        cov = sab - sa * sb / n
        va = saa - sa * sa / n
        vb = sbb - sb * sb / n
        corr = cov / np.sqrt(va * vb)
    ta, tb = np.array(a.columns, dtype=object), np.array(b.columns, dtype=object)
    ia, ib = np.nonzero(n >= MIN_COMMON_SESSIONS)
    # Within one block each pair appears twice (keep ticker_a < ticker_b);
    # across two blocks each pair appears once, in either order.
    keep = ta[ia] < tb[ib] if same else ta[ia] != tb[ib]
    ia, ib = ia[keep], ib[keep]
    va_k, vb_k = va[ia, ib], vb[ia, ib]
    c = corr[ia, ib]
    # Rounding leaves about this share of the sum of squares where a series is constant.
    flat = (va_k <= 1e-12 * saa[ia, ib]) | (vb_k <= 1e-12 * sbb[ia, ib])
    c = np.where(flat, np.nan, np.clip(c, -1.0, 1.0))
    first = np.where(ta[ia] < tb[ib], ta[ia], tb[ib])
    second = np.where(ta[ia] < tb[ib], tb[ib], ta[ia])
    return pd.DataFrame({"ticker_a": first, "ticker_b": second, "n_common": n[ia, ib].astype("int64"), "correlation": c})


def return_correlation(returns: DataFrame, block_size: int = TICKERS_PER_BLOCK) -> DataFrame:
    """Correlation of daily returns for every ticker pair with at least ten
    common sessions.

    Tickers are split into blocks by a hash; every block's rows are copied to
    each block pair it belongs to (so each row is copied once per block, not
    once per pair), and each block pair is one group that numpy reduces with
    masked matrix products. A group holds two blocks of tickers, however many
    tickers there are.
    """
    ship_package(returns.sparkSession)
    n_tickers = returns.select("ticker").distinct().count()
    n_blocks = max(1, math.ceil(n_tickers / block_size))
    blk = F.pmod(F.xxhash64("ticker"), F.lit(n_blocks)).cast("int")
    rows = returns.select("ticker", "session_date", "ret", blk.alias("blk"))
    others = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    # Pair (i, j) with i <= j; a row of block b goes to (b, j) for j >= b as
    # the left side and to (i, b) for i < b as the right side.
    expanded = rows.select(
        "ticker", "session_date", "ret", "blk", F.explode(others).alias("other")
    ).select(
        "ticker",
        F.col("session_date").cast("string").alias("session_date"),
        "ret",
        F.least("blk", "other").alias("bi"),
        F.greatest("blk", "other").alias("bj"),
        F.when(F.col("blk") <= F.col("other"), F.lit(0)).otherwise(F.lit(1)).alias("side"),
        (F.col("blk") == F.col("other")).alias("same"),
    )
    schema = "ticker_a STRING, ticker_b STRING, n_common BIGINT, correlation DOUBLE"
    return expanded.groupBy("bi", "bj").applyInPandas(_block_pair_correlation, schema)


def kmeans_profiles(profile: DataFrame, k_max: int = 4, max_rounds: int = 100) -> DataFrame:
    """k-means over tickers' intraday volume-share vectors.

    Each ticker is a vector of its share per bucket (0 where absent), with
    every bucket of the profile table as a dimension. Start centres are the
    vectors of the k tickers with the greatest total volume. Each round
    assigns every ticker to its nearest centre (ties to the lower number)
    with column expressions and averages the clusters with one aggregation;
    only the k centres (k x buckets numbers) come back to the driver.
    """
    spark = profile.sparkSession
    buckets = [r[0] for r in profile.select("bucket").distinct().orderBy("bucket").collect()]
    vectors = profile.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "share"))).alias("m"), F.sum("volume").alias("total")
    )
    vec = F.array(*[F.coalesce(F.col("m")[b], F.lit(0.0)) for b in buckets])
    ensure_checkpoint_dir(spark)
    vectors = vectors.select("ticker", "total", vec.alias("x")).persist(StorageLevel.MEMORY_AND_DISK)
    k = min(k_max, vectors.count())
    if k == 0:
        vectors.unpersist()
        return spark.createDataFrame([], "ticker STRING, cluster INT, distance DOUBLE")
    starts = vectors.orderBy(F.col("total").desc(), F.col("ticker")).limit(k).collect()
    centres = [list(r["x"]) for r in starts]

    def assign(cs):
        dists = [
            F.aggregate(
                F.zip_with(F.col("x"), F.array(*[F.lit(float(v)) for v in c]), lambda a, b: (a - b) * (a - b)),
                F.lit(0.0),
                lambda acc, y: acc + y,
            )
            for c in cs
        ]
        best = F.lit(0)
        best_d = dists[0]
        for i in range(1, len(dists)):
            better = dists[i] < best_d
            best = F.when(better, F.lit(i)).otherwise(best)
            best_d = F.when(better, dists[i]).otherwise(best_d)
        return best, F.sqrt(best_d)

    dim = len(buckets)
    for _ in range(max_rounds):
        cluster, _d = assign(centres)
        assigned = vectors.select("x", cluster.alias("c"))
        means = assigned.groupBy("c").agg(*[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(dim)]).collect()
        new = [list(c) for c in centres]
        for r in means:
            new[r["c"]] = [float(r[f"m{i}"]) for i in range(dim)]
        old_cluster, _ = assign(centres)
        new_cluster, _ = assign(new)
        changed = vectors.where(old_cluster != new_cluster).limit(1).count()
        centres = new
        if changed == 0:
            break
    cluster, dist = assign(centres)
    out = vectors.select("ticker", cluster.cast("int").alias("cluster"), dist.alias("distance")).checkpoint(eager=True)
    vectors.unpersist()
    return out


SIDE_SPLIT_DATE = "2024-03-18"


def side_features(trades: DataFrame) -> DataFrame:
    """Features of each continuous trade from itself and the earlier trades of
    its ticker and session: sign of the price change, the previous trade's
    side and price change, and trade size."""
    cont = trades.where(F.col("a").isNotNull())
    last = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(trade_order())])
    scanned = ordered_scan(
        cont, ["ticker", "session_date"], F.substring("t", 1, 5), trade_order(), prev=["a", "pcp"], last_key=last
    )
    return scanned.select(
        "ticker",
        "session_date",
        F.when(F.col("a") == "BU", F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        F.signum("pcp").alias("pcp_sign"),
        (F.col("pcp") > 0).cast("double").alias("up"),
        (F.col("pcp") < 0).cast("double").alias("down"),
        F.coalesce((F.col("prev_a") == "BU").cast("double"), F.lit(0.5)).alias("prev_buy"),
        F.coalesce(F.signum("prev_pcp"), F.lit(0.0)).alias("prev_sign"),
        F.log10(F.greatest(F.col("v"), F.lit(1)).cast("double")).alias("log_v"),
        F.signum("cp").alias("cp_sign"),
    )


def trade_side_model(trades: DataFrame, split_date: str = SIDE_SPLIT_DATE) -> DataFrame:
    """Train on sessions before ``split_date``, test on the rest; accuracy per ticker."""
    ensure_checkpoint_dir(trades.sparkSession)
    feats = side_features(trades)
    cols = ["pcp_sign", "up", "down", "prev_buy", "prev_sign", "log_v", "cp_sign"]
    # Training makes several passes; the features are kept (memory, then
    # disk) so the trade history is computed once.
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = assembled.where(F.col("session_date") < F.lit(split_date).cast("date"))
        test = assembled.where(F.col("session_date") >= F.lit(split_date).cast("date"))
        model = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=20, seed=7).fit(train)
        scored = model.transform(test)
        result = scored.groupBy("ticker").agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        )
        return result.checkpoint(eager=True)
    finally:
        assembled.unpersist()


def fetch_failure_model(attempts: DataFrame, train_share: float = 0.7) -> DataFrame:
    """A logistic model of a failed attempt from stage, page, local hour,
    ticker and attempt number, for pacing and scheduling requests.

    It learns from the earlier runs (``train_share`` of the attempts) and is
    judged on the later ones. Reports, per stage, local hour and attempt of
    those, the observed failure rate, the mean predicted probability, and the
    mean squared error of the predictions beside that of always predicting
    the earlier runs' plain failure rate. A single run leaves nothing to judge.
    """
    ensure_checkpoint_dir(attempts.sparkSession)
    data = attempts.select(
        "snapshot_ts",
        "stage",
        "ticker",
        F.col("page").cast("double").alias("page"),
        F.col("attempt").cast("double").alias("attempt_no"),
        F.hour(F.from_utc_timestamp("started_at", "Asia/Ho_Chi_Minh")).alias("hour"),
        F.col("is_error").cast("double").alias("label"),
    ).withColumn("hour_d", F.col("hour").cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["stage", "ticker"], outputCols=["stage_i", "ticker_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["stage_i", "ticker_i"], outputCols=["stage_v", "ticker_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["stage_v", "ticker_v", "page", "attempt_no", "hour_d"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    run = F.unix_micros(F.col("snapshot_ts").cast("timestamp"))
    last = data.agg(F.percentile_approx(run, train_share)).first()[0]
    if last is None:
        last = 0
    train, later = data.where(run <= last), data.where(run > last)
    plain = train.agg(F.avg("label")).first()[0]
    if plain in (None, 0.0, 1.0):  # one outcome only: nothing to learn but the rate
        scored = later.withColumn("p_fail", F.lit(plain).cast("double"))
    else:
        scored = pipeline.fit(train).transform(later).withColumn("p_fail", F.get(vector_to_array(F.col("probability")), 1))
    result = scored.groupBy("stage", "hour", F.col("attempt_no").cast("int").alias("attempt")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.avg("label").alias("observed_rate"),
        F.avg("p_fail").alias("predicted_rate"),
        F.avg((F.col("p_fail") - F.col("label")) ** 2).alias("squared_error"),
        F.avg((F.lit(plain).cast("double") - F.col("label")) ** 2).alias("plain_squared_error"),
    ).checkpoint(eager=True)
    data.unpersist()
    return result
