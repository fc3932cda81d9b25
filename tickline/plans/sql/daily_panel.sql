-- Each ticker's close and turnover on every trading day since its first
-- trade. Uses the tick table as "ticks"; trading days are those of ref_prices.
WITH days AS (
    SELECT DISTINCT session_date AS day FROM ref_prices
), dated AS (
    SELECT ticks.*, (SELECT max(day) FROM days WHERE day <= CAST(snapshot_ts - INTERVAL 9 HOUR AS DATE)) AS day FROM ticks
), trades AS (
    SELECT DISTINCT day, ticker, t, p, v, a, ba, sa,
           CASE WHEN a IS NULL THEN dense_rank() OVER (PARTITION BY snapshot_ts, ticker, t, p, v, ba, sa, a IS NULL ORDER BY feed_pos DESC) ELSE 1 END AS occ
    FROM dated WHERE day IS NOT NULL
), bars AS (
    SELECT ticker, day, count(*) AS n, sum(v) AS volume, sum(p * v) AS value, arg_max(p, (t, ba + sa, p, v, a, occ)) AS close
    FROM trades GROUP BY ticker, day
), grid AS (
    SELECT f.ticker, days.day, (SELECT max(b.day) FROM bars b WHERE b.ticker = f.ticker AND b.day <= days.day) AS traded
    FROM (SELECT ticker, min(day) AS start FROM bars GROUP BY ticker) f JOIN days ON days.day >= f.start
)
SELECT g.ticker, g.day AS session_date,
       CAST(CASE WHEN traded = g.day THEN n ELSE 0 END AS BIGINT) AS n_trades,
       CAST(CASE WHEN traded = g.day THEN volume ELSE 0 END AS BIGINT) AS volume,
       CAST(CASE WHEN traded = g.day THEN value ELSE 0 END AS DECIMAL(38,2)) AS value,
       close,
       CAST((SELECT count(*) FROM days d WHERE d.day > traded AND d.day <= g.day) AS INTEGER) AS days_since_trade
FROM grid g JOIN bars b ON b.ticker = g.ticker AND b.day = g.traded
