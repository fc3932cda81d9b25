-- Price of an order spread by the volume of the five sessions before, and the
-- market's average price. Uses the trade history as "trades".
WITH usable AS (
    SELECT *, substr(t, 1, 2) || ':' || lpad(CAST(CAST(substr(t, 4, 2) AS INTEGER) // 15 * 15 AS VARCHAR), 2, '0') AS bucket,
           dense_rank() OVER (PARTITION BY ticker ORDER BY session_date) AS n
    FROM trades WHERE v > 0 AND regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), days AS (
    SELECT ticker, session_date, n, CAST(sum(p * v) AS DOUBLE) / sum(v) AS vwap FROM usable GROUP BY ALL
), plan AS (
    SELECT d.ticker, d.n, u.bucket, sum(u.v) AS planned
    FROM days d JOIN usable u ON u.ticker = d.ticker AND u.n BETWEEN d.n - 5 AND d.n - 1
    WHERE d.n > 5 GROUP BY ALL
), prices AS (
    SELECT ticker, n, bucket, CAST(sum(p * v) AS DOUBLE) / sum(v) AS price FROM usable GROUP BY ALL
)
SELECT d.ticker, d.session_date,
       sum(planned * price) / sum(planned) FILTER (price IS NOT NULL) AS achieved,
       any_value(vwap) AS vwap, CAST(count(*) FILTER (price IS NULL) AS BIGINT) AS n_skipped
FROM plan JOIN days d USING (ticker, n) LEFT JOIN prices USING (ticker, n, bucket)
GROUP BY d.ticker, d.session_date
