-- Volume of every quarter of an hour and its share of the ticker's volume,
-- over all sessions. Uses the trade history as "trades".
WITH buckets AS (
    SELECT ticker, strftime(time_bucket(INTERVAL 15 MINUTE, DATE '2000-01-03' + CAST(t AS TIME)), '%H:%M') AS bucket,
           CAST(sum(v) AS BIGINT) AS volume, count(DISTINCT session_date) AS n_sessions
    FROM trades GROUP BY 1, 2
)
SELECT ticker, bucket, volume, volume / sum(volume) OVER (PARTITION BY ticker) AS share, n_sessions FROM buckets
