-- Returns from close to close and their deviation over five sessions. Uses
-- the daily bars as "bars".
WITH returns AS (
    SELECT ticker, session_date, CAST(close AS DOUBLE) / lag(close) OVER (PARTITION BY ticker ORDER BY session_date) - 1 AS ret FROM bars
)
SELECT ticker, session_date, ret, CASE WHEN count(*) OVER five = 5 THEN stddev_samp(ret) OVER five END AS vol_5
FROM returns WHERE ret IS NOT NULL
WINDOW five AS (PARTITION BY ticker ORDER BY session_date ROWS 4 PRECEDING)
