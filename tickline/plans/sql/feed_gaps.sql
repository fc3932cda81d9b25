-- Rows whose running side volume steps by more than the row's own volume,
-- per run and ticker in chronological order (feed_pos descending), over
-- the tick table "ticks".
WITH scanned AS (
    SELECT *, lag(ba) OVER w AS prev_ba, lag(sa) OVER w AS prev_sa
    FROM ticks
    WINDOW w AS (PARTITION BY snapshot_ts, ticker ORDER BY feed_pos DESC)
), stepped AS (
    SELECT snapshot_ts, ticker, feed_pos, t,
           CAST(ba - prev_ba - CASE WHEN a = 'BU' THEN v ELSE 0 END AS DECIMAL(18,2)) AS missing_bu,
           CAST(sa - prev_sa - CASE WHEN a = 'SD' THEN v ELSE 0 END AS DECIMAL(18,2)) AS missing_sd
    FROM scanned WHERE prev_ba IS NOT NULL
)
SELECT * FROM stepped WHERE missing_bu > 0 OR missing_sd > 0
