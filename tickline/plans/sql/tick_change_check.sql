-- Price change against the previous trade of the same run and ticker
-- (0 for the oldest), against the feed's pcp, over "ticks".
WITH scanned AS (
    SELECT snapshot_ts, ticker, feed_pos, pcp,
           CAST(coalesce(p - lag(p) OVER (PARTITION BY snapshot_ts, ticker ORDER BY feed_pos DESC), 0) AS DECIMAL(18,2)) AS pcp_calc
    FROM ticks
)
SELECT snapshot_ts, ticker, feed_pos, pcp_calc, pcp_calc = pcp AS pcp_ok FROM scanned
