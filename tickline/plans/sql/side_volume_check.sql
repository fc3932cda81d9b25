-- Running buyer and seller volumes recomputed per run and ticker, against
-- the feed's running totals, over "ticks".
WITH scanned AS (
    SELECT snapshot_ts, ticker, feed_pos, ba, sa,
           CAST(sum(CASE WHEN a = 'BU' THEN v ELSE 0 END) OVER w AS DECIMAL(18,2)) AS ba_calc,
           CAST(sum(CASE WHEN a = 'SD' THEN v ELSE 0 END) OVER w AS DECIMAL(18,2)) AS sa_calc
    FROM ticks
    WINDOW w AS (PARTITION BY snapshot_ts, ticker ORDER BY feed_pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT snapshot_ts, ticker, feed_pos, ba_calc, sa_calc, ba_calc = ba AND sa_calc = sa AS ok FROM scanned
