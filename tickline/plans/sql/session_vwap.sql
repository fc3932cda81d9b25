-- Volume-weighted average price per ticker and session, over all trades and
-- over trades with a side, from the trade history "trades".
SELECT ticker, session_date,
       sum(CAST(p AS DOUBLE) * v) / sum(v) AS vwap,
       sum(CAST(p AS DOUBLE) * v) FILTER (WHERE a IS NOT NULL) / sum(v) FILTER (WHERE a IS NOT NULL) AS vwap_continuous,
       CAST(sum(v) AS BIGINT) AS volume
FROM trades GROUP BY ticker, session_date
