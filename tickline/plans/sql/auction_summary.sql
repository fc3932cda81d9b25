-- Opening and closing auction trades (no side) per ticker and session,
-- from the trade history "trades".
SELECT ticker, session_date, CASE WHEN t <= '11:30:00' THEN 'open' ELSE 'close' END AS auction,
       CAST(count(*) AS BIGINT) AS n_trades, CAST(sum(v) AS BIGINT) AS volume,
       sum(CAST(p AS DOUBLE) * v) / sum(v) AS avg_price
FROM trades WHERE a IS NULL GROUP BY ALL
