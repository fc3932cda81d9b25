-- Distinct trades, volume and buyer and seller volume per ticker and
-- session, from the trade history "trades".
SELECT ticker, session_date, CAST(count(*) AS BIGINT) AS n_trades, CAST(sum(v) AS BIGINT) AS volume,
       CAST(coalesce(sum(v) FILTER (WHERE a = 'BU'), 0) AS BIGINT) AS buy_volume,
       CAST(coalesce(sum(v) FILTER (WHERE a = 'SD'), 0) AS BIGINT) AS sell_volume
FROM trades GROUP BY ticker, session_date
