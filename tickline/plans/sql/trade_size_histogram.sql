-- Trades and volume per ticker and power of ten of the volume, from the
-- trade history "trades".
SELECT ticker, CAST(length(CAST(v AS VARCHAR)) - 1 AS INTEGER) AS size_class,
       CAST(count(*) AS BIGINT) AS n_trades, CAST(sum(v) AS BIGINT) AS volume
FROM trades WHERE v > 0 GROUP BY ALL
