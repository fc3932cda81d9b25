-- Daily open, high, low, close, volume and value per ticker and session
-- from the trade history (as "trades"); trade order is t, ba + sa, p.
SELECT ticker, session_date,
       arg_min(p, (t, ba + sa, p, v, a, occ)) AS open, max(p) AS high, min(p) AS low,
       arg_max(p, (t, ba + sa, p, v, a, occ)) AS close,
       CAST(sum(v) AS BIGINT) AS volume, CAST(sum(p * v) AS DECIMAL(38,2)) AS value,
       CAST(count(*) AS BIGINT) AS n_trades
FROM trades GROUP BY ticker, session_date
