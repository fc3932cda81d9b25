-- One-minute bars per ticker from the trade history "trades"; trade order
-- within a minute is t, ba + sa, p.
WITH timed AS (
    SELECT *, date_trunc('minute', session_date + CAST(t AS TIME)) AS bar_start
    FROM trades WHERE regexp_matches(t, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
)
SELECT ticker, bar_start,
       arg_min(p, (t, ba + sa, p, v, a, occ)) AS open, max(p) AS high, min(p) AS low,
       arg_max(p, (t, ba + sa, p, v, a, occ)) AS close,
       CAST(sum(v) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS n_trades
FROM timed GROUP BY ticker, bar_start
